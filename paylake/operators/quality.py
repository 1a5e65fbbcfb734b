"""Validation counts of the payment file.

Checks of single rows, of customers and of repeats each aggregate the payments by
themselves, so that only the search for repeated rows has to shuffle whole rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.rules import KNOWN_CURRENCIES, KNOWN_STATUSES
from paylake.functions.schemas import PAYMENT_COLUMNS

CHECKS = [
    "rows",
    "null_customer_id",
    "unknown_customer",
    "null_paid_at",
    "paid_before_due",
    "null_amount",
    "unknown_currency",
    "unknown_status",
    "null_channel",
    "repeated_rows",
    "repeated_payment_ids",
]


def payment_quality_counts(raw_payments: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per check with the number of offending rows (or ids).

    Three branches, of which only one moves whole rows:

    * row-level checks: one global aggregation (partial sums, no shuffle of rows);
    * unknown customers: rows counted per customer_id first (one small row per
      customer), then matched against the customer file;
    * repeats: identical rows grouped with their multiplicity (the one full shuffle,
      needed to compare whole rows), then grouped again by payment_id.
    """
    def flagged(cond):
        return F.count_if(F.coalesce(cond, F.lit(False)))

    row_level = raw_payments.agg(
        F.count(F.lit(1)).alias("rows"),
        flagged(F.col("customer_id").isNull()).alias("null_customer_id"),
        flagged(F.col("paid_at").isNull()).alias("null_paid_at"),
        flagged(F.col("paid_at") < F.col("due_date")).alias("paid_before_due"),
        flagged(F.col("amount").isNull() | F.isnan("amount")).alias("null_amount"),
        flagged(~F.coalesce(F.col("currency").isin(*KNOWN_CURRENCIES), F.lit(False))).alias("unknown_currency"),
        flagged(~F.coalesce(F.col("status").isin(*KNOWN_STATUSES), F.lit(False))).alias("unknown_status"),
        flagged(F.col("channel").isNull()).alias("null_channel"),
    )
    per_customer = (raw_payments.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n")))
    unknown = (per_customer.join(customers.select("customer_id"), "customer_id", "left_anti")
               .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("unknown_customer")))
    distinct_rows = raw_payments.groupBy(*PAYMENT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_id = distinct_rows.groupBy("payment_id").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    repeats = per_id.agg(
        F.coalesce(F.sum(F.col("_rows") - F.col("_distinct")), F.lit(0)).cast("long").alias("repeated_rows"),
        F.count_if(F.col("payment_id").isNotNull() & (F.col("_rows") > 1)).alias("repeated_payment_ids"),
    )
    parts = [_as_rows(row_level, [c for c in CHECKS if c in row_level.columns]),
             _as_rows(unknown, ["unknown_customer"]), _as_rows(repeats, ["repeated_rows", "repeated_payment_ids"])]
    return reduce(DataFrame.unionByName, parts)


def _as_rows(one_row: DataFrame, checks: list[str]) -> DataFrame:
    """A one-row frame of counts as ``(check, row_count)`` rows."""
    stack = ", ".join(f"'{c}', coalesce(CAST({c} AS BIGINT), 0L)" for c in checks)
    return one_row.selectExpr(f"stack({len(checks)}, {stack}) as (check, row_count)")


def latest_payment_versions(payments: DataFrame) -> DataFrame:
    """One row per payment_id: the latest export of each payment.

    A corrected re-export repeats a payment_id with a later ``paid_at`` (usually status
    'completed'); exact repeats are identical rows. The latest version has the latest
    ``paid_at`` (a missing one counts as earliest), then status exactly 'completed',
    then the largest remaining columns, one by one in table order. A single ``max`` over a struct keeps this a
    partial aggregation: no window over payment ids and no hot group.
    """
    rest = [c for c in PAYMENT_COLUMNS if c not in ("payment_id", "paid_at")]
    key = F.struct(
        F.col("paid_at").isNotNull().alias("_paid"),
        F.col("paid_at"),
        F.coalesce(F.col("status") == F.lit("completed"), F.lit(False)).alias("_completed"),
        *[F.col(c) for c in rest],
    )
    best = payments.groupBy("payment_id").agg(F.max(key).alias("_v"))
    return best.select("payment_id", *[F.col(f"_v.{c}").alias(c) for c in PAYMENT_COLUMNS if c != "payment_id"]) \
        .select(*PAYMENT_COLUMNS)
