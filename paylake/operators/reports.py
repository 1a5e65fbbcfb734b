"""The fixed reports over the elapsed tables, plus the customer overview and orphans.

Each report that names customers inner-joins the customer file on ``customer_id``
(only ``customer_id`` and ``name`` are read), so payments of unknown customers drop out
before any limit. Top-k reports end in ``orderBy(...).limit(k)``, which Spark plans as
a per-partition top-k followed by one small merge (``TakeOrderedAndProject``).
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from paylake.functions.expressions import amount_usd, floor_days, money_sum, nan_to_null, ntz_literal, percent
from paylake.functions.rules import (
    CHURN_DAYS_ELAPSED,
    DEFAULT_AS_OF,
    ON_TIME_MAX_DELAY,
    TOP_CUSTOMERS,
    TOP_LATE_PAYMENTS,
)
from paylake.operators.enrich import enrich
from paylake.operators.grace import with_elapsed_grace
from paylake.operators.metrics import metric_aggregates, with_late_ratio
from paylake.operators.profiles import profile_elapsed_aggregates
from paylake.operators.skew import hot_keys, salted_join


def _names(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "name")


def _top_payments(named: DataFrame, k: int, order: list[str], columns: list[str]) -> DataFrame:
    """The k payments with the longest delay, ties by the columns of ``order``."""
    return named.orderBy(F.col("delay_days").desc(), *order).limit(k).select(*columns)


def monthly_revenue(grace_payments: DataFrame) -> DataFrame:
    """USD revenue of payments with status exactly 'completed', per month paid; NULL month first."""
    return (
        grace_payments.where(F.col("status") == F.lit("completed"))
        .groupBy(F.date_format("paid_at", "yyyy-MM").alias("month"))
        .agg(money_sum("amount_usd").alias("total_revenue"))
        .orderBy(F.col("month").asc_nulls_first())
    )


def top_customers(metrics: DataFrame, customers: DataFrame, k: int = TOP_CUSTOMERS) -> DataFrame:
    """The k known customers who paid the most; both sides have one row per customer."""
    return (metrics.join(_names(customers), "customer_id")
            .orderBy(F.col("total_paid_usd").desc(), F.col("customer_id").asc()).limit(k)
            .select("name", "total_paid_usd", "total_payments", "late_ratio"))


def churn_watchlist(churn: DataFrame, customers: DataFrame) -> DataFrame:
    return (
        churn.where(F.col("potential_churn"))
        .join(_names(customers), "customer_id", "inner")
        .orderBy(F.col("days_since_last_payment").desc(), F.col("customer_id").asc())
        .select("name", "days_since_last_payment", "potential_churn")
    )


def customer_delay_report(metrics: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean delay to two places and late percentage to one, halves away from zero."""
    return (
        metrics.join(_names(customers), "customer_id", "inner")
        .select(
            "customer_id",
            "name",
            F.round("avg_delay", 2).alias("avg_delay_days"),
            "total_payments",
            "late_count",
            percent("late_count", "total_payments", 1).alias("late_percent"),
        )
        .orderBy(F.col("avg_delay_days").desc(), F.col("customer_id").asc())
        .drop("customer_id")
    )


def with_names(payments: DataFrame, customers: DataFrame, hot_customers: DataFrame | None = None) -> DataFrame:
    """Payments of known customers, with the customer's name."""
    return salted_join(payments, _names(customers), "customer_id", "inner", hot_customers)


def known_grace_payments(payments: DataFrame, metrics: DataFrame, customers: DataFrame,
                         hot_customers: DataFrame | None = None) -> DataFrame:
    """Raw payments of known customers with grace columns and names, in one join of payments.

    Names first meet the metrics, which have one row per customer.
    """
    known = metrics.select("customer_id", "avg_delay").join(_names(customers), "customer_id")
    return with_elapsed_grace(enrich(payments, "elapsed"), known, "inner", hot_customers)


def late_after_grace(named_payments: DataFrame, k: int = TOP_LATE_PAYMENTS) -> DataFrame:
    """The longest-delayed payments that are late even after the personal grace period."""
    return _top_payments(named_payments.where(F.col("is_late_post_grace")), k, ["payment_id", "paid_at"],
                         ["payment_id", "name", "due_date", "paid_at", "delay_days", "grace_days",
                          "custom_due_date", "is_late_post_grace"])


def payer_segments(metrics: DataFrame, on_time_max: int = ON_TIME_MAX_DELAY) -> DataFrame:
    """One row: customers by mean delay <= 0, in (0, on_time_max], and above; with shares."""
    d = F.col("avg_delay")
    counts = metrics.agg(
        F.count_if(d <= 0).alias("early_payers"),
        F.count_if((d > 0) & (d <= on_time_max)).alias("on_time"),
        F.count_if(d > on_time_max).alias("chronically_late"),
        F.count(F.lit(1)).alias("total_customers"),
    )
    return counts.select(
        "*",
        percent("early_payers", "total_customers").alias("pct_early"),
        percent("on_time", "total_customers").alias("pct_on_time"),
        percent("chronically_late", "total_customers").alias("pct_late"),
    )


def most_delayed_payments(named_payments: DataFrame, k: int = TOP_LATE_PAYMENTS) -> DataFrame:
    """The payments of any status with the longest positive delay."""
    return _top_payments(named_payments.where(F.col("delay_days") > 0), k, ["payment_id", "paid_at", "status"],
                         ["payment_id", "name", "paid_at", "due_date", "delay_days", "grace_days", "status"])


def customer_overview(payments: DataFrame, customers: DataFrame,
                      as_of: _dt.datetime = DEFAULT_AS_OF,
                      churn_days: int = CHURN_DAYS_ELAPSED) -> DataFrame:
    """One row per customer: contact data, elapsed metrics, churn status and habit profile.

    Metrics, churn and profile share one aggregation over the enriched payments (one
    shuffle of payments), which is then left-joined to the customer file.
    """
    enriched = enrich(payments.where(F.col("customer_id").isNotNull()), "elapsed")
    per_customer = enriched.groupBy("customer_id").agg(
        *metric_aggregates("elapsed"),
        F.max("paid_at").alias("last_paid_at"),
        *profile_elapsed_aggregates(),
    )
    per_customer = with_late_ratio(per_customer)
    days = floor_days("last_paid_at", ntz_literal(as_of))
    per_customer = per_customer.withColumns(
        {
            "days_since_last_payment": days,
            "potential_churn": F.coalesce(days > churn_days, F.lit(False)),
        }
    )
    return customers.select("customer_id", "name", "email").join(per_customer, "customer_id", "left").select(
        "customer_id", "name", "email", "total_payments", "total_paid_usd", "avg_delay", "late_ratio",
        "last_paid_at", "days_since_last_payment", "potential_churn", "preferred_channel", "preferred_hour",
    )


def orphan_payments(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Payments whose non-NULL customer_id matches no customer.

    Payments are counted per customer first. Only the customers that match nothing, which
    are normally few, are then joined back to their payments, salted where they hold many.
    """
    paying = payments.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    unknown = paying.join(customers.select("customer_id"), "customer_id", "left_anti").checkpoint(eager=True)
    return (
        salted_join(payments, unknown.select("customer_id"), "customer_id", "inner", hot_keys(unknown, "customer_id", "_n"))
        .select("payment_id", "customer_id", "due_date", nan_to_null("amount").alias("amount"),
                "currency", "status")
    )


def report_suite(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven reports over a bundle of published elapsed tables."""
    payments, customers = tables["payments"], tables["customers"]
    metrics, churn = tables["metrics"], tables["churn"]
    named = with_names(payments, customers, hot_keys(metrics, "customer_id", "total_payments"))
    return {
        "monthly_revenue": monthly_revenue(payments),
        "top_customers": top_customers(metrics, customers),
        "churn_watchlist": churn_watchlist(churn, customers),
        "customer_delay_report": customer_delay_report(metrics, customers),
        "late_after_grace": late_after_grace(named),
        "payer_segments": payer_segments(metrics),
        "most_delayed_payments": most_delayed_payments(named),
    }


# What the values of each report belong to; payer_segments describes all customers at once.
REPORT_ITEMS = {"monthly_revenue": "month", "top_customers": "name", "churn_watchlist": "name",
                "customer_delay_report": "name", "late_after_grace": "payment_id", "most_delayed_payments": "payment_id"}


def _report_numbers(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The numbers of each of the seven reports beside their ``_item``, with customers under their ids instead of names."""
    ids = tables["customers"].select("customer_id", F.col("customer_id").alias("name"))
    out = {}
    for report, df in report_suite({**tables, "customers": ids}).items():
        numbers = [F.col(f.name).cast("double").alias(f.name) for f in df.schema.fields if isinstance(f.dataType, NumericType)]
        item = F.col(REPORT_ITEMS[report]) if report in REPORT_ITEMS else F.lit(None).cast("string")
        out[report] = df.select(item.alias("_item"), *numbers)
    return out


def compare_reports(as_exported: dict[str, DataFrame], latest_version: dict[str, DataFrame]) -> DataFrame:
    """The seven reports over two bundles of elapsed tables side by side, one row per number.

    A value is NULL where that bundle's report lacks the item. A payment listed twice
    shows its largest values. The bundles meet with one row per item, which is split into
    its numbers afterwards, so that a task holds each customer once.
    """
    bundles = {"as_exported": _report_numbers(as_exported), "latest_version": _report_numbers(latest_version)}
    parts = []
    for report, first in bundles["as_exported"].items():
        measures = first.columns[1:]
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
            numbers[report].select("_item", *[F.col(m).alias(f"{version}.{m}") for m in measures])
            for version, numbers in bundles.items()])
        largest = rows.groupBy("_item").agg(*[F.max(f"`{c}`").alias(c) for c in rows.columns[1:]])
        pairs = [F.struct(F.lit(m).alias("measure"), *[F.col(f"`{v}.{m}`").alias(v) for v in bundles]) for m in measures]
        parts.append(largest.select(F.lit(report).alias("report"), F.col("_item").alias("item"), F.inline(F.array(*pairs))))
    return reduce(DataFrame.unionByName, parts)


# Overdue buckets of the receivables aging report: (label, first day, last day or None).
AGING_BUCKETS = [("not_due", None, -1), ("0-30", 0, 30), ("31-60", 31, 60), ("61-90", 61, 90), ("90+", 91, None)]


def receivables_aging(payments: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Payments still open at ``as_of`` (no ``paid_at``, or paid after it), by days overdue.

    Days overdue are whole elapsed days from ``due_date`` to ``as_of`` (floored). Every
    bucket is present, with the count of open payments and their exact USD total (0.0
    when none). Give it each payment's latest version, as re-exports would count twice and
    payments settled since would still look open. One global aggregation; the output has five rows at any data size.
    """
    now = ntz_literal(as_of)
    open_rows = payments.where(F.col("paid_at").isNull() | (F.col("paid_at") > now))
    days = floor_days("due_date", now)
    aggs = []
    for label, lo, hi in AGING_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (days >= lo)
        if hi is not None:
            cond = cond & (days <= hi)
        usd = F.when(cond, amount_usd("amount", "currency"))
        aggs += [F.count_if(cond).alias(f"n_{label}"),
                 F.coalesce(money_sum(usd), F.lit(0.0)).alias(f"usd_{label}")]
    wide = open_rows.agg(*aggs)
    stack = ", ".join(f"'{label}', {i}, `n_{label}`, `usd_{label}`" for i, (label, _, _) in enumerate(AGING_BUCKETS))
    return wide.selectExpr(f"stack({len(AGING_BUCKETS)}, {stack}) as (bucket, bucket_order, open_payments, open_usd)") \
        .orderBy("bucket_order").select("bucket", "open_payments", "open_usd")
