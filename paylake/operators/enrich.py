"""Row-level enrichment: delay, late flag and US dollar amount (no shuffle).

``elapsed`` rules: the delay is the floor of elapsed time in whole days and 0 when the
payment time is missing; ``is_late`` is a boolean. ``calendar`` rules: the delay is a
difference of calendar dates and NULL when a time is missing; ``is_late`` is 0/1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.expressions import amount_usd, calendar_days, floor_days, nan_to_null
from paylake.functions.rules import check_rules


def with_delay(payments: DataFrame, rules: str = "elapsed") -> DataFrame:
    """Add ``delay_days`` and ``is_late`` under the given rule set."""
    if check_rules(rules) == "elapsed":
        delay = F.coalesce(floor_days("due_date", "paid_at"), F.lit(0).cast("long"))
        return payments.withColumns({"delay_days": delay, "is_late": delay > 0})
    delay = calendar_days("due_date", "paid_at")
    return payments.withColumns(
        {"delay_days": delay, "is_late": F.when(delay > 0, 1).otherwise(0)}
    )


def with_amount_usd(payments: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Add ``amount_usd``; the raw amount shows NaN as NULL."""
    return payments.withColumns(
        {"amount": nan_to_null("amount"), "amount_usd": amount_usd("amount", "currency", rates)}
    )


def enrich(payments: DataFrame, rules: str = "elapsed", rates: dict[str, float] | None = None) -> DataFrame:
    """Delay, late flag and USD amount in one projection."""
    return with_amount_usd(with_delay(payments, rules), rates)


def delay_elapsed(payments: DataFrame) -> DataFrame:
    return with_delay(payments, "elapsed").select(
        "payment_id", "customer_id", "due_date", "paid_at", "delay_days", "is_late"
    )


def delay_calendar(payments: DataFrame) -> DataFrame:
    return with_delay(payments, "calendar").select(
        "payment_id", "customer_id", "due_date", "paid_at", "delay_days", "is_late"
    )


def convert_to_usd(payments: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    return with_amount_usd(payments, rates).select("payment_id", "amount", "currency", "amount_usd")


def rule_set_diff(payments: DataFrame) -> DataFrame:
    """Payments on which the two delay rules disagree, in days or in lateness."""
    d_el = F.coalesce(floor_days("due_date", "paid_at"), F.lit(0).cast("long"))
    d_cal = calendar_days("due_date", "paid_at")
    out = payments.select(
        "payment_id",
        "customer_id",
        "due_date",
        "paid_at",
        d_el.alias("delay_elapsed"),
        d_cal.alias("delay_calendar"),
        (d_el > 0).alias("late_elapsed"),
        F.coalesce(d_cal > 0, F.lit(False)).alias("late_calendar"),
    )
    differs = (~F.col("delay_elapsed").eqNullSafe(F.col("delay_calendar").cast("long"))) | (
        F.col("late_elapsed") != F.col("late_calendar")
    )
    return out.where(differs)
