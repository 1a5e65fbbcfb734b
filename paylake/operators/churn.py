"""Churn flags from each customer's latest payment (one aggregation on ``customer_id``)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.expressions import floor_days, ntz_literal
from paylake.functions.rules import CHURN_DAYS_CALENDAR, CHURN_DAYS_ELAPSED, DEFAULT_AS_OF


def churn_elapsed(payments: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
                  threshold_days: int = CHURN_DAYS_ELAPSED) -> DataFrame:
    """Latest ``paid_at``, whole elapsed days since it, and a flag above the threshold."""
    last = (payments.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.max("paid_at").alias("paid_at")))
    days = floor_days("paid_at", ntz_literal(as_of))
    return last.select(
        "customer_id",
        "paid_at",
        days.alias("days_since_last_payment"),
        F.coalesce(days > threshold_days, F.lit(False)).alias("potential_churn"),
    )


def churn_calendar(payments: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
                   threshold_days: int = CHURN_DAYS_CALENDAR) -> DataFrame:
    """Latest payment, calendar days since it and a 0/1 flag; NULL customers grouped."""
    last = payments.groupBy("customer_id").agg(F.max("paid_at").alias("last_payment_date"))
    days = F.datediff(F.to_date(ntz_literal(as_of)), F.to_date("last_payment_date"))
    return last.select(
        "customer_id",
        "last_payment_date",
        days.alias("days_since_last_payment"),
        F.when(days > threshold_days, 1).otherwise(0).alias("is_churn_risk"),
    )


def churn(payments: DataFrame, rules: str = "elapsed", as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Churn flags under either rule set."""
    return churn_elapsed(payments, as_of) if rules == "elapsed" else churn_calendar(payments, as_of)
