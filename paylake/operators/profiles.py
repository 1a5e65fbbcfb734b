"""Habit profiles and favourite channels (partial aggregation on ``customer_id``).

``mode`` and ``percentile_approx`` keep small per-group buffers (four channels, 24
hours, a bounded sketch) that merge across partitions, so a very large customer costs
no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.expressions import amount_usd, exact_mean, money_mean, nan_to_null
from paylake.functions.rules import UNKNOWN_CHANNEL, UNKNOWN_HOUR


def profile_elapsed_aggregates() -> list:
    return [
        exact_mean(nan_to_null("amount")).alias("avg_amount"),
        F.coalesce(F.mode("channel", True), F.lit(UNKNOWN_CHANNEL)).alias("preferred_channel"),
        F.coalesce(F.mode(F.hour("paid_at"), True), F.lit(UNKNOWN_HOUR)).alias("preferred_hour"),
    ]


def profile_elapsed(payments: DataFrame) -> DataFrame:
    """Mean raw amount (currencies mixed), modal channel and modal hour; ties to the smallest."""
    return (payments.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(*profile_elapsed_aggregates()))


def profile_calendar(payments: DataFrame, rates: dict[str, float] | None = None) -> DataFrame:
    """Mean USD amount, top channel and approximate median hour of payment."""
    return (
        payments.where(F.col("customer_id").isNotNull())
        .withColumn("_usd", amount_usd("amount", "currency", rates))
        .groupBy("customer_id")
        .agg(
            money_mean("_usd").alias("avg_payment_value"),
            F.mode("channel", True).alias("channel"),
            F.percentile_approx(F.hour("paid_at"), 0.5).alias("most_common_payment_hour"),
        )
    )


def top_channel(payments: DataFrame) -> DataFrame:
    """Most used non-NULL channel per customer and its count; ties to the smallest.

    Two aggregations: counts per (customer, channel), then the best of at most a handful
    of rows per customer -- the second shuffle moves only those counts.
    """
    counts = (payments.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id", "channel").agg(F.count(F.lit(1)).alias("n")))
    best = counts.groupBy("customer_id").agg(
        F.min(F.when(F.col("channel").isNotNull(),
                     F.struct((-F.col("n")).alias("neg_n"), F.col("channel").alias("channel"))))
        .alias("best")
    )
    return best.select(
        "customer_id",
        F.col("best.channel").alias("channel"),
        F.coalesce(-F.col("best.neg_n"), F.lit(0).cast("long")).alias("count"),
    )


def profile(payments: DataFrame, rules: str = "elapsed") -> DataFrame:
    """Habit profile under either rule set."""
    return profile_elapsed(payments) if rules == "elapsed" else profile_calendar(payments)
