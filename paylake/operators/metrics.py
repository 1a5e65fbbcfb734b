"""Per-customer payment metrics (one shuffle on ``customer_id``, partial aggregation).

The aggregation combines map-side before the shuffle, so a customer holding a third of
all payments costs one partial row per input partition, not one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.expressions import money_sum, ratio
from paylake.functions.rules import check_rules
from paylake.functions.schemas import METRIC_COLUMNS
from paylake.operators.enrich import enrich


def metric_aggregates(rules: str) -> list:
    """The six metric aggregates of a rule set, over enriched payments."""
    total = money_sum("amount_usd")
    if check_rules(rules) == "elapsed":
        late = F.count_if(F.col("is_late"))
        total = F.coalesce(total, F.lit(0.0))
    else:
        late = F.count_if(F.col("delay_days") > 0)
    return [
        F.avg("delay_days").alias("avg_delay"),
        F.max("delay_days").alias("max_delay"),
        F.count("payment_id").alias("total_payments"),
        late.alias("late_count"),
        total.alias("total_paid_usd"),
    ]


def with_late_ratio(metrics: DataFrame) -> DataFrame:
    return metrics.withColumn("late_ratio", ratio("late_count", "total_payments"))


def customer_metrics(enriched: DataFrame, rules: str = "elapsed") -> DataFrame:
    """Metrics from payments already enriched under ``rules``.

    ``elapsed`` drops payments without a customer; ``calendar`` keeps them as a NULL group.
    """
    if rules == "elapsed":
        enriched = enriched.where(F.col("customer_id").isNotNull())
    agg = enriched.groupBy("customer_id").agg(*metric_aggregates(rules))
    return with_late_ratio(agg).select("customer_id", *METRIC_COLUMNS)


def metrics_for(payments: DataFrame, rules: str = "elapsed") -> DataFrame:
    """Per-customer metrics of raw payments under either rule set."""
    return customer_metrics(enrich(payments, rules), rules)


def customer_metrics_elapsed(payments: DataFrame) -> DataFrame:
    return customer_metrics(enrich(payments, "elapsed"), "elapsed")


def customer_metrics_calendar(payments: DataFrame) -> DataFrame:
    return customer_metrics(enrich(payments, "calendar"), "calendar")
