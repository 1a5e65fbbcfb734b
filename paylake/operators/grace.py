"""Personal grace periods: each payment judged against its customer's mean delay.

The mean comes from a per-customer aggregate joined back on ``customer_id``. The
aggregate is one row per customer, so adaptive execution broadcasts it when its
measured size is small. Otherwise a sort-merge join runs; customers passed as
``hot_customers`` (for example one with a third of the rows) have their payments
salted over many tasks (see ``operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylake.functions.schemas import ENRICHED_CALENDAR_COLUMNS, ENRICHED_CONTRACT_SCHEMA, PAYMENT_COLUMNS
from paylake.operators.enrich import enrich
from paylake.operators.metrics import customer_metrics
from paylake.operators.skew import salted_join

GRACE_ELAPSED_COLUMNS = [
    *PAYMENT_COLUMNS,
    "delay_days",
    "is_late",
    "amount_usd",
    "grace_days",
    "custom_due_date",
    "is_late_post_grace",
]


def with_elapsed_grace(enriched: DataFrame, metrics: DataFrame, how: str = "left",
                       hot_customers: DataFrame | None = None) -> DataFrame:
    """Payments joined to their customers' ``metrics``, with grace days, due date and flag.

    Other columns of ``metrics`` come along; an inner join keeps only its customers.
    """
    joined = salted_join(enriched, metrics.withColumnRenamed("avg_delay", "_mean_delay"), "customer_id", how, hot_customers)
    grace = F.bround(F.coalesce(F.col("_mean_delay"), F.lit(0.0)), 0).cast("long")
    custom_due = F.col("due_date") + F.make_dt_interval(grace.cast("int"))
    return joined.withColumns({"grace_days": grace, "custom_due_date": custom_due}).withColumn(
        "is_late_post_grace", F.coalesce(F.col("paid_at") > F.col("custom_due_date"), F.lit(False)))


def grace_elapsed(payments: DataFrame, metrics: DataFrame | None = None,
                  rates: dict[str, float] | None = None, hot_customers: DataFrame | None = None) -> DataFrame:
    """Every payment with delay, USD amount, grace days and the post-grace flag.

    ``grace_days`` is the customer's mean elapsed delay rounded half to even (0 for a
    payment without a customer); the payment is late after grace when paid after
    ``due_date + grace_days``. With ``hot_customers`` the join to the per-customer
    means is salted for those customers (see ``operators.skew``).
    """
    enriched = enrich(payments, "elapsed", rates)
    if metrics is None:
        metrics = customer_metrics(enriched, "elapsed")
    means = metrics.select("customer_id", "avg_delay")
    return with_elapsed_grace(enriched, means, "left", hot_customers).select(*GRACE_ELAPSED_COLUMNS)


def with_calendar_grace(enriched_with_metrics: DataFrame) -> DataFrame:
    """Derive the date-valued personal due date and the 0/1 post-grace flag."""
    custom_due = F.date_add(F.to_date("due_date"), F.col("avg_delay").cast("int"))
    late = F.when(F.to_date("paid_at") > F.col("custom_due_date"), 1).otherwise(0)
    return enriched_with_metrics.withColumn("custom_due_date", custom_due).withColumn(
        "is_late_post_grace", late
    )


def enrich_calendar(payments: DataFrame, rates: dict[str, float] | None = None,
                    metrics: DataFrame | None = None, hot_customers: DataFrame | None = None) -> DataFrame:
    """Calendar enrichment of a bounded table: row columns, six metrics, grace.

    Payments without a customer drop out; metrics cover the customer's whole table.
    With ``hot_customers`` the join to the metrics is salted for those customers.
    """
    enriched = enrich(payments.where(F.col("customer_id").isNotNull()), "calendar", rates)
    if metrics is None:
        metrics = customer_metrics(enriched, "calendar")
    joined = salted_join(enriched, metrics, "customer_id", "inner", hot_customers)
    return with_calendar_grace(joined).select(*ENRICHED_CALENDAR_COLUMNS)


def grace_calendar(payments: DataFrame) -> DataFrame:
    """Calendar mean delay per payment, the date-valued due date and 0/1 flag."""
    return enrich_calendar(payments).select(
        "payment_id", "customer_id", "due_date", "paid_at", "avg_delay", "custom_due_date",
        "is_late_post_grace",
    )


def to_enriched_contract(enriched_calendar: DataFrame) -> DataFrame:
    """Narrow calendar-enriched payments to the declared 14-column silver record."""
    return enriched_calendar.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENRICHED_CONTRACT_SCHEMA.fields]
    )


def grace(payments: DataFrame, rules: str = "elapsed") -> DataFrame:
    """Grace-period enrichment under either rule set."""
    return grace_elapsed(payments) if rules == "elapsed" else enrich_calendar(payments)
