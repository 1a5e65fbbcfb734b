"""Customer-file maintenance: merge topic announcements into the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.schemas import CUSTOMER_COLUMNS


def latest_announcements(parsed_events: DataFrame) -> DataFrame:
    """Per customer_id, the four fields of its latest message.

    Latest means the highest ``(timestamp, partition, offset)``; re-deliveries carry the
    same fields, so the result does not depend on them or on arrival order. A single
    ``max`` over a struct keeps this a partial aggregation.
    """
    key = F.struct("timestamp", "partition", "offset", *[F.col(c) for c in CUSTOMER_COLUMNS[1:]])
    return (parsed_events.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id").agg(F.max(key).alias("_latest")))


def merge_customers(current: DataFrame, parsed_events: DataFrame) -> DataFrame:
    """Upsert: announced customers take their latest values (NULLs included), others stay."""
    latest = latest_announcements(parsed_events)
    merged = current.select(*CUSTOMER_COLUMNS).join(latest, "customer_id", "full_outer")
    has_update = F.col("_latest").isNotNull()
    return merged.select(
        "customer_id",
        *[F.when(has_update, F.col(f"_latest.{c}")).otherwise(F.col(c)).alias(c) for c in CUSTOMER_COLUMNS[1:]],
    )


def customer_changes(entries: DataFrame) -> DataFrame:
    """Customers whose name or email differs from the nearest earlier saved list that holds them.

    ``entries`` are list entries with their list's ``snapshot_id`` and ``written_at`` and
    their ``position``; of a customer's entries in one list the last counts.
    """
    last = (entries.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "snapshot_id", "written_at")
            .agg(F.max_by(F.struct("name", "email"), "position").alias("now")))
    lists = Window.partitionBy("customer_id").orderBy("written_at", "snapshot_id")
    return (last.withColumn("before", F.lag("now").over(lists)).where("before IS NOT NULL AND NOT (now <=> before)")
            .select("customer_id", "snapshot_id", "written_at", F.col("before.name").alias("previous_name"), "now.name",
                    F.col("before.email").alias("previous_email"), "now.email"))
