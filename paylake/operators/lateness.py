"""How late payment messages arrive against the payment times they carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylake.functions.expressions import MICROS_PER_DAY, ntz_literal

OFFSETS_PER_BLOCK = 1_000_000


def _seconds(micros: Column) -> Column:
    return micros / F.lit(1e6)


def message_lateness(messages: DataFrame) -> DataFrame:
    """Per topic partition and UTC day: messages, and how far payment times fall behind.

    ``lag`` is the message's timestamp less its ``paid_at``; ``behind`` is how long
    ``paid_at`` lies before the latest one at any lower offset of the topic partition. The
    running maximum goes by blocks of offsets, so no task sees a whole topic partition.
    ``messages`` (topic, partition, offset, timestamp, paid_at) is read twice; store it first.
    """
    since_epoch = (F.col("paid_at") - ntz_literal("1970-01-01 00:00:00")).cast("decimal(20,6)")
    block = ["topic", "partition", "block"]
    timed = messages.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("sent"),
                            (since_epoch * 1_000_000).cast("long").alias("paid"),
                            F.floor(F.col("offset") / OFFSETS_PER_BLOCK).alias("block"))
    before = Window.partitionBy("topic", "partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (timed.groupBy(*block).agg(F.max("paid").alias("latest"))
              .select(*block, F.max("latest").over(before).alias("earlier")))
    lower = Window.partitionBy(*block).orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("earlier", F.max("paid").over(lower), "paid")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("sent") / MICROS_PER_DAY).cast("int"))
    late = timed.join(blocks, block).select("topic", "partition", day.alias("day"), "paid", (F.col("sent") - F.col("paid")).alias("lag"),
                                            F.when(F.col("paid").isNotNull(), latest - F.col("paid")).alias("behind"))
    return late.groupBy("topic", "partition", "day").agg(
        F.count(F.lit(1)).alias("messages"), F.count("paid").alias("timed_messages"),
        *[_seconds(f(c)).alias(f"{name}_{c}") for c in ("lag", "behind")
          for name, f in (("p99", lambda c: F.percentile_approx(c, 0.99, 20_000)), ("max", F.max))])
