"""Live daily cash flow: totals per day of payment, kept current as deliveries arrive.

A day closes once a payment from eight days later has been seen. What still arrives for it
is late and counted apart instead of being dropped. Each micro-batch adds its own totals
beside those before; it reads of earlier ones only what it needs: the latest payment of
each delivery and the messages that counted for days still open. A micro-batch that comes
again after a failure replaces what it wrote.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylake.functions.expressions import amount_usd, money_sum
from paylake.sources.events import parse_payment_events
from paylake.sources.store import path_exists

OPEN_DAYS = 8  # a day closes with the first payment so many days later

_CLOCK = "batch long, latest date, batch_id long"
_COUNTED = "day date, message string, batch_id long"
_TOTALS = "day date, payments long, usd double, late_payments long, late_usd double, batch_id long"


def _read(spark: SparkSession, path: str, part: str, schema: str) -> DataFrame:
    where = os.path.join(path, part)
    return spark.read.schema(schema).parquet(where) if path_exists(spark, where) else spark.createDataFrame([], schema)


class CashflowKeeper:
    """``foreachBatch`` function that adds a micro-batch of payment messages to the totals under ``path``."""

    def __init__(self, path: str):
        self.path = path

    def _write(self, df: DataFrame, part: str, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.path, part, f"batch_id={batch_id}"))

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        if "batch" not in rows.columns:  # then each micro-batch is a delivery
            rows = rows.withColumn("batch", F.lit(batch_id).cast("long"))
        rows = (rows.where("paid_at IS NOT NULL")
                .select("batch", F.to_date("paid_at").alias("day"), F.sha2("value", 256).alias("message"), amount_usd().alias("usd"))
                .persist(StorageLevel.MEMORY_AND_DISK))
        try:
            self._write(rows.groupBy("batch").agg(F.max("day").alias("latest")), "clock", batch_id)
            before = F.max("latest").over(Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1))  # one row per delivery
            clock = _read(spark, self.path, "clock", _CLOCK).where(F.col("batch_id") <= batch_id).withColumn("before", before)
            known = clock.where(F.col("batch_id") == batch_id).select("batch", "before")
            first_open = F.date_sub(F.min("before"), OPEN_DAYS - 1)
            since = known.agg(F.when(F.count("before") == F.count(F.lit(1)), first_open)).first()[0]
            marked = rows.join(known, "batch").withColumn("late", F.coalesce(F.date_add("day", OPEN_DAYS) <= F.col("before"), F.lit(False)))
            counted = _read(spark, self.path, "counted", _COUNTED).where(F.col("batch_id") < batch_id)
            if since:
                counted = counted.where(F.col("day") >= F.lit(since))
            new = marked.where("NOT late").dropDuplicates(["day", "message"]).join(counted, ["day", "message"], "left_anti")
            self._write(new.select("day", "message"), "counted", batch_id)
            self._write(new.select("day", "usd", "late").unionByName(marked.where("late").select("day", "usd", "late")).groupBy("day").agg(
                F.count_if(~F.col("late")).alias("payments"), money_sum(F.when(~F.col("late"), F.col("usd"))).alias("usd"),
                F.count_if("late").alias("late_payments"), money_sum(F.when(F.col("late"), F.col("usd"))).alias("late_usd")), "totals", batch_id)
        finally:
            rows.unpersist()


def start_live_cashflow(messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the daily totals under ``path`` current from a stream of payment messages.

    Messages may carry the number of their delivery as ``batch``; without it, each
    micro-batch counts as one. Re-sent messages count once unless they are late.
    """
    keep = [c for c in ("batch", "value") if c in messages.columns]
    w = parse_payment_events(messages, keep).writeStream.foreachBatch(CashflowKeeper(path)).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def read_live_cashflow(spark: SparkSession, path: str) -> DataFrame:
    """Per ``day``: payments on time and late, their USD totals, and the delivery that closed it (NULL if open)."""
    days = _read(spark, path, "totals", _TOTALS).groupBy("day").agg(
        F.sum("payments").alias("payments"), F.coalesce(money_sum("usd"), F.lit(0.0)).alias("total_usd"),
        F.sum("late_payments").alias("late_payments"), F.coalesce(money_sum("late_usd"), F.lit(0.0)).alias("late_usd"))
    closing = _read(spark, path, "clock", _CLOCK).select(F.date_sub("latest", OPEN_DAYS).alias("day"), "batch", F.lit(False).alias("is_day"))
    # From the last day back: the lowest delivery so far is the first that reached the day's end and a week.
    back = Window.orderBy(F.desc("day"), "is_day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumns({"batch": F.lit(None).cast("long"), "is_day": F.lit(True)}).unionByName(closing, allowMissingColumns=True)
            .withColumn("closed_by", F.min("batch").over(back)).where("is_day")
            .select("day", "payments", "total_usd", "late_payments", "late_usd", "closed_by"))
