"""Customers over time: their data as it was when a bill was issued, and how long they stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def payments_customer_as_of(payments: DataFrame, entries: DataFrame) -> DataFrame:
    """Each payment with the name and email that its customer had when the bill was issued.

    ``entries`` are customers from saved lists with ``snapshot_id``, ``written_at`` and their
    ``position`` in the list, and are read twice. The latest list written by then that holds
    the customer counts, and of several entries in it the last, NULLs included. Payments
    and lists share one timeline per customer, cut by the hour: an hour opens with the last
    entry of the hours before it, so a customer with very many payments is spread out.
    """
    last = (entries.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "snapshot_id", "written_at")
            .agg(F.max_by(F.struct("name", "email"), "position").alias("said")))
    known = last.select("customer_id", F.col("written_at").alias("at"), F.lit(None).cast("string").alias("payment_id"),
                        F.struct("snapshot_id", "said.name", "said.email").alias("entry"))
    issued = payments.select("customer_id", F.col("created_at").alias("at"), "payment_id")
    dated = F.col("customer_id").isNotNull() & F.col("at").isNotNull()
    bills = issued.where(dated).withColumn("entry", F.lit(None).cast(known.schema["entry"].dataType))
    line = (known.withColumn("is_bill", F.lit(False)).unionByName(bills.withColumn("is_bill", F.lit(True)))
            .withColumn("hour", F.struct(F.to_date("at").alias("day"), F.hour("at").alias("hour"))))

    hours = line.groupBy("customer_id", "hour").agg(F.max_by("entry", F.when(~F.col("is_bill"), F.struct("at", "entry.snapshot_id"))).alias("entry"))
    before = Window.partitionBy("customer_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = hours.select("customer_id", "hour", F.last("entry", ignorenulls=True).over(before).alias("opening"))
    within = Window.partitionBy("customer_id", "hour").orderBy("at", "is_bill", "entry.snapshot_id").rowsBetween(Window.unboundedPreceding, 0)
    found = (line.withColumn("entry", F.last("entry", ignorenulls=True).over(within)).where("is_bill").join(opening, ["customer_id", "hour"])
             .withColumn("entry", F.coalesce("entry", "opening")))
    columns = ["payment_id", "customer_id", F.col("at").alias("created_at")]
    undated = issued.where(~F.coalesce(dated, F.lit(False))).select(*columns, F.lit(None).cast("long").alias("snapshot_id"),
                                                                    *(F.lit(None).cast("string").alias(c) for c in ("name", "email")))
    return found.select(*columns, "entry.*").unionByName(undated)


def customer_retention(payments: DataFrame) -> DataFrame:
    """How many customers who first paid in the same month pay again in each later month.

    The first shuffle carries each customer's distinct months, a few dozen at most, so
    neither repeated rows nor a customer with very many payments weigh on it.
    """
    month = F.year("paid_at") * 12 + F.month("paid_at") - 1
    active = (payments.where("customer_id IS NOT NULL AND paid_at IS NOT NULL").groupBy("customer_id")
              .agg(F.collect_set(month).alias("months")).withColumn("first", F.array_min("months")))
    counts = (active.select("first", F.explode("months").alias("month")).groupBy("first", "month")
              .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("month") == F.col("first"), F.col("active_customers"))).over(Window.partitionBy("first"))
    return (counts.withColumn("cohort_size", size)
            .select(F.date_format(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)), "yyyy-MM").alias("cohort"),
                    (F.col("month") - F.col("first")).alias("months_since"), "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))
