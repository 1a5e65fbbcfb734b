"""Batch pipelines: the elapsed table bundle, its publication, silver restatement and
customer upserts.

Intermediate results are cut at written tables rather than cached: each derived table
reads the stored enriched payments, so a lost executor re-reads a file instead of
recomputing the whole lineage, and no step needs the data to fit in memory.
"""

from __future__ import annotations

import datetime as _dt
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from paylake.functions.expressions import money_sum
from paylake.functions.rules import DEFAULT_AS_OF
from paylake.functions.schemas import CUSTOMER_COLUMNS, PAYMENT_SCHEMA
from paylake.operators.cashflow import changed_days, daily_totals, rolling_cashflow_elapsed
from paylake.operators.churn import churn_elapsed
from paylake.operators.customers import merge_customers
from paylake.operators.enrich import enrich
from paylake.operators.grace import enrich_calendar, grace_elapsed
from paylake.operators.metrics import customer_metrics
from paylake.operators.profiles import profile_elapsed
from paylake.operators.quality import latest_payment_versions
from paylake.operators.reports import report_suite
from paylake.operators.skew import hot_keys
from paylake.sources.events import parse_payment_events
from paylake.sources.store import path_exists, read_table, read_version, row_counts, write_table, write_version

ELAPSED_TABLES = ["payments", "customers", "metrics", "churn", "profiles", "forecast"]


def build_tables(payments: DataFrame, customers: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF,
                 keep: Callable[[str, DataFrame], DataFrame] | None = None) -> dict[str, DataFrame]:
    """The six elapsed tables under their names, derived from one enriched payments table.

    ``keep(name, df)`` holds the metrics and the enriched payments, from which the others
    derive, and returns what they read; by default it checkpoints them.
    """
    keep = keep or (lambda name, df: df.checkpoint(eager=True))
    metrics = keep("metrics", customer_metrics(enrich(payments, "elapsed"), "elapsed"))
    hot = hot_keys(metrics, "customer_id", "total_payments")
    enriched = keep("payments", grace_elapsed(payments, metrics, hot_customers=hot))
    return {
        "payments": enriched,
        "customers": customers.select(*CUSTOMER_COLUMNS),
        "metrics": metrics,
        "churn": churn_elapsed(enriched, as_of),
        "profiles": profile_elapsed(enriched),
        "forecast": rolling_cashflow_elapsed(enriched),
    }


def summarize_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per elapsed table: columns, rows, flagged rows and USD total (NULL where it has none)."""
    flags = {"payments": "is_late_post_grace", "churn": "potential_churn"}
    amounts = {"payments": "amount_usd", "metrics": "total_paid_usd", "forecast": "total_paid_usd"}
    parts = []
    for name, df in tables.items():
        flagged = F.count_if(F.col(flags[name])) if name in flags else F.lit(None).cast("long")
        total = F.coalesce(money_sum(amounts[name]), F.lit(0.0)) if name in amounts else F.lit(None).cast("double")
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"), flagged.alias("flagged_rows"), total.alias("total_usd"))
                     .select(F.lit(name).alias("table_name"), F.array(*map(F.lit, df.columns)).alias("column_names"),
                             "row_count", "flagged_rows", "total_usd"))
    return reduce(DataFrame.unionByName, parts)


def run_etl(spark: SparkSession, payments: DataFrame, customers: DataFrame, store: str,
            as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build and replace the six stored elapsed tables; return stored row counts."""
    def keep(name: str, df: DataFrame) -> DataFrame:
        write_table(df, store, name)
        return read_table(spark, store, name)

    tables = build_tables(payments, customers, as_of, keep)
    # The remaining tables are independent: submit their writes as concurrent jobs.
    derived = {name: df for name, df in tables.items() if name not in ("metrics", "payments")}
    with ThreadPoolExecutor(max_workers=len(derived)) as pool:
        for done in [pool.submit(write_table, df, store, name) for name, df in derived.items()]:
            done.result()
    return row_counts(spark, store, ELAPSED_TABLES)


def published_tables(spark: SparkSession, store: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, store, name) for name in ELAPSED_TABLES}


def run_reports(spark: SparkSession, store: str) -> DataFrame:
    """All seven reports over the stored tables as ``(report, row)`` with each row as JSON."""
    results = report_suite(published_tables(spark, store))
    parts = [
        df.select(F.lit(name).alias("report"), F.to_json(F.struct(*df.columns)).alias("row"))
        for name, df in results.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_bronze(events: DataFrame, bronze: str) -> str:
    """Batch ingest: parse a topic dump and replace the bronze folder."""
    parse_payment_events(events).write.mode("overwrite").parquet(bronze)
    return bronze


def backfill_silver(spark: SparkSession, bronze_path: str, silver_path: str) -> DataFrame:
    """Re-enrich all of bronze under the calendar rules and replace silver in full.

    The per-customer metrics are checkpointed first; the join to them is salted for
    customers with more payments than one task should hold.
    """
    bronze = spark.read.parquet(bronze_path)
    per_customer = customer_metrics(enrich(bronze, "calendar"), "calendar").checkpoint(eager=True)
    hot = hot_keys(per_customer, "customer_id", "total_payments")
    enrich_calendar(bronze, metrics=per_customer, hot_customers=hot).write.mode("overwrite").parquet(silver_path)
    return spark.read.parquet(silver_path)


def customer_bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64("customer_id"), F.lit(int(buckets))).cast("int")


def write_bucketed_customers(customers: DataFrame, store: str, name: str, buckets: int) -> str:
    """Store a customer table partitioned by a hash bucket of ``customer_id``."""
    path = os.path.join(store, name)
    (customers.select(*CUSTOMER_COLUMNS).withColumn("bucket", customer_bucket(buckets))
     .write.mode("overwrite").partitionBy("bucket").parquet(path))
    return path


def upsert_customers(spark: SparkSession, store: str, parsed_events: DataFrame,
                     name: str = "customers", buckets: int | None = None) -> DataFrame:
    """Merge announcements into the stored customer table and replace what changed.

    Unbucketed tables are replaced in full. A table written by
    ``write_bucketed_customers`` has only the buckets of announced customers read,
    merged and replaced (dynamic partition overwrite); the others stay untouched.
    The merged rows are checkpointed to the shared checkpoint folder first, so the
    overwrite does not read the files it replaces.
    """
    if not buckets:
        current = read_table(spark, store, name)
        merged = merge_customers(current, parsed_events).checkpoint(eager=True)
        write_table(merged, store, name)
        return read_table(spark, store, name)
    path = os.path.join(store, name)
    announced = parsed_events.where(F.col("customer_id").isNotNull())
    touched = [r.b for r in announced.select(customer_bucket(buckets).alias("b")).distinct().collect()]
    if touched:
        current = spark.read.parquet(path).where(F.col("bucket").isin(*touched)).select(*CUSTOMER_COLUMNS)
        merged = (merge_customers(current, announced).withColumn("bucket", customer_bucket(buckets))
                  .checkpoint(eager=True))
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(path))
    return spark.read.parquet(path).select(*CUSTOMER_COLUMNS)


def merge_payments(spark: SparkSession, store: str, parsed_events: DataFrame, name: str = "payments") -> DataFrame:
    """Bring a stored payment table up to date with streamed payments, one row per payment.

    Each payment keeps its latest version, stored or streamed. The result becomes a new
    version of the table, so merging the same messages again changes nothing.
    """
    announced = parsed_events.where(F.col("payment_id").isNotNull())
    write_version(latest_payment_versions(read_version(spark, store, name).unionByName(announced)), store, name)
    return read_version(spark, store, name)


def published_cashflow(spark: SparkSession, store: str, name: str = "daily_cashflow") -> DataFrame:
    """The stored daily totals in force: of each day what was written last."""
    latest = read_table(spark, store, name).groupBy("day").agg(F.max_by(F.struct("payments", "usd"), "restatement").alias("t"))
    return latest.select("day", "t.*").where("payments > 0")


def restate_cashflow(spark: SparkSession, store: str, payments: DataFrame, name: str = "daily_cashflow") -> DataFrame:
    """Bring the stored daily totals in line with ``payments`` and return each day whose figures changed.

    Only changed days are written, beside what is stored of them; a day without payments
    left gets 0 of them. So a crash changes nothing, and restating again finds no change.
    The first call stores all days.
    """
    path, changes = os.path.join(store, name), os.path.join(store, f"{name}_changes")
    number, published = 0, daily_totals(payments).limit(0)
    if path_exists(spark, path):
        number = spark.read.parquet(path).agg(F.max("restatement")).first()[0] + 1
        published = published_cashflow(spark, store, name)
    out = os.path.join(changes, f"restatement={number}")
    changed_days(published, daily_totals(payments)).write.mode("overwrite").parquet(out)
    changed = spark.read.parquet(out)
    (changed.select("day", F.col("restated_payments").alias("payments"), F.col("restated_usd").alias("usd"))
     .write.mode("overwrite").parquet(os.path.join(path, f"restatement={number}")))
    return changed


def compact_bronze(spark: SparkSession, bronze: str, compacted: str) -> DataFrame:
    """Rewrite bronze's small files as a layer partitioned by the year, month and day of payment.

    Rows are range-partitioned by payment time, so each task writes few days. A day, the unpaid
    rows and those of unreadable messages, however many, are shared by several tasks, as
    rows that are equal in all else follow in their place in the files.
    """
    paid = {part: getattr(F, part)("paid_at") for part in ("year", "month", "day")}
    rows = spark.read.schema(PAYMENT_SCHEMA).parquet(bronze).select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("place"))
    (rows.repartitionByRange("paid_at", "payment_id", "place").drop("place").withColumns(paid)
     .write.mode("overwrite").partitionBy(*paid).parquet(compacted))
    schema = StructType(PAYMENT_SCHEMA.fields + [StructField(part, IntegerType()) for part in paid])
    return spark.read.schema(schema).parquet(compacted)
