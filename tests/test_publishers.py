"""Publishing tables and messages, the silver record, and the added cleaning/aging reports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from paylake.functions.schemas import ENRICHED_CONTRACT_SCHEMA
from paylake.operators import grace, quality, reports
from paylake.sources import events as ev
from paylake.sources import store
from paylake.sources.tables import load_customers, load_payments

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver", "preferTimestampNTZ": "true",
         "pushDownPredicate": "false"}


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_publish_to_jdbc_replaces(spark, small_dir):
    root = tempfile.mkdtemp(prefix="paylake-pub-")
    url = f"jdbc:derby:{os.path.join(root, 'db')};create=true"
    customers = load_customers(spark, f"{small_dir}/customers.parquet")
    store.publish_to_jdbc(spark, {"customers": customers}, url, DERBY)
    counts = store.publish_to_jdbc(spark, {"customers": customers}, url, DERBY).collect()
    assert [(r.table_name, r.row_count) for r in counts] == [("customers", customers.count())]
    assert same_rows(spark.read.jdbc(url, "customers", properties=DERBY), customers)


def test_publish_to_catalog_replaces(spark, small_dir):
    customers = load_customers(spark, f"{small_dir}/customers.parquet")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS paylake_test LOCATION '{tempfile.mkdtemp(prefix='paylake-db-')}'")
    store.publish_to_catalog(spark, {"customers": customers}, "paylake_test")
    counts = store.publish_to_catalog(spark, {"customers": customers}, "paylake_test").collect()
    assert counts[0].row_count == customers.count()


def test_enriched_contract_types(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/payment_events.parquet")
    out = grace.to_enriched_contract(grace.enrich_calendar(ev.parse_payment_events(events)))
    assert out.schema == ENRICHED_CONTRACT_SCHEMA or [f.dataType for f in out.schema.fields] == \
        [f.dataType for f in ENRICHED_CONTRACT_SCHEMA.fields]


def test_latest_versions_keep_one_row_per_payment(spark, odd_dir):
    payments = load_payments(spark, f"{odd_dir}/payments.parquet")
    latest = quality.latest_payment_versions(payments)
    assert latest.count() == payments.select("payment_id").distinct().count()
    assert latest.exceptAll(payments).count() == 0
    latest_paid = payments.groupBy("payment_id").agg(F.max("paid_at").alias("m"))
    assert latest.join(latest_paid, "payment_id").where(~F.col("paid_at").eqNullSafe(F.col("m"))).count() == 0


def test_aging_buckets_cover_open_payments(spark, odd_dir):
    payments = load_payments(spark, f"{odd_dir}/payments.parquet")
    as_of = dt.datetime(2026, 1, 1)
    rows = reports.receivables_aging(payments, as_of).collect()
    assert [r.bucket for r in rows] == ["not_due", "0-30", "31-60", "61-90", "90+"]
    open_count = payments.where(F.col("paid_at").isNull() | (F.col("paid_at") > F.lit("2026-01-01").cast("timestamp_ntz"))).count()
    assert sum(r.open_payments for r in rows) == open_count
