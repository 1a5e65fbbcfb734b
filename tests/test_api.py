"""Public entry points: the table bundle, rule-set dispatchers and routed bronze."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from paylake.operators import cashflow, churn, grace, metrics, profiles
from paylake.plans import batch
from paylake.sources import events as ev
from paylake.sources.tables import load_customers, load_payments


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bundle_matches_published_counts(spark, small_dir):
    payments = load_payments(spark, f"{small_dir}/payments.parquet")
    customers = load_customers(spark, f"{small_dir}/customers.parquet")
    bundle = batch.build_tables(payments, customers)
    counts = {r.table_name: r.row_count
              for r in batch.run_etl(spark, payments, customers, tempfile.mkdtemp(prefix="paylake-api-")).collect()}
    assert {name: df.count() for name, df in bundle.items()} == counts


def test_dispatchers_pick_the_rule_set(spark, small_dir):
    payments = load_payments(spark, f"{small_dir}/payments.parquet")
    assert same_rows(metrics.metrics_for(payments, "calendar"), metrics.customer_metrics_calendar(payments))
    assert same_rows(churn.churn(payments, "calendar"), churn.churn_calendar(payments))
    assert same_rows(profiles.profile(payments, "elapsed"), profiles.profile_elapsed(payments))
    assert same_rows(cashflow.rolling_cashflow(payments, "calendar"), cashflow.rolling_cashflow_calendar(payments))
    assert same_rows(grace.grace(payments, "elapsed"), grace.grace_elapsed(payments))


def test_routed_bronze_holds_the_good_messages(spark, small_dir):
    events = spark.read.parquet(f"{small_dir}/payment_events.parquet")
    root = tempfile.mkdtemp(prefix="paylake-api-")
    ev.write_routed_payment_events(events, root)
    good = ev.read_routed_bronze(spark, root)
    bad = ev.read_quarantine(spark, root)
    assert good.count() + bad.count() == events.count()
    assert bad.where(F.col("reason").isNull()).count() == 0
