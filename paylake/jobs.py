"""Ready-to-run jobs over a lake folder holding one ``<name>.parquet`` per table.

Each job takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and
returns a DataFrame. Jobs that store output (published tables, CSV or JSON folders,
bronze and silver layers) write under a fresh folder inside the session's
``spark.checkpoint.dir`` and return what they read back from storage.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession

from paylake.functions.rules import DEFAULT_AS_OF
from paylake.functions.schemas import CUSTOMER_COLUMNS
from paylake.operators import customers as customer_tables
from paylake.operators import cashflow, churn, duplicates, enrich, grace, history, lateness, metrics, profiles, quality, reports, risk, skew
from paylake.plans import batch
from paylake.session import ensure_checkpoint_dir, new_work_dir
from paylake.sources import events as ev
from paylake.sources import files
from paylake.sources import store as published
from paylake.sources.tables import load_table


CUSTOMER_BUCKETS = 16
RISK_CUT_OFF = dt.datetime(2025, 7, 1)


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "payments")


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "customers")


def _per_customer(spark: SparkSession, payments: DataFrame, rules: str) -> tuple[DataFrame, DataFrame | None]:
    """Per-customer metrics, checkpointed to shared storage, and the hot customers among them.

    The checkpoint cuts the lineage before the big join and makes reading the hot
    customers (those with more payments than a task should hold) a small job over stored metrics.
    """
    ensure_checkpoint_dir(spark)
    per_customer = metrics.metrics_for(payments, rules).checkpoint(eager=True)
    return per_customer, skew.hot_keys(per_customer, "customer_id", "total_payments")


def _grace_elapsed(spark: SparkSession, payments: DataFrame) -> DataFrame:
    per_customer, hot = _per_customer(spark, payments, "elapsed")
    return grace.grace_elapsed(payments, per_customer, hot_customers=hot)


def _enrich_calendar(spark: SparkSession, payments: DataFrame) -> DataFrame:
    per_customer, hot = _per_customer(spark, payments, "calendar")
    return grace.enrich_calendar(payments, metrics=per_customer, hot_customers=hot)


def _known_grace_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    payments = _payments(spark, data_dir)
    per_customer, hot = _per_customer(spark, payments, "elapsed")
    return reports.known_grace_payments(payments, per_customer, _customers(spark, data_dir), hot)


def _bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment messages parsed as the bronze layer holds them."""
    return ev.parse_payment_events(load_table(spark, data_dir, "payment_events"))


# Row-level enrichment -----------------------------------------------------------------

def delay_elapsed(spark, data_dir):
    return enrich.delay_elapsed(_payments(spark, data_dir))


def delay_calendar(spark, data_dir):
    return enrich.delay_calendar(_payments(spark, data_dir))


def convert_to_usd(spark, data_dir):
    return enrich.convert_to_usd(_payments(spark, data_dir))


def rule_set_diff(spark, data_dir):
    return enrich.rule_set_diff(_payments(spark, data_dir))


# Per-customer tables ------------------------------------------------------------------

def customer_metrics_elapsed(spark, data_dir):
    return metrics.customer_metrics_elapsed(_payments(spark, data_dir))


def customer_metrics_calendar(spark, data_dir):
    return metrics.customer_metrics_calendar(_payments(spark, data_dir))


def grace_elapsed(spark, data_dir):
    return _grace_elapsed(spark, _payments(spark, data_dir))


def grace_calendar(spark, data_dir):
    return _enrich_calendar(spark, _payments(spark, data_dir)).select(
        "payment_id", "customer_id", "due_date", "paid_at", "avg_delay", "custom_due_date", "is_late_post_grace")


def enrich_calendar(spark, data_dir):
    return _enrich_calendar(spark, _payments(spark, data_dir))


def churn_elapsed(spark, data_dir):
    return churn.churn_elapsed(_payments(spark, data_dir), DEFAULT_AS_OF)


def churn_calendar(spark, data_dir):
    return churn.churn_calendar(_payments(spark, data_dir), DEFAULT_AS_OF)


def profile_elapsed(spark, data_dir):
    return profiles.profile_elapsed(_payments(spark, data_dir))


def profile_calendar(spark, data_dir):
    return profiles.profile_calendar(_payments(spark, data_dir))


def top_channel(spark, data_dir):
    return profiles.top_channel(_payments(spark, data_dir))


def daily_cashflow(spark, data_dir):
    return cashflow.daily_cashflow(_payments(spark, data_dir))


def rolling_cashflow_elapsed(spark, data_dir):
    return cashflow.rolling_cashflow_elapsed(_payments(spark, data_dir))


def rolling_cashflow_calendar(spark, data_dir):
    return cashflow.rolling_cashflow_calendar(_payments(spark, data_dir))


# Reports ------------------------------------------------------------------------------

def monthly_revenue(spark, data_dir):
    return reports.monthly_revenue(enrich.with_amount_usd(_payments(spark, data_dir)))


def top_customers(spark, data_dir):
    return reports.top_customers(metrics.customer_metrics_elapsed(_payments(spark, data_dir)),
                                 _customers(spark, data_dir))


def churn_watchlist(spark, data_dir):
    return reports.churn_watchlist(churn.churn_elapsed(_payments(spark, data_dir), DEFAULT_AS_OF),
                                   _customers(spark, data_dir))


def customer_delay_report(spark, data_dir):
    return reports.customer_delay_report(metrics.customer_metrics_elapsed(_payments(spark, data_dir)),
                                         _customers(spark, data_dir))


def late_after_grace(spark, data_dir):
    return reports.late_after_grace(_known_grace_payments(spark, data_dir))


def payer_segments(spark, data_dir):
    return reports.payer_segments(metrics.customer_metrics_elapsed(_payments(spark, data_dir)))


def most_delayed_payments(spark, data_dir):
    return reports.most_delayed_payments(_known_grace_payments(spark, data_dir))


def receivables_aging(spark, data_dir):
    return reports.receivables_aging(quality.latest_payment_versions(_payments(spark, data_dir)), DEFAULT_AS_OF)


def latest_payment_versions(spark, data_dir):
    return quality.latest_payment_versions(_payments(spark, data_dir))


def customer_overview(spark, data_dir):
    return reports.customer_overview(_payments(spark, data_dir), _customers(spark, data_dir), DEFAULT_AS_OF)


def orphan_payments(spark, data_dir):
    ensure_checkpoint_dir(spark)
    return reports.orphan_payments(_payments(spark, data_dir), _customers(spark, data_dir))


def payment_quality_counts(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "payments.parquet"))
    return quality.payment_quality_counts(raw, _customers(spark, data_dir))


# Pipelines and stored tables ---------------------------------------------------------

def run_etl(spark, data_dir):
    ensure_checkpoint_dir(spark)
    out = new_work_dir(spark, "etl")
    return batch.run_etl(spark, _payments(spark, data_dir), _customers(spark, data_dir), out)


def build_tables(spark, data_dir):
    """Shape and totals of the six elapsed tables, which are built but not published."""
    ensure_checkpoint_dir(spark)
    return batch.summarize_tables(batch.build_tables(_payments(spark, data_dir), _customers(spark, data_dir)))


def _published(spark: SparkSession, data_dir: str, label: str) -> str:
    ensure_checkpoint_dir(spark)
    out = new_work_dir(spark, label)
    batch.run_etl(spark, _payments(spark, data_dir), _customers(spark, data_dir), out)
    return out


def report_suite(spark, data_dir, store: str | None = None):
    """The seven reports over the tables published in ``store``; without it they are built first."""
    return batch.run_reports(spark, store or _published(spark, data_dir, "reports"))


def publish_tables(spark, data_dir):
    out = new_work_dir(spark, "publish")
    bundle = {"customers": _customers(spark, data_dir), "payments": _payments(spark, data_dir)}
    return published.publish_tables(spark, bundle, out)


def run_sql(spark, data_dir, query: str | None = None, store: str | None = None):
    """Spark SQL over the tables published in ``store``; by default the monthly revenue report."""
    store = store or _published(spark, data_dir, "sql")
    query = query or (
        "SELECT date_format(paid_at, 'yyyy-MM') AS month, "
        "CAST(SUM(CAST(amount_usd AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue "
        "FROM payments WHERE status = 'completed' GROUP BY 1 ORDER BY 1 NULLS FIRST"
    )
    return published.run_sql(spark, store, batch.ELAPSED_TABLES, query)


def _latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return quality.latest_payment_versions(_payments(spark, data_dir)).checkpoint(eager=True)


def latest_version_reports(spark, data_dir):
    """The seven reports by name, each in its own form, over the latest version of every payment."""
    return reports.report_suite(batch.build_tables(_latest_versions(spark, data_dir), _customers(spark, data_dir)))


def deduplicated_reports(spark, data_dir):
    """What the seven reports say of all exported rows, beside what they say of latest versions."""
    latest, customers = _latest_versions(spark, data_dir), _customers(spark, data_dir)
    return reports.compare_reports(batch.build_tables(_payments(spark, data_dir), customers),
                                   batch.build_tables(latest, customers))


def cashflow_forecast(spark, data_dir):
    return cashflow.cashflow_forecast(_latest_versions(spark, data_dir), DEFAULT_AS_OF)


def merge_payments(spark, data_dir):
    """The payment table after merging the payment topic into it."""
    out = new_work_dir(spark, "payment-table")
    published.write_version(_payments(spark, data_dir), out, "payments")
    return batch.merge_payments(spark, out, _bronze(spark, data_dir))


def compact_bronze(spark, data_dir):
    out = new_work_dir(spark, "compacted")
    bronze = batch.write_bronze(load_table(spark, data_dir, "payment_events"), os.path.join(out, "bronze"))
    return batch.compact_bronze(spark, bronze, os.path.join(out, "by-day"))


def customer_snapshot_diff(spark, data_dir):
    return customer_tables.customer_changes(ev.customers_from_json_arrays(
        load_table(spark, data_dir, "customer_snapshots"), keep=["snapshot_id", "written_at"]))


def payments_customer_as_of(spark, data_dir):
    """Each payment with its customer's name and email of the time; lists that cannot be read are named in the log."""
    ensure_checkpoint_dir(spark)
    lists = load_table(spark, data_dir, "customer_snapshots")
    for row in ev.unreadable_lists(lists).select("snapshot_id").toLocalIterator():
        logging.getLogger(__name__).warning("customer list %s cannot be read", row.snapshot_id)
    entries = ev.customers_from_json_arrays(lists, keep=["snapshot_id", "written_at"]).checkpoint(eager=True)
    return history.payments_customer_as_of(_payments(spark, data_dir), entries)


def duplicate_customers(spark, data_dir):
    ensure_checkpoint_dir(spark)
    return duplicates.duplicate_customers(_customers(spark, data_dir))


def customer_retention(spark, data_dir):
    return history.customer_retention(_payments(spark, data_dir))


def late_payment_risk(spark, data_dir, cut_off=RISK_CUT_OFF):
    """Learns from payments made before ``cut_off`` how likely each later one is to be late; logs the model's error."""
    out, payments = new_work_dir(spark, "late-risk"), _payments(spark, data_dir)
    risk.learn_late_risk(payments, cut_off, out)
    risk.late_payment_risk(spark, payments, cut_off, out).write.parquet(os.path.join(out, "risks"))
    risks = spark.read.parquet(os.path.join(out, "risks"))
    logging.getLogger(__name__).info("late payment risk: %s", risk.risk_error(risks).first())
    return risks


def restate_cashflow(spark, data_dir):
    """Days whose published cash flow changes once the payment topic is merged into the payment table."""
    out = new_work_dir(spark, "restated")
    payments = _payments(spark, data_dir)
    published.write_version(payments, out, "payments")
    batch.restate_cashflow(spark, out, payments)
    return batch.restate_cashflow(spark, out, batch.merge_payments(spark, out, _bronze(spark, data_dir)))


def stream_lateness(spark, data_dir):
    ensure_checkpoint_dir(spark)
    position = ["topic", "partition", "offset", "timestamp"]
    parsed = ev.parse_payment_events(load_table(spark, data_dir, "payment_events"), keep=position)
    return lateness.message_lateness(parsed.select(*position, "paid_at").checkpoint(eager=True))


def write_csv(spark, data_dir):
    out = new_work_dir(spark, "csv")
    files.write_csv(_customers(spark, data_dir), out, CUSTOMER_COLUMNS)
    text = files.read_text_csv(spark, out)
    return text.select(*CUSTOMER_COLUMNS)


def write_customers_json(spark, data_dir):
    out = new_work_dir(spark, "customers-json")
    files.append_customers_json(_customers(spark, data_dir), out)
    events = load_table(spark, data_dir, "customer_events")
    announced = events.where(ev._as_object(ev.value_text("value")).isNotNull())
    files.append_customers_json(ev.parse_customer_events(announced), out)
    return files.read_customers_json(spark, out)


def read_customers_json(spark, data_dir):
    return ev.customers_from_json_arrays(load_table(spark, data_dir, "customer_snapshots"))


def publish_events(spark, data_dir):
    out = new_work_dir(spark, "payment-topic")
    ev.send_payment_events(_payments(spark, data_dir), path=out)
    return spark.read.parquet(out).select("topic", "value")


def parse_payment_events(spark, data_dir):
    return _bronze(spark, data_dir)


def parse_customer_events(spark, data_dir):
    return ev.parse_customer_events(load_table(spark, data_dir, "customer_events"))


def enriched_contract(spark, data_dir):
    return grace.to_enriched_contract(_enrich_calendar(spark, _bronze(spark, data_dir)))


def quarantine_payment_events(spark, data_dir):
    out = new_work_dir(spark, "quarantine")
    ev.write_routed_payment_events(load_table(spark, data_dir, "payment_events"), out)
    return ev.read_quarantine(spark, out)


def upsert_customers(spark, data_dir):
    ensure_checkpoint_dir(spark)
    out = new_work_dir(spark, "customer-table")
    # The customer table is stored in hash buckets, so a merge replaces only the buckets
    # of announced customers.
    batch.write_bucketed_customers(_customers(spark, data_dir), out, "customers", CUSTOMER_BUCKETS)
    events = load_table(spark, data_dir, "customer_events")
    parsed = ev.parse_customer_events(events, keep=["timestamp", "partition", "offset"])
    return batch.upsert_customers(spark, out, parsed, buckets=CUSTOMER_BUCKETS)


def backfill_silver(spark, data_dir):
    ensure_checkpoint_dir(spark)
    out = new_work_dir(spark, "lake")
    bronze = batch.write_bronze(load_table(spark, data_dir, "payment_events"), os.path.join(out, "bronze"))
    return batch.backfill_silver(spark, bronze, os.path.join(out, "silver"))


def lake_churn_calendar(spark, data_dir):
    return churn.churn_calendar(_bronze(spark, data_dir), DEFAULT_AS_OF)


def lake_cashflow_calendar(spark, data_dir):
    return cashflow.rolling_cashflow_calendar(_bronze(spark, data_dir))


def lake_profile_calendar(spark, data_dir):
    return profiles.profile_calendar(_bronze(spark, data_dir))


# Synthesis ----------------------------------------------------------------------------

def synthesize_customers(spark, data_dir, n: int | None = None, seed: int = 42):
    """As many stand-in customers as the customer file holds (or ``n``)."""
    from paylake.operators import synth

    existing = _customers(spark, data_dir)
    n = existing.count() if n is None else n
    return synth.synthesize_customers(spark, n, seed, DEFAULT_AS_OF, existing)


def synthesize_payments(spark, data_dir, n: int | None = None, seed: int = 42):
    """Ten stand-in payments per customer of the customer file (or ``n``)."""
    from paylake.operators import synth

    ensure_checkpoint_dir(spark)
    customers = _customers(spark, data_dir)
    n = 10 * customers.count() if n is None else n
    return synth.synthesize_payments(spark, customers, n, seed, DEFAULT_AS_OF)


__all__ = [name for name in dir() if not name.startswith("_")]
