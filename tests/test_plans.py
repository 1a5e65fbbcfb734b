"""Physical plans: no Python evaluation, top-k for limited reports, pruned scans."""

from __future__ import annotations

import pytest

from paylake import jobs

BATCH_JOBS = ["delay_elapsed", "delay_calendar", "convert_to_usd", "rule_set_diff", "customer_metrics_elapsed",
              "customer_metrics_calendar", "grace_elapsed", "grace_calendar", "enrich_calendar", "churn_elapsed",
              "churn_calendar", "profile_elapsed", "profile_calendar", "top_channel", "daily_cashflow",
              "rolling_cashflow_elapsed", "rolling_cashflow_calendar", "monthly_revenue", "top_customers",
              "churn_watchlist", "customer_delay_report", "late_after_grace", "payer_segments",
              "most_delayed_payments", "customer_overview", "orphan_payments", "payment_quality_counts",
              "parse_payment_events", "parse_customer_events", "enriched_contract", "lake_churn_calendar",
              "lake_cashflow_calendar", "lake_profile_calendar", "read_customers_json"]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_batch_plans(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in p and "PythonUDF" not in p and "ArrowEvalPython" not in p


@pytest.mark.parametrize("name", ["top_customers", "late_after_grace", "most_delayed_payments"])
def test_top_k_reports_use_take_ordered(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    assert "TakeOrderedAndProject" in df._jdf.queryExecution().optimizedPlan().toString() or \
        "TakeOrderedAndProject" in plan(df)


def test_scan_reads_only_needed_columns(spark, small_dir):
    p = plan(jobs.churn_elapsed(spark, small_dir))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<customer_id:string,paid_at:timestamp_ntz>" in scan


def test_status_filter_reaches_the_scan(spark, small_dir):
    p = plan(jobs.monthly_revenue(spark, small_dir))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)]" in p


def test_payments_without_customer_are_spread(spark, small_dir):
    assert "_salt" in plan(jobs.grace_elapsed(spark, small_dir))


def test_messages_are_parsed_once(spark, small_dir):
    optimized = jobs.enriched_contract(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("parseJson") == 1
