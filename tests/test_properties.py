"""Laws that hold for any input: partitioning independence, exact rounding, counts."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylake.functions.expressions import calendar_days, floor_days, round_cents, usd_rate
from paylake.operators import enrich, grace, metrics, reports
from paylake.sources.tables import load_payments


def _multiset(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_cent_rounding_matches_exact_binary_rounding(spark):
    """All amounts 20.00..500.00 at every rate round like Python's round(x, 2)."""
    df = spark.range(2000, 50001).select((F.col("id").cast("double") / 100).alias("a"))
    rates = {"EUR": 1.1, "MAD": 0.10, "USD": 1.0}
    for cur, rate in rates.items():
        got = df.select("a", round_cents(F.col("a") * usd_rate(F.lit(cur))).alias("r")).collect()
        bad = [(a, r) for a, r in got if r != round(a * rate, 2)]
        assert not bad, (cur, bad[:5])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 1, 1)),
                          st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2060, 1, 1))),
                min_size=1, max_size=20))
def test_floor_and_calendar_days_match_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = df.select(floor_days("a", "b"), calendar_days("a", "b")).collect()
    for (a, b), (fl, cal) in zip(pairs, got):
        assert fl == math.floor((b - a) / dt.timedelta(days=1))
        assert cal == (b.date() - a.date()).days


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    payments = load_payments(spark, f"{odd_dir}/payments.parquet")
    one, many = payments.coalesce(1), payments.repartition(13)
    for op in (metrics.customer_metrics_elapsed, metrics.customer_metrics_calendar, grace.grace_elapsed):
        assert _multiset(op(one)) == _multiset(op(many)), op.__name__


def test_grace_keeps_every_row(spark, odd_dir):
    payments = load_payments(spark, f"{odd_dir}/payments.parquet")
    assert grace.grace_elapsed(payments).count() == payments.count()


def test_segments_add_up(spark, odd_dir):
    payments = load_payments(spark, f"{odd_dir}/payments.parquet")
    row = reports.payer_segments(metrics.customer_metrics_elapsed(payments)).collect()[0]
    assert row["early_payers"] + row["on_time"] + row["chronically_late"] == row["total_customers"]


def test_whole_day_delays_agree(spark, odd_dir):
    payments = load_payments(spark, f"{odd_dir}/payments.parquet")
    diff = enrich.rule_set_diff(payments)
    whole = F.col("paid_at").isNotNull() & (
        (F.unix_micros(F.col("paid_at").cast("timestamp")) - F.unix_micros(F.col("due_date").cast("timestamp")))
        % F.lit(86_400_000_000) == 0)
    assert diff.where(whole).count() == 0
