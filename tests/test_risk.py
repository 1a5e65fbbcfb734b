"""Risk of late payment: who is scored, what may be learned from, and how well it does."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylake import jobs
from paylake.functions.expressions import ntz_literal
from paylake.functions.schemas import PAYMENT_SCHEMA
from paylake.operators import risk
from paylake.session import new_work_dir
from paylake.sources.tables import load_payments

CUT = dt.datetime(2025, 7, 1)


def scored(spark, payments):
    path = new_work_dir(spark, "risk-test")
    risk.learn_late_risk(payments, CUT, path)
    return risk.late_payment_risk(spark, payments, CUT, path)


def test_late_customers_score_higher(spark):
    """Made-up payments: one customer always pays ten days late, another on the day."""
    day = dt.timedelta(days=1)
    row = lambda i, c, due, late: (f"{c}{i}", c, due, None if late is None else due + late * day, 50.0, "USD", "completed", "cash", due - day)
    rows = [row(i, c, dt.datetime(2025, 1, 1) + i * day, late) for i in range(60) for c, late in (("slow", 10), ("fast", 0))]
    coming = [row(900, "slow", CUT, 10), row(901, "fast", CUT, 0), row(902, "slow", CUT + day, None), row(903, None, CUT, 1),
              ("odd", "new", CUT, None, float("inf"), None, None, None, None), row(904, "fast", CUT, -1)]
    found = {r.payment_id: r for r in scored(spark, spark.createDataFrame(rows + coming, PAYMENT_SCHEMA)).collect()}
    assert set(found) == {"slow900", "fast901", "slow902", "None903", "odd"}  # the last was paid before the cut-off
    assert found["slow900"].late_risk > 0.8 and found["fast901"].late_risk < 0.2
    assert all(0 <= r.late_risk <= 1 for r in found.values())
    assert (found["slow900"].is_late, found["fast901"].is_late, found["slow902"].is_late) == (True, False, None)
    without_history = scored(spark, spark.createDataFrame(coming[:2], PAYMENT_SCHEMA)).collect()
    assert [round(r.late_risk, 1) for r in without_history] == [0.5, 0.5]


def test_risks_beat_one_guess(spark, data_root):
    error = risk.risk_error(jobs.late_payment_risk(spark, f"{data_root}/sf0.1")).first()
    assert error.payments > 10_000 and error.error < error.single_guess_error


def test_later_outcomes_change_no_risk(spark, small_dir):
    payments, cut = load_payments(spark, f"{small_dir}/payments.parquet"), ntz_literal(CUT)
    changed = payments.withColumn("paid_at", F.when(F.col("paid_at") >= cut, F.col("paid_at") + F.expr("INTERVAL 30 DAYS")).otherwise(F.col("paid_at")))
    risks = lambda rows: {r.payment_id: r.late_risk for r in scored(spark, rows).collect()}
    once = payments.groupBy("payment_id").count().where("count = 1").select("payment_id")
    before, after = (risks(p.join(once, "payment_id", "left_semi")) for p in (payments, changed))
    assert before and after == pytest.approx(before, abs=1e-6)
