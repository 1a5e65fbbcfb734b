"""Hand-worked expectations for nine edge-case payments under both rule sets."""

from __future__ import annotations

import datetime as dt

import pytest
from edge_dates import EDGE_AS_OF

from paylake.operators import cashflow, churn, enrich, grace, metrics, profiles, reports


def by_key(rows, key="payment_id"):
    return {r[key]: r for r in rows}


def approx(a, b, tol=1e-6):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) < tol)


def test_delay_and_usd_elapsed(edge_payments):
    rows = by_key(grace.grace_elapsed(edge_payments).collect())
    expect = {"p1": (0, False, 100.00), "p2": (7, True, 22.71), "p3": (0, False, 2.19), "p4": (-1, False, 50.00),
              "p5": (2, True, 220.00), "p6": (0, False, 30.00), "p7": (2, True, 40.00), "p8": (0, False, None),
              "p9": (5, True, 50.00)}
    for pid, (d, late, usd) in expect.items():
        assert rows[pid]["delay_days"] == d, pid
        assert rows[pid]["is_late"] is late, pid
        assert approx(rows[pid]["amount_usd"], usd), pid


def test_grace_elapsed(edge_payments):
    rows = by_key(grace.grace_elapsed(edge_payments).collect())
    grace_days = {"p1": 4, "p2": 4, "p3": 0, "p4": 0, "p5": 0, "p6": 0, "p7": 0, "p8": 2, "p9": 2}
    custom = {"p1": "2025-01-05 10:00:00", "p2": "2025-01-06 20:00:00", "p3": "2025-01-10 23:00:00",
              "p4": "2025-01-12 12:00:00", "p5": "2025-01-13 15:00:00", "p6": "2025-01-20 08:00:00",
              "p7": "2025-02-01 09:00:00", "p8": "2025-02-12 07:00:00", "p9": "2025-03-01 07:00:00"}
    late_after = {"p1": False, "p2": True, "p3": True, "p4": False, "p5": True, "p6": False, "p7": True,
                  "p8": False, "p9": True}
    for pid in grace_days:
        assert rows[pid]["grace_days"] == grace_days[pid], pid
        assert rows[pid]["custom_due_date"] == dt.datetime.fromisoformat(custom[pid]), pid
        assert rows[pid]["is_late_post_grace"] is late_after[pid], pid


def test_enrich_calendar(edge_payments):
    rows = by_key(grace.enrich_calendar(edge_payments).collect())
    assert "p7" not in rows
    expect = {"p1": (0, 0, "2025-01-04", 0), "p2": (7, 1, "2025-01-05", 1), "p3": (1, 1, "2025-01-11", 0),
              "p4": (0, 0, "2025-01-13", 0), "p5": (2, 1, "2025-01-14", 1), "p6": (None, 0, None, 0),
              "p8": (0, 0, "2025-02-12", 0), "p9": (5, 1, "2025-03-01", 1)}
    for pid, (d, late, due, post) in expect.items():
        r = rows[pid]
        assert r["delay_days"] == d and r["is_late"] == late, pid
        assert r["custom_due_date"] == (None if due is None else dt.date.fromisoformat(due)), pid
        assert r["is_late_post_grace"] == post, pid
    assert rows["p8"]["amount_usd"] is None


def test_metrics_both_rules(edge_payments):
    el = by_key(metrics.customer_metrics_elapsed(edge_payments).collect(), "customer_id")
    assert set(el) == {"c1", "c2", "c3", "c9"}
    assert approx(el["c1"]["avg_delay"], 3.5) and el["c1"]["max_delay"] == 7 and approx(el["c1"]["total_paid_usd"], 122.71)
    assert approx(el["c2"]["avg_delay"], 1 / 3) and el["c2"]["late_count"] == 1 and approx(el["c2"]["total_paid_usd"], 272.19)
    assert approx(el["c3"]["avg_delay"], 0.0) and el["c3"]["max_delay"] == 0 and approx(el["c3"]["late_ratio"], 0.0)
    assert approx(el["c9"]["avg_delay"], 2.5) and approx(el["c9"]["total_paid_usd"], 50.0)
    cal = by_key(metrics.customer_metrics_calendar(edge_payments).collect(), "customer_id")
    assert set(cal) == {"c1", "c2", "c3", "c9", None}
    assert approx(cal["c2"]["avg_delay"], 1.0) and cal["c2"]["late_count"] == 2 and approx(cal["c2"]["late_ratio"], 2 / 3)
    assert cal["c3"]["avg_delay"] is None and cal["c3"]["max_delay"] is None
    assert approx(cal[None]["avg_delay"], 2.0) and approx(cal[None]["total_paid_usd"], 40.0)


def test_churn_both_rules(edge_payments):
    el = by_key(churn.churn_elapsed(edge_payments, EDGE_AS_OF).collect(), "customer_id")
    assert (el["c1"]["days_since_last_payment"], el["c1"]["potential_churn"]) == (50, True)
    assert (el["c2"]["days_since_last_payment"], el["c2"]["potential_churn"]) == (44, False)
    assert (el["c3"]["days_since_last_payment"], el["c3"]["potential_churn"]) == (None, False)
    assert (el["c9"]["days_since_last_payment"], el["c9"]["potential_churn"]) == (-4, False)
    cal = by_key(churn.churn_calendar(edge_payments, EDGE_AS_OF).collect(), "customer_id")
    assert (cal["c1"]["days_since_last_payment"], cal["c1"]["is_churn_risk"]) == (51, 1)
    assert (cal["c2"]["days_since_last_payment"], cal["c2"]["is_churn_risk"]) == (45, 1)
    assert (cal["c3"]["days_since_last_payment"], cal["c3"]["is_churn_risk"]) == (None, 0)
    assert (cal["c9"]["days_since_last_payment"], cal["c9"]["is_churn_risk"]) == (-3, 0)
    assert (cal[None]["days_since_last_payment"], cal[None]["is_churn_risk"]) == (26, 0)


def test_profiles_both_rules(edge_payments):
    el = by_key(profiles.profile_elapsed(edge_payments).collect(), "customer_id")
    assert approx(el["c1"]["avg_amount"], 60.325) and el["c1"]["preferred_channel"] == "cash" and el["c1"]["preferred_hour"] == 10
    assert approx(el["c2"]["avg_amount"], 90.65) and el["c2"]["preferred_channel"] == "cash" and el["c2"]["preferred_hour"] == 1
    assert el["c3"]["preferred_channel"] == "unknown" and el["c3"]["preferred_hour"] == -1
    assert approx(el["c9"]["avg_amount"], 500.0) and el["c9"]["preferred_hour"] == 7
    cal = by_key(profiles.profile_calendar(edge_payments).collect(), "customer_id")
    assert approx(cal["c1"]["avg_payment_value"], 61.355) and cal["c1"]["channel"] == "cash"
    assert approx(cal["c2"]["avg_payment_value"], 90.73) and cal["c2"]["most_common_payment_hour"] == 11
    assert cal["c3"]["channel"] is None and cal["c3"]["most_common_payment_hour"] is None
    assert approx(cal["c9"]["avg_payment_value"], 50.0)
    top = by_key(profiles.top_channel(edge_payments).collect(), "customer_id")
    assert (top["c1"]["channel"], top["c1"]["count"]) == ("cash", 1)
    assert (top["c3"]["channel"], top["c3"]["count"]) == (None, 0)


def test_cashflow_both_rules(edge_payments):
    el = [(r["date"].isoformat(), r["total_paid_usd"], r["rolling_7d"])
          for r in cashflow.rolling_cashflow_elapsed(edge_payments).orderBy("date").collect()]
    expect_el = [("2025-01-01", 100.0, 100.0), ("2025-01-09", 22.71, 61.355), ("2025-01-11", 2.19, 41.633333),
                 ("2025-01-12", 50.0, 43.725), ("2025-01-15", 220.0, 78.98), ("2025-02-03", 40.0, 72.483333),
                 ("2025-02-10", 0.0, 62.128571), ("2025-03-04", 50.0, 54.985714)]
    assert len(el) == len(expect_el)
    for got, exp in zip(el, expect_el):
        assert got[0] == exp[0] and approx(got[1], exp[1]) and approx(got[2], exp[2], 1e-5)
    cal = cashflow.rolling_cashflow_calendar(edge_payments).orderBy("payment_day").collect()
    cal = sorted(cal, key=lambda r: (r["payment_day"] is not None, r["payment_day"]))
    assert cal[0]["payment_day"] is None and approx(cal[0]["total_paid_usd"], 30.0)
    day = {r["payment_day"].isoformat(): r for r in cal[1:]}
    assert approx(day["2025-01-01"]["rolling_7d_avg"], 65.0)
    assert day["2025-02-10"]["total_paid_usd"] is None and approx(day["2025-02-10"]["rolling_7d_avg"], 72.483333, 1e-5)
    assert approx(day["2025-03-04"]["rolling_7d_avg"], 64.15)


def test_reports(edge_payments, edge_customers):
    g = grace.grace_elapsed(edge_payments)
    named = reports.with_names(g, edge_customers)
    m = metrics.customer_metrics_elapsed(edge_payments)
    ch = churn.churn_elapsed(edge_payments, EDGE_AS_OF)
    assert [(r[0], round(r[1], 2)) for r in reports.monthly_revenue(g).collect()] == [
        ("2025-01", 342.71), ("2025-02", 40.0), ("2025-03", 50.0)]
    assert [r["name"] for r in reports.top_customers(m, edge_customers).collect()] == ["Ben", "Ada", "Cy"]
    assert [tuple(r) for r in reports.churn_watchlist(ch, edge_customers).collect()] == [("Ada", 50, True)]
    assert [tuple(r) for r in reports.customer_delay_report(m, edge_customers).collect()] == [
        ("Ada", 3.5, 2, 1, 50.0), ("Ben", 0.33, 3, 1, 33.3), ("Cy", 0.0, 1, 0, 0.0)]
    assert [r["payment_id"] for r in reports.late_after_grace(named).collect()] == ["p2", "p5", "p3"]
    assert [tuple(r) for r in reports.payer_segments(m).collect()] == [(1, 3, 0, 4, 25.0, 75.0, 0.0)]
    assert [r["payment_id"] for r in reports.most_delayed_payments(named).collect()] == ["p2", "p5"]


def test_overview_and_orphans(edge_payments, edge_customers):
    ov = by_key(reports.customer_overview(edge_payments, edge_customers, EDGE_AS_OF).collect(), "customer_id")
    assert set(ov) == {"c1", "c2", "c3", "c4"}
    assert ov["c4"]["total_payments"] is None and ov["c4"]["potential_churn"] is None
    assert ov["c1"]["preferred_channel"] == "cash" and ov["c1"]["days_since_last_payment"] == 50
    orphans = sorted(r["payment_id"] for r in reports.orphan_payments(edge_payments, edge_customers).collect())
    assert orphans == ["p8", "p9"]


@pytest.mark.parametrize("amount,currency,expected", [(20.65, "EUR", 22.71), (21.95, "MAD", 2.19),
                                                      (50.0, "GBP", 50.0), (10.0, None, 10.0), (10.0, "eur", 10.0)])
def test_convert_to_usd_cases(spark, amount, currency, expected):
    df = spark.createDataFrame([("p", amount, currency)], "payment_id string, amount double, currency string")
    assert enrich.convert_to_usd(df).collect()[0]["amount_usd"] == expected
