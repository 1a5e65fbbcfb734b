"""Customer data as of a bill, and restated cash flow, against plain restatements."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from paylake import jobs
from paylake.operators.history import payments_customer_as_of
from paylake.plans import batch
from paylake.sources.events import customers_from_json_arrays, unreadable_lists
from paylake.sources.tables import load_payments


def plain_as_of(payments, entries):
    """Per payment the latest list by its creation, found by looking at every list."""
    lists = defaultdict(list)
    for e in sorted(entries, key=lambda e: (e.written_at, e.snapshot_id, e.position)):
        lists[e.customer_id].append(e)
    out = Counter()
    for p in payments:
        known = [e for e in lists[p.customer_id] if p.created_at and e.written_at <= p.created_at] if p.customer_id else []
        out[p.payment_id, p.customer_id, p.created_at, *((known[-1].snapshot_id, known[-1].name, known[-1].email) if known else (None,) * 3)] += 1
    return out


def test_customer_data_as_of_the_bill(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        entries = customers_from_json_arrays(spark.read.parquet(f"{folder}/customer_snapshots.parquet"), keep=["snapshot_id", "written_at"]).collect()
        payments = load_payments(spark, f"{folder}/payments.parquet").collect()
        assert Counter(map(tuple, jobs.payments_customer_as_of(spark, folder).collect())) == plain_as_of(payments, entries)


def test_as_of_across_hours_and_ties(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2025-01-{text}")
    lists = [(1, at("01 10:00"), 0, "a", "Ann", "x"), (1, at("01 10:00"), 1, "a", "Anna", None), (2, at("01 10:30"), 0, "b", "B", "b"),
             (4, at("02 09:15"), 0, "a", "A4", "x"), (3, at("02 09:15"), 0, "a", "A3", "x"), (5, at("03 00:00"), 0, None, "x", "x")]
    bills = [("p1", "a", at("01 09:59")), ("p2", "a", at("01 10:00")), ("p3", "a", at("02 09:14")), ("p4", "a", at("02 09:15")),
             ("p5", "a", at("20 00:00")), ("p5", "a", at("20 00:00")), ("p6", "b", None), ("p7", None, at("20 00:00")), ("p8", "c", at("20 00:00"))]
    entries = spark.createDataFrame(lists, "snapshot_id long, written_at timestamp_ntz, position int, customer_id string, name string, email string")
    payments = spark.createDataFrame(bills, "payment_id string, customer_id string, created_at timestamp_ntz")
    got = payments_customer_as_of(payments, entries).collect()
    assert Counter(map(tuple, got)) == plain_as_of(payments.collect(), entries.collect())
    assert {r.payment_id: r.name for r in got} == {
        "p1": None, "p2": "Anna", "p3": "Anna", "p4": "A4", "p5": "A4", "p6": None, "p7": None, "p8": None}


def test_unreadable_lists_are_named(spark):
    lists = spark.createDataFrame([(1, "[]"), (2, "{oops"), (3, '{"customer_id": "a"}'), (4, None), (5, '[{"customer_id": "a"}]')], "snapshot_id long, body string")
    assert sorted(r.snapshot_id for r in unreadable_lists(lists).collect()) == [2, 3, 4]


def test_restated_cashflow(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="paylake-restate-")
    payments = load_payments(spark, f"{odd_dir}/payments.parquet")
    merged = jobs.merge_payments(spark, odd_dir)
    usd = {"EUR": 1.1, "MAD": 0.10}

    def totals(rows):
        out = defaultdict(lambda: [0, Decimal(0)])
        for r in rows:
            if r.paid_at:
                out[r.paid_at.date()][0] += 1
                out[r.paid_at.date()][1] += Decimal(0) if r.amount is None else Decimal(f"{r.amount * usd.get(r.currency, 1.0):.2f}")
        return out

    before, after = totals(payments.collect()), totals(merged.collect())
    want = {(d, before[d][0], after[d][0], float(before[d][1]), float(after[d][1]), float(after[d][1] - before[d][1]))
            for d in {*before, *after} if before[d] != after[d]}
    batch.restate_cashflow(spark, root, payments)
    assert {tuple(r) for r in batch.restate_cashflow(spark, root, merged).collect()} == want
    stored = batch.published_cashflow(spark, root)
    assert {(r.day, r.payments, r.usd) for r in stored.collect()} == {(d, n, float(s)) for d, (n, s) in after.items() if n}
    assert batch.restate_cashflow(spark, root, merged).count() == 0
    few = merged.where(F.col("paid_at") < "2024-01-01")
    assert all(r.restated_payments == 0 for r in batch.restate_cashflow(spark, root, few).collect())
    assert batch.published_cashflow(spark, root).count() == len({d for d, (n, _) in after.items() if n and d.year < 2024})
