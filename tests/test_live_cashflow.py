"""Live daily cash flow over deliveries, stopped and restarted, against one look at all messages."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import defaultdict
from decimal import Decimal

import pytest

from paylake.sources.events import parse_payment_events
from paylake.streaming.cashflow import CashflowKeeper, read_live_cashflow, start_live_cashflow

RATES = {"EUR": 1.1, "MAD": 0.10}


def plain_totals(rows):
    rows = [r for r in rows if r.paid_at]
    out, seen = {}, set()
    for day in {r.paid_at.date() for r in rows}:
        end = dt.datetime.combine(day + dt.timedelta(8), dt.time())
        closed = min((r.batch for r in rows if r.paid_at >= end), default=None)
        totals = defaultdict(lambda: [0, Decimal(0)])
        for r in rows:
            late = closed is not None and r.batch > closed
            if r.paid_at.date() == day and (late or bytes(r.value) not in seen):
                seen |= set() if late else {bytes(r.value)}
                totals[late][0] += 1
                totals[late][1] += Decimal(0) if r.amount is None else Decimal(f"{r.amount * RATES.get(r.currency, 1.0):.2f}")
        out[day] = (totals[False][0], float(totals[False][1]), totals[True][0], float(totals[True][1]), closed)
    return out


@pytest.mark.parametrize("cuts", [[20], [3, 4, 25]])
def test_live_cashflow_equals_one_look(spark, odd_dir, cuts):
    root = tempfile.mkdtemp(prefix="paylake-live-")
    landing, out, ckpt = (os.path.join(root, x) for x in ("landing", "out", "ckpt"))
    table = spark.read.parquet(f"{odd_dir}/payment_deliveries.parquet")
    for after, upto in zip([0, *cuts], [*cuts, 1000]):
        table.where(f"batch > {after} AND batch <= {upto}").write.mode("append").parquet(landing)
        query = start_live_cashflow(spark.readStream.schema(table.schema).parquet(landing), out, ckpt, {"availableNow": True})
        query.awaitTermination()
        assert query.exception() is None
    want = plain_totals(parse_payment_events(table, ["batch", "value"]).collect())
    got = {r.day: tuple(r)[1:] for r in read_live_cashflow(spark, out).collect()}
    assert got == want and any(late for _, _, late, _, _ in want.values())
    last = parse_payment_events(table.where(f"batch > {cuts[-1]}"), ["batch", "value"])
    CashflowKeeper(out)(last, len(cuts))  # delivered again after a failure
    assert {r.day: tuple(r)[1:] for r in read_live_cashflow(spark, out).collect()} == want
