"""Message parsing against a brute-force parser, quarantine routing and the encode law."""

from __future__ import annotations

import pytest
import datetime as dt
import json
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paylake.functions.schemas import EVENT_SCHEMA, PAYMENT_COLUMNS, PAYMENT_TIMESTAMPS
from paylake.sources import events as ev
from paylake.sources.tables import load_payments

TS_RE = re.compile(r"\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?")

# Made-up messages for the test, one per kind of damage a producer can cause.
GOOD = {"payment_id": "p1", "customer_id": "c1", "due_date": "2025-01-01T10:00:00.000001",
        "paid_at": "2025-01-02 10:00:00", "amount": 20.65, "currency": "EUR", "status": "completed",
        "channel": "cash", "created_at": "2024-12-30T10:00:00.123"}
MESSAGES = [
    json.dumps(GOOD),
    json.dumps({**GOOD, "note": "x", "retry": 2}),
    json.dumps({k: v for k, v in GOOD.items() if k != "channel"}),
    json.dumps({**GOOD, "amount": "x"}),
    json.dumps({**GOOD, "amount": "12.50"}),
    json.dumps({**GOOD, "amount": 12}),
    json.dumps({**GOOD, "paid_at": "soon"}),
    json.dumps({**GOOD, "paid_at": "2025-01-02T10:00:00.1234567"}),
    json.dumps({**GOOD, "paid_at": "2025-02-30T10:00:00"}),
    json.dumps({**GOOD, "paid_at": None, "customer_id": None}),
    json.dumps({**GOOD, "name": "Zoë", "currency": "USD "}),
    json.dumps({**GOOD, "customer_id": "éè id"}, ensure_ascii=True),
    json.dumps([GOOD]),
    json.dumps(GOOD)[:40],
    "{oops",
    "",
    None,
    "null",
    "42",
    '  \n {"payment_id": "p2", "amount": -0.5}',
]


def brute_force(text):
    try:
        obj = json.loads(text) if text is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return tuple([None] * 9)
    out = []
    for name in PAYMENT_COLUMNS:
        v = obj.get(name)
        if name in PAYMENT_TIMESTAMPS:
            ok = isinstance(v, str) and TS_RE.fullmatch(v)
            try:
                v = dt.datetime.fromisoformat(v.replace(" ", "T")) if ok else None
            except ValueError:
                v = None
        elif name == "amount":
            v = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
            v = None if v is not None and math.isnan(v) else v
        else:
            v = v if isinstance(v, str) else (None if v is None else json.dumps(v))
        out.append(v)
    return tuple(out)


def _events(spark, texts):
    rows = [(None, None if t is None else t.encode("utf-8"), "payment_stream", 0, i, dt.datetime(2025, 1, 1), 0)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def test_parse_matches_brute_force(spark):
    got = [tuple(r) for r in ev.parse_payment_events(_events(spark, MESSAGES), keep=["offset"]).orderBy("offset").collect()]
    for (offset, *fields), text in zip(got, MESSAGES):
        assert tuple(fields) == brute_force(text), text


def test_routing_puts_each_message_in_one_place(spark):
    routed = {r["offset"]: r for r in ev.route_payment_events(_events(spark, MESSAGES)).collect()}
    assert len(routed) == len(MESSAGES)
    reasons = {i: routed[i]["reason"] for i in routed}
    assert reasons[0] is None and reasons[1] is None and reasons[2] is None
    assert reasons[3] == "bad_field" and reasons[4] == "bad_field" and reasons[6] == "bad_field"
    assert reasons[7] == "bad_field" and reasons[9] is None
    for i in (12, 13, 14, 15, 16, 17, 18):
        assert reasons[i] == "unreadable", MESSAGES[i]
    for offset, r in routed.items():
        assert (r["dest"] == "bronze") == (r["reason"] is None)
        assert r["value"] == (None if r["dest"] == "bronze" else MESSAGES[offset])


def test_customer_messages(spark):
    # Made-up customer announcements.
    texts = ['{"customer_id": "c1", "name": " Ana ", "email": "A@EXAMPLE.COM", "created_at": "unknown", "source": "x"}',
             '{"customer_id": "c2", "name": "\\u0639\\u0644\\u064a", "email": null, "created_at": "2024-05-01 01:02:03"}',
             "{oops"]
    rows = ev.parse_customer_events(_events(spark, texts), keep=["offset"]).orderBy("offset").collect()
    assert tuple(rows[0])[1:] == ("c1", " Ana ", "A@EXAMPLE.COM", None)
    assert tuple(rows[1])[1:] == ("c2", "علي", None, dt.datetime(2024, 5, 1, 1, 2, 3))
    assert tuple(rows[2])[1:] == (None, None, None, None)


def test_encode_then_parse_gives_payments_back(spark, odd_dir):
    payments = load_payments(spark, f"{odd_dir}/payments.parquet")
    encoded = ev.encode_payment_events(payments)
    assert encoded.where(F.col("topic") != "payment_stream").count() == 0
    back = ev.parse_payment_events(encoded)
    assert payments.exceptAll(back).count() == 0 and back.exceptAll(payments).count() == 0


def test_json_array_documents(spark):
    # Made-up saved customer lists: escaped and raw Unicode, an empty list, odd fields.
    docs = [(1, '[\n  {"customer_id": "a", "name": "Jos\\u00e9", "email": "j@example.com", "created_at": "2023-01-01T00:00:00"}\n]'),
            (2, '[{"customer_id": "a", "name": "José", "created_at": "unknown"}, {"customer_id": "b", "x": 1}]'),
            (3, "[]")]
    df = spark.createDataFrame(docs, "snapshot_id long, body string")
    rows = sorted((tuple(r) for r in ev.customers_from_json_arrays(df).collect()), key=str)
    assert rows == sorted([("a", "José", "j@example.com", dt.datetime(2023, 1, 1)),
                           ("a", "José", None, None), ("b", None, None, None)], key=str)


_timestamp_texts = st.one_of(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)).map(
        lambda d: d.isoformat(sep=st_choice_sep(d))),
    st.sampled_from(["soon", "", "2025-13-01T00:00:00", "2025-01-01T10:00", "2025-01-01T10:00:00.1234567",
                     "2025-01-01 10:00:00.", "2025-02-29 00:00:00", " 2025-01-01 10:00:00"]),
)


def st_choice_sep(d):
    return " " if d.microsecond % 2 else "T"


_values = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.floats(allow_nan=False, allow_infinity=False, width=64),
                    st.text(max_size=12), st.lists(st.integers(), max_size=2))


@st.composite
def _payment_objects(draw):
    obj = {}
    for name in PAYMENT_COLUMNS:
        if draw(st.booleans()):
            if name in PAYMENT_TIMESTAMPS:
                obj[name] = draw(st.one_of(_timestamp_texts, _values))
            elif name == "amount":
                obj[name] = draw(st.one_of(st.floats(allow_nan=False, allow_infinity=False),
                                           st.integers(-10**9, 10**9), st.text(max_size=6),
                                           st.floats(allow_nan=False, allow_infinity=False).map(str), st.none()))
            else:
                obj[name] = draw(st.one_of(st.text(max_size=20), _values))
    if draw(st.booleans()):
        obj["note"] = draw(_values)
    return json.dumps(obj, ensure_ascii=draw(st.booleans()))


@settings(max_examples=12, deadline=None)
@given(st.lists(_payment_objects(), min_size=1, max_size=40))
def test_generated_messages_match_brute_force(spark, texts):
    got = [tuple(r) for r in ev.parse_payment_events(_events(spark, texts), keep=["offset"]).orderBy("offset").collect()]
    for (offset, *fields), text in zip(got, texts):
        want = brute_force(text)
        for name, g, w in zip(PAYMENT_COLUMNS, fields, want):
            if name in ("amount",) and g is not None and w is not None:
                assert g == w or abs(g - w) <= 1e-12 * max(1.0, abs(w)), (text, name)
            elif name in PAYMENT_COLUMNS and name not in PAYMENT_TIMESTAMPS and name != "amount" and \
                    not isinstance(json.loads(text).get(name), str):
                continue  # non-text values in text fields: only strings are "as given"
            else:
                assert g == w, (text, name, g, w)


@pytest.mark.parametrize("tail", ["", " garbage", "}", '{"payment_id": "p2"}', ',"end"', '],["x"'])
def test_message_must_be_one_object(spark, tail):
    """Made-up messages: a good payment, then the same with text after its end."""
    from paylake.sources.events import parse_payment_events

    df = spark.createDataFrame([(bytearray(('{"payment_id": "p1"}' + tail).encode()),)], "value binary")
    assert parse_payment_events(df).first()["payment_id"] == ("p1" if tail == "" else None)
