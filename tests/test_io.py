"""File and store round trips: CSV, JSON, published tables, SQL and customer upserts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from paylake.functions.schemas import CUSTOMER_COLUMNS, EVENT_SCHEMA, PAYMENT_COLUMNS
from paylake.operators.customers import merge_customers
from paylake.plans import batch
from paylake.sources import events as ev
from paylake.sources import files, store
from paylake.sources.tables import load_customers, load_payments


def fresh() -> str:
    return tempfile.mkdtemp(prefix="paylake-io-")


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_customers_csv_any_column_order(spark, odd_dir):
    customers = load_customers(spark, f"{odd_dir}/customers.parquet")
    path = os.path.join(fresh(), "c")
    files.write_csv(customers, path, ["email", "name", "customer_id", "created_at"],
                    timestamp_format="yyyy-MM-dd HH:mm:ss.SSSSSS")
    assert same_rows(files.read_customers_csv(spark, path), customers)


def test_payments_csv_round_trip(spark, odd_dir):
    payments = load_payments(spark, f"{odd_dir}/payments.parquet")
    path = os.path.join(fresh(), "p")
    files.write_csv(payments, path, PAYMENT_COLUMNS)
    assert same_rows(files.read_payments_csv(spark, path), payments)


def test_csv_text_form_and_replace(spark, odd_dir):
    customers = load_customers(spark, f"{odd_dir}/customers.parquet")
    path = os.path.join(fresh(), "c")
    files.write_csv(customers, path, CUSTOMER_COLUMNS)
    files.write_csv(customers, path, CUSTOMER_COLUMNS)
    text = files.read_text_csv(spark, path)
    assert text.columns == CUSTOMER_COLUMNS and text.count() == customers.count()
    bad = text.where(F.col("created_at").isNotNull()
                     & ~F.col("created_at").rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{6}$"))
    assert bad.count() == 0
    header = spark.read.text(path).where(F.col("value").startswith("customer_id")).first()[0]
    assert header == "customer_id,name,email,created_at"


def test_rejects_malformed_timestamps_and_amounts(spark):
    path = os.path.join(fresh(), "p")
    # Made-up file with damaged values.
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(",".join(PAYMENT_COLUMNS) + "\n")
        fh.write("p1,c1,2025-01-01T10:00:00,soon,x,USD,completed,cash,2025-01-01 09:00:00.5\n")
        fh.write("p2,c1,2025-01-01T10:00:00.1234567,,NaN,USD,completed,cash,\n")
    rows = {r.payment_id: r for r in files.read_payments_csv(spark, path).collect()}
    assert rows["p1"].paid_at is None and rows["p1"].amount is None
    assert rows["p1"].created_at == dt.datetime(2025, 1, 1, 9, 0, 0, 500000)
    assert rows["p2"].due_date is None and rows["p2"].amount is None


def test_json_append_keeps_earlier_entries(spark, odd_dir):
    customers = load_customers(spark, f"{odd_dir}/customers.parquet")
    path = os.path.join(fresh(), "j")
    files.append_customers_json(customers, path)
    files.append_customers_json(customers.limit(3), path)
    back = files.read_customers_json(spark, path)
    assert back.count() == customers.count() + 3
    assert same_rows(back.exceptAll(customers.limit(3)), customers)


def test_publish_twice_replaces(spark, odd_dir):
    bundle = {"customers": load_customers(spark, f"{odd_dir}/customers.parquet"),
              "payments": load_payments(spark, f"{odd_dir}/payments.parquet")}
    root = fresh()
    store.publish_tables(spark, bundle, root)
    counts = {r.table_name: r.row_count for r in store.publish_tables(spark, bundle, root).collect()}
    assert counts == {"customers": bundle["customers"].count(), "payments": bundle["payments"].count()}
    assert same_rows(store.read_table(spark, root, "payments"), bundle["payments"])
    assert store.read_table(spark, root, "payments").schema == bundle["payments"].schema


def test_etl_and_sql(spark, odd_dir):
    root = fresh()
    payments = load_payments(spark, f"{odd_dir}/payments.parquet")
    customers = load_customers(spark, f"{odd_dir}/customers.parquet")
    first = {r.table_name: r.row_count for r in batch.run_etl(spark, payments, customers, root).collect()}
    again = {r.table_name: r.row_count for r in batch.run_etl(spark, payments, customers, root).collect()}
    assert first == again and first["payments"] == payments.count()
    out = store.run_sql(spark, root, batch.ELAPSED_TABLES, "SELECT count(*) AS n FROM metrics WHERE avg_delay > :d",
                        {"d": 0})
    assert out.collect()[0].n == first["metrics"] - spark.read.parquet(os.path.join(root, "metrics")).where("avg_delay <= 0").count()
    reports = batch.run_reports(spark, root)
    assert {r.report for r in reports.select("report").distinct().collect()} >= {"monthly_revenue", "payer_segments"}


def _announcements(spark, rows):
    data = [(None, v.encode(), "customer_stream", p, o, t, 0) for v, p, o, t in rows]
    return ev.parse_customer_events(spark.createDataFrame(data, EVENT_SCHEMA), keep=["timestamp", "partition", "offset"])


def test_upsert_laws(spark):
    t0 = dt.datetime(2025, 1, 1)
    current = spark.createDataFrame([("a", "Ann", "a@example.com", t0), ("b", "Bob", None, t0)],
                                    "customer_id string, name string, email string, created_at timestamp_ntz")
    # Made-up announcements: a re-announced twice (latest wins, NULL kept), c new, one re-delivery, one bad.
    msgs = [('{"customer_id": "a", "name": "Anne", "email": "x@example.com"}', 0, 1, t0 + dt.timedelta(hours=1)),
            ('{"customer_id": "a", "name": "Anna", "email": null}', 1, 1, t0 + dt.timedelta(hours=2)),
            ('{"customer_id": "c", "name": "Cid", "email": "c@example.com", "created_at": "2024-02-02T00:00:00"}', 0, 2, t0),
            ('{"customer_id": "c", "name": "Cid", "email": "c@example.com", "created_at": "2024-02-02T00:00:00"}', 0, 3, t0),
            ("{oops", 0, 4, t0)]
    merged = merge_customers(current, _announcements(spark, msgs))
    rows = {r.customer_id: tuple(r) for r in merged.collect()}
    assert rows == {"a": ("a", "Anna", None, None), "b": ("b", "Bob", None, t0),
                    "c": ("c", "Cid", "c@example.com", dt.datetime(2024, 2, 2))}
    again = merge_customers(merged, _announcements(spark, msgs))
    assert same_rows(again, merged)
    shuffled = merge_customers(current, _announcements(spark, list(reversed(msgs))))
    assert same_rows(shuffled, merged)


def test_csv_keeps_tricky_text(spark):
    # Made-up values: empty string vs NULL, quotes, commas, blanks, backslash, a line break.
    rows = [("a", "", None, dt.datetime(2024, 1, 1, 1, 2, 3, 4)), ("b", ' say "hi", ok ', "x\\y", None),
            ("c", "Zoë,  ", " lead", None), ("d", "line\nbreak", 'q"', None)]
    df = spark.createDataFrame(rows, "customer_id string, name string, email string, created_at timestamp_ntz")
    path = os.path.join(fresh(), "c")
    files.write_csv(df, path, CUSTOMER_COLUMNS)
    assert same_rows(files.read_customers_csv(spark, path, multi_line=True), df)
    single_line = df.where("customer_id <> 'd'")
    path2 = os.path.join(fresh(), "c2")
    files.write_csv(single_line, path2, CUSTOMER_COLUMNS)
    assert same_rows(files.read_customers_csv(spark, path2), single_line)


def test_report_suite_hands_back_each_report(spark, small_dir):
    import json

    from paylake.operators import reports as rp

    root = fresh()
    payments = load_payments(spark, f"{small_dir}/payments.parquet")
    customers = load_customers(spark, f"{small_dir}/customers.parquet")
    batch.run_etl(spark, payments, customers, root)
    suite = batch.run_reports(spark, root).collect()
    direct = rp.report_suite(batch.published_tables(spark, root))
    for name, df in direct.items():
        got = sorted(json.dumps(json.loads(r.row), sort_keys=True) for r in suite if r.report == name)
        want = sorted(json.dumps(json.loads(j), sort_keys=True)
                      for j in df.select(F.to_json(F.struct(*df.columns))).toPandas().iloc[:, 0])
        assert got == want, name


def test_json_array_files_read_like_documents(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/customer_snapshots.parquet")
    root = fresh()
    for i, row in enumerate(docs.select("body").toLocalIterator()):
        with open(os.path.join(root, f"list-{i}.json"), "w", encoding="utf-8") as fh:
            fh.write(row.body)
    from paylake.sources.events import customers_from_json_arrays

    assert same_rows(files.read_customers_json(spark, root, multi_line=True), customers_from_json_arrays(docs))


def test_bucketed_upsert_rewrites_only_touched_buckets(spark, odd_dir):
    customers = load_customers(spark, f"{odd_dir}/customers.parquet")
    events = spark.read.parquet(f"{odd_dir}/customer_events.parquet")
    parsed = ev.parse_customer_events(events, keep=["timestamp", "partition", "offset"])
    plain_root, bucket_root = fresh(), fresh()
    store.write_table(customers, plain_root, "customers")
    plain = batch.upsert_customers(spark, plain_root, parsed)
    path = batch.write_bucketed_customers(customers, bucket_root, "customers", 64)
    touched = {r.b for r in parsed.where("customer_id IS NOT NULL")
               .select(batch.customer_bucket(64).alias("b")).distinct().collect()}
    untouched = sorted(set(range(64)) - touched)
    assert untouched, "the test needs a bucket without announcements"
    before = {b: sorted(os.listdir(os.path.join(path, f"bucket={b}"))) for b in untouched
              if os.path.isdir(os.path.join(path, f"bucket={b}"))}
    bucketed = batch.upsert_customers(spark, bucket_root, parsed, buckets=64)
    assert same_rows(bucketed, plain)
    after = {b: sorted(os.listdir(os.path.join(path, f"bucket={b}"))) for b in before}
    assert after == before
