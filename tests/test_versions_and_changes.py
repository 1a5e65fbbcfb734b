"""Payment versions, saved customer lists, message lateness and monthly files, on made-up rows."""

from __future__ import annotations

import tempfile
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from paylake import jobs
from paylake.functions.schemas import PAYMENT_COLUMNS, PAYMENT_SCHEMA
from paylake.operators.customers import customer_changes
from paylake.plans import batch
from paylake.sources import files, store
from paylake.sources.events import customers_from_json_arrays, parse_payment_events
from paylake.sources.tables import load_payments


def test_merge_keeps_one_latest_row_per_payment(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="paylake-merge-")
    payments = load_payments(spark, f"{odd_dir}/payments.parquet")
    parsed = parse_payment_events(spark.read.parquet(f"{odd_dir}/payment_events.parquet"))
    store.write_version(payments, root, "payments")
    once = [tuple(r) for r in batch.merge_payments(spark, root, parsed).collect()]
    again = [tuple(r) for r in batch.merge_payments(spark, root, parsed).collect()]
    assert Counter(once) == Counter(again)
    best = {}
    for r in [*payments.collect(), *parsed.where("payment_id IS NOT NULL").collect()]:
        rest = [(v is not None, v if v is not None else 0) for k, v in r.asDict().items() if k not in ("payment_id", "paid_at")]
        rank = ((r.paid_at is not None, r.paid_at or 0), r.status == "completed", rest)
        if r.payment_id not in best or rank > best[r.payment_id][0]:
            best[r.payment_id] = (rank, tuple(r))
    assert Counter(once) == Counter(row for _, row in best.values())


def test_compacted_bronze_holds_the_same_rows(spark, odd_dir):
    events = spark.read.parquet(f"{odd_dir}/payment_events.parquet")
    out = jobs.compact_bronze(spark, odd_dir)
    expected = parse_payment_events(events).select(*PAYMENT_COLUMNS, *[getattr(F, p)("paid_at").alias(p) for p in ("year", "month", "day")])
    assert out.exceptAll(expected).isEmpty() and out.count() == expected.count()


def test_customer_changes(spark):
    lists = [(2, "2025-02-01", '[{"customer_id":"a","name":"Ann","email":null},{"customer_id":"a","name":"Anna","email":null}]'),
             (1, "2025-01-01", '[{"customer_id":"a","name":"Ann","email":null},{"customer_id":"b","name":"B"}]'),
             (3, "2025-02-01", '[{"customer_id":"b","name":"B","email":"b@example.com"},{"customer_id":null,"name":"x"}]'),
             (4, "2025-03-01", '[{"customer_id":"a","name":"Ann"},{"customer_id":"b","name":"B","email":"b@example.com"}]')]
    entries = customers_from_json_arrays(spark.createDataFrame(lists, "snapshot_id long, written_at string, body string"),
                                         keep=["snapshot_id", "written_at"])
    got = {(r.customer_id, r.snapshot_id): (r.previous_name, r.name, r.previous_email, r.email) for r in customer_changes(entries).collect()}
    assert got == {("a", 2): ("Ann", "Anna", None, None), ("a", 4): ("Anna", "Ann", None, None),
                   ("b", 3): ("B", "B", None, "b@example.com")}


def test_lateness_equals_a_plain_scan(spark, odd_dir, monkeypatch):
    monkeypatch.setattr("paylake.operators.lateness.OFFSETS_PER_BLOCK", 7)
    position = ["topic", "partition", "offset", "timestamp"]
    parsed = parse_payment_events(spark.read.parquet(f"{odd_dir}/payment_events.parquet"), keep=position)
    rows = parsed.selectExpr("topic", "partition", "offset", "unix_micros(timestamp) AS sent",
                             "unix_micros(cast(paid_at AS timestamp)) AS paid").collect()  # the session's zone is UTC
    latest, days = {}, defaultdict(list)
    for r in sorted(rows, key=lambda r: r.offset):
        seen = latest.get((r.topic, r.partition))
        behind = None if r.paid is None else max((seen or r.paid) - r.paid, 0)
        days[r.topic, r.partition, r.sent // 86_400_000_000].append((None if r.paid is None else r.sent - r.paid, behind))
        if r.paid is not None:
            latest[r.topic, r.partition] = max(seen or r.paid, r.paid)
    got = jobs.stream_lateness(spark, odd_dir).withColumn("d", F.unix_date("day")).collect()
    assert len(got) == len(days)
    for r in got:
        values = days[r.topic, r.partition, r.d]
        timed = [v for v in values if v[0] is not None]
        assert (r.messages, r.timed_messages) == (len(values), len(timed))
        for i, (p99, most) in enumerate([(r.p99_lag, r.max_lag), (r.p99_behind, r.max_behind)]):
            ranked = sorted(v[i] / 1e6 for v in timed)
            assert (p99, most) == ((ranked[-(-99 * len(ranked) // 100) - 1], ranked[-1]) if ranked else (None, None))


def test_reports_of_latest_versions_ignore_repeats(spark, small_dir):
    rows = jobs.deduplicated_reports(spark, small_dir).collect()
    assert len({(r.report, r.item, r.measure) for r in rows}) == len(rows)
    assert len({r.report for r in rows}) == 7
    revenue = {r.month: r.total_revenue for r in jobs.monthly_revenue(spark, small_dir).collect()}
    assert {r["item"]: r.as_exported for r in rows if r.report == "monthly_revenue"} == revenue


def test_compared_reports_are_split_into_numbers_last(spark, small_dir):
    plan = jobs.deduplicated_reports(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("measure#" in line for line in grouped)


def test_missing_payment_file_is_empty(spark, small_dir):
    root = tempfile.mkdtemp(prefix="paylake-files-")
    payments = load_payments(spark, f"{small_dir}/payments.parquet")
    files.write_csv(payments, f"{root}/a")
    loaded, report = files.load_payment_files(spark, {"2025-01": f"{root}/a", "2025-02": f"{root}/b"})
    assert loaded.schema == payments.schema and loaded.count() == payments.count()
    assert {(r.month, r.file_found, r.row_count) for r in report.collect()} == {("2025-01", True, payments.count()), ("2025-02", False, 0)}
    none, _ = files.load_payment_files(spark, {"2025-02": f"{root}/b"})
    assert none.schema == payments.schema and none.isEmpty()


def test_unreadable_messages_fill_several_tasks(spark):
    root = tempfile.mkdtemp(prefix="paylake-unreadable-")
    spark.range(4000).selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in PAYMENT_SCHEMA]).write.parquet(f"{root}/bronze")
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # few rows would end in one task
    spark.conf.set(joined, False)
    try:
        out = batch.compact_bronze(spark, f"{root}/bronze", f"{root}/out")
    finally:
        spark.conf.unset(joined)
    with_files = out.groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in with_files) == 4000 and len(with_files) > 3


def test_monthly_files_with_equal_headers_are_one_scan(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="paylake-months-")
    payments = load_payments(spark, f"{odd_dir}/payments.parquet")
    paths = {f"m{i} +%": f"{root}/in={i} +%" for i in range(6)}
    for i, path in enumerate(paths.values()):
        files.write_csv(payments.limit(10 * i), path, PAYMENT_COLUMNS[::-1] if i == 5 else None)
    loaded, report = files.load_payment_files(spark, paths)
    assert {r.month: r.row_count for r in report.collect()} == {f"m{i} +%": 10 * i for i in range(6)}
    assert loaded._jdf.queryExecution().optimizedPlan().toString().count(" csv") <= 3


def test_reports_over_latest_versions(spark, odd_dir):
    suite = jobs.latest_version_reports(spark, odd_dir)
    assert len(suite) == 7
    compared = jobs.deduplicated_reports(spark, odd_dir).where("report = 'monthly_revenue' AND latest_version IS NOT NULL")
    assert sorted(r.latest_version for r in compared.collect()) == sorted(r.total_revenue for r in suite["monthly_revenue"].collect())
