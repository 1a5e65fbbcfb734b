"""Salted joins give the same rows as plain joins, and no task gets many more than its share."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylake.operators import metrics
from paylake.operators.grace import grace_elapsed
from paylake.operators.skew import hot_keys, salted_join
from paylake.sources.tables import load_payments


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def payments(spark, odd_dir):
    return load_payments(spark, f"{odd_dir}/payments.parquet")


@pytest.fixture(scope="module")
def per_customer(payments):
    return metrics.customer_metrics_elapsed(payments).checkpoint()


@pytest.mark.parametrize("rows_per_task", [3, 1_000_000])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_equals_plain_join(payments, per_customer, how, rows_per_task):
    hot = hot_keys(per_customer, "customer_id", "total_payments", rows_per_task)
    assert (hot is None) == (rows_per_task > 3)
    plain = payments.join(per_customer, "customer_id", how)
    assert same_rows(salted_join(payments, per_customer, "customer_id", how, hot).select(*plain.columns), plain)


def test_salted_grace_equals_plain_grace(payments, per_customer):
    hot = hot_keys(per_customer, "customer_id", "total_payments", 3)
    assert same_rows(grace_elapsed(payments, per_customer, hot_customers=hot), grace_elapsed(payments))


def test_no_partition_far_above_its_share(spark):
    """Made-up payments: a third of one customer, a third of none, the rest of many."""
    rows = spark.range(30_000).select("id", F.expr("CASE id % 3 WHEN 0 THEN 'big' WHEN 1 THEN NULL ELSE 'c' || id END AS customer_id"))
    counts = rows.where("customer_id IS NOT NULL").groupBy("customer_id").agg(F.count("id").alias("n")).checkpoint()
    hot = hot_keys(counts, "customer_id", "n", 200)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = salted_join(rows, counts, "customer_id", "left", hot)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 30_000 and max(sizes) < 1.5 * 30_000 / 8
