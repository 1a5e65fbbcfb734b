"""Seeded stand-in tables: invariants, reproducibility and the delay distribution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paylake.functions.schemas import CUSTOMER_SCHEMA
from paylake.operators import synth

AS_OF = dt.datetime(2026, 1, 1)
UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def test_customers_invariants(spark):
    existing = spark.createDataFrame([("x", "A B", "a@example.com", AS_OF)], CUSTOMER_SCHEMA)
    df = synth.synthesize_customers(spark, 3000, seed=7, as_of=AS_OF, existing=existing)
    rows = df.collect()
    assert len(rows) == 3000 and len({r.customer_id for r in rows}) == 3000
    assert df.where(~F.col("customer_id").rlike(UUID)).count() == 0
    assert all(len(r.name.split()) >= 2 and r.email.count("@") == 1 for r in rows)
    assert all(AS_OF - dt.timedelta(days=365) <= r.created_at < AS_OF for r in rows)


def test_customers_reproducible_and_seeded(spark):
    a = synth.synthesize_customers(spark, 500, seed=1, as_of=AS_OF)
    b = synth.synthesize_customers(spark, 500, seed=1, as_of=AS_OF).repartition(7)
    c = synth.synthesize_customers(spark, 500, seed=2, as_of=AS_OF)
    assert a.exceptAll(b).count() == 0
    assert a.join(c, "customer_id").count() == 0


def test_payments_invariants_and_weights(spark):
    customers = synth.synthesize_customers(spark, 200, seed=3, as_of=AS_OF)
    pays = synth.synthesize_payments(spark, customers, 40000, seed=5, as_of=AS_OF)
    assert pays.count() == 40000 and pays.select("payment_id").distinct().count() == 40000
    assert pays.join(customers, "customer_id", "left_anti").count() == 0
    for c in pays.columns:
        assert pays.where(F.col(c).isNull()).count() == 0, c
    delay = (F.unix_micros(F.col("paid_at").cast("timestamp")) - F.unix_micros(F.col("due_date").cast("timestamp"))) / 86_400_000_000
    stats = pays.select(
        F.avg(delay).alias("mean"), F.avg((delay > 0).cast("double")).alias("late"),
        F.min("amount").alias("lo"), F.max("amount").alias("hi"),
        F.count_if(~delay.isin(0, 2, 5, 10, 15)).alias("odd_delay"),
        F.count_if(F.round("amount", 2) != F.col("amount")).alias("odd_amount"),
        F.min("due_date").alias("first_due"), F.max("due_date").alias("last_due"),
        F.count_if((F.col("created_at") > F.col("due_date"))
                   | (F.col("created_at") < F.col("due_date") - F.expr("INTERVAL 5 DAYS"))).alias("odd_created"),
    ).collect()[0]
    assert abs(stats["mean"] - 4.9) < 0.15 and abs(stats["late"] - 0.70) < 0.015
    assert stats["lo"] >= 20.0 and stats["hi"] <= 500.0 and stats["odd_delay"] == 0 and stats["odd_amount"] == 0
    assert stats["first_due"] >= AS_OF - dt.timedelta(days=60) and stats["last_due"] <= AS_OF
    assert stats["odd_created"] == 0
    assert {r[0] for r in pays.select("currency").distinct().collect()} == {"USD", "EUR", "MAD"}
    assert {r[0] for r in pays.select("channel").distinct().collect()} == {"credit_card", "paypal", "bank_transfer", "cash"}


def test_payments_do_not_depend_on_partitioning(spark):
    customers = synth.synthesize_customers(spark, 50, seed=3, as_of=AS_OF)
    a = synth.synthesize_payments(spark, customers.coalesce(1), 2000, seed=9, as_of=AS_OF)
    b = synth.synthesize_payments(spark, customers.repartition(11), 2000, seed=9, as_of=AS_OF)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
