"""Stand-in customers and payments, reproducible from a seed.

Every value is drawn from ``xxhash64(seed, row id, field)``, so a row's content depends
only on its id and the seed -- never on partitioning, task order or cluster size --
and generation scales out with ``spark.range``.

Payments pick their customer uniformly by joining a drawn rank to a dense rank of the
customer ids. The rank is computed distributed: range-partition the ids, number them
within each partition, and add per-partition offsets (one small row per partition).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylake.functions.expressions import ntz_literal
from paylake.functions.rules import DEFAULT_AS_OF, KNOWN_CHANNELS, KNOWN_CURRENCIES, KNOWN_STATUSES

# Syllables that names are assembled from (first names of two, last names of three).
NAME_SYLLABLES = ["ka", "lo", "mi", "ra", "ten", "vo", "si", "da", "ne", "bu",
                  "ril", "za", "po", "fe", "lu", "gan", "mor", "ti", "sha", "el"]
# Reserved example domains for contact addresses.
EMAIL_DOMAINS = ["example.com", "example.org", "example.net"]

# Payment delays in days and their weights in tenths: 0 (3), 2 (2), 5 (2), 10 (2), 15 (1).
DELAY_DAYS = [0, 2, 5, 10, 15]
DELAY_WEIGHTS_TENTHS = [3, 2, 2, 2, 1]

DUE_WINDOW_DAYS = 60
CREATED_BEFORE_DUE_DAYS = 5
MICROS_PER_DAY = 86_400_000_000


def draw(seed: int, field: str, modulus: int, row: str | Column = "id") -> Column:
    """A uniform integer in ``[0, modulus)`` for a row, a seed and a field name."""
    row = F.col(row) if isinstance(row, str) else row
    return F.pmod(F.xxhash64(F.lit(int(seed)), row, F.lit(field)), F.lit(int(modulus)))


def pick(values: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (index + 1).cast("int"))


def uuid_text(seed: int, field: str, row: str | Column = "id") -> Column:
    """Version-4 style UUID text (lower-case hex) from a hash of seed, row and field."""
    row = F.col(row) if isinstance(row, str) else row
    h = F.sha2(F.concat_ws(":", F.lit(str(seed)), row.cast("string"), F.lit(field)), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 17, 1), 16, 10).cast("int") % 4) + 1, 1)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(variant, F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )


def _word(seed: int, field: str, syllables: int) -> Column:
    parts = [pick(NAME_SYLLABLES, draw(seed, f"{field}{i}", len(NAME_SYLLABLES))) for i in range(syllables)]
    return F.initcap(F.concat(*parts))


def synthesize_customers(spark: SparkSession, n: int, seed: int = 42,
                         as_of: _dt.datetime = DEFAULT_AS_OF, existing: DataFrame | None = None) -> DataFrame:
    """``n`` customers: UUID ids, two-word names, example-domain emails, sign-up in the last year.

    With ``existing`` given, ids already present there are rejected; a hash-drawn UUID
    collides with probability near 2^-122, so this never shrinks the table in practice.
    """
    base = spark.range(int(n))
    first, last = _word(seed, "first", 2), _word(seed, "last", 3)
    out = base.select(
        uuid_text(seed, "customer").alias("customer_id"),
        F.concat_ws(" ", first, last).alias("name"),
        F.concat(
            F.lower(first), F.lit("."), F.lower(last), draw(seed, "mailno", 1000).cast("string"),
            F.lit("@"), pick(EMAIL_DOMAINS, draw(seed, "domain", len(EMAIL_DOMAINS))),
        ).alias("email"),
        (ntz_literal(as_of) - F.make_dt_interval(
            F.lit(0), F.lit(0), F.lit(0),
            (draw(seed, "created", 365 * MICROS_PER_DAY) + 1).cast("decimal(18,0)") / F.lit(1_000_000),
        )).alias("created_at"),
    )
    if existing is not None:
        out = out.join(existing.select("customer_id"), "customer_id", "left_anti")
    return out


def dense_rank_ids(customers: DataFrame, key: str = "customer_id", partitions: int | None = None) -> DataFrame:
    """``(key, rank)`` with ranks 0..m-1 in key order, computed without a single-task sort."""
    ids = customers.select(key).where(F.col(key).isNotNull()).distinct()
    n_parts = partitions or int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = ids.repartitionByRange(n_parts, key).sortWithinPartitions(key)
    numbered = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
    numbered = numbered.checkpoint(eager=True)
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0)))
    # One row per partition: a bounded broadcast.
    return numbered.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid").select(
        key, (F.col("_offset") + F.col("_pos")).alias("rank"))


def synthesize_payments(spark: SparkSession, customers: DataFrame, n: int, seed: int = 42,
                        as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """``n`` payments of the given customers with the generator's ranges and delay weights."""
    ranked = dense_rank_ids(customers)
    m = ranked.count()
    if m == 0:
        raise ValueError("synthesize_payments needs at least one customer")
    cum, bounds = 0, []
    for days, w in zip(DELAY_DAYS, DELAY_WEIGHTS_TENTHS):
        cum += w
        bounds.append((cum, days))
    u = draw(seed, "delay", 10)
    delay = None
    for upper, days in bounds:
        delay = F.when(u < upper, F.lit(days)) if delay is None else delay.when(u < upper, F.lit(days))
    due = ntz_literal(as_of) - F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0),
        draw(seed, "due", DUE_WINDOW_DAYS * MICROS_PER_DAY).cast("decimal(18,0)") / F.lit(1_000_000))
    created_back = F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0),
        draw(seed, "created", CREATED_BEFORE_DUE_DAYS * MICROS_PER_DAY).cast("decimal(18,0)") / F.lit(1_000_000))
    rows = spark.range(int(n)).select(
        "id",
        draw(seed, "customer", m).alias("rank"),
        uuid_text(seed, "payment").alias("payment_id"),
        due.alias("due_date"),
        delay.alias("_delay"),
        ((F.lit(2000) + draw(seed, "amount", 48001)).cast("double") / F.lit(100.0)).alias("amount"),
        pick(list(KNOWN_CURRENCIES), draw(seed, "currency", len(KNOWN_CURRENCIES))).alias("currency"),
        pick(list(KNOWN_STATUSES), draw(seed, "status", len(KNOWN_STATUSES))).alias("status"),
        pick(list(KNOWN_CHANNELS), draw(seed, "channel", len(KNOWN_CHANNELS))).alias("channel"),
    ).withColumns({
        "paid_at": F.col("due_date") + F.make_dt_interval(F.col("_delay")),
        "created_at": F.col("due_date") - created_back,
    })
    return rows.join(ranked, "rank").select(
        "payment_id", "customer_id", "due_date", "paid_at", "amount", "currency", "status", "channel", "created_at")
