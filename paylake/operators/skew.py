"""Joins of a large table to a one-row-per-key table when a few keys are very large.

A customer can hold a third of all payments. Joining payments to per-customer values
then sends that customer's rows to one task. ``salted_join`` spreads such rows over as
many tasks as their number asks for, by a deterministic hash of each row (task retries
recompute the same salt), and repeats only the hot keys' small-side rows once per salt.
Rows without a key match nothing and are spread by the same hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
MOST_HOT_KEYS = 100_000


def hot_keys(per_key: DataFrame, key: str, count_col: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame | None:
    """Keys with more rows than one task should hold, and over how many tasks to spread each.

    None if there are none. On tables of more than ``MOST_HOT_KEYS * rows_per_task`` rows
    a task's share grows with the table, so the result never has more than MOST_HOT_KEYS
    rows and may be broadcast. ``per_key`` is read twice; store or checkpoint it first.
    """
    counted = per_key.where(F.col(key).isNotNull())
    total, most = counted.agg(F.sum(count_col), F.max(count_col)).first()
    share = max(rows_per_task, (total or 0) // MOST_HOT_KEYS)
    if (most or 0) <= share:
        return None
    return counted.where(F.col(count_col) > share).select(key, F.ceil(F.col(count_col) / share).cast("int").alias("_salts"))


def salted_join(big: DataFrame, small: DataFrame, key: str, how: str, hot: DataFrame | None = None) -> DataFrame:
    """``big.join(small, key, how)`` with the rows of ``hot`` keys, and of none, spread over tasks."""
    if hot is None and how != "left":
        return big.join(small, key, how)  # drops rows without a key before the shuffle
    row_hash, salts = F.xxhash64(*big.columns), F.lit(1)
    if hot is not None:
        big, small = (df.join(F.broadcast(hot), key, "left") for df in (big, small))
        salts = F.coalesce("_salts", F.lit(1))
    salt = F.when(F.col(key).isNull(), row_hash).otherwise(F.pmod(row_hash, salts))
    repeated = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts.cast("long") - 1))).drop("_salts")
    return big.withColumn("_salt", salt).drop("_salts").join(repeated, [key, "_salt"], how).drop("_salt")
