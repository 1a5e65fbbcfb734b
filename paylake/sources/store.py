"""Stored tables: replace named tables in full and read them back.

A store is a folder with one sub-folder per table (Parquet by default). Replacing a
table is ``mode("overwrite")`` on its own path, so publishing twice never doubles rows.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stored_path(store: str, name: str) -> str:
    return os.path.join(store, name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists; resolving a file relation lists it without running a job."""
    try:
        spark.read.format("text").load(path)
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise


def write_table(df: DataFrame, store: str, name: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> str:
    path = stored_path(store, name)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_table(spark: SparkSession, store: str, name: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(stored_path(store, name))


def _latest_version(spark: SparkSession, store: str, name: str) -> int:
    log = stored_path(store, f"{name}_versions")
    return spark.read.parquet(log).agg(F.max("version")).first()[0] if path_exists(spark, log) else 0


def write_version(df: DataFrame, store: str, name: str) -> None:
    """Write a new version of a table beside the old ones, then make it the one that is read.

    ``df`` may read the version before. A crash leaves that one in force, and the next
    attempt replaces what the crashed one wrote.
    """
    spark = df.sparkSession
    version = _latest_version(spark, store, name) + 1
    write_table(df, stored_path(store, name), f"version={version}")
    (spark.range(version, version + 1, numPartitions=1).withColumnRenamed("id", "version")
     .write.mode("append").parquet(stored_path(store, f"{name}_versions")))


def read_version(spark: SparkSession, store: str, name: str) -> DataFrame:
    return read_table(spark, stored_path(store, name), f"version={_latest_version(spark, store, name)}")


def row_counts(spark: SparkSession, store: str, names: list[str], fmt: str = "parquet") -> DataFrame:
    """``(table_name, row_count)`` per stored table, counted from storage."""
    parts = [
        read_table(spark, store, n, fmt).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    return reduce(DataFrame.unionByName, parts)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], store: str,
                   fmt: str = "parquet") -> DataFrame:
    """Replace each named table in the store and report the stored row counts."""
    for name, df in tables.items():
        write_table(df, store, name, fmt)
    return row_counts(spark, store, list(tables), fmt)


def register_views(spark: SparkSession, store: str, names: list[str], fmt: str = "parquet") -> None:
    for name in names:
        read_table(spark, store, name, fmt).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, store: str, names: list[str], query: str,
            args: dict | None = None, fmt: str = "parquet") -> DataFrame:
    """Caller-supplied Spark SQL over the stored tables, each visible under its name."""
    register_views(spark, store, names, fmt)
    return spark.sql(query, args) if args else spark.sql(query)


def publish_to_catalog(spark: SparkSession, tables: dict[str, DataFrame], database: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Replace each named table in the session catalog (``saveAsTable``) and count it back."""
    names = []
    for name, df in tables.items():
        full = f"{database}.{name}" if database else name
        df.write.mode("overwrite").format(fmt).saveAsTable(full)
        names.append((name, full))
    parts = [spark.table(full).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, full in names]
    return reduce(DataFrame.unionByName, parts)


def publish_to_jdbc(spark: SparkSession, tables: dict[str, DataFrame], url: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Replace each named table in a database over JDBC and count it back."""
    props = dict(properties or {})
    for name, df in tables.items():
        df.write.jdbc(url, name, mode="overwrite", properties=props)
    parts = [spark.read.jdbc(url, n, properties=props).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in tables]
    return reduce(DataFrame.unionByName, parts)
