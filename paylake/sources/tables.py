"""Load the customer and payment tables with their declared schemas.

Columns are selected by name and cast to the declared types, so extra columns in the
files are pruned at the scan and a NaN amount arrives as NULL.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylake.functions.expressions import nan_to_null
from paylake.functions.schemas import CUSTOMER_SCHEMA, PAYMENT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of a table in a lake folder that holds one ``<name>.parquet`` per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, schema) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def conform_payments(df: DataFrame) -> DataFrame:
    out = conform(df, PAYMENT_SCHEMA)
    return out.withColumn("amount", nan_to_null("amount"))


def conform_customers(df: DataFrame) -> DataFrame:
    return conform(df, CUSTOMER_SCHEMA)


def load_payments(spark: SparkSession, path: str) -> DataFrame:
    """Payments from Parquet with the declared schema; NaN amounts become NULL."""
    return conform_payments(spark.read.parquet(path))


def load_customers(spark: SparkSession, path: str) -> DataFrame:
    """Customers from Parquet with the declared schema."""
    return conform_customers(spark.read.parquet(path))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A named table of a lake folder; payments and customers are conformed."""
    path = table_path(data_dir, name)
    if name == "payments":
        return load_payments(spark, path)
    if name == "customers":
        return load_customers(spark, path)
    return spark.read.parquet(path)
