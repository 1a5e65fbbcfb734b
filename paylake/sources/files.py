"""CSV and JSON files of customers and payments.

Readers bind columns by header or field name, never by position, and parse timestamp
text strictly (``yyyy-MM-dd``, ``T`` or a blank, ``HH:mm:ss`` and up to six fraction
digits); text that does not parse becomes NULL and the row is kept. Writers keep all six
fraction digits and keep leading and trailing blanks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paylake.functions.expressions import TIMESTAMP_TEXT_FORMAT, nan_to_null, parse_timestamp_text
from paylake.functions.schemas import (
    CUSTOMER_COLUMNS,
    CUSTOMER_SCHEMA,
    PAYMENT_COLUMNS,
    PAYMENT_SCHEMA,
)
from paylake.sources.store import path_exists

# RFC 4180 quoting (a quote inside a value is doubled); NULL is an empty field and an
# empty string is a quoted empty field, so the two stay apart.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": TIMESTAMP_TEXT_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
}
# A quoted empty field reads as this marker and becomes "" again; an empty field is NULL.
_EMPTY_MARK = "\u0001"
CSV_READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "emptyValue": _EMPTY_MARK,
    "mode": "PERMISSIVE",
}


def _typed(text_df: DataFrame, schema: StructType) -> DataFrame:
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp_ntz":
            c = parse_timestamp_text(c)
        elif f.dataType.typeName() == "double":
            c = nan_to_null(c.try_cast("double"))
        else:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return text_df.select(*cols)


def read_text_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A headed CSV folder with every column as text, named by the header.

    ``multi_line`` allows quoted values with line breaks; it makes each file one task,
    so leave it off for files known to hold single-line values.
    """
    raw = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line).csv(path)
    return raw.select(*[F.when(F.col(c) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(c)).alias(c)
                        for c in raw.columns])


def _read_typed_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool, missing_ok: bool) -> DataFrame:
    if missing_ok and not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return _typed(read_text_csv(spark, path, multi_line), schema)


def read_customers_csv(spark: SparkSession, path: str, multi_line: bool = False, missing_ok: bool = False) -> DataFrame:
    """Typed customers; with ``missing_ok`` a file that is not there yet counts as empty."""
    return _read_typed_csv(spark, path, CUSTOMER_SCHEMA, multi_line, missing_ok)


def read_payments_csv(spark: SparkSession, path: str, multi_line: bool = False, missing_ok: bool = False) -> DataFrame:
    """Typed payments; with ``missing_ok`` a file that is not there yet counts as empty."""
    return _read_typed_csv(spark, path, PAYMENT_SCHEMA, multi_line, missing_ok)


def load_payment_files(spark: SparkSession, paths: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """The payments of all expected files as one typed table, and what each file held.

    ``paths`` maps a month, or any other label, to its file. A missing file adds no rows. Files with the same header are one scan.
    The report has ``month``, ``file_found``, ``row_count`` and the latest ``last_paid_at``.
    """
    found = {month: path_exists(spark, path) for month, path in paths.items()}
    by_header: dict[tuple[str, ...], list[str]] = {}  # files with equal headers are read together
    for month in filter(found.get, paths):
        by_header.setdefault(tuple(spark.read.options(**CSV_READ_OPTIONS).csv(paths[month]).columns), []).append(month)
    labelled = spark.createDataFrame([], PAYMENT_SCHEMA).withColumn("month", F.lit(""))
    for months in by_header.values():
        files = [(file, month) for month in months for file in spark.read.text(paths[month]).inputFiles()]
        raw = spark.read.options(**CSV_READ_OPTIONS).csv([paths[month] for month in months])
        text = raw.select(*(F.when(F.col(c) != _EMPTY_MARK, F.col(c)).when(F.col(c).isNotNull(), "").alias(c) for c in raw.columns),
                          F.input_file_name().alias("_file"))
        typed = _typed(text, StructType([*PAYMENT_SCHEMA.fields, StructField("_file", StringType())]))
        labelled = labelled.unionByName(typed.join(spark.createDataFrame(files, "_file string, month string"), "_file").drop("_file"))
    held = labelled.groupBy("month").agg(F.count(F.lit(1)).alias("row_count"), F.max("paid_at").alias("last_paid_at"))
    expected = spark.createDataFrame(list(found.items()), "month string, file_found boolean")
    report = expected.join(held, "month", "left").select(
        "month", "file_found", F.coalesce("row_count", F.lit(0).cast("long")).alias("row_count"), "last_paid_at")
    return labelled.drop("month"), report


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None,
              timestamp_format: str = TIMESTAMP_TEXT_FORMAT, mode: str = "overwrite",
              partition_by: list[str] | None = None) -> str:
    """Write one headed CSV folder in the given column order, replacing earlier output."""
    out = df.select(*(columns or df.columns))
    writer = out.write.mode(mode).options(**{**CSV_WRITE_OPTIONS, "timestampNTZFormat": timestamp_format})
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


def _text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def read_customers_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Customers from JSON: JSON Lines, or with ``multi_line`` whole files of arrays."""
    raw = spark.read.schema(_text_schema(CUSTOMER_COLUMNS)).option("multiLine", multi_line).json(path)
    return _typed(raw, CUSTOMER_SCHEMA)


def append_customers_json(customers: DataFrame, path: str) -> str:
    """Append customer entries as JSON Lines; earlier files are never rewritten."""
    (customers.select(*CUSTOMER_COLUMNS).write.mode("append")
     .option("timestampNTZFormat", TIMESTAMP_TEXT_FORMAT).json(path))
    return path
