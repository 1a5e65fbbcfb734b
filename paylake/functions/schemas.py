"""Explicit schemas for every table the library reads or writes.

Batch and stream code share these, so a bronze file written by a stream reads back with
the same types as a payment file loaded in batch.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

CUSTOMER_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("name", StringType()),
        StructField("email", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)
CUSTOMER_COLUMNS = CUSTOMER_SCHEMA.fieldNames()

PAYMENT_SCHEMA = StructType(
    [
        StructField("payment_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("due_date", TimestampNTZType()),
        StructField("paid_at", TimestampNTZType()),
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("status", StringType()),
        StructField("channel", StringType()),
        StructField("created_at", TimestampNTZType()),
    ]
)
PAYMENT_COLUMNS = PAYMENT_SCHEMA.fieldNames()
PAYMENT_TIMESTAMPS = ("due_date", "paid_at", "created_at")

# A message as a Kafka source delivers it; landing folders of topic dumps use it too.
EVENT_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Per-customer metric columns, in output order.
METRIC_COLUMNS = [
    "avg_delay",
    "max_delay",
    "total_payments",
    "late_count",
    "total_paid_usd",
    "late_ratio",
]

# Enriched payment under the calendar rules (the silver layer), in output order.
ENRICHED_CALENDAR_COLUMNS = [
    "customer_id",
    "payment_id",
    "due_date",
    "paid_at",
    "amount",
    "currency",
    "status",
    "channel",
    "created_at",
    "delay_days",
    "is_late",
    "amount_usd",
    *METRIC_COLUMNS,
    "custom_due_date",
    "is_late_post_grace",
]

ENRICHED_CALENDAR_SCHEMA = StructType(
    [
        StructField("customer_id", StringType()),
        StructField("payment_id", StringType()),
        StructField("due_date", TimestampNTZType()),
        StructField("paid_at", TimestampNTZType()),
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("status", StringType()),
        StructField("channel", StringType()),
        StructField("created_at", TimestampNTZType()),
        StructField("delay_days", IntegerType()),
        StructField("is_late", IntegerType()),
        StructField("amount_usd", DoubleType()),
        StructField("avg_delay", DoubleType()),
        StructField("max_delay", IntegerType()),
        StructField("total_payments", LongType()),
        StructField("late_count", LongType()),
        StructField("total_paid_usd", DoubleType()),
        StructField("late_ratio", DoubleType()),
        StructField("custom_due_date", DateType()),
        StructField("is_late_post_grace", IntegerType()),
    ]
)

# The declared 14-column silver record.
ENRICHED_CONTRACT_SCHEMA = StructType(
    [
        StructField("payment_id", StringType()),
        StructField("customer_id", StringType()),
        StructField("due_date", TimestampNTZType()),
        StructField("paid_at", TimestampNTZType()),
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("status", StringType()),
        StructField("channel", StringType()),
        StructField("delay_days", IntegerType()),
        StructField("is_late", IntegerType()),
        StructField("amount_usd", DoubleType()),
        StructField("avg_delay", DoubleType()),
        StructField("custom_due_date", DateType()),
        StructField("is_late_post_grace", IntegerType()),
    ]
)

# Enriched payment under the elapsed rules (the published "payments" table).
GRACE_ELAPSED_SCHEMA = StructType(
    list(PAYMENT_SCHEMA.fields)
    + [
        StructField("delay_days", LongType()),
        StructField("is_late", BooleanType()),
        StructField("amount_usd", DoubleType()),
        StructField("grace_days", LongType()),
        StructField("custom_due_date", TimestampNTZType()),
        StructField("is_late_post_grace", BooleanType()),
    ]
)
