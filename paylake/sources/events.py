"""Payment and customer messages: decode, parse, validate and encode.

A message value is UTF-8 JSON. It is parsed once into a ``VARIANT`` (binary JSON,
JVM-side), and each field is taken by exact name with a strict type rule: text as
given, ``amount`` only when it is a JSON number, timestamps only from text of the
accepted form. Anything that is not a JSON object yields a row of NULLs, so one bad
message never stops a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paylake.functions.expressions import TIMESTAMP_TEXT_PATTERN, nan_to_null, timestamp_text
from paylake.functions.rules import PAYMENT_TOPIC
from paylake.functions.schemas import CUSTOMER_COLUMNS, EVENT_SCHEMA, PAYMENT_COLUMNS, PAYMENT_SCHEMA, PAYMENT_TIMESTAMPS

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def value_text(value: str | Column = "value") -> Column:
    """Message bytes decoded as UTF-8 text (NULL stays NULL)."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("string")


def _parsed(text: Column) -> Column:
    """The text parsed as the first of two items of an array; the parser alone would ignore
    whatever follows the first value."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end"]')))


def _as_object(text: Column, parsed: Column | None = None) -> Column:
    """The parsed JSON when the text is one JSON object and nothing else, otherwise NULL."""
    parsed = _parsed(text) if parsed is None else parsed
    alone = (F.try_variant_get(parsed, "$[1]", "string") == "end") & F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(text.rlike(r"^\s*\{") & alone, F.try_variant_get(parsed, "$[0]", "variant"))


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _text_field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "string")


def _is_json_string(v: Column) -> Column:
    return F.schema_of_variant(v) == F.lit("STRING")


def _is_json_number(v: Column) -> Column:
    kind = F.schema_of_variant(v)
    return kind.isin(*_NUMBER_TYPES) | kind.startswith("DECIMAL")


_OBJ = "_obj"


def _with_object(df: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """Stage 1: the parsed JSON object of each message (NULL when not an object)."""
    parsed = df.select(*keep, text.alias("_text")).select(*keep, "_text", _parsed(F.col("_text")).alias("_parsed"))
    return parsed.select(*keep, "_text", _as_object(F.col("_text"), F.col("_parsed")).alias(_OBJ))


def _with_field_variants(df: DataFrame, names: list[str], keep: list[str]) -> DataFrame:
    """Stage 2: each field's JSON value, extracted once (later stages reuse it).

    Staging keeps Catalyst from inlining the extraction into every expression that
    reads the field, so each message is parsed once and each field looked up once.
    """
    return df.select(*keep, *[_field(F.col(_OBJ), n).alias(f"_v_{n}") for n in names])


def _typed_timestamp(v: Column) -> Column:
    text = F.try_variant_get(v, "$", "string")
    ok = _is_json_string(v) & text.rlike(TIMESTAMP_TEXT_PATTERN)
    return F.when(ok, text.try_cast("timestamp_ntz"))


def _typed_amount(v: Column) -> Column:
    return nan_to_null(F.when(_is_json_number(v), F.try_variant_get(v, "$", "double")))


def _typed(name: str, timestamps: tuple[str, ...]) -> Column:
    v = F.col(f"_v_{name}")
    if name in timestamps:
        c = _typed_timestamp(v)
    elif name == "amount":
        c = _typed_amount(v)
    else:
        c = F.try_variant_get(v, "$", "string")
    return c.alias(name)


def _parse(df: DataFrame, text: Column, names: list[str], timestamps: tuple[str, ...],
           keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    staged = _with_field_variants(_with_object(df, text, keep), names, keep)
    # Filters on the fields stay above ``inline``, where they do not repeat the parse.
    return staged.select(*keep, F.inline(F.array(F.struct(*[_typed(n, timestamps) for n in names]))))


def parse_payment_events(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed payment row per message; unreadable messages give all-NULL rows.

    ``keep`` names message columns (e.g. offset) to carry along in front.
    """
    return _parse(events, value_text("value"), PAYMENT_COLUMNS, PAYMENT_TIMESTAMPS, keep)


def parse_customer_events(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One typed customer row per message; unreadable messages give all-NULL rows."""
    return _parse(events, value_text("value"), CUSTOMER_COLUMNS, ("created_at",), keep)


def read_event_text(events: DataFrame) -> DataFrame:
    """Each message's position, delivery time and decoded text."""
    return events.select("topic", "partition", "offset", "timestamp", value_text("value").alias("value"))


def _reason(timestamps: tuple[str, ...]) -> Column:
    """Why a staged payment message cannot go to bronze as it is, or NULL when it can.

    ``unreadable``: NULL, empty, not JSON, or JSON but not an object. ``bad_field``: an
    object whose present, non-null amount is not a number, or whose present, non-null
    timestamp is not text of the accepted form.
    """
    def present(v):
        return v.isNotNull() & ~F.is_variant_null(v)

    amount = F.col("_v_amount")
    bad = present(amount) & ~_is_json_number(amount)
    for name in timestamps:
        v = F.col(f"_v_{name}")
        bad = bad | (present(v) & _typed_timestamp(v).isNull())
    return F.when(F.col(_OBJ).isNull(), F.lit("unreadable")).when(bad, F.lit("bad_field"))


def route_payment_events(events: DataFrame) -> DataFrame:
    """Every message with its destination: ``bronze`` (parsed fields) or ``quarantine``.

    One projection computes the reason and the parsed fields together, so each message
    is parsed once; writing the result partitioned by ``dest`` puts each message in
    exactly one place in a single pass. (Filtering on the reason instead would let the
    optimizer push the filter below the staged parse and repeat it per row.)

    Columns: dest, topic, partition, offset, the nine payment fields (NULL for
    quarantined messages), value (message text, NULL for bronze rows) and reason.
    """
    keep = ["topic", "partition", "offset"]
    staged = _with_field_variants(_with_object(events, value_text("value"), keep), PAYMENT_COLUMNS,
                                  keep + ["_text", _OBJ])
    checked = staged.withColumn("reason", _reason(PAYMENT_TIMESTAMPS))
    good = F.col("reason").isNull()
    return checked.select(
        F.when(good, F.lit("bronze")).otherwise(F.lit("quarantine")).alias("dest"),
        *keep,
        *[F.when(good, _typed(n, PAYMENT_TIMESTAMPS)).alias(n) for n in PAYMENT_COLUMNS],
        F.when(~good, F.col("_text")).alias("value"),
        "reason",
    )


def write_routed_payment_events(events: DataFrame, root: str, mode: str = "append") -> str:
    """Write good messages to ``<root>/dest=bronze`` and bad ones to ``<root>/dest=quarantine``."""
    route_payment_events(events).write.mode(mode).partitionBy("dest").parquet(root)
    return root


def _read_routed(spark: SparkSession, root: str, dest: str) -> DataFrame:
    """Messages of one destination, which may have received none."""
    position = [EVENT_SCHEMA[c] for c in ("topic", "partition", "offset")]
    text = [StructField(c, StringType()) for c in ("value", "reason", "dest")]
    return spark.read.schema(StructType(position + PAYMENT_SCHEMA.fields + text)).parquet(root).where(F.col("dest") == dest)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _read_routed(spark, root, "quarantine").select("topic", "partition", "offset", "value", "reason")


def read_routed_bronze(spark: SparkSession, root: str) -> DataFrame:
    return _read_routed(spark, root, "bronze").select(*PAYMENT_COLUMNS)


def encode_payment_events(payments: DataFrame, topic: str = PAYMENT_TOPIC) -> DataFrame:
    """Each payment as one UTF-8 JSON message (no key) for ``topic``.

    Timestamps are ISO text with six fraction digits; NULL and NaN fields are left out.
    """
    fields = []
    for name in PAYMENT_COLUMNS:
        if name in PAYMENT_TIMESTAMPS:
            fields.append(timestamp_text(name).alias(name))
        elif name == "amount":
            fields.append(nan_to_null("amount").alias("amount"))
        else:
            fields.append(F.col(name))
    value = F.encode(F.to_json(F.struct(*fields)), "UTF-8")
    return payments.select(F.lit(topic).alias("topic"), value.alias("value"))


def send_payment_events(payments: DataFrame, *, topic: str = PAYMENT_TOPIC,
                        kafka_options: dict[str, str] | None = None, path: str | None = None) -> None:
    """Send each payment as a JSON message to a Kafka topic, or append it to a folder.

    The folder holds Parquet files with the message columns (``key`` NULL, ``value``,
    ``topic``) that a landing-folder stream source reads like the topic.
    """
    messages = encode_payment_events(payments, topic).select(
        F.lit(None).cast("binary").alias("key"), "value", "topic")
    if kafka_options:
        messages.write.format("kafka").options(**kafka_options).save()
    elif path:
        messages.write.mode("append").parquet(path)
    else:
        raise ValueError("give kafka_options or path")


def customers_from_json_arrays(documents: DataFrame, body: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Customer rows from documents that each hold a JSON array of customer objects.

    One row per array element, repeats kept; ``\\uXXXX`` escapes decode to the same
    text as raw Unicode; ``created_at`` only from text of the accepted form. ``keep`` names
    document columns to carry along in front, followed by each element's ``position``.
    """
    keep = keep or []
    elements = documents.select(*keep, F.posexplode(F.try_variant_get(F.try_parse_json(F.col(body)), "$", "array<variant>")).alias("position", "obj"))
    return elements.select(
        *keep, "position",
        _text_field(F.col("obj"), "customer_id").alias("customer_id"),
        _text_field(F.col("obj"), "name").alias("name"),
        _text_field(F.col("obj"), "email").alias("email"),
        _typed_timestamp(_field(F.col("obj"), "created_at")).alias("created_at"),
    ).select(*keep, *(["position"] if keep else []), *CUSTOMER_COLUMNS)


def unreadable_lists(documents: DataFrame, body: str = "body") -> DataFrame:
    """The documents that hold no JSON array, from which no customers can be read."""
    return documents.where(F.try_variant_get(F.try_parse_json(F.col(body)), "$", "array<variant>").isNull())
