"""Trade-topic records: envelope handling, payload decoding and gating.

Records arrive with the message-source columns (``key, value, topic,
partition, offset, timestamp, timestampType, headers``).  ``value`` holds UTF-8
JSON with the declared trade payload below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared payload of a trade message.  ``v`` is read as double so fractional
# volumes survive (a bigint field would turn them into NULL).
TRADE_PAYLOAD_DDL = (
    "type string, data array<struct<c:array<string>, p:double, s:string, t:bigint, v:double>>"
)

ENVELOPE_COLUMNS = ("key", "value", "topic", "partition", "offset", "timestamp", "timestampType", "headers")
RECORD_KEY = ("topic", "partition", "offset")


def decode_payload(value: Column | str = "value", ddl: str = TRADE_PAYLOAD_DDL) -> Column:
    """Parse a binary or string JSON column with a declared schema.

    Text that is not valid JSON gives a struct of NULL fields, never an error.
    """
    c = F.col(value) if isinstance(value, str) else value
    return F.from_json(c.cast("string"), ddl)


def prefix_envelope(records: DataFrame, prefix: str = "_") -> DataFrame:
    """Rename every column with a leading prefix (``topic`` -> ``_topic``)."""
    return records.toDF(*[f"{prefix}{c}" for c in records.columns])


def decode_messages(
    records: DataFrame,
    *,
    value_format: str = "json",
    ddl: str = TRADE_PAYLOAD_DDL,
    ingested_at: bool = True,
) -> DataFrame:
    """Bronze shape of topic records.

    Envelope columns gain a ``_`` prefix; with ``value_format="json"`` the
    payload is decoded with ``ddl`` and its fields become top-level columns
    (``_value`` is dropped); ``"string"`` keeps the payload as text in
    ``value``.  ``_ingested_at`` stamps the processing time.
    """
    env = prefix_envelope(records)
    if value_format == "json":
        out = env.select(
            *[c for c in env.columns if c != "_value"],
            decode_payload("_value", ddl).alias("_payload"),
        ).select("*", "_payload.*").drop("_payload")
    elif value_format == "string":
        out = env.withColumn("value", F.col("_value").cast("string")).drop("_value")
    else:
        raise NotImplementedError(f"unsupported message value format: {value_format!r}")
    if ingested_at:
        out = out.withColumn("_ingested_at", F.current_timestamp())
    return out


def trade_gate(records: DataFrame) -> DataFrame:
    """Keep records whose value is a JSON object with ``type`` exactly ``"trade"``.

    Adds ``payload``: the message as UTF-8 JSON text, ready for any text sink.
    The original text is kept (it is already valid JSON), so the payload
    parses to exactly the value received, NULL fields and all.  Messages
    with empty or NULL ``data`` pass.
    """
    msg_type = F.from_json(F.col("value").cast("string"), "type string")["type"]
    return records.filter(msg_type == F.lit("trade")).withColumn("payload", F.col("value").cast("string"))


def quarantine_reason(value: Column | str = "value") -> Column:
    """Why a record yields no trades, or NULL when it does.

    ``invalid_json`` when the value is not a JSON object, ``not_trade`` when
    ``type`` is not exactly ``"trade"``, ``empty_data`` when ``data`` is NULL
    or empty.
    """
    c = F.col(value) if isinstance(value, str) else value
    text = c.cast("string")
    as_object = F.from_json(text, "map<string,string>")
    msg = F.from_json(text, TRADE_PAYLOAD_DDL)
    return (
        F.when(as_object.isNull(), F.lit("invalid_json"))
        .when(F.coalesce(msg["type"] != F.lit("trade"), F.lit(True)), F.lit("not_trade"))
        .when(F.coalesce(F.size(msg["data"]) <= 0, F.lit(True)), F.lit("empty_data"))
    )


def read_topic(
    spark,
    bootstrap_servers: str,
    topic: str,
    *,
    starting_offsets: str = "earliest",
    include_headers: bool = True,
    **options,
) -> DataFrame:
    """Subscribe to a message topic as a stream, from the earliest offset by default, with headers.

    Uses Spark's ``kafka`` source, which must be on the cluster's classpath;
    its columns are exactly the message-source columns the rest of this
    package expects.  Extra ``options`` (security settings, rate limits) are
    passed through unchanged.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true" if include_headers else "false")
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    try:
        return reader.load()
    except Exception as exc:
        if "kafka" in str(exc).lower():
            raise RuntimeError(
                "the kafka source is not available in this session; add Spark's Kafka connector package"
            ) from exc
        raise
