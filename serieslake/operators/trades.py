"""From trade-topic records to one row per trade.

A record read twice (same topic, partition and offset) yields its trades
once; a message produced twice (same payload, new offset) yields them again,
since the topic cannot tell a resend from a new message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.columns import calendar_parts, epoch_millis, epoch_millis_to_second
from serieslake.sources.messages import RECORD_KEY, decode_payload


def explode_trades(records: DataFrame) -> DataFrame:
    """One row per element of ``data`` of records whose type is ``"trade"``.

    Columns: ``topic, partition, offset, arrival`` (record timestamp),
    ``trade_index`` (0-based position), ``symbol, price, volume, conditions,
    t`` (epoch milliseconds).  NULL or empty ``data`` yields no row.  The JSON
    is parsed once; the type test happens inside the generator's input so no
    second parse is planned.
    """
    msg = decode_payload("value")
    parsed = records.select(*RECORD_KEY, F.col("timestamp").alias("arrival"), msg.alias("_m"))
    exploded = parsed.select(
        *RECORD_KEY,
        "arrival",
        F.posexplode(F.when(F.col("_m.type") == F.lit("trade"), F.col("_m.data"))).alias("trade_index", "_d"),
    )
    return exploded.select(
        *RECORD_KEY,
        "arrival",
        F.col("trade_index").cast("int").alias("trade_index"),
        F.col("_d.s").alias("symbol"),
        F.col("_d.p").alias("price"),
        F.col("_d.v").alias("volume"),
        F.col("_d.c").alias("conditions"),
        F.col("_d.t").alias("t"),
    )


def valid_trades(records: DataFrame, *, millisecond: bool = False) -> DataFrame:
    """Trades of distinct trade records, with ``trade_timestamp``.

    ``trade_timestamp`` is ``t`` truncated to the second, or kept to the
    millisecond with ``millisecond=True``.  Batch input is deduplicated here;
    streaming callers deduplicate inside their stateful step instead.  A
    repeated read is an identical row, so its trades are too: they are removed
    after decoding, which keeps the message text out of the shuffle.
    """
    trades = explode_trades(records)
    if not records.isStreaming:
        trades = trades.distinct()
    ts = epoch_millis(F.col("t")) if millisecond else epoch_millis_to_second(F.col("t"))
    return trades.withColumn("trade_timestamp", ts)


def silver_trades(trades: DataFrame) -> DataFrame:
    """Silver trade rows: typed fields, message coordinates and calendar parts."""
    return trades.select(
        F.col("topic").alias("_topic"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        "trade_index",
        "symbol",
        "price",
        "volume",
        "conditions",
        epoch_millis(F.col("t")).alias("trade_time"),
        epoch_millis_to_second(F.col("t")).alias("trade_timestamp"),
        *calendar_parts(epoch_millis_to_second(F.col("t")), hour=True),
    )


SILVER_TRADE_COLUMNS = (
    "_topic", "_partition", "_offset", "trade_index", "symbol", "price", "volume",
    "conditions", "trade_time", "trade_timestamp", "year", "month", "day", "hour",
)
