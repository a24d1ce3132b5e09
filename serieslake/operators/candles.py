"""OHLCV candles over epoch-aligned, half-open tumbling windows.

Rules (shared by batch and streaming):

* open is the price of the least ``(trade_timestamp, price)`` pair among
  trades with a price, close the price of the greatest pair;
* high and low are the largest and smallest price;
* volume sums the non-NULL volumes (NULL when there are none);
* trade_count counts every trade, priced or not;
* empty windows give no row; the row is labelled by the window start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.functions.columns import calendar_parts

CANDLE_COLUMNS = (
    "trade_timestamp", "symbol", "open", "high", "low", "close", "volume",
    "trade_count", "year", "month", "day", "hour", "minute",
)


def _finish(df: DataFrame, start: Column) -> DataFrame:
    return df.select(
        start.alias("trade_timestamp"),
        "symbol", "open", "high", "low", "close", "volume",
        F.col("trade_count").cast("bigint").alias("trade_count"),
        *calendar_parts(start, hour=True, minute=True),
    )


def candles(trades: DataFrame, window: str = "5 minutes", *, ts_col: str = "trade_timestamp") -> DataFrame:
    """Batch candles per symbol and window.

    Two hash aggregations instead of one sort-based aggregation over a
    ``(time, price)`` struct: the first groups by ``(symbol, window, time)``
    and keeps the smallest and largest price of each instant, the second
    picks the open and close with ``min_by`` / ``max_by`` on a scalar time,
    which is unique inside the group, so ties cannot make it arbitrary.  Both
    steps combine partially before their shuffle, so a hot symbol costs one
    row per instant per task, not one per trade.
    """
    ts = F.col(ts_col)
    start = F.window(ts, window).start
    per_instant = (
        trades.select("symbol", "price", "volume", start.alias("_start"), ts.alias("_ts"))
        .groupBy("symbol", "_start", "_ts")
        .agg(
            F.min("price").alias("_pmin"),
            F.max("price").alias("_pmax"),
            F.sum("volume").alias("_vol"),
            F.count(F.lit(1)).alias("_n"),
        )
    )
    priced_ts = F.when(F.col("_pmin").isNotNull(), F.col("_ts"))
    agg = per_instant.groupBy("symbol", "_start").agg(
        F.min_by("_pmin", priced_ts).alias("open"),
        F.max("_pmax").alias("high"),
        F.min("_pmin").alias("low"),
        F.max_by("_pmax", priced_ts).alias("close"),
        F.sum("_vol").alias("volume"),
        F.sum("_n").alias("trade_count"),
    )
    return _finish(agg, F.col("_start"))


def candle_aggregates(ts: Column) -> list[Column]:
    """Single-pass candle aggregates ordered by a ``(time, price)`` struct.

    Used by streaming aggregation, where a two-step plan would delay output
    by a trigger; Spark plans struct ordering as a sort-based aggregate.
    """
    priced = F.when(F.col("price").isNotNull(), F.struct(ts.alias("ts"), F.col("price").alias("price")))
    return [
        F.min(priced)["price"].alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(priced)["price"].alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("trade_count"),
    ]


def stream_candles(
    trades: DataFrame,
    window: str = "5 minutes",
    watermark: str = "2 minutes",
    *,
    dedup_keys: tuple[str, ...] | None = ("topic", "partition", "offset", "trade_index"),
    millisecond: bool = False,
) -> DataFrame:
    """Event-time candles on a stream of trades (columns of ``explode_trades``).

    The watermark trails the newest ``trade_timestamp`` by ``watermark``; in
    append mode a window is emitted once the watermark passes its end, and
    trades for windows already closed are dropped.  Repeated reads are removed
    in a state keyed by the record coordinates plus the window: that state is
    evicted with the window and drops exactly the rows the aggregation would
    drop, so a late trade of a still-open window is counted.

    The aggregation sorts its trades.  They are dealt out by symbol and window
    first, so that a task sorts its share of them and not a whole input split.
    """
    ts = F.date_trunc("second", F.timestamp_millis("t")) if not millisecond else F.timestamp_millis("t")
    marked = trades.withColumn("_event", ts).withWatermark("_event", watermark)
    windowed = marked.select(
        *[c for c in trades.columns if c != "_event"],
        F.window("_event", window).alias("window"),
    )
    if dedup_keys:
        windowed = windowed.dropDuplicates([*dedup_keys, "window"])
    else:
        windowed = windowed.repartition("symbol", "window")
    agg = windowed.groupBy("symbol", "window").agg(*candle_aggregates(ts))
    return _finish(agg, F.col("window.start"))


def rollup_candles(candles: DataFrame, window: str = "1 day", watermark: str = "2 minutes") -> DataFrame:
    """Coarser candles from finer ones (for example five-minute candles to UTC days), in batch or as a stream.

    Exact under the candle rules: the open of the wider window is the open of
    its earliest finer candle that has one (that candle holds the least
    ``(time, price)`` pair), the close that of the latest; high, low, volume
    and count combine directly.  Reading the Gold candle table this way never
    touches the trades again.  On a stream, a window is emitted once the newest
    candle starts ``watermark`` after its end.
    """
    if candles.isStreaming:
        candles = candles.withWatermark("trade_timestamp", watermark)
    start = F.col("trade_timestamp")
    agg = candles.groupBy("symbol", F.window("trade_timestamp", window).alias("window")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), start)).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), start)).alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
    )
    return _finish(agg, F.col("window.start"))
