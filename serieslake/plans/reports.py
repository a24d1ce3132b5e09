"""Dashboard queries over the Gold tables.

Each takes its parameters as arguments (never string-built SQL), filters
first so Parquet scans can skip row groups, and orders the result the way
the chart reads it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _year_bounds(df: DataFrame, start, end):
    """Partition-pruning bounds on ``year`` when the input carries it (Gold tables are partitioned by year)."""
    if "year" not in df.columns:
        return F.lit(True)
    lo, hi = date.fromisoformat(str(start)[:10]).year, date.fromisoformat(str(end)[:10]).year
    return F.col("year").between(lo, hi)


def price_history(daily: DataFrame, symbol: str, start_date, end_date) -> DataFrame:
    """One symbol's daily facts with ``start < Date <= end`` (end day included), newest first."""
    start_ts = F.to_timestamp(F.lit(str(start_date)))
    end_ts = F.to_timestamp(F.lit(str(end_date)))
    rows = daily.filter(
        _year_bounds(daily, start_date, end_date)
        & (F.col("symbol") == F.lit(symbol)) & (F.col("Date") > start_ts) & (F.col("Date") <= end_ts)
    )
    return rows.select("symbol", "Date", "Adj_Close", "Close", "High", "Low", "Open", "Volume").orderBy(F.col("Date").desc())


def compare_indicators(
    macro: DataFrame, symbol: str, compare_symbol: str, start_date, end_date, *, range_on_both: bool = True
) -> DataFrame:
    """Two indicators in ``start < date <= end``, newest first.

    ``range_on_both=False`` applies the window to ``compare_symbol`` only,
    which is how an ``a OR b AND range`` filter reads; the default applies it
    to both symbols.
    """
    in_range = (F.col("date") > F.lit(str(start_date)).cast("date")) & (F.col("date") <= F.lit(str(end_date)).cast("date"))
    if range_on_both:
        cond = F.col("symbol").isin(symbol, compare_symbol) & in_range
    else:
        cond = (F.col("symbol") == F.lit(symbol)) | ((F.col("symbol") == F.lit(compare_symbol)) & in_range)
    if range_on_both:
        cond = cond & _year_bounds(macro, start_date, end_date)
    return macro.filter(cond).select("symbol", "date", "value").orderBy(F.col("date").desc(), F.col("symbol"))


def intraday_history(candles: DataFrame, symbol: str) -> DataFrame:
    """One symbol's candles in time order."""
    return candles.filter(F.col("symbol") == F.lit(symbol)).orderBy("trade_timestamp")


def return_vs_indicator(panel: DataFrame, symbol: str, start_date, end_date, indicator: str = "VIX") -> DataFrame:
    """One symbol's monthly return beside an indicator for ``start < date <= end``, newest first."""
    in_range = (F.col("date") > F.lit(str(start_date)).cast("date")) & (F.col("date") <= F.lit(str(end_date)).cast("date"))
    rows = panel.filter(_year_bounds(panel, start_date, end_date) & (F.col("symbol") == F.lit(symbol)) & in_range)
    return rows.select("date", "symbol", indicator, "market_return").orderBy(F.col("date").desc())


def daily_mean_by_symbol(macro: DataFrame, daily: DataFrame) -> DataFrame:
    """Mean indicator value and mean close per symbol and calendar day, tagged by fact."""
    m = macro.select(F.lit("macro").alias("fact"), "symbol", F.date_trunc("day", F.to_timestamp("date")).alias("day"), F.col("value").alias("v"))
    d = daily.select(F.lit("market").alias("fact"), "symbol", F.date_trunc("day", F.col("Date")).alias("day"), F.col("Close").alias("v"))
    both = m.unionByName(d)
    return both.groupBy("fact", "symbol", "day").agg(F.avg("v").alias("avg_value"))


def minute_mean_close(candles: DataFrame, symbol: str) -> DataFrame:
    """Mean candle close per minute for one symbol, ascending."""
    rows = candles.filter(F.col("symbol") == F.lit(symbol))
    return (
        rows.groupBy(F.date_trunc("minute", "trade_timestamp").alias("minute"))
        .agg(F.avg("close").alias("avg_close"))
        .orderBy("minute")
    )
