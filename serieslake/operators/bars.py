"""Daily price bars: normalisation, selection and quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.columns import calendar_parts, utc_midnight

SILVER_BAR_COLUMNS = (
    "ticker", "date", "adj_close", "close", "high", "low", "open", "volume", "year", "month", "day",
)
# Of several arrivals of one bar, the one with the greatest values here counts.
BAR_VERSION = ("_landed_at", "_source_file")


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep the first row of each key under ``order`` (a list of sort columns).

    Spark plans ``row_number() = 1`` as a window with a group limit, which
    keeps one row per key in each task before the shuffle, so even a key
    delivered millions of times (a heavily repeated vintage) reaches its
    reducer as one row per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def typed_bars(raw: DataFrame) -> DataFrame:
    """Landed bars as lower-case typed rows, every arrival of a bar included.

    ``date`` is the bar's UTC calendar date; ``_landed_at`` and ``_source_file``
    tell which arrival a row comes from.  Values and NULLs are kept as landed.
    """
    values = [F.col(landed).alias(landed.lower()) for landed in ("Adj_Close", "Close", "High", "Low", "Open", "Volume")]
    day = F.to_date("Date")
    return raw.select(
        "ticker", day.alias("date"), *values, *calendar_parts(day),
        F.col("landed_at").alias("_landed_at"), F.col("source_file").alias("_source_file"),
    )


def normalize_bars(raw: DataFrame) -> DataFrame:
    """Landed bars to typed rows, one per (ticker, date).

    When a bar arrives more than once, the greatest ``landed_at`` wins (then the
    greatest file name, so the choice is deterministic); identical repeats
    collapse.
    """
    latest = latest_per_key(typed_bars(raw), ["ticker", "date"], [F.col(c).desc() for c in BAR_VERSION])
    return latest.select(*SILVER_BAR_COLUMNS)


def fact_market_daily(silver_bars: DataFrame, *carried: str) -> DataFrame:
    """Gold daily facts: every ticker's bars keyed by symbol and bar time (00:00 UTC), with ``carried`` columns behind."""
    return silver_bars.select(
        F.col("ticker").alias("symbol"),
        utc_midnight("date").alias("Date"),
        F.col("adj_close").alias("Adj_Close"),
        F.col("close").alias("Close"),
        F.col("high").alias("High"),
        F.col("low").alias("Low"),
        F.col("open").alias("Open"),
        F.col("volume").alias("Volume"),
        *calendar_parts("date"),
        *carried,
    )


def tagged_union(frames: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Tag each input with its symbol, project the shared columns and union (duplicates kept)."""
    if not frames:
        raise ValueError("tagged_union needs at least one input")
    parts = [df.select(F.lit(sym).alias("symbol"), *columns) for sym, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def select_bars(bars: DataFrame, start: date | str | None = None, end: date | str | None = None) -> DataFrame:
    """Bars with ``start <= date < end`` (a missing bound is open).

    With neither bound, each ticker's rows of its greatest date: the latest
    date per ticker is a partial aggregation (a ticker with many bars
    costs one row per task), joined back on (ticker, date), so no task ever
    holds a whole ticker's history.
    """
    if start is None and end is None:
        latest = bars.groupBy("ticker").agg(F.max("date").alias("date"))
        return bars.join(latest, ["ticker", "date"], "left_semi")
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") < F.lit(end).cast("date"))
    return bars.filter(cond)


# Price rules checked by validate_bars, with the condition that breaks each.
def _bar_rules():
    o, h, lo, c, a, v = (F.col(x) for x in ("open", "high", "low", "close", "adj_close", "volume"))
    return [
        ("missing_prices", o.isNull() & h.isNull() & lo.isNull() & c.isNull()),
        ("high_below_low", h < lo),
        ("open_outside_range", (o < lo) | (o > h)),
        ("close_outside_range", (c < lo) | (c > h)),
        ("non_positive_price", (o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0) | (a <= 0)),
        ("negative_volume", v < 0),
    ]


def validate_bars(bars: DataFrame) -> DataFrame:
    """One row per (ticker, date, rule) broken; a NULL comparison never flags.

    All rules are evaluated in one projection and unpacked with a single
    generator, so the bars are scanned once.
    """
    flags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in _bar_rules()]
    return (
        bars.select("ticker", "date", F.explode(F.filter(F.array(*flags), lambda x: x.isNotNull())).alias("rule"))
    )


def bar_gaps(bars: DataFrame) -> DataFrame:
    """Weekdays strictly between a ticker's first and last bar that have no bar.

    Each ticker's span is expanded with ``sequence`` (bounded by its calendar
    length, not by the data volume) and anti-joined with the bars present.
    """
    spans = bars.groupBy("ticker").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    days = spans.filter(F.datediff("_last", "_first") > 1).select(
        "ticker",
        F.explode(F.sequence(F.date_add("_first", 1), F.date_sub("_last", 1))).alias("missing_date"),
    )
    weekdays = days.filter(F.dayofweek("missing_date").between(2, 6))
    present = bars.select("ticker", F.col("date").alias("missing_date")).distinct()
    return weekdays.join(present, ["ticker", "missing_date"], "left_anti")
