"""Long indicator series, month alignment and the monthly market panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.columns import calendar_parts, percent_change

# The seven configured indicators of the monthly panel, in column order, and
# how each becomes one value per month.
PANEL_INDICATORS = (
    "VIX", "US_10Y", "FED_FUNDS", "CPI_US", "HICP_EU", "INDUSTRIAL_PRODUCTION_EU_YOY", "BUSINESS_SENTIMENT_EU",
)
DAILY_MEAN_SYMBOLS = ("VIX", "US_10Y")
MONTHLY_SYMBOLS = ("FED_FUNDS", "CPI_US", "HICP_EU", "BUSINESS_SENTIMENT_EU")
YOY_SYMBOLS = {"INDUSTRIAL_PRODUCTION_EU": "INDUSTRIAL_PRODUCTION_EU_YOY"}
# Symbol whose long-table value is published as a year-over-year rate.
CPI_SYMBOL = "CPI_US"

FACT_MACRO_COLUMNS = ("symbol", "date", "value", "frequency", "geo", "year", "month", "day")


def rows_year_over_year(df: DataFrame, keys: list[str], value: str = "value", lag: int = 12) -> F.Column:
    """``(v / v 12 rows earlier - 1) * 100`` over ``keys`` ordered by date.

    Counts rows, not months: a gap shifts the base (the calendar version is
    ``observations.calendar_year_over_year``).  NULL for a NULL operand, a
    zero base or fewer than ``lag`` earlier rows.
    """
    w = Window.partitionBy(*keys).orderBy("date")
    return percent_change(F.col(value), F.lag(value, lag).over(w))


def rows_reached(rows: DataFrame, changed: DataFrame, after: int) -> DataFrame:
    """The ``(symbol, date)`` of all rows whose values can differ once the ``changed`` ones do.

    A change reaches its own row and the ``after`` next rows of the same symbol,
    which is how far a rule that looks that many rows back carries it.
    """
    marks = changed.select("symbol", "date", F.lit(1).alias("_changed")).distinct()
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(-after, 0)
    marked = rows.select("symbol", "date").distinct().join(marks, ["symbol", "date"], "left")
    return marked.withColumn("_reached", F.max("_changed").over(w)).where("_reached = 1").select("symbol", "date")


def fact_macro(silver_obs: DataFrame, sliced_cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """The long indicator table: one row per (symbol, date).

    Series take symbol, frequency and geo from their catalog row; sliced cube
    cells take symbol and frequency from the catalog and geo from their code.
    CPI is turned into a year-over-year rate per geo; other values are kept.
    """
    cat = catalog.select(F.col("dataset").alias("series_id"), "symbol", F.col("frequency").alias("_f"), F.col("geo").alias("_g"))
    series = silver_obs.join(cat, "series_id", "inner").select(
        "symbol", "date", "value", F.col("_f").alias("frequency"), F.col("_g").alias("geo")
    )
    cubes = sliced_cells.select(
        "symbol", "date", "value", F.col("catalog_frequency").alias("frequency"), "geo"
    )
    long = series.unionByName(cubes)
    cpi = rows_year_over_year(long, ["symbol", "geo"])
    value = F.when(F.col("symbol") == F.lit(CPI_SYMBOL), cpi).otherwise(F.col("value"))
    return long.select(
        "symbol", "date", value.alias("value"), "frequency", "geo", *calendar_parts("date")
    )


def _latest_in_month(symbol: str, value: str = "value") -> F.Column:
    """Value of the latest-dated row of ``symbol`` in the group, even if that value is NULL.

    ``(symbol, date)`` is the long table's key, so the latest date is unique
    and ``max_by`` over fixed-width columns keeps the aggregation hash-based.
    """
    is_sym = F.col("symbol") == F.lit(symbol)
    return F.max_by(F.when(is_sym, F.col(value)), F.when(is_sym, F.col("date")))


def monthly_indicators(macro: DataFrame) -> DataFrame:
    """One row per month with the seven panel indicators side by side.

    Daily series become monthly means of their non-NULL values, monthly series
    take the value dated that month (the latest date) and production becomes
    a 12-row year-over-year rate before it is aligned.  One window (per
    symbol, for the rate) and one grouped pass over the configured symbols.
    """
    symbols = [*DAILY_MEAN_SYMBOLS, *MONTHLY_SYMBOLS, *YOY_SYMBOLS]
    rows = macro.filter(F.col("symbol").isin(*symbols)).select("symbol", "date", "value")
    rate = rows_year_over_year(rows, ["symbol"])
    aligned = rows.select(
        "symbol", "date",
        F.when(F.col("symbol").isin(*YOY_SYMBOLS), rate).otherwise(F.col("value")).alias("value"),
        F.trunc("date", "month").alias("_month"),
    )
    aggs = [F.avg(F.when(F.col("symbol") == F.lit(s), F.col("value"))).alias(s) for s in DAILY_MEAN_SYMBOLS]
    aggs += [_latest_in_month(s).alias(s) for s in MONTHLY_SYMBOLS]
    aggs += [_latest_in_month(src).alias(dst) for src, dst in YOY_SYMBOLS.items()]
    wide = aligned.groupBy("_month").agg(*aggs)
    return wide.select(F.col("_month").alias("date"), *PANEL_INDICATORS)


def month_end_returns(daily: DataFrame) -> DataFrame:
    """Per symbol and month: the last bar's adjusted close (dated the 1st) and its return.

    The month-end close is the ``Adj_Close`` of the latest bar of the month,
    even if NULL (``(symbol, Date)`` is unique, so ``max_by`` is exact and
    hash-aggregated).  The return compares it with the previous month row of the
    same symbol (a row lag, so a month without bars is skipped, not NULL).
    """
    monthly = daily.groupBy("symbol", F.trunc(F.to_date("Date"), "month").alias("date")).agg(
        F.max_by("Adj_Close", "Date").alias("adj_close")
    )
    w = Window.partitionBy("symbol").orderBy("date")
    return monthly.withColumn(
        "market_return", percent_change(F.col("adj_close"), F.lag("adj_close", 1).over(w))
    )


def market_macro_panel(daily: DataFrame, macro: DataFrame) -> DataFrame:
    """Monthly panel: month-end closes and returns, left-joined to the indicators.

    The indicator side has exactly one row per calendar month, so its size is
    bounded by the calendar span (twelve rows a year), which makes it safe to
    broadcast; the market side is never shuffled for the join.  Months without
    indicators keep NULLs; nothing is carried forward.
    """
    market = month_end_returns(daily)
    wide = monthly_indicators(macro)
    panel = market.join(F.broadcast(wide), "date", "left")
    return panel.select(
        "date", "symbol", "adj_close", "market_return", *PANEL_INDICATORS,
        F.year("date").alias("year"), F.month("date").alias("month"),
    )


def forward_returns(panel: DataFrame) -> DataFrame:
    """Each panel row's indicators beside the same symbol's return of the next calendar month.

    ``next_return`` is NULL where the next month has no row, so gaps are not bridged.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    follows = F.lead("date").over(w) == F.add_months("date", 1)
    return panel.select(
        "date", "symbol", "market_return",
        F.when(follows, F.lead("market_return").over(w)).alias("next_return"), *PANEL_INDICATORS,
    )
