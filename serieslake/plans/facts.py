"""Silver and Gold tables composed from raw inputs, and the jobs that write them.

``*_frame`` functions are pure: raw DataFrames in, a lazily planned
DataFrame out.  ``write_*`` functions persist a frame into its layer table
with the table's partitioning and replacement rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from serieslake.operators import bars as bars_op
from serieslake.operators import candles as candles_op
from serieslake.operators import cubes as cubes_op
from serieslake.operators import observations as obs_op
from serieslake.operators import series as series_op
from serieslake.operators import trades as trades_op
from serieslake.sinks.tables import read_table, replace_partitions

SILVER_PARTITIONS = ("year", "month")
DAILY_PARTITIONS = ("year", "month", "day")
MACRO_PARTITIONS = ("year", "month")
PANEL_PARTITIONS = ("year", "month")
CANDLE_PARTITIONS = ("year", "month", "day", "hour")


def silver_bars_frame(price_bars: DataFrame) -> DataFrame:
    return bars_op.normalize_bars(price_bars)


def silver_observations_frame(series_payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    return obs_op.normalize_observations(series_payloads, catalog)


def cube_cells_frame(cube_payloads: DataFrame) -> DataFrame:
    """Latest version of every cube cell, with its per-dimension codes."""
    return cubes_op.latest_cells(cubes_op.decode_cubes(cube_payloads))


def silver_cubes_frame(cube_payloads: DataFrame) -> DataFrame:
    return cubes_op.silver_cube_rows(cube_cells_frame(cube_payloads))


def fact_market_daily_frame(price_bars: DataFrame) -> DataFrame:
    return bars_op.fact_market_daily(silver_bars_frame(price_bars))


def fact_macro_frame(series_payloads: DataFrame, cube_payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    silver_obs = silver_observations_frame(series_payloads, catalog)
    sliced = cubes_op.slice_cells(cube_cells_frame(cube_payloads), catalog)
    return series_op.fact_macro(silver_obs, sliced, catalog)


def market_macro_frame(
    price_bars: DataFrame, series_payloads: DataFrame, cube_payloads: DataFrame, catalog: DataFrame
) -> DataFrame:
    daily = fact_market_daily_frame(price_bars)
    macro = fact_macro_frame(series_payloads, cube_payloads, catalog)
    return series_op.market_macro_panel(daily, macro)


def candles_frame(trade_messages: DataFrame, window: str = "5 minutes", *, millisecond: bool = False) -> DataFrame:
    trades = trades_op.valid_trades(trade_messages, millisecond=millisecond)
    return candles_op.candles(trades, window)


# Writers -----------------------------------------------------------------


def write_silver_bars(silver: DataFrame, path: str) -> str:
    """Replace the touched (year, month) partitions; a rerun rewrites them identically."""
    return replace_partitions(silver, path, SILVER_PARTITIONS)


def write_silver_observations(silver: DataFrame, path: str) -> str:
    return replace_partitions(silver, path, SILVER_PARTITIONS)


def write_silver_cubes(silver: DataFrame, path: str) -> str:
    return replace_partitions(silver, path, SILVER_PARTITIONS)


def write_fact_market_daily(daily: DataFrame, path: str) -> str:
    """Gold daily facts by (year, month, day); only partitions in the input are replaced."""
    return replace_partitions(daily, path, DAILY_PARTITIONS)


def write_fact_macro(macro: DataFrame, path: str) -> str:
    return replace_partitions(macro, path, MACRO_PARTITIONS)


def write_panel(panel: DataFrame, path: str) -> str:
    return replace_partitions(panel, path, PANEL_PARTITIONS)


def write_candles(candles: DataFrame, path: str) -> str:
    """Batch candles by (year, month, day, hour); rerunning replaces the same partitions."""
    return replace_partitions(candles, path, CANDLE_PARTITIONS)


def panel_from_tables(spark, daily_path: str, macro_path: str) -> DataFrame:
    """Monthly panel from the two Gold tables; a missing table raises."""
    daily = read_table(spark, daily_path)
    macro = read_table(spark, macro_path)
    return series_op.market_macro_panel(daily, macro)

