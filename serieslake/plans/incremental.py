"""Incremental maintenance of layer tables: partition backfills and upserts.

Both rebuild only the partitions that new input touches.  The touched keys
stay a DataFrame (a handful of months) that the rebuild semi-joins against,
so nothing is collected to the driver; adaptive execution broadcasts it at
run time once its size is known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.operators import bars as bars_op
from serieslake.operators import cubes as cubes_op
from serieslake.operators import observations as obs_op
from serieslake.operators import series as series_op
from serieslake.plans import facts
from serieslake.sinks.tables import Lakehouse, read_table, replace_partitions, touched_partitions

MONTH_KEYS = ["year", "month"]


def backfill_silver_bars(all_bars: DataFrame, new_bars: DataFrame, path: str) -> DataFrame:
    """Rebuild the Silver bar months that newly landed bars fall in.

    Each touched (year, month) of a new bar's date is recomputed from every
    landed bar of that month, so bars outside the new files survive and the
    latest arrival still wins.  Untouched months are not rewritten.  Returns
    the touched keys.
    """
    dated = new_bars.select(F.year(F.to_date("Date")).alias("year"), F.month(F.to_date("Date")).alias("month"))
    touched = touched_partitions(dated, MONTH_KEYS)
    months = all_bars.withColumn("year", F.year(F.to_date("Date"))).withColumn("month", F.month(F.to_date("Date")))
    affected = months.join(touched, MONTH_KEYS, "left_semi").drop("year", "month")
    facts.write_silver_bars(bars_op.normalize_bars(affected), path)
    return touched


def upsert_silver_observations(
    spark: SparkSession, path: str, new_payloads: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Merge newly landed series documents into the Silver observation table.

    Only the months the new observations fall in are read and replaced; the
    merged rows are checkpointed before the write, which cuts their lineage
    from the files about to be overwritten.  Replaying the same documents
    leaves the table unchanged.  Returns the touched month keys.
    """
    updates = obs_op.normalize_observations(new_payloads, catalog)
    touched = touched_partitions(updates, MONTH_KEYS)
    existing = read_table(spark, path).join(touched, MONTH_KEYS, "left_semi")
    merged = obs_op.upsert_observations(existing, updates).select(*updates.columns)
    materialized = merged.checkpoint(eager=True)
    replace_partitions(materialized, path, MONTH_KEYS)
    return touched


def backfill_silver_cubes(all_documents: DataFrame, new_documents: DataFrame, path: str) -> None:
    """Rebuild the Silver cube months that newly landed documents hold cells of, each from all documents."""
    touched = cubes_op.decode_cubes(new_documents).select("time").distinct()
    affected = cubes_op.decode_cubes(all_documents).join(touched, "time", "left_semi")
    facts.write_silver_cubes(cubes_op.silver_cube_rows(cubes_op.latest_cells(affected)), path)


def _months(dated: DataFrame) -> DataFrame:
    return dated.select(F.year("date").alias("year"), F.month("date").alias("month")).distinct()


def _replace_months(rows: DataFrame, months: DataFrame, path: str) -> None:
    """Replace the given months of a table, if there are any, by the rows that fall in them."""
    if not months.isEmpty():
        replace_partitions(rows.join(months, MONTH_KEYS, "left_semi"), path, MONTH_KEYS)


def refresh_after_landing(
    spark: SparkSession, lake: Lakehouse, landed: dict[str, DataFrame], late: dict[str, DataFrame], catalog: DataFrame
) -> DataFrame:
    """Carry newly landed rows through Silver and Gold to the monthly panel.

    ``late`` holds the new rows of ``price_bars``, ``series_payloads`` and
    ``cube_payloads`` (any of them may be empty), ``landed`` everything landed so
    far, the new rows included.  The lakehouse holds the tables as
    ``jobs.build_panel_tables`` leaves them.  What can differ follows from the
    new rows:

    * a bar: its own day, its month, and the return of the symbol's next month;
    * an observation or a cube cell: its own month, and for values that are
      yearly rates the 12 rows after it.

    Only these partitions are written again, each from all the history its rules
    need.  All others keep their files.  Returns the panel table; doing it again
    with the same rows leaves every table as it is.
    """
    reached = []
    daily_path, macro_path, panel_path = (lake.path("gold", t) for t in ("fact_market_daily", "fact_macro", "fact_market_macro"))
    if not late["price_bars"].isEmpty():
        silver_path = lake.path("silver", "bars")
        backfill_silver_bars(landed["price_bars"], late["price_bars"], silver_path)
        bars = bars_op.typed_bars(late["price_bars"])
        days = touched_partitions(bars, list(facts.DAILY_PARTITIONS))
        silver = read_table(spark, silver_path).join(days, list(facts.DAILY_PARTITIONS), "left_semi")
        facts.write_fact_market_daily(bars_op.fact_market_daily(silver), daily_path)
        months = read_table(spark, daily_path).select("symbol", F.trunc(F.to_date("Date"), "month").alias("date"))
        changed = bars.select(F.col("ticker").alias("symbol"), F.trunc("date", "month").alias("date"))
        reached.append(series_op.rows_reached(months, changed, 1))

    changed = []
    if not late["series_payloads"].isEmpty():
        upsert_silver_observations(spark, lake.path("silver", "observations"), late["series_payloads"], catalog)
        named = catalog.select(F.col("dataset").alias("series_id"), "symbol")
        changed.append(obs_op.explode_observations(late["series_payloads"]).join(named, "series_id").select("symbol", "date"))
    if not late["cube_payloads"].isEmpty():
        backfill_silver_cubes(landed["cube_payloads"], late["cube_payloads"], lake.path("silver", "cube_observations"))
        cells = cubes_op.slice_cells(cubes_op.dated_cells(cubes_op.decode_cubes(late["cube_payloads"])), catalog)
        changed.append(cells.select("symbol", "date"))
    if changed:
        observations = read_table(spark, lake.path("silver", "observations"))
        sliced = cubes_op.slice_cells(read_table(spark, lake.path("silver", "cube_observations")), catalog)
        macro = series_op.fact_macro(observations, sliced, catalog)
        own = reduce(DataFrame.unionByName, changed).where("date is not null").distinct()
        # Rates look back over rows, so a change moves on by as many rows, once for each rate on the way to the panel.
        differs = own.unionByName(series_op.rows_reached(macro.where(F.col("symbol") == series_op.CPI_SYMBOL), own, 12))
        _replace_months(macro, _months(differs), macro_path)
        used = differs.where(F.col("symbol").isin(*series_op.DAILY_MEAN_SYMBOLS, *series_op.MONTHLY_SYMBOLS, *series_op.YOY_SYMBOLS))
        reached += [used, series_op.rows_reached(macro.where(F.col("symbol").isin(*series_op.YOY_SYMBOLS)), used, 12)]

    if reached:
        _replace_months(facts.panel_from_tables(spark, daily_path, macro_path), _months(reduce(DataFrame.unionByName, reached)), panel_path)
    return read_table(spark, panel_path)
