"""Named jobs over a folder of raw tables.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the raw
tables as ``<name>.parquet``, and returns a DataFrame.  Jobs whose purpose is
to write a layer table write it under a fresh folder in the session's shared
checkpoint root and return the table read back; analytical jobs return a
lazily planned DataFrame.  Parameters that a real deployment would pass (a
symbol, a date window, ``lake_root`` to write into an existing lakehouse
instead of a fresh folder) are keyword arguments with the defaults used by
the dashboards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.operators import analytics, bars as bars_op, candles as candles_op
from serieslake.operators import cubes as cubes_op, observations as obs_op, series as series_op
from serieslake.operators import studies, tradestats, trades as trades_op
from serieslake.plans import facts, jobs, reports
from serieslake.session import new_run_folder
from serieslake.sinks import tables
from serieslake.sinks.tables import Lakehouse, read_table
from serieslake.sources import ingest as ingest_src, landing
from serieslake.sources.messages import quarantine_reason
from serieslake.sources.raw import raw_files, read_raw, stream_raw
from serieslake.streaming import trades as trade_streams


BRONZE_BAR_COLUMNS = ("ticker", *landing.BAR_FRAME_COLUMNS)


def _raw(spark, data_dir, name):
    # Calendar logic (dates of bars, arrival days, candle hours) is defined in UTC.
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_raw(spark, data_dir, name)


def _panel(spark, data_dir):
    return facts.market_macro_frame(
        _raw(spark, data_dir, "price_bars"),
        _raw(spark, data_dir, "series_payloads"),
        _raw(spark, data_dir, "cube_payloads"),
        _raw(spark, data_dir, "series_catalog"),
    )


def _macro(spark, data_dir):
    return facts.fact_macro_frame(
        _raw(spark, data_dir, "series_payloads"),
        _raw(spark, data_dir, "cube_payloads"),
        _raw(spark, data_dir, "series_catalog"),
    )


def _silver_bars(spark, data_dir):
    return facts.silver_bars_frame(_raw(spark, data_dir, "price_bars"))


def _trades(spark, data_dir, millisecond=False):
    return trades_op.valid_trades(_raw(spark, data_dir, "trade_messages"), millisecond=millisecond)


def _lake(spark, label, lake_root: str | None = None) -> Lakehouse:
    """The lakehouse a job writes to: ``lake_root`` when given, else a fresh run folder."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return Lakehouse(lake_root) if lake_root else Lakehouse(new_run_folder(spark, label))


# Silver -------------------------------------------------------------------


def silver_bars(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Typed Silver bars, one per (ticker, date), latest arrival wins; written by month."""
    lake = _lake(spark, "silver_bars", lake_root)
    path = lake.path("silver", "bars")
    facts.write_silver_bars(_silver_bars(spark, data_dir), path)
    return read_table(spark, path).select(*bars_op.SILVER_BAR_COLUMNS)


def silver_observations(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Typed Silver observations, one per (series_id, date), latest document wins; written by month."""
    lake = _lake(spark, "silver_observations", lake_root)
    path = lake.path("silver", "observations")
    frame = facts.silver_observations_frame(_raw(spark, data_dir, "series_payloads"), _raw(spark, data_dir, "series_catalog"))
    facts.write_silver_observations(frame, path)
    return read_table(spark, path).select(*obs_op.SILVER_OBSERVATION_COLUMNS)


def silver_cube_observations(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Decoded cube cells, one per (dataset, geo, series_code, date), latest document wins."""
    lake = _lake(spark, "silver_cubes", lake_root)
    path = lake.path("silver", "cube_observations")
    facts.write_silver_cubes(facts.silver_cubes_frame(_raw(spark, data_dir, "cube_payloads")), path)
    return read_table(spark, path).select(*cubes_op.SILVER_CUBE_COLUMNS)


def silver_trades_stream(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """The trade topic streamed into Silver trades (checkpointed), read back once drained."""
    lake = _lake(spark, "silver_trades", lake_root)
    path = lake.path("silver", "trades")
    q = trade_streams.start_silver_trades(
        stream_raw(spark, data_dir, "trade_messages"), path, lake.checkpoint("silver", "trades"), trigger="available_now"
    )
    q.awaitTermination()
    return read_table(spark, path).select(*trades_op.SILVER_TRADE_COLUMNS)


# Gold ---------------------------------------------------------------------


def gold_fact_market_daily(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Every ticker's daily bars keyed by (symbol, Date); only touched day partitions replaced."""
    lake = _lake(spark, "fact_market_daily", lake_root)
    path = lake.path("gold", "fact_market_daily")
    facts.write_fact_market_daily(facts.fact_market_daily_frame(_raw(spark, data_dir, "price_bars")), path)
    return read_table(spark, path).select(
        "symbol", "Date", "Adj_Close", "Close", "High", "Low", "Open", "Volume", "year", "month", "day"
    )


def gold_fact_macro(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """The long indicator table (CPI as a yearly rate), written by month."""
    lake = _lake(spark, "fact_macro", lake_root)
    path = lake.path("gold", "fact_macro")
    facts.write_fact_macro(_macro(spark, data_dir), path)
    return read_table(spark, path).select(*series_op.FACT_MACRO_COLUMNS)


def gold_fact_market_macro(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Monthly panel built from the two Gold tables (which must exist), written by month."""
    lake = _lake(spark, "fact_market_macro", lake_root)
    daily_path = lake.path("gold", "fact_market_daily")
    macro_path = lake.path("gold", "fact_macro")
    facts.write_fact_market_daily(facts.fact_market_daily_frame(_raw(spark, data_dir, "price_bars")), daily_path)
    facts.write_fact_macro(_macro(spark, data_dir), macro_path)
    panel_path = lake.path("gold", "fact_market_macro")
    facts.write_panel(facts.panel_from_tables(spark, daily_path, macro_path), panel_path)
    return read_table(spark, panel_path).select(
        "date", "symbol", "adj_close", "market_return", *series_op.PANEL_INDICATORS, "year", "month"
    )


def gold_fact_macro_partition_refresh(
    spark: SparkSession, data_dir: str, year: int = 2025, lake_root: str | None = None
) -> DataFrame:
    """Rebuild one year of the long indicator table without cutting the look-back.

    The whole history is planned (CPI's 12-row base may lie in earlier
    years); only output rows of the chosen year are written, replacing
    exactly those partitions.  Where there is no table yet, it is built first.
    """
    lake = _lake(spark, "fact_macro_refresh", lake_root)
    path = lake.path("gold", "fact_macro")
    macro = _macro(spark, data_dir)
    if tables.existing_table(spark, path) is None:
        facts.write_fact_macro(macro, path)
    facts.write_fact_macro(tables.filter_by_spec(macro, {"year": year}), path)
    return read_table(spark, path).filter(F.col("year") == year).select(*series_op.FACT_MACRO_COLUMNS)


def indicator_monthly_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per month with the seven configured indicators side by side."""
    return series_op.monthly_indicators(_macro(spark, data_dir))


def gold_intraday_candles_batch(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Five-minute candles over all trades, written by hour."""
    lake = _lake(spark, "candles_batch", lake_root)
    path = lake.path("gold", "fact_market_intraday")
    facts.write_candles(facts.candles_frame(_raw(spark, data_dir, "trade_messages")), path)
    return read_table(spark, path).select(*candles_op.CANDLE_COLUMNS)


def gold_intraday_candles_stream(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Streaming five-minute candles (two-minute watermark, append) read back after draining."""
    lake = _lake(spark, "candles_stream", lake_root)
    path = lake.path("gold", "fact_market_intraday")
    trades = trades_op.explode_trades(stream_raw(spark, data_dir, "trade_messages"))
    q = trade_streams.start_candles(trades, path, lake.checkpoint("gold", "candles"), trigger="available_now")
    q.awaitTermination()
    return read_table(spark, path).select(*candles_op.CANDLE_COLUMNS)


def candle_rollup_stream(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Hourly and daily candles streamed from the Gold five-minute candles, each appended once its window closes."""
    lake = _lake(spark, "candle_rollup", lake_root)
    gold_intraday_candles_stream(spark, data_dir, lake.root)
    finer = tables.stream_table(spark, lake.path("gold", "fact_market_intraday"))
    parts = []
    for granularity in ("hour", "day"):
        name = f"candles_by_{granularity}"
        path = lake.path("gold", name)
        q = trade_streams.start_candle_rollup(finer, path, lake.checkpoint("gold", name), f"1 {granularity}", trigger="available_now")
        q.awaitTermination()
        # While no window has closed, the table has no file to take its columns from.
        parts.append(spark.read.schema(finer.schema).parquet(path).select(F.lit(granularity).alias("granularity"), *candles_op.CANDLE_COLUMNS))
    return parts[0].unionByName(parts[1])


def trade_stream_chain(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Topic -> Bronze -> Silver trades -> candles, each hop its own table and checkpoint."""
    lake = _lake(spark, "trade_chain", lake_root)
    bronze, silver, gold = (lake.path("bronze", "trades"), lake.path("silver", "trades"), lake.path("gold", "candles"))
    q1 = trade_streams.start_bronze_trades(
        stream_raw(spark, data_dir, "trade_messages"), bronze, lake.checkpoint("bronze", "trades"), trigger="available_now"
    )
    q1.awaitTermination()
    q2 = trade_streams.start_silver_trades(
        tables.stream_table(spark, bronze), silver, lake.checkpoint("silver", "trades"),
        from_bronze=True, trigger="available_now",
    )
    q2.awaitTermination()
    silver_stream = trade_streams.silver_to_trades(tables.stream_table(spark, silver))
    # Silver already holds each trade once, so the candle hop keeps no dedup state.
    q3 = trade_streams.start_candles(
        silver_stream, gold, lake.checkpoint("gold", "candles"), deduplicate=False, trigger="available_now"
    )
    q3.awaitTermination()
    return read_table(spark, gold).select(*candles_op.CANDLE_COLUMNS)


def bronze_trade_stream(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """The topic ingested into Bronze: prefixed envelope, decoded payload, ingestion time."""
    lake = _lake(spark, "bronze_trades", lake_root)
    path = lake.path("bronze", "trades")
    q = trade_streams.start_bronze_trades(
        stream_raw(spark, data_dir, "trade_messages"), path, lake.checkpoint("bronze", "trades"), trigger="available_now"
    )
    q.awaitTermination()
    return read_table(spark, path).select(
        "_key", "_topic", "_partition", "_offset", "_timestamp", "_timestampType", "_headers", "type", "data", "_ingested_at"
    )


def raw_to_panel_refresh(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Raw inputs through landing, Bronze, Silver and Gold to the monthly panel."""
    lake = _lake(spark, "refresh", lake_root)
    raw = {
        "price_bars": stream_raw(spark, data_dir, "price_bars"),
        "series_payloads": stream_raw(spark, data_dir, "series_payloads"),
        "cube_payloads": stream_raw(spark, data_dir, "cube_payloads"),
        "series_catalog": _raw(spark, data_dir, "series_catalog"),
    }
    return jobs.refresh_panel(spark, raw, lake).select(
        "date", "symbol", "adj_close", "market_return", *series_op.PANEL_INDICATORS, "year", "month"
    )


def lakehouse_build(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Every layer table built from the raw inputs and registered by name, with the rows each name gives."""
    lake = _lake(spark, "lakehouse", lake_root)
    streams = ("trade_messages", "price_bars", "series_payloads", "cube_payloads")
    raw = {name: stream_raw(spark, data_dir, name) for name in streams}
    return jobs.build_lakehouse(spark, {**raw, "series_catalog": _raw(spark, data_dir, "series_catalog")}, lake)


def market_daily_stream(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """The daily market table kept current by the Silver and Gold stream jobs, read once both have caught up."""
    lake = _lake(spark, "market_daily_stream", lake_root)
    jobs.start_silver(spark, lake, "bars", stream_raw(spark, data_dir, "price_bars"), trigger="available_now").awaitTermination()
    jobs.start_gold(spark, lake, "fact_market_daily", trigger="available_now").awaitTermination()
    return read_table(spark, lake.path("gold", "fact_market_daily")).select(
        "symbol", "Date", "Adj_Close", "Close", "High", "Low", "Open", "Volume", "year", "month", "day"
    )


def layer_tables(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Create the bronze, silver and gold namespaces (idempotent) and register tables in them.

    The Silver bars and observations are built from the raw tables and
    registered in the silver namespace; the result lists the registered
    tables with their row counts, read back through the catalog.
    """
    lake = _lake(spark, "layers", lake_root)
    tables.create_layers(spark, lake)
    tables.create_layers(spark, lake)
    bars_path = lake.path("silver", "bars")
    facts.write_silver_bars(_silver_bars(spark, data_dir), bars_path)
    obs_path = lake.path("silver", "observations")
    facts.write_silver_observations(
        facts.silver_observations_frame(_raw(spark, data_dir, "series_payloads"), _raw(spark, data_dir, "series_catalog")),
        obs_path,
    )
    tables.register_table(spark, "silver", "bars", bars_path)
    tables.register_table(spark, "silver", "observations", obs_path)
    counts = [
        spark.table(f"silver.{name}").groupBy().count().select(
            F.lit("silver").alias("namespace"), F.lit(name).alias("table"), F.col("count").alias("rows")
        )
        for name in ("bars", "observations")
    ]
    return counts[0].unionByName(counts[1])


def custom_transform(spark: SparkSession, data_dir: str, layer: str = "SILVER", name: str = "bars") -> DataFrame:
    """A registered transform looked up by layer (any case) and name, applied to the raw bars."""
    return jobs.apply_transform(_raw(spark, data_dir, "price_bars"), layer, name)


# Selections and filters ----------------------------------------------------


def filter_by_spec(spark: SparkSession, data_dir: str, spec: dict | None = None) -> DataFrame:
    """Raw bars matching a spec; the default finds rows without an adjusted close and zero volume."""
    spec = {"Adj_Close": None, "Volume": [0]} if spec is None else spec
    return tables.filter_by_spec(_raw(spark, data_dir, "price_bars"), spec)


def select_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of every series in the first quarter of 2024, and each series' latest one."""
    obs = facts.silver_observations_frame(_raw(spark, data_dir, "series_payloads"), _raw(spark, data_dir, "series_catalog"))
    ranged = obs_op.select_observations(obs, "2024-01-01", "2024-03-31").select(F.lit("range").alias("mode"), "series_id", "date", "value")
    latest = obs_op.select_observations(obs).select(F.lit("latest").alias("mode"), "series_id", "date", "value")
    return ranged.unionByName(latest)


def select_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of January 2025 (end exclusive), and each ticker's latest day."""
    bars = _silver_bars(spark, data_dir).select(*bars_op.SILVER_BAR_COLUMNS[:-3])
    ranged = bars_op.select_bars(bars, "2025-01-01", "2025-02-01").select(F.lit("range").alias("mode"), *bars.columns)
    latest = bars_op.select_bars(bars).select(F.lit("latest").alias("mode"), *bars.columns)
    return ranged.unionByName(latest)


def select_periods(spark: SparkSession, data_dir: str, start: str = "2025-03", end: str = "2025-08") -> DataFrame:
    """Cube cells dated in an inclusive month range."""
    cells = facts.silver_cubes_frame(_raw(spark, data_dir, "cube_payloads"))
    return cubes_op.select_periods(cells, start=start, end=end).select(*cubes_op.SILVER_CUBE_COLUMNS)


def slice_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube cells matching their dataset's configured slice."""
    cells = facts.cube_cells_frame(_raw(spark, data_dir, "cube_payloads"))
    sliced = cubes_op.slice_cells(cells, _raw(spark, data_dir, "series_catalog"))
    return cubes_op.silver_cube_rows(sliced).select(*cubes_op.SILVER_CUBE_COLUMNS)


def observations_as_of_vintage(spark: SparkSession, data_dir: str, moment: str = "2026-10-01 00:00:00") -> DataFrame:
    """Every series as it was known at a past moment."""
    return obs_op.as_of(_raw(spark, data_dir, "series_payloads"), moment)


def series_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations revised between deliveries, with first and last value."""
    return obs_op.revision_report(_raw(spark, data_dir, "series_payloads"))


def indicator_first_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly series and date, the first published value beside the latest one."""
    return obs_op.first_releases(_raw(spark, data_dir, "series_vintages"), _raw(spark, data_dir, "series_catalog"))


def panel_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker and month, the next month's return beside this month's indicators."""
    return series_op.forward_returns(_panel(spark, data_dir))


def series_staleness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, days between its newest usable observation and its newest delivery."""
    return obs_op.staleness(_raw(spark, data_dir, "series_payloads"), _raw(spark, data_dir, "series_catalog"))


def calendar_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change of monthly series against the same calendar month a year earlier."""
    obs = facts.silver_observations_frame(_raw(spark, data_dir, "series_payloads"), _raw(spark, data_dir, "series_catalog"))
    return obs_op.calendar_year_over_year(obs.filter(F.col("frequency") == "monthly"))


def cube_geo_inflation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the five geographies with the highest annual all-items inflation."""
    cells = facts.silver_cubes_frame(_raw(spark, data_dir, "cube_payloads"))
    return cubes_op.geo_rank(cells, "prc_hicp_manr", "M.CP00.RCH_A", 5)


# Candles and trades ---------------------------------------------------------


def candles_millisecond(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-minute candles ordered by millisecond trade time."""
    return candles_op.candles(_trades(spark, data_dir, millisecond=True), "5 minutes")


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour candles over all trades."""
    return candles_op.candles(_trades(spark, data_dir), "1 hour")


def candles_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC-day candles (the five-minute candles rolled up to days)."""
    return candles_op.candles(_trades(spark, data_dir), "1 day")


def intraday_history(spark: SparkSession, data_dir: str, symbol: str = "QRZT") -> DataFrame:
    """One symbol's five-minute candles in time order."""
    return reports.intraday_history(facts.candles_frame(_raw(spark, data_dir, "trade_messages")), symbol)


def minute_mean_close(spark: SparkSession, data_dir: str, symbol: str = "QRZT") -> DataFrame:
    """Mean candle close per minute for one symbol."""
    return reports.minute_mean_close(facts.candles_frame(_raw(spark, data_dir, "trade_messages")), symbol)


def top_traded_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most traded symbols (by volume) of each UTC day."""
    return tradestats.top_traded(_trades(spark, data_dir), 3)


def approx_heavy_hitter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols carrying at least five percent of all trades."""
    return tradestats.heavy_hitters(_trades(spark, data_dir), 0.05)


def approx_trade_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile price per symbol and day."""
    return tradestats.price_quantiles(_trades(spark, data_dir))


def approx_distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct traded symbols per hour."""
    return tradestats.distinct_symbols_per_hour(_trades(spark, data_dir))


def late_trade_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades that arrived more than two minutes behind the newest trade already received."""
    return tradestats.late_trades(_trades(spark, data_dir), 120)


def quarantine_bad_messages(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Topic records yielding no trades, with the reason, in a quarantine table; the others go on to Bronze."""
    lake = _lake(spark, "quarantine", lake_root)
    path = lake.path("bronze", "quarantine")
    records = _raw(spark, data_dir, "trade_messages")
    tables.write_table(tradestats.quarantine(records), path, mode="overwrite")
    usable = trade_streams.bronze_trades(records.filter(quarantine_reason("value").isNull()))
    tables.write_table(
        usable, lake.path("bronze", "usable_trades"), mode="overwrite", partition_by=trade_streams.BRONZE_TRADE_PARTITIONS
    )
    return read_table(spark, path)


def trade_message_dedup(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Streaming removal of messages produced twice, one row per distinct payload."""
    lake = _lake(spark, "message_dedup", lake_root)
    path = lake.path("silver", "message_copies")
    q = trade_streams.start_message_dedup(
        stream_raw(spark, data_dir, "trade_messages"), path, lake.checkpoint("silver", "message_copies"), trigger="available_now"
    )
    q.awaitTermination()
    return trade_streams.message_dedup_view(read_table(spark, path))


# Landing and Bronze ----------------------------------------------------------


def land_series_payloads(
    spark: SparkSession, data_dir: str, datasets=None, lake_root: str | None = None
) -> DataFrame:
    """Observation and cube documents landed as JSON lines by source, dataset and arrival day."""
    lake = _lake(spark, "land_documents", lake_root)
    root = f"{lake.root}/landing"
    docs = landing.documents(_raw(spark, data_dir, "series_payloads"), _raw(spark, data_dir, "cube_payloads"))
    landing.land_documents(docs, root, datasets)
    return landing.read_landed_documents(spark, root)


def land_bar_files(spark: SparkSession, data_dir: str, tickers=None, lake_root: str | None = None) -> DataFrame:
    """Bar frames landed as Parquet by ticker and arrival day."""
    lake = _lake(spark, "land_bars", lake_root)
    root = f"{lake.root}/landing/bars"
    bars = _raw(spark, data_dir, "price_bars")
    landing.land_bars(bars, root, tickers)
    return landing.read_landed_bars(spark, root, landing.clean_column_names(bars).schema)


def land_trade_messages(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Valid trade messages appended as JSON lines by arrival day (streamed, checkpointed)."""
    lake = _lake(spark, "land_trades", lake_root)
    root = f"{lake.root}/landing"
    q = landing.land_trade_stream(stream_raw(spark, data_dir, "trade_messages"), root, lake.checkpoint("bronze", "landing_trades"))
    q.awaitTermination()
    return landing.read_landed_trades(spark, root).select("partition", "offset", "timestamp", "payload")


def bronze_json_ingest(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Landed documents ingested incrementally into Bronze with lineage (drain and stop)."""
    lake = _lake(spark, "bronze_documents", lake_root)
    path = lake.path("bronze", "documents")
    docs = landing.documents(stream_raw(spark, data_dir, "series_payloads"), stream_raw(spark, data_dir, "cube_payloads"))
    rows = ingest_src.with_lineage(docs.select("dataset", "source_file", "body"), F.col("source_file"))
    ingest_src.ingest(rows.drop("source_file"), path, lake.checkpoint("bronze", "documents"))
    return read_table(spark, path).select("dataset", "_source_file", "body", "_ingested_at")


def bronze_bar_ingest(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Landed bar files ingested incrementally into Bronze with lineage (drain and stop).

    Columns that later files bring follow behind the usual ones.
    """
    lake = _lake(spark, "bronze_bars", lake_root)
    path = lake.path("bronze", "bars")
    ingest_src.ingest_parquet_files(spark, raw_files(data_dir, "price_bars"), path, lake.checkpoint("bronze", "bars"), "source_file")
    table = read_table(spark, path, merge_schema=True).drop("landed_at", "ingest_date")
    lineage = ("_source_file", "_ingested_at")
    first = [c for c in BRONZE_BAR_COLUMNS if c in table.columns]
    return table.select(*first, *lineage, *(c for c in table.columns if c not in (*first, *lineage)))


# Bars analytics ---------------------------------------------------------------


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily return and trailing 20-day annualised volatility per ticker."""
    return analytics.rolling_volatility(_silver_bars(spark, data_dir), 20)


def cumulative_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth since each ticker's first adjusted close."""
    return analytics.cumulative_return(_silver_bars(spark, data_dir))


def ema_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-day recursive EMA of the adjusted close per ticker."""
    return analytics.ema(_silver_bars(spark, data_dir), 20)


def drawdown_from_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running peak and drawdown per ticker."""
    return analytics.drawdown(_silver_bars(spark, data_dir))


def bar_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars breaking basic price rules, one row per broken rule."""
    return bars_op.validate_bars(_silver_bars(spark, data_dir))


def bar_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays without a bar inside each ticker's history."""
    return bars_op.bar_gaps(_silver_bars(spark, data_dir))


def price_history(spark: SparkSession, data_dir: str, symbol: str = "ZRVN", start_date="2024-01-01", end_date="2024-06-30") -> DataFrame:
    """One symbol's daily facts in a date window, newest first."""
    return reports.price_history(facts.fact_market_daily_frame(_raw(spark, data_dir, "price_bars")), symbol, start_date, end_date)


# Studies -----------------------------------------------------------------------


def _daily(spark, data_dir):
    return facts.fact_market_daily_frame(_raw(spark, data_dir, "price_bars"))


def point_in_time_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly panel with the US indicators as they were known at each month's end."""
    return studies.point_in_time_panel(_daily(spark, data_dir), _raw(spark, data_dir, "series_vintages"))


def release_market_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market return on the first trading day at or after each release of a monthly series, and over five days."""
    return studies.release_reactions(indicator_first_release(spark, data_dir), rolling_volatility(spark, data_dir))


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rebalanced portfolio of the strongest fifth of all tickers against their mean."""
    return studies.momentum_backtest(_daily(spark, data_dir))


# Panel analytics ----------------------------------------------------------------


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per panel month and indicator, whether it has a value."""
    return analytics.panel_coverage(_panel(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, tickers up, down, flat, without a return, and the share of risers."""
    return analytics.market_breadth(_panel(spark, data_dir))


def top_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five best monthly returns of each month."""
    return analytics.top_returns(_panel(spark, data_dir), 5)


def return_indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, correlation of monthly return with the volatility index."""
    return analytics.return_correlation(_panel(spark, data_dir), "VIX")


def return_indicator_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ticker, least squares of monthly return on VIX and the ten-year yield."""
    return analytics.return_regression(_panel(spark, data_dir), "VIX", "US_10Y")


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate cross-sectional 10/50/90th percentile monthly return."""
    return analytics.return_quantiles(_panel(spark, data_dir))


def regime_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel months clustered into three regimes from returns and indicator levels."""
    return analytics.regime_clusters(_panel(spark, data_dir), 3)


def return_vs_indicator(spark: SparkSession, data_dir: str, symbol: str = "ZRVN", start_date="2022-12-31", end_date="2025-12-31") -> DataFrame:
    """One symbol's monthly return beside VIX over a window, newest first."""
    return reports.return_vs_indicator(_panel(spark, data_dir), symbol, start_date, end_date)


def indicator_ar1_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly indicator, an AR(1) fit and next-month forecast."""
    return analytics.ar1_forecast(_macro(spark, data_dir))


def compare_indicators(spark: SparkSession, data_dir: str, symbol="VIX", compare_symbol="US_10Y", start_date="2024-01-01", end_date="2024-12-31") -> DataFrame:
    """Two indicators over one date window, newest first."""
    return reports.compare_indicators(_macro(spark, data_dir), symbol, compare_symbol, start_date, end_date)


def daily_mean_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean indicator value and mean close per symbol and day."""
    return reports.daily_mean_by_symbol(_macro(spark, data_dir), facts.fact_market_daily_frame(_raw(spark, data_dir, "price_bars")))
