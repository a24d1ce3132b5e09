"""Layer jobs and the transform registry.

Transforms are plain ``DataFrame -> DataFrame`` functions (or functions of
several named inputs) registered under a layer and a name; a job looks one
up, reads its inputs, applies it and writes the layer table.  The layer
lookup is case-insensitive; an unknown layer or name is an error.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from serieslake.functions.columns import epoch_millis_to_second
from serieslake.operators import bars as bars_op
from serieslake.operators import candles as candles_op
from serieslake.operators import cubes as cubes_op
from serieslake.operators import observations as obs_op
from serieslake.operators import series as series_op
from serieslake.plans import facts
from serieslake.sinks import tables
from serieslake.sinks.tables import LAYERS, Lakehouse, create_layers, read_table, register_table
from serieslake.sources import ingest as ingest_src
from serieslake.sources import landing
from serieslake.streaming import bars as bar_streams
from serieslake.streaming import trades as trade_streams

_REGISTRY: dict[tuple[str, str], Callable[..., DataFrame]] = {}


def register_transform(layer: str, name: str):
    """Decorator: make ``fn`` available as ``layer``/``name``."""
    key = (layer.lower(), name)
    if key[0] not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")

    def deco(fn):
        _REGISTRY[key] = fn
        return fn

    return deco


def get_transform(layer: str, name: str) -> Callable[..., DataFrame]:
    """Look a transform up by layer (any case) and exact name."""
    key = (layer.lower(), name)
    if key[0] not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
    if key not in _REGISTRY:
        known = sorted(n for (lay, n) in _REGISTRY if lay == key[0])
        raise KeyError(f"no {key[0]} transform named {name!r}; known: {known}")
    return _REGISTRY[key]


def apply_transform(inputs, layer: str, name: str, **options) -> DataFrame:
    """Apply a registered transform to one DataFrame (via ``DataFrame.transform``) or a dict of them."""
    fn = get_transform(layer, name)
    if isinstance(inputs, DataFrame):
        return inputs.transform(fn, **options)
    return fn(**inputs, **options)


# Built-in transforms.
register_transform("silver", "bars")(bars_op.normalize_bars)
register_transform("silver", "observations")(obs_op.normalize_observations)
register_transform("silver", "cubes")(lambda df: cubes_op.silver_cube_rows(cubes_op.latest_cells(cubes_op.decode_cubes(df))))
register_transform("gold", "fact_market_daily")(bars_op.fact_market_daily)
register_transform("gold", "fact_macro")(series_op.fact_macro)
register_transform("gold", "fact_market_macro")(series_op.market_macro_panel)


# End-to-end batch builds -------------------------------------------------------


def split_documents(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bronze documents as series documents and cube documents."""
    series_docs = documents.filter(F.col("source") == landing.SERIES_SOURCE).select(
        F.col("dataset").alias("series_id"), "source_file", "landed_at", "body"
    )
    cube_docs = documents.filter(F.col("source") == landing.CUBE_SOURCE).select("dataset", "source_file", "landed_at", "body")
    return series_docs, cube_docs


def build_panel_tables(
    spark: SparkSession, lake: Lakehouse, price_bars: DataFrame, series_payloads: DataFrame, cube_payloads: DataFrame, series_catalog: DataFrame
) -> DataFrame:
    """Silver and Gold tables of bars and series, from everything landed to the monthly panel.

    Vintages are resolved over all input and every table replaces the partitions
    it produces, so a rerun writes the same rows.  Each table is registered by
    name.  Returns the panel table.
    """

    def publish(layer: str, name: str, write, rows: DataFrame) -> DataFrame:
        path = lake.path(layer, name)
        write(rows, path)
        register_table(spark, layer, name, path)
        return read_table(spark, path)

    bars = publish("silver", "bars", facts.write_silver_bars, facts.silver_bars_frame(price_bars))
    observations = publish(
        "silver", "observations", facts.write_silver_observations, facts.silver_observations_frame(series_payloads, series_catalog)
    )
    cubes = publish("silver", "cube_observations", facts.write_silver_cubes, facts.silver_cubes_frame(cube_payloads))
    daily = publish("gold", "fact_market_daily", facts.write_fact_market_daily, bars_op.fact_market_daily(bars))
    sliced = cubes_op.slice_cells(cubes, series_catalog)
    macro = publish("gold", "fact_macro", facts.write_fact_macro, series_op.fact_macro(observations, sliced, series_catalog))
    return publish("gold", "fact_market_macro", facts.write_panel, series_op.market_macro_panel(daily, macro))


def refresh_panel(spark: SparkSession, raw: dict[str, DataFrame], lake: Lakehouse) -> DataFrame:
    """Raw inputs -> landing -> Bronze -> Silver -> Gold -> monthly panel; safe to rerun.

    Landing and Bronze are append-only streams with checkpoints: a rerun finds
    no new input and adds nothing.  ``build_panel_tables`` does the rest.

    ``raw`` holds streaming DataFrames of ``price_bars``, ``series_payloads``
    and ``cube_payloads`` plus the batch ``series_catalog``.
    """
    create_layers(spark, lake)
    landing_root = f"{lake.root.rstrip('/')}/landing"
    docs = landing.documents(raw["series_payloads"], raw["cube_payloads"])
    landing.land_documents_stream(docs, f"{landing_root}/documents", lake.checkpoint("bronze", "landing_documents"))
    landing.land_bars_stream(raw["price_bars"], f"{landing_root}/bars", lake.checkpoint("bronze", "landing_bars"))

    doc_schema = "source string, dataset string, source_file string, landed_at timestamp, body string, year string, month string, day string"
    landed_docs = spark.readStream.schema(doc_schema).json(f"{landing_root}/documents").drop("year", "month", "day")
    bar_schema = spark.read.parquet(f"{landing_root}/bars").schema
    landed_bars = spark.readStream.schema(bar_schema).parquet(f"{landing_root}/bars").drop("year", "month", "day")
    documents, bars = ingest_documents_and_bars(spark, lake, landed_docs, landed_bars)
    return build_panel_tables(spark, lake, bars, *split_documents(documents), raw["series_catalog"])


def ingest_documents_and_bars(spark: SparkSession, lake: Lakehouse, documents: DataFrame, bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drain streams of landed documents and bars into their Bronze tables and return these."""
    for name, rows in (("documents", documents), ("bars", bars)):
        lined = ingest_src.with_lineage(rows, F.col("source_file"))
        ingest_src.ingest(lined, lake.path("bronze", name), lake.checkpoint("bronze", name))
    return read_table(spark, lake.path("bronze", "documents")), read_table(spark, lake.path("bronze", "bars"))


def build_lakehouse(spark: SparkSession, raw: dict[str, DataFrame], lake: Lakehouse) -> DataFrame:
    """Every Bronze, Silver and Gold table from the raw inputs, each readable by name; returns an inventory.

    ``raw`` is as for ``refresh_panel``, plus a stream of ``trade_messages``.
    Bronze tables and Silver trades are checkpointed streams, and all others
    replace the partitions they produce, so a rerun on the same input changes no
    table.  The inventory counts each table through its name: ``layer,
    table_name, n_rows``.
    """
    create_layers(spark, lake)
    docs = landing.documents(raw["series_payloads"], raw["cube_payloads"])
    documents, bars = ingest_documents_and_bars(spark, lake, docs, raw["price_bars"])
    build_panel_tables(spark, lake, bars, *split_documents(documents), raw["series_catalog"])
    run_bronze(spark, lake, "trades", raw["trade_messages"], fmt="messages")
    start_silver(spark, lake, "trades", trigger="available_now").awaitTermination()
    trades = trade_streams.silver_to_trades(read_table(spark, lake.path("silver", "trades")))
    trades = trades.withColumn("trade_timestamp", epoch_millis_to_second(F.col("t")))
    facts.write_candles(candles_op.candles(trades), lake.path("gold", "fact_market_intraday"))
    for layer, name in (("bronze", "bars"), ("bronze", "documents"), ("bronze", "trades"), ("silver", "trades"), ("gold", "fact_market_intraday")):
        register_table(spark, layer, name, lake.path(layer, name))
    return inventory(spark, LAKEHOUSE_TABLES)


LAKEHOUSE_TABLES = {
    "bronze": ("bars", "documents", "trades"),
    "silver": ("bars", "observations", "cube_observations", "trades"),
    "gold": ("fact_market_daily", "fact_macro", "fact_market_macro", "fact_market_intraday"),
}


def inventory(spark: SparkSession, names: dict[str, tuple[str, ...]]) -> DataFrame:
    """Rows of registered tables, counted through their names."""
    counts = [
        spark.table(f"{layer}.{name}").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "n_rows"
        )
        for layer, tables_of in names.items()
        for name in tables_of
    ]
    return reduce(DataFrame.unionByName, counts)


# Generic layer jobs ------------------------------------------------------------

BRONZE_FORMATS = ("json", "parquet", "messages")


def run_bronze(spark: SparkSession, lake: Lakehouse, dataset: str, source, *, fmt: str, trigger: str = "available_now"):
    """Ingest one dataset into Bronze: landed JSON files, landed Parquet files, or topic records.

    ``source`` is a landing folder for files, or a streaming DataFrame of
    records for ``"messages"``.  Files are drained and the call blocks;
    messages start a continuous query (one-minute trigger) unless
    ``trigger="available_now"``.  Returns the streaming query.
    """
    path, checkpoint = lake.path("bronze", dataset), lake.checkpoint("bronze", dataset)
    if fmt == "json":
        return ingest_src.ingest_json_files(spark, source, path, checkpoint, F.lit(dataset))
    if fmt == "parquet":
        return ingest_src.ingest_parquet_files(spark, source, path, checkpoint)
    if fmt == "messages":
        q = trade_streams.start_bronze_trades(source, path, checkpoint, trigger=trigger, query_name=f"bronze_{dataset}")
        if trigger == "available_now":
            q.awaitTermination()
        return q
    raise ValueError(f"unknown Bronze format {fmt!r}; expected one of {BRONZE_FORMATS}")


SILVER_WRITERS = {
    "bars": facts.write_silver_bars,
    "observations": facts.write_silver_observations,
    "cubes": facts.write_silver_cubes,
}


def run_silver(
    spark: SparkSession,
    lake: Lakehouse,
    dataset: str,
    *args: DataFrame,
    source_dataset: str | None = None,
    partitions: dict | None = None,
) -> DataFrame:
    """Bronze to Silver for one dataset with its registered ``silver`` transform.

    Reads the whole Bronze table, applies the transform named ``dataset``
    (extra inputs such as the catalog follow in ``args``) and replaces the
    Silver partitions it produces.  A backfill names the changed input with
    ``partitions``, a filter spec on Bronze columns: only the Silver months
    that this input falls in are replaced, each rebuilt from all of Bronze, so
    the other rows of these months stay.
    """
    writer = SILVER_WRITERS.get(dataset)
    if writer is None:
        raise KeyError(f"no Silver table layout for {dataset!r}")
    bronze = tables.scan(spark, lake, layer="bronze", dataset=source_dataset or dataset)
    transform = get_transform("silver", dataset)
    out = transform(bronze, *args)
    if partitions:
        changed = transform(tables.filter_by_spec(bronze, partitions), *args)
        out = out.join(tables.touched_partitions(changed, facts.SILVER_PARTITIONS), list(facts.SILVER_PARTITIONS), "left_semi")
    writer(out, lake.path("silver", dataset))
    return read_table(spark, lake.path("silver", dataset))


def run_gold(
    spark: SparkSession,
    lake: Lakehouse,
    name: str,
    sources: dict[str, tuple[str, str]],
    writer,
    *,
    partitions: dict | None = None,
) -> DataFrame:
    """Several Silver or Gold tables into one Gold table with a registered transform.

    ``sources`` maps the transform's argument names to ``(layer, dataset)``;
    a missing input table raises before anything is written.  ``partitions``
    (a filter spec on the Gold columns) limits which rows are replaced; the
    inputs are read whole, so values that look back stay right.
    """
    frames = {arg: tables.scan(spark, lake, layer=layer, dataset=ds) for arg, (layer, ds) in sources.items()}
    out = tables.filter_by_spec(apply_transform(frames, "gold", name), partitions)
    writer(out, lake.path("gold", name))
    return read_table(spark, lake.path("gold", name))


# Layer jobs as streams -----------------------------------------------------------


def start_silver(
    spark: SparkSession, lake: Lakehouse, dataset: str, source: DataFrame | None = None, *, trigger: str = "continuous"
) -> StreamingQuery:
    """Keep a Silver table current from its Bronze table, or from ``source``, a stream of landed rows.

    Works for ``"bars"`` and ``"trades"``.  The query has a checkpoint of its own
    and runs every minute, or drains the backlog with ``trigger="available_now"``.
    """
    if dataset not in ("bars", "trades"):
        raise KeyError(f"no Silver stream for {dataset!r}; there are bars and trades")
    stream = tables.stream_table(spark, lake.path("bronze", dataset)) if source is None else source
    path, checkpoint = lake.path("silver", dataset), lake.checkpoint("silver", dataset)
    if dataset == "bars":
        return bar_streams.start_silver_bars(stream, path, lake.changes("silver", dataset), checkpoint, trigger=trigger)
    return trade_streams.start_silver_trades(stream, path, checkpoint, from_bronze=source is None, trigger=trigger)


def start_gold(spark: SparkSession, lake: Lakehouse, name: str, *, trigger: str = "continuous") -> StreamingQuery:
    """Keep a Gold table current from its Silver table; triggers as in ``start_silver``.

    Works for ``"fact_market_daily"`` (from Silver bars) and
    ``"fact_market_intraday"`` (candles from Silver trades).
    """
    path, checkpoint = lake.path("gold", name), lake.checkpoint("gold", name)
    if name == "fact_market_daily":
        changes = tables.stream_table(spark, lake.changes("silver", "bars"), bar_streams.changes_schema(spark, lake.path("silver", "bars")))
        return bar_streams.start_fact_market_daily(changes, path, checkpoint, trigger=trigger)
    if name == "fact_market_intraday":
        trades = trade_streams.silver_to_trades(tables.stream_table(spark, lake.path("silver", "trades")))
        # Silver holds each trade once, so the candles keep no state for repeats.
        return trade_streams.start_candles(trades, path, checkpoint, deduplicate=False, trigger=trigger)
    raise KeyError(f"no Gold stream for {name!r}; there are fact_market_daily and fact_market_intraday")
