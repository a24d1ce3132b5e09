"""Layer tables: where they live, how they are read, and how they are written.

A lakehouse is one root folder with a sub-folder per layer (``bronze``,
``silver``, ``gold``) and one Parquet table per dataset under it.  Tables are
read and written by path; each layer is also a catalog namespace, and tables
can be registered in it for SQL users.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LAYERS = ("bronze", "silver", "gold")
#: Rows of a micro-batch that one task searches for repeated keys, on average; it sorts them in memory.
ROWS_PER_SEARCH = 250_000


@dataclass(frozen=True)
class Lakehouse:
    """A root folder holding the three layers."""

    root: str

    def path(self, layer: str, table: str) -> str:
        layer = layer.lower()
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def checkpoint(self, layer: str, table: str) -> str:
        """Checkpoint folder of the stream writing a table, kept outside its data folder."""
        return f"{self.root.rstrip('/')}/_checkpoints/{layer.lower()}/{table}"

    def changes(self, layer: str, table: str) -> str:
        """Folder with the rows that streams changed in a table, for the streams that follow it."""
        return f"{self.root.rstrip('/')}/_changes/{layer.lower()}/{table}"


def create_layers(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Idempotently create the ``bronze``, ``silver`` and ``gold`` namespaces.

    Each namespace is located in its layer folder.  Returns the namespaces
    as a DataFrame (``namespace, location``).
    """
    for layer in LAYERS:
        location = f"{lake.root.rstrip('/')}/{layer}"
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{location}'")
    rows = spark.sql("SHOW NAMESPACES").filter(F.col("namespace").isin(*LAYERS))
    return rows


def register_table(spark: SparkSession, layer: str, name: str, path: str) -> str:
    """Make the table folder readable as ``layer.name`` and return that name.

    An entry that already points at the folder and has its columns only learns
    about new partitions; any other entry of that name is replaced.
    """
    table = f"{layer}.{name}"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
    if not _is_registered(spark, table, path):
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source="parquet", schema=read_table(spark, path, merge_schema=True).schema)
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    spark.catalog.refreshTable(table)
    return table


def _is_registered(spark: SparkSession, table: str, path: str) -> bool:
    if not spark.catalog.tableExists(table):
        return False
    details = {row["col_name"]: row["data_type"] for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    same_folder = _plain_path(details.get("Location") or "") == _plain_path(path)
    return same_folder and set(spark.table(table).columns) == set(read_table(spark, path, merge_schema=True).columns)


def _plain_path(path: str) -> str:
    return path.removeprefix("file:").rstrip("/").replace("//", "/")


def read_table(
    spark: SparkSession,
    path: str,
    *,
    merge_schema: bool = False,
    table: str | None = None,
) -> DataFrame:
    """Batch read of a table by path (or by catalog name with ``table``).

    ``merge_schema`` unions the schemas of all files, so columns added by
    later writes read as NULL in older files.  Reading a path that does not
    exist raises, which is how a job notices a missing input.
    """
    if table is not None and path is not None:
        raise ValueError("read a table by path or by name, not both")
    if table is not None:
        return spark.read.table(table)
    reader = spark.read
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def existing_table(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None if nothing was written there; without ``schema`` it has the columns of all files."""
    try:
        return spark.read.schema(schema).format(fmt).load(path) if schema else read_table(spark, path, merge_schema=True)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def stream_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A table folder as a streaming source (new files only, tracked by the checkpoint)."""
    if schema is None:
        schema = spark.read.parquet(path).schema
    return spark.readStream.schema(schema).parquet(path)


RUN_MODES = ("batch", "streaming")


def scan(
    spark: SparkSession,
    lake: Lakehouse | None = None,
    *,
    layer: str | None = None,
    dataset: str | None = None,
    table: str | None = None,
    run_mode: str = "batch",
    filters: dict | None = None,
) -> DataFrame:
    """Read a layer table by catalog name (``table``) or by ``layer`` and ``dataset`` under a lakehouse.

    Exactly one addressing form must be given.  ``run_mode`` is ``"batch"``
    or ``"streaming"``; ``filters`` (see ``filter_by_spec``) apply in both
    modes, after the scan, so Parquet sources push them down.
    """
    by_name = table is not None
    by_path = layer is not None or dataset is not None
    if by_name == by_path:
        raise ValueError("give either a table name or a layer and dataset, exactly one of the two")
    if run_mode not in RUN_MODES:
        raise ValueError(f"unknown run mode {run_mode!r}; expected one of {RUN_MODES}")
    if by_path:
        if lake is None or layer is None or dataset is None:
            raise ValueError("reading by layer needs a lakehouse, a layer and a dataset")
        path = lake.path(layer, dataset)
        df = read_table(spark, path) if run_mode == "batch" else stream_table(spark, path)
    else:
        df = spark.read.table(table) if run_mode == "batch" else spark.readStream.table(table)
    return filter_by_spec(df, filters)


def filter_by_spec(df: DataFrame, spec: dict | None) -> DataFrame:
    """AND one condition per column: ``None`` is IS NULL, a list/tuple/set is IN, else equality.

    Column names resolve as the session resolves them (case-insensitively by
    default); an unknown column raises ``ValueError`` naming it, before any
    data is read.  A NULL value never matches IN or equality.
    """
    if not spec:
        return df
    resolver = {c.lower(): c for c in df.columns}
    cond = None
    for name, want in spec.items():
        actual = resolver.get(str(name).lower())
        if actual is None:
            raise ValueError(f"filter column {name!r} is not in the table (columns: {df.columns})")
        c = F.col(actual)
        if want is None:
            term = c.isNull()
        elif isinstance(want, (list, tuple, set, frozenset)):
            term = c.isin(*list(want)) if want else F.lit(False)
        else:
            term = c == F.lit(want)
        term = F.coalesce(term, F.lit(False))
        cond = term if cond is None else cond & term
    return df.filter(cond)


def touched_partitions(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Distinct partition keys of a batch, kept as a DataFrame (never collected)."""
    missing = [c for c in partition_cols if c not in df.columns]
    if missing:
        raise ValueError(f"partition columns {missing} are not in the data")
    return df.select(*partition_cols).distinct()


def cluster_for_write(df: DataFrame, partition_by) -> DataFrame:
    """Gather the rows of each output partition before a partitioned write.

    A partition folder then gets one file instead of one per task.  Adaptive
    execution sizes the tasks: it splits a partition value that holds a large
    share of the rows and merges small ones.
    """
    return df if df.isStreaming else df.hint("rebalance", *partition_by)


def write_table(
    df: DataFrame,
    path: str,
    *,
    mode: str = "append",
    partition_by: list[str] | tuple[str, ...] = (),
    options: dict | None = None,
) -> str:
    """Append (default) to a Parquet table or replace all of it; caller options override defaults."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unsupported write mode {mode!r}")
    if partition_by:
        df = cluster_for_write(df, partition_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.parquet(path)
    return path


def _observed_rows(seen: Observation) -> int:
    """Rows counted by an observation; a write that ran no task reports no metrics."""
    try:
        return int(seen.get.get("rows") or 0)
    except Py4JJavaError:
        # The write is over by now; only its metrics can be missing.
        return 0


def replace_partitions(
    df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...]
) -> str:
    """Overwrite only the partitions present in ``df``; all others keep their files.

    Uses dynamic partition overwrite on the table path, so the touched keys
    are found by the write itself (no collect, no second pass).  NULL keys
    are a partition of their own.  Empty input or a missing partition column
    raises ``ValueError`` (an empty overwrite would otherwise silently do
    nothing); in both cases no partition is changed.
    """
    if not partition_by:
        raise ValueError("replace_partitions needs partition columns")
    missing = [c for c in partition_by if c not in df.columns]
    if missing:
        raise ValueError(f"partition columns {missing} are not in the data")
    # Rows are counted while they are written (an observed metric), so the
    # emptiness check costs no second pass over the plan.  With dynamic
    # overwrite an empty input replaces no partition, so raising afterwards
    # leaves the table untouched.
    seen = Observation("replace_partitions")
    (
        cluster_for_write(df.observe(seen, F.count(F.lit(1)).alias("rows")), partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    if not _observed_rows(seen):
        raise ValueError("refusing to replace partitions from an empty input")
    return path


def append_merging_schema(df: DataFrame, path: str, *, partition_by=()) -> str:
    """Append a batch that may carry columns the table lacks.

    Parquet files each keep their own schema; readers union them with
    ``mergeSchema`` (see ``read_table``), so the write adds the new columns
    and older rows read them as NULL.  A column whose type changes is an
    error, found by reading the merged schema before writing.
    """
    spark = df.sparkSession
    existing = existing_table(spark, path)
    if existing is not None:
        old = {f.name.lower(): f.dataType for f in existing.schema.fields}
        for f in df.schema.fields:
            prev = old.get(f.name.lower())
            if prev is not None and prev != f.dataType:
                raise ValueError(f"column {f.name} would change type from {prev} to {f.dataType}")
    return write_table(df, path, mode="append", partition_by=partition_by)


def append_once(batch: DataFrame, path: str, keys: tuple[str, ...], partition_by: tuple[str, ...], fmt: str = "parquet") -> None:
    """Append the rows of a micro-batch whose keys the table doesn't hold yet.

    However late a row arrives it is kept, and a record that is read twice or a
    batch that is replayed adds nothing.  A key always falls into the same
    partition, so only the partitions that the batch touches are read.  The
    table must not be the sink of a file stream, whose log would hide the rows.

    The batch is dealt out by key before repeated rows are removed, to as many
    tasks as its rows need, so a task's memory doesn't grow with the batch.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        tasks = max(spark.sparkContext.defaultParallelism, -(-batch.count() // ROWS_PER_SEARCH))
        fresh = batch.repartition(tasks, *keys).dropDuplicates(list(keys))
        table = existing_table(spark, path, batch.schema, fmt)
        if table is not None:
            columns = list(dict.fromkeys((*keys, *partition_by)))
            held = table.select(*(F.col(c).alias(f"held_{c}") for c in columns))
            touched = batch.select(*partition_by).distinct()
            held = held.join(touched, [F.col(f"held_{c}").eqNullSafe(F.col(c)) for c in partition_by], "left_semi")
            fresh = fresh.join(held, [F.col(c).eqNullSafe(F.col(f"held_{c}")) for c in columns], "left_anti")
        cluster_for_write(fresh, partition_by).write.mode("append").partitionBy(*partition_by).format(fmt).save(path)
    finally:
        batch.unpersist()


def keep_latest(
    batch: DataFrame, path: str, keys: tuple[str, ...], version: tuple[str, ...], partition_by: tuple[str, ...], changes: str | None = None
) -> None:
    """Merge a batch into a table that holds one row per key, the one with the greatest ``version``.

    The order in which versions arrive doesn't matter, and rows that are no
    newer than the table's change nothing.  A key always falls into the same
    partition, so only the partitions with newer rows are read whole and
    replaced.  With ``changes``, the newer rows are also appended to that
    folder, where a stream can follow the table; this happens first, so a batch
    that is repeated after a failure may add them again but never misses any.
    """
    spark = batch.sparkSession
    order = F.struct(*version)
    newest = batch.groupBy(*keys).agg(F.max_by(F.struct(*batch.columns), order).alias("_row")).select("_row.*")
    table = existing_table(spark, path, batch.schema)
    if table is not None:
        held = table.join(newest.select(*partition_by).distinct(), list(partition_by), "left_semi")
        held = held.select(*(F.col(k).alias(f"_held_{k}") for k in keys), order.alias("_held"))
        newest = newest.join(held, [F.col(k).eqNullSafe(F.col(f"_held_{k}")) for k in keys], "left")
        newest = newest.where(F.col("_held").isNull() | (order > F.col("_held"))).select(*batch.columns)
    newest = newest.checkpoint()
    if newest.isEmpty():
        return
    if changes is not None:
        newest.write.mode("append").parquet(changes)
    merged = newest
    if table is not None:
        kept = table.select(*batch.columns).join(newest.select(*partition_by).distinct(), list(partition_by), "left_semi")
        merged = kept.join(newest.select(*keys), list(keys), "left_anti").unionByName(newest).checkpoint()
    replace_partitions(merged, path, partition_by)


def start_batches(
    df: DataFrame,
    write: Callable[[DataFrame], None],
    checkpoint: str,
    *,
    query_name: str | None = None,
    trigger: str = "continuous",
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start a stream that hands each micro-batch to ``write``; triggers as in ``start_stream``.

    A batch may be repeated after a failure, so ``write`` has to cope with rows it has seen.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: write(batch))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**_trigger(trigger, processing_time)).start()


def start_append_once(
    df: DataFrame, path: str, checkpoint: str, keys: tuple[str, ...], partition_by: tuple[str, ...], *, fmt: str = "parquet", **kwargs
) -> StreamingQuery:
    """Start a stream that adds each key once (see ``append_once``); options as in ``start_batches``."""
    return start_batches(df, lambda batch: append_once(batch, path, keys, partition_by, fmt), checkpoint, **kwargs)


def start_keep_latest(
    df: DataFrame, path: str, checkpoint: str, keys: tuple[str, ...], version: tuple[str, ...], partition_by: tuple[str, ...],
    *, changes: str | None = None, **kwargs,
) -> StreamingQuery:
    """Start a stream that keeps the greatest version of each key (see ``keep_latest``); options as in ``start_batches``."""
    return start_batches(df, lambda batch: keep_latest(batch, path, keys, version, partition_by, changes), checkpoint, **kwargs)


def _trigger(trigger: str, processing_time: str) -> dict:
    if trigger == "continuous":
        return {"processingTime": processing_time}
    if trigger == "available_now":
        return {"availableNow": True}
    raise ValueError(f"unknown trigger {trigger!r}")


def start_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    *,
    query_name: str | None = None,
    partition_by: list[str] | tuple[str, ...] = (),
    output_mode: str = "append",
    trigger: str = "continuous",
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start a checkpointed stream into a Parquet table and return its handle.

    ``trigger="continuous"`` runs micro-batches every ``processing_time``;
    ``"available_now"`` drains the backlog and stops (see ``drain``).
    """
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
    )
    if query_name:
        writer = writer.queryName(query_name)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**_trigger(trigger, processing_time)).start()


def drain(df: DataFrame, path: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Process everything available now, block until done, and raise any failure."""
    q = start_stream(df, path, checkpoint, trigger="available_now", **kwargs)
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
