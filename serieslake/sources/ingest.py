"""Incremental ingestion of landed files into Bronze tables.

Each ingest is a file stream with a checkpoint: a run reads only files the
checkpoint has not seen, drains the backlog (``availableNow``) and stops, so
running again without new files adds nothing.  Bronze rows carry lineage:
``_ingested_at`` (processing time) and ``_source_file``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from serieslake.sinks.tables import drain, existing_table


def with_lineage(df: DataFrame, source_file=None) -> DataFrame:
    """Add ``_ingested_at`` and ``_source_file`` (the file each row was read from by default)."""
    src = F.col("_metadata.file_path") if source_file is None else source_file
    return df.withColumn("_source_file", src).withColumn("_ingested_at", F.current_timestamp())


def ingestion_date() -> F.Column:
    """Bronze partition key: the UTC date of ingestion."""
    return F.to_date(F.col("_ingested_at")).alias("ingest_date")


def evolved_schema(spark: SparkSession, landing: str, known: StructType | None, fmt: str = "parquet") -> StructType:
    """Union of the landed files' schema with the schema already known.

    Columns are never dropped or retyped: known fields keep their type and
    position; fields seen for the first time are appended.
    """
    reader = spark.read
    if fmt == "parquet":
        reader = reader.option("mergeSchema", "true")
    found = reader.format(fmt).load(landing).schema
    if known is None:
        return found
    names = {f.name.lower() for f in known.fields}
    merged = StructType(list(known.fields))
    for f in found.fields:
        if f.name.lower() not in names:
            merged.add(f)
    return merged


def stream_landed_text(spark: SparkSession, landing: str) -> DataFrame:
    """Landed text files as a stream, one row per file (``value`` is the whole file)."""
    return spark.readStream.text(landing, wholetext=True)


def stream_landed_parquet(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    """Landed Parquet files as a stream with a fixed (evolved) schema."""
    return spark.readStream.schema(schema).parquet(landing)


def ingest(df: DataFrame, table_path: str, checkpoint: str, *, partition_by=("ingest_date",), query_name=None):
    """Drain a streaming DataFrame into a Bronze table partitioned by ingestion date."""
    out = df if "ingest_date" in df.columns else df.withColumn("ingest_date", F.to_date("_ingested_at"))
    return drain(out, table_path, checkpoint, partition_by=partition_by, query_name=query_name)


def ingest_json_files(spark: SparkSession, landing: str, table_path: str, checkpoint: str, dataset_col=None):
    """Landed JSON documents (one file each) to Bronze as raw text with lineage.

    The text is kept unparsed (``body``), so a document whose shape changes
    never breaks ingestion; parsing happens in Silver.
    """
    files = stream_landed_text(spark, landing)
    cols = [F.col("value").alias("body"), F.col("_metadata.file_path").alias("_source_file")]
    if dataset_col is not None:
        cols.insert(0, dataset_col.alias("dataset"))
    return ingest(with_lineage(files.select(*cols), F.col("_source_file")), table_path, checkpoint)


def remembered_schema(spark: SparkSession, landing: str, checkpoint: str) -> StructType:
    """Columns to read landed files with: all that were known at the last start, and those that came since.

    A running file stream can't change its schema, so it is settled before each
    start.  It is kept beside the checkpoint as a table without rows; a column
    stays known after the files that brought it are gone.
    """
    folder = f"{checkpoint.rstrip('/')}_columns"
    remembered = existing_table(spark, folder)
    known = None if remembered is None else remembered.schema
    schema = evolved_schema(spark, landing, known)
    if schema != known:
        spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(folder)
    return schema


def ingest_parquet_files(spark: SparkSession, landing: str, table_path: str, checkpoint: str, source_file: str | None = None):
    """Landed Parquet files to Bronze, accepting columns that appear over time.

    Older Bronze files read new columns as NULL.  ``source_file`` names a column
    that tells where a row comes from; it becomes ``_source_file``, which
    otherwise is the path of the file read.
    """
    files = stream_landed_parquet(spark, landing, remembered_schema(spark, landing, checkpoint))
    if source_file is None:
        return ingest(with_lineage(files), table_path, checkpoint)
    return ingest(with_lineage(files, F.col(source_file)).drop(source_file), table_path, checkpoint)
