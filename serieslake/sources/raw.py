"""Readers for the raw landed tables.

A raw table is one Parquet dataset named ``<name>.parquet`` inside a folder
(``trade_messages``, ``price_bars``, ``series_payloads``, ``cube_payloads``,
``series_catalog``).  Batch reads prune columns and push filters into the
scan; stream reads treat the same files as a file source, so a query can
consume a table incrementally with a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "trade_messages",
    "price_bars",
    "series_payloads",
    "cube_payloads",
    "series_catalog",
)


def raw_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def raw_files(root: str, name: str) -> str:
    """A raw table as file streams take it: a glob that matches the table alone, since they accept no single file."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one raw table under ``root``."""
    return spark.read.parquet(raw_path(root, name))


def stream_raw(spark: SparkSession, root: str, name: str, **options) -> DataFrame:
    """The same raw table as a streaming file source.

    The schema is taken from the files once (a footer read, no data scan) and
    then fixed, as a file stream requires; files that land in a table's folder
    later are picked up.
    """
    schema = spark.read.parquet(raw_path(root, name)).schema
    reader = spark.readStream.schema(schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.parquet(raw_files(root, name))
