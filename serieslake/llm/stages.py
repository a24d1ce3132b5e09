"""Plumbing shared by the operators: raw tables, written intermediate tables, sorted groups in Arrow."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from serieslake.session import new_run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the written table.

    What follows then starts from files every executor can read, so a lost
    executor costs a reread and not a recomputation of everything before.
    """
    spark = df.sparkSession
    folder = new_run_folder(spark, label)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def whole_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str], target_bytes: int = 16 << 20
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut key-sorted Arrow batches into tables that hold whole groups only.

    Yields each table with the first row of every group in it (and the row
    count as last entry).  A table closes at the first group end after
    ``target_bytes``.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in (part for whole in batches for part in _slices(whole, target_bytes)):
        held.append(batch)
        size += batch.nbytes
        if size < target_bytes:
            continue
        table = pa.Table.from_batches(held)
        starts = _group_starts(table, keys)
        if len(starts) > 1:
            last = int(starts[-1])
            yield table.slice(0, last), starts
            held = table.slice(last).to_batches()
            size = sum(part.nbytes for part in held)
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.append(_group_starts(table, keys), table.num_rows)


def _slices(batch: pa.RecordBatch, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``target_bytes``."""
    rows = max(1, batch.num_rows * target_bytes // max(1, batch.nbytes))
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _group_starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    changed = np.zeros(table.num_rows, dtype=bool)
    changed[0] = True
    for key in keys:
        values = table[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)
