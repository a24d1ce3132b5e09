"""Tables whose partitions are replaced all at once or not at all.

Replacing partitions in place moves one folder after the other, so a job that
dies midway leaves some new and some old.  Here each write goes to a folder of
its own, a generation, and only becomes visible with one small file that names
the generation of every partition written.  Until that file appears, readers see
the old rows; what a failed write leaves behind is named nowhere and never read.

A table has one writer at a time.  Old generations are kept for readers that
still use them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.sinks.tables import cluster_for_write, existing_table


def _current(spark: SparkSession, path: str) -> DataFrame | None:
    """The generation of every partition, or None for a table that was never written."""
    commits = existing_table(spark, f"{path}/commits")
    if commits is None:
        return None
    keys = [c for c in commits.columns if c not in ("number", "generation")]
    return commits.groupBy(*keys).agg(F.max_by("generation", "number").alias("generation"), F.max("number").alias("number"))


def replace_together(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace the partitions that ``df`` has rows of, all in one step; other partitions keep their files.

    The partition columns must not be called ``generation`` or ``number``.  Input without rows changes nothing.
    """
    spark = df.sparkSession
    before = _current(spark, path)
    number = 1 + (0 if before is None else before.agg(F.max("number")).first()[0])
    generation = f"g{number}-{uuid.uuid4().hex[:12]}"
    folder = f"{path}/data/generation={generation}"
    cluster_for_write(df, partition_by).write.partitionBy(*partition_by).parquet(folder)
    new = existing_table(spark, folder, df.schema).select(*partition_by).distinct()
    # One file in one folder: it appears by a single rename, and with it the whole write.
    named = new.select(*partition_by, F.lit(number).alias("number"), F.lit(generation).alias("generation"))
    if not named.isEmpty():
        named.coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_together(spark: SparkSession, path: str) -> DataFrame:
    """The table as of the last completed write.

    The partitions' generations are joined to the data by partition columns
    alone, so Spark skips the folders of older ones.
    """
    current = _current(spark, path)
    if current is None:
        raise ValueError(f"no table at {path}")
    keys = [c for c in current.columns if c != "number"]
    data = spark.read.parquet(f"{path}/data")
    same = [data[c].eqNullSafe(current[c]) for c in keys]
    return data.join(current, same, "left_semi").drop("generation")
