"""Structured Streaming jobs over landed daily bars.

Landed bars -> Silver bars -> Gold daily facts.  Both tables hold one row per bar,
the latest arrival, whatever the order in which files are read.  A table whose
rows are replaced can't be read as a stream, so the Silver job also appends the
rows it changed to a folder of their own, which the Gold job follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from serieslake.operators.bars import BAR_VERSION, fact_market_daily, typed_bars
from serieslake.sinks.tables import read_table, start_keep_latest

SILVER_BAR_PARTITIONS = ("year", "month")
DAILY_PARTITIONS = ("year", "month", "day")


def start_silver_bars(landed: DataFrame, path: str, changes: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Keep Silver bars current from a stream of landed bars; changed rows also go to ``changes``."""
    kwargs.setdefault("query_name", "silver_bars")
    return start_keep_latest(
        typed_bars(landed), path, checkpoint, ("ticker", "date"), BAR_VERSION, SILVER_BAR_PARTITIONS, changes=changes, **kwargs
    )


def changes_schema(spark: SparkSession, silver_path: str) -> StructType:
    """Columns of the changed rows: those of the Silver table."""
    return read_table(spark, silver_path).schema


def start_fact_market_daily(changes: DataFrame, path: str, checkpoint: str, **kwargs) -> StreamingQuery:
    """Keep the daily fact table current from the changed Silver bars."""
    kwargs.setdefault("query_name", "fact_market_daily")
    return start_keep_latest(
        fact_market_daily(changes, *BAR_VERSION), path, checkpoint, ("symbol", "Date"), BAR_VERSION, DAILY_PARTITIONS, **kwargs
    )
