"""Streams over many and late files, partial backfills, and what full and partial overwrites leave behind."""

from pyspark.sql import functions as F
from serieslake.operators.trades import valid_trades
from serieslake.plans.jobs import run_bronze, run_silver
from serieslake.sinks import tables
from serieslake.sinks.tables import Lakehouse
from serieslake.sources.raw import read_raw


def finish(query):
    query.awaitTermination()
    assert query.exception() is None


def test_backfill_of_one_ticker_leaves_the_others(spark, sf0001, scratch):
    lake = Lakehouse(f"{scratch}/lake")
    read_raw(spark, sf0001, "price_bars").repartition(3).write.parquet(f"{scratch}/bars")
    run_bronze(spark, lake, "bars", f"{scratch}/bars", fmt="parquet")
    before = sorted(map(tuple, run_silver(spark, lake, "bars").select("ticker", "date", "close").collect()), key=str)
    after = run_silver(spark, lake, "bars", partitions={"ticker": before[0][0]}).select("ticker", "date", "close").collect()
    assert sorted(map(tuple, after), key=str) == before


def test_full_overwrite_removes_old_partitions(spark, scratch):
    path = f"{scratch}/t"
    tables.write_table(spark.range(6).withColumn("k", F.col("id") % 3), path, mode="overwrite", partition_by=["k"])
    tables.write_table(spark.range(1).withColumn("k", F.lit(7)), path, mode="overwrite", partition_by=["k"])
    assert [r.k for r in spark.read.parquet(path).collect()] == [7]
    clustered = tables.cluster_for_write(spark.range(6), ["id"])._jdf.queryExecution().toString()
    assert "REBALANCE" in clustered and "rangepartitioning" not in clustered


def test_trade_shuffle_carries_no_message_text(spark, sf0001):
    plan = valid_trades(read_raw(spark, sf0001, "trade_messages"))._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("value#" in line for line in exchanges)
