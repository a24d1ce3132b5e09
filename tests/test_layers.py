"""Layer jobs: incremental ingest, reruns, namespaces, registry and plan shape."""

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from serieslake import runs
from serieslake.plans import facts, jobs
from serieslake.sinks.tables import Lakehouse, read_table
from serieslake.sources import ingest
from serieslake.sources.raw import read_raw, stream_raw


def test_parquet_ingest_is_incremental_and_adds_new_columns(spark, scratch):
    landing, table, ck = f"{scratch}/landing", f"{scratch}/bronze", f"{scratch}/ck"
    spark.createDataFrame([Row(a=1), Row(a=2)]).write.parquet(f"{landing}/day=1")
    ingest.ingest_parquet_files(spark, landing, table, ck)
    ingest.ingest_parquet_files(spark, landing, table, ck)
    assert read_table(spark, table, merge_schema=True).count() == 2
    spark.createDataFrame([Row(a=3, b="new")]).write.parquet(f"{landing}/day=2")
    ingest.ingest_parquet_files(spark, landing, table, ck)
    rows = read_table(spark, table, merge_schema=True).select("a", "b", "_source_file").collect()
    assert sorted((r.a, r.b) for r in rows) == [(1, None), (2, None), (3, "new")]
    assert all(r._source_file for r in rows)


def test_json_ingest_one_row_per_file(spark, scratch):
    landing, table, ck = f"{scratch}/docs", f"{scratch}/bronze_docs", f"{scratch}/ck_docs"
    os.makedirs(landing)
    for i in range(3):
        with open(f"{landing}/doc{i}.txt", "w") as fh:
            fh.write('{"n": %d,\n "text": "two lines"}' % i)
    ingest.ingest_json_files(spark, landing, table, ck)
    ingest.ingest_json_files(spark, landing, table, ck)
    got = read_table(spark, table).collect()
    assert len(got) == 3 and all(r.body.startswith('{"n"') and r._ingested_at for r in got)


def test_bronze_json_ingest_rerun_adds_nothing(spark, sf0001):
    payloads = read_raw(spark, sf0001, "series_payloads").count() + read_raw(spark, sf0001, "cube_payloads").count()
    got = runs.bronze_json_ingest(spark, sf0001)
    assert got.count() == payloads
    assert got.select("_source_file").distinct().count() == payloads


def test_refresh_twice_changes_nothing(spark, sf0001):
    lake = Lakehouse(f"{spark.sparkContext.getCheckpointDir()}/refresh-twice")

    def raw():
        return {
            "price_bars": stream_raw(spark, sf0001, "price_bars"),
            "series_payloads": stream_raw(spark, sf0001, "series_payloads"),
            "cube_payloads": stream_raw(spark, sf0001, "cube_payloads"),
            "series_catalog": read_raw(spark, sf0001, "series_catalog"),
        }

    def snapshot():
        out = {}
        for layer, name in (("bronze", "documents"), ("bronze", "bars"), ("silver", "bars"), ("silver", "observations"),
                            ("silver", "cube_observations"), ("gold", "fact_market_daily"), ("gold", "fact_macro"),
                            ("gold", "fact_market_macro")):
            df = read_table(spark, lake.path(layer, name)).drop("_ingested_at", "ingest_date")
            out[(layer, name)] = sorted(map(str, df.collect()))
        return out

    first = jobs.refresh_panel(spark, raw(), lake).count()
    before = snapshot()
    second = jobs.refresh_panel(spark, raw(), lake).count()
    assert first == second > 0
    assert snapshot() == before


def test_layer_tables_idempotent(spark, sf0001):
    a = runs.layer_tables(spark, sf0001).collect()
    b = runs.layer_tables(spark, sf0001).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    names = {r.namespace for r in spark.sql("SHOW NAMESPACES").collect()}
    assert {"bronze", "silver", "gold"} <= names


def test_custom_transform_lookup(spark, sf0001):
    silver = runs.custom_transform(spark, sf0001)
    assert silver.columns == list(facts.silver_bars_frame(read_raw(spark, sf0001, "price_bars")).columns)
    with pytest.raises(KeyError):
        runs.custom_transform(spark, sf0001, "gold", "unknown")


def test_ema_on_real_bars_matches_recursion(spark, sf0001):
    got = runs.ema_close(spark, sf0001).toPandas().sort_values(["ticker", "date"])
    a = 2 / 21
    for _, g in got.groupby("ticker"):
        e, want = None, []
        for v in g.adj_close:
            e = v if e is None else a * v + (1 - a) * e
            want.append(e)
        assert np.allclose(g.ema.to_numpy(), np.array(want))


def test_regimes_cover_every_panel_month(spark, sf0001):
    got = runs.regime_clustering(spark, sf0001).toPandas()
    panel = runs.market_breadth(spark, sf0001).toPandas()
    assert len(got) <= len(panel) and got.regime.between(0, 2).all()
    assert got.date.is_unique


def _plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_pushdown_and_pruning(spark, sf0001):
    df = runs.price_history(spark, sf0001)
    plan = _plan(df)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(ticker,ZRVN)" in pushed[0] and "LessThan(Date," in pushed[0]


def test_core_plans_run_without_python(spark, sf0001):
    for name in ("gold_intraday_candles_batch", "gold_fact_market_macro", "late_trade_audit", "market_breadth"):
        plan = _plan(getattr(runs, name)(spark, sf0001))
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_filter_by_spec_rejects_unknown_column_before_reading(spark, sf0001):
    with pytest.raises(ValueError, match="Nope"):
        runs.filter_by_spec(spark, sf0001, {"Nope": 1})
    rows = runs.filter_by_spec(spark, sf0001).toPandas()
    assert rows.Adj_Close.isna().all() and (rows.Volume == 0).all()


def test_select_periods_query_matches_range(spark, sf0001):
    got = runs.select_periods(spark, sf0001).toPandas()
    assert (pd.to_datetime(got.date) >= "2025-03-01").all() and (pd.to_datetime(got.date) < "2025-09-01").all()


def test_staleness_days(spark, sf0001):
    got = runs.series_staleness_report(spark, sf0001).collect()
    for r in got:
        if r.last_date is not None:
            assert r.stale_days == (r.last_landed.date() - r.last_date).days


def test_top_traded_ranks(spark, sf0001):
    got = runs.top_traded_symbols(spark, sf0001).toPandas()
    assert got.groupby("day")["rank"].max().le(3).all()
    assert (got.groupby("day")["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1)))).all()


def test_month_folders_replaced_only(spark, sf0001):
    path = f"{spark.sparkContext.getCheckpointDir()}/silver-bars-partial"
    bars = read_raw(spark, sf0001, "price_bars")
    facts.write_silver_bars(facts.silver_bars_frame(bars), path)
    before = read_table(spark, path).count()
    facts.write_silver_bars(facts.silver_bars_frame(bars.filter(F.year("Date") == 2025)), path)
    assert read_table(spark, path).count() == before


def test_generic_layer_jobs(spark, scratch, sf0001):
    lake = Lakehouse(f"{scratch}/lake")
    landing_dir = f"{scratch}/landing_bars"
    read_raw(spark, sf0001, "price_bars").withColumnRenamed("Adj_Close", "Adj Close").write.parquet(landing_dir)
    jobs.run_bronze(spark, lake, "bars", landing_dir, fmt="parquet")
    bronze = read_table(spark, lake.path("bronze", "bars"))
    assert "Adj Close" in bronze.columns
    cleaned = bronze.toDF(*[c.replace(" ", "_") for c in bronze.columns])
    cleaned.drop("ingest_date", "_ingested_at", "_source_file").write.mode("overwrite").parquet(lake.path("bronze", "bars_clean"))
    silver = jobs.run_silver(spark, lake, "bars", source_dataset="bars_clean")
    assert silver.count() == facts.silver_bars_frame(read_raw(spark, sf0001, "price_bars")).count()
    with pytest.raises(ValueError):
        jobs.run_bronze(spark, lake, "x", landing_dir, fmt="avro")
    with pytest.raises(ValueError):
        from serieslake.sinks import tables as t

        t.scan(spark, lake, layer="silver", dataset="bars", table="silver.bars")
    with pytest.raises(ValueError):
        from serieslake.sinks import tables as t

        t.scan(spark, lake, layer="silver", dataset="bars", run_mode="weekly")
    daily = jobs.run_gold(spark, lake, "fact_market_daily", {"silver_bars": ("silver", "bars")}, facts.write_fact_market_daily)
    assert daily.count() == silver.count()


def test_dashboard_reads_prune_year_partitions(spark, sf0001):
    from serieslake.plans import reports

    path = f"{spark.sparkContext.getCheckpointDir()}/daily-for-pruning"
    facts.write_fact_market_daily(facts.fact_market_daily_frame(read_raw(spark, sf0001, "price_bars")), path)
    bar = read_raw(spark, sf0001, "price_bars").filter(F.year("Date") == 2026).first()
    start, end = "2025-12-31", bar.Date.date().isoformat()
    df = reports.price_history(read_table(spark, path), bar.ticker, start, end)
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan and "2026" in plan
    assert df.count() == runs.price_history(spark, sf0001, bar.ticker, start, end).count() > 0


def test_compare_indicators_range_reading(spark, sf0001):
    both = runs.compare_indicators(spark, sf0001).toPandas()
    assert set(both.symbol) <= {"VIX", "US_10Y"} and (pd.to_datetime(both.date) > "2024-01-01").all()
    from serieslake.plans import reports

    macro = facts.fact_macro_frame(*[read_raw(spark, sf0001, n) for n in ("series_payloads", "cube_payloads", "series_catalog")])
    loose = reports.compare_indicators(macro, "VIX", "US_10Y", "2024-01-01", "2024-12-31", range_on_both=False).toPandas()
    assert len(loose) >= len(both) and (pd.to_datetime(loose[loose.symbol == "US_10Y"].date) > "2024-01-01").all()


def test_bronze_job_for_messages_and_json(spark, scratch, sf0001):
    lake = Lakehouse(f"{scratch}/bronze-jobs")
    jobs.run_bronze(spark, lake, "trades", stream_raw(spark, sf0001, "trade_messages"), fmt="messages")
    got = read_table(spark, lake.path("bronze", "trades"))
    assert got.count() == read_raw(spark, sf0001, "trade_messages").count()
    docs_dir = f"{scratch}/docs"
    os.makedirs(docs_dir)
    for i in range(2):
        with open(f"{docs_dir}/d{i}.json", "w") as fh:
            fh.write('{"observations": []}')
    jobs.run_bronze(spark, lake, "series", docs_dir, fmt="json")
    rows = read_table(spark, lake.path("bronze", "series")).collect()
    assert len(rows) == 2 and {r.dataset for r in rows} == {"series"}
