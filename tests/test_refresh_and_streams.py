"""Tables kept current: late landings carried to the panel, and Silver and Gold jobs as streams."""

import json
import os
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from serieslake import duckdb_sql, runs
from serieslake.plans import facts, incremental, jobs
from serieslake.sinks import tables
from serieslake.sinks.generations import read_together, replace_together
from serieslake.sinks.tables import Lakehouse, read_table
from serieslake.sources.ingest import ingest_parquet_files
from tests.frames import duckdb_frame

BARS = (
    "ticker string, Date timestamp, Adj_Close double, Close double, High double, Low double, Open double, Volume long, "
    "landed_at timestamp, source_file string"
)
FIRST, LATER = datetime(2025, 1, 1), datetime(2025, 2, 1)


def bar(ticker, day, close, landed=FIRST, file="a"):
    return (ticker, datetime.fromisoformat(day), close, close, close, close, close, 1, landed, file)


def series(name, values, landed=FIRST):
    rows = [{"date": d, "value": v, "realtime_start": "2025-01-01", "realtime_end": "9999-12-31"} for d, v in values]
    return (f"{name}-{landed}", name, landed, json.dumps({"observations": rows}))


def month(i):
    return f"{2022 + i // 12}-{i % 12 + 1:02d}-01"


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [("CPI", "s", "CPI_US", "monthly", None, None), ("FED", "s", "FED_FUNDS", "monthly", None, None), ("cube", "c", "HICP_EU", "monthly", "E", "geo=E")]
    return spark.createDataFrame(rows, "dataset string, source string, symbol string, frequency string, geo string, slice string")


def cube(values, landed=FIRST):
    """A made-up cube of one geography over the given months."""
    times = sorted(values)
    body = {
        "id": ["freq", "geo", "time"], "size": [1, 1, len(times)],
        "value": {str(i): values[t] for i, t in enumerate(times)}, "status": {},
        "dimension": {
            "freq": {"label": "f", "category": {"index": {"M": 0}, "label": {"M": "Monthly"}}},
            "geo": {"label": "g", "category": {"index": {"E": 0}, "label": {"E": "Europe"}}},
            "time": {"label": "t", "category": {"index": {t: i for i, t in enumerate(times)}, "label": {t: t for t in times}}},
        },
    }
    return (f"cube-{landed}", "cube", landed, json.dumps(body))


def files(folder):
    """Data files of each month folder."""
    return {
        os.path.relpath(at, folder): sorted(n for n in names if n.endswith(".parquet"))
        for at, _, names in os.walk(folder)
        if "month=" in os.path.basename(at)
    }


def rows(frame):
    return sorted(map(tuple, frame.select(*sorted(frame.columns)).collect()), key=str)


def test_late_landings_rewrite_only_what_can_differ(spark, scratch, catalog):
    payloads, cubes = "source_file string, series_id string, landed_at timestamp, body string", "source_file string, dataset string, landed_at timestamp, body string"
    first = {
        "price_bars": spark.createDataFrame([bar(t, month(i), 10.0 + i) for t in "AB" for i in range(30) if (t, i) != ("A", 6)], BARS),
        "series_payloads": spark.createDataFrame([series(n, [(month(i), str(100 + i * i)) for i in range(30)]) for n in ("CPI", "FED")], payloads),
        "cube_payloads": spark.createDataFrame([cube({month(i)[:7]: float(i) for i in range(30)})], cubes),
    }
    # A bar, one revised index value and one revised cube cell arrive later.
    late = {
        "price_bars": spark.createDataFrame([bar("A", month(5), 99.0, LATER, "b")], BARS),
        "series_payloads": spark.createDataFrame([series("CPI", [(month(14), "500")], LATER)], payloads),
        "cube_payloads": spark.createDataFrame([cube({month(28)[:7]: -1.0}, LATER)], cubes),
    }
    landed = {name: first[name].unionByName(late[name]) for name in first}
    lake, whole = Lakehouse(f"{scratch}/lake"), Lakehouse(f"{scratch}/whole")
    jobs.build_panel_tables(spark, lake, *first.values(), catalog)
    before = {t: files(lake.path("gold", t)) for t in ("fact_macro", "fact_market_macro")}
    panel = incremental.refresh_after_landing(spark, lake, landed, late, catalog)
    after = {t: files(lake.path("gold", t)) for t in before}
    rewritten = {t: {int(k.split("year=")[1][:4]) * 12 + int(k.split("month=")[1]) - 1 - 2022 * 12 for k in after[t] if after[t][k] != before[t][k]} for t in before}
    # The index is a yearly rate, so 12 further months differ; A has no bar in month 6, so its next return is that of month 7.
    assert rewritten["fact_macro"] == {*range(14, 27), 28}
    assert rewritten["fact_market_macro"] == {5, 7, *range(14, 27), 28}
    expected = rows(jobs.build_panel_tables(spark, whole, *landed.values(), catalog))
    assert rows(panel) == expected
    for name in ("fact_macro", "fact_market_daily"):
        assert rows(read_table(spark, lake.path("gold", name))) == rows(read_table(spark, whole.path("gold", name)))
    nothing = {name: frame.where("false") for name, frame in late.items()}
    assert rows(incremental.refresh_after_landing(spark, lake, landed, nothing, catalog)) == expected
    assert files(lake.path("gold", "fact_market_macro")) == after["fact_market_macro"]


def test_streamed_bars_keep_the_latest_arrival_in_any_order(spark, scratch):
    lake, inbox = Lakehouse(f"{scratch}/lake"), f"{scratch}/inbox"
    arrivals = [
        [bar("A", "2025-01-02", 2.0, LATER, "b"), bar("A", "2025-01-03", 3.0), bar("^B", "2025-02-03", 4.0)],
        [bar("A", "2025-01-02", 1.0), bar("A", "2025-01-03", 3.5, LATER, "b"), bar("A", "2025-01-03", 3.5, LATER, "b")],
        [bar("C", "2024-12-31", None)],
    ]
    seen = []
    for arrival in arrivals:
        spark.createDataFrame(arrival, BARS).coalesce(1).write.mode("append").parquet(inbox)
        seen += arrival
        for _ in range(2):  # The second run finds nothing new.
            stream = spark.readStream.schema(BARS).parquet(inbox)
            jobs.start_silver(spark, lake, "bars", stream, trigger="available_now").awaitTermination()
            jobs.start_gold(spark, lake, "fact_market_daily", trigger="available_now").awaitTermination()
        expected = facts.fact_market_daily_frame(spark.createDataFrame(seen, BARS))
        assert rows(read_table(spark, lake.path("gold", "fact_market_daily")).select(*expected.columns)) == rows(expected)
    january = files(lake.path("silver", "bars"))["year=2025/month=1"]
    jobs.start_silver(spark, lake, "bars", spark.readStream.schema(BARS).parquet(inbox), trigger="available_now").awaitTermination()
    assert files(lake.path("silver", "bars"))["year=2025/month=1"] == january
    with pytest.raises(KeyError):
        jobs.start_silver(spark, lake, "nothing")


def test_continuous_trigger_runs_until_stopped(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/in")
    query = tables.start_stream(spark.readStream.schema("id long").parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/ck")
    query.processAllAvailable()
    assert query.isActive and read_table(spark, f"{scratch}/out").count() == 3
    query.stop()


def test_new_columns_of_landed_files_stay_known(spark, scratch):
    inbox, path, checkpoint = f"{scratch}/in", f"{scratch}/bronze", f"{scratch}/ck"
    for extra in ({}, {"note": F.lit("x")}, {}):
        spark.range(1).withColumn("origin", F.lit("f")).withColumns(extra).coalesce(1).write.mode("append").parquet(inbox)
        ingest_parquet_files(spark, inbox, path, checkpoint, "origin")
        ingest_parquet_files(spark, inbox, path, checkpoint, "origin")
    table = read_table(spark, path, merge_schema=True)
    assert sorted(r["note"] or "" for r in table.collect()) == ["", "", "x"] and {r["_source_file"] for r in table.collect()} == {"f"}


def test_partitions_change_together_or_not_at_all(spark, scratch):
    path = f"{scratch}/table"

    def frame(values):
        return spark.createDataFrame([(k, v) for k, v in values.items()], "k int, v string")

    def now():
        return {r["k"]: r["v"] for r in read_together(spark, path).collect()}

    replace_together(frame({1: "a", 2: "a", None: "a"}), path, ("k",))
    # The row of partition 2 fails while the others are written.
    broken = frame({1: "b", 2: "b", 3: "b"}).withColumn("v", F.when(F.col("k") == 2, F.raise_error(F.lit("stop"))).otherwise(F.col("v")))
    with pytest.raises(PySparkException):
        replace_together(broken, path, ("k",))
    # A write that dies after its data and before its commit leaves a whole generation that nothing names.
    frame({1: "x"}).write.partitionBy("k").parquet(f"{path}/data/generation=g9-left")
    assert now() == {1: "a", 2: "a", None: "a"}
    replace_together(frame({1: "b", 3: "b"}), path, ("k",))
    replace_together(frame({}), path, ("k",))
    assert now() == {1: "b", 2: "a", 3: "b", None: "a"}


def test_registered_tables_follow_their_folder(spark, scratch):
    lake = Lakehouse(f"{scratch}/lake")
    path = lake.path("gold", "followed")
    for part in (1, 2):
        tables.write_table(spark.range(2).withColumn("part", F.lit(part)), path, partition_by=["part"])
        tables.register_table(spark, "gold", "followed", path)
        assert jobs.inventory(spark, {"gold": ("followed",)}).first()["n_rows"] == 2 * part
    other = f"{scratch}/elsewhere"
    tables.write_table(spark.range(5), other)
    tables.register_table(spark, "gold", "followed", other)
    assert spark.table("gold.followed").count() == 5


def test_lakehouse_inventory_counts_every_table_and_stays(spark, odd, scratch):
    expected = {
        ("silver", "bars"): duckdb_sql.SILVER_BARS_SQL, ("silver", "observations"): duckdb_sql.SILVER_OBSERVATIONS_SQL,
        ("silver", "cube_observations"): duckdb_sql.SILVER_CUBE_OBSERVATIONS_SQL, ("gold", "fact_macro"): duckdb_sql.GOLD_FACT_MACRO_SQL,
        ("gold", "fact_market_daily"): duckdb_sql.GOLD_FACT_MARKET_DAILY_SQL, ("gold", "fact_market_macro"): duckdb_sql.GOLD_FACT_MARKET_MACRO_SQL,
        ("gold", "fact_market_intraday"): duckdb_sql.FIVE_MINUTE_CANDLES_SQL,
        ("bronze", "bars"): "SELECT * FROM price_bars", ("bronze", "trades"): "SELECT * FROM trade_messages",
        ("bronze", "documents"): "SELECT body FROM series_payloads UNION ALL SELECT body FROM cube_payloads",
    }
    expected = {name: len(duckdb_frame(odd, sql)) for name, sql in expected.items()}
    for _ in range(2):
        rows = runs.lakehouse_build(spark, odd, lake_root=f"{scratch}/lake").collect()
        found = {(r["layer"], r["table_name"]): r["n_rows"] for r in rows}
        assert len(rows) == 11 and found.pop(("silver", "trades")) > 0 and found == expected
