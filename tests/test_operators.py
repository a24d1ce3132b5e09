"""Hand-computed cases for the operators, built from small rows in each test."""

import json
import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from serieslake.functions import columns
from serieslake.operators import bars as bars_op, candles as candles_op
from serieslake.operators import cubes as cubes_op, observations as obs_op, series as series_op
from serieslake.operators import trades as trades_op
from serieslake.plans import jobs
from serieslake.sinks import tables

MIDNIGHT = 1704067200000  # 2024-01-01 00:00:00 UTC in epoch milliseconds


def _records(spark, messages, start_offset=0):
    """Topic records (made up for the test) carrying the given JSON payload texts."""
    rows = [
        Row(key=None, value=bytearray(m.encode()) if m is not None else None, topic="trades", partition=0,
            offset=start_offset + i, timestamp=datetime(2024, 1, 1, 0, 10), timestampType=0, headers=[])
        for i, m in enumerate(messages)
    ]
    schema = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
              "timestampType int, headers array<struct<key:string,value:binary>>")
    return spark.createDataFrame(rows, schema)


def test_a_larger_batch_is_searched_for_repeats_by_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_SEARCH", 10)
    batch = spark.range(400).select((F.col("id") % 300).alias("key"), (F.col("id") % 3).cast("int").alias("part"), F.array(F.lit("x")).alias("tags"))
    context = spark.sparkContext
    context.setJobGroup(scratch, "append once")
    try:
        for _ in range(2):
            tables.append_once(batch, f"{scratch}/table", ("key",), ("part",))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    status = context.statusTracker()
    stages = {stage for job in status.getJobIdsForGroup(scratch) for stage in status.getJobInfo(job).stageIds}
    assert 40 in {info.numTasks for info in map(status.getStageInfo, stages) if info}
    assert sorted(row.key for row in tables.read_table(spark, f"{scratch}/table").collect()) == list(range(300))


def _trade_msg(trades):
    return json.dumps({"type": "trade", "data": [
        {"s": s, "p": p, "v": v, "t": t, "c": None} for (s, p, v, t) in trades
    ]})


AAA_TRADES = [
    ("AAA", 101.0, 10, MIDNIGHT + 1100),
    ("AAA", 100.0, 5, MIDNIGHT + 1900),
    ("AAA", 105.0, 1, MIDNIGHT + 120000),
    ("AAA", 103.0, 2, MIDNIGHT + 299100),
    ("AAA", 102.0, 2, MIDNIGHT + 299900),
    ("AAA", 104.0, 7, MIDNIGHT + 300000),
]


def test_candles_second_and_millisecond_precision(spark):
    recs = _records(spark, [_trade_msg(AAA_TRADES), '{"type":"ping"}', "{oops", '{"type":"trade","data":[]}'])
    sec = candles_op.candles(trades_op.valid_trades(recs), "5 minutes").orderBy("trade_timestamp").collect()
    assert [(r.open, r.high, r.low, r.close, r.volume, r.trade_count) for r in sec] == [
        (100.0, 105.0, 100.0, 103.0, 20.0, 5), (104.0, 104.0, 104.0, 104.0, 7.0, 1)]
    ms = candles_op.candles(trades_op.valid_trades(recs, millisecond=True), "5 minutes").orderBy("trade_timestamp").collect()
    assert [(r.open, r.close) for r in ms] == [(101.0, 102.0), (104.0, 104.0)]
    assert (sec[0].year, sec[0].month, sec[0].day, sec[0].hour, sec[0].minute) == (2024, 1, 1, 0, 0)


def test_candles_repeated_read_counts_once_and_resend_twice(spark):
    msg = _trade_msg([("AAA", 1.0, 1, MIDNIGHT)])
    recs = _records(spark, [msg, msg])  # two offsets: a resend counts again
    repeated = recs.unionByName(recs)  # every record read twice
    out = candles_op.candles(trades_op.valid_trades(repeated)).collect()
    assert out[0].trade_count == 2 and out[0].volume == 2.0


def test_null_prices_skip_open_close_and_null_volume(spark):
    msg = json.dumps({"type": "trade", "data": [
        {"s": "B", "p": None, "v": None, "t": MIDNIGHT},
        {"s": "B", "p": 7.0, "v": None, "t": MIDNIGHT + 5000},
        {"s": "B", "p": 6.0, "v": 2.5, "t": MIDNIGHT + 5000},
    ]})
    r = candles_op.candles(trades_op.valid_trades(_records(spark, [msg]))).collect()[0]
    assert (r.open, r.close, r.high, r.low, r.volume, r.trade_count) == (6.0, 7.0, 7.0, 6.0, 2.5, 3)
    nov = json.dumps({"type": "trade", "data": [{"s": "C", "p": 1.0, "v": None, "t": MIDNIGHT}]})
    assert candles_op.candles(trades_op.valid_trades(_records(spark, [nov]))).collect()[0].volume is None


def _obs_payload(series, values, landed, name):
    body = json.dumps({"observations": [
        {"date": d, "value": v, "realtime_start": "2024-01-01", "realtime_end": "9999-12-31"} for d, v in values
    ]})
    return Row(source_file=name, series_id=series, landed_at=landed, body=body)


def _months(start_year, start_month, n):
    out = []
    y, m = start_year, start_month
    for _ in range(n):
        out.append(f"{y:04d}-{m:02d}-01")
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return out


def test_row_and_calendar_year_over_year(spark):
    dates = _months(2023, 1, 14)
    full = [(d, str(100 + i)) for i, d in enumerate(dates)]
    gap = [x for x in full if x[0] != "2023-06-01"]
    catalog = spark.createDataFrame(
        [("X", "fred", "CPI_US", "monthly", "US", None, "t")],
        "dataset string, source string, symbol string, frequency string, geo string, slice string, title string")
    for values, row_expect in ((full, (12.0, 11.881188)), (gap, (None, 13.0))):
        pay = spark.createDataFrame([_obs_payload("X", values, datetime(2024, 3, 1), "f1")])
        silver = obs_op.normalize_observations(pay, catalog)
        empty_cells = spark.createDataFrame([], "symbol string, date date, value double, catalog_frequency string, geo string")
        macro = series_op.fact_macro(silver, empty_cells, catalog)
        got = {r.date.isoformat(): r.value for r in macro.collect()}
        for d, want in zip(("2024-01-01", "2024-02-01"), row_expect):
            assert (got[d] is None and want is None) or math.isclose(got[d], want, rel_tol=1e-6)
        cal = {r.date.isoformat(): r.yoy for r in obs_op.calendar_year_over_year(silver).collect()}
        assert math.isclose(cal["2024-01-01"], 12.0) and math.isclose(cal["2024-02-01"], 11.881188, rel_tol=1e-6)


def test_observation_vintages_and_non_numeric_values(spark):
    rows = [
        _obs_payload("S", [("2024-01-01", "1.0"), ("2024-01-02", ".")], datetime(2024, 2, 1), "a"),
        _obs_payload("S", [("2024-01-01", "2.0"), ("2024-01-01", "3.0")], datetime(2024, 2, 2), "b"),
    ]
    pay = spark.createDataFrame(rows)
    catalog = spark.createDataFrame([], "dataset string, source string, symbol string, frequency string, geo string, slice string, title string")
    got = {(r.date.isoformat(), r.value, r._source_file) for r in obs_op.normalize_observations(pay, catalog).collect()}
    assert got == {("2024-01-01", 3.0, "b"), ("2024-01-02", None, "a")}
    rev = obs_op.revision_report(pay).collect()
    assert [(r.first_value, r.last_value, r.versions, r.revision) for r in rev] == [(1.0, 3.0, 3, 2.0)]


def _cube_body(geo_index, time_index, values, status=None):
    return json.dumps({
        "id": ["freq", "geo", "time"], "size": [1, len(geo_index), len(time_index)],
        "updated": "2024-05-01",
        "dimension": {
            "freq": {"category": {"index": {"M": 0}, "label": {"M": "Monthly"}}},
            "geo": {"category": {"index": geo_index, "label": {k: f"Land {k}" for k in geo_index}}},
            "time": {"category": {"index": time_index, "label": {k: k for k in time_index}}},
        },
        "value": values, "status": status or {},
    })


def test_sparse_cube_decodes_with_each_payloads_own_index(spark):
    first = _cube_body({"EA20": 0, "DE": 1}, {"2024-01": 0, "2024-02": 1, "2024-03": 2},
                       {"0": 2.8, "2": 2.4, "4": 2.7}, {"2": "p"})
    second = _cube_body({"EA20": 0}, {"2024-04": 0}, {"0": 2.5})
    pay = spark.createDataFrame([
        Row(source_file="c1", dataset="prc_hicp_manr", landed_at=datetime(2024, 5, 1), body=first),
        Row(source_file="c2", dataset="prc_hicp_manr", landed_at=datetime(2024, 5, 2), body=second),
    ])
    cells = cubes_op.silver_cube_rows(cubes_op.latest_cells(cubes_op.decode_cubes(pay))).collect()
    got = {(r.geo, r.date.isoformat(), r.value, r.status, r.series_code, r.frequency, r.geo_label) for r in cells}
    assert got == {
        ("EA20", "2024-01-01", 2.8, None, "M", "monthly", "Land EA20"),
        ("EA20", "2024-03-01", 2.4, "p", "M", "monthly", "Land EA20"),
        ("DE", "2024-02-01", 2.7, None, "M", "monthly", "Land DE"),
        ("EA20", "2024-04-01", 2.5, None, "M", "monthly", "Land EA20"),
    }


def test_select_periods_rejects_bad_selections(spark):
    cells = spark.createDataFrame([Row(date=date(2024, 3, 1)), Row(date=date(2024, 5, 1))])
    for kwargs in ({"months": ["2024-01"], "start": "2024-01"}, {"start": "2024-01"},
                   {"start": "2024-05", "end": "2024-01"}, {"months": ["2024-13"]}):
        with pytest.raises(ValueError):
            cubes_op.select_periods(cells, **kwargs)
    assert cubes_op.select_periods(cells, start="2024-02", end="2024-03").count() == 1
    assert cubes_op.select_periods(cells, months=["2024-05"]).count() == 1
    assert cubes_op.select_periods(cells).count() == 2


def test_panel_month_end_returns_and_indicators(spark):
    daily = spark.createDataFrame([
        Row(symbol="AAA", Date=datetime(2024, 1, 30), Adj_Close=100.0),
        Row(symbol="AAA", Date=datetime(2024, 1, 31), Adj_Close=110.0),
        Row(symbol="AAA", Date=datetime(2024, 2, 28), Adj_Close=121.0),
        Row(symbol="AAA", Date=datetime(2024, 4, 30), Adj_Close=60.5),
    ])
    macro = spark.createDataFrame([
        Row(symbol="VIX", date=date(2024, 1, 2), value=10.0),
        Row(symbol="VIX", date=date(2024, 1, 3), value=20.0),
        Row(symbol="VIX", date=date(2024, 1, 4), value=None),
        Row(symbol="FED_FUNDS", date=date(2024, 2, 1), value=5.25),
    ], "symbol string, date date, value double")
    rows = {r.date.isoformat(): r for r in series_op.market_macro_panel(daily, macro).collect()}
    assert (rows["2024-01-01"].adj_close, rows["2024-01-01"].market_return, rows["2024-01-01"].VIX) == (110.0, None, 15.0)
    assert math.isclose(rows["2024-02-01"].market_return, 10.0) and rows["2024-02-01"].FED_FUNDS == 5.25
    assert math.isclose(rows["2024-04-01"].market_return, -50.0) and rows["2024-04-01"].VIX is None


def test_filter_by_spec(spark):
    df = spark.createDataFrame(
        [("KORB", "XA", None), ("KORB", None, None), ("KORB", "XA", None), ("VELT", "XA", None), ("KORB", "XB", 4.5), ("KORB", "XC", None)],
        "ticker string, venue string, close double")
    got = tables.filter_by_spec(df, {"ticker": "KORB", "venue": ["XA", "XB", None], "close": None}).collect()
    assert [(r.ticker, r.venue) for r in got] == [("KORB", "XA"), ("KORB", "XA")]
    assert tables.filter_by_spec(df, {"VENUE": "XC"}).count() == 1
    assert tables.filter_by_spec(df, {}).count() == df.count()
    with pytest.raises(ValueError, match="isin"):
        tables.filter_by_spec(df, {"isin": 1})


def test_replace_partitions_keeps_untouched_and_rejects_bad_input(spark, scratch):
    path = f"{scratch}/t"
    spark.createDataFrame([Row(y=2020, m=1, v=1), Row(y=2021, m=2, v=2)]).write.partitionBy("y", "m").parquet(path)
    tables.replace_partitions(spark.createDataFrame([Row(y=2021, m=2, v=9), Row(y=None, m=3, v=7)], "y int, m int, v long"), path, ["y", "m"])
    got = {(r.y, r.m, r.v) for r in spark.read.parquet(path).collect()}
    assert got == {(2020, 1, 1), (2021, 2, 9), (None, 3, 7)}
    with pytest.raises(ValueError):
        tables.replace_partitions(spark.createDataFrame([], "y int, m int, v long"), path, ["y", "m"])
    with pytest.raises(ValueError):
        tables.replace_partitions(spark.createDataFrame([Row(y=1, v=1)]), path, ["y", "m"])


def test_merge_schema_append(spark, scratch):
    path = f"{scratch}/evolving"
    tables.append_merging_schema(spark.createDataFrame([Row(a=1)]), path)
    tables.append_merging_schema(spark.createDataFrame([Row(a=2, b="x")]), path)
    got = sorted((r.a, r.b) for r in tables.read_table(spark, path, merge_schema=True).collect())
    assert got == [(1, None), (2, "x")]
    with pytest.raises(ValueError):
        tables.append_merging_schema(spark.createDataFrame([Row(a="text")]), path)


def test_tagged_union_keeps_repeated_rows(spark):
    one = spark.createDataFrame([(1.0, "x"), (1.0, "x")], "close double, other string")
    two = spark.createDataFrame([("y", None)], "other string, close double")
    got = bars_op.tagged_union({"A": one, "B": two}, ["close"]).collect()
    assert sorted(map(tuple, got), key=str) == [("A", 1.0), ("A", 1.0), ("B", None)]
    with pytest.raises(ValueError):
        bars_op.tagged_union({}, ["close"])


def test_struct_with_varying_fields_becomes_a_map(spark):
    table = spark.createDataFrame([((3, 5),), (None,)], "cells struct<`0`: int, `7 b`: int>")
    assert [r[0] for r in table.select(columns.struct_to_map("cells", "int")).collect()] == [{"0": 3, "7 b": 5}, None]


def test_transform_registry(spark):
    df = spark.createDataFrame([Row(x=1)])
    jobs.register_transform("silver", "double_x")(lambda d: d.withColumn("x", F.col("x") * 2))
    assert jobs.apply_transform(df, "SILVER", "double_x").first().x == 2
    with pytest.raises(KeyError):
        jobs.get_transform("silver", "nope")
    with pytest.raises(ValueError):
        jobs.get_transform("platinum", "double_x")


def test_bar_rules_and_gaps(spark):
    bars = spark.createDataFrame([
        Row(ticker="T", date=date(2024, 1, 1), adj_close=1.0, close=5.0, high=4.0, low=4.5, open=None, volume=-1),
        Row(ticker="T", date=date(2024, 1, 5), adj_close=None, close=None, high=None, low=None, open=None, volume=0),
        Row(ticker="T", date=date(2024, 1, 9), adj_close=1.0, close=1.0, high=1.0, low=1.0, open=1.0, volume=1),
    ])
    rules = {(r.date.day, r.rule) for r in bars_op.validate_bars(bars).collect()}
    assert rules == {(1, "high_below_low"), (1, "close_outside_range"), (1, "negative_volume"), (5, "missing_prices")}
    gaps = sorted(r.missing_date.day for r in bars_op.bar_gaps(bars).collect())
    assert gaps == [2, 3, 4, 8]


def test_topic_reader_reports_missing_connector(spark):
    from serieslake.sources.messages import read_topic

    try:
        df = read_topic(spark, "localhost:1", "trades")
    except RuntimeError as exc:
        assert "connector" in str(exc)
    else:
        assert df.isStreaming and "value" in df.columns


def test_message_decoding_formats(spark):
    from serieslake.sources.messages import decode_messages

    recs = _records(spark, ['{"type":"trade","data":[]}', "{oops"])
    decoded = decode_messages(recs)
    assert {"_topic", "_offset", "type", "data", "_ingested_at"} <= set(decoded.columns) and "_value" not in decoded.columns
    assert [r.type for r in decoded.orderBy("_offset").collect()] == ["trade", None]
    text = decode_messages(recs, value_format="string")
    assert text.orderBy("_offset").first().value == '{"type":"trade","data":[]}'
    with pytest.raises(NotImplementedError):
        decode_messages(recs, value_format="avro")


def test_replace_partitions_with_quoted_and_null_string_keys(spark, scratch):
    path = f"{scratch}/keys"
    rows = [("a=b", "x/y", 1), ("KORB", None, 2), ("l'or", "ü", 3), ("l'or", "z", 4)]
    df = spark.createDataFrame(rows, "y string, m string, v long")
    tables.replace_partitions(df, path, ["y", "m"])
    tables.replace_partitions(spark.createDataFrame([("l'or", "ü", 9)], "y string, m string, v long"), path, ["y", "m"])
    got = {(r.y, r.m, r.v) for r in spark.read.schema("v long, y string, m string").parquet(path).collect()}
    assert got == {("a=b", "x/y", 1), ("KORB", None, 2), ("l'or", "ü", 9), ("l'or", "z", 4)}
    keys = {(r.y, r.m) for r in tables.touched_partitions(df, ["y", "m"]).collect()}
    assert keys == {("a=b", "x/y"), ("KORB", None), ("l'or", "ü"), ("l'or", "z")}
