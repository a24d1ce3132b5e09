"""Trade jobs without an exact SQL statement, checked against brute force on the raw tables."""

import json

import pandas as pd
import pytest

from serieslake import runs
from tests.frames import duckdb_frame

# Distinct trade records and their trades, computed independently in DuckDB.
TRADES_SQL = """
WITH rec AS (
    SELECT DISTINCT ON (topic, "partition", "offset") "partition", "offset", decode(value) AS txt
    FROM trade_messages
), msg AS (
    SELECT json_transform(txt, '{"type":"VARCHAR","data":[{"p":"DOUBLE","s":"VARCHAR","t":"BIGINT"}]}') AS m
    FROM rec WHERE json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
)
SELECT d.s AS symbol, d.p AS price, date_trunc('second', make_timestamp(d.t * 1000)) AS ts
FROM (SELECT unnest(m.data) AS d FROM msg WHERE m.type = 'trade')
"""


@pytest.fixture(scope="module")
def brute(sf001):
    return duckdb_frame(sf001, TRADES_SQL)


def test_heavy_hitters_cover_every_symbol_above_five_percent(spark, sf001, brute):
    share = brute.groupby("symbol").size() / len(brute)
    got = {r.symbol: r.est_share for r in runs.approx_heavy_hitter_symbols(spark, sf001).collect()}
    assert set(share[share >= 0.05].index) <= set(got)
    assert not (set(got) & set(share[share < 0.04].index))
    for s, est in got.items():
        assert abs(est - share[s]) <= 0.01


def test_distinct_symbols_per_hour_within_five_percent(spark, sf001, brute):
    brute = brute.assign(hour=brute.ts.dt.floor("h"))
    exact = brute.groupby("hour").agg(n=("symbol", "nunique"), trades=("symbol", "size"))
    got = runs.approx_distinct_symbols(spark, sf001).toPandas().set_index("hour")
    assert len(got) == len(exact)
    joined = exact.join(got, how="inner", rsuffix="_est")
    assert len(joined) == len(exact)
    assert (abs(joined.symbols_est - joined.n) <= 0.05 * joined.n).all()
    assert (joined["trades"] == joined["trades_est"]).all()


def _rank_ok(values, v, q):
    """Some 1-based rank of ``v`` among sorted ``values`` is within the allowed error of q*n."""
    n = len(values)
    lo = sum(1 for x in values if x < v) + 1
    hi = sum(1 for x in values if x <= v)
    if hi < lo:
        return False
    target, tol = q * n, max(1.0, 0.01 * n)
    return not (hi < target - tol or lo > target + tol)


def test_price_quantiles_rank_error(spark, sf001, brute):
    priced = brute.dropna(subset=["price"]).assign(day=lambda d: d.ts.dt.date)
    groups = {k: sorted(g.price) for k, g in priced.groupby(["symbol", "day"])}
    got = runs.approx_trade_price_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r.symbol, r.day)]
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert _rank_ok(vals, v, q), (r.symbol, r.day, q, v)


def test_return_quantiles_rank_error(spark, sf001):
    panel = runs.gold_fact_market_macro(spark, sf001).toPandas().dropna(subset=["market_return"])
    groups = {k: sorted(g.market_return) for k, g in panel.groupby("date")}
    got = runs.approx_return_quantiles(spark, sf001).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = groups[r.date]
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert _rank_ok(vals, v, q)


def test_message_dedup_against_brute_force(spark, sf001):
    raw = duckdb_frame(sf001, """
        SELECT "partition", "offset", timezone('UTC', "timestamp") AS ts, decode(value) AS txt
        FROM trade_messages WHERE json_valid(decode(value)) AND json_extract_string(decode(value), '$.type') = 'trade'
    """)
    expect = {}
    for row in raw.itertuples(index=False):
        key = (row.ts, row.partition, row.offset)
        kept, copies = expect.get(row.txt, (key, 0))
        expect[row.txt] = (min(kept, key), copies + 1)
    got = runs.trade_message_dedup(spark, sf001).toPandas()
    want = sorted((k[1], k[2], c) for k, c in expect.values())
    have = sorted(zip(got["partition"], got["offset"], got["copies"]))
    assert have == want


def test_landed_trade_payloads_parse_to_the_same_json(spark, sf001):
    raw = duckdb_frame(sf001, """
        SELECT DISTINCT ON ("partition", "offset") "partition", "offset", decode(value) AS txt FROM trade_messages
        WHERE json_valid(decode(value)) AND json_type(decode(value)::JSON) = 'OBJECT'
          AND json_extract_string(decode(value), '$.type') = 'trade'
    """)
    landed = runs.land_trade_messages(spark, sf001).toPandas()
    assert len(landed) == len(raw)
    want = {(p, o): json.loads(t) for p, o, t in zip(raw["partition"], raw["offset"], raw["txt"])}
    for p, o, payload in zip(landed["partition"], landed["offset"], landed["payload"]):
        assert json.loads(payload) == want[(p, o)]


def test_bronze_trade_stream_keeps_every_record(spark, sf001):
    n = duckdb_frame(sf001, "SELECT count(*) AS n FROM trade_messages")["n"][0]
    got = runs.bronze_trade_stream(spark, sf001)
    assert got.count() == n
    assert got.filter("type = 'trade'").count() > 0 and "value" not in got.columns


def test_silver_trades_stream_one_row_per_trade(spark, sf001, brute):
    got = runs.silver_trades_stream(spark, sf001)
    assert got.count() == len(brute)
    assert got.select("_topic", "_partition", "_offset", "trade_index").distinct().count() == len(brute)


def test_daily_rollup_of_five_minute_candles_equals_daily_candles(spark, sf001):
    from serieslake.operators.candles import rollup_candles
    from serieslake.plans import facts
    from serieslake.sources.raw import read_raw
    from tests.frames import compare

    five = facts.candles_frame(read_raw(spark, sf001, "trade_messages"), "5 minutes")
    compare(rollup_candles(five, "1 day"), runs.candles_to_daily(spark, sf001).toPandas())
    compare(rollup_candles(five, "1 hour"), runs.hourly_candles(spark, sf001).toPandas())
