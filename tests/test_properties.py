"""Properties: cube encode/decode round trip, partition-count independence, batch/stream agreement."""

import itertools
import json
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from serieslake import runs
from serieslake.operators import cubes as cubes_op
from serieslake.operators import trades as trades_op
from serieslake.sources.raw import read_raw
from tests.frames import compare


def _encode(dims, cells):
    """Row-major JSON-stat document of a sparse cube (made-up codes for the test)."""
    ids = [d for d, _ in dims]
    sizes = [len(codes) for _, codes in dims]
    strides = [1] * len(sizes)
    for i in range(len(sizes) - 2, -1, -1):
        strides[i] = strides[i + 1] * sizes[i + 1]
    values = {}
    for coords, v in cells.items():
        off = sum(dims[i][1].index(c) * strides[i] for i, c in enumerate(coords))
        values[str(off)] = v
    dimension = {
        d: {"category": {"index": {c: i for i, c in enumerate(codes)}, "label": {c: c.lower() for c in codes}}}
        for d, codes in dims
    }
    return json.dumps({"id": ids, "size": sizes, "dimension": dimension, "value": values, "updated": "u"})


@st.composite
def sparse_cubes(draw):
    n_geo = draw(st.integers(1, 3))
    n_unit = draw(st.integers(1, 3))
    n_time = draw(st.integers(1, 6))
    geo = draw(st.permutations([f"G{i}" for i in range(n_geo)]))
    unit = draw(st.permutations([f"U{i}" for i in range(n_unit)]))
    time = [f"2024-{m:02d}" for m in draw(st.permutations(list(range(1, n_time + 1))))]
    dims = [("freq", ["M"]), ("unit", list(unit)), ("geo", list(geo)), ("time", time)]
    all_cells = list(itertools.product(*[codes for _, codes in dims]))
    keep = draw(st.lists(st.sampled_from(all_cells), unique=True, min_size=1, max_size=len(all_cells)))
    cells = {c: float(draw(st.integers(-1000, 1000))) / 10 for c in keep}
    return dims, cells


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cube=sparse_cubes())
def test_cube_decode_inverts_encode(spark, cube):
    dims, cells = cube
    body = _encode(dims, cells)
    pay = spark.createDataFrame([Row(source_file="f", dataset="d", landed_at=datetime(2024, 1, 1), body=body)])
    got = {
        (r.dims["freq"], r.dims["unit"], r.dims["geo"], r.dims["time"]): r.value
        for r in cubes_op.decode_cubes(pay).collect()
    }
    assert got == cells


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append((runs.gold_intraday_candles_batch(spark, sf0001).toPandas(), runs.silver_bars(spark, sf0001).toPandas()))
        compare(runs.gold_intraday_candles_batch(spark, sf0001), out[0][0])
        compare(runs.silver_bars(spark, sf0001), out[0][1])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_stream_equals_batch_on_closed_windows(spark, sf0001):
    batch = runs.gold_intraday_candles_batch(spark, sf0001)
    stream = runs.gold_intraday_candles_stream(spark, sf0001)
    newest = trades_op.valid_trades(read_raw(spark, sf0001, "trade_messages")).agg(F.max("trade_timestamp")).first()[0]
    closed = batch.filter(
        F.col("trade_timestamp") + F.expr("INTERVAL 5 MINUTES") <= F.lit(newest) - F.expr("INTERVAL 2 MINUTES")
    )
    assert closed.count() < batch.count()
    compare(stream, closed.toPandas())
