"""Helpers to compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

RAW_TABLES = ("trade_messages", "price_bars", "series_payloads", "cube_payloads", "series_catalog", "series_vintages")


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        if math.isnan(v):
            return None
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, datetime.date)):
        v = pd.Timestamp(v)
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return str(list(v))
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df[columns]
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x.item() if hasattr(x, "item") and not isinstance(x, (pd.Timestamp,)) else x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, expected: pd.DataFrame, columns: list[str] | None = None, rel: float = 1e-6) -> None:
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    a, b = _rows(got, columns), _rows(expected, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), f"{ra} != {rb}"
            else:
                assert str(x) == str(y), f"{ra} != {rb}"
