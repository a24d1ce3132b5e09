"""Sparse statistical cubes (JSON-stat style) decoded to one row per cell.

A cube document lists its dimensions (``id``) and their ``size``; each
dimension maps category codes to positions (``category.index``) and to text
(``category.label``).  ``value`` maps a row-major offset to a number and
omits absent cells.  Dimension ``i`` of offset ``k`` sits at position
``floor(k / stride_i) mod size_i`` where ``stride_i`` is the product of the
later sizes.  Every document is decoded with its own index, so documents
covering different months never borrow each other's positions.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.columns import calendar_parts, invert_index, parse_month, unravel_offset
from serieslake.operators.bars import latest_per_key

CUBE_DDL = (
    "id array<string>, size array<bigint>, updated string, source string, version string, "
    "value map<string,double>, status map<string,string>, "
    "dimension map<string, struct<label:string, category:struct<index:map<string,bigint>, label:map<string,string>>>>"
)

SILVER_CUBE_COLUMNS = (
    "dataset", "geo", "series_code", "date", "value", "geo_label", "frequency", "status",
    "updated", "_source_file",
)

def _strides(doc) -> F.Column:
    """Row-major stride of every dimension: the product of the later sizes."""
    n = F.size(doc["id"])
    return F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.aggregate(F.slice(doc["size"], i + 2, n - i - 1), F.lit(1).cast("bigint"), lambda acc, x: acc * x),
    )


def decode_cubes(payloads: DataFrame) -> DataFrame:
    """Every present cell of every document, with all its dimension codes.

    Columns: ``dataset, source_file, landed_at, updated, offset, value,
    dims`` (map dimension -> code), ``geo, time, series_code`` (codes of all
    dimensions except geo and time, joined with ``.`` in ``id`` order),
    ``geo_label``, ``frequency`` (lower-cased label of the freq code), ``status``.

    Strides and position -> code lookups are computed once per document; the
    cells are then built inside one higher-order expression, so the generator
    copies only small cell structs, never the document's maps.
    """
    docs = payloads.select(
        "dataset", "source_file", "landed_at", F.from_json("body", CUBE_DDL).alias("_c")
    )
    c = F.col("_c")
    prepared = docs.select(
        "dataset", "source_file", "landed_at", "_c",
        _strides(c).alias("_strides"),
        F.transform(c["id"], lambda d: invert_index(c["dimension"][d]["category"]["index"])).alias("_inv"),
    )
    n = F.size(c["id"])

    def cell(e):
        """One value entry as (offset, value, code of every dimension)."""

        def code_at(i):
            position = unravel_offset(e["key"].cast("bigint"), F.col("_strides")[i], c["size"][i])
            return F.element_at(F.col("_inv")[i], position)

        return F.struct(
            e["key"].alias("offset"),
            e["value"].alias("value"),
            F.transform(F.sequence(F.lit(0), n - 1), code_at).alias("codes"),
        )

    cells = prepared.select(
        "dataset", "source_file", "landed_at",
        c["updated"].alias("updated"),
        c["id"].alias("_ids"),
        c["status"].alias("_status"),
        c["dimension"].alias("_dimension"),
        F.explode(F.transform(F.map_entries(c["value"]), cell)).alias("_cell"),
    )
    codes = F.col("_cell.codes")
    other_codes = F.transform(F.col("_ids"), lambda d, i: F.when(~d.isin("geo", "time"), codes[i]))
    with_dims = cells.select(
        "dataset", "source_file", "landed_at", "updated", "_status", "_dimension",
        F.col("_cell.offset").alias("offset"),
        F.col("_cell.value").alias("value"),
        F.map_from_arrays(F.col("_ids"), codes).alias("dims"),
        F.concat_ws(".", F.filter(other_codes, lambda x: x.isNotNull())).alias("series_code"),
    )
    return with_dims.select(
        "dataset", "source_file", "landed_at", "updated", "offset", "value", "dims",
        F.col("dims")["geo"].alias("geo"),
        F.col("dims")["time"].alias("time"),
        "series_code",
        F.col("_dimension")["geo"]["category"]["label"][F.col("dims")["geo"]].alias("geo_label"),
        F.lower(F.col("_dimension")["freq"]["category"]["label"][F.col("dims")["freq"]]).alias("frequency"),
        F.col("_status")[F.col("offset")].alias("status"),
    )


def dated_cells(cells: DataFrame) -> DataFrame:
    """Cells with ``date``, the first day of their month."""
    return cells.withColumn("date", parse_month("time"))


def latest_cells(cells: DataFrame) -> DataFrame:
    """One row per (dataset, geo, series_code, date): the newest document wins."""
    return latest_per_key(
        dated_cells(cells),
        ["dataset", "geo", "series_code", "date"],
        [F.col("landed_at").desc(), F.col("source_file").desc()],
    )


def silver_cube_rows(latest: DataFrame) -> DataFrame:
    """Silver cube columns, then ``dims`` (dimension -> code, so Gold can slice
    from Silver) and year and month of date for partitioning."""
    return latest.select(
        *[F.col("source_file").alias("_source_file") if c == "_source_file" else c for c in SILVER_CUBE_COLUMNS],
        "dims",
        *calendar_parts("date")[:2],
    )


def slice_map(slice_text_col) -> F.Column:
    """``dim=code;dim=code`` text as a map."""
    return F.str_to_map(slice_text_col, F.lit(";"), F.lit("="))


def slice_cells(cells: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cells whose codes equal every ``dim=code`` pair of their dataset's catalog slice.

    Datasets without a slice in the catalog are dropped.  Adds the catalog's
    ``symbol`` and ``catalog_frequency`` for downstream use.
    """
    slices = catalog.filter(F.col("slice").isNotNull()).select(
        "dataset", "symbol", F.col("frequency").alias("catalog_frequency"), slice_map("slice").alias("_slice")
    )
    joined = cells.join(slices, "dataset", "inner")
    keep = F.expr("forall(map_entries(_slice), e -> coalesce(dims[e.key] = e.value, false))")
    return joined.filter(keep).drop("_slice")


_MONTH = re.compile(r"^\d{4}-(0[1-9]|1[0-2])$")


def select_periods(
    cells: DataFrame,
    months: list[str] | None = None,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Cells dated in an explicit list of ``YYYY-MM`` months or an inclusive range.

    A list together with a bound, a range with one end, ``start > end`` or
    malformed month text raise ``ValueError`` before any data is read.
    Nothing selects everything.  The range is a plain date filter (pushed to
    the scan); a list becomes an ``IN`` over first-of-month dates.
    """
    if months is not None and (start is not None or end is not None):
        raise ValueError("give either a list of months or a start/end range, not both")
    if (start is None) != (end is None):
        raise ValueError("a month range needs both start and end")
    for m in [*(months or []), *(x for x in (start, end) if x is not None)]:
        if not isinstance(m, str) or not _MONTH.match(m):
            raise ValueError(f"malformed month {m!r}; expected YYYY-MM")
    if start is not None and start > end:
        raise ValueError(f"month range start {start} is after end {end}")
    if months is not None:
        firsts = [F.lit(f"{m}-01").cast("date") for m in months]
        return cells.filter(F.trunc("date", "month").isin(*firsts)) if firsts else cells.filter(F.lit(False))
    if start is not None:
        lo = F.lit(f"{start}-01").cast("date")
        hi = F.add_months(F.lit(f"{end}-01").cast("date"), 1)
        return cells.filter((F.col("date") >= lo) & (F.col("date") < hi))
    return cells


def geo_rank(silver_cells: DataFrame, dataset: str, series_code: str, top: int = 5) -> DataFrame:
    """Per date, the ``top`` geographies by value (descending, ties by geo code)."""
    sel = silver_cells.filter(
        (F.col("dataset") == dataset) & (F.col("series_code") == series_code) & F.col("value").isNotNull()
    )
    w = Window.partitionBy("date").orderBy(F.col("value").desc(), F.col("geo").asc())
    return (
        sel.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("date", F.col("rank").cast("int").alias("rank"), "geo", "geo_label", "value")
    )
