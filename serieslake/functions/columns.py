"""Column expressions shared by every layer.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_parts(ts, *, hour: bool = False, minute: bool = False) -> list[Column]:
    """``year``, ``month``, ``day`` (and optionally ``hour``, ``minute``) of a date or time."""
    c = _col(ts)
    parts = [
        F.year(c).alias("year"),
        F.month(c).alias("month"),
        F.dayofmonth(c).alias("day"),
    ]
    if hour:
        parts.append(F.hour(c).alias("hour"))
    if minute:
        parts.append(F.minute(c).alias("minute"))
    return parts


def parse_iso_date(text) -> Column:
    """``YYYY-MM-DD`` text to a date; malformed text gives NULL."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def parse_month(text) -> Column:
    """``YYYY-MM`` text to the first day of that month; malformed text gives NULL."""
    return F.try_to_date(_col(text), "yyyy-MM")


def to_double(text) -> Column:
    """Plain decimal text to double; anything else (``"."``, ``"NaN"``, ``"1d"``, empty) gives NULL instead of failing."""
    number = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
    return F.when(_col(text).rlike(number), _col(text).try_cast("double"))


def epoch_millis(ms) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(_col(ms))


def epoch_millis_to_second(ms) -> Column:
    """Epoch milliseconds to a timestamp truncated to the whole second."""
    return F.date_trunc("second", F.timestamp_millis(_col(ms)))


def utc_midnight(d) -> Column:
    """A date as a timestamp at 00:00 UTC (session time zone is UTC)."""
    return F.to_timestamp(_col(d))


def percent_change(value, base) -> Column:
    """``(value / base - 1) * 100``; NULL for a NULL operand or a zero base."""
    return (F.try_divide(_col(value), F.nullif(_col(base), F.lit(0.0))) - F.lit(1.0)) * F.lit(100.0)


def ratio_minus_one(value, base) -> Column:
    """``value / base - 1``; NULL for a NULL operand or a zero base."""
    return F.try_divide(_col(value), F.nullif(_col(base), F.lit(0.0))) - F.lit(1.0)


def struct_to_map(struct_col, value_type: str) -> Column:
    """A struct whose field names depend on the data, as a ``map<string, value_type>``."""
    return F.from_json(F.to_json(_col(struct_col)), f"map<string,{value_type}>")


def invert_index(index_map) -> Column:
    """Swap the keys and values of a ``code -> position`` map, giving ``position -> code``."""
    m = _col(index_map)
    return F.map_from_arrays(F.map_values(m), F.map_keys(m))


def unravel_offset(offset, stride, size) -> Column:
    """Position along one dimension of a row-major offset: ``floor(offset / stride) mod size``."""
    return F.pmod(F.floor(_col(offset) / _col(stride)).cast("bigint"), _col(size).cast("bigint"))


def month_number(d) -> Column:
    """Months since year 0 (``year * 12 + month - 1``), so calendar offsets are plain integers."""
    c = _col(d)
    return F.year(c) * 12 + F.month(c) - 1
