"""Observation-service documents: one typed row per series and date.

Each landed document carries an ``observations`` array of
``(realtime_start, realtime_end, date, value)`` strings.  The same date comes
back in many documents (daily refreshes, re-fetches with revised values), so
every reader here resolves vintages explicitly.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.columns import calendar_parts, parse_iso_date, percent_change, to_double, month_number
from serieslake.operators.bars import latest_per_key

OBSERVATIONS_DDL = (
    "observations array<struct<realtime_start:string, realtime_end:string, date:string, value:string>>"
)

SILVER_OBSERVATION_COLUMNS = (
    "series_id", "date", "value", "frequency", "geo", "realtime_start", "realtime_end",
    "year", "month", "day", "_source_file",
)


def explode_observations(payloads: DataFrame) -> DataFrame:
    """One row per observation element of every document.

    Columns: ``series_id, source_file, landed_at, pos`` (element position),
    ``date``, ``value`` (double, NULL for non-numeric text), ``value_text``,
    ``realtime_start``, ``realtime_end``.
    """
    docs = payloads.select(
        "series_id", "source_file", "landed_at",
        F.from_json("body", OBSERVATIONS_DDL)["observations"].alias("_obs"),
    )
    rows = docs.select("series_id", "source_file", "landed_at", F.posexplode("_obs").alias("pos", "_o"))
    return rows.select(
        "series_id", "source_file", "landed_at", "pos",
        parse_iso_date(F.col("_o.date")).alias("date"),
        to_double(F.col("_o.value")).alias("value"),
        F.col("_o.value").alias("value_text"),
        parse_iso_date(F.col("_o.realtime_start")).alias("realtime_start"),
        parse_iso_date(F.col("_o.realtime_end")).alias("realtime_end"),
    )


def latest_observations(observations: DataFrame) -> DataFrame:
    """One row per (series_id, date): the newest document wins, then its last element."""
    return latest_per_key(
        observations.filter(F.col("date").isNotNull()),
        ["series_id", "date"],
        [F.col("landed_at").desc(), F.col("source_file").desc(), F.col("pos").desc()],
    )


def normalize_observations(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Silver observations tagged with the catalog's frequency and geography.

    The catalog join happens after vintages are resolved, on one row per
    observation; the catalog holds one row per dataset.
    """
    latest = latest_observations(explode_observations(payloads))
    cat = catalog.select(F.col("dataset").alias("series_id"), "frequency", "geo")
    return latest.join(cat, "series_id", "left").select(
        "series_id", "date", "value", "frequency", "geo", "realtime_start", "realtime_end",
        *calendar_parts("date"),
        F.col("source_file").alias("_source_file"),
        F.col("landed_at").alias("_landed_at"),
    )


def upsert_observations(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge two sets of Silver observation rows by (series_id, date).

    A key present in both keeps the row whose document landed later (then
    the greater file name); keys of either side alone are kept.  Nothing is
    deleted, and merging the same updates again gives the same rows.
    """
    both = existing.unionByName(updates, allowMissingColumns=True)
    return latest_per_key(
        both, ["series_id", "date"], [F.col("_landed_at").desc(), F.col("_source_file").desc()]
    )


def as_of(payloads: DataFrame, moment: datetime | str) -> DataFrame:
    """Every series as known at ``moment``: only documents landed by then count."""
    known = payloads.filter(F.col("landed_at") <= F.lit(moment).cast("timestamp"))
    latest = latest_observations(explode_observations(known))
    return latest.select("series_id", "date", "value", F.col("source_file").alias("_source_file"))


def select_observations(
    observations: DataFrame, start: date | str | None = None, end: date | str | None = None
) -> DataFrame:
    """Observations with ``start <= date <= end`` (missing bound open), ascending per series.

    With neither bound, each series' single observation with the greatest
    date, whatever its value.
    """
    if start is None and end is None:
        return latest_per_key(observations, ["series_id"], [F.col("date").desc()])
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("date") <= F.lit(end).cast("date"))
    return observations.filter(cond).orderBy("series_id", "date")


def calendar_year_over_year(observations: DataFrame, months: int = 12) -> DataFrame:
    """Change against the value dated exactly ``months`` calendar months earlier.

    The window frame is a range over a month number, so a missing or extra
    row never shifts the base: ``rangeBetween(-12, -12)`` sees only the row of
    that exact month.
    """
    w = (
        Window.partitionBy("series_id")
        .orderBy(month_number("date"))
        .rangeBetween(-months, -months)
    )
    base = F.first("value").over(w)
    return observations.select(
        "series_id", "date", "value", percent_change(F.col("value"), base).alias("yoy")
    )


def revision_report(payloads: DataFrame) -> DataFrame:
    """Observations whose non-NULL values differ between documents.

    Per (series_id, date): the value of the earliest and the latest document
    holding a non-NULL value (last element within a document), the number of
    distinct values over all elements, and the revision between first and last.
    """
    obs = explode_observations(payloads).filter(F.col("value").isNotNull() & F.col("date").isNotNull())
    grouped = obs.groupBy("series_id", "date").agg(
        F.min_by("value", F.struct("landed_at", "source_file", -F.col("pos"))).alias("first_value"),
        F.max_by("value", F.struct("landed_at", "source_file", "pos")).alias("last_value"),
        F.count_distinct("value").alias("versions"),
    )
    return grouped.filter(F.col("versions") > 1).select(
        "series_id", "date", "first_value", "last_value",
        F.col("versions").cast("bigint").alias("versions"),
        (F.col("last_value") - F.col("first_value")).alias("revision"),
    )


def published_values(vintages: DataFrame) -> DataFrame:
    """Every published value: one row per (series_id, date, realtime_start).

    An observation was published on its ``realtime_start``.  Elements without a
    plain decimal value are ignored.  A publication delivered several times
    counts as in the document that landed last (then the greater file name),
    there as its last element.
    """
    elements = explode_observations(vintages).where("value is not null and date is not null and realtime_start is not null")
    return elements.groupBy("series_id", "date", "realtime_start").agg(
        F.max_by("value", F.struct("landed_at", "source_file", "pos")).alias("value")
    )


def first_releases(vintages: DataFrame, catalog: DataFrame, frequency: str = "monthly") -> DataFrame:
    """First published value of every date beside the latest one, for the series of one frequency.

    See ``published_values`` for what counts as published.  Dates that were never
    revised have revision 0.
    """
    series = catalog.where(F.col("frequency") == F.lit(frequency)).select(F.col("dataset").alias("series_id"), "symbol")
    published = published_values(vintages.join(series, "series_id", "left_semi"))
    releases = published.groupBy("series_id", "date").agg(
        F.min("realtime_start").alias("first_release"),
        F.min_by("value", "realtime_start").alias("first_value"),
        F.max("realtime_start").alias("latest_release"),
        F.max_by("value", "realtime_start").alias("latest_value"),
    )
    return releases.join(series, "series_id").select(
        "series_id", "symbol", "date", "first_release", "first_value", "latest_release", "latest_value",
        (F.col("latest_value") - F.col("first_value")).alias("revision"),
    )


def staleness(payloads: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per series: newest numeric observation date, newest delivery, and the days between."""
    obs = explode_observations(payloads)
    last_date = obs.filter(F.col("value").isNotNull()).groupBy("series_id").agg(F.max("date").alias("last_date"))
    landed = payloads.groupBy("series_id").agg(F.max("landed_at").alias("last_landed"))
    cat = catalog.select(F.col("dataset").alias("series_id"), "frequency")
    return (
        landed.join(last_date, "series_id", "left")
        .join(cat, "series_id", "left")
        .select(
            "series_id", "frequency", "last_date", "last_landed",
            F.datediff(F.to_date("last_landed"), F.col("last_date")).cast("int").alias("stale_days"),
        )
    )
