"""How entries change over time: their versions across crawls, and when decisions go out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitlake.functions.text import MONTHS
from admitlake.operators.coerce import parse_date_added
from admitlake.schemas import RAW_FIELDS

# The record fields whose change makes a new version of an entry.
VERSION_FIELDS = RAW_FIELDS[1:-2]

# A 29 February can lie this many years before the next one.
LEAP_GAP_YEARS = 8


def _joined_runs(runs: DataFrame, *keys: str) -> DataFrame:
    """Join neighbouring runs with the same content, in time order within ``keys``, and number them from 1."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    starts = (~F.lag("content").over(in_order).eqNullSafe(F.col("content"))).cast("int")
    numbered = runs.withColumn("starts", starts).withColumn(
        "version", F.sum("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    return numbered.groupBy(*keys, "version").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("sightings").alias("sightings"),
        F.first("content").alias("content"),
    )


def entry_history(records: DataFrame) -> DataFrame:
    """The successive versions of every entry, with when each was seen and what changed.

    ``records`` are raw records with ``fetched_at``, ``page_key`` and
    ``entry_no``, one per sighting. A version is a run of consecutive sightings
    with equal fields; content that comes back is a new version. Runs are first
    joined within each day, so that an entry seen very often is spread over its
    days before they meet.
    """
    seen = F.struct("fetched_at", "page_key", "entry_no")
    sightings = records.select(
        "id",
        F.to_date("fetched_at").alias("day"),
        seen.alias("first"),
        seen.alias("last"),
        F.lit(1).cast("long").alias("sightings"),
        F.struct(*VERSION_FIELDS).alias("content"),
    )
    versions = _joined_runs(_joined_runs(sightings, "id", "day").drop("version"), "id")
    before = F.lag("content").over(Window.partitionBy("id").orderBy("version"))
    differs = [
        F.when((F.col("version") > 1) & ~F.col(f"before.{f}").eqNullSafe(F.col(f"content.{f}")), F.lit(f))
        for f in VERSION_FIELDS
    ]
    return versions.withColumn("before", before).select(
        "id",
        "version",
        F.col("first.fetched_at").alias("first_seen"),
        F.col("last.fetched_at").alias("last_seen"),
        "sightings",
        F.array_compact(F.array(*differs)).alias("changed"),
        "content.*",
    )


def decision_date(status_date: Column, date_added: Column) -> Column:
    """The latest day written ``Mon D`` (without a year) on or before ``date_added``, NULL if unreadable."""
    readable = status_date.rlike(rf"\A({'|'.join(MONTHS)}) [0-9]{{1,2}}\z")
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.substring(status_date, 1, 3)).cast("int")
    day = F.substring(status_date, 5, 2).try_cast("int")

    def in_year(years_back: Column) -> Column:
        found = F.date_add(F.make_date(F.year(date_added) - years_back, month, F.lit(1)), day - 1)
        return F.when((F.month(found) == month) & (found <= date_added), found)

    return F.when(readable, F.array_max(F.transform(F.sequence(F.lit(0), F.lit(LEAP_GAP_YEARS)), in_year)))


def decision_calendar(records: DataFrame) -> DataFrame:
    """First, middle and last date of each kind of decision of a program, university, degree and term.

    ``records`` are raw records with standard names. An id counts once a row,
    with its earliest date there. ``half_date`` is the first date by which at
    least half of the decisions had been made. Only counts per date are put in
    order, so a large program costs no more than its dates.
    """
    group = ["university", "program", "degree", "term", "status"]
    dated = records.where(F.col("id").isNotNull() & F.col("status").isNotNull()).select(
        *group, "id", decision_date(F.col("status_date"), parse_date_added(F.col("date_added"))).alias("date")
    )
    decisions = dated.where(F.col("date").isNotNull()).groupBy(*group, "id").agg(F.min("date").alias("date"))
    per_date = decisions.groupBy(*group, "date").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(*group)
    made = F.sum("n").over(whole.orderBy("date"))
    reached = per_date.withColumn("half_made", 2 * made >= F.sum("n").over(whole))
    return reached.groupBy(*group).agg(
        F.sum("n").alias("decisions"),
        F.min("date").alias("first_date"),
        F.min(F.when(F.col("half_made"), F.col("date"))).alias("half_date"),
        F.max("date").alias("last_date"),
    )
