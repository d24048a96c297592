"""Incremental ingestion: the high-water mark, page cut-offs and refreshes.

A crawl walks the listing from page 1 (newest entries) onward. A refresh
keeps entries until it meets the stored high-water mark (the largest stored
id), stops after a short page, and discards the whole batch if it reaches a
failed page. Order matters only inside a crawl, so it is carried as data
(``page``, ``entry_no``) and every cut-off is a small per-crawl aggregate
joined back on ``crawl_id``: no window spans a whole crawl, no group is
collected, and pages are parsed once per run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.operators.extract import conform_records, good_fetch, parse_pages, with_entries
from admitlake.session import lookup_join, materialize, spread_for_python

# Entries on a full listing page; a page keeping fewer ends the walk.
PAGE_SIZE = 20


def latest_fetches(pages: DataFrame) -> DataFrame:
    """The latest fetch (fetched_at, then page_key) of each page number of each crawl.

    The choice is made on the light columns only. What is removed are the
    superseded fetches (pages fetched again later in the crawl), which are
    few; they are anti-joined, broadcast when their checked count allows, so
    the page bodies are never shuffled.
    """
    light = pages.select("crawl_id", "page", "page_key", "fetched_at")
    chosen = light.groupBy("crawl_id", "page").agg(
        F.max_by("page_key", F.struct("fetched_at", "page_key")).alias("chosen_key")
    )
    superseded = (
        light.join(chosen, ["crawl_id", "page"])
        .where(F.col("page_key") != F.col("chosen_key"))
        .select("page_key")
    )
    return lookup_join(pages, superseded, ["page_key"], how="left_anti")


@dataclass
class CrawlSnapshot:
    """The latest fetches of some crawls, parsed once.

    ``pages``: crawl_id, page, page_key, http_status, has_tbody (one row per
    page number); ``records``: conformed raw records of their entries, with
    crawl_id, page, page_key, fetched_at and entry_no.
    """

    pages: DataFrame
    records: DataFrame


def snapshot(pages: DataFrame, base_url: str | None = None) -> CrawlSnapshot:
    """Parse the latest fetch of every page number once and materialise the result."""
    parsed = parse_pages(latest_fetches(spread_for_python(pages)), spread=False).transform(materialize, "pages")
    light = parsed.select("crawl_id", "page", "page_key", "http_status", "has_tbody")
    entries = with_entries(parsed)
    records = conform_records(entries) if base_url is None else conform_records(entries, base_url)
    return CrawlSnapshot(light, records.transform(materialize, "records"))


def page_facts(snap: CrawlSnapshot, mark: int | None | Column) -> DataFrame:
    """Per page: failed, kept (entries before the first id equal to the mark) and holds_mark.

    The mark is one for all crawls, or a column of the records.
    """
    mark_col = mark if isinstance(mark, Column) else F.lit(mark).cast("long")
    # One aggregate per page: the entry numbers of a page are few (a page
    # lists a bounded number of entries), so they are gathered to count the
    # entries before the first marked one.
    per_page = snap.records.groupBy("crawl_id", "page_key").agg(
        F.min(F.when(F.col("id") == mark_col, F.col("entry_no"))).alias("mark_entry"),
        F.collect_list("entry_no").alias("_nos"),
    )
    per_page = per_page.select(
        "crawl_id",
        "page_key",
        "mark_entry",
        F.size(F.filter("_nos", lambda e: F.col("mark_entry").isNull() | (e < F.col("mark_entry")))).alias("kept"),
    )
    facts = lookup_join(snap.pages, per_page, ["crawl_id", "page_key"])
    failed = ~good_fetch(F.col("http_status"))
    return facts.select(
        "crawl_id",
        "page",
        "page_key",
        failed.alias("failed"),
        F.when(failed, F.lit(0)).otherwise(F.coalesce(F.col("kept"), F.lit(0))).cast("long").alias("kept"),
        F.col("mark_entry").isNotNull().alias("holds_mark"),
        "mark_entry",
    )


def walk(facts: DataFrame, stop_at_mark: bool) -> DataFrame:
    """Per crawl: pages_read, kept and discarded of a walk from page 1.

    The walk ends before the first page number without a fetch, at a failed
    page (discarding the batch), or after a page keeping fewer than
    ``PAGE_SIZE`` entries (or, with ``stop_at_mark``, holding the mark); else
    after the last page.
    """
    numbered = facts.where(F.col("page") >= 1)
    present = numbered.select("crawl_id", "page")
    candidates = present.select("crawl_id", (F.col("page") + 1).alias("page")).unionByName(
        present.select("crawl_id", F.lit(1).alias("page"))
    )
    first_missing = (
        candidates.join(present, ["crawl_id", "page"], "left_anti")
        .groupBy("crawl_id")
        .agg(F.min("page").alias("first_missing"))
    )
    stop = F.col("failed") | (F.col("kept") < PAGE_SIZE)
    if stop_at_mark:
        stop = stop | F.col("holds_mark")
    per_crawl = numbered.groupBy("crawl_id").agg(
        F.min(F.when(stop, F.col("page"))).alias("stop_page"),
        F.min(F.when(F.col("failed"), F.col("page"))).alias("first_failed"),
        F.max("page").alias("last_page"),
    )
    crawls = facts.select("crawl_id").distinct()
    bounds = crawls.join(per_crawl, "crawl_id", "left").join(first_missing, "crawl_id", "left")
    pages_read = F.least(
        F.coalesce(F.col("stop_page"), F.col("last_page"), F.lit(0)),
        F.coalesce(F.col("first_missing"), F.lit(1)) - 1,
    )
    bounds = bounds.select(
        "crawl_id",
        pages_read.cast("int").alias("pages_read"),
        (F.col("first_failed").isNotNull() & (F.col("first_failed") == F.col("stop_page"))
         & (F.col("stop_page") <= pages_read)).alias("discarded"),
    )
    kept = (
        numbered.join(bounds.select("crawl_id", "pages_read"), "crawl_id")
        .where(F.col("page") <= F.col("pages_read"))
        .groupBy("crawl_id")
        .agg(F.sum("kept").alias("kept"))
    )
    return bounds.join(kept, "crawl_id", "left").select(
        "crawl_id",
        "pages_read",
        F.when(F.col("discarded"), F.lit(0)).otherwise(F.coalesce(F.col("kept"), F.lit(0))).cast("long").alias("kept"),
        "discarded",
    )


def kept_records(
    snap: CrawlSnapshot, facts: DataFrame, walks: DataFrame, n_crawls: int | None = None
) -> DataFrame:
    """Records kept by each crawl's walk, in (page, entry_no) order data.

    ``n_crawls``, when the caller knows it, bounds the per-crawl table (one
    row per crawl) so it is broadcast without counting it first.
    """
    limits = walks.where(~F.col("discarded")).select("crawl_id", "pages_read")
    recs = lookup_join(snap.records, facts.select("crawl_id", "page_key", "mark_entry"), ["crawl_id", "page_key"], how="inner")
    recs = lookup_join(recs, limits, ["crawl_id"], how="inner", max_rows=n_crawls)
    return recs.where(
        (F.col("page") >= 1)
        & (F.col("page") <= F.col("pages_read"))
        & (F.col("mark_entry").isNull() | (F.col("entry_no") < F.col("mark_entry")))
    ).drop("mark_entry", "pages_read")


def take_until_mark(snap: CrawlSnapshot, mark: int | None) -> DataFrame:
    """Entries of good latest fetches before the first whose id equals the mark.

    Per crawl, the first marked entry in (page, entry_no) order is a small
    aggregate joined back on crawl_id; with no such entry (or no mark) every
    entry is kept. Ids equal to neither are kept whatever their size.
    """
    good = snap.records.where(good_fetch(F.col("http_status")))
    first = good.where(F.col("id") == F.lit(mark).cast("long")).groupBy("crawl_id").agg(
        F.min(F.struct("page", "entry_no")).alias("first_mark")
    )
    joined = lookup_join(good, first, ["crawl_id"])
    before = F.col("first_mark").isNull() | (F.struct("page", "entry_no") < F.col("first_mark"))
    return joined.where(before).select("crawl_id", "page", "entry_no", "id")


def first_occurrences(records: DataFrame) -> DataFrame:
    """The earliest record (page, entry_no) of each id in each crawl.

    One partial ``min_by`` aggregate: an id repeated on many pages shuffles
    one candidate per task.
    """
    others = [c for c in records.columns if c not in ("crawl_id", "id")]
    best = records.groupBy("crawl_id", "id").agg(F.min_by(F.struct(*others), F.struct("page", "entry_no")).alias("_r"))
    return best.select("crawl_id", "id", *[F.col(f"_r.{c}").alias(c) for c in others])
