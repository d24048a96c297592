"""Refreshing the store from crawls, and building it afresh.

A refresh appends one crawl's new entries to the store in one write (or
nothing), quarantines entries that cannot be typed, and reports how many
rows it added and the newest id. Replaying all crawls applies refreshes in
time order, recording each crawl's outcome so that a stopped replay resumes
at the first crawl not yet applied.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.operators import ingest
from admitlake.operators.coerce import rejected_records, split_unambiguous, type_records
from admitlake.plans.analysis import stored_report
from admitlake.schemas import APPLICANT_COLUMNS, RAW_FIELDS
from admitlake.session import materialize, new_work_dir, path_exists, stage_scope
from admitlake.sources.store import (
    StoreLock,
    commit_batch,
    create_table,
    high_water_mark,
    lacking_rows,
    read_store,
    write_batches,
)
from admitlake.sources.tables import read_table


@dataclass(frozen=True)
class RefreshResult:
    crawl_id: int
    inserted: int
    max_id: int | None
    new_mark: int | None = None


def _max_or_none(a: int | None, b: int | None) -> int | None:
    values = [v for v in (a, b) if v is not None]
    return max(values) if values else None


def store_mark(spark: SparkSession, store_path: str) -> int | None:
    """The store's high-water mark: its largest p_id, None when empty."""
    return high_water_mark(spark, store_path)


def quarantine(typed: DataFrame, path: str) -> None:
    """Add records that failed typing, with their reason, unless the quarantine holds them already."""
    rejected = rejected_records(typed)
    if path_exists(typed.sparkSession, path):
        rejected = rejected.subtract(typed.sparkSession.read.schema(rejected.schema).parquet(path))
    rejected.write.mode("append").parquet(path)


@dataclass(frozen=True)
class PreparedRefresh:
    """What a crawl does to the store, with the batch that holds its new rows, if any."""

    result: RefreshResult
    batch: int | None


def _marks(crawls: list[int], mark: int | None, later: int | None, newest: dict[int, int]) -> list[int | None]:
    """The mark before each crawl, and after the last one.

    It grows to the newest loadable id that a crawl keeps; ``later`` is the
    least mark of all crawls but the first.
    """
    marks = [mark]
    for crawl_id in crawls:
        mark = _max_or_none(_max_or_none(mark, newest.get(crawl_id)), later)
        marks.append(mark)
    return marks


def _typed_entries(records: DataFrame) -> DataFrame:
    return type_records(records.select("crawl_id", *RAW_FIELDS), keep=["crawl_id"])


def _newest_loadable(typed: DataFrame) -> dict[int, int]:
    """The greatest id that could be typed, by crawl."""
    newest = typed.where(F.col("reason").isNull()).groupBy("crawl_id").agg(F.max("p_id").alias("newest"))
    return {r["crawl_id"]: r["newest"] for r in newest.collect()}


def _kept_entries(snap: ingest.CrawlSnapshot, crawls: list[int], marks: list[int | None]) -> DataFrame:
    """The entries that each crawl keeps when it meets its mark."""
    known = snap.pages.sparkSession.createDataFrame(list(zip(crawls, marks)), "crawl_id bigint, mark bigint")
    marked = ingest.CrawlSnapshot(snap.pages, snap.records.join(F.broadcast(known), "crawl_id"))
    # Both are one row per page or per crawl: written once, they are cheap to
    # count for the broadcast checks and to join.
    facts = ingest.page_facts(marked, F.col("mark")).transform(materialize)
    walks = ingest.walk(facts, stop_at_mark=False).transform(materialize)
    return ingest.kept_records(snap, facts, walks, n_crawls=len(crawls)).transform(materialize)


def prepare_refreshes(
    spark: SparkSession,
    snap: ingest.CrawlSnapshot,
    crawls: list[int],
    store_path: str,
    quarantine_path: str,
    mark: int | None,
    later: int | None = None,
) -> list[PreparedRefresh]:
    """Work out what crawls, applied in this order, add to the store, and write it beside the store's rows.

    Each crawl stops at the mark left by the ones before. All crawls are
    worked out together from expected marks, and again from the marks that
    come of it, until these agree. The first crawl's mark is known, and each
    pass settles at least one more, so the outcome is that of one crawl after
    another. The new rows of each crawl are a batch that ``refresh_crawl`` adds.
    """
    newest = _newest_loadable(_typed_entries(snap.records)) if len(crawls) > 1 else {}
    marks = _marks(crawls, mark, later, newest)
    while True:
        kept = _kept_entries(snap, crawls, marks)
        typed = _typed_entries(ingest.first_occurrences(kept)).transform(materialize)
        found = _marks(crawls, mark, later, _newest_loadable(typed))
        settled = found[:-1] == marks[:-1]
        marks = found
        if settled:
            break
    quarantine(typed, quarantine_path)
    turns = spark.createDataFrame(list(zip(crawls, range(len(crawls)))), "crawl_id bigint, turn bigint")
    good = typed.where(F.col("reason").isNull()).join(F.broadcast(turns), "crawl_id")
    earliest = good.groupBy("p_id").agg(F.min_by(F.struct(*APPLICANT_COLUMNS, "turn"), "turn").alias("r")).select("r.*")
    new = lacking_rows(spark, store_path, earliest.transform(materialize)).transform(materialize)
    added = {r["turn"]: r["count"] for r in new.groupBy("turn").count().collect()}
    batch = write_batches(spark, store_path, new, "turn") if added else 0
    first = {r["crawl_id"]: r["f"]["id"] for r in kept.groupBy("crawl_id").agg(F.min(F.struct("page", "entry_no", "id")).alias("f")).collect()}
    return [
        PreparedRefresh(
            RefreshResult(crawl_id, added.get(turn, 0), first.get(crawl_id, marks[turn]), marks[turn + 1]),
            batch + turn if turn in added else None,
        )
        for turn, crawl_id in enumerate(crawls)
    ]


def refresh_crawl(spark: SparkSession, store_path: str, prepared: PreparedRefresh) -> RefreshResult:
    """Add the new rows of one crawl to the store, in one step."""
    if prepared.batch is not None:
        commit_batch(spark, store_path, prepared.batch)
    return prepared.result


def refresh(
    spark: SparkSession, pages: DataFrame, crawl_id: int, store_path: str, quarantine_path: str
) -> RefreshResult:
    """Refresh the store from one crawl (only that crawl's pages are read and parsed).

    The store's lock is held for the whole refresh: a second refresh of the
    same store fails fast with ``StoreBusyError`` and reports refuse to read
    it until the refresh has finished.
    """
    with StoreLock(spark, store_path), stage_scope(spark):
        snap = ingest.snapshot(pages.where(F.col("crawl_id") == crawl_id))
        mark = store_mark(spark, store_path)
        [prepared] = prepare_refreshes(spark, snap, [crawl_id], store_path, quarantine_path, mark)
        return refresh_crawl(spark, store_path, prepared)


def _seed_store(spark: SparkSession, folder: str, work: str) -> str:
    store = f"{work}/store"
    create_table(spark, store, "reset", read_table(spark, folder, "applicants"))
    return store


def refresh_from_earliest_crawl(spark: SparkSession, folder: str, store: str, work: str) -> DataFrame:
    """Refresh a store from the first crawl; one row (inserted, max_id)."""
    pages = read_table(spark, folder, "listing_pages")
    r = refresh(spark, pages, _crawl_order(pages)[0], store, f"{work}/quarantine")
    return spark.createDataFrame([(r.inserted, r.max_id)], "inserted bigint, max_id bigint")


def _crawl_order(pages: DataFrame) -> list[int]:
    """Crawl ids by earliest fetch (ties: smaller id); one small row per crawl."""
    order = pages.groupBy("crawl_id").agg(F.min("fetched_at").alias("t")).orderBy("t", "crawl_id")
    return [r["crawl_id"] for r in order.collect()]


def refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a copy of the store from the earliest crawl; one row (inserted, max_id)."""
    work = new_work_dir(spark, "refresh")
    return refresh_from_earliest_crawl(spark, folder, _seed_store(spark, folder, work), work)


def refresh_and_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh a copy of the store from the earliest crawl, then report on the updated store.

    The store has a report before the refresh, whose sums are kept, so the
    report after it reads only the refreshed rows.
    """
    work = new_work_dir(spark, "refresh_and_report")
    store = _seed_store(spark, folder, work)
    stored_report(spark, store, f"{work}/sums")
    row = refresh_from_earliest_crawl(spark, folder, store, work)
    return _side_by_side(row, stored_report(spark, store, f"{work}/sums"))


def _side_by_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Two one-row DataFrames as one row (joined on a constant key)."""
    key = "_one"
    return left.withColumn(key, F.lit(1)).join(right.withColumn(key, F.lit(1)), key).drop(key)


def replay_crawls(
    spark: SparkSession, pages: DataFrame, store_path: str, quarantine_path: str, log_path: str
) -> DataFrame:
    """Apply every crawl in time order, each stopping at the mark left by the ones before.

    Pages are parsed once for all crawls, and the rows that each adds are
    written in one job; then they join the store crawl by crawl. The log starts with a row without a
    crawl, holding the store's size and mark before the replay, and gets a row
    after each crawl. A rerun skips crawls already logged and goes on from the
    last logged mark. Rows beyond the logged ones were added by the crawl that
    a stop kept from being logged, and count as its own. Returns the log:
    (crawl_id, inserted, max_id).
    """

    with StoreLock(spark, store_path), stage_scope(spark):
        if not path_exists(spark, log_path):
            _log_crawl(spark, log_path, None, read_store(spark, store_path).count(), None, store_mark(spark, store_path))
        log = _read_log(spark, log_path)
        todo = _crawl_order(pages.join(log.select("crawl_id"), "crawl_id", "left_anti"))
        if todo:
            snap = ingest.snapshot(pages.join(log.select("crawl_id"), "crawl_id", "left_anti"))
            logged, mark = log.agg(F.sum("inserted"), F.max("mark")).first()
            unlogged = read_store(spark, store_path).count() - logged
            later = store_mark(spark, store_path) if unlogged else None
            for prepared in prepare_refreshes(spark, snap, todo, store_path, quarantine_path, mark, later):
                r = refresh_crawl(spark, store_path, prepared)
                _log_crawl(spark, log_path, r.crawl_id, r.inserted + unlogged, r.max_id, r.new_mark)
                unlogged = 0
    return _read_log(spark, log_path).where(F.col("crawl_id").isNotNull()).drop("mark")


def _log_crawl(spark: SparkSession, log_path: str, crawl_id: int | None, inserted: int, max_id: int | None, mark: int | None) -> None:
    """Add a row to a replay's log: a small file of its own, written without a Spark job."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{log_path}/{uuid.uuid4().hex}.json")
    file = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False)
    row = {"crawl_id": crawl_id, "inserted": inserted, "max_id": max_id, "mark": mark}
    file.write(bytearray(json.dumps(row).encode()))
    file.close()


def _read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """A replay's log; a row that a stop cut short does not count."""
    schema = "crawl_id bigint, inserted bigint, max_id bigint, mark bigint"
    return spark.read.schema(schema).option("mode", "DROPMALFORMED").json(log_path)


def replay_crawls_job(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "replay")
    store = _seed_store(spark, folder, work)
    return replay_crawls(
        spark, read_table(spark, folder, "listing_pages"), store, f"{work}/quarantine", f"{work}/log"
    )


def page_cutoff_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl: pages a refresh reads, entries it keeps and whether it is discarded."""
    mark = read_table(spark, folder, "applicants").agg(F.max("p_id")).first()[0]
    snap = ingest.snapshot(read_table(spark, folder, "listing_pages"))
    return ingest.walk(ingest.page_facts(snap, mark), stop_at_mark=True)


def take_until_mark_job(spark: SparkSession, folder: str) -> DataFrame:
    """Entries of the earliest crawl before the entry whose id equals the stored mark."""
    pages = read_table(spark, folder, "listing_pages")
    crawl_id = _crawl_order(pages)[0]
    mark = read_table(spark, folder, "applicants").agg(F.max("p_id")).first()[0]
    snap = ingest.snapshot(pages.where(F.col("crawl_id") == crawl_id))
    return ingest.take_until_mark(snap, mark).select("page", "entry_no", "id")


def backfill_applicants(
    spark: SparkSession,
    records: DataFrame,
    store_path: str,
    quarantine_path: str,
    missing: str = "null",
) -> DataFrame:
    """Build the store afresh from raw records, quarantining what cannot be loaded.

    Records without an id, every record of an id with two or more different
    versions, and records that cannot be typed go to the quarantine with a
    reason. The store is dropped and recreated with the rest.
    """
    single, ambiguous = split_unambiguous(records.select(*RAW_FIELDS))
    typed = type_records(single, missing).transform(materialize)
    ambiguous.unionByName(rejected_records(typed)).write.mode("overwrite").parquet(quarantine_path)
    good = typed.where(F.col("reason").isNull()).select(*APPLICANT_COLUMNS)
    create_table(spark, store_path, "reset", good)
    return read_store(spark, store_path)

