"""Incremental ingestion: cut-offs, refreshes, replays and streams."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from table_helpers import rows_of, tables
from pyspark.sql import functions as F

from admitlake.functions.html_rows import parse_table_rows
from admitlake.operators import ingest
from admitlake.operators.coerce import type_records
from admitlake.operators.extract import conform_records, parse_pages, with_entries
from admitlake.plans import naming, refreshing, streams
from admitlake.schemas import LISTING_PAGES, RAW_FIELDS
from admitlake.sources.tables import read_table
from admitlake.streaming import jobs as streaming


# ---------------------------------------------------------------- brute force
def entry_ids(html):
    rows = parse_table_rows(html)["rows"]
    out = []
    for i, r in enumerate(rows):
        if len(r["cells"]) == 5 and r["href"] is not None:
            href = r["cell_hrefs"][4]
            pieces = href.split("/") if href is not None else []
            piece = pieces[2] if len(pieces) > 2 else None
            ok = piece is not None and re.fullmatch(r"[+-]?[0-9]+", piece) and -(2**63) <= int(piece) < 2**63
            out.append(int(piece) if ok else None)
    return [(n, i) for n, i in enumerate(out) if i is not None]


def latest_pages(pages):
    best = {}
    for p in pages:
        k = (p.crawl_id, p.page)
        if k not in best or (p.fetched_at, p.page_key) > (best[k].fetched_at, best[k].page_key):
            best[k] = p
    return best


def brute_walk(pages, crawl, mark, stop_at_mark):
    latest = latest_pages(pages)
    page, read, kept, discarded = 1, 0, [], False
    while (crawl, page) in latest:
        fetch = latest[(crawl, page)]
        read += 1
        if fetch.http_status not in (None, 200):
            discarded = True
            break
        ids = entry_ids(fetch.html)
        on_page = []
        for entry_no, i in ids:
            if i == mark:
                break
            on_page.append((page, entry_no, i))
        kept += on_page
        if len(on_page) < 20 or (stop_at_mark and any(i == mark for _, i in ids)):
            break
        page += 1
    return read, ([] if discarded else kept), discarded


def mark_of(spark, folder):
    return read_table(spark, folder, "applicants").agg(F.max("p_id")).first()[0]


# ---------------------------------------------------------------- table tests
@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_page_cutoff_matches_walk(spark, data):
    folder = tables(data)
    pages = read_table(spark, folder, "listing_pages").collect()
    mark = mark_of(spark, folder)
    got = {r.crawl_id: (r.pages_read, r.kept, r.discarded) for r in refreshing.page_cutoff_job(spark, folder).collect()}
    for crawl in {p.crawl_id for p in pages}:
        read, kept, discarded = brute_walk(pages, crawl, mark, stop_at_mark=True)
        assert got[crawl] == (read, len(kept), discarded), crawl


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_take_until_mark(spark, data):
    folder = tables(data)
    pages = read_table(spark, folder, "listing_pages").collect()
    mark = mark_of(spark, folder)
    crawl = min({p.crawl_id for p in pages}, key=lambda c: (min(p.fetched_at for p in pages if p.crawl_id == c), c))
    good = [p for (c, _), p in latest_pages(pages).items() if c == crawl and p.http_status in (None, 200)]
    ordered = sorted((p.page, n, i) for p in good for n, i in entry_ids(p.html))
    expected = []
    for e in ordered:
        if e[2] == mark:
            break
        expected.append(e)
    got = sorted(tuple(r) for r in refreshing.take_until_mark_job(spark, folder).collect())
    assert got == expected


def _typable_ids(spark, pages_df):
    records = conform_records(with_entries(parse_pages(pages_df)))
    typed = type_records(records.select(*RAW_FIELDS, "page_key", "entry_no"), keep=["page_key", "entry_no"])
    return {(r.page_key, r.entry_no) for r in typed.where(F.col("reason").isNull()).collect()}


# ---------------------------------------------------------------- crafted crawls
def _page(ids, extra=""):
    rows = []
    for i in ids:
        rows.append(
            f'<tr><td>Uni</td><td><span>law</span><span>PhD</span></td><td>Jan 2, 2026</td>'
            f'<td>Accepted on Jan 1</td><td><a href="/result/{i}">x</a></td></tr>'
            '<tr><td><div>a</div><div>b</div><div>Fall 2026</div><div>American</div></td></tr>'
        )
    return "<table><tbody>" + "".join(rows) + extra + "</tbody></table>"


def _crawl(spark, pages):
    t = dt.datetime(2026, 1, 1)
    rows = [(k, 1, page, t + dt.timedelta(seconds=k), status, html) for k, (page, status, html) in enumerate(pages)]
    return spark.createDataFrame(rows, LISTING_PAGES)


FULL_1 = list(range(100, 80, -1))
FULL_2 = list(range(80, 60, -1))


@pytest.mark.parametrize(
    "pages,mark,expected",
    [
        # mark absent, short second page: everything kept
        ([(1, 200, _page(FULL_1)), (2, None, _page([60, 59]))], 7, (2, 22, False)),
        # mark in the middle of page 1
        ([(1, 200, _page(FULL_1)), (2, 200, _page(FULL_2))], 95, (1, 5, False)),
        # mark first on page 2 (page boundary): page 1 full, page 2 keeps none
        ([(1, 200, _page(FULL_1)), (2, 200, _page(FULL_2)), (3, 200, _page([1]))], 80, (2, 20, False)),
        # failed page reached before the stop: batch discarded
        ([(1, 200, _page(FULL_1)), (2, 503, "Service unavailable"), (3, 200, _page([1]))], 7, (2, 0, True)),
        # failed page after the stop is never reached
        ([(1, 200, _page([5, 4])), (2, 500, "error")], 7, (1, 2, False)),
        # page 2 missing: the walk ends after page 1
        ([(1, 200, _page(FULL_1)), (3, 200, _page([1]))], 7, (1, 20, False)),
        # a page without a table body keeps nothing and ends the walk
        ([(1, 200, _page(FULL_1)), (2, 200, "<html>empty</html>"), (3, 200, _page([1]))], 7, (2, 20, False)),
        # an empty store: no mark
        ([(1, 200, _page([3, 2, 1]))], None, (1, 3, False)),
    ],
)
def test_walk_cases(spark, pages, mark, expected):
    snap = ingest.snapshot(_crawl(spark, pages))
    got = ingest.walk(ingest.page_facts(snap, mark), stop_at_mark=True).first()
    assert (got.pages_read, got.kept, got.discarded) == expected


def test_refetched_page_uses_latest_fetch(spark):
    pages = [(1, 429, "Too many requests"), (1, 200, _page([9, 8]))]
    snap = ingest.snapshot(_crawl(spark, pages))
    got = ingest.walk(ingest.page_facts(snap, None), stop_at_mark=True).first()
    assert (got.pages_read, got.kept, got.discarded) == (1, 2, False)


def _crawls(spark, crawls):
    start = dt.datetime(2026, 1, 1)
    rows = [
        (100 * crawl + k, crawl, page, start + dt.timedelta(days=crawl, seconds=k), status, html)
        for crawl, pages in enumerate(crawls)
        for k, (page, status, html) in enumerate(pages)
    ]
    return spark.createDataFrame(rows, LISTING_PAGES)


# ---------------------------------------------------------------- streams
def _land(spark, df, landing, name, scratch):
    """Write ``df`` as one Parquet file and move it into the landing folder, as a crawler lands a file."""
    stage = f"{scratch}/stage-{name}"
    df.coalesce(1).write.mode("overwrite").parquet(stage)
    part = [f for f in os.listdir(stage) if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    os.rename(os.path.join(stage, part), os.path.join(landing, f"{name}.parquet"))


def test_stream_standardize_uploads_restart_equals_batch(spark, scratch):
    from admitlake.operators import standardize as S

    folder = tables("odd")
    payloads = read_table(spark, folder, "std_payloads")
    landing = f"{scratch}/landing"
    mapping = S.NameMapping(spark, naming.vocabulary(spark, folder), f"{scratch}/mapping")
    replies = naming.chosen_replies(spark, folder, scratch)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    _land(spark, payloads.where("payload_id % 2 = 0"), landing, "even", scratch)
    streaming.stream_standardize_uploads(spark, landing, replies, mapping, out, ck)
    _land(spark, payloads.where("payload_id % 2 = 1"), landing, "odd", scratch)
    # Restart with the same checkpoint: only the newly landed file is processed.
    got = streaming.stream_standardize_uploads(spark, landing, replies, mapping, out, ck)
    assert got.count() == got.select("payload_id", "pos").distinct().count()
    batch = naming.standardize_uploads(spark, payloads, replies, mapping, f"{scratch}/batch_rows")
    assert rows_of(got) == rows_of(batch)
    line = spark.read.text(f"{scratch}/batch_rows").first()[0]
    assert '"llm-generated-program"' in line and '"llm-generated-university"' in line


def test_streams_read_tables_of_one_file_and_of_many(spark, scratch):
    folder = tables("odd")
    written = f"{scratch}/tables"
    for name in ("listing_pages", "applicants", "std_payloads", "model_replies", "canon_programs", "canon_universities"):
        read_table(spark, folder, name).repartition(2).write.parquet(f"{written}/{name}.parquet")
    for job in (streams.stream_standardize_uploads_job, streams.refresh_stream_job):
        rows = rows_of(job(spark, written))
        assert rows == rows_of(job(spark, folder))
    assert len(rows) > read_table(spark, folder, "applicants").count()


def test_stream_standardize_uploads_without_uploads_has_no_rows(spark, scratch):
    os.makedirs(f"{scratch}/landing")
    out = streaming.stream_standardize_uploads(spark, f"{scratch}/landing", None, None, f"{scratch}/out", f"{scratch}/ck")
    assert out.count() == 0 and "llm_generated_program" in out.columns
