"""From listing pages to raw result records.

The page parser (one Python pass per page) yields the ordered rows of the
first ``<tbody>``. Everything else is built-in column work on that array,
inside the page's own row: entries are assembled with array functions and
indexed lookups, fields are read with ``get`` and regular
expressions. No step after the parse shuffles, so extraction scales with the
number of pages and keeps each page's rows in one task.

An entry is a primary row (five cells and a link), the row after it
(details: term, origin, score badges) and, optionally, the row after that if
it holds a ``<p>`` (the comment). Advert and spacer rows belong to no entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.functions.html_rows import table_rows
from admitlake.functions.text import PLAIN_INTEGER, null_to_none, split_ws, strip_ws, titlecase_ascii
from admitlake.schemas import RAW_FIELDS
from admitlake.session import spread_for_python

# Base of the result URLs; the link of an entry is appended to it.
DEFAULT_BASE_URL = "https://gradresults.example"

_PAGE_COLUMNS = ["page_key", "crawl_id", "page", "fetched_at", "http_status"]


def good_fetch(http_status: Column) -> Column:
    """A fetch that succeeded: status 200, or no status recorded."""
    return http_status.isNull() | (http_status == F.lit(200))


def parse_pages(pages: DataFrame, spread: bool = True) -> DataFrame:
    """Pages with ``has_tbody`` and ``rows`` (the first table body's rows) instead of HTML.

    With ``spread`` a scan with fewer splits than cores is spread first;
    pass ``spread=False`` when the caller spread the scan already (checking
    the partitions of a plan with a shuffle would run the shuffle).
    """
    keep = [c for c in _PAGE_COLUMNS if c in pages.columns]
    source = spread_for_python(pages) if spread else pages
    parsed = source.select(*keep, table_rows(F.col("html")).alias("_p"))
    return parsed.select(*keep, F.col("_p.has_tbody").alias("has_tbody"), F.col("_p.rows").alias("rows"))


def table_row_list(parsed: DataFrame) -> DataFrame:
    """One row per ``<tr>`` of the first table body, ``pos`` zero-based in document order."""
    return parsed.select("page_key", F.posexplode("rows").alias("pos", "r")).select(
        "page_key",
        F.col("pos").cast("int").alias("pos"),
        "r.cells",
        "r.spans",
        "r.divs",
        "r.href",
        "r.paragraph",
    )


def _is_primary(row: Column) -> Column:
    return (F.size(row["cells"]) == 5) & row["href"].isNotNull()


def with_entries(parsed: DataFrame) -> DataFrame:
    """One row per entry: page columns, ``entry_no`` and the entry's three row positions.

    The rows array stays attached so the fields can be read without a join.
    """
    rows = F.col("rows")
    n = F.size(rows)
    positions = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    primaries = F.filter(positions, lambda i: _is_primary(F.get(rows, i)))

    def entry(i: Column) -> Column:
        nxt = F.get(rows, i + 2)
        comment_ok = (i + 2 < n) & ~_is_primary(nxt) & nxt["paragraph"].isNotNull()
        return F.struct(
            i.alias("primary_pos"),
            F.when(i + 1 < n, i + 1).alias("detail_pos"),
            F.when(comment_ok, i + 2).alias("comment_pos"),
        )

    keep = [c for c in _PAGE_COLUMNS if c in parsed.columns]
    return parsed.select(*keep, "rows", F.posexplode(F.transform(primaries, entry)).alias("entry_no", "e")).select(
        *keep,
        "rows",
        F.col("entry_no").cast("int").alias("entry_no"),
        F.col("e.primary_pos").cast("int").alias("primary_pos"),
        F.col("e.detail_pos").cast("int").alias("detail_pos"),
        F.col("e.comment_pos").cast("int").alias("comment_pos"),
    )


def entry_rows(entries: DataFrame) -> DataFrame:
    """Entries with their primary, detail and comment rows pulled out once.

    The page's rows array is dropped here; the decision-cell pieces and the
    badge tokens are computed once per entry in their own projection, so the
    field expressions that read them stay small.
    """
    keep = [c for c in _PAGE_COLUMNS if c in entries.columns]
    rows = F.col("rows")
    picked = entries.select(
        *keep,
        "entry_no",
        "primary_pos",
        "detail_pos",
        "comment_pos",
        F.get(rows, F.col("primary_pos")).alias("_primary"),
        F.get(rows, F.col("detail_pos")).alias("_detail"),
        F.get(rows, F.col("comment_pos")).alias("_comment"),
    )
    badges = F.coalesce(F.slice("_detail.divs", F.lit(5), F.greatest(F.size("_detail.divs"), F.lit(0))), F.array().cast("array<string>"))
    return picked.select(
        "*",
        F.split(F.get(F.col("_primary.cells"), 3), " on ", -1).alias("_pieces"),
        F.transform(badges, split_ws).alias("_badges"),
    )


def primary_fields() -> dict[str, Column]:
    """University, program (as written), degree and date added of the primary row.

    The program is the first span; the degree is the next span with any
    text, so an empty separator span between the two is skipped.
    """
    cells = F.col("_primary.cells")
    spans = F.col("_primary.spans")
    after_program = F.filter(F.slice(spans, F.lit(2), F.greatest(F.size(spans), F.lit(0))), lambda t: strip_ws(t) != "")
    return {
        "university": strip_ws(F.get(cells, 0)),
        "program": null_to_none(strip_ws(F.get(spans, 0))),
        "degree": null_to_none(strip_ws(F.get(after_program, 0))),
        "date_added": strip_ws(F.get(cells, 2)),
    }


def status_fields() -> dict[str, Column]:
    """Status and status date from the decision cell, copied to accepted or rejected."""
    pieces = F.col("_pieces")
    status = strip_ws(F.get(pieces, 0))
    status_date = F.when(F.size(pieces) >= 2, strip_ws(F.get(pieces, 1))).otherwise(F.lit("None"))
    return {
        "status": status,
        "status_date": status_date,
        "accepted": F.when(status == F.lit("Accepted"), status_date).otherwise(F.lit("None")),
        "rejected": F.when(status == F.lit("Rejected"), status_date).otherwise(F.lit("None")),
    }


def link_fields(base_url: str = DEFAULT_BASE_URL) -> dict[str, Column]:
    """The link of cell 4, the result URL and the integer id (third piece of the link)."""
    href = F.get(F.col("_primary.cell_hrefs"), 4)
    piece = F.get(F.split(href, "/", -1), 2)
    return {
        "href": href,
        "url": F.concat(F.lit(base_url), href),
        "id": F.when(piece.rlike(PLAIN_INTEGER), piece.try_cast("long")),
    }


def term_origin_fields() -> dict[str, Column]:
    """Term and origin: divs 2 and 3 of the detail row, not stripped."""
    divs = F.col("_detail.divs")
    return {"term": null_to_none(F.get(divs, 2)), "origin": null_to_none(F.get(divs, 3))}


def score_fields() -> dict[str, Column]:
    """GPA and GRE badges from divs 4 onward of the detail row; the last badge of a kind wins."""
    tokens = F.col("_badges")

    def last_value(matches, value_index: int) -> Column:
        hits = F.filter(tokens, matches)
        return null_to_none(F.get(F.get(hits, F.size(hits) - 1), value_index))

    return {
        "gpa": last_value(lambda t: (F.size(t) == 2) & (F.get(t, 0) == F.lit("GPA")), 1),
        "gre": last_value(lambda t: (F.size(t) == 2) & (F.get(t, 0) == F.lit("GRE")), 1),
        "grev": last_value(lambda t: (F.size(t) == 3) & (F.get(t, 1) == F.lit("V")), 2),
        "greaw": last_value(lambda t: (F.size(t) == 3) & (F.get(t, 1) == F.lit("AW")), 2),
    }


def comment_field() -> Column:
    """The comment row's paragraph text, not stripped; ``None`` without a comment row."""
    return F.when(F.col("comment_pos").isNotNull(), F.col("_comment.paragraph")).otherwise(F.lit("None"))


def record_columns(base_url: str = DEFAULT_BASE_URL) -> list[Column]:
    """The 19 raw record fields of an entry, absent values as the text ``None``."""
    p = primary_fields()
    s = status_fields()
    link = link_fields(base_url)
    t = term_origin_fields()
    sc = score_fields()
    fields = {
        "id": link["id"],
        "program": titlecase_ascii(p["program"]),
        "university": p["university"],
        "comments": comment_field(),
        "date_added": p["date_added"],
        "url": link["url"],
        "status": s["status"],
        "status_date": s["status_date"],
        "accepted": s["accepted"],
        "rejected": s["rejected"],
        "term": t["term"],
        "us_international": t["origin"],
        "degree": p["degree"],
        "gpa": sc["gpa"],
        "gre": sc["gre"],
        "grev": sc["grev"],
        "greaw": sc["greaw"],
        "llm_generated_program": F.lit("None"),
        "llm_generated_university": F.lit("None"),
    }
    return [
        (c if name == "id" else null_to_none(c)).alias(name) for name, c in fields.items()
    ]


def conform_records(entries: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Entries as raw records with all 19 fields; entries without an integer id are dropped."""
    keep = [c for c in _PAGE_COLUMNS if c in entries.columns]
    picked = entries if "_primary" in entries.columns else entry_rows(entries)
    return picked.select(*keep, "entry_no", *record_columns(base_url)).where(F.col("id").isNotNull())


def page_records(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Raw records of every entry of the given pages (parse, assemble, conform)."""
    return conform_records(with_entries(parse_pages(pages)), base_url)


def latest_record_per_id(records: DataFrame) -> DataFrame:
    """One record per id, from its latest fetch (fetched_at, page_key, then entry_no).

    ``max_by`` is a partial aggregate: each task keeps one candidate per id
    before the shuffle, so an id repeated across many crawls costs no more
    than one row per task.
    """
    payload = F.struct(*[F.col(f) for f in RAW_FIELDS if f != "id"], "crawl_id", "page", "entry_no")
    order = F.struct("fetched_at", "page_key", "entry_no")
    best = records.groupBy("id").agg(F.max_by(payload, order).alias("r"))
    return best.select(
        "id",
        *[F.col(f"r.{f}").alias(f) for f in RAW_FIELDS if f != "id"],
        F.col("r.crawl_id").alias("crawl_id"),
        F.col("r.page").alias("page"),
        F.col("r.entry_no").alias("pos"),
    )


def page_archive(pages: DataFrame) -> DataFrame:
    """The first table body of every good page, exactly as fetched.

    Built-in string functions only: ``locate`` finds the first ``<tbody`` and
    the first ``</tbody>`` after it, and ``substring`` cuts the text between
    them, both tags included (to the end of the page if the body is not
    closed).
    """
    start = "locate('<tbody', html)"
    close = f"locate('</tbody>', html, {start})"
    tbody = F.expr(
        f"CASE WHEN {close} > 0 THEN substring(html, {start}, {close} + 8 - {start})"
        f" ELSE substring(html, {start}) END"
    )
    has_body = good_fetch(F.col("http_status")) & F.col("html").contains("<tbody")
    return pages.where(has_body).select(
        "page_key", "crawl_id", "page", "fetched_at", tbody.alias("tbody")
    )
