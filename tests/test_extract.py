"""Extraction from listing pages: hand-built pages with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from admitlake.functions.html_rows import parse_table_rows
from admitlake.operators import extract as E
from admitlake.schemas import LISTING_PAGES

# Invented pages shaped like the listing site; names and comments are made up for the test.


def primary(uni, prog, degree, date, status, href, dot=True):
    sep = '<span class="dot"></span>' if dot else "<svg></svg>"
    link = f'<a href="{href}">See</a>' if href is not None else ""
    return (
        f'<tr><td><div><div>{uni}</div></div></td><td><div><span>{prog}</span>{sep}<span>{degree}</span></div></td>'
        f"<td>{date}</td><td><div>{status}</div></td><td><div>{link}<button>R</button></div></td></tr>"
    )


def detail(*divs):
    inner = "".join(f"<div>{d}</div>" for d in divs)
    return f'<tr><td colspan="100%"><div>{inner}</div></td></tr>'


def comment(text):
    return f'<tr><td colspan="100%"><p class="c">{text}</p></td></tr>'


ADVERT = '<tr><td colspan="5"><div>Advert</div></td></tr>'

PAGE_1 = (
    "<html><table><thead><tr><th>School</th></tr></thead><tbody>"
    + primary("  Example &amp; Co University ", "bio-tech/AI king's (mba)", "PhD", "Jun 3, 2026",
              "Accepted on May 29", "/result/42", dot=False)
    + detail("Accepted on May 29", "Fall 2026", "International", "GRE <!-- -->320", "GRE V <!-- -->160",
             "GRE AW <!-- -->4.50", "GPA <!-- -->3.80", "GPA 3.90", "TOEFL <!-- -->100")
    + comment("Line one<br>line&nbsp;two &lt;ok&gt; résumé")
    + primary("&nbsp;Second&nbsp;Uni&nbsp;", "mathematics", "Masters", "Jun 02, 2026", "Rejected", "/result/41")
    + detail("Rejected", "Spring 2027", "", "GRE V", "GRE AW")
    + ADVERT
    + primary("Third", "physics", "MFA", "Jun 01, 2026", "Wait listed on Jun 1", "/result/x9")
    + detail("Wait listed", "Fall 2026", "Other")
    + primary("Fourth", "law", "PhD", "May 31, 2026", "Interview on May 2 on May 3", "/result/40")
    + "</tbody></table><table><tbody>"
    + primary("Later table", "art", "PhD", "May 1, 2026", "Accepted on May 1", "/result/1")
    + "</tbody></table></html>"
)


def pages_df(spark, pages):
    t = dt.datetime(2026, 6, 3, 12, 0, 0)
    rows = [(i + 1, 7, i + 1, t, status, html) for i, (status, html) in enumerate(pages)]
    return spark.createDataFrame(rows, LISTING_PAGES)


def test_parser_texts_and_links():
    parsed = parse_table_rows(PAGE_1)
    rows = parsed["rows"]
    assert parsed["has_tbody"]
    assert len(rows) == 9
    first = rows[0]
    assert first["cells"][0] == "  Example & Co University "
    assert first["spans"] == ["bio-tech/AI king's (mba)", "PhD"]
    assert first["href"] == "/result/42" and first["cell_hrefs"][4] == "/result/42"
    assert rows[1]["divs"][4] == "GRE 320"
    assert rows[2]["paragraph"] == "Line oneline two <ok> résumé"
    assert rows[5]["href"] is None and rows[5]["cells"] == ["Advert"]
    assert parse_table_rows("<html>no table</html>") == {"has_tbody": False, "rows": []}
    assert parse_table_rows(None)["rows"] == []


def test_entries_and_fields(spark):
    parsed = E.parse_pages(pages_df(spark, [(200, PAGE_1), (404, "Not found"), (None, "<table></table>")]))
    entries = E.with_entries(parsed)
    got = {(r.page_key, r.entry_no): r for r in entries.collect()}
    assert sorted(got) == [(1, 0), (1, 1), (1, 2), (1, 3)]
    assert (got[(1, 0)].detail_pos, got[(1, 0)].comment_pos) == (1, 2)
    assert (got[(1, 1)].primary_pos, got[(1, 1)].detail_pos, got[(1, 1)].comment_pos) == (3, 4, None)
    # The last entry has no row after it.
    assert (got[(1, 3)].primary_pos, got[(1, 3)].detail_pos) == (8, None)

    records = {r.entry_no: r for r in E.conform_records(entries).collect()}
    assert sorted(records) == [0, 1, 3]  # entry 2 links to /result/x9, which has no integer id
    r0 = records[0]
    assert r0.id == 42 and r0.url == "https://gradresults.example/result/42"
    assert r0.university == "Example & Co University"
    assert r0.program == "Bio-Tech/Ai King's (Mba)"
    assert r0.degree == "PhD" and r0.date_added == "Jun 3, 2026"
    assert (r0.status, r0.status_date, r0.accepted, r0.rejected) == ("Accepted", "May 29", "May 29", "None")
    assert (r0.term, r0.us_international) == ("Fall 2026", "International")
    assert (r0.gpa, r0.gre, r0.grev, r0.greaw) == ("3.90", "320", "160", "4.50")
    assert r0.comments == "Line oneline two <ok> résumé"
    r1 = records[1]
    assert r1.university == "Second\xa0Uni"  # U+00A0 is stripped at the ends, kept inside
    assert r1.degree == "Masters" and r1.program == "Mathematics"  # the empty separator span is skipped
    assert (r1.status, r1.status_date, r1.accepted, r1.rejected) == ("Rejected", "None", "None", "None")
    assert (r1.term, r1.us_international) == ("Spring 2027", "")
    # "GRE V" with no value is a two-token GRE badge; "GRE AW" likewise.
    assert (r1.gpa, r1.gre, r1.grev, r1.greaw) == ("None", "AW", "None", "None")
    assert r1.comments == "None"
    r3 = records[3]
    assert (r3.status, r3.status_date) == ("Interview", "May 2")
    assert (r3.term, r3.us_international, r3.gpa) == ("None", "None", "None")
    assert r3.llm_generated_program == "None"


def test_page_archive(spark):
    pages = pages_df(spark, [(200, PAGE_1), (404, "<tbody>err</tbody>"), (None, "x<tbody><tr></tr></tbody>y")])
    got = {r.page_key: r.tbody for r in E.page_archive(pages).collect()}
    assert set(got) == {1, 3}
    assert got[3] == "<tbody><tr></tr></tbody>"
    assert got[1].startswith("<tbody>") and got[1].endswith("</tbody>") and "Later table" not in got[1]
    assert parse_table_rows(got[1]) == parse_table_rows(PAGE_1)


def test_latest_record_per_id(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    older = "<tbody>" + primary("Old", "a", "PhD", "Jan 1, 2026", "Accepted on Jan 1", "/result/5") + "</tbody>"
    newer = "<tbody>" + primary("New", "a", "PhD", "Jan 1, 2026", "Rejected on Jan 9", "/result/5") + "</tbody>"
    pages = spark.createDataFrame(
        [(1, 1, 1, t1, 200, older), (2, 2, 3, t0, 200, newer)], LISTING_PAGES
    )
    out = E.latest_record_per_id(E.conform_records(E.with_entries(E.parse_pages(pages)))).collect()
    assert len(out) == 1 and out[0].university == "Old" and (out[0].crawl_id, out[0].page, out[0].pos) == (1, 1, 0)


def test_read_html_files_named_by_page(spark, scratch):
    import os

    from admitlake.sources.pages import read_html_files

    folder = os.path.join(scratch, "html")
    os.makedirs(folder)
    for n, ids in ((1, [42, 41]), (2, [40])):
        body = "<tbody>" + "".join(
            primary("Uni", "law", "PhD", "Jun 1, 2026", "Accepted on Jun 1", f"/result/{i}") for i in ids
        ) + "</tbody>"
        with open(os.path.join(folder, f"{n}.html"), "w", encoding="utf-8") as f:
            f.write(body)
    pages = read_html_files(spark, folder, crawl_id=9)
    assert sorted((r.page, r.crawl_id, r.http_status) for r in pages.collect()) == [(1, 9, 200), (2, 9, 200)]
    ids = sorted(r.id for r in E.page_records(pages).collect())
    assert ids == [40, 41, 42]


def test_empty_table_body_has_no_rows_and_no_entries(spark):
    assert parse_table_rows("<table><tbody></tbody></table>") == {"has_tbody": True, "rows": []}
    pages = pages_df(spark, [(200, "<table><tbody>\n</tbody></table>")])
    assert E.with_entries(E.parse_pages(pages)).count() == 0


def test_first_table_body_is_found_in_any_page():
    # Pages made up for the test.
    from admitlake.functions.html_rows import parse_table_rows

    table = "<table><tbody><tr><td>one</td></tr></tbody></table><table><tbody><tr><td>two</td></tr></tbody></table>"
    for head in ("", "<title>\u0130stanbul \u0130\u0130\u0130</title>", "<!-- <tbody> <tr><td>no</td></tr> -->"):
        assert [r["cells"] for r in parse_table_rows(head + table)["rows"]] == [["one"]]
    assert not parse_table_rows("<p>no table</p>")["has_tbody"]


def test_page_parse_holds_few_pages_at_once():
    import pyarrow as pa

    from admitlake.functions.html_rows import PAGES_AT_ONCE, parse_batches

    pages = [None, PAGE_1, "<p>no table</p>"] * PAGES_AT_ONCE
    arrays = list(parse_batches(iter([pa.array(pages), pa.array([], pa.string()), pa.array(pages[:1])])))
    assert max(map(len, arrays)) <= PAGES_AT_ONCE
    assert [page for array in arrays for page in array.to_pylist()] == [parse_table_rows(page) for page in pages + pages[:1]]


def test_pages_of_plain_markup_need_no_tolerant_parser(monkeypatch):
    from html.parser import HTMLParser

    # Markup that only the tolerant parser reads, put before the end of the first table body.
    faulty = ["<td", "<br/>", "<a href='x'>", "<p class=c>", "</ p>", "<!-->", "<TD>", "<script><td></script>", '<a href="/a&amp;b">']
    pages = [PAGE_1, *[PAGE_1.replace("Line one", f"Line {markup} one") for markup in faulty]]
    quick = [parse_table_rows(page) for page in pages]
    with monkeypatch.context() as patched:
        patched.setattr("admitlake.functions.html_rows._parse_plain", lambda html: None)
        assert quick == [parse_table_rows(page) for page in pages]
    monkeypatch.setattr(HTMLParser, "feed", lambda self, data: 1 / 0)
    assert parse_table_rows(PAGE_1) == quick[0]


def test_pages_reach_python_a_few_at_a_time(spark):
    from admitlake.functions.html_rows import table_rows

    parsed = pages_df(spark, [(200, PAGE_1), (200, None)]).select(table_rows(F.col("html")).alias("page"))
    plan = parsed._jdf.queryExecution().executedPlan().toString()
    # Arrow would gather up to 64 MB of pages in every worker.
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
    assert [r.page.asDict(True) for r in parsed.collect()] == [parse_table_rows(PAGE_1), parse_table_rows(None)]
