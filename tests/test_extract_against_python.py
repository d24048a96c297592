"""Page extraction and row standardisation against row-at-a-time Python on the test tables."""

from __future__ import annotations

import re

import pytest
from table_helpers import tables

from admitlake.functions.html_rows import parse_table_rows
from admitlake.operators import extract as E
from admitlake.plans import naming
from admitlake.schemas import RAW_FIELDS
from admitlake.sources.tables import read_table

BASE = "https://gradresults.example"


def _ascii_title(s):
    return re.sub(r"[A-Za-z]+('[A-Za-z]+)?", lambda w: w.group(0).capitalize(), s)


def _records_of(html):
    rows = parse_table_rows(html)["rows"]

    def primary(r):
        return r is not None and len(r["cells"]) == 5 and r["href"] is not None

    out = []
    starts = [i for i, r in enumerate(rows) if primary(r)]
    for entry_no, i in enumerate(starts):
        p = rows[i]
        d = rows[i + 1] if i + 1 < len(rows) else None
        c = rows[i + 2] if i + 2 < len(rows) and not primary(rows[i + 2]) and rows[i + 2]["paragraph"] is not None else None
        href = p["cell_hrefs"][4]
        pieces = href.split("/") if href is not None else []
        piece = pieces[2] if len(pieces) > 2 else None
        if piece is None or not re.fullmatch(r"[+-]?[0-9]+", piece) or not -(2**63) <= int(piece) < 2**63:
            continue
        parts = p["cells"][3].split(" on ")
        status = parts[0].strip()
        status_date = parts[1].strip() if len(parts) > 1 else "None"
        divs = d["divs"] if d is not None else []
        scores = {"gpa": "None", "gre": "None", "grev": "None", "greaw": "None"}
        for div in divs[4:]:
            t = div.split()
            if len(t) == 2 and t[0] == "GPA":
                scores["gpa"] = t[1]
            elif len(t) == 2 and t[0] == "GRE":
                scores["gre"] = t[1]
            elif len(t) == 3 and t[1] == "V":
                scores["grev"] = t[2]
            elif len(t) == 3 and t[1] == "AW":
                scores["greaw"] = t[2]
        spans = p["spans"]
        rec = {
            "id": int(piece),
            "program": _ascii_title(spans[0].strip()) if spans else "None",
            "university": p["cells"][0].strip(),
            "comments": c["paragraph"] if c is not None else "None",
            "date_added": p["cells"][2].strip(),
            "url": BASE + href,
            "status": status,
            "status_date": status_date,
            "accepted": status_date if status == "Accepted" else "None",
            "rejected": status_date if status == "Rejected" else "None",
            "term": divs[2] if len(divs) > 2 else "None",
            "us_international": divs[3] if len(divs) > 3 else "None",
            "degree": next((t.strip() for t in spans[1:] if t.strip()), "None"),
            **scores,
            "llm_generated_program": "None",
            "llm_generated_university": "None",
        }
        out.append((entry_no, rec))
    return out


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_conform_records_equals_python(spark, data):
    pages = read_table(spark, tables(data), "listing_pages")
    expected = {}
    for p in pages.collect():
        for entry_no, rec in _records_of(p.html):
            expected[(p.page_key, entry_no)] = tuple(rec[f] for f in RAW_FIELDS)
    got = {
        (r.page_key, r.entry_no): tuple(r[f] for f in RAW_FIELDS)
        for r in E.conform_records(E.with_entries(E.parse_pages(pages))).collect()
    }
    assert got.keys() == expected.keys()
    for k in expected:
        assert got[k] == expected[k], k
