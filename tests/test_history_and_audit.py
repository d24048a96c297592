"""Entry versions, decision dates, store checks and filled names, on small made-up rows."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from table_helpers import rows_of, tables

from admitlake.operators import audit, history
from admitlake.operators import standardize as S
from admitlake.plans import naming
from admitlake.schemas import APPLICANTS, RAW_FIELDS, RAW_RECORD
from admitlake.sources.tables import read_table


def _record(**fields):
    return tuple(fields.get(f, None if f == "id" else "None") for f in RAW_FIELDS)


def test_entry_history_joins_equal_sightings_and_keeps_returning_content(spark):
    # Made-up sightings of entry 1 with statuses A A B A over two days, and one of entry 2.
    seen = [(1, "A", 1, 8), (1, "A", 2, 9), (1, "B", 2, 10), (1, "A", 2, 11), (2, "A", 1, 8)]
    rows = [(*_record(id=i, status=s), datetime(2025, 1, d, h), 10 * d + h, 0) for i, s, d, h in seen]
    records = spark.createDataFrame(
        rows, "id long, " + ", ".join(f"{f} string" for f in RAW_FIELDS[1:]) + ", fetched_at timestamp, page_key long, entry_no int"
    )
    got = history.entry_history(records).orderBy("id", "version")
    assert [(r.id, r.version, r.status, r.sightings, r.changed, r.first_seen, r.last_seen) for r in got.collect()] == [
        (1, 1, "A", 2, [], datetime(2025, 1, 1, 8), datetime(2025, 1, 2, 9)),
        (1, 2, "B", 1, ["status"], datetime(2025, 1, 2, 10), datetime(2025, 1, 2, 10)),
        (1, 3, "A", 1, ["status"], datetime(2025, 1, 2, 11), datetime(2025, 1, 2, 11)),
        (2, 1, "A", 1, [], datetime(2025, 1, 1, 8), datetime(2025, 1, 1, 8)),
    ]


@pytest.mark.parametrize(
    "status_date, added, expected",
    [
        ("Mar 5", date(2025, 3, 5), date(2025, 3, 5)),
        ("Mar 6", date(2025, 3, 5), date(2024, 3, 6)),
        ("Feb 29", date(2023, 5, 1), date(2020, 2, 29)),
        ("Feb 29", date(1904, 2, 28), date(1896, 2, 29)),
        ("Feb 30", date(2025, 3, 5), None),
        ("Apr 0", date(2025, 3, 5), None),
        ("5 Mar", date(2025, 3, 5), None),
        (None, date(2025, 3, 5), None),
        ("Mar 5", None, None),
    ],
)
def test_decision_date_is_the_latest_such_day(spark, status_date, added, expected):
    df = spark.createDataFrame([(status_date, added)], "s string, d date")
    assert df.select(history.decision_date(F.col("s"), F.col("d"))).first()[0] == expected


def test_decision_calendar_counts_each_id_once(spark):
    days = [(1, "Mar 1"), (1, "Mar 9"), (2, "Mar 2"), (3, "Mar 7"), (3, "Mar 7"), (4, "Mar 8"), (None, "Mar 1"), (5, "soon")]
    records = spark.createDataFrame(
        [_record(id=i, status="Accepted", status_date=d, date_added="Apr 1, 2025") for i, d in days], RAW_RECORD
    )
    row = history.decision_calendar(records).select("decisions", "first_date", "half_date", "last_date").collect()
    assert [tuple(r) for r in row] == [(4, date(2025, 3, 1), date(2025, 3, 2), date(2025, 3, 8))]


def test_reconcile_store_names_states_and_columns(spark):
    def stored(p_id, **fields):
        return tuple({"p_id": p_id, "date_added": date(2025, 4, 1), "us_or_international": "None", **fields}.get(c) for c in APPLICANTS.names)

    def raw(i, **fields):
        return _record(**{"id": i, "date_added": "Apr 1, 2025", **fields})

    applicants = spark.createDataFrame(
        [stored(1), stored(2, gpa=-1.0, term="None"), stored(3, gpa=3.5, term="Fall"), stored(4), stored(5)], APPLICANTS
    )
    records = spark.createDataFrame(
        [raw(2), raw(2), raw(3, gpa="3.6"), raw(4, date_added="unknown"), raw(5), raw(5, term="Fall"), raw(6), raw(None)], RAW_RECORD
    )
    assert rows_of(audit.reconcile_store(applicants, records)) == [
        (1, True, "store_only", []),
        (2, True, "equal", []),
        (3, True, "changed", ["term", "gpa"]),
        (4, True, "untypable", []),
        (5, True, "ambiguous", []),
        (6, False, "export_only", []),
    ]


def test_audit_generated_names_judges_by_the_vocabulary(spark):
    vocab = spark.createDataFrame([("program", "Physics"), ("program", "Music")], "vocab string, name string")
    names = spark.createDataFrame(
        [("program", "Physics", g, n) for g, n in [("Physics", 5), ("Music", 2), ("Magic", 2), (" ", 1), (None, 1), ("None", 1)]]
        + [("program", "Alchemy", "Music", 3), ("program", "Alchemy", "Alchemy", 1)],
        "kind string, name string, generated string, n long",
    )
    assert rows_of(audit.audit_generated_names(names, vocab)) == [
        ("program", "Alchemy", 4, 0, 1, 0, 3, 0, None),
        ("program", "Physics", 12, 3, 5, 2, 0, 2, "Magic"),
    ]


def test_filling_names_keeps_present_ones_and_settles(spark, scratch):
    folder = tables("odd")
    store = read_table(spark, folder, "applicants")
    mapping = S.NameMapping(spark, naming.vocabulary(spark, folder), f"{scratch}/mapping")
    replies = naming.chosen_replies(spark, folder, scratch)
    filled = naming.fill_missing_names(store, replies, mapping)
    generated = "llm_generated_university"
    before, after = ({r.p_id: r[generated] for r in df.collect()} for df in (store, filled))
    assert before.keys() == after.keys() and None not in after.values()
    assert all(after[k] == v for k, v in before.items() if v not in (None, "None"))
    assert rows_of(naming.fill_missing_names(filled, replies, mapping)) == rows_of(filled)
