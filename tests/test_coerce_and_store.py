"""Typing raw records and the keyed store."""

from __future__ import annotations

import datetime as dt

import pytest

from admitlake.operators import coerce
from admitlake.plans import refreshing
from admitlake.schemas import RAW_RECORD


def _record(id_, date="Jun 3, 2026", gpa="3.5", gre="None", grev=None, greaw="4.0", uni="None", term="Fall 2026"):
    values = {f.name: "None" for f in RAW_RECORD.fields}
    values.update(id=id_, date_added=date, gpa=gpa, gre=gre, grev=grev, greaw=greaw, university=uni, term=term,
                  us_international="None", program="Physics")
    return tuple(values[f.name] for f in RAW_RECORD.fields)


def test_scores_dates_and_reasons(spark):
    rows = [
        _record(1, gpa=" 3.5 ", gre="+320", greaw=".5"),
        _record(2, gpa="3,5"),
        _record(3, gpa="nan"),
        _record(4, gre="3.9/4.0"),
        _record(5, date="Feb 30, 2026"),
        _record(6, date="June 3, 2026"),
        _record(None),
        _record(8, date="Jun 03, 2026", gpa="0", greaw="1e3"),
        _record(9, date="Added on Jun 3, 2026"),
        _record(10, gpa=""),
    ]
    df = spark.createDataFrame(rows, RAW_RECORD)
    scores = {r.id: r for r in coerce.cast_scores(df).collect()}
    assert (scores[1].gpa, scores[1].gre, scores[1].gre_aw, scores[1].n_bad) == (3.5, 320.0, 0.5, 0)
    assert scores[2].gpa is None and scores[2].n_bad == 1
    assert scores[8].gpa == 0.0 and scores[8].n_bad == 1
    dates = {r.id: r.date_added for r in coerce.parse_dates(df).collect()}
    assert dates[1] == dt.date(2026, 6, 3) and dates[8] == dt.date(2026, 6, 3)
    assert dates[5] is None and dates[6] is None and dates[9] is None
    rejects = {r.id: (r.reason, r.value) for r in coerce.reject_bad_records(df).collect()}
    assert rejects == {
        2: ("bad score", "3,5"), 3: ("bad score", "nan"), 4: ("bad score", "3.9/4.0"),
        5: ("bad date", "Feb 30, 2026"), 6: ("bad date", "June 3, 2026"), None: ("missing id", None),
        8: ("bad score", "1e3"), 9: ("bad date", "Added on Jun 3, 2026"), 10: ("bad score", ""),
    }
    typed = coerce.to_applicants(df).collect()
    assert [r.p_id for r in typed] == [1]
    assert typed[0].university is None and typed[0].us_or_international == "None"
    with pytest.raises(coerce.BadRecordError):
        coerce.to_applicants(df, on_error="fail")
    sentinel = coerce.to_applicants(df.where("id = 1"), missing="sentinel").first()
    assert sentinel.gre_v == -1.0 and sentinel.university == "None"


def test_backfill_applicants_quarantines_ambiguous_ids(spark, scratch):
    rows = [_record(1), _record(1), _record(2, term="Fall 2026"), _record(2, term="Spring 2027"), _record(3, gpa="x"),
            _record(None)]
    df = spark.createDataFrame(rows, RAW_RECORD)
    stored = refreshing.backfill_applicants(spark, df, f"{scratch}/store", f"{scratch}/q")
    assert [r.p_id for r in stored.collect()] == [1]
    reasons = sorted((r.id if r.id is not None else -1, r.reason) for r in spark.read.parquet(f"{scratch}/q").collect())
    assert reasons == [(-1, "missing id"), (2, "ambiguous id"), (2, "ambiguous id"), (3, "bad score")]


def _applicant(p_id, program="Physics"):
    return (p_id, program, "Uni", None, dt.date(2026, 1, 1), "u", "Accepted", "Fall 2026", "American",
            3.5, None, None, None, "PhD", None, None)
