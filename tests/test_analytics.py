"""Admission statistics: against reference SQL on the test tables, and small exact cases."""

from __future__ import annotations

import datetime as dt

import pytest
from table_helpers import duck_rows, rows_of, tables

from admitlake.operators import analytics
from admitlake.plans import analysis
from admitlake.schemas import APPLICANTS

CASES = [
    (analysis.term_count_job, analytics.TERM_COUNT_SQL),
    (analysis.pct_international_job, analytics.PCT_INTERNATIONAL_SQL),
    (analysis.average_scores_job, analytics.AVERAGE_SCORES_SQL),
    (analysis.american_gpa_job, analytics.AMERICAN_GPA_SQL),
    (analysis.pct_accepted_job, analytics.PCT_ACCEPTED_SQL),
    (analysis.accepted_gpa_job, analytics.ACCEPTED_GPA_SQL),
    (analysis.program_entries_job, analytics.PROGRAM_ENTRIES_SQL),
    (analysis.target_acceptances_job, analytics.TARGET_ACCEPTANCES_SQL),
    (analysis.target_acceptances_std_job, analytics.TARGET_ACCEPTANCES_STD_SQL),
    (analysis.invalid_gre_aw_job, analytics.INVALID_GRE_AW_SQL),
    (analysis.invalid_gre_job, analytics.INVALID_GRE_SQL),
    (analysis.high_water_mark_job, analytics.HIGH_WATER_MARK_SQL),
    (analysis.analysis_report_job, analytics.ANALYSIS_REPORT_SQL),
    (analysis.analysis_report_broad_job, analytics.ANALYSIS_REPORT_BROAD_SQL),
    (analysis.report_by_term_job, analytics.REPORT_BY_TERM_SQL),
    (analysis.term_trend_job, analytics.TERM_TREND_SQL),
    (analysis.analysis_report_long_job, analytics.ANALYSIS_REPORT_LONG_SQL),
]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data, job, sql):
    folder = tables(data)
    assert rows_of(job(spark, folder)) == duck_rows(folder, sql)


def _row(p_id, term="Fall 2026", status="Accepted", origin="American", gpa=3.5, gre=320.0,
         gre_v=160.0, gre_aw=4.0, degree="PhD", program="Computer Science",
         university="Stanford University", date=dt.date(2026, 3, 1), std_prog=None, std_uni=None):
    return (p_id, program, university, None, date, f"u/{p_id}", status, term, origin,
            gpa, gre, gre_v, gre_aw, degree, std_prog, std_uni)


def test_empty_store_gives_zero_counts_and_null_means(spark):
    report = analytics.analysis_report(spark.createDataFrame([], APPLICANTS)).first().asDict()
    for k, v in report.items():
        if k in ("term_count", "program_entries", "target_acceptances", "target_acceptances_std",
                 "invalid_gre_aw", "invalid_gre"):
            assert v == 0, k
        else:
            assert v is None, k
    long_form = analytics.analysis_report_long(analytics.analysis_report(spark.createDataFrame([], APPLICANTS)))
    assert long_form.count() == 14


def test_percentage_is_exact_half_up(spark):
    # 201 International of 20000 stated origins is 1.005% -> 1.01 (a double division gives 1.0).
    rows = [_row(i, origin="International" if i < 201 else "American") for i in range(20000)]
    df = spark.createDataFrame(rows, APPLICANTS)
    assert analytics.pct_international(df).first()[0] == 1.01


def test_sentinel_and_null_scores_are_both_absent(spark):
    rows = [
        _row(1, gpa=-1.0, gre=-1.0, gre_v=-1.0, gre_aw=-1.0),
        _row(2, gpa=None, gre=None, gre_v=None, gre_aw=None),
        _row(3, gpa=0.0, gre=0.0, gre_v=0.0, gre_aw=0.0),
        _row(4, gpa=4.0, gre=340.0, gre_v=170.0, gre_aw=6.0),
        _row(5, gpa=4.2, gre=341.0, gre_v=170.0, gre_aw=6.5),
    ]
    r = analytics.analysis_report(spark.createDataFrame(rows, APPLICANTS)).first()
    assert r.avg_gpa == pytest.approx(4.1)
    assert r.avg_gre == pytest.approx(340.5)
    assert r.avg_gre_aw == pytest.approx((0 + 6 + 6.5) / 3)
    assert r.invalid_gre == 1 and r.invalid_gre_aw == 1


def test_terms_and_years_are_separate(spark):
    rows = [
        _row(1, term="Fall 2026", status="Accepted"),
        _row(2, term="Fall 2026", status="Rejected"),
        _row(3, term="Fall 2026", status="Rejected"),
        _row(4, term="Spring 2026", status="Accepted"),
        _row(5, term="fall 2026", status="Accepted"),
        _row(6, term="Fall 2027", status="Accepted", date=dt.date(2025, 12, 31)),
        _row(7, term="Fall 2025", university="RMIT University", std_prog="Computer Science", std_uni="MIT"),
        _row(8, term="Fall 2025", university="None", std_prog="None", std_uni="None"),
    ]
    df = spark.createDataFrame(rows, APPLICANTS)
    assert analytics.pct_accepted(df).first()[0] == 33.33
    assert analytics.pct_accepted(df, "Spring 2026").first()[0] == 100.0
    assert analytics.pct_accepted(df, "Winter 2030").first()[0] is None
    assert analytics.term_count(df).first()[0] == 3
    # Row 6 was added in 2025 and does not count; RMIT University matches MIT by substring.
    assert analytics.target_acceptances(df).first()[0] == 4
    assert analytics.target_acceptances_std(df).first()[0] == 1
    by_term = {r.term: r for r in analytics.report_by_term(df).collect()}
    assert by_term["Fall 2026"].pct_accepted == analytics.pct_accepted(df).first()[0]
    assert by_term["fall 2026"].entries == 1
