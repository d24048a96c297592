"""Score ranges, linked applicants, decision words and standard names, on small stores made up for the tests."""

from __future__ import annotations

import pytest
from table_helpers import duck_rows, rows_of, tables

from admitlake.operators import admissions
from admitlake.operators import standardize as S
from admitlake.plans.admissions import decision_words_job


def test_score_ranges_are_scores_that_occur(spark):
    rows = [("U", "P", "PhD", "Accepted", gpa, gre) for gpa, gre in [(3.0, 341.0), (3.2, 340.0), (3.4, -1.0), (3.9, None), (0.0, 300.0), (None, 0.0)]]
    rows += [("U", "P", "PhD", "Rejected", None, None), ("U", "P", None, "Rejected", 2.0, None), ("U", "P", "PhD", "Interview", 4.0, 320.0)]
    named = spark.createDataFrame(rows, "university_std string, program_std string, degree string, status string, gpa double, gre double")
    assert rows_of(admissions.admitted_score_ranges(named)) == sorted([
        ("U", "P", "PhD", "Accepted", 6, 4, 3.0, 3.2, 3.4, 2, 300.0, 300.0, 340.0),
        ("U", "P", "PhD", "Rejected", 1, 0, None, None, None, 0, None, None, None),
        ("U", "P", None, "Rejected", 1, 1, 2.0, 2.0, 2.0, 0, None, None, None),
    ], key=repr)


def test_entries_of_one_person_are_linked(spark):
    scores = (3.5, 320.0, 160.0, 4.0)
    rows = [
        (5, *scores, "PhD", None, "American", "Accepted", "B"), (3, *scores, "PhD", "None", "American", "Rejected", "B"),
        (9, *scores, "PhD", None, "American", "Rejected", "A"), (7, *scores, "PhD", "Fall 2025", "American", "Interview", "A"),
        (1, 3.5, None, 160.0, 4.0, "PhD", None, "American", "Accepted", "A"), (2, 3.5, -1.0, 160.0, 4.0, "PhD", None, "American", "Accepted", "A"),
    ]
    named = spark.createDataFrame(rows, "p_id long, gpa double, gre double, gre_v double, gre_aw double, degree string, term string,"
                                        " us_or_international string, status string, university_std string")
    assert rows_of(admissions.link_applicants(named)) == [(3, 3, ["A", "B"], ["B"], ["A", "B"]), (7, 1, ["A"], [], [])]


@pytest.mark.parametrize("size", ["odd", "sf0.001"])
def test_decision_words_match_their_sql(spark, size):
    assert rows_of(decision_words_job(spark, tables(size))) == duck_rows(tables(size), admissions.DECISION_WORDS_SQL)


def test_decision_words_of_an_empty_store(spark):
    assert admissions.decision_words(spark.createDataFrame([], "status string, comments string")).count() == 0


def test_standard_names_of_stored_spellings(spark):
    vocab = spark.createDataFrame([("program", "Computer Science"), ("university", "McGill University")], "vocab string, name string")
    stored = [(1, "computer science", "MCGILL UNIVERSITY"), (2, "Computer Sciense", "Mcgill Universty"), (3, None, "None"), (4, "Basket weaving", "Nowhere Of College")]
    named = S.with_standard_names(spark.createDataFrame(stored, "p_id long, program string, university string"), S.NameMapping(spark, vocab), "program", "university")
    assert rows_of(named.select("p_id", "program_std", "university_std")) == [
        (1, "Computer Science", "McGill University"), (2, "Computer Science", "McGill University"),
        (3, "", "Unknown"), (4, "Basket Weaving", "Nowhere of College"),
    ]
