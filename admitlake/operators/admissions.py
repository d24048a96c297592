"""What stored entries tell applicants: scores that were admitted, results of one person, words of a decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.functions.text import none_to_null, sql_strip, strip_ws

MAX_GRE = 340
DECISIONS = ("Accepted", "Rejected")
_SCORES = ["gpa", "gre", "gre_v", "gre_aw"]


def admitted_score_ranges(named: DataFrame) -> DataFrame:
    """Quartiles of the GPA and GRE scores accepted and rejected, per university, program and degree.

    ``named`` holds store rows with ``program_std`` and ``university_std``. A
    quartile is a score that occurs, the smallest that so many scores do not
    exceed. Scores take few different values, so a group's partial counts stay
    small however many entries it has.
    """
    counted = {
        "gpa": F.when(F.col("gpa") > 0, F.col("gpa")),
        "gre": F.when((F.col("gre") > 0) & (F.col("gre") <= MAX_GRE), F.col("gre")),
    }
    rows = named.where(F.col("status").isin(*DECISIONS)).select(
        F.col("university_std").alias("university"), F.col("program_std").alias("program"), "degree", "status",
        *[c.alias(name) for name, c in counted.items()],
    )
    columns = [F.count(F.lit(1)).alias("entries")]
    for name in counted:
        columns.append(F.count(name).alias(f"n_{name}"))
        columns += [F.expr(f"percentile_disc({q / 4}) within group (order by {name})").alias(f"{name}_q{q}") for q in (1, 2, 3)]
    return rows.groupBy("university", "program", "degree", "status").agg(*columns)


def link_applicants(named: DataFrame) -> DataFrame:
    """The entries that one person posted, with the universities that accepted and rejected them.

    Entries belong together if all four scores, degree, term and origin agree.
    Only entries with all scores take part: fewer fit too many people.
    ``named`` holds store rows with ``university_std``.
    """
    whole = named.where(" and ".join(f"{s} > 0" for s in _SCORES))
    person = [*_SCORES, *[none_to_null(F.col(c)).alias(c) for c in ("degree", "term", "us_or_international")]]

    def universities(which: Column) -> Column:
        return F.sort_array(F.collect_set(F.when(which, F.col("university_std"))))

    return whole.groupBy(*person).agg(
        F.min("p_id").alias("applicant"),
        F.count(F.lit(1)).alias("entries"),
        universities(F.lit(True)).alias("universities"),
        *[universities(F.col("status") == status).alias(status.lower()) for status in DECISIONS],
    ).select("applicant", "entries", "universities", "accepted", "rejected")


def decision_words(applicants: DataFrame) -> DataFrame:
    """How typical each word is of accepted rather than rejected applicants' comments.

    The weight is the difference of the log-odds that a comment holds the word,
    divided by its standard error. A comment counts once per word.
    """
    stated = F.col("status").isin(*DECISIONS) & (F.col("comments") != "None") & (strip_ws(F.col("comments")) != "")
    comments = applicants.where(stated).select("comments", *[(F.col("status") == s).cast("long").alias(s.lower()) for s in DECISIONS])
    totals = comments.agg(F.sum("accepted"), F.sum("rejected")).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("comments"), F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))
    counts = comments.select(F.explode(words).alias("word"), "accepted", "rejected").groupBy("word").agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    held = [F.col(s.lower()) + 0.5 for s in DECISIONS]
    rest = [F.lit(total or 0) - F.col(s.lower()) + 0.5 for s, total in zip(DECISIONS, totals)]
    odds = [F.log(h) - F.log(r) for h, r in zip(held, rest)]
    error = F.sqrt(sum((1 / part for part in (*held, *rest)), F.lit(0.0)))
    return counts.select("word", "accepted", "rejected", ((odds[0] - odds[1]) / error).alias("weight"))


# Reference SQL (DuckDB dialect) over view applicants.
DECISION_WORDS_SQL = rf"""
WITH stated AS (
    SELECT lower(comments) AS text, (status = 'Accepted')::BIGINT AS a, (status = 'Rejected')::BIGINT AS r
    FROM applicants
    WHERE status IN ('Accepted', 'Rejected') AND comments <> 'None' AND {sql_strip('comments')} <> ''
), totals AS (SELECT sum(a) AS na, sum(r) AS nr FROM stated),
words AS (SELECT unnest(list_distinct(regexp_extract_all(text, '\p{{L}}[\p{{L}}\p{{M}}]*'))) AS word, a, r FROM stated),
counts AS (SELECT word, sum(a)::BIGINT AS accepted, sum(r)::BIGINT AS rejected FROM words GROUP BY word)
SELECT word, accepted, rejected,
    (ln((accepted + 0.5) / (na - accepted + 0.5)) - ln((rejected + 0.5) / (nr - rejected + 0.5)))
    / sqrt(1 / (accepted + 0.5) + 1 / (na - accepted + 0.5) + 1 / (rejected + 0.5) + 1 / (nr - rejected + 0.5)) AS weight
FROM counts, totals
"""
