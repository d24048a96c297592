"""Admission statistics over the typed store.

Every statistic is a conditional aggregate (``count(when(p))`` or
``avg(when(p, x))``), so the full report is ONE scan and ONE aggregation:
each task pre-aggregates its split and a single tiny final aggregate merges
the partials. The single-statistic queries reuse the same expressions.

Scores of -1.0 (the sentinel form) and NULL both mean "absent"; every score
predicate here rejects both. Percentages are exact half-up roundings to two
decimals computed in integer arithmetic; means are not rounded.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = [
    "term_count",
    "pct_international",
    "avg_gpa",
    "avg_gre",
    "avg_gre_v",
    "avg_gre_aw",
    "american_gpa",
    "pct_accepted",
    "accepted_gpa",
    "program_entries",
    "target_acceptances",
    "target_acceptances_std",
    "invalid_gre_aw",
    "invalid_gre",
]

# The universities of the doctoral-acceptance statistic, matched as
# case-sensitive substrings of the university name.
DEFAULT_TARGET_UNIVERSITIES = (
    "Georgetown University",
    "Massachusetts Institute of Technology",
    "MIT",
    "Stanford University",
    "Carnegie Mellon",
)


@dataclass(frozen=True)
class ReportParams:
    """Parameters of the admission statistics.

    ``None`` for ``entries_degree``, ``target_degree``, ``target_status``,
    ``american_term`` or ``accepted_status`` drops that condition; the broad
    report is the default report with those five unset.
    """

    term: str = "Fall 2026"
    year: int = 2026
    program_text: str = "Computer Science"
    entries_university: str = "Johns Hopkins"
    entries_degree: str | None = "Masters"
    target_degree: str | None = "PhD"
    target_status: str | None = "Accepted"
    target_universities: tuple[str, ...] = field(default=DEFAULT_TARGET_UNIVERSITIES)
    american_term: str | None = "Fall 2026"
    accepted_status: str | None = "Accepted"
    gre_max: float = 340.0
    gre_aw_max: float = 6.0

    def broad(self) -> ReportParams:
        """The earlier, looser forms of five statistics."""
        return replace(
            self,
            entries_degree=None,
            target_degree=None,
            target_status=None,
            american_term=None,
            accepted_status=None,
        )


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def exact_percent(n: Column, d: Column) -> Column:
    """100 n / d rounded half up to two decimals, exactly; NULL when d is 0."""
    num = n.cast("long") * F.lit(20000) + d
    den = d.cast("long") * F.lit(2)
    # (num - num mod den) is a multiple of den, so this division is exact.
    hundredths = ((num - F.pmod(num, den)) / den).cast("long")
    return F.when(d == 0, F.lit(None).cast("double")).otherwise(hundredths / F.lit(100.0))


def _all(*conds: Column | None) -> Column:
    out = F.lit(True)
    for c in conds:
        if c is not None:
            out = out & c
    return out


def _eq_opt(col: str, value: str | None) -> Column | None:
    return None if value is None else (F.col(col) == F.lit(value))


def _any_contains(col: str, texts: tuple[str, ...]) -> Column:
    out = F.lit(False)
    for t in texts:
        out = out | F.col(col).contains(t)
    return out


def _year_range(col: str, year: int) -> Column:
    # A half-open date range (not year(col) = n) so Parquet can skip row groups.
    return (F.col(col) >= F.lit(f"{year:04d}-01-01").cast("date")) & (
        F.col(col) < F.lit(f"{year + 1:04d}-01-01").cast("date")
    )


def measured_values(p: ReportParams) -> dict[str, Column]:
    """For every mean of the report the value that a row adds to it, NULL if none."""
    gpa_pos = F.col("gpa") > 0
    american = _all(F.col("us_or_international") == F.lit("American"), _eq_opt("term", p.american_term), gpa_pos)
    accepted = _all(F.col("term") == F.lit(p.term), _eq_opt("status", p.accepted_status), gpa_pos)
    return {
        "avg_gpa": F.when(gpa_pos, F.col("gpa")),
        "avg_gre": F.when(F.col("gre") > 0, F.col("gre")),
        "avg_gre_v": F.when(F.col("gre_v") > 0, F.col("gre_v")),
        "avg_gre_aw": F.when(F.col("gre_aw") >= 0, F.col("gre_aw")),
        "american_gpa": F.when(american, F.col("gpa")),
        "accepted_gpa": F.when(accepted, F.col("gpa")),
    }


def counted_rows(p: ReportParams) -> dict[str, Column]:
    """The condition of every count of the report, and of the parts and wholes of its percentages."""
    term = F.col("term") == F.lit(p.term)
    targets = _all(
        _year_range("date_added", p.year),
        _eq_opt("degree", p.target_degree),
        _eq_opt("status", p.target_status),
    )
    return {
        "term_count": term,
        "international": F.col("us_or_international") == F.lit("International"),
        "with_origin": F.col("us_or_international").isNotNull(),
        "term_accepted": term & (F.col("status") == F.lit("Accepted")),
        "program_entries": _all(
            _eq_opt("degree", p.entries_degree),
            F.col("program").contains(p.program_text),
            F.col("university").contains(p.entries_university),
        ),
        "target_acceptances": targets
        & F.col("program").contains(p.program_text)
        & _any_contains("university", p.target_universities),
        "target_acceptances_std": targets
        & F.col("llm_generated_program").contains(p.program_text)
        & _any_contains("llm_generated_university", p.target_universities),
        "invalid_gre_aw": F.col("gre_aw") > F.lit(p.gre_aw_max),
        "invalid_gre": F.col("gre") > F.lit(p.gre_max),
    }


# The percentages of the report: part and whole.
PERCENTAGES = {"pct_international": ("international", "with_origin"), "pct_accepted": ("term_accepted", "term_count")}


def statistic_columns(p: ReportParams) -> dict[str, Column]:
    """Aggregate expressions of all fourteen statistics, by column name."""
    counts = {name: _count(condition) for name, condition in counted_rows(p).items()}
    return (
        counts
        | {name: F.avg(value) for name, value in measured_values(p).items()}
        | {name: exact_percent(counts[part], counts[whole]) for name, (part, whole) in PERCENTAGES.items()}
    )


def report_sums(p: ReportParams) -> list[Column]:
    """Sums and counts that can be added up over parts of the store; ``report_of_sums`` gives the report."""
    counts = [_count(condition).alias(name) for name, condition in counted_rows(p).items()]
    values = measured_values(p)
    return counts + [F.sum(v).alias(f"{n}_sum") for n, v in values.items()] + [F.count(v).alias(f"{n}_n") for n, v in values.items()]


def report_of_sums(parts: DataFrame, p: ReportParams) -> DataFrame:
    """The report from the sums of any number of parts."""
    total = parts.agg(*[F.sum(c).alias(c) for c in parts.columns])
    counts = {name: F.coalesce(F.col(name), F.lit(0)) for name in counted_rows(p)}
    columns = counts | {n: F.when(F.col(f"{n}_n") > 0, F.col(f"{n}_sum") / F.col(f"{n}_n")) for n in measured_values(p)}
    columns |= {name: exact_percent(counts[part], counts[whole]) for name, (part, whole) in PERCENTAGES.items()}
    return total.select(*[columns[name].alias(name) for name in REPORT_COLUMNS])


def _single(applicants: DataFrame, names: list[str], p: ReportParams) -> DataFrame:
    cols = statistic_columns(p)
    return applicants.agg(*[cols[n].alias(n) for n in names])


def analysis_report(applicants: DataFrame, params: ReportParams | None = None) -> DataFrame:
    """All fourteen statistics in one row, from one scan and one aggregate."""
    return _single(applicants, REPORT_COLUMNS, params or ReportParams())


def analysis_report_broad(applicants: DataFrame, params: ReportParams | None = None) -> DataFrame:
    """The report with the earlier, looser forms of five statistics."""
    return analysis_report(applicants, (params or ReportParams()).broad())


def analysis_report_long(report: DataFrame) -> DataFrame:
    """One row per statistic (question, value) of a one-row report."""
    as_double = report.select(*[F.col(c).cast("double").alias(c) for c in REPORT_COLUMNS])
    return as_double.unpivot([], REPORT_COLUMNS, "question", "value")


def term_count(applicants: DataFrame, term: str = "Fall 2026") -> DataFrame:
    """Entries stored for one term (exact match)."""
    return _single(applicants, ["term_count"], ReportParams(term=term))


def pct_international(applicants: DataFrame) -> DataFrame:
    """International entries as a percentage of entries stating an origin."""
    return _single(applicants, ["pct_international"], ReportParams())


def average_scores(applicants: DataFrame) -> DataFrame:
    """Means of the four scores over the entries reporting each."""
    return _single(applicants, ["avg_gpa", "avg_gre", "avg_gre_v", "avg_gre_aw"], ReportParams())


def american_gpa(applicants: DataFrame, term: str = "Fall 2026") -> DataFrame:
    """Mean positive GPA of American applicants for one term."""
    return _single(applicants, ["american_gpa"], ReportParams(term=term, american_term=term))


def pct_accepted(applicants: DataFrame, term: str = "Fall 2026") -> DataFrame:
    """Accepted entries as a percentage of one term's entries."""
    return _single(applicants, ["pct_accepted"], ReportParams(term=term))


def accepted_gpa(applicants: DataFrame, term: str = "Fall 2026") -> DataFrame:
    """Mean positive GPA of accepted applicants for one term."""
    return _single(applicants, ["accepted_gpa"], ReportParams(term=term))


def program_entries(
    applicants: DataFrame,
    program_text: str = "Computer Science",
    university_text: str = "Johns Hopkins",
    degree: str | None = "Masters",
) -> DataFrame:
    """Entries of a degree whose program and university contain the texts."""
    p = ReportParams(program_text=program_text, entries_university=university_text, entries_degree=degree)
    return _single(applicants, ["program_entries"], p)


def target_acceptances(applicants: DataFrame, params: ReportParams | None = None) -> DataFrame:
    """Doctoral acceptances added in one year at any of the target universities."""
    return _single(applicants, ["target_acceptances"], params or ReportParams())


def target_acceptances_std(applicants: DataFrame, params: ReportParams | None = None) -> DataFrame:
    """The doctoral acceptances counted on the generated standard names."""
    return _single(applicants, ["target_acceptances_std"], params or ReportParams())


def invalid_gre_aw(applicants: DataFrame, maximum: float = 6.0) -> DataFrame:
    """Entries whose writing score is above its maximum."""
    return _single(applicants, ["invalid_gre_aw"], ReportParams(gre_aw_max=maximum))


def invalid_gre(applicants: DataFrame, maximum: float = 340.0) -> DataFrame:
    """Entries whose GRE total is above its maximum."""
    return _single(applicants, ["invalid_gre"], ReportParams(gre_max=maximum))


def report_by_term(applicants: DataFrame) -> DataFrame:
    """Term-dependent statistics for every term at once.

    One grouped aggregate; map-side partial aggregation means a term holding
    most rows still shuffles one partial row per task.
    """
    gpa_pos = F.col("gpa") > 0
    accepted = F.col("status") == F.lit("Accepted")
    return applicants.groupBy("term").agg(
        F.count(F.lit(1)).alias("entries"),
        exact_percent(_count(accepted), F.count(F.lit(1))).alias("pct_accepted"),
        F.avg(F.when(accepted & gpa_pos, F.col("gpa"))).alias("accepted_gpa"),
        F.avg(
            F.when((F.col("us_or_international") == F.lit("American")) & gpa_pos, F.col("gpa"))
        ).alias("american_gpa"),
    )


def high_water_mark(applicants: DataFrame) -> DataFrame:
    """The largest stored id (NULL for an empty store)."""
    return applicants.agg(F.max("p_id").alias("max_id"))


# Reference SQL (DuckDB dialect) over a view named applicants, stating what
# the queries above return with default parameters.
_PCT = "CASE WHEN {d} = 0 THEN NULL ELSE ((20000 * {n} + {d}) // (2 * {d})) / 100.0 END"
_TARGETS = (
    "(contains({u}, 'Georgetown University') OR contains({u}, 'Massachusetts Institute of Technology')"
    " OR contains({u}, 'MIT') OR contains({u}, 'Stanford University') OR contains({u}, 'Carnegie Mellon'))"
)
_IN_2026 = "date_added >= DATE '2026-01-01' AND date_added < DATE '2027-01-01'"

TERM_COUNT_SQL = "SELECT count(*) FILTER (WHERE term = 'Fall 2026') AS term_count FROM applicants"
PCT_INTERNATIONAL_SQL = (
    "SELECT "
    + _PCT.format(
        n="count(*) FILTER (WHERE us_or_international = 'International')",
        d="count(us_or_international)",
    )
    + " AS pct_international FROM applicants"
)
AVERAGE_SCORES_SQL = (
    "SELECT avg(gpa) FILTER (WHERE gpa > 0) AS avg_gpa, avg(gre) FILTER (WHERE gre > 0) AS avg_gre,"
    " avg(gre_v) FILTER (WHERE gre_v > 0) AS avg_gre_v, avg(gre_aw) FILTER (WHERE gre_aw >= 0) AS avg_gre_aw"
    " FROM applicants"
)
AMERICAN_GPA_SQL = (
    "SELECT avg(gpa) FILTER (WHERE us_or_international = 'American' AND term = 'Fall 2026' AND gpa > 0)"
    " AS american_gpa FROM applicants"
)
PCT_ACCEPTED_SQL = (
    "SELECT "
    + _PCT.format(
        n="count(*) FILTER (WHERE term = 'Fall 2026' AND status = 'Accepted')",
        d="count(*) FILTER (WHERE term = 'Fall 2026')",
    )
    + " AS pct_accepted FROM applicants"
)
ACCEPTED_GPA_SQL = (
    "SELECT avg(gpa) FILTER (WHERE term = 'Fall 2026' AND status = 'Accepted' AND gpa > 0)"
    " AS accepted_gpa FROM applicants"
)
PROGRAM_ENTRIES_SQL = (
    "SELECT count(*) FILTER (WHERE degree = 'Masters' AND contains(program, 'Computer Science')"
    " AND contains(university, 'Johns Hopkins')) AS program_entries FROM applicants"
)
TARGET_ACCEPTANCES_SQL = (
    f"SELECT count(*) FILTER (WHERE {_IN_2026} AND degree = 'PhD' AND status = 'Accepted'"
    f" AND contains(program, 'Computer Science') AND {_TARGETS.format(u='university')})"
    " AS target_acceptances FROM applicants"
)
TARGET_ACCEPTANCES_STD_SQL = (
    f"SELECT count(*) FILTER (WHERE {_IN_2026} AND degree = 'PhD' AND status = 'Accepted'"
    " AND contains(llm_generated_program, 'Computer Science')"
    f" AND {_TARGETS.format(u='llm_generated_university')}) AS target_acceptances_std FROM applicants"
)
INVALID_GRE_AW_SQL = "SELECT count(*) FILTER (WHERE gre_aw > 6) AS invalid_gre_aw FROM applicants"
INVALID_GRE_SQL = "SELECT count(*) FILTER (WHERE gre > 340) AS invalid_gre FROM applicants"
HIGH_WATER_MARK_SQL = "SELECT max(p_id) AS max_id FROM applicants"


def _report_sql(broad: bool) -> str:
    american = "us_or_international = 'American' AND gpa > 0"
    accepted = "term = 'Fall 2026' AND gpa > 0"
    entries = "contains(program, 'Computer Science') AND contains(university, 'Johns Hopkins')"
    target = f"{_IN_2026} AND contains(program, 'Computer Science') AND {_TARGETS.format(u='university')}"
    target_std = (
        f"{_IN_2026} AND contains(llm_generated_program, 'Computer Science')"
        f" AND {_TARGETS.format(u='llm_generated_university')}"
    )
    if not broad:
        american += " AND term = 'Fall 2026'"
        accepted += " AND status = 'Accepted'"
        entries += " AND degree = 'Masters'"
        target += " AND degree = 'PhD' AND status = 'Accepted'"
        target_std += " AND degree = 'PhD' AND status = 'Accepted'"
    return (
        "SELECT count(*) FILTER (WHERE term = 'Fall 2026') AS term_count, "
        + _PCT.format(
            n="count(*) FILTER (WHERE us_or_international = 'International')",
            d="count(us_or_international)",
        )
        + " AS pct_international,"
        " avg(gpa) FILTER (WHERE gpa > 0) AS avg_gpa, avg(gre) FILTER (WHERE gre > 0) AS avg_gre,"
        " avg(gre_v) FILTER (WHERE gre_v > 0) AS avg_gre_v, avg(gre_aw) FILTER (WHERE gre_aw >= 0) AS avg_gre_aw,"
        f" avg(gpa) FILTER (WHERE {american}) AS american_gpa, "
        + _PCT.format(
            n="count(*) FILTER (WHERE term = 'Fall 2026' AND status = 'Accepted')",
            d="count(*) FILTER (WHERE term = 'Fall 2026')",
        )
        + f" AS pct_accepted, avg(gpa) FILTER (WHERE {accepted}) AS accepted_gpa,"
        f" count(*) FILTER (WHERE {entries}) AS program_entries,"
        f" count(*) FILTER (WHERE {target}) AS target_acceptances,"
        f" count(*) FILTER (WHERE {target_std}) AS target_acceptances_std,"
        " count(*) FILTER (WHERE gre_aw > 6) AS invalid_gre_aw,"
        " count(*) FILTER (WHERE gre > 340) AS invalid_gre FROM applicants"
    )


ANALYSIS_REPORT_SQL = _report_sql(broad=False)
ANALYSIS_REPORT_BROAD_SQL = _report_sql(broad=True)

REPORT_BY_TERM_SQL = (
    "SELECT term, count(*) AS entries, "
    + _PCT.format(n="count(*) FILTER (WHERE status = 'Accepted')", d="count(*)")
    + " AS pct_accepted, avg(gpa) FILTER (WHERE status = 'Accepted' AND gpa > 0) AS accepted_gpa,"
    " avg(gpa) FILTER (WHERE us_or_international = 'American' AND gpa > 0) AS american_gpa"
    " FROM applicants GROUP BY term"
)


def acceptance_by_university(named: DataFrame) -> DataFrame:
    """Entries, acceptances, acceptance percentage and accepted GPA per standard university name.

    ``named`` carries ``university_std`` beside the store columns. One
    grouped aggregate: a university holding a large share of the rows still
    shuffles only one partial row per task.
    """
    accepted = F.col("status") == F.lit("Accepted")
    return named.groupBy("university_std").agg(
        F.count(F.lit(1)).alias("entries"),
        _count(accepted).alias("accepted"),
        exact_percent(_count(accepted), F.count(F.lit(1))).alias("pct_accepted"),
        F.avg(F.when(accepted & (F.col("gpa") > 0), F.col("gpa"))).alias("accepted_gpa"),
    )


def term_trend(applicants: DataFrame) -> DataFrame:
    """Per term and month added: entries, acceptances and acceptance percentage.

    Shows how a term's results arrive over time. One grouped aggregate with
    map-side partial aggregation; rows without a date added form their own
    month group (NULL).
    """
    accepted = F.col("status") == F.lit("Accepted")
    month = F.date_trunc("month", F.col("date_added")).cast("date")
    return applicants.groupBy("term", month.alias("month")).agg(
        F.count(F.lit(1)).alias("entries"),
        _count(accepted).alias("accepted"),
        exact_percent(_count(accepted), F.count(F.lit(1))).alias("pct_accepted"),
    )


TERM_TREND_SQL = (
    "SELECT term, CAST(date_trunc('month', date_added) AS DATE) AS month, count(*) AS entries,"
    " count(*) FILTER (WHERE status = 'Accepted') AS accepted, "
    + _PCT.format(n="count(*) FILTER (WHERE status = 'Accepted')", d="count(*)")
    + " AS pct_accepted FROM applicants GROUP BY ALL"
)

ANALYSIS_REPORT_LONG_SQL = (
    f"WITH report AS ({ANALYSIS_REPORT_SQL}) "
    + " UNION ALL ".join(f"SELECT '{c}' AS question, CAST({c} AS DOUBLE) AS value FROM report" for c in REPORT_COLUMNS)
)
