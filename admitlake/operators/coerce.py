"""Typing raw records for the store.

Raw records carry every field as text, with the text ``None`` for absent
values. Typing turns the four scores into doubles, parses the date added and
renames the fields to the 16 store columns. A record that cannot be typed is
not silently dropped: ``type_records`` attaches the first reason and the
offending value, so callers either keep the good rows, fail the batch, or
write the rejects to a quarantine beside the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.functions.text import DATE_ADDED_PATTERN, PLAIN_DECIMAL, none_to_null, strip_ws
from admitlake.schemas import APPLICANT_COLUMNS, RAW_FIELDS

# Raw score field -> store column.
SCORE_FIELDS = [("gpa", "gpa"), ("gre", "gre"), ("grev", "gre_v"), ("greaw", "gre_aw")]

REASON_MISSING_ID = "missing id"
REASON_BAD_DATE = "bad date"
REASON_BAD_SCORE = "bad score"
REASON_AMBIGUOUS_ID = "ambiguous id"


class BadRecordError(RuntimeError):
    """A batch holds records that cannot be typed for the store."""


def _absent(raw: Column) -> Column:
    return raw.isNull() | (raw == F.lit("None"))


def score_is_bad(raw: Column) -> Column:
    """True when a raw score is present but not a plain decimal literal."""
    return ~_absent(raw) & ~raw.rlike(PLAIN_DECIMAL)


def cast_score(raw: Column, missing: str = "null") -> Column:
    """A raw score as a double; absent or malformed values give NULL.

    With ``missing="sentinel"`` absent values give -1.0 instead.
    """
    value = F.when(raw.rlike(PLAIN_DECIMAL), strip_ws(raw).try_cast("double"))
    if missing == "sentinel":
        value = F.when(_absent(raw), F.lit(-1.0)).otherwise(value)
    return value


def parse_date_added(raw: Column) -> Column:
    """``Mon D, YYYY`` (three-letter English month, one- or two-digit day) as a date."""
    return F.when(raw.rlike(DATE_ADDED_PATTERN), F.try_to_date(raw, "MMM d, yyyy"))


def cast_scores(records: DataFrame) -> DataFrame:
    """The four scores as doubles and the number of malformed ones per record."""
    n_bad = sum((score_is_bad(F.col(raw)).cast("int") for raw, _ in SCORE_FIELDS), F.lit(0))
    return records.select(
        "id",
        *[cast_score(F.col(raw)).alias(col) for raw, col in SCORE_FIELDS],
        n_bad.cast("int").alias("n_bad"),
    )


def parse_dates(records: DataFrame) -> DataFrame:
    """Each record's raw date-added text beside the parsed date."""
    return records.select(
        "id",
        F.col("date_added").alias("date_added_raw"),
        parse_date_added(F.col("date_added")).alias("date_added"),
    )


def _first_bad_score() -> Column:
    out = None
    for raw, _ in SCORE_FIELDS:
        out = (F.when if out is None else out.when)(score_is_bad(F.col(raw)), F.col(raw))
    return out


def type_records(records: DataFrame, missing: str = "null", keep: list[str] | None = None) -> DataFrame:
    """Typed store columns plus ``reason`` and ``value`` (NULL when typing succeeded).

    Reasons in order of precedence: missing id, bad date (value: the raw
    date), bad score (value: the first malformed score in the order gpa, gre,
    grev, greaw). Other raw fields are kept with a ``raw_`` prefix so that
    rejects can be quarantined whole; columns named in ``keep`` pass through.
    """
    date = parse_date_added(F.col("date_added"))
    any_bad_score = F.lit(False)
    for raw, _ in SCORE_FIELDS:
        any_bad_score = any_bad_score | score_is_bad(F.col(raw))
    reason = (
        F.when(F.col("id").isNull(), F.lit(REASON_MISSING_ID))
        .when(date.isNull(), F.lit(REASON_BAD_DATE))
        .when(any_bad_score, F.lit(REASON_BAD_SCORE))
    )
    value = (
        F.when(F.col("id").isNull(), F.lit(None).cast("string"))
        .when(date.isNull(), F.col("date_added"))
        .when(any_bad_score, _first_bad_score())
    )

    def text(name: str) -> Column:
        c = F.col(name)
        if missing == "sentinel":
            return F.coalesce(c, F.lit("None"))
        return none_to_null(c)

    typed = {
        "p_id": F.col("id"),
        "program": text("program"),
        "university": text("university"),
        "comments": text("comments"),
        "date_added": date,
        "url": text("url"),
        "status": text("status"),
        "term": text("term"),
        "us_or_international": F.col("us_international"),
        "gpa": cast_score(F.col("gpa"), missing),
        "gre": cast_score(F.col("gre"), missing),
        "gre_v": cast_score(F.col("grev"), missing),
        "gre_aw": cast_score(F.col("greaw"), missing),
        "degree": text("degree"),
        "llm_generated_program": text("llm_generated_program"),
        "llm_generated_university": text("llm_generated_university"),
    }
    return records.select(
        *[typed[c].alias(c) for c in APPLICANT_COLUMNS],
        reason.alias("reason"),
        value.alias("value"),
        *[F.col(f).alias(f"raw_{f}") for f in RAW_FIELDS],
        *[F.col(c) for c in (keep or [])],
    )


def to_applicants(records: DataFrame, missing: str = "null", on_error: str = "drop") -> DataFrame:
    """Raw records renamed and typed to the 16 store columns.

    ``on_error``: ``drop`` keeps only records that type without error;
    ``fail`` raises ``BadRecordError`` if any record cannot be typed (one
    extra pass over the batch).
    """
    typed = type_records(records, missing)
    if on_error == "fail":
        n_bad = typed.where(F.col("reason").isNotNull()).count()
        if n_bad:
            raise BadRecordError(f"{n_bad} records cannot be typed for the store")
    elif on_error != "drop":
        raise ValueError(f"unknown on_error {on_error!r}; use 'drop' or 'fail'")
    return typed.where(F.col("reason").isNull()).select(*APPLICANT_COLUMNS)


def rejected_records(typed: DataFrame) -> DataFrame:
    """The quarantine form of typed records that failed: raw fields plus reason and value."""
    return typed.where(F.col("reason").isNotNull()).select(
        *[F.col(f"raw_{f}").alias(f) for f in RAW_FIELDS], "reason", "value"
    )


def reject_bad_records(records: DataFrame) -> DataFrame:
    """Records that cannot be typed, each with the first reason and offending value."""
    return rejected_records(type_records(records)).select("id", "reason", "value")


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Ids occurring in two or more records, with row and distinct-version counts.

    Exact repeats collapse in the map-side partial aggregate of the first
    grouping, so a much-repeated record costs one shuffled row per task.
    """
    versions = records.where(F.col("id").isNotNull()).groupBy(*RAW_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("id")
        .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") > 1)
    )


def split_unambiguous(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one record per unambiguous id, quarantined records with reasons).

    Records without an id, and every record of an id that has two or more
    different versions, go to the quarantine; identical repeats count once.
    """
    with_id = records.where(F.col("id").isNotNull())
    versions = with_id.groupBy(*RAW_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    ambiguous = versions.groupBy("id").agg(F.count(F.lit(1)).alias("_v")).where(F.col("_v") > 1).select("id")
    single = versions.join(ambiguous, "id", "left_anti").select(*RAW_FIELDS)
    quarantined = (
        with_id.join(ambiguous, "id", "left_semi")
        .select(*RAW_FIELDS, F.lit(REASON_AMBIGUOUS_ID).alias("reason"), F.lit(None).cast("string").alias("value"))
        .unionByName(
            records.where(F.col("id").isNull()).select(
                *RAW_FIELDS, F.lit(REASON_MISSING_ID).alias("reason"), F.lit(None).cast("string").alias("value")
            )
        )
    )
    return single, quarantined


# Reference SQL (DuckDB dialect) over a view named result_records, stating
# what the typing queries return.
_DECIMAL_RE = r"'^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$'"
_DATE_RE = "'^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) [0-9]{1,2}, [0-9]{4}$'"


def _score_sql(raw: str) -> str:
    return (
        f"CASE WHEN {raw} IS NULL OR {raw} = 'None' THEN NULL"
        f" WHEN regexp_matches({raw}, {_DECIMAL_RE}) THEN CAST(trim({raw}) AS DOUBLE) END"
    )


def _bad_sql(raw: str) -> str:
    return f"({raw} IS NOT NULL AND {raw} <> 'None' AND NOT regexp_matches({raw}, {_DECIMAL_RE}))"


_DATE_SQL = (
    f"CASE WHEN regexp_matches(date_added, {_DATE_RE}) THEN CAST(try_strptime(date_added, '%b %d, %Y') AS DATE) END"
)

CAST_SCORES_SQL = (
    f"SELECT id, {_score_sql('gpa')} AS gpa, {_score_sql('gre')} AS gre, {_score_sql('grev')} AS gre_v,"
    f" {_score_sql('greaw')} AS gre_aw, CAST({_bad_sql('gpa')} AS INT) + CAST({_bad_sql('gre')} AS INT)"
    f" + CAST({_bad_sql('grev')} AS INT) + CAST({_bad_sql('greaw')} AS INT) AS n_bad FROM result_records"
)

PARSE_DATE_ADDED_SQL = f"SELECT id, date_added AS date_added_raw, {_DATE_SQL} AS date_added FROM result_records"

_ANY_BAD = f"({_bad_sql('gpa')} OR {_bad_sql('gre')} OR {_bad_sql('grev')} OR {_bad_sql('greaw')})"


def _text_sql(c: str) -> str:
    return f"CASE WHEN {c} = 'None' THEN NULL ELSE {c} END"


def to_applicants_sql(source: str) -> str:
    """SQL typing the raw records of view ``source`` to the 16 store columns."""
    return (
        f"SELECT id AS p_id, {_text_sql('program')} AS program, {_text_sql('university')} AS university,"
        f" {_text_sql('comments')} AS comments, {_DATE_SQL} AS date_added, {_text_sql('url')} AS url,"
        f" {_text_sql('status')} AS status, {_text_sql('term')} AS term, us_international AS us_or_international,"
        f" {_score_sql('gpa')} AS gpa, {_score_sql('gre')} AS gre, {_score_sql('grev')} AS gre_v,"
        f" {_score_sql('greaw')} AS gre_aw, {_text_sql('degree')} AS degree,"
        f" {_text_sql('llm_generated_program')} AS llm_generated_program,"
        f" {_text_sql('llm_generated_university')} AS llm_generated_university"
        f" FROM {source} WHERE id IS NOT NULL AND ({_DATE_SQL}) IS NOT NULL AND NOT {_ANY_BAD}"
    )


TO_APPLICANTS_SQL = to_applicants_sql("result_records")

# The new store built from the export: ids with one distinct record, typed.
BACKFILL_APPLICANTS_SQL = (
    "WITH versions AS (SELECT DISTINCT * FROM result_records WHERE id IS NOT NULL),"
    " single AS (SELECT * FROM versions WHERE id IN (SELECT id FROM versions GROUP BY id HAVING count(*) = 1))"
    " " + to_applicants_sql("single")
)

REJECT_BAD_RECORDS_SQL = (
    "SELECT id, CASE WHEN id IS NULL THEN 'missing id'"
    f" WHEN ({_DATE_SQL}) IS NULL THEN 'bad date' ELSE 'bad score' END AS reason,"
    f" CASE WHEN id IS NULL THEN NULL WHEN ({_DATE_SQL}) IS NULL THEN date_added"
    f" WHEN {_bad_sql('gpa')} THEN gpa WHEN {_bad_sql('gre')} THEN gre WHEN {_bad_sql('grev')} THEN grev"
    " ELSE greaw END AS value"
    f" FROM result_records WHERE id IS NULL OR ({_DATE_SQL}) IS NULL OR {_ANY_BAD}"
)

FIND_DUPLICATE_KEYS_SQL = (
    "SELECT id, sum(n) AS n_rows, count(*) AS n_versions FROM ("
    f" SELECT {', '.join(RAW_FIELDS)}, count(*) AS n FROM result_records WHERE id IS NOT NULL"
    f" GROUP BY ALL) GROUP BY id HAVING sum(n) > 1"
)
