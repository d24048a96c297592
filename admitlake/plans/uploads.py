"""Uploaded records into the store.

People upload records in the form that the listing shows: the program and the
university in one text, dates with whole month names, a decision with its day
and a labelled GPA. Loading names them by the vocabularies, reads these looser
forms and appends every entry that is not stored yet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.functions.text import strip_ws
from admitlake.operators import standardize as S
from admitlake.operators.coerce import type_records
from admitlake.plans.naming import chosen_replies, vocabulary
from admitlake.schemas import APPLICANT_COLUMNS, RAW_FIELDS, RAW_RECORD
from admitlake.session import lookup_join, materialize, new_work_dir, stage_scope
from admitlake.sources.envelope import upload_rows
from admitlake.sources.store import AppendResult, StoreLock, append_keyed, create_table, read_store
from admitlake.sources.tables import read_table

# A month's three letters with or without the rest of its name, then day and year.
_DATE = (
    r"^(?:Added on )?(Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?"
    r"|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?) ([0-9]{1,2}, [0-9]{4})\z"
)
_PLACE = ["payload_id", "pos"]


def short_date(raw: Column) -> Column:
    """An uploaded date in the form of raw records (``Mar 9, 2025``); anything else stays as it is."""
    short = F.concat_ws(" ", F.substring(F.regexp_extract(raw, _DATE, 1), 1, 3), F.regexp_extract(raw, _DATE, 2))
    return F.when(raw.rlike(_DATE), short).otherwise(raw)


def named_uploads(rows: DataFrame, replies: DataFrame, mapping: S.NameMapping) -> DataFrame:
    """Upload rows with program, university and both generated names.

    The program text gives all four, but a university that the row states
    itself comes before the one in the text. Each distinct text and university
    is resolved once, in one similarity search.
    """
    own = strip_ws(F.col("university"))
    rows = rows.withColumns({"_t": F.coalesce(F.col("program"), F.lit("")), "_own": F.when(~own.isin("", "None"), own)})
    answers = S.resolve_texts(rows.select(F.col("_t").alias("t")), replies).transform(materialize)
    universities = answers.select("university").union(rows.where("_own is not null").select("_own"))
    resolved = S.resolve_columns(mapping, [(answers, "program", "program"), (universities, "university", "university")])

    def names(kind: str, raw: str, name: str) -> DataFrame:
        return resolved.where(F.col("kind") == kind).select(F.col("raw").alias(raw), F.col("normalized").alias(name))

    texts = answers.select(F.col("t").alias("_t"), F.col("program").alias("_p"), F.col("university").alias("_u"))
    texts = lookup_join(texts, names("program", "_p", "llm_generated_program"), ["_p"])
    texts = lookup_join(texts, names("university", "_u", "_text_university"), ["_u"]).drop("_p", "_u")
    out = lookup_join(lookup_join(rows, texts, ["_t"]), names("university", "_own", "_own_university"), ["_own"])
    split = S.split_program_university(F.col("_t"))
    return out.withColumns({
        "program": split["program"],
        "university": F.coalesce("_own", split["university"]),
        "llm_generated_university": F.coalesce("_own_university", "_text_university"),
    }).drop("_t", "_own", "_own_university", "_text_university")


def typed_uploads(named: DataFrame) -> DataFrame:
    """Named upload rows typed for the store, with the reason for those that cannot be (see ``type_records``).

    The id is the number that ends the row's result URL. Uploads hold no GRE scores.
    """
    fields = {
        "id": F.regexp_extract("url", r"/result/([0-9]+)\z", 1).try_cast("long"),
        "date_added": short_date(F.col("date_added")),
        "status": strip_ws(F.get(F.split("status", " on ", -1), 0)),
        "gpa": F.regexp_replace("gpa", "^GPA ", ""),
    }
    records = named.select(*_PLACE, *[
        fields.get(f, F.col(f) if f in named.columns else F.lit(None)).cast(RAW_RECORD[f].dataType).alias(f) for f in RAW_FIELDS
    ])
    return type_records(records, keep=_PLACE)


def latest_uploads(typed: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per id: from the upload received last, then the greater payload id, then the greater position."""
    received = payloads.groupBy("payload_id").agg(F.max("received_at").alias("received_at"))
    order = F.struct("received_at", *_PLACE)
    latest = lookup_join(typed, received, ["payload_id"]).groupBy("p_id").agg(F.max_by(F.struct(*APPLICANT_COLUMNS), order).alias("r"))
    return latest.select("r.*")


def load_uploads(
    spark: SparkSession, payloads: DataFrame, replies: DataFrame, mapping: S.NameMapping, store_path: str, quarantine_path: str
) -> AppendResult:
    """Append every uploaded entry that the store lacks, in one step.

    Rows without an id or with an unreadable date or GPA are appended to
    ``quarantine_path`` with the reason and their place. Stored rows never
    change, so loading the same uploads again adds nothing.
    """
    with StoreLock(spark, store_path), stage_scope(spark):
        rows = upload_rows(payloads).transform(materialize)
        typed = typed_uploads(named_uploads(rows, replies, mapping)).transform(materialize)
        bad = typed.where("reason is not null").select(*_PLACE, "reason", "value")
        bad.join(rows, _PLACE).write.mode("append").parquet(quarantine_path)
        new = latest_uploads(typed.where("reason is null"), payloads).transform(materialize)
        return append_keyed(spark, store_path, new, mode="skip", materialized=True, unique_keys=True)


def load_uploads_job(spark: SparkSession, folder: str) -> DataFrame:
    """A copy of the store after all uploads have been loaded."""
    out = new_work_dir(spark, "load_uploads")
    store = f"{out}/store"
    create_table(spark, store, "reset", read_table(spark, folder, "applicants"))
    mapping = S.NameMapping(spark, vocabulary(spark, folder), f"{out}/mapping")
    replies = chosen_replies(spark, folder, out)
    load_uploads(spark, read_table(spark, folder, "std_payloads"), replies, mapping, store, f"{out}/quarantine")
    return read_store(spark, store)
