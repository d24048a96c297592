"""Name standardisation jobs: each takes (spark, tables folder).

Mappings (chosen model replies, spelling -> standard name) are persisted
under a fresh folder of the shared checkpoint root, so the expensive
similarity search runs once per distinct spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.functions.text import (
    PROGRAM_FIXES,
    UNIVERSITY_FIXES,
    expand_abbreviations,
    replace_exact,
    strip_ws,
)
from admitlake.operators import standardize as S
from admitlake.operators.audit import audit_generated_names
from admitlake.operators.history import decision_calendar
from admitlake.plans.analysis import write_result
from admitlake.plans.refreshing import replay_crawls
from admitlake.schemas import RAW_FIELDS
from admitlake.session import lookup_join, materialize, new_work_dir
from admitlake.sources.envelope import upload_rows, upload_rows_and_elements
from admitlake.sources.store import create_table, read_store
from admitlake.sources.tables import read_table
from admitlake.sources.vocabulary import scan_vocabulary


def vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Both cleaned vocabularies as (vocab, name)."""
    return scan_vocabulary(read_table(spark, folder, "canon_programs"), read_table(spark, folder, "canon_universities"))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "result_records")


def _stripped_names(spark: SparkSession, folder: str, non_empty: bool) -> DataFrame:
    records = _records(spark, folder)
    parts = []
    for kind in ("program", "university"):
        names = records.select(F.lit(kind).alias("kind"), strip_ws(F.col(kind)).alias("name")).where(
            F.col("name").isNotNull()
        )
        if non_empty:
            names = names.where(F.col("name") != "")
        parts.append(names)
    return parts[0].unionByName(parts[1]).distinct()


def scan_vocabulary_job(spark: SparkSession, folder: str) -> DataFrame:
    return vocabulary(spark, folder)


def scan_json_envelope_job(spark: SparkSession, folder: str) -> DataFrame:
    return upload_rows(read_table(spark, folder, "std_payloads"))


def split_program_university_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rule split of every distinct uploaded program text (NULL as empty)."""
    texts = scan_json_envelope_job(spark, folder).select(F.coalesce(F.col("program"), F.lit("")).alias("text"))
    split = S.split_program_university(F.col("text"))
    return texts.distinct().select("text", split["program"].alias("program"), split["university"].alias("university"))


def expand_abbreviations_job(spark: SparkSession, folder: str) -> DataFrame:
    names = _records(spark, folder).select(strip_ws(F.col("university")).alias("university"))
    names = names.where(F.col("university").isNotNull()).distinct()
    return names.select("university", expand_abbreviations(F.col("university")).alias("expanded"))


def apply_spelling_fixes_job(spark: SparkSession, folder: str) -> DataFrame:
    names = _stripped_names(spark, folder, non_empty=False)
    fixed = F.when(F.col("kind") == "program", replace_exact(F.col("name"), PROGRAM_FIXES)).otherwise(
        replace_exact(F.col("name"), UNIVERSITY_FIXES)
    )
    return names.select("kind", "name", fixed.alias("fixed_name"))


def titlecase_names_job(spark: SparkSession, folder: str) -> DataFrame:
    names = _records(spark, folder).select(strip_ws(F.col("university")).alias("name"))
    names = names.where(F.col("name").isNotNull()).distinct()
    return names.select("name", S.titlecase_names(F.col("name")).alias("titled"))


def match_exact_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.match_exact(_stripped_names(spark, folder, non_empty=True), vocabulary(spark, folder))


def match_fuzzy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Best similar vocabulary name of every spelling not in the vocabulary, persisted."""
    vocab = vocabulary(spark, folder)
    exact = S.match_exact(_stripped_names(spark, folder, non_empty=True), vocab)
    unmatched = exact.where(~F.col("matched")).select("kind", "name")
    return S.match_fuzzy_persisted(unmatched, vocab, f"{new_work_dir(spark, 'match_fuzzy')}/matches")


def _normalize_job(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    mapping = S.NameMapping(spark, vocabulary(spark, folder), f"{new_work_dir(spark, 'names')}/mapping")
    values = _records(spark, folder).select(F.coalesce(F.col(kind), F.lit("")).alias(kind))
    out = S.normalize_values(values, kind, kind, mapping)
    return out.select(F.col("raw").alias(kind), "normalized", F.col("match_kind").alias("kind"))


def normalize_program_job(spark: SparkSession, folder: str) -> DataFrame:
    return _normalize_job(spark, folder, "program")


def normalize_university_job(spark: SparkSession, folder: str) -> DataFrame:
    return _normalize_job(spark, folder, "university")


def chosen_replies(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The reply used for each request text, persisted as a lookup table."""
    path = f"{out_dir}/chosen_replies"
    S.latest_model_reply(read_table(spark, folder, "model_replies")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_model_reply_job(spark: SparkSession, folder: str) -> DataFrame:
    return chosen_replies(spark, folder, new_work_dir(spark, "replies"))


def parse_model_reply_job(spark: SparkSession, folder: str) -> DataFrame:
    return S.parse_model_replies(read_table(spark, folder, "model_replies"))


def standardize_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fill the generated names of every exported record; all fields written out."""
    out = new_work_dir(spark, "standardize_rows")
    mapping = S.NameMapping(spark, vocabulary(spark, folder), f"{out}/mapping")
    replies = chosen_replies(spark, folder, out)
    records = S.standardize_records(_records(spark, folder).select(*RAW_FIELDS), replies, mapping)
    records.write.mode("overwrite").parquet(f"{out}/records")
    written = spark.read.parquet(f"{out}/records")
    return written.select("id", "program", "university", "llm_generated_program", "llm_generated_university")


def standardize_uploads(
    spark: SparkSession,
    payloads: DataFrame,
    replies: DataFrame,
    mapping: S.NameMapping,
    out_path: str,
    mode: str = "overwrite",
    text_names_path: str | None = None,
) -> DataFrame:
    """Standardise every uploaded row and write it as JSON Lines with two generated keys.

    Each written line is the uploaded row's own JSON object (all its keys,
    unknown ones included) followed by ``llm-generated-program`` and
    ``llm-generated-university``. Each distinct program text is resolved
    once; with ``text_names_path`` the text -> names mapping is persisted
    there. Returns (payload_id, pos, program, llm_generated_program,
    llm_generated_university).
    """
    rows = upload_rows_and_elements(payloads).transform(materialize)
    texts = rows.select(F.coalesce(F.col("program"), F.lit("")).alias("t"))
    names = S.names_for_texts(texts, replies, mapping).transform(materialize)
    if text_names_path is not None:
        names.write.mode("append").parquet(text_names_path)
    joined = lookup_join(rows.withColumn("t", F.coalesce(F.col("program"), F.lit(""))), names, ["t"])
    joined = joined.transform(materialize)
    generated = F.to_json(
        F.struct(
            F.col("llm_generated_program").alias("llm-generated-program"),
            F.col("llm_generated_university").alias("llm-generated-university"),
        )
    )
    body = F.regexp_replace(F.col("element"), r"\}\s*$", "")
    sep = F.when(F.col("element").rlike(r"^\{\s*\}\s*$"), F.lit("")).otherwise(F.lit(","))
    line = F.concat(body, sep, F.expr("substring(gen, 2)"))
    (
        joined.withColumn("gen", generated)
        .select(line.alias("value"))
        .write.mode(mode)
        .option("encoding", "UTF-8")
        .text(out_path)
    )
    return joined.select("payload_id", "pos", "program", "llm_generated_program", "llm_generated_university")


def standardize_uploads_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "standardize_uploads")
    mapping = S.NameMapping(spark, vocabulary(spark, folder), f"{out}/mapping")
    replies = chosen_replies(spark, folder, out)
    result = standardize_uploads(
        spark, read_table(spark, folder, "std_payloads"), replies, mapping, f"{out}/rows",
        text_names_path=f"{out}/text_names",
    )
    return write_result(spark, result, "standardize_uploads_result")


def standardize_store_names(
    spark: SparkSession, applicants: DataFrame, mapping: S.NameMapping, write_store_path: str | None = None
) -> DataFrame:
    """(p_id, program, university, program_std, university_std) for every stored row.

    With ``write_store_path`` the store is also written there with the two
    generated name columns set to the standard names.
    """
    rows = applicants.select(
        "p_id", "program", "university",
        S.empty_if_sentinel(F.col("program")).alias("_p"),
        S.empty_if_sentinel(F.col("university")).alias("_u"),
    )
    resolved = S.resolve_columns(mapping, [(rows, "_p", "program"), (rows, "_u", "university")])
    out = lookup_join(rows, S._names_of(resolved, "program", "_p", "program_std"), ["_p"])
    out = lookup_join(out, S._names_of(resolved, "university", "_u", "university_std"), ["_u"])
    result = out.select("p_id", "program", "university", "program_std", "university_std")
    if write_store_path is not None:
        named = applicants.join(result.select("p_id", "program_std", "university_std"), "p_id", "left")
        create_table(
            spark,
            write_store_path,
            "reset",
            named.withColumn("llm_generated_program", F.col("program_std")).withColumn(
                "llm_generated_university", F.col("university_std")
            ),
        )
    return result


def standardize_store_names_job(spark: SparkSession, folder: str) -> DataFrame:
    out = new_work_dir(spark, "store_names")
    mapping = S.NameMapping(spark, vocabulary(spark, folder), f"{out}/mapping")
    return write_result(
        spark, standardize_store_names(spark, read_table(spark, folder, "applicants"), mapping), "store_names_result"
    )


def name_match_summary(applicants: DataFrame, mapping: S.NameMapping) -> DataFrame:
    """(kind, match_kind, n_rows, n_names) over the store's program and university spellings.

    Rows are first counted per distinct stored spelling (a partial
    aggregate, so a spelling held by many rows costs one row per task), then
    the small spelling table is resolved in one pass and summarised.
    """
    parts = [
        applicants.groupBy(F.col(kind).alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(kind).alias("kind"), "spelling", "n", S.empty_if_sentinel(F.col("spelling")).alias("_v"))
        for kind in ("program", "university")
    ]
    spellings = parts[0].unionByName(parts[1]).transform(materialize)
    resolved = S.resolve_columns(
        mapping, [(spellings.where(F.col("kind") == k), "_v", k) for k in ("program", "university")]
    ).select("kind", F.col("raw").alias("_v"), "match_kind")
    return (
        lookup_join(spellings, resolved, ["kind", "_v"])
        .groupBy("kind", "match_kind")
        .agg(F.sum("n").alias("n_rows"), F.count("spelling").alias("n_names"))
    )


def name_match_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    mapping = S.NameMapping(spark, vocabulary(spark, folder), f"{new_work_dir(spark, 'names')}/mapping")
    return name_match_summary(read_table(spark, folder, "applicants"), mapping)


def audit_generated_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """How far the generated names of the store can be trusted, per standard name.

    Rows are counted per pair of stored and generated spelling before the
    spellings are resolved.
    """
    vocab = vocabulary(spark, folder)
    mapping = S.NameMapping(spark, vocab, f"{new_work_dir(spark, 'names')}/mapping")
    applicants = read_table(spark, folder, "applicants")
    parts = [
        applicants.groupBy(
            F.lit(kind).alias("kind"),
            S.empty_if_sentinel(F.col(kind)).alias("raw"),
            F.col(f"llm_generated_{kind}").alias("generated"),
        ).agg(F.count(F.lit(1)).alias("n"))
        for kind in ("program", "university")
    ]
    spellings = parts[0].unionByName(parts[1]).transform(materialize)
    resolved = S.resolve_columns(mapping, [(spellings.where(F.col("kind") == k), "raw", k) for k in ("program", "university")])
    named = lookup_join(spellings, resolved.select("kind", "raw", F.col("normalized").alias("name")), ["kind", "raw"])
    return audit_generated_names(named, vocab)


def decision_calendar_job(spark: SparkSession, folder: str) -> DataFrame:
    """When each program at each university sends its decisions for a term."""
    mapping = S.NameMapping(spark, vocabulary(spark, folder), f"{new_work_dir(spark, 'names')}/mapping")
    records = _records(spark, folder).select(
        "id", "degree", "term", "status", "status_date", "date_added",
        S.empty_if_sentinel(F.col("program")).alias("_p"),
        S.empty_if_sentinel(F.col("university")).alias("_u"),
    )
    resolved = S.resolve_columns(mapping, [(records, "_p", "program"), (records, "_u", "university")])
    named = lookup_join(records, S._names_of(resolved, "program", "_p", "program"), ["_p"])
    return decision_calendar(lookup_join(named, S._names_of(resolved, "university", "_u", "university"), ["_u"]))


def fill_missing_names(store: DataFrame, replies: DataFrame, mapping: S.NameMapping) -> DataFrame:
    """The store with every absent generated name filled; other generated names stay.

    Only rows that lack a name are standardised, and joined back by key.
    """
    generated = ["llm_generated_program", "llm_generated_university"]
    lacks = {c: F.coalesce(F.col(c), F.lit("None")) == F.lit("None") for c in generated}
    lacking = store.where(lacks[generated[0]] | lacks[generated[1]]).select(
        "p_id", S.empty_if_sentinel(F.col("program")).alias("program"), "university", *generated
    )
    named = S.standardize_records(lacking, replies, mapping).select("p_id", *[F.col(c).alias(f"_{c}") for c in generated])
    filled = {c: F.when(lacks[c], F.col(f"_{c}")).otherwise(F.col(c)) for c in generated}
    return store.join(named, "p_id", "left").select(*[filled.get(c, F.col(c)).alias(c) for c in store.columns])


def update_store_with_names_job(spark: SparkSession, folder: str) -> DataFrame:
    """Bring a copy of the store up to date from every crawl and fill its missing standard names."""
    out = new_work_dir(spark, "named_store")
    store = f"{out}/store"
    create_table(spark, store, "reset", read_table(spark, folder, "applicants"))
    replay_crawls(spark, read_table(spark, folder, "listing_pages"), store, f"{out}/quarantine", f"{out}/log")
    mapping = S.NameMapping(spark, vocabulary(spark, folder), f"{out}/mapping")
    named = fill_missing_names(read_store(spark, store), chosen_replies(spark, folder, out), mapping)
    return create_table(spark, f"{out}/named", "reset", named)


def acceptance_by_university_job(spark: SparkSession, folder: str) -> DataFrame:
    """Acceptance statistics per standardised university over the whole store."""
    from admitlake.operators.analytics import acceptance_by_university

    mapping = S.NameMapping(spark, vocabulary(spark, folder), f"{new_work_dir(spark, 'names')}/mapping")
    applicants = read_table(spark, folder, "applicants")
    rows = applicants.withColumn("_u", S.empty_if_sentinel(F.col("university")))
    resolved = S.resolve_columns(mapping, [(rows, "_u", "university")])
    named = lookup_join(rows, S._names_of(resolved, "university", "_u", "university_std"), ["_u"])
    return acceptance_by_university(named)
