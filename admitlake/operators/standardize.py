"""Standardising program and university names.

Name standardisation is an entity-resolution job: rows carry a handful of
distinct spellings, so every step works on DISTINCT spellings, resolves each
once, and joins the small mapping back to the rows.

Resolution of one spelling:

* rules (JVM-side expressions): strip, spelling fixes, abbreviation
  expansion, title case;
* exact match against the vocabulary (broadcast hash join);
* otherwise the most similar vocabulary name at or above a cutoff
  (Ratcliff/Obershelp). Candidates are restricted to the lengths that can
  reach the cutoff at all (``2*min(len)/(sum of lengths) >= cutoff`` bounds
  the score). Tasks hold a vocabulary of bounded size and look spellings up in
  it; a larger one is an equi-join on the rarest letter pairs, whose matches are
  scored in Arrow batches, with a partial ``max`` aggregate per spelling.

Model replies (one per distinct request text) are parsed with Spark's JSON
functions; an unusable reply falls back to the rule split of the text.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlake.functions.similarity import nearest_names, score_at_least
from admitlake.functions.text import (
    is_json,
    PROGRAM_FIXES,
    UNIVERSITY_FIXES,
    collapse_ws,
    expand_abbreviations,
    expand_split_university,
    lower_word_of,
    replace_exact,
    sql_strip,
    strip_ws,
    titlecase_cased,
)
from admitlake.session import lookup_join, materialize, path_exists, table_bytes
from admitlake.sources.vocabulary import SCAN_VOCABULARY_SQL

# Similarity cutoffs of the fuzzy vocabulary match, by kind of name.
PROGRAM_CUTOFF = 0.84
UNIVERSITY_CUTOFF = 0.86
CUTOFFS = {"program": PROGRAM_CUTOFF, "university": UNIVERSITY_CUTOFF}

# Bytes of a vocabulary that is sent whole to the tasks of a similarity search.
SHARED_VOCABULARY_BYTES = 4 << 20

KIND_EXACT = "exact"
KIND_FUZZY = "fuzzy"
KIND_NONE = "none"
KIND_EMPTY = "empty"


# --------------------------------------------------------------------------
# Rules
# --------------------------------------------------------------------------


def split_program_university(text: Column) -> Column:
    """Rule split of a combined text: ``struct<program, university>``.

    White-space runs become one space, the text is stripped of spaces and
    then of commas at both ends, and split at every comma, `` at `` and
    `` @ ``. The first two non-empty stripped pieces are program and
    university; known university abbreviations are expanded, both are
    title-cased (``Of`` lower-cased in the university) and an empty
    university becomes ``Unknown``.
    """
    s = strip_ws(collapse_ws(F.coalesce(text, F.lit(""))))
    s = F.regexp_replace(s, r"^,+|,+$", "")
    pieces = F.filter(F.transform(F.split(s, ",| at | @ ", -1), strip_ws), lambda p: p != "")
    program = F.coalesce(F.get(pieces, 0), F.lit(""))
    university = expand_split_university(F.coalesce(F.get(pieces, 1), F.lit("")))
    return F.struct(
        titlecase_cased(program).alias("program"),
        F.when(university == "", F.lit("Unknown"))
        .otherwise(lower_word_of(titlecase_cased(university)))
        .alias("university"),
    )


def prepare_program(raw: Column) -> Column:
    """Rule form of a program name: stripped, spelling fixes, title case."""
    p = replace_exact(strip_ws(F.coalesce(raw, F.lit(""))), PROGRAM_FIXES)
    return titlecase_cased(p)


def prepare_university(raw: Column) -> Column:
    """Rule form of a university name: stripped, abbreviations, fixes, title case, ``of``."""
    u = strip_ws(F.coalesce(raw, F.lit("")))
    u = replace_exact(expand_abbreviations(u), UNIVERSITY_FIXES)
    return F.when(u != "", lower_word_of(titlecase_cased(u))).otherwise(u)


def titlecase_names(name: Column) -> Column:
    """Title case by cased-letter runs, then each whole word ``Of`` as ``of``."""
    return lower_word_of(titlecase_cased(name))


# --------------------------------------------------------------------------
# Vocabulary matching
# --------------------------------------------------------------------------


def _cutoff_of(kind: Column, cutoffs: dict[str, float]) -> Column:
    out = None
    for k, c in cutoffs.items():
        out = (F.when if out is None else out.when)(kind == F.lit(k), F.lit(c))
    return out


def _shared_pairs(length: Column, cutoff: Column, other: Column | None = None) -> Column:
    """How many letter pairs a text shares at least with one of length ``other`` (default: any) that reaches the cutoff.

    Two texts of m and n letters with M matching ones score 2M / (m + n). Each
    break between matching runs costs a letter that does not match, so there
    are at most m + n - 2M + 1 runs and at least 3M - (m + n) - 1 shared pairs.
    The least n that can reach the cutoff gives the bound.
    """
    other = cutoff * length / (F.lit(2.0) - cutoff) if other is None else other
    return F.ceil((cutoff * 1.5 - 1) * (length + other) - 1 - F.lit(1e-6)).cast("int")


def _letter_pairs(text: Column) -> Column:
    """All two neighbouring letters of a text; a repeated pair is numbered."""
    pairs = F.transform(F.sequence(F.lit(1), F.length(text) - 1), lambda i: F.substring(text, i, F.lit(2)))

    def numbered(own: Column) -> Column:
        return F.transform(own, lambda p, i: F.concat(p, F.size(F.filter(F.slice(own, F.lit(1), i), lambda q: q == p)).cast("string")))

    # As the element of an array, the pairs are computed once and not for each of them.
    return F.when(F.length(text) > 1, F.transform(F.array(pairs), numbered)[0]).otherwise(F.array().cast("array<string>"))


def _rarest_pairs(texts: DataFrame, counts: DataFrame, cutoffs: dict[str, float]) -> DataFrame:
    """The rarest letter pairs of each text: as many as it takes for one of them to be shared with any match."""
    length = F.length("text")
    needed = F.greatest(_shared_pairs(length, _cutoff_of(F.col("kind"), cutoffs)), F.lit(1))
    rarity = Window.partitionBy("kind", "text").orderBy(F.coalesce("n", F.lit(0)), "pair")
    exploded = texts.withColumn("pair", F.explode("pairs"))
    ranked = exploded.join(counts, ["kind", "pair"], "left").withColumn("rank", F.row_number().over(rarity))
    return ranked.where(F.col("rank") <= length - needed).select("kind", "pair", "text", "pairs")


def similar_candidates(names: DataFrame, candidates: DataFrame, cutoffs: dict[str, float] = CUTOFFS) -> DataFrame:
    """(kind, name, candidate) pairs that may reach their kind's cutoff; every pair that does is among them.

    Both sides are (kind, text). Texts meet where they share one of their
    rarest letter pairs, and stay a pair if they share enough of all; those too
    short for that meet all of similar length.
    """
    cut = _cutoff_of(F.col("kind"), cutoffs)
    paired = [materialize(side.select("kind", "text", _letter_pairs(F.col("text")).alias("pairs")), "letter-pairs") for side in (names, candidates)]
    counts = materialize(paired[1].select("kind", F.explode("pairs").alias("pair")).groupBy("kind", "pair").agg(F.count("*").alias("n")), "pair-counts")
    left = _rarest_pairs(paired[0], counts, cutoffs).withColumnsRenamed({"text": "name", "pairs": "name_pairs"})
    right = _rarest_pairs(paired[1], counts, cutoffs).withColumnRenamed("text", "candidate")
    a, b = F.length("name"), F.length("candidate")
    near = 2 * F.least(a, b) >= (cut - 1e-6) * (a + b)
    enough = F.size(F.array_intersect("name_pairs", "pairs")) >= _shared_pairs(a, cut, b)
    met = left.join(right, ["kind", "pair"]).where(near & enough).select("kind", "name", "candidate").distinct()
    short = names.where(_shared_pairs(F.length("text"), cut) < 1).withColumnRenamed("text", "name")
    length = F.length("name")
    lo, hi = F.greatest(F.ceil(cut * length / (2 - cut)) - 1, F.lit(1)), F.floor((2 - cut) * length / cut) + 1
    banded = short.withColumn("size", F.explode(F.sequence(lo.cast("int"), hi.cast("int"))))
    sized = candidates.select("kind", F.col("text").alias("candidate"), F.length("text").alias("size"))
    return met.unionByName(banded.join(sized, ["kind", "size"]).select("kind", "name", "candidate")).distinct()


def match_fuzzy(
    names: DataFrame,
    vocab: DataFrame,
    cutoffs: dict[str, float] = CUTOFFS,
    partitions: int | None = None,
    shared_bytes: int = SHARED_VOCABULARY_BYTES,
) -> DataFrame:
    """For each (kind, name) the most similar vocabulary name at or above the cutoff.

    Returns (kind, name, match, score); match and score are NULL when no
    candidate reaches the cutoff. Ties go to the candidate greater in
    code-point order. Every candidate that can reach the cutoff counts; none
    is capped or sampled.

    A vocabulary of at most ``shared_bytes`` is sent to every task, which
    looks up one spelling at a time. A larger one is joined on letter pairs (see
    ``similar_candidates``), and every pair that meets is scored.
    """
    spark = names.sparkSession
    n_parts = partitions or 4 * max(spark.sparkContext.defaultParallelism, 8)
    keys = names.select("kind", "name").where(F.col("name") != "").distinct()
    keys = keys.repartition(n_parts, "kind", "name")
    if table_bytes(vocab) <= shared_bytes:
        shared = {r["vocab"]: r["names"] for r in vocab.groupBy("vocab").agg(F.collect_set("name").alias("names")).collect()}
        return keys.mapInPandas(nearest_names(shared, cutoffs), "kind string, name string, match string, score double")
    candidates = vocab.select(F.col("vocab").alias("kind"), F.col("name").alias("text")).distinct()
    pairs = similar_candidates(keys.withColumnRenamed("name", "text"), candidates, cutoffs)
    pairs = pairs.withColumn("cutoff", _cutoff_of(F.col("kind"), cutoffs))
    # One projection feeds the aggregate, so the scorer runs once per pair;
    # a pair below the cutoff scores NULL and sorts below every real score.
    scored = pairs.select(
        "kind",
        "name",
        F.struct(score_at_least(F.col("candidate"), F.col("name"), F.col("cutoff")).alias("score"), "candidate").alias("s"),
    )
    best = scored.groupBy("kind", "name").agg(F.max("s").alias("b"))
    found = F.col("b.score").isNotNull()
    return keys.join(best, ["kind", "name"], "left").select(
        "kind",
        "name",
        F.when(found, F.col("b.candidate")).alias("match"),
        F.when(found, F.col("b.score")).alias("score"),
    )


def match_fuzzy_persisted(names: DataFrame, vocab: DataFrame, path: str, cutoffs: dict[str, float] = CUTOFFS) -> DataFrame:
    """``match_fuzzy`` backed by a persisted result folder.

    Spellings already in ``path`` are not scored again; new ones are scored
    and appended. Returns the rows of the given spellings. One folder belongs
    to one vocabulary and one set of cutoffs.
    """
    spark = names.sparkSession
    keys = names.select("kind", "name").where(F.col("name") != "").distinct()
    if path_exists(spark, path):
        keys_new = keys.join(spark.read.parquet(path).select("kind", "name"), ["kind", "name"], "left_anti")
    else:
        keys_new = keys
    match_fuzzy(keys_new, vocab, cutoffs).write.mode("append").parquet(path)
    return spark.read.parquet(path).join(keys, ["kind", "name"], "left_semi")


def match_exact(names: DataFrame, vocab: DataFrame) -> DataFrame:
    """(kind, name, matched): whether each spelling is a vocabulary name of its kind."""
    v = vocab.select(F.col("vocab").alias("kind"), "name", F.lit(True).alias("matched"))
    keys = names.select("kind", "name").distinct()
    return lookup_join(keys, v, ["kind", "name"]).select(
        "kind", "name", F.coalesce(F.col("matched"), F.lit(False)).alias("matched")
    )


def resolve_keys(keys: DataFrame, vocab: DataFrame, cutoffs: dict[str, float] = CUTOFFS) -> DataFrame:
    """Resolve rule-prepared spellings (kind, key) to (normalized, match_kind, score).

    exact: the key is a vocabulary name; fuzzy: the best similar name;
    none: the key itself; empty (universities only): ``Unknown``. An empty
    program resolves to itself with kind none.
    """
    distinct_keys = keys.select("kind", "key").distinct()
    exact = match_exact(distinct_keys.withColumnRenamed("key", "name"), vocab).withColumnRenamed("name", "key")
    fuzzy_input = exact.where(~F.col("matched") & (F.col("key") != "")).select("kind", F.col("key").alias("name"))
    fuzzy = match_fuzzy(fuzzy_input, vocab, cutoffs).withColumnRenamed("name", "key")
    joined = exact.join(fuzzy, ["kind", "key"], "left")
    empty = F.col("key") == ""
    is_uni = F.col("kind") == F.lit("university")
    normalized = (
        F.when(F.col("matched"), F.col("key"))
        .when(F.col("match").isNotNull(), F.col("match"))
        .when(empty & is_uni, F.lit("Unknown"))
        .otherwise(F.col("key"))
    )
    match_kind = (
        F.when(F.col("matched"), F.lit(KIND_EXACT))
        .when(F.col("match").isNotNull(), F.lit(KIND_FUZZY))
        .when(empty & is_uni, F.lit(KIND_EMPTY))
        .otherwise(F.lit(KIND_NONE))
    )
    score = F.when(F.col("matched"), F.lit(1.0)).otherwise(F.col("score"))
    return joined.select("kind", "key", normalized.alias("normalized"), match_kind.alias("match_kind"), score.alias("score"))


def vocabulary_fingerprint(vocab: DataFrame, cutoffs: dict[str, float] = CUTOFFS) -> str:
    """An order-independent fingerprint of a vocabulary and the cutoffs, as hex text."""
    row = vocab.select(F.xxhash64("vocab", "name").alias("h")).distinct().agg(
        F.sum(F.col("h").cast("decimal(38,0)")).alias("s"), F.count(F.lit(1)).alias("n")
    ).first()
    cut = ",".join(f"{k}={v}" for k, v in sorted(cutoffs.items()))
    text = f"{row['s'] or 0}:{row['n']}:{cut}"
    return hashlib.sha256(text.encode("utf-8")).hexdigest()[:16]


class NameMapping:
    """Persisted spelling -> standard name mapping, computed once per spelling.

    The mapping is a Parquet folder of (kind, key, normalized, match_kind,
    score) under ``path/vocab=<fingerprint>``. Each call resolves only keys
    not yet in it and appends them, so repeated runs over growing data never
    score a spelling twice; a new vocabulary version gets its own folder.
    """

    def __init__(self, spark: SparkSession, vocab: DataFrame, path: str | None = None,
                 cutoffs: dict[str, float] = CUTOFFS) -> None:
        self.spark = spark
        self.vocab = vocab
        self.cutoffs = cutoffs
        # Mappings are kept per vocabulary version: a changed vocabulary or
        # cutoff gets a fresh folder instead of reusing stale matches.
        self.path = None if path is None else f"{path.rstrip('/')}/vocab={vocabulary_fingerprint(vocab, cutoffs)}"

    def resolve(self, keys: DataFrame) -> DataFrame:
        """The mapping rows of the given (kind, key) spellings."""
        keys = keys.select("kind", "key").distinct()
        if self.path is None:
            # Materialised once so that counting and joining it score nothing twice.
            return resolve_keys(keys, self.vocab, self.cutoffs).transform(materialize)
        known_exists = path_exists(self.spark, self.path)
        if known_exists:
            known = self.spark.read.parquet(self.path)
            new_keys = keys.join(known.select("kind", "key"), ["kind", "key"], "left_anti")
        else:
            new_keys = keys
        resolve_keys(new_keys, self.vocab, self.cutoffs).write.mode("append").parquet(self.path)
        mapping = self.spark.read.parquet(self.path)
        return mapping.join(keys, ["kind", "key"], "left_semi")


def resolve_columns(mapping: NameMapping, sources: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Resolve the distinct values of several columns in one pass.

    ``sources`` lists (DataFrame, column, kind). Returns (kind, raw, key,
    normalized, match_kind, score), one row per distinct (kind, raw value),
    materialised so that joining it back does not recompute the search.
    All spellings of both kinds go through one similarity search.
    """
    parts = [df.select(F.lit(kind).alias("kind"), F.col(column).alias("raw")) for df, column, kind in sources]
    raw = parts[0]
    for p in parts[1:]:
        raw = raw.unionByName(p)
    key = F.when(F.col("kind") == "program", prepare_program(F.col("raw"))).otherwise(prepare_university(F.col("raw")))
    keyed = raw.distinct().select("kind", "raw", key.alias("key")).transform(materialize)
    resolved = mapping.resolve(keyed.select("kind", "key"))
    return lookup_join(keyed, resolved, ["kind", "key"]).transform(materialize)


def normalize_values(values: DataFrame, column: str, kind: str, mapping: NameMapping) -> DataFrame:
    """Distinct raw values of ``column`` with their (key, normalized, match_kind, score)."""
    return resolve_columns(mapping, [(values, column, kind)]).drop("kind")


def _names_of(resolved: DataFrame, kind: str, raw_as: str, normalized_as: str) -> DataFrame:
    return resolved.where(F.col("kind") == kind).select(
        F.col("raw").alias(raw_as), F.col("normalized").alias(normalized_as)
    )


# --------------------------------------------------------------------------
# Model replies
# --------------------------------------------------------------------------


def latest_model_reply(replies: DataFrame) -> DataFrame:
    """The reply used for each request text: latest non-NULL reply (replied_at, reply_id).

    Texts whose replies are all NULL keep a row with NULL reply_id and reply.
    ``max_by`` aggregates partially, so a text asked many times shuffles one
    candidate per task.
    """
    has = F.col("reply").isNotNull()
    return replies.groupBy("program_text").agg(
        F.max_by(F.when(has, F.struct("reply_id", "reply")), F.when(has, F.struct("replied_at", "reply_id"))).alias("r")
    ).select("program_text", F.col("r.reply_id").alias("reply_id"), F.col("r.reply").alias("reply"))


_REPLY_SCHEMA = "struct<standardized_program:string,standardized_university:string>"


def parse_reply(reply: Column, request_text: Column) -> Column:
    """``struct<program, university, fell_back>`` read from one raw reply.

    The candidate is the text from the first ``{`` through the first ``}``
    after it (the whole reply without such a pair). A JSON object gives its
    two keys (missing key: empty text; JSON null: ``None``; repeated key: the
    last value), each stripped. Anything else falls back to the rule split of
    the request text.
    """
    t = strip_ws(F.coalesce(reply, F.lit("")))
    found = F.regexp_extract(t, r"(?s)\{.*?\}", 0)
    candidate = F.when(found != "", found).otherwise(t)
    keys = F.json_object_keys(candidate)
    parsed = F.from_json(candidate, _REPLY_SCHEMA)
    is_object = keys.isNotNull() & is_json(candidate)

    def field(name: str) -> Column:
        present = F.array_contains(keys, name)
        return strip_ws(F.when(present, F.coalesce(parsed[name], F.lit("None"))).otherwise(F.lit("")))

    split = split_program_university(request_text)
    return F.struct(
        F.when(is_object, field("standardized_program")).otherwise(split["program"]).alias("program"),
        F.when(is_object, field("standardized_university")).otherwise(split["university"]).alias("university"),
        (~is_object).alias("fell_back"),
    )


def parse_model_replies(replies: DataFrame) -> DataFrame:
    """(reply_id, program, university, fell_back) for every reply."""
    p = parse_reply(F.col("reply"), F.col("program_text"))
    return replies.select("reply_id", p["program"].alias("program"), p["university"].alias("university"),
                          p["fell_back"].alias("fell_back"))


def resolve_texts(texts: DataFrame, chosen_replies: DataFrame) -> DataFrame:
    """Program and university answers for distinct request texts ``t``.

    The chosen reply of a text is parsed; a text without a reply is split by
    the rules.
    """
    lookup = chosen_replies.where(F.col("reply").isNotNull()).select(
        F.col("program_text").alias("t"), "reply"
    )
    joined = lookup_join(texts.select("t").distinct(), lookup, ["t"])
    parsed = parse_reply(F.col("reply"), F.col("t"))
    split = split_program_university(F.col("t"))
    has_reply = F.col("reply").isNotNull()
    return joined.select(
        "t",
        F.when(has_reply, parsed["program"]).otherwise(split["program"]).alias("program"),
        F.when(has_reply, parsed["university"]).otherwise(split["university"]).alias("university"),
        F.when(has_reply, F.lit("reply")).otherwise(F.lit("rules")).alias("source"),
    )


def names_for_texts(texts: DataFrame, chosen_replies: DataFrame, mapping: NameMapping) -> DataFrame:
    """(t, llm_generated_program, llm_generated_university) for distinct request texts."""
    answers = resolve_texts(texts, chosen_replies).transform(materialize)
    resolved = resolve_columns(mapping, [(answers, "program", "program"), (answers, "university", "university")])
    out = lookup_join(answers, _names_of(resolved, "program", "program", "llm_generated_program"), ["program"])
    out = lookup_join(out, _names_of(resolved, "university", "university", "llm_generated_university"), ["university"])
    return out.select("t", "llm_generated_program", "llm_generated_university")


def empty_if_sentinel(c: Column) -> Column:
    """NULL and the text ``None`` as empty text."""
    return F.when(c.isNull() | (c == F.lit("None")), F.lit("")).otherwise(c)


def with_standard_names(rows: DataFrame, mapping: NameMapping, *kinds: str) -> DataFrame:
    """Rows with ``program_std`` or ``university_std``, the standard names of the columns ``program`` or ``university``."""
    rows = rows.withColumns({f"_{kind}": empty_if_sentinel(F.col(kind)) for kind in kinds})
    resolved = resolve_columns(mapping, [(rows, f"_{kind}", kind) for kind in kinds])
    for kind in kinds:
        rows = lookup_join(rows, _names_of(resolved, kind, f"_{kind}", f"{kind}_std"), [f"_{kind}"])
    return rows.drop(*[f"_{kind}" for kind in kinds])


def standardize_records(records: DataFrame, chosen_replies: DataFrame, mapping: NameMapping) -> DataFrame:
    """Records with both generated name fields filled, every other field kept.

    The program text goes through its reply (or the rule split) and the
    program rules; the record's own university field (``None`` counting as
    empty) goes through the university rules. Each distinct text and
    university is resolved once, in one similarity search, and joined back.
    """
    rows = records.withColumn("_t", F.coalesce(F.col("program"), F.lit(""))).withColumn(
        "_u", empty_if_sentinel(F.col("university"))
    )
    answers = resolve_texts(rows.select(F.col("_t").alias("t")), chosen_replies).transform(materialize)
    resolved = resolve_columns(mapping, [(answers, "program", "program"), (rows, "_u", "university")])
    per_text = lookup_join(
        answers.select(F.col("t").alias("_t"), F.col("program").alias("_ap")),
        _names_of(resolved, "program", "_ap", "_gp"),
        ["_ap"],
    ).select("_t", "_gp")
    out = lookup_join(rows, per_text, ["_t"])
    out = lookup_join(out, _names_of(resolved, "university", "_u", "_gu"), ["_u"])
    cols = [
        F.col("_gp").alias(c) if c == "llm_generated_program"
        else F.col("_gu").alias(c) if c == "llm_generated_university"
        else F.col(c)
        for c in records.columns
    ]
    return out.select(*cols)


# Reference SQL (DuckDB dialect) over a view named model_replies: the reply
# used for each request text.
LATEST_MODEL_REPLY_SQL = (
    "SELECT program_text,"
    " arg_max(reply_id, (replied_at, reply_id)) FILTER (WHERE reply IS NOT NULL) AS reply_id,"
    " arg_max(reply, (replied_at, reply_id)) FILTER (WHERE reply IS NOT NULL) AS reply"
    " FROM model_replies GROUP BY program_text"
)


def _fixes_sql(expr: str, fixes: dict[str, str]) -> str:
    cases = " ".join(
        "WHEN {e} = '{a}' THEN '{b}'".format(e=expr, a=a.replace("'", "''"), b=b.replace("'", "''"))
        for a, b in fixes.items()
    )
    return f"CASE {cases} ELSE {expr} END"


def _stripped_names_sql(non_empty: bool) -> str:
    cond = " AND name <> ''" if non_empty else ""
    return " UNION ".join(
        f"SELECT DISTINCT '{kind}' AS kind, name FROM (SELECT {sql_strip(kind)} AS name FROM result_records)"
        f" WHERE name IS NOT NULL{cond}"
        for kind in ("program", "university")
    )


# Reference SQL (DuckDB dialect) over view result_records: exact spelling fixes.
APPLY_SPELLING_FIXES_SQL = (
    f"SELECT kind, name, CASE WHEN kind = 'program' THEN {_fixes_sql('name', PROGRAM_FIXES)}"
    f" ELSE {_fixes_sql('name', UNIVERSITY_FIXES)} END AS fixed_name FROM ({_stripped_names_sql(False)})"
)

# Reference SQL (DuckDB dialect) over result_records and both vocabularies:
# which stripped spellings are vocabulary names.
MATCH_EXACT_SQL = (
    f"WITH names AS ({_stripped_names_sql(True)}), vocab AS ({SCAN_VOCABULARY_SQL})"
    " SELECT n.kind, n.name, v.name IS NOT NULL AS matched FROM names n"
    " LEFT JOIN vocab v ON v.vocab = n.kind AND v.name = n.name"
)
