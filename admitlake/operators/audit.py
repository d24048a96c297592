"""Checks of the store against what it was made from: the raw export and the vocabularies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitlake.functions.text import none_to_null, strip_ws
from admitlake.operators.coerce import type_records
from admitlake.schemas import APPLICANT_COLUMNS, SCORE_COLUMNS
from admitlake.session import lookup_join

COMPARED_COLUMNS = [c for c in APPLICANT_COLUMNS if c not in ("p_id", "llm_generated_program", "llm_generated_university")]


def _compared() -> Column:
    """The compared columns as one value, every form of an absent value as NULL."""

    def present(name: str) -> Column:
        if name in SCORE_COLUMNS:
            return F.nullif(F.col(name), F.lit(-1.0))
        return F.col(name) if name == "date_added" else none_to_null(F.col(name))

    return F.struct(*[present(c).alias(c) for c in COMPARED_COLUMNS])


def reconcile_store(applicants: DataFrame, records: DataFrame) -> DataFrame:
    """Per id of the store or the export: whether both agree, and the columns that differ.

    Both sides meet in one aggregate that keeps a smallest and a largest typed
    record per id, so repeated records cost one row per task. States in order
    of precedence: store_only, untypable, ambiguous (typed records of the id
    differ), export_only, equal, changed.
    """
    nothing = F.lit(None)
    content = _compared()
    stored = applicants.select("p_id", content.alias("held"), nothing.alias("typed"), F.lit(True).alias("stored"))
    exported = type_records(records.where(F.col("id").isNotNull())).select(
        "p_id", nothing.alias("held"), F.when(F.col("reason").isNull(), content).alias("typed"), F.lit(False).alias("stored")
    )
    both = stored.unionByName(exported).groupBy("p_id").agg(
        F.bool_or("stored").alias("stored"),
        F.bool_and("stored").alias("store_only"),
        F.max("held").alias("held"),
        F.min("typed").alias("typed"),
        F.max("typed").alias("other"),
    )
    state = (
        F.when(F.col("store_only"), "store_only")
        .when(F.col("typed").isNull(), "untypable")
        .when(F.col("typed") != F.col("other"), "ambiguous")
        .when(~F.col("stored"), "export_only")
        .when(F.col("held") == F.col("typed"), "equal")
        .otherwise("changed")
    )
    differs = [
        F.when((F.col("state") == "changed") & ~F.col(f"held.{c}").eqNullSafe(F.col(f"typed.{c}")), F.lit(c))
        for c in COMPARED_COLUMNS
    ]
    return both.withColumn("state", state).select(
        "p_id", "stored", "state", F.array_compact(F.array(*differs)).alias("differing")
    )


def audit_generated_names(names: DataFrame, vocab: DataFrame) -> DataFrame:
    """Per kind and standard name: how many generated names are right, mistaken, invented or missing.

    ``names`` holds (kind, name, generated, n): how many rows have that
    standard and that generated name. A generated name outside the vocabulary
    is invented; one in it can only be judged if the standard name is in it too.
    ``top_wrong`` is the most frequent invented or mistaken name.
    """

    def known(column: str) -> DataFrame:
        return vocab.select(F.col("vocab").alias("kind"), F.col("name").alias(column), F.lit(True).alias(f"{column}_known"))

    counts = names.groupBy("kind", "name", "generated").agg(F.sum("n").alias("n"))
    counts = lookup_join(counts, known("generated"), ["kind", "generated"])
    counts = lookup_join(counts, known("name"), ["kind", "name"])
    generated = F.col("generated")
    verdict = (
        F.when(generated.isNull() | (strip_ws(generated) == "") | generated.isin("None", "Unknown"), "missing")
        .when(generated == F.col("name"), "agreeing")
        .when(F.col("generated_known").isNull(), "invented")
        .when(F.col("name_known").isNull(), "unclear")
        .otherwise("mistaken")
    )
    verdicts = ["missing", "agreeing", "invented", "unclear", "mistaken"]
    wrong = F.col("verdict").isin("invented", "mistaken")
    return counts.withColumn("verdict", verdict).groupBy("kind", "name").agg(
        F.sum("n").alias("entries"),
        *[F.sum(F.when(F.col("verdict") == v, F.col("n")).otherwise(0)).alias(v) for v in verdicts],
        F.min_by("generated", F.when(wrong, F.struct(-F.col("n"), "generated"))).alias("top_wrong"),
    )
