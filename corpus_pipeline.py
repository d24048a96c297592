"""From raw documents to token ids for training.

Toxic documents go, one document of each near-duplicate group stays, passages
that occur more than once are cut, sources are mixed to their target weights,
and the mix is encoded. Every stage is written as Parquet to the shared
folder, so that a lost executor costs no earlier stage, and the next one
works on all that it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm import byte_pairs, mixing, repeated_bytes, simhash, toxicity
from admitlake.llm.tables import read_corpus
from admitlake.session import materialize


def nested(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns that an operator needs, and whole rows as ``document``, safe from names that it adds."""
    return docs.select(*columns, F.struct(*docs.columns).alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the documents that are not predicted to be toxic."""
    model = toxicity.fit(docs, read_corpus(spark, tables, "labels", "doc_id", "toxic"))
    scored = toxicity.with_toxicity(nested(docs, "text"), model)
    return scored.where(F.col("toxicity.score") < toxicity.TOXIC_FROM).select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group with fingerprints a few bits apart."""
    return simhash.one_of_each_group(docs).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut byte strings that occur more than once out of the texts."""
    cut = repeated_bytes.without_repeated_bytes(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat and leave out documents until sources have their target weights."""
    return mixing.repeated(mixing.mix(nested(docs, "doc_id", "text", "source"))).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document."""
    ranks = byte_pairs.read_ranks(byte_pairs.default_rank_file())
    return docs.select("doc_id", "source", "lang", byte_pairs.encode(F.col("text"), ranks).alias("tokens"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near-duplicates", drop_near_duplicates),
    ("cut repeated passages", cut_repeats),
    ("mix sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_corpus(spark, tables, "documents", "*")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
