"""Mixing sources to target weights.

Each source has a weight; the mix is as large as all documents together and
shares out its words by weight, but no source is repeated more than a given
number of times. A source's repetition rate is its target over its size. A
document is taken floor(rate) times, and once more if a number in [0, 1)
hashed from the seed and its id lies below the fraction, so reruns agree and
no document needs to see another.

Only per-source sums are gathered (partial sums before the shuffle), so a
source with a third of all rows costs one row per task. Null texts have size
0; a null source is a source of its own, the last. Rows that repeat an id are
taken equally often. An empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlake.llm.tables import WORD, read_corpus, uniform
from admitlake.session import materialize

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3

# The columns that a mix adds to its documents.
ADDED = ("mix_size", "mix_source_size", "mix_target", "mix_copies")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered_sources(sizes: DataFrame) -> DataFrame:
    """Number the sources from 0 in code-point order, null last, without sorting them in one task."""
    order = F.col("source").asc_nulls_last()
    ranged = materialize(sizes.repartitionByRange(order).withColumn("part", F.spark_partition_id()), "sources")
    before = F.sum("n").over(Window.orderBy("part")) - F.col("n")  # one row per partition
    starts = ranged.groupBy("part").agg(F.count("*").alias("n")).select("part", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    return ranged.withColumn("place", place).join(starts, "part").select(
        "source", "source_size", (F.col("start") + F.col("place")).alias("position"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words of each source (source, source_size, target).

    Sources whose share by weight would exceed ``max_repeats`` times their
    size stop there, and the excess goes to the others by weight, until none
    is above. Each step is one aggregate over the per-source rows.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("position") % len(weights) + 1).cast("int"))
    weighted = materialize(numbered_sources(sizes).select(
        "source", "source_size", weight.alias("weight"), (F.col("source_size") * max_repeats).alias("most")), "weights")
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    per_weight, stopped = 0.0, -1
    while True:
        full = F.col("most") <= F.lit(per_weight) * F.col("weight")
        row = weighted.agg(F.count(F.when(full, 1)), F.sum(F.when(full, F.col("most")).otherwise(0)),
                           F.sum(F.when(~full, F.col("weight")).otherwise(0))).first()
        if row[0] == stopped or not row[2]:
            break
        stopped, per_weight = row[0], (total - row[1]) / row[2]
    shared = F.lit(per_weight) * F.col("weight")
    return weighted.select("source", "source_size", F.least(shared, F.col("most").cast("double")).alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 42) -> DataFrame:
    """The documents with ``mix_size``, ``mix_source_size``, ``mix_target`` and ``mix_copies``.

    Repeat each row ``mix_copies`` times to obtain the mix itself.
    """
    sized = docs.withColumn("mix_size", word_count(F.col("text")))
    per_source = sized.groupBy("source").agg(F.sum("mix_size").alias("source_size"))
    # Written first: Spark then knows how small the table is and need not shuffle the documents.
    targets = materialize(source_targets(per_source, weights, max_repeats), "targets").select(
        F.col("source").alias("mix_source"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"))
    rate = F.when(F.col("mix_source_size") > 0, F.col("mix_target") / F.col("mix_source_size")).otherwise(0.0)
    extra = (uniform(seed, F.col("doc_id")) < rate - F.floor(rate)).cast("long")
    return (sized.join(targets, sized["source"].eqNullSafe(targets["mix_source"]))
            .withColumn("mix_copies", F.floor(rate) + extra).drop("mix_source"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    own = F.struct(*[c for c in mixed.columns if c not in ADDED]).alias("document")
    copies = F.explode(F.sequence(F.lit(1), F.col("mix_copies")))
    return mixed.where("mix_copies > 0").select(own, copies).select("document.*")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_corpus(spark, tables, "documents", "doc_id", "text", "source")
    return mix(docs).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_copies") * F.col("mix_size")).alias("taken"))
