"""SimHash near-duplicates by a generalised pigeonhole search.

A document's 64-bit fingerprint has a bit set where more than half of its
shingles' hashes have it. Documents link when their fingerprints differ in few
bits, and a group is everything that links reach.

Bits that tend to agree are put into the same partition, so that the others
stay selective. If two fingerprints differ in at most d bits, then for any
thresholds t_i of the m partitions that sum to d - m + 1 some partition
differs in at most t_i bits (t_i = -1 leaves a partition out). The thresholds,
and the number of partitions, are those for which dynamic programming
estimates the least work: rows to send plus candidates to compare. Each
fingerprint is sent to a bucket for every way to leave t_i bits out of
partition i; members of a bucket are candidates and compared in full.

Equal fingerprints are one row from the start, however many documents have
them, and buckets of any size are divided, so no group lands in one task.
Tasks return links that connect what they found linked, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.buckets import cells, dealt, pairs
from admitlake.llm.components import components, forest
from admitlake.llm.tables import read_corpus
from admitlake.session import lookup_join, materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as an unsigned number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(words[i:i + shingle_words]), SEED)
                          for i in range(max(1, len(words) - shingle_words + 1))), np.uint64)
    return int(majority(hashes))


def majority(hashes: np.ndarray) -> np.uint64:
    """The bits set in over half of the hashes, counted a few thousand hashes at a time."""
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[start:start + 8192].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0]


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a long with the same bits."""

    @F.arrow_udf("long")
    def batch(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle_words) for t in texts], np.uint64).view(np.int64))

    return batch.asNondeterministic()(text)


def agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how often each two bits are equal in one, as a share."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((64, 64)), 0
        for batch in batches:
            bits = np.unpackbits(np.asarray(batch["print"]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            signs = bits.astype(np.float32) * 2 - 1
            total, n = total + signs.T @ signs, n + len(signs)
            ones = signs.sum(axis=0)
            np.fill_diagonal(total, np.diag(total) - len(signs) + ones)  # the diagonal holds sums of signs
        yield pa.RecordBatch.from_pydict({"cell": np.arange(4097), "value": np.append(total.ravel(), n)})

    rows = prints.select("print").mapInArrow(counted, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect()
    value = np.zeros(4097)
    for cell, total in rows:  # 4097 sums
        value[cell] = total
    return int(value[-1]), value[:-1].reshape(64, 64) / max(value[-1], 1)


def bit_groups(signs: np.ndarray, n_groups: int) -> list[list[int]]:
    """Partition the bits evenly, each group built around a bit from those that correlate with it most."""
    mean = np.diag(signs)
    related = np.abs(signs - np.outer(mean, mean))
    left, groups = set(range(64)), []
    for k in range(n_groups, 0, -1):
        size = len(left) // k
        first = max(left, key=lambda b: abs(mean[b]))
        group = [first]
        left.discard(first)
        while len(group) < size:
            nearest = max(left, key=lambda b: related[b, group].sum())
            group.append(nearest)
            left.discard(nearest)
        groups.append(sorted(group))
    return groups


def within(differ: np.ndarray, threshold: int) -> float:
    """The chance that at most ``threshold`` bits differ, given each bit's own chance."""
    chance = np.zeros(threshold + 2)
    chance[0] = 1.0
    for d in differ:
        chance[1:] = chance[1:] * (1 - d) + chance[:-1] * d
        chance[0] *= 1 - d
        chance[-1] = 0.0
    return float(chance.sum())


def plan(n: int, signs: np.ndarray, max_bits: int = MAX_BITS, row_cost: float = 200.0) -> list[tuple[list[int], int]]:
    """Partitions with their thresholds, for the least estimated work.

    ``row_cost`` is the work of sending a row, in comparisons of two candidates.
    """
    n, differ = max(n, 1), (1 - np.diag(signs) ** 2) / 2
    best: tuple[float, list[tuple[list[int], int]]] = (np.inf, [])
    for m in range(1, max_bits + 2):
        groups = bit_groups(signs, m)
        # by sum of thresholds so far: least work and the thresholds that give it
        options: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            grown: dict[int, tuple[float, list[int]]] = {}
            for spent, (work, chosen) in options.items():
                for t in range(-1, min(max_bits, len(group) - 1) + 1):
                    ways = comb(len(group), t) if t >= 0 else 0
                    more = work + ways * n * row_cost + (n * n / 2 * within(differ[group], t) * (t + 1) if t >= 0 else 0)
                    if spent + t not in grown or more < grown[spent + t][0]:
                        grown[spent + t] = (more, [*chosen, t])
            options = grown
        work, chosen = options[max_bits - m + 1]
        if work < best[0]:
            best = (work, [(g, t) for g, t in zip(groups, chosen) if t >= 0])
    return best[1]


def bucket_masks(partitions: list[tuple[list[int], int]]) -> list[int]:
    """For each partition and each way to leave out its threshold's number of bits, the bits that must agree."""
    return [sum(1 << b for b in group if b not in out) for group, t in partitions for out in combinations(group, t)]


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def linked_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) links between rows of ``prints`` (id, print: different fingerprints) that connect all near ones."""
    masks = bucket_masks(plan(*agreement(prints), max_bits))
    buckets = F.posexplode(F.transform(F.array(*[F.lit(signed(m)) for m in masks]), lambda m: m.bitwiseAND(F.col("print"))))
    members = prints.select("id", "print", buckets.alias("mask", "kept")).select("id", "print", F.xxhash64("mask", "kept").alias("bucket"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cells(batches):
            ids, bits = np.asarray(table["id"]), np.asarray(table["print"]).view(np.uint64)
            near = [(ids[i[hit]], ids[j[hit]]) for i, j in pairs(np.asarray(table["cell"]), np.asarray(table["side"]))
                    if (hit := np.bitwise_count(bits[i] ^ bits[j]) <= max_bits).any()]
            if near:
                a, b = forest(*map(np.concatenate, zip(*near)))
                yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return dealt(members, "id").mapInArrow(compared, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) of every document (doc_id, text).

    ``component_id`` is the smallest id that links reach. Null and empty texts
    have fingerprint 0 and link like others. Rows with a null id are kept, and
    are in the group of their fingerprint without naming it.
    """
    printed = materialize(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")), "fingerprints")
    prints = materialize(printed.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = components(materialize(linked_prints(prints.where("id is not null"), max_bits), "print-links"))
    named = materialize(prints.join(groups, "id", "left").select("print", F.coalesce("component_id", "id").alias("component_id")), "groups")
    return printed.join(named, "print").select("doc_id", "print", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each near-duplicate group; rows without an id all stay.

    Rows that repeat an id replace each other only if their fingerprints are equal.
    """
    groups = simhash_groups(docs, shingle_words, max_bits).where("doc_id is not null")
    named = F.col("doc_id") == F.col("component_id")
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("n"), F.max(named).alias("first"))
    # Most documents stay: the ids of the others are few enough to join without a shuffle of texts.
    others = materialize(ids.where("not first or n > 1"), "other-documents")
    single = lookup_join(docs, others.select("doc_id"), ["doc_id"], "left_anti")
    # Few rows share an id; only their fingerprints are computed again.
    several = lookup_join(docs, others.where("first").select("doc_id"), ["doc_id"], "left_semi").select(
        "doc_id", fingerprints(F.col("text"), shingle_words).alias("print"), F.struct(*docs.columns).alias("document"))
    firsts = groups.where(named).select("doc_id", "print").distinct()
    several = several.dropDuplicates(["doc_id", "print"]).join(firsts, ["doc_id", "print"], "left_semi").select("document.*")
    return single.select(*docs.columns).union(several)


def grouped_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint and group of every document."""
    groups = simhash_groups(read_corpus(spark, tables, "documents", "doc_id", "text"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
