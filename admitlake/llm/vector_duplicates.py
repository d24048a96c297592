"""Near-duplicate vectors through spherical-cap filters.

A filter is a direction, and a vector passes it if it points close enough that
way. The directions form a product code: after a fixed random rotation a
vector is cut into two halves, each half has its own random code words, and a
filter is a pair of them. A vector's filters are thus decoded from two short
lists of products instead of being tried one by one. It passes all filters
whose product with it comes within ``SLACK`` of the best one's; two vectors
with a cosine of 0.98 then share a filter with near certainty, while
unrelated ones rarely do.

Vectors meet in the buckets of their filters and labels, where the cosine is
computed in double precision. A pair counts only in the first filter that it
shares, so links are counted without listing pairs. Equal vectors are one
member with a number of copies, and large buckets are divided over tasks.

Vectors that are null, zero or hold null or non-finite components, and those
without an id or a label, link with nothing. Vectors of different lengths
never link. Rows that repeat an id are vectors of their own with one id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.buckets import cells, dealt
from admitlake.llm.components import components, forest
from admitlake.llm.tables import read_corpus
from admitlake.llm.vectors import matrix, unit, usable
from admitlake.session import materialize

MIN_COSINE = 0.98

# For vectors of 64 components; shorter ones need fewer code words and more slack.
CODE_WORDS = 256
SLACK = 0.05


def code_books(size: int, seed: int = 11) -> list[np.ndarray]:
    """For each half of the rotated vector, a matrix from the vector to its products with the code words."""
    rng, code_words = np.random.default_rng([seed, size]), min(CODE_WORDS, 2 ** max(1, size // 8))
    rotation = np.linalg.qr(rng.normal(size=(size, size)))[0]
    books = []
    for half in np.array_split(np.arange(size), 2 if size > 1 else 1):
        words = rng.normal(size=(code_words, len(half)))
        books.append(rotation[:, half] @ (words / np.linalg.norm(words, axis=1, keepdims=True)).T)
    return books if size > 1 else [books[0], np.zeros((1, 1))]


def passed_filters(rows: np.ndarray, books: list[np.ndarray], slack: float = SLACK) -> tuple[np.ndarray, np.ndarray]:
    """(row, filter) for every filter that each unit vector passes, by row and then filter."""
    first, second = (rows @ book / np.sqrt(2) for book in books)
    best = second.max(axis=1)
    least = first.max(axis=1) + best - slack
    row, a = np.nonzero(first >= (least - best)[:, None])
    at, b = np.nonzero(first[row, a][:, None] + second[row] >= least[row][:, None])
    return row[at], a[at] * second.shape[1] + b


def filters(vector: Column) -> Column:
    """The sorted filters of a vector column as ``array<long>``."""

    @F.arrow_udf("array<long>")
    def batch(vectors: pa.Array) -> pa.Array:
        sizes = np.asarray(pa.compute.list_value_length(vectors))
        found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(vectors)
        for size in np.unique(sizes):
            books, own = code_books(int(size)), np.flatnonzero(sizes == size)
            for part in np.array_split(own, len(own) // 1000 + 1):
                row, code = passed_filters(unit(matrix(vectors.take(pa.array(part)))), books, SLACK * np.sqrt(64 / size))
                for i, codes in zip(part, np.split(code, np.searchsorted(row, np.arange(1, len(part))))):
                    found[i] = codes
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))

    return batch.asNondeterministic()(vector)


def bucket_links(rows: np.ndarray, copies: np.ndarray, side: np.ndarray, here: int, codes: list[np.ndarray],
                 min_cosine: float) -> np.ndarray:
    """Which members of a bucket link here: near enough, and in no earlier bucket together."""
    near = rows @ rows.T >= min_cosine
    np.fill_diagonal(near, False)
    near &= (side[:, None] != side) | (side < 0)
    own = np.flatnonzero(near.any(axis=1))
    if len(own):
        earlier = [codes[i][codes[i] < here] for i in own]
        known, at = np.unique(np.concatenate(earlier), return_inverse=True)
        passed = np.zeros((len(own), len(known)), np.float32)
        passed[np.repeat(np.arange(len(own)), list(map(len, earlier))), at] = 1
        near[np.ix_(own, own)] &= passed @ passed.T == 0
    return near


def vector_links(classes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(a, b, n) from different vectors (id, label, vector, copies).

    Rows with a = b say that n other vectors link with a; the others connect
    what is linked.
    """
    members = classes.withColumn("codes", filters(F.col("vector"))).withColumn("code", F.explode("codes"))
    members = members.withColumn("bucket", F.xxhash64("label", F.size("vector"), "code"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cells(batches):
            cell, ids = np.asarray(table["cell"]), np.asarray(table["id"])
            side, copies, code = (np.asarray(table[c]) for c in ("side", "copies", "code"))
            starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1])))
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for a, b in zip(starts, [*starts[1:], len(cell)]):
                if b - a < 2:
                    continue
                group = table.slice(a, b - a)
                codes = [np.asarray(c.values) for c in group["codes"].combine_chunks()]
                near = bucket_links(unit(matrix(group["vector"])), copies[a:b], side[a:b], code[a], codes, min_cosine)
                own = np.flatnonzero(near.any(axis=1))
                if len(own):
                    i, j = np.nonzero(near)
                    links = forest(ids[a + i], ids[a + j])
                    out += [(ids[a + own], ids[a + own], near[own] @ copies[a:b]), (*links, np.zeros_like(links[0]))]
            if out:
                yield pa.RecordBatch.from_pydict(dict(zip("abn", map(np.concatenate, zip(*out)))))

    return dealt(members, "id").mapInArrow(compared, "a long, b long, n long")


def vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label)."""
    takes_part = usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    own = F.when(takes_part, F.col("embedding"))
    rows = vectors.select("vec_id", "label", own.alias("vector"))
    classes = materialize(rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "different-vectors")
    links = materialize(vector_links(classes, min_cosine), "vector-links")
    counts = links.where("a = b").groupBy("a").agg(F.sum("n").alias("n"))
    groups = components(links.where("a <> b"))
    known = classes.join(counts, classes["id"] == counts["a"], "left").join(groups, "id", "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    found = rows.join(known, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return found.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                        F.col("vec_id").eqNullSafe(component).alias("kept"))


def grouped_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of all embeddings."""
    return vector_groups(read_corpus(spark, tables, "embeddings", "vec_id", "embedding", "label"))
