"""Approximate nearest neighbours through learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and the
graph is cut in halves again and again, each time at the middle of the order
in which neighbours stand close together, so the partitions are balanced and
cut few links. A softmax classifier then learns from a vector which partitions
hold its neighbours.

The classifier places every vector in one partition, and sends a query to the
most probable partitions until they should hold ``COVERAGE`` of its
neighbours. There the query is compared with all vectors by inner product in
double precision, and the best of all partitions are its neighbours.

Partitions are divided into blocks of vectors and of queries, so a task holds
a bounded number of both. Vectors that are null, zero or hold null or
non-finite components take no part, nor do those without an id or of another
length than the sample's. Rows that repeat an id are candidates of their own,
though never for a query with their id.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlake.llm.tables import read_corpus, uniform
from admitlake.llm.vectors import matrix, unit, usable
from admitlake.session import materialize

SAMPLE_ROWS = 4000
PARTITIONS = 16
COVERAGE = 0.96
BLOCK_ROWS = 4000


def nearest(rows: np.ndarray, k: int) -> np.ndarray:
    """The k nearest other rows of each row by inner product, a thousand rows at a time."""
    found = []
    for start in range(0, len(rows), 1000):
        products = rows[start:start + 1000] @ rows.T
        products[np.arange(len(products)), start + np.arange(len(products))] = -np.inf
        found.append(np.argpartition(-products, k - 1, axis=1)[:, :k])
    return np.concatenate(found)


def halves(neighbors: np.ndarray, members: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Cut some nodes of the graph into two equal parts with few links between them."""
    place = np.full(len(neighbors), -1)
    place[members] = np.arange(len(members))
    near = place[neighbors[members]]
    a, b = np.repeat(np.arange(len(members)), near.shape[1])[near.ravel() >= 0], near[near >= 0]
    degree = np.bincount(a, minlength=len(members)) + np.bincount(b, minlength=len(members)) + 1.0
    value = rng.normal(size=len(members))
    for _ in range(60):  # the slowest non-constant mode of averaging over neighbours
        value -= (value * degree).sum() / degree.sum()
        value = (value + np.bincount(a, value[b], len(members)) + np.bincount(b, value[a], len(members))) / degree
        value /= np.abs(value).max() + 1e-300
    order = np.argsort(value, kind="stable")
    return members[order[:len(order) // 2]], members[order[len(order) // 2:]]


def balanced_partitions(neighbors: np.ndarray, n_partitions: int) -> np.ndarray:
    """The partition of every node; ``n_partitions`` is a power of 2."""
    rng, parts = np.random.default_rng(5), [np.arange(len(neighbors))]
    while len(parts) < n_partitions:
        parts = [half for part in parts for half in halves(neighbors, part, rng)]
    label = np.zeros(len(neighbors), np.int64)
    for i, part in enumerate(parts):
        label[part] = i
    return label


def softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def fit_router(rows: np.ndarray, n_partitions: int = PARTITIONS, k: int = 20, steps: int = 400) -> np.ndarray:
    """Weights (length + 1 by partitions) that predict the share of a vector's neighbours in each partition."""
    rows = unit(rows)
    if len(rows) < 4 * n_partitions:
        return np.zeros((rows.shape[1] + 1, 1))
    neighbors = nearest(rows, min(k, len(rows) - 1))
    label = balanced_partitions(neighbors, n_partitions)
    share = np.zeros((len(rows), n_partitions))
    np.add.at(share, (np.repeat(np.arange(len(rows)), neighbors.shape[1]), label[neighbors.ravel()]), 1 / neighbors.shape[1])
    inputs = np.column_stack((rows, np.full(len(rows), 0.1)))
    weights, speed = np.zeros((inputs.shape[1], n_partitions)), 0.0
    for _ in range(steps):
        slope = inputs.T @ (softmax(inputs @ weights) - share) / len(rows)
        speed = 0.9 * speed - 4.0 * (slope + 1e-5 * weights)
        weights = weights + speed
    return weights


def routes(rows: np.ndarray, weights: np.ndarray, coverage: float) -> list[np.ndarray]:
    """The partitions of each vector, most probable first, until they cover enough; at least one."""
    chance = softmax(np.column_stack((unit(rows), np.full(len(rows), 0.1))) @ weights)
    order = np.argsort(-chance, axis=1, kind="stable")
    before = np.cumsum(np.take_along_axis(chance, order, 1), axis=1) - np.take_along_axis(chance, order, 1)
    return [o[b < coverage] for o, b in zip(order, before)]


def routed(vector: Column, weights: np.ndarray, coverage: float) -> Column:
    """Partitions of a vector column as ``array<int>``; coverage 0 gives the most probable one."""

    @F.arrow_udf("array<int>")
    def batch(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.list_(pa.int32()))
        found = routes(matrix(vectors), weights, max(coverage, 1e-12))
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found).astype(np.int32))

    return batch.asNondeterministic()(vector)


def best_in_block(k: int):
    """Compares a block's queries with its vectors and keeps the best k of each query."""

    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            vectors = vectors.sort_values("id")
            ids, rows = vectors["id"].to_numpy(), np.stack(vectors["vector"].to_numpy()).astype(np.float64)
            for start in range(0, len(queries), 500):
                part = queries.iloc[start:start + 500]
                own, asked = part["id"].to_numpy(), np.stack(part["vector"].to_numpy()).astype(np.float64)
                products = asked @ rows.T
                products[own[:, None] == ids] = -np.inf
                order = np.argsort(-products, axis=1, kind="stable")[:, :k]
                found = pd.DataFrame({"query_id": np.repeat(own, order.shape[1]), "vec_id": ids[order.ravel()],
                                      "score": np.take_along_axis(products, order, 1).ravel()})
                out.append(found[found["score"] > -np.inf])
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return search


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20, coverage: float = COVERAGE) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k nearest vectors (vec_id, embedding) found for each query."""
    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    total = rows.count()
    sample = rows.where(uniform(3, F.col("id")) < SAMPLE_ROWS / max(total, 1)).select("vector").toPandas()["vector"]  # about SAMPLE_ROWS rows
    if not len(sample):
        sample = rows.limit(1).select("vector").toPandas()["vector"]
    if not len(sample):
        return rows.selectExpr("id as query_id", "1 as rank", "id as vec_id", "0D as score").limit(0)
    size = int(sample.map(len).mode()[0])
    weights = fit_router(np.stack([v for v in sample if len(v) == size]).astype(np.float64))
    rows = rows.where(F.size("vector") == size)
    placed = materialize(rows.withColumn("part", routed(F.col("vector"), weights, 0.0)[0]), "placed-vectors")
    asked = placed.where("asks").select("id", "vector").withColumn("part", F.explode(routed(F.col("vector"), weights, coverage)))
    blocks = F.lit(max(1, round(2 * total / weights.shape[1] / BLOCK_ROWS)))
    query_blocks = F.lit(max(1, round(placed.where("asks").count() / BLOCK_ROWS)))
    own = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    left = asked.withColumn("block", every(blocks)).withColumn("query_block", own(query_blocks))
    right = placed.withColumn("block", own(blocks)).withColumn("query_block", every(query_blocks))
    cell = ["part", "block", "query_block"]
    found = left.groupBy(*cell).cogroup(right.drop("asks").groupBy(*cell)).applyInPandas(
        best_in_block(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    return nearest_vectors(read_corpus(spark, tables, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)
