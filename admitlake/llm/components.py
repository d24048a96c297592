"""Connected components of a table of links, without gathering them anywhere.

Links are pairs of ids. Each task first replaces the links it holds by as few
that connect the same ids, then two steps alternate until nothing changes:
every id links its larger neighbours to its smallest one, and then its
smaller neighbours to the smallest of them. What remains is one link from
each id to the smallest of its component. Only minima are aggregated, so an
id with very many links costs one row per task, and the joins can be split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitlake.session import materialize


def smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 and links a-b, the smallest node that each can reach."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new[new], new):
            new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (id, smallest id it reaches) that connect the same ids as a-b."""
    ids, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    label = smallest_reachable(at[:len(a)], at[len(a):], len(ids))
    own = np.flatnonzero(label != np.arange(len(ids)))
    return ids[own], ids[label[own]]


def _thinned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    a = b = np.zeros(0, np.int64)
    for batch in batches:
        a, b = forest(np.concatenate((a, np.asarray(batch["a"]))), np.concatenate((b, np.asarray(batch["b"]))))
    yield pa.RecordBatch.from_pydict({"a": a, "b": b})


def components(links: DataFrame) -> DataFrame:
    """(id, component_id) for every id in ``links`` (a, b: long, not null) that is not its component's smallest."""
    stars, before = links.select("a", "b"), None
    while True:
        stars = stars.where("a <> b").mapInArrow(_thinned, "a long, b long")
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = larger.distinct().where("a <> b")  # every link now runs from an id to a smaller one
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
        stars = materialize(small.union(lowest.select("a", "low")).distinct(), "links")
        state = tuple(stars.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first())
        if state == before:
            return stars.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        before = state
