"""Documents packed into chunks, and counts of keys over all chunks.

Some questions about a text need facts from the whole corpus: how often each
of its n-grams occurs, or which of its passages occur elsewhere. Asking once
per word would move a row per word. Here documents are packed into chunks of
a few megabytes, each chunk asks once for each different key it holds, and
the answer comes back in the same order.

Keys travel as sorted arrays in a row per chunk and key range, so the largest
key range holds at most one entry per chunk for a key, however many copies of
a text there are, and a task holds one range or one chunk at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from admitlake.session import materialize

# Bytes of text in one chunk; a longer document is a chunk of its own.
CHUNK_BYTES = 4 << 20

# Chunks whose keys fill about one key range, which a task holds whole.
CHUNKS_PER_RANGE = 8

ANSWERS = "chunk long, kind int, part int, totals binary, distinct long"


def pack(table: pa.Table) -> bytes:
    """An Arrow table as compressed bytes."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def chunked(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write the rows of ``docs`` (with a ``text`` column) as chunks: (chunk, data).

    Chunk numbers are unique and, as the table is written, stay the same when
    a lost task runs again.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held, size = [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"chunk": [number], "data": [pack(pa.Table.from_batches(held))]})

        for batch in batches:
            ends = np.cumsum(np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0), np.int64) + 16)
            start = 0
            while start < len(ends):
                before = ends[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + chunk_bytes - size, "right")))
                held.append(batch.slice(start, stop - start))
                size += int(ends[stop - 1] - before)
                start = stop
                if size >= chunk_bytes or start < len(ends):
                    yield row()
                    number, held, size = number + 1, [], 0
        if held:
            yield row()

    return materialize(docs.mapInArrow(packed, "chunk long, data binary"), "chunks")


def planes(values: np.ndarray) -> bytes:
    """Numbers with their first, second, ... bytes together, so that small ones compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unplanes(data: bytes, kind=np.uint64) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).reshape(-1).view(kind)


def distinct_keys(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, each with the sum of its weights."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    sums = np.add.reduceat(weights[order].astype(np.uint64), first) if len(keys) else np.zeros(0, np.uint64)
    return keys[first], sums


def key_totals(chunks: DataFrame, keys_of: Callable[[pa.Table], list[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """For every chunk the sums, over all chunks, of the weights of its keys.

    ``keys_of`` gives for each kind of key the distinct sorted keys (uint64)
    of a chunk and their weights. The answer has a row for each chunk, kind
    and key range; its ``totals`` follow the order of the chunk's keys.
    ``distinct`` sums up to the number of different keys of a kind whose total
    is not 0. There are more key ranges the more chunks there are, so a range
    does not grow with the corpus.
    """
    spark = chunks.sparkSession
    ranges = max(4 * int(spark.conf.get("spark.sql.shuffle.partitions")), chunks.count() // CHUNKS_PER_RANGE)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, data in zip(batch["chunk"], batch["data"]):
                rows = []
                for kind, (keys, weights) in enumerate(keys_of(unpack(data))):
                    part = ((keys >> np.uint64(40)) * np.uint64(ranges) >> np.uint64(24)).astype(np.int64)
                    cuts = np.searchsorted(part, np.arange(ranges + 1))
                    rows += [(chunk, kind, p, planes(np.diff(keys[a:b], prepend=np.uint64(0))), planes(weights[a:b].astype(np.uint32)))
                             for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a]
                yield pd.DataFrame(rows, columns=["chunk", "kind", "part", "keys", "weights"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unplanes(k), dtype=np.uint64) for k in asked["keys"]]
        weights = [unplanes(w, np.uint32) for w in asked["weights"]]
        known, sums = distinct_keys(np.concatenate(keys), np.concatenate(weights))
        totals = [planes(sums[np.searchsorted(known, k)]) for k in keys]
        distinct = [int(np.count_nonzero(sums))] + [0] * (len(keys) - 1)
        return pd.DataFrame({"chunk": asked["chunk"], "kind": asked["kind"], "part": asked["part"], "totals": totals, "distinct": distinct})

    asked = chunks.mapInPandas(ask, "chunk long, kind int, part int, keys binary, weights binary")
    return materialize(asked.groupBy("kind", "part").applyInPandas(answer, ANSWERS), "totals")


def totals_of(answers: pd.DataFrame, kind: int) -> np.ndarray:
    """A chunk's totals of one kind, in the order of its keys."""
    own = answers[answers["kind"] == kind].sort_values("part")
    return np.concatenate([unplanes(t) for t in own["totals"]]) if len(own) else np.zeros(0, np.uint64)
