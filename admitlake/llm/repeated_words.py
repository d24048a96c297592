"""Removing passages that were seen before, by super-k-mers of words.

Windows of consecutive words that share a minimiser travel as one packed
string to the bucket of that minimiser. There all windows are sorted by their
words and then by place, which finds the first occurrence of each exactly;
words under any later occurrence go.

Null and empty texts have no words. A null id counts as the smallest. Rows
that repeat an id are in the same place, so neither is later than the other.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from admitlake.llm.chunks import chunked
from admitlake.llm.repeats import FIRST_ID, Units, covered, judged_chunks, repeated_pieces, scrambled, sliding_minimum, with_results
from admitlake.llm.tables import read_corpus

WINDOW_WORDS = 20
GRAM_WORDS = 6


def word_units(window: int, gram: int):
    """The words of a chunk, with the minimisers of their windows."""

    def units_of(table: pa.Table) -> Units:
        docs = [(t or "").encode().split() for t in table["text"].to_pylist()]
        words = [w for d in docs for w in d]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
        grams = np.zeros(max(0, len(words) - gram + 1), np.uint64)
        for i in range(gram):
            grams = grams * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(grams)]
        grams = scrambled(grams)
        least = sliding_minimum(grams, window - gram + 1) if len(words) >= window else np.zeros(0, np.uint64)
        return Units(np.fromiter(map(len, docs), np.int64, len(docs)), least, grams[:len(least)] == least, lambda a, b: b" ".join(words[a:b]))

    return units_of


def word_windows(window: int):
    """The windows of a piece, in order."""

    def windows_of(piece: bytes) -> list[bytes]:
        ends = [0, *accumulate(len(word) + 1 for word in piece.split())]
        return [piece[a:b - 1] for a, b in zip(ends, ends[window:])]

    return windows_of


def seen_before(window: int):
    """For each piece the windows of its first occurrence that also start earlier."""

    windows_of = word_windows(window)

    def judge(group: pd.DataFrame) -> list[np.ndarray]:
        windows = []
        for i, (piece, doc, start) in enumerate(zip(group["piece"], group["first_doc"], group["first_start"])):
            windows += [(text, doc, start + o, i, o) for o, text in enumerate(windows_of(piece))]
        windows.sort()
        marks: list[list[int]] = [[] for _ in range(len(group))]
        first = (None, None, None)
        for text, doc, start, i, o in windows:
            if text != first[0]:
                first = (text, doc, start)
            elif (doc, start) != first[1:]:
                marks[i].append(o)
        return [np.array(m, np.int32) for m in marks]

    return judge


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, gram: int = GRAM_WORDS) -> DataFrame:
    """The documents without their text, with n_words, n_removed and ``kept``: the words left, one space between them."""
    return _cleaned(docs, window, gram, "kept", bytes.decode)


def _cleaned(docs: DataFrame, window: int, gram: int, column: str, value) -> DataFrame:
    def finish(table: pa.Table, own: pd.DataFrame) -> dict[str, pa.Array]:
        docs = [(t or "").encode().split() for t in table["text"].to_pylist()]
        lengths = np.fromiter(map(len, docs), np.int64, len(docs))
        offsets = np.cumsum(lengths) - lengths
        known = table["doc_id"].fill_null(FIRST_ID).to_numpy()
        places = [np.frombuffer(p, np.int64) for p in own["places"]]
        piece = np.repeat(np.arange(len(own)), np.fromiter(map(len, places), np.int64, len(places)))
        place = np.concatenate([np.zeros(0, np.int64), *places])
        at = np.searchsorted(offsets, place, "right") - 1
        first = (known[at] == own["first_doc"].to_numpy()[piece]) & (place - offsets[at] == own["first_start"].to_numpy()[piece])
        # Every window of a later copy goes, and those of the first copy that are marked.
        sizes = own["n_windows"].to_numpy()[piece[~first]]
        later = np.repeat(place[~first] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        marks = own["marks"].tolist()
        starts = [later, *(p + np.frombuffer(marks[i], np.int32) for i, p in zip(piece[first].tolist(), place[first].tolist()) if marks[i])]
        gone = covered(int(lengths.sum()), np.concatenate(starts), window)
        rows = []
        for words, offset in zip(docs, offsets.tolist()):
            out = gone[offset:offset + len(words)]
            kept = b" ".join(compress(words, (~out).tolist()) if out.any() else words)
            rows.append((len(words), int(out.sum()), value(kept)))
        return dict(zip(["n_words", "n_removed", column], map(pa.array, zip(*rows))))

    units = word_units(window, gram)
    chunks = chunked(docs)
    pieces = repeated_pieces(chunks, units, window)
    return judged_chunks(chunks, pieces, seen_before(window), word_windows(window), True, finish,
                         with_results(docs, ["n_words", "n_removed"], column, StringType()))


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Remove every 20-word passage that was seen before; counts and a digest of what is kept."""
    docs = read_corpus(spark, tables, "documents", "doc_id", "text")
    return _cleaned(docs, WINDOW_WORDS, GRAM_WORDS, "kept_sha256", lambda kept: hashlib.sha256(kept).hexdigest())
