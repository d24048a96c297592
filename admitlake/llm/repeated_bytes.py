"""Removing byte strings that occur more than once, with a Burrows-Wheeler transform.

Windows of 200 bytes that may occur again arrive in pieces, those that could
be equal together. Their texts are joined into one, its suffixes sorted, and
the transform taken: the byte before each suffix. Starting from the interval
of all suffixes, every interval of suffixes with a common prefix is extended
backwards by each byte that precedes it, breadth first. The first interval to
end at some place in the order gives the length of the prefix that the
suffixes on both sides share there, so these lengths appear in increasing
order. The search stops at 200: places without a length by then separate
suffixes that share 200 bytes or more, which are the repeats.

All occurrences of a repeated string go, the first included. Matches never
cross documents. Null and empty texts have no bytes. Rows that repeat an id
are documents of their own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StringType

from admitlake.llm.chunks import chunked
from admitlake.llm.repeats import Units, covered, judged_chunks, repeated_pieces, scrambled, sliding_minimum, with_results
from admitlake.llm.tables import read_corpus

WINDOW_BYTES = 200
GRAM_BYTES = 32
SEPARATOR = 256

_BYTE_CODES = np.random.default_rng(29).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def gram_hashes(text: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes (a power of 2) from each byte on."""
    codes, factor, size = _BYTE_CODES[text], 0x9E3779B97F4A7C15, 1
    while size < gram:
        codes = codes[:-size] * np.uint64(factor) + codes[size:]
        factor, size = factor * factor % (1 << 64), size * 2
    return scrambled(codes)


def byte_units(window: int, gram: int, block: int = 1 << 16):
    """The bytes of a chunk, with the minimisers of their windows, a cache-sized block at a time."""

    def units_of(table: pa.Table) -> Units:
        docs = [(t or "").encode() for t in table["text"].to_pylist()]
        joined = b"".join(docs)
        text = np.frombuffer(joined, np.uint8)
        n = max(0, len(text) - window + 1)
        least, leading = np.zeros(n, np.uint64), np.zeros(n, bool)
        for a in range(0, n, block):
            b = min(n, a + block)
            grams = gram_hashes(text[a:b + window - 1], gram)
            least[a:b] = sliding_minimum(grams, window - gram + 1)
            leading[a:b] = grams[:b - a] == least[a:b]
        return Units(np.fromiter(map(len, docs), np.int64, len(docs)), least, leading, lambda a, b: joined[a:b])

    return units_of


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """The rotations of a text in the order of their first ``length`` symbols (9 bits each), by doubling."""
    rank, size = np.zeros(len(text), np.uint64), 7
    for i in range(size):
        rank = rank << np.uint64(9) | np.roll(text, -i).astype(np.uint64)
    while True:
        order = np.argsort(rank)
        sorted_rank = rank[order]
        group = np.cumsum(np.concatenate(([False], sorted_rank[1:] != sorted_rank[:-1])))
        if size >= length or group[-1] == len(text) - 1:
            return order
        rank = np.empty(len(text), np.uint64)
        rank[order] = group.astype(np.uint64)
        rank = rank << np.uint64(32) | np.roll(rank, -size)
        size *= 2


def repeated_starts(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` symbols from each place on also start elsewhere in the text, read in a circle."""
    n = len(text)
    order = suffix_order(text, length)
    before = text[order - 1]  # the transform
    by_symbol = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)  # the rank of a suffix once its preceding symbol is put in front
    step[by_symbol] = np.arange(n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    previous, following = np.full(n, -1), np.full(n, n)
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    following[by_symbol[:-1][same]] = by_symbol[1:][same]

    parted = np.zeros(n + 1, bool)  # between which ranks the common prefix is known to be shorter than length
    parted[[0, n]] = True
    start, end = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = end - start
        row = np.repeat(np.arange(len(sizes)), sizes)
        rank = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[row]
        # The first and last use of each symbol in an interval give the ends of the extended one.
        new_start = np.sort(step[rank[previous[rank] < start[row]]])
        new_end = np.sort(step[rank[following[rank] >= end[row]]]) + 1
        fresh = ~parted[new_end]
        start, end = new_start[fresh], new_end[fresh]
        parted[end] = True
        if not len(start):
            break
    repeated = np.empty(n, bool)
    repeated[order] = ~parted[:-1] | ~parted[1:]
    return repeated


def with_partners(group: pd.DataFrame, window: int, gram: int) -> np.ndarray:
    """Which pieces may share a window with another piece, or hold one twice.

    Equal windows hold their minimiser at the same place, so on one side of it
    they share at least half of their other bytes. A piece whose bytes there
    differ from all others on both sides has no partner. Where a piece holds
    its minimiser more than once, all pieces with that minimiser may.
    """
    pieces, grams, half = group["piece"].tolist(), group["gram"].to_numpy(), (window - gram) // 2
    lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
    ends = np.cumsum(lengths)
    hashes = gram_hashes(np.frombuffer(b"".join(pieces), np.uint8), gram)
    owner = np.repeat(np.arange(len(pieces)), lengths)[:len(hashes)]
    places = np.flatnonzero(hashes == grams.view(np.uint64)[owner])
    places = places[places + gram <= ends[owner[places]]]
    owner = owner[places]
    sides = []
    for i, at in zip(owner.tolist(), (places - (ends - lengths)[owner]).tolist()):
        piece = pieces[i]
        sides.append((piece[at - half:at] if at >= half else None, piece[at + gram:at + gram + half] if at + gram + half <= len(piece) else None))
    found = pd.DataFrame(sides, columns=["left", "right"]).assign(gram=grams[owner])
    shared = np.zeros(len(found), bool)
    for side in ("left", "right"):
        shared |= found.duplicated(["gram", side], keep=False).to_numpy() & found[side].notna().to_numpy()
    several = np.bincount(owner, minlength=len(pieces)) > 1
    partners = np.isin(grams, grams[several])
    partners[owner[shared]] = True
    return partners


def occurring_twice(window: int, gram: int):
    """For each piece the windows that occur again, in it or in another piece; all if the piece itself does."""

    def judge(group: pd.DataFrame) -> list[np.ndarray]:
        compared = with_partners(group, window, gram)
        lengths = group["piece"].map(len).to_numpy()
        sizes = np.where(compared, lengths + 1, 0)
        offsets = np.cumsum(sizes) - sizes
        text = np.full(int(sizes.sum()), SEPARATOR, np.uint16)
        for piece, a in zip(group["piece"][compared], offsets[compared]):
            text[a:a + len(piece)] = np.frombuffer(piece, np.uint8)
        repeated = repeated_starts(text, window) if len(text) else np.zeros(0, bool)
        return [np.arange(n - window + 1) if copies > 1 else np.flatnonzero(repeated[a:a + n - window + 1]) if among else np.zeros(0, np.int64)
                for a, n, copies, among in zip(offsets, lengths, group["copies"], compared)]

    return judge


def byte_windows(window: int):
    """The windows of a piece, in order."""
    return lambda piece: [piece[a:a + window] for a in range(len(piece) - window + 1)]


def _cleaned(docs: DataFrame, window: int, gram: int, column: str, kind: DataType, value) -> DataFrame:
    def finish(table: pa.Table, own: pd.DataFrame) -> dict[str, pa.Array]:
        docs = [(t or "").encode() for t in table["text"].to_pylist()]
        starts = [np.zeros(0, np.int64)]
        for places, marks in zip(own["places"], own["marks"]):
            starts.append((np.frombuffer(places, np.int64)[:, None] + np.frombuffer(marks, np.int32)).ravel())
        gone = covered(sum(map(len, docs)), np.concatenate(starts), window)
        rows, a = [], 0
        for text in docs:
            out = gone[a:a + len(text)]
            a += len(text)
            # Windows of one document may touch those of the next, so runs are counted within each.
            n_spans = int(np.count_nonzero(np.diff(out.astype(np.int8), prepend=0) == 1))
            kept = np.frombuffer(text, np.uint8)[~out].tobytes() if n_spans else text
            rows.append((len(text), int(out.sum()), n_spans, value(kept)))
        return dict(zip(["n_bytes", "n_removed", "n_spans", column], map(pa.array, zip(*rows))))

    chunks = chunked(docs)
    pieces = repeated_pieces(chunks, byte_units(window, gram), window)
    return judged_chunks(chunks, pieces, occurring_twice(window, gram), byte_windows(window), False, finish,
                         with_results(docs, ["n_bytes", "n_removed", "n_spans"], column, kind))


def without_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, gram: int = GRAM_BYTES) -> DataFrame:
    """The documents with n_bytes, n_removed, n_spans, and what is left as their text, without characters that a cut has split."""
    left = _cleaned(docs, window, gram, "text", StringType(), lambda kept: kept.decode(errors="ignore"))
    counts = ["n_bytes", "n_removed", "n_spans"]
    return left.select(*[c for c in docs.columns if c not in counts], *counts)


def deduplicated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Remove every byte under a repeated 200-byte string; counts and a digest of what is kept."""
    docs = read_corpus(spark, tables, "documents", "doc_id", "text")
    return _cleaned(docs, WINDOW_BYTES, GRAM_BYTES, "kept_sha256", StringType(), lambda kept: hashlib.sha256(kept).hexdigest())
