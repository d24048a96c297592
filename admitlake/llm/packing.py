"""Packing documents into training sequences by column generation.

A sequence holds a fixed number of tokens and is padded to it; one whose length
is a power of two is left as it is. A document's full lengths are sequences of
their own, so what has to be packed is its tail. How tails go together is a
cutting-stock problem over the histogram of their lengths: a pattern is a
set of lengths that share a sequence, and a linear program decides how often
each pattern is used, paying for padding and a little for every tail outside a
pattern. Starting from patterns that fill sequences exactly, a knapsack over
the program's prices finds the patterns that would lower its cost, until the
cost is within ``GAP`` of the number of tokens or no pattern helps. The program
sees only the histogram, so it is as small for a large corpus as for a small one.

Rounded to whole numbers, the patterns take the tails of each length in order
of rank. Tails that no pattern takes follow each other and are cut where a
sequence ends, without padding; what remains last is cut into powers of two.

Tokens are written once and not sorted: a document's rank is its place among
the tails of that length in its partition plus those of earlier partitions.

Null and empty texts consist of the end token alone. Rows that repeat an id are
packed each. An empty table gives no sequences.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from admitlake.llm.byte_pairs import encoder
from admitlake.llm.tables import read_corpus
from admitlake.session import lookup_join, materialize

SEQUENCE_TOKENS = 2048
END_TOKEN = 1

# What leaving a tail to be cut costs, in tokens of padding, and how near the plan gets to no cost at all.
CUT_COST = 8
GAP = 0.001
# Pricing steps at most; the tails that the patterns then leave are cut.
MAX_STEPS = 60


# Tokens


def read_vocabulary(path: str) -> tuple[bytes, dict[str, int]]:
    """The ranks of a byte-level tokenizer's JSON file, in the form of a rank file, and its special tokens."""
    with open(path, encoding="utf-8") as f:
        tokenizer = json.load(f)
    special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    # The file writes a byte as the character with its number if that can be seen, else as one from 256 on.
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in seen]
    byte_of = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}
    lines = [base64.b64encode(bytes(byte_of[c] for c in token)) + b" %d" % rank
             for token, rank in tokenizer["model"]["vocab"].items() if token not in special]
    return b"\n".join(lines), special


def default_vocabulary_file() -> str:
    """The 50k byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenizer(vocabulary: tuple[bytes, dict[str, int]]) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its ids, special tokens recognised, with the end token."""
    ranks, special = vocabulary
    ids_of = encoder(ranks)
    specials = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None

    def tokens(text: str | None) -> np.ndarray:
        text = text or ""
        pieces = specials.split(text) if specials and any(s in text for s in special) else [text]
        return np.concatenate([*([special[p]] if p in special else ids_of(p) for p in pieces), [END_TOKEN]]).astype("<u4")

    return tokens


# The plan


def padded(lengths: np.ndarray, size: int) -> np.ndarray:
    """What sequences of these lengths take up."""
    return np.where(lengths & (lengths - 1) == 0, lengths, size)


def exact_patterns(counts: np.ndarray, size: int) -> list[list[int]]:
    """Patterns that fill a sequence, longest tail first, each used until one of its lengths is used up."""
    left, found = counts.astype(float), []
    for longest in range(size - 1, 0, -1):
        while left[longest] > 1e-6:
            lengths, room = [longest], size - longest
            while room:
                both = np.minimum(left[1:room], left[room - 1:0:-1])
                if left[room]:
                    more = [room]
                elif len(both) and both.max():
                    more = [int(both.argmax()) + 1, room - int(both.argmax()) - 1]
                elif room > 1 and left[1:room].max():
                    more = [int(left[1:room].argmax()) + 1]
                else:
                    break
                lengths, room = lengths + more, room - sum(more)
            if room:
                break
            kinds, each = np.unique(lengths, return_counts=True)
            times = left[kinds] / each
            gone = int(times.argmin())
            left[kinds] -= times[gone] * each
            left[kinds[gone]] = 0
            found.append(lengths)
    return found


def knapsack(value: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each total length the greatest value of tails that add up to it, and the last of them."""
    best, last = np.full(size + 1, -np.inf), np.zeros(size + 1, np.int64)
    best[0] = 0.0
    for total in range(1, size + 1):
        options = best[total - 1::-1] + value[1:total + 1]
        last[total] = options.argmax() + 1
        best[total] = options[last[total] - 1]
    return best, last


def candidates(value: np.ndarray, size: int, most: int = 100) -> list[list[int]]:
    """Patterns worth more than the sequence that they take up, the best for each first tail."""
    best, last = knapsack(value, size)
    totals = np.arange(size + 1)
    gain = best - padded(totals, size)
    full = best[::-1] + value - size  # a tail of each length, and the best that fills the rest
    starts = [(0, int(gain.argmax()))] if gain.max() > 1e-6 else []
    starts += [(int(first), size - int(first)) for first in np.argsort(-full)[:most] if full[first] > 1e-6]
    found = []
    for first, rest in starts:
        lengths = [first] if first else []
        while rest:
            lengths.append(int(last[rest]))
            rest -= lengths[-1]
        found.append(lengths)
    return found


class Program:
    """The linear program's present solution: for each length one column, with how much it is used.

    At first a column leaves the tails of its length to be cut. ``price`` is
    what one more tail of each length would cost.
    """

    def __init__(self, counts: np.ndarray, size: int) -> None:
        self.size, self.lengths = size, np.flatnonzero(counts)
        self.row_of = np.zeros(size + 1, np.int64)
        self.row_of[self.lengths] = np.arange(len(self.lengths))
        self.patterns: list[list[int] | None] = [None] * len(self.lengths)
        self.used, self.inverse = counts[self.lengths].astype(float), np.eye(len(self.lengths))
        self.price = self.lengths + float(CUT_COST)
        self.tails = counts[self.lengths]

    def gain(self, pattern: list[int]) -> float:
        """How much cheaper a use of the pattern makes the solution."""
        return float(self.price[self.row_of[pattern]].sum() - padded(np.array(sum(pattern)), self.size))

    def enter(self, pattern: list[int]) -> None:
        """Use the pattern as often as the solution allows, in place of the column that limits it."""
        change = self.inverse[:, self.row_of[pattern]].sum(axis=1)
        ratio = np.divide(self.used, change, out=np.full(len(change), np.inf), where=change > 1e-9)
        row = int(ratio.argmin())
        amount, pivot = ratio[row], self.inverse[row] / change[row]
        self.used = np.maximum(self.used - amount * change, 0.0)
        self.price -= self.gain(pattern) * pivot
        rows, columns = np.flatnonzero(change), np.flatnonzero(pivot)
        self.inverse[np.ix_(rows, columns)] -= np.outer(change[rows], pivot[columns])
        self.inverse[row], self.used[row], self.patterns[row] = pivot, amount, pattern

    def cost(self) -> float:
        return float((self.price * self.tails).sum())


def planned(counts: np.ndarray, size: int = SEQUENCE_TOKENS, gap: float = GAP, max_steps: int = MAX_STEPS) -> list[tuple[list[int], int]]:
    """Patterns of tail lengths and how often to use each, given how many tails have each length below ``size``."""
    program = Program(counts, size)
    for pattern in exact_patterns(counts, size):
        program.enter(pattern)
    for _ in range(max_steps):
        if program.cost() <= (1 + gap) * (program.lengths * program.tails).sum():
            break
        value = np.full(size + 1, -np.inf)
        value[program.lengths] = program.price
        found = candidates(value, size)
        if not found:
            break
        for pattern in found:  # the prices change with each that enters
            if program.gain(pattern) > 1e-6:
                program.enter(pattern)
    return rounded([(p, use) for p, use in zip(program.patterns, program.used) if p], counts)


def rounded(patterns: list[tuple[list[int], float]], counts: np.ndarray) -> list[tuple[list[int], int]]:
    """Use each pattern a whole number of times, rounded up where tails are left for it, greatest fraction first."""
    left, times = counts.copy(), [int(use + 1e-6) for _, use in patterns]
    kinds = [np.unique(lengths, return_counts=True) for lengths, _ in patterns]
    for (lengths, each), n in zip(kinds, times):
        left[lengths] -= n * each
    for i in sorted(range(len(patterns)), key=lambda i: times[i] - patterns[i][1]):
        lengths, each = kinds[i]
        if patterns[i][1] > times[i] + 1e-6 and (left[lengths] >= each).all():
            left[lengths] -= each
            times[i] += 1
    return [(lengths, n) for (lengths, _), n in zip(patterns, times) if n]


class Layout:
    """Where each tail goes, given its length and its rank among the tails of that length.

    Sequences are numbered from 0: first those of the patterns, then those of
    the tails that are cut, then documents' full lengths.
    """

    def __init__(self, patterns: list[tuple[list[int], int]], counts: np.ndarray, size: int = SEQUENCE_TOKENS) -> None:
        self.size, taken, self.slots, sequence = size, np.zeros(size + 1, np.int64), {}, 0
        for lengths, times in patterns:
            offset = 0
            for length, each in zip(*map(np.ndarray.tolist, np.unique(lengths, return_counts=True))):
                self.slots.setdefault(length, []).append((int(taken[length]), each, sequence, offset))
                taken[length] += times * each
                offset += each * length
            sequence += times
        self.first_ranks = {length: [s[0] for s in slots] for length, slots in self.slots.items()}
        self.taken = taken.tolist()
        tokens = (counts - taken) * np.arange(size + 1)
        self.before = (np.cumsum(tokens) - tokens).tolist()
        total = int(tokens.sum())
        # Where the last, shorter stretch of the cut tails starts, and the powers of two that it consists of.
        self.cuts = [total - total % size]
        for bit in range(size.bit_length(), -1, -1):
            if total % size >> bit & 1:
                self.cuts.append(self.cuts[-1] + (1 << bit))
        self.cut_from = sequence
        self.full_from = sequence + total // size + len(self.cuts) - 1

    def places(self, length: int, rank: int) -> Iterator[tuple[int, int, int]]:
        """(length, sequence, offset) of each piece of a tail."""
        from bisect import bisect_right

        if rank < self.taken[length]:
            first, each, sequence, offset = self.slots[length][bisect_right(self.first_ranks[length], rank) - 1]
            yield length, sequence + (rank - first) // each, offset + (rank - first) % each * length
            return
        at = self.before[length] + (rank - self.taken[length]) * length
        end = at + length
        while at < end:
            if at < self.cuts[0]:
                number, start = at // self.size, at - at % self.size
                stop = start + self.size
            else:
                i = bisect_right(self.cuts, at)
                number, start, stop = self.cuts[0] // self.size + i - 1, self.cuts[i - 1], self.cuts[i]
            piece = min(end, stop) - at
            yield piece, self.cut_from + number, at - start
            at += piece


# Documents


def tokenized(docs: DataFrame, vocabulary: tuple[bytes, dict[str, int]], size: int) -> DataFrame:
    """Write the tokens of all documents, with their place in their partition among tails of equal length.

    ``nth`` counts earlier tails of the same length, ``full`` the full lengths
    of earlier documents and of this one.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tokens_of = TaskContext.get().partitionId(), tokenizer(vocabulary)
        seen, full = [0] * size, 0
        for batch in batches:
            ids, tails, nths, fulls = [], [], [], []
            for text in batch["text"]:
                tokens = tokens_of(text.as_py())
                tail = len(tokens) % size
                full += len(tokens) // size
                ids.append(tokens.tobytes()), tails.append(tail), nths.append(seen[tail]), fulls.append(full)
                seen[tail] += 1
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int64()),
                 *[pa.array(c, pa.int64()) for c in (tails, nths, fulls)]], ["doc_id", "ids", "part", "tail", "nth", "full"])

    schema = "doc_id long, ids binary, part long, tail long, nth long, full long"
    return materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema), "tokens")


def pack(docs: DataFrame, vocabulary: tuple[bytes, dict[str, int]], size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most ``size`` tokens, a power of two.

    Returns a row per piece: doc_id, start (its document's tokens before it),
    ids (little-endian unsigned 32-bit numbers), doc_tokens, sequence_id and
    offset in the sequence.
    """
    tokens = tokenized(docs, vocabulary, size)
    # A row for each partition and tail length, with the tails of that length and the full lengths of earlier partitions.
    groups = materialize(tokens.groupBy("part", "tail").agg(F.count("*").alias("n"), F.max("full").alias("full")), "tails")
    earlier = F.sum("n").over(Window.partitionBy("tail").orderBy("part")) - F.col("n")
    per_part = groups.groupBy("part").agg(F.max("full").alias("full"))
    full_before = F.sum("full").over(Window.orderBy("part")) - F.col("full")  # one row per partition
    starts = materialize(groups.select("part", "tail", earlier.alias("tails_before")).join(
        per_part.select("part", full_before.alias("full_before")), "part"), "ranks")
    counts = np.zeros(size + 1, np.int64)
    for tail, n in groups.groupBy("tail").agg(F.sum("n")).where("tail > 0").collect():  # at most ``size`` rows
        counts[tail] = n
    layout = Layout(planned(counts, size), counts, size)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            columns = [batch[c].to_pylist() for c in ("doc_id", "tail", "nth", "full", "tails_before", "full_before")]
            for ids, doc, tail, nth, full, tails_before, full_before in zip(batch["ids"], *columns):
                data = memoryview(ids.as_buffer())
                n_tokens = len(data) // 4
                n_full = n_tokens // size
                sequence = layout.full_from + full_before + full - n_full
                places = [(size, sequence + i, 0) for i in range(n_full)]
                places += layout.places(tail, nth + tails_before) if tail else []
                start = 0
                for length, sequence, offset in places:
                    rows.append((doc, start, bytes(data[4 * start:4 * (start + length)]), n_tokens, sequence, offset))
                    start += length
            values = list(zip(*rows)) or [()] * 6
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types)],
                                             ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

    return lookup_join(tokens, starts, ["part", "tail"]).mapInArrow(
        cut, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents; a checksum stands for the tokens of each piece."""
    pieces = pack(read_corpus(spark, tables, "documents", "doc_id", "text"), read_vocabulary(default_vocabulary_file()))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
