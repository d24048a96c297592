"""Finding windows of text that occur more than once, without moving unique text.

A window is a fixed number of units (words or bytes). Its minimiser is the
smallest hash among the short grams in it. Neighbouring windows often share
one; such a run of windows travels as one piece of text, and equal windows
always travel under the same minimiser.

1. Every chunk of documents asks how often its minimisers occur in all chunks.
   Windows under one that occurs once are unique and stay where they are.
2. The other runs leave as pieces. Equal pieces become one before they meet
   the different ones with the same minimiser, so copies cost one row per task.
3. There a judge marks windows, and each chunk gets the marks of its pieces.
4. A frequent phrase shorter than a window has other neighbours in each
   document, so its minimiser may gather very many different pieces. Their
   windows are dealt by a hash of the whole window instead, so that equal ones
   still meet, and no task holds the group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructType

from admitlake.llm.chunks import distinct_keys, key_totals, totals_of, unpack
from admitlake.session import materialize

PIECES = ("chunk long, gram long, digest binary, piece binary, copies long, first_doc long, first_start long, places binary, n_windows long")
FIRST_ID = -(1 << 63)  # stands for a null id
MARKS = "digest binary, copies long, first_doc long, first_start long, marks binary"

# Bytes of different pieces with one minimiser that a judge may see together.
LARGEST_GROUP = 1 << 22


@dataclass
class Units:
    """The units of a chunk's documents, one after the other."""

    lengths: np.ndarray  # units of each document
    minimisers: np.ndarray  # of the window that starts at each unit
    leading: np.ndarray  # whether that window begins with its minimiser
    cut: Callable[[int, int], bytes]  # the text of a range of units


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[:size - width], values[width - size:]) if size < width else values


def scrambled(values: np.ndarray) -> np.ndarray:
    """Hashes in an order that does not depend on how they were built."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def runs(units: Units, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(minimiser, first window, end) of the runs of a document's windows that share one occurrence of a minimiser."""
    least, offsets = units.minimisers, np.cumsum(units.lengths) - units.lengths
    if not len(least):
        return least, np.zeros(0, np.int64), np.zeros(0, np.int64)
    cut = np.ones(len(least), bool)
    # A window that begins with its minimiser is the last to hold this occurrence of it.
    cut[1:] = (least[1:] != least[:-1]) | units.leading[:-1]
    cut[offsets[offsets < len(least)]] = True
    last = (offsets + units.lengths - window + 1)[units.lengths >= window]
    cut[last[last < len(least)]] = True
    start = np.flatnonzero(cut)
    end = np.append(start[1:], len(least))
    doc = np.searchsorted(offsets, start, "right") - 1
    whole = start + window <= offsets[doc] + units.lengths[doc]
    return least[start[whole]], start[whole], end[whole]


def repeated_pieces(chunks: DataFrame, units_of: Callable[[pa.Table], Units], window: int) -> DataFrame:
    """The pieces of each chunk whose minimiser occurs again, each different piece once with its places."""

    def minimisers(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        least = runs(units_of(table), window)[0]
        return [distinct_keys(least, np.ones(len(least), np.uint8))]

    def leave(chunk: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        table = unpack(chunk["data"].iloc[0])
        units = units_of(table)
        least, start, end = runs(units, window)
        again = totals_of(own, 0)[np.searchsorted(np.unique(least), least)] > 1 if len(least) else np.zeros(0, bool)
        least, start, end = least[again].view(np.int64), start[again], end[again]
        offsets = np.cumsum(units.lengths) - units.lengths
        doc = np.searchsorted(offsets, start, "right") - 1
        places = list(zip(table["doc_id"].fill_null(FIRST_ID).to_numpy()[doc].tolist(), (start - offsets[doc]).tolist()))
        found: dict[tuple[int, bytes, int], list[int]] = {}
        for i, (gram, a, b) in enumerate(zip(least.tolist(), start.tolist(), end.tolist())):
            found.setdefault((gram, units.cut(a, b + window - 1), b - a), []).append(i)
        number = chunk["chunk"].iloc[0]
        rows = [(number, gram, xxhash.xxh128_digest(piece), piece, len(own_places), *min(places[i] for i in own_places), start[own_places].tobytes(), size)
                for (gram, piece, size), own_places in found.items()]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")])

    totals = key_totals(chunks, minimisers)
    return materialize(chunks.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInPandas(leave, PIECES), "pieces")


def dealt_marks(different: DataFrame, windows_of: Callable[[bytes], list[bytes]], later_only: bool) -> DataFrame:
    """The marks of different pieces, by comparing hashes of all their windows.

    Marks every window that occurs again or, with ``later_only``, those that also start earlier.
    """

    def dealt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                windows = [windows_of(piece) for piece in part["piece"]]
                sizes = np.fromiter(map(len, windows), np.int64, len(windows))
                offset = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                hashes = np.frombuffer(b"".join(xxhash.xxh128_digest(w) for own in windows for w in own), np.int64).reshape(-1, 2)
                rows = part[["digest", "copies", "first_doc", "first_start"]].iloc[np.repeat(np.arange(len(part)), sizes)]
                yield pd.DataFrame({"high": hashes[:, 0], "low": hashes[:, 1], "digest": rows["digest"].to_numpy(), "offset": offset, "copies": rows["copies"].to_numpy(),
                                    "doc": rows["first_doc"].to_numpy(), "start": rows["first_start"].to_numpy() + offset})

    windows = different.select("digest", "piece", "copies", "first_doc", "first_start").mapInPandas(
        dealt, "high long, low long, digest binary, offset int, copies long, doc long, start long")
    place = F.struct("doc", "start")
    again = windows.groupBy("high", "low").agg(F.sum("copies").alias("n"), F.min(place).alias("first")).where("n > 1").drop("n")
    found = windows.drop("copies").join(again, ["high", "low"]).where((place != F.col("first")) if later_only else F.lit(True))
    offsets = found.groupBy("digest").agg(F.collect_list("offset").alias("offsets"))

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            marks = [b"" if o is None else np.sort(np.asarray(o, np.int32)).tobytes() for o in batch["offsets"]]
            yield batch.drop(columns="offsets").assign(marks=marks)

    return different.select("digest", "copies", "first_doc", "first_start").join(offsets, "digest", "left").mapInPandas(packed, MARKS)


def judged_chunks(chunks: DataFrame, pieces: DataFrame, judge: Callable[[pd.DataFrame], list[np.ndarray]],
                  windows_of: Callable[[bytes], list[bytes]], later_only: bool,
                  finish: Callable[[pa.Table, pd.DataFrame], dict[str, pa.Array]], result: StructType, group_bytes: int = 1 << 18) -> DataFrame:
    """Let ``judge`` mark windows of the different pieces, and ``finish`` each chunk with the marks of its pieces.

    The result has the columns that ``finish`` gives and, of the others that
    ``result`` names, those of the documents.

    The judge sees all pieces with the same minimiser together, and about
    ``group_bytes`` of text at a time. Groups beyond ``LARGEST_GROUP`` go to
    ``dealt_marks``, which needs the windows of a piece and whether only later
    ones count.
    """
    place = F.struct("first_doc", "first_start")

    def different(pieces: DataFrame) -> DataFrame:
        return pieces.groupBy("gram", "digest").agg(
            F.min("piece").alias("piece"), F.sum("copies").alias("copies"), F.min(place).alias("first")).select(
            "gram", "digest", "piece", "copies", "first.first_doc", "first.first_start")

    sizes = pieces.groupBy("gram", "digest").agg(F.min(F.octet_length("piece")).alias("size")).groupBy("gram").agg(F.sum("size").alias("size"))
    large = materialize(sizes.where(F.col("size") > LARGEST_GROUP).select("gram"), "large-groups")
    any_large = not large.isEmpty()
    small = pieces.join(F.broadcast(large), "gram", "left_anti") if any_large else pieces  # one row per LARGEST_GROUP bytes at most

    def marked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None
        for batch in batches:
            if not len(batch):
                continue
            grams = batch["gram"].to_numpy()
            borders = np.flatnonzero(np.diff(grams, prepend=grams[0] if last is None else last))  # where another minimiser begins
            total = np.concatenate(([0], np.cumsum(batch["piece"].map(len))))
            begin = 0
            while (i := np.searchsorted(total[borders], total[begin] + group_bytes - size)) < len(borders):
                held.append(batch[begin:borders[i]])
                yield judgement(pd.concat(held))
                held, size, begin = [], 0, borders[i]
            held.append(batch[begin:])
            size, last = size + total[-1] - total[begin], grams[-1]
        if held:
            yield judgement(pd.concat(held))

    def judgement(group: pd.DataFrame) -> pd.DataFrame:
        marks = [m.astype(np.int32).tobytes() for m in judge(group)]
        return group[["digest", "copies", "first_doc", "first_start"]].assign(marks=marks)

    marks = materialize(different(small).repartition("gram").sortWithinPartitions("gram").mapInPandas(marked, MARKS), "marks")
    if any_large:
        rest = materialize(different(pieces.join(F.broadcast(large), "gram", "left_semi")), "large-group-pieces")
        marks = marks.union(materialize(dealt_marks(rest, windows_of, later_only), "large-group-marks"))
    answers = pieces.select("chunk", "digest", "places", "n_windows").join(marks, "digest").drop("digest")

    def end(chunk: pa.Table, own: pa.Table) -> pa.Table:
        table = unpack(chunk["data"][0].as_py())
        new = finish(table, own.to_pandas())
        return pa.table({name: new.get(name, table[name] if name in table.column_names else None) for name in result.names})

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(end, result)


def with_results(docs: DataFrame, counts: list[str], column: str, kind: DataType) -> StructType:
    """The documents' columns without the text, then counts and one more column, which replace columns of the same names."""
    new = StructType([f for f in docs.schema if f.name not in ("text", column, *counts)])
    for name in counts:
        new = new.add(name, LongType())
    return new.add(column, kind)


def covered(n_units: int, starts: np.ndarray, window: int) -> np.ndarray:
    """Which units lie in a window that starts at one of ``starts``."""
    change = np.zeros(n_units + window + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change)[:n_units] > 0
