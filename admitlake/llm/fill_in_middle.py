"""Fill-in-the-middle training texts, cut at boundaries found by a wavelet matrix.

A text is cut into prefix, middle and suffix at ends of lines or sentences, and
written with the middle last, so that a model learns to fill a gap. Its parts
follow a marker each: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, or with the
suffix first. Texts that are empty or contain a marker stay plain.

The bytes of a batch of texts fall into four classes, and a wavelet matrix over
them answers how many of a class lie before any place. Sums of such ranks count
a text's units and its characters (bytes that do not continue one). A cut after
the k-th unit is where the summed rank of the classes that end a unit reaches
k: a bisection on ranks, for all texts of the batch at once. The last unit may
lack its end.

All draws are hashed from seed and id, so reruns agree, and no text needs
another. Null texts count as empty, a null id as the text ``null``. Rows that
repeat an id are cut by the same draws.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.tables import read_corpus

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Classes of bytes: other first bytes of characters, ends of lines, ends of sentences, and bytes within a character.
OTHER, LINE_END, SENTENCE_END, WITHIN = range(4)
CLASS_OF = np.zeros(256, np.uint8)
CLASS_OF[list(b"\n")] = LINE_END
CLASS_OF[list(b".!?")] = SENTENCE_END
CLASS_OF[0x80:0xC0] = WITHIN
UNIT_ENDS = {"line": (LINE_END,), "sentence": (LINE_END, SENTENCE_END)}

# Bytes of text under one matrix; a longer text has its own.
MATRIX_BYTES = 8 << 20


class Bits:
    """A bit vector that counts its ones before any place."""

    def __init__(self, bits: np.ndarray) -> None:
        self.words = np.packbits(np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little").view(np.uint64)
        self.before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)))

    def rank(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        rest = self.words[word] & ((np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1))
        return self.before[word] + np.bitwise_count(rest)


class WaveletMatrix:
    """Ranks of the classes 0 to 3: a bit vector for the high bits, and one for the low bits with the zeros of the first level in front."""

    def __init__(self, classes: np.ndarray) -> None:
        high = classes > 1
        self.high, self.low = Bits(high), Bits(np.concatenate((classes[~high], classes[high])) & 1)
        self.zeros = len(classes) - int(np.count_nonzero(high))

    def rank(self, kind: int, place: np.ndarray) -> np.ndarray:
        """How many of the class lie before each place."""
        ones = self.high.rank(place)
        start, end = (self.zeros, self.zeros + ones) if kind > 1 else (0, place - ones)
        found = self.low.rank(end) - self.low.rank(np.asarray(start))
        return found if kind & 1 else end - start - found

    def ranks(self, kinds: tuple[int, ...], place: np.ndarray) -> np.ndarray:
        return sum(self.rank(k, place) for k in kinds)

    def reach(self, kinds: tuple[int, ...], count: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The first place from ``low`` on with so many of the classes before it, ``high`` if there is none earlier."""
        while (low < high).any():
            middle = (low + high) >> 1
            enough = self.ranks(kinds, middle) >= count
            low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
        return low


def two_cuts(data: np.ndarray, ends: np.ndarray, first: np.ndarray, second: np.ndarray, kinds: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    """Cut texts that lie one after another in ``data`` and end at ``ends``.

    ``first`` and ``second`` are draws, taken modulo the number of units plus
    one. Returns for each text its units and the characters of prefix and middle.
    """
    matrix = WaveletMatrix(CLASS_OF[data])
    starts = np.concatenate(([0], ends[:-1]))
    before = matrix.ranks(kinds, starts)
    whole = matrix.ranks(kinds, ends) - before
    open_end = (ends > starts) & ~np.isin(CLASS_OF[data[np.maximum(ends - 1, 0)]] if len(data) else np.zeros(len(ends)), kinds)
    units = whole + open_end
    cuts = np.sort(np.stack((first % (units + 1), second % (units + 1))), axis=0)
    places = [np.where(cut == 0, starts, matrix.reach(kinds, before + cut, starts, ends)) for cut in cuts]
    characters = [place - matrix.rank(WITHIN, place) for place in (starts, *places)]
    return units, characters[1] - characters[0], characters[2] - characters[1]


def cut_texts(text: Column, first: Column, second: Column, unit: str = "line") -> Column:
    """``struct<units, prefix_chars, middle_chars>`` of a text (not null) cut by two draws."""

    @F.arrow_udf("struct<units: long, prefix_chars: long, middle_chars: long>")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        lengths = np.asarray(pa.compute.binary_length(texts), np.int64)
        draws, found, start = (np.asarray(first), np.asarray(second)), [], 0
        while start < len(texts):
            stop = max(start + 1, start + int(np.searchsorted(np.cumsum(lengths[start:]), MATRIX_BYTES, "right")))
            part = texts.slice(start, stop - start).cast(pa.large_binary())
            offsets = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
            data = np.frombuffer(part.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
            found.append(two_cuts(data, offsets[1:] - offsets[0], *(d[start:stop] for d in draws), UNIT_ENDS[unit]))
            start = stop
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3)]
        return pa.StructArray.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["units", "prefix_chars", "middle_chars"])

    # Several columns are derived from the cuts; this keeps Spark from cutting once for each.
    return cut.asNondeterministic()(text, first, second)


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, unit: str = "line") -> DataFrame:
    """(doc_id, units, form, prefix_chars, middle_chars, output) of every document (doc_id, text).

    ``rate`` percent of the texts are cut, ``suffix_first`` percent of these
    have the form spm, the others psm; the rest stay plain.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))).cast("binary"), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text = F.coalesce("text", F.lit(""))
    cut = docs.select("doc_id", text.alias("text"), draw[2].alias("d3"), draw[3].alias("d4"), cut_texts(text, *draw[:2], unit).alias("c"))
    marked = F.greatest(*[F.instr("text", m) for m in (PREFIX, SUFFIX, MIDDLE)]) > 0
    form = (F.when((F.col("text") == "") | marked | (F.col("d3") % 100 >= rate), "plain")
            .when(F.col("d4") % 100 < suffix_first, "spm").otherwise("psm"))
    prefix_end, middle_end = F.col("c.prefix_chars"), F.col("c.prefix_chars") + F.col("c.middle_chars")
    prefix = F.concat(F.lit(PREFIX), F.substring("text", F.lit(1), prefix_end.cast("int")))
    suffix = F.concat(F.lit(SUFFIX), F.substring("text", (middle_end + 1).cast("int"), F.length("text")))
    middle = F.concat(F.lit(MIDDLE), F.substring("text", (prefix_end + 1).cast("int"), F.col("c.middle_chars").cast("int")))
    output = (F.when(F.col("form") == "plain", F.col("text")).when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
              .otherwise(F.concat(suffix, prefix, middle)))
    not_plain = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", F.col("c.units").alias("units"), "form", F.when(not_plain, prefix_end).alias("prefix_chars"),
        F.when(not_plain, F.col("c.middle_chars")).alias("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text behind an output: the parts between the markers in their first order."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substring_index(output, start, -1), end, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output))


def rearranged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Cut and rearrange every document by lines: digests of the output and of the text rebuilt from it."""
    cut = fill_in_middle(read_corpus(spark, tables, "documents", "doc_id", "text"))
    sha = [F.sha2(c.cast("binary"), 256) for c in (F.col("output"), restored(F.col("output"), F.col("form")))]
    return cut.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars",
                      sha[0].alias("output_sha256"), sha[1].alias("restored_sha256"))
