"""Byte-level BPE encoding and decoding with a local rank file.

The ranks are read once on the driver (a vocabulary file of under a megabyte)
and travel with the function. Each task encodes its Arrow batches; nothing is
shuffled.

Long texts are cut before the tokenizer's pattern sees them, at places where
no match of the pattern can run across: before a space or newline that
follows a letter, digit or underscore. A run of thousands of white-space
characters, which would exhaust the pattern's stack, is one match by
definition (all but its last character, if text follows), so it is encoded as
one piece without the pattern.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.tables import read_corpus

# The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Takes a whole part as one match.
ONE_MATCH = r"[\s\S]+"

# Texts longer than this many characters are cut into parts of about this size.
PART_CHARS = 100_000
LONG_SPACE = 5_000
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_LONG_RUN = re.compile(f"[{SPACE}]{{{LONG_SPACE},}}")
_SAFE_CUT = re.compile(r"(?<=\w)(?=[ \n])")


def read_ranks(path: str) -> bytes:
    """The bytes of a rank file (base64 token and rank on each line)."""
    with open(path, "rb") as f:
        return f.read()


def encoding(rank_file: bytes, pattern: str = SPLIT_PATTERN):
    """A tokenizer for the ranks without special tokens."""
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[tuple[str, bool]]:
    """Cut a text at safe boundaries; True marks a part that is a single match."""
    start = 0
    runs = [m.span() for m in _LONG_RUN.finditer(text)] if len(text) > LONG_SPACE else []
    for run_start, run_end in [*runs, (len(text), len(text))]:
        while run_start - start > size:
            cut = _SAFE_CUT.search(text, start + size, run_start)
            if cut is None:
                break
            yield text[start:cut.start()], False
            start = cut.start()
        if run_start > start:
            yield text[start:run_start], False
        start = run_end if run_end == len(text) else run_end - 1
        if start > run_start:
            yield text[run_start:start], True


def encoder(rank_file: bytes) -> Callable[[str | None], np.ndarray]:
    """A function from a text to its token ids; null gives none."""
    split = encoding(rank_file)
    whole = None

    def ids_of(text: str | None) -> np.ndarray:
        nonlocal whole
        found = [np.zeros(0, np.int32)]
        for part, single in parts(text or ""):
            if single:
                whole = whole or encoding(rank_file, ONE_MATCH)
            found.append(np.array((whole if single else split).encode_ordinary(part), np.int32))
        return np.concatenate(found)

    return ids_of


def encode(text: Column, rank_file: bytes) -> Column:
    """Token ids of a text column as ``array<int>``; null and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ids_of = encoder(rank_file)
        for texts in batches:
            ids = [ids_of(t.as_py()) for t in texts]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))

    # Several columns are derived from the ids; this keeps Spark from encoding once for each.
    return encode_batches.asNondeterministic()(text)


def decode(tokens: Column, rank_file: bytes) -> Column:
    """The exact bytes behind token ids, which need not be valid UTF-8; a null array gives null."""

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        split = encoding(rank_file)
        for ids in batches:
            yield pa.array((split.decode_bytes(x.as_py()) if x.is_valid else None for x in ids), pa.binary())

    return decode_batches.asNondeterministic()(tokens)


def default_rank_file() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded bytes."""
    ranks = read_ranks(default_rank_file())
    docs = read_corpus(spark, tables, "documents", "doc_id", "text")
    ids = docs.select("doc_id", encode(F.col("text"), ranks).alias("tokens"))
    return ids.withColumn("decoded", decode(F.col("tokens"), ranks)).select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
