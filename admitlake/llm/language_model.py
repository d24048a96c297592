"""Language-model scores from a weighted backoff automaton.

The states of the automaton are the n-grams of the training text up to one
word below the model's order. A state has an arc for every word seen after
it, and a failure arc to the state without its first word. With a prior of
strength m that spreads the next shorter state's prediction,

    P(w | h) = (count(h w) + m P(w | shorter h)) / (count(h) + m),

an arc carries log P(w | h) and a failure arc log(m / (count(h) + m)), so a
word not seen after h costs the failure arc plus what the shorter state gives
it. Probabilities sum to 1 in each state. At the empty state every known word
has count / (N + V). What is left, V / (N + V), is shared by as many unknown
words as there are known ones, so each has 1 / (N + V).

The automaton grows with the corpus, so it is never in one place. Each chunk
of documents asks for the counts of its own n-grams, builds the part of the
automaton that its texts can reach, and walks every text once from left to
right.

Null and empty texts consist of the end token alone. Rows that repeat an id
are scored each. Without training text every word is unknown.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.chunks import chunked, distinct_keys, key_totals, totals_of, unpack
from admitlake.llm.tables import read_corpus, remainder

ORDER = 2
PRIOR = 500.0

START, END = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit key for each pair of 64-bit keys."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + b
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


class WordHashes(dict):
    """The hash of each word, computed when it first occurs."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


def document_tokens(text: str | None, hashes: WordHashes) -> list[int]:
    """A start mark, the hashes of the lower-cased words, and the end token."""
    return [int(START), *map(hashes.__getitem__, (text or "").encode().lower().split()), int(END)]


def ngrams(table: pa.Table, order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Per token of a chunk: its row, and for n = 1, 2, ... the key of the n-gram that it ends.

    A key is 0 where the document has fewer tokens before this one. The last
    result is the row's number of tokens, the start mark included.
    """
    hashes = WordHashes()
    docs = [np.array(document_tokens(t, hashes), np.uint64) for t in table["text"].to_pylist()]
    lengths = np.fromiter(map(len, docs), np.int64, len(docs))
    tokens = np.concatenate([np.zeros(0, np.uint64), *docs])
    row = np.repeat(np.arange(len(docs)), lengths)
    place = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    keys = [tokens]
    for n in range(1, order):
        longer = np.zeros_like(tokens)
        longer[1:] = mixed(keys[-1][:-1], tokens[1:])
        longer[place < n] = 0
        keys.append(longer)
    return row, keys, lengths


def counted_ngrams(order: int):
    """The n-grams of a chunk with their counts in its training documents."""

    def keys_of(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        row, keys, _ = ngrams(table, order)
        train = ~np.asarray(table["held_out"], bool)[row]
        return [distinct_keys(k[k != 0], train[k != 0]) for k in keys]

    return keys_of


def walk(tokens: list[int], keys: list[list[int]], arcs: list[dict[int, float]], fail: list[dict[int, float]], root: dict[int, float]) -> float:
    """Log-probability of one document: carry the state's length, follow arcs, fall back where there is none."""
    total, length = 0.0, 1
    for i in range(1, len(tokens)):
        length = min(length, len(arcs))
        while length:
            weight = arcs[length - 1].get(keys[length][i])
            if weight is not None:
                total += weight
                break
            total += fail[length - 1].get(keys[length - 1][i - 1], 0.0)
            length -= 1
        else:
            total += root[tokens[i]]
        length += 1
    return total


def language_model_scores(docs: DataFrame, held_out: Column, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """Score every document (doc_id, text) under a model of those that are not held out.

    ``score`` is the model's log10 probability of the text, ``base_score``
    that of a unigram model with one added to each count.
    """
    chunks = chunked(docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")))
    answers = key_totals(chunks, counted_ngrams(order))
    types = answers.where("kind = 0").agg(F.sum("distinct")).first()[0] or 0

    def sizes(batches):
        for batch in batches:
            for data in batch["data"]:
                table = unpack(data)
                train = [t for t, held in zip(table["text"].to_pylist(), table["held_out"].to_pylist()) if not held]
                yield pd.DataFrame({"words": [sum(len((t or "").encode().split()) + 1 for t in train)], "texts": [len(train)]})

    row = chunks.mapInPandas(sizes, "words long, texts long").agg(F.sum("words"), F.sum("texts")).first()
    n_train, n_texts = row[0] or 0, row[1] or 0
    types -= bool(n_texts)  # the start mark is no token

    def score(chunk: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        table = unpack(chunk["data"].iloc[0])
        row, keys, lengths = ngrams(table, order)
        known, chances, counts, listed = [], [], [], []
        for n, key in enumerate(keys):
            distinct, first, at = np.unique(key, return_index=True, return_inverse=True)
            short = len(distinct) > 0 and distinct[0] == 0  # places with fewer tokens before them
            totals = np.concatenate((np.zeros(int(short)), totals_of(own, n)))
            count = totals[at]
            listed.append(first[totals > 0])  # one place for each n-gram of the training text
            if n == 0:
                chance = np.where(count > 0, count, 1) / max(n_train + types, 1)
            else:
                history = np.concatenate(([0.0], counts[-1][:-1]))
                chance = np.where(count > 0, (count + prior * chances[-1]) / (history + prior), chances[-1] * prior / (history + prior))
            known.append(count > 0), chances.append(chance), counts.append(count)
        arcs = [dict(zip(keys[n][at].tolist(), np.log(chances[n][at]).tolist())) for n, at in enumerate(listed) if n]
        fail = [dict(zip(keys[n][at].tolist(), np.log(prior / (counts[n][at] + prior)).tolist())) for n, at in enumerate(listed[:-1])]
        words = np.unique(keys[0], return_index=True)[1]
        root = dict(zip(keys[0][words].tolist(), np.log(chances[0][words]).tolist()))
        ends, score = np.cumsum(lengths), []
        for end, n in zip(ends.tolist(), lengths.tolist()):
            own_keys = [k[end - n:end].tolist() for k in keys]
            score.append(walk(own_keys[0], own_keys, arcs, fail, root) / math.log(10))
        token = np.ones(len(row), bool)
        token[ends - lengths] = False
        base = np.log10((counts[0] + 1) / (n_train + types + 1))
        return pd.DataFrame({
            "doc_id": table["doc_id"].to_pandas(types_mapper=lambda _: pd.Int64Dtype()), "held_out": np.asarray(table["held_out"], bool), "n_tokens": lengths - 1,
            "n_known": np.bincount(row, token & known[0], len(lengths)).astype(np.int64), "train_tokens": n_train,
            "base_score": np.bincount(row, np.where(token, base, 0), len(lengths)), "score": score})

    return chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInPandas(score, SCORES)


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents; those whose id's crc32 leaves remainder 2 by 7 are held out of the training text."""
    docs = read_corpus(spark, tables, "documents", "doc_id", "text")
    return language_model_scores(docs, remainder(F.col("doc_id"), 7) == 2)
