"""Packing: every token in one piece, whole sequences, little padding."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from admitlake.llm.packing import Layout, default_vocabulary_file, pack, planned, read_vocabulary, tokenizer

SIZE = 256


def texts(draw):
    """Texts made up for the test: many lengths, copies, nulls, special tokens and long runs of white space."""
    words = ["the", "naïve", "漢字", "don't", "x1", "\n\n", "  ", "<|endoftext|>", "😀", "alpha", "beta,"]
    found = [" ".join(draw.choices(words, k=draw.choice([1, 9, 40, 90, 200, 700]))) for _ in range(400)]
    return found + [found[3]] * 40 + [None, "", " " * 9000 + "end", "word " * 30000]


def test_tokens_are_those_of_the_library():
    library = Tokenizer.from_file(default_vocabulary_file())
    tokens = tokenizer(read_vocabulary(default_vocabulary_file()))
    for text in texts(random.Random(2)):
        assert tokens(text).tolist() == [*library.encode(text or "", add_special_tokens=False).ids, 1]


def test_every_token_lies_in_one_piece(spark):
    rows = [*enumerate(texts(random.Random(5))), (3, "another text with that id"), (None, "no id")]
    vocabulary = read_vocabulary(default_vocabulary_file())
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    pieces = pack(docs, vocabulary, SIZE).collect()
    tokens = tokenizer(vocabulary)
    expected = sorted(tokens(t).tolist() for _, t in rows)
    by_doc = {}
    for p in pieces:
        by_doc.setdefault((p["doc_id"], p["doc_tokens"]), []).append(p)
    found = []
    for (_, n_tokens), own in by_doc.items():
        own.sort(key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist()
        assert len(ids) == n_tokens and [p["start"] for p in own] == np.cumsum([0, *(len(p["ids"]) // 4 for p in own[:-1])]).tolist()
        found.append(ids)
    assert sorted(found) == expected
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], len(p["ids"]) // 4))
    padding = total = 0
    for places in sequences.values():
        places.sort()
        lengths = [n for _, n in places]
        assert [o for o, _ in places] == np.cumsum([0, *lengths[:-1]]).tolist() and sum(lengths) <= SIZE
        total += sum(lengths)
        padding += 0 if sum(lengths).bit_count() == 1 else SIZE - sum(lengths)
    assert sorted(sequences) == list(range(len(sequences)))
    assert total == sum(map(len, expected)) and padding <= 0.01 * total


@pytest.mark.parametrize("seed", range(6))
def test_layout_fills_sequences_without_overlap(seed):
    draw = np.random.default_rng(seed)
    size = 64
    counts = np.zeros(size + 1, np.int64)
    counts[1:size] = draw.integers(0, [1, 2, 3, 40, 500, 9][seed], size - 1) * (draw.random(size - 1) < 0.7)
    plan = planned(counts, size, max_steps=30)
    used = np.zeros(size + 1, np.int64)
    for lengths, times in plan:
        np.add.at(used, lengths, times)
        assert sum(lengths) <= size
    assert (used <= counts).all()
    layout, filled = Layout(plan, counts, size), {}
    for length in range(1, size):
        for rank in range(counts[length]):
            places = list(layout.places(length, rank))
            assert sum(p[0] for p in places) == length
            for n, sequence, offset in places:
                filled.setdefault(sequence, []).extend(range(offset, offset + n))
    assert all(sorted(cells) == list(range(len(cells))) and len(cells) <= size for cells in filled.values())
    assert sorted(filled) == list(range(layout.full_from))
    assert sum(map(len, filled.values())) == counts @ np.arange(size + 1)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, ids int, part int")
    assert pack(docs, read_vocabulary(default_vocabulary_file())).count() == 0
