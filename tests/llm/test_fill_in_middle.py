"""Fill-in-the-middle texts against cuts made with regular expressions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from admitlake.llm.fill_in_middle import WaveletMatrix, fill_in_middle, restored

UNITS = {"line": r"[^\n]*\n|[^\n]+", "sentence": r"[^\n.!?]*[\n.!?]|[^\n.!?]+"}


def by_regex(doc_id, text, unit, rate):
    text = text or ""
    digest = hashlib.sha256(f"7:{'null' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    units = re.findall(UNITS[unit], text)
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("unit, rate", [("line", 100), ("sentence", 60)])
def test_cuts_and_restores_texts(spark, unit, rate):
    """Texts made up for the test, with characters of one to four bytes, markers and missing line ends."""
    draw = random.Random(1)
    letters = ["a", "b ", "\n", "\n\n", ".", "?! ", "é", "漢", "😀", "\r", "\x85", "<", "S>", "P"]
    texts = ["".join(draw.choices(letters, k=draw.choice([1, 3, 20, 400]))) for _ in range(300)]
    texts += [None, "", "\n", "one line", "<P>", "a\n<S>b\n", "<M", "line\n" * 5000, "é" * 70000 + "\n."]
    rows = [*enumerate(texts), (3, "again\n with another text\n"), (5, texts[5]), (None, "x\ny\nz")]
    cut = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string"), rate=rate, unit=unit)
    found = cut.select("*", restored(cut["output"], cut["form"])).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(((i, *by_regex(i, t, unit, rate), t or "") for i, t in rows), key=repr)


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string, units int")).count() == 0


def test_wavelet_matrix_ranks():
    classes = np.random.default_rng(0).integers(0, 4, 1000).astype(np.uint8)
    matrix, places = WaveletMatrix(classes), np.arange(1001)
    for kind in range(4):
        assert (matrix.rank(kind, places) == np.concatenate(([0], np.cumsum(classes == kind)))).all()
