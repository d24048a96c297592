"""A local Spark session for the corpus operators."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false").config("spark.sql.session.timeZone", "UTC").getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="admitlake-ck-"))
    return session


@pytest.fixture()
def documents(spark):
    """Texts made up for the tests: words in random order, copies, repeats, nulls, empty texts and repeated rows."""
    import random

    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)] + ["été", "A", "a", "naïve"]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 5, 60, 400]))) for _ in range(60)]
    texts += [texts[5], texts[5] + " end", texts[7][:700] + "\t\n" + texts[9], "x " * 300, "ab" * 400, "", None, " \n ", "one"]
    rows = [(i, t, "s1", 7, f"src{i % 3}" if i % 7 else None) for i, t in enumerate(texts)]
    rows += [rows[8], rows[8], (None, texts[3], None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, n_removed int, source string")
