"""Corpus operators on texts, compared with brute-force versions and round trips on small rows."""

from __future__ import annotations

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from admitlake.llm import byte_pairs, chunks, language_model, mixing, repeated_bytes, repeated_words, repeats, simhash, toxicity, url_filter


def rows_with_ids(df, *columns):
    return sorted(tuple(r) for r in df.where("doc_id is not null").select("doc_id", *columns).collect())


def repeated(items, window, earlier_only):
    """Per row the covered units, by comparing all windows."""
    count, seen = Counter(), {}
    for key, units in items:
        for a in range(len(units) - window + 1):
            w = tuple(units[a:a + window])
            count[w] += 1
            seen[w] = min(seen.get(w, (key, a)), (key, a))
    for key, units in items:
        gone = [False] * len(units)
        for a in range(len(units) - window + 1):
            w = tuple(units[a:a + window])
            if (seen[w] < (key, a)) if earlier_only else count[w] > 1:
                gone[a:a + window] = [True] * window
        yield key, gone


def test_repeated_words_equal_brute_force(documents):
    items = [(-math.inf if r.doc_id is None else r.doc_id, (r.text or "").encode().split()) for r in documents.collect()]
    expected = sorted((k, len(g), sum(g), b" ".join(w for w, x in zip(u, g) if not x).decode())
                      for (k, g), (_, u) in zip(repeated(items, 20, True), items) if k != -math.inf)
    got = repeated_words.without_repeats(documents)
    assert rows_with_ids(got, "n_words", "n_removed", "kept") == expected
    assert "source" in got.columns


def test_repeated_bytes_equal_brute_force(documents):
    items = [(-1 if r.doc_id is None else r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    expected = sorted((k, len(g), sum(g), bytes(b for b, x in zip(u, g) if not x).decode(errors="ignore"))
                      for (k, g), (_, u) in zip(repeated(items, 200, False), items) if k >= 0)
    assert rows_with_ids(repeated_bytes.without_repeated_bytes(documents), "n_bytes", "n_removed", "text") == expected


@pytest.mark.parametrize("operator, judge, window, earlier_only", [
    (repeated_words, "seen_before", 20, True), (repeated_bytes, "occurring_twice", 200, False)])
def test_no_task_holds_all_neighbours_of_a_frequent_line(spark, monkeypatch, operator, judge, window, earlier_only):
    # Texts made up for the test: a line shorter than a window between random words, some of them copied.
    most = 20_000
    draw = np.random.default_rng(8)
    line = " ".join(f"common{i}" for i in range(15))
    around = [[" ".join(f"w{n}" for n in draw.integers(0, 10**6, 30)) for _ in range(2)] for _ in range(150)]
    texts = [f"{a} {line} {b}" for a, b in around]
    texts += [texts[3], f"new {texts[4]}", f"{around[5][0]} {line} {around[6][1]}", f"{line} {line} {line} end"]
    original = getattr(operator, judge)

    def bounded(*settings):
        inner = original(*settings)

        def checked(group):
            assert group["piece"].map(len).groupby(group["gram"]).sum().max() <= most
            return inner(group)

        return checked

    monkeypatch.setattr(repeats, "LARGEST_GROUP", most, raising=False)
    monkeypatch.setattr(operator, judge, bounded)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(i, t.encode().split() if earlier_only else t.encode()) for i, t in enumerate(texts)]
    clean = operator.without_repeats if earlier_only else operator.without_repeated_bytes
    assert rows_with_ids(clean(docs), "n_removed") == sorted((k, sum(g)) for k, g in repeated(items, window, earlier_only))


def test_short_repeats_in_periodic_texts_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    texts = ["ab" * 30, "abc" * 20, "a" * 40, *("".join(draw.choice(list("abcd"), n)) for n in draw.integers(0, 90, 60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(i, t.encode()) for i, t in enumerate(texts)]
    expected = sorted((k, sum(g)) for k, g in repeated(items, 9, False))
    got = repeated_bytes.without_repeated_bytes(docs, window=9, gram=4).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == expected


@pytest.mark.parametrize("length", [1, 3, 8])
def test_transform_finds_all_repeats(length):
    draw = np.random.default_rng(length)
    for n in (length + 1, 20, 300):
        text = draw.integers(0, 3, n).astype(np.uint16)
        circle = np.concatenate((text, text))
        count = Counter(tuple(circle[i:i + length]) for i in range(n))
        assert repeated_bytes.repeated_starts(text, length).tolist() == [count[tuple(circle[i:i + length])] > 1 for i in range(n)]


def test_simhash_groups_equal_brute_force(documents):
    got = simhash.simhash_groups(documents).collect()
    prints = {r.doc_id: r.print % (1 << 64) for r in got if r.doc_id is not None}
    texts = {r.doc_id: r.text for r in documents.collect() if r.doc_id is not None}
    assert prints == {i: simhash.fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    kept = [r.doc_id for r in simhash.one_of_each_group(documents).collect() if r.doc_id is not None]
    assert sorted(kept) == sorted(set(group.values()))


def test_thresholds_cover_every_near_pair():
    draw = np.random.default_rng(1)
    for n in (100, 10**7, 10**11):
        masks = simhash.bucket_masks(simhash.plan(n, np.diag(draw.uniform(-0.5, 0.5, 64))))
        for _ in range(200):
            differ = sum(1 << int(b) for b in draw.choice(64, 4, replace=False))
            assert any(differ & mask == 0 for mask in masks)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_is_a_distribution_and_beats_the_base(documents, order):
    scores = language_model.language_model_scores(documents, F.col("doc_id") % 4 == 1, order)
    rows = scores.collect()
    assert len(rows) == documents.count() and all(r.score <= 0 for r in rows)
    texts = documents.where("doc_id % 4 <> 1 or doc_id is null").collect()
    count = Counter(w for r in texts for w in [*(r.text or "").encode().lower().split(), None])
    n, v = sum(count.values()), len(count)
    for r, text in [(r, t.text) for r in rows for t in documents.where(F.col("doc_id").eqNullSafe(F.lit(r.doc_id))).limit(1).collect()][:15]:
        words = [*(text or "").encode().lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in count for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in words))
    assert sum(r.score for r in rows if r.held_out) > 1.05 * sum(r.base_score for r in rows if r.held_out)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_language_model_scores_are_the_smoothed_probabilities(documents, order):
    held_out, prior = F.col("doc_id") % 4 == 1, 20.0
    grams, known = Counter(), set()
    for r in documents.where(~held_out | F.col("doc_id").isNull()).collect():
        words = ["<s>", *(r.text or "").encode().lower().split(), "</s>"]
        known.update(words[1:])
        grams.update(tuple(words[max(i - n, 0):i + 1]) for i in range(len(words)) for n in range(min(order, i + 1)))
    size, types = sum(c for g, c in grams.items() if len(g) == 1 and g != ("<s>",)), len(known)

    def chance(history, word):
        if not history:
            return max(grams[(word,)], 1) / (size + types)
        return (grams[(*history, word)] + prior * chance(history[1:], word)) / (grams[history] + prior)

    for r, text in [(r.score, r.text) for r in language_model.language_model_scores(documents, held_out, order, prior).join(
            documents.dropDuplicates(["doc_id"]), "doc_id").collect()]:
        words = ["<s>", *(text or "").encode().lower().split(), "</s>"]
        expected = sum(math.log10(chance(tuple(words[max(i - order + 1, 0):i]), words[i])) for i in range(1, len(words)))
        assert r == pytest.approx(expected, rel=1e-9)


def test_tokens_equal_the_library_and_decode_exactly(spark, documents):
    ranks = byte_pairs.read_ranks(byte_pairs.default_rank_file())
    plain, ids_of = byte_pairs.encoding(ranks), byte_pairs.encoder(ranks)
    long = "It's the 3rd  café   now,\n\n don't! " * 6000
    for text in ["", " ", "a", long, "x" + " " * 7000 + "y", " " * 7000, "\n" * 6000 + " z", "a" * 20_000, long[:200_000] + "　" * 6000]:
        assert ids_of(text).tolist() == plain.encode_ordinary(text)
    assert len(ids_of("a" + "\n" * 1_000_000 + "b")) > 2
    back = documents.select("text", byte_pairs.encode(F.col("text"), ranks).alias("ids")).withColumn("back", byte_pairs.decode(F.col("ids"), ranks))
    assert all((r.text or "").encode() == bytes(r.back) for r in back.collect())


def test_mix_shares_words_by_weight_up_to_the_limit(documents, spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 10), (None, 90)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["c"] == 30 and sum(got.values()) == pytest.approx(1200)
    assert got[None] == pytest.approx(270) and got["a"] == pytest.approx(300)  # both stop at 3 times their size
    mixed = mixing.mix(documents)
    rows = mixed.collect()
    assert len(rows) == documents.count() and all(0 <= r.mix_copies <= 3 for r in rows)
    assert mixing.repeated(mixed).count() == sum(r.mix_copies for r in rows)
    assert sorted(map(str, mixing.mix(documents).collect())) == sorted(map(str, rows))


def test_segments_are_maximal():
    scores = {b"bad": 4.0, b"worse": 5.0}
    words = b"x bad x worse x x x x x x x x x x x x bad".split()
    assert toxicity.segments(words, scores, -0.5) == [(1, 4, 8.5), (16, 17, 4.0)]
    assert toxicity.segments(b"bad x x x x x x worse".split(), scores, -2.0) == [(0, 1, 4.0), (7, 8, 5.0)]
    assert toxicity.segments([], scores, -1.0) == []


def test_later_passages_of_words_used_before_are_evidence(spark):
    # Words made up for the test: they occur singly and far apart first, then close together.
    scores = {w: 3.0 for w in (b"vile", b"rotten", b"foul", b"nasty")}
    model = toxicity.ToxicityModel(scores, other=-0.1, offset=-3.0)
    filler = " ".join(f"w{i}" for i in range(60))
    apart = " ".join(f"{w.decode()} {filler}" for w in scores)
    line = "so vile and rotten they were"
    texts = [apart, f"{apart} you foul nasty vile rotten thing", f"{line} {filler}", " ".join([line] * 20 + [filler])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    single, dense, once, often = [r.toxicity for r in toxicity.with_toxicity(docs, model).orderBy("doc_id").collect()]
    assert single.score < 0.5 < toxicity.TOXIC_FROM < dense.score
    assert [(p.start, p.stop) for p in dense.passages] == [(245, 249)]
    assert often.score <= once.score + 0.05 and often.passages


def test_toxicity_recognises_held_out_texts(spark):
    # Words and labels made up for the test.
    import random

    draw = random.Random(2)
    rows = []
    for i in range(1200):
        words = draw.choices([f"word{j}" for j in range(500)], k=80)
        if i % 5 == 0:
            words[10:40:6] = draw.choices(["vile", "rotten", "foul"], k=5)
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([*rows, (5000, None, 0), (5001, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id % 2 = 0").select("doc_id", "toxic"))
    found = toxicity.with_toxicity(docs, model).where("doc_id % 2 = 1").collect()
    right = sum((r.toxicity.score >= toxicity.TOXIC_FROM) == (r.toxic == 1) for r in found)
    assert right / len(found) > 0.97
    assert toxicity.fit(docs.limit(0), docs.limit(0).select("doc_id", "toxic")).scores == {}


def test_toxic_words_count_where_toxic_labels_are_rare(spark):
    # Words and labels made up for the test: 1 text in 100 is toxic, and clean texts never use its words.
    import random

    draw = random.Random(3)
    rows = []
    for i in range(3000):
        words = draw.choices([f"word{j}" for j in range(300)], k=60)
        if i % 100 == 0:
            words[10:30:5] = draw.sample(["vile", "rotten", "foul", "nasty", "wretched", "hateful"], k=4)
        rows.append((i, " ".join(words), int(i % 100 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs, docs.where("doc_id % 200 < 150 and doc_id < 2900").select("doc_id", "toxic"))
    assert {b"vile", b"rotten", b"foul", b"nasty", b"wretched", b"hateful"} <= set(model.scores)
    found = toxicity.with_toxicity(docs, model).where("toxicity.score >= 0.7").collect()
    assert sum(r.toxic for r in found) == len(found) >= 27


def test_url_rules_and_terms(spark):
    # Urls made up for the test.
    expected = {
        "http://A.example.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/fr/1?x#y": ("example.org", "/fr/1", "org/", "allow"),
        "https://example.org": ("example.org", "", None, "allow"),
        "http://badexample.net/free-pills": ("badexample.net", "/free-pills", None, "block"),
        "http://x.net/freedom/free": ("x.net", "/freedom/free", None, "allow"),
        "http://casino.net": ("casino.net", "", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    got = url_filter.judge_urls(spark.createDataFrame([(u, 1) for u in expected], "url string, host int")).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in got} == expected


@pytest.mark.parametrize("url, verdict", [
    ("http://best-casinos.net/", "block"), ("http://escorts.net", "block"), ("http://news.net/online-pharmacies/cheap", "block"),
    ("http://bet.net/bets", "allow"),  # one term and its plural
    ("http://essex.net/sussex/track-and-field", "allow"), ("http://spamalot.net/adulthood", "allow"), ("http://casinò.net/free", "allow"),
    ("http://a.net/free-software", "allow"), (None, "allow"), ("", "allow"),
])
def test_url_terms_and_their_plurals(url, verdict):
    hits = url_filter.vocabulary_hits([url], url_filter.STRICT_TERMS, url_filter.SOFT_TERMS).iloc[0]
    assert ("block" if hits.strict or hits.soft >= url_filter.SOFT_HITS else "allow") == verdict


def test_key_ranges_grow_with_the_chunks(spark, monkeypatch):
    words = [[(7 * i + j) % 90 for j in range(60)] for i in range(40)]
    docs = spark.createDataFrame([(" ".join(map(str, w)),) for w in words], "text string")
    monkeypatch.setattr(chunks, "CHUNKS_PER_RANGE", 0.25)
    spread = np.uint64((1 << 64) // 90)

    def keys_of(table):
        found = np.array([int(w) for t in table["text"].to_pylist() for w in t.split()], np.uint64)
        return [chunks.distinct_keys(found * spread, np.ones(len(found), np.uint8))]

    packed = chunks.chunked(docs, chunk_bytes=100)
    answers = chunks.key_totals(packed, keys_of).toPandas()
    assert packed.count() == 40 and answers["part"].max() > 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = Counter(w for own in words for w in own)
    for row in packed.collect():
        own = sorted({int(w) for t in chunks.unpack(row["data"])["text"].to_pylist() for w in t.split()})
        assert chunks.totals_of(answers[answers["chunk"] == row["chunk"]], 0).tolist() == [counts[w] for w in own]
    assert answers["distinct"].sum() == len(counts)


def test_rows_that_share_an_id_stay_if_their_texts_differ(spark):
    """Rows made up for the test, with columns named like those that operators add."""
    words = [f"w{i}" for i in range(90)]
    texts = [(1, " ".join(words[:30])), (1, " ".join(words[30:60])), (1, " ".join(words[:30])), (2, " ".join(words[:30])),
             (2, " ".join(words[60:])), (3, " ".join(words[60:])), (None, "x")]
    docs = spark.createDataFrame([(i, t, 5, "a") for i, t in texts], "doc_id long, text string, mix_batch int, source string")
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text[:3]) for r in kept.collect()) == [(0, "x"), (1, "w0 "), (1, "w30"), (2, "w60")]
    assert mixing.repeated(mixing.mix(docs)).columns == docs.columns


def test_near_duplicates_go_without_a_shuffle_of_all_texts(spark):
    docs = spark.createDataFrame([(1, "a b c d e"), (2, "a b c d e"), (3, "f g h i j"), (None, "k")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = simhash.one_of_each_group(docs)
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert any("BroadcastHashJoin" in line and "LeftAnti" in line for line in plan.splitlines())


def test_empty_tables_give_empty_results(documents):
    none = documents.limit(0)
    for result in (repeated_words.without_repeats(none), repeated_bytes.without_repeated_bytes(none), simhash.simhash_groups(none),
                   language_model.language_model_scores(none, F.lit(False)), mixing.mix(none)):
        assert result.count() == 0


def test_digest_of_kept_words(documents):
    left = repeated_words._cleaned(documents, 20, 6, "kept", lambda kept: hashlib.sha256(kept).hexdigest())
    assert all(len(r.kept) == 64 for r in left.collect())
