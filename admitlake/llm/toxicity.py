"""Toxic passages as maximum-scoring segments.

Every word has a score, the log-odds of meeting it in toxic rather than clean
text. Both chances are means under a Dirichlet prior with half a use of the word
and half a use of any other, so a word that one side never uses keeps a finite
score. Word beginnings have scores too, so that forms of a word not seen before get that of their
stem. Words whose log-odds are not clearly positive share one slightly
negative score. One linear pass over a text finds all maximal segments, the passages whose total
cannot be improved by moving an end.

In clean text of n words the best segment's score S has an extreme-value
distribution: K n exp(-lambda S) segments as good are expected by chance.
Lambda follows from the word scores, K from clean documents. A text's
evidence adds up how far its significant passages exceed that expectation,
and a logistic curve turns it into a probability. All passages are found, but
a line that a text repeats is evidence only once.

Words are counted in all labelled documents. The calibration uses about
``SAMPLE_ROWS`` of them, each scanned with word scores from the other folds, so
that no document is judged by its own label. What is sent to the tasks grows
with the number of clearly toxic words only. Scoring is a scan without a shuffle.
Only the text is used. Null and empty texts have no passages and get the
lowest score. Without labels of both kinds nothing is toxic.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitlake.llm.tables import read_corpus, remainder, uniform
from admitlake.session import lookup_join, materialize

SAMPLE_ROWS = 10_000
FOLDS = 4
PRIOR_USES = 0.5
# How clear a word's score must be; the value that suits the calibration best is kept.
MIN_Z = (4.0, 7.0, 10.0)
STEM_BYTES = (9, 8, 7, 6, 5, 4, 3)
# So many equal words beside a word show that its line is repeated.
LINE_WORDS = 3
MAX_EXPECTED = 0.05
TOXIC_FROM = 0.7

# Marks a word's beginning; no word contains a space.
STEM = b" "

PASSAGE = "array<struct<start:int,stop:int,score:double>>"


@dataclass
class ToxicityModel:
    """Word scores with the calibration that turns passages into a probability."""

    scores: dict[bytes, float] = field(default_factory=dict)
    other: float = -0.01
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    offset: float = -5.0

    def evidence(self, n_words: int, passages: list[tuple[int, int, float]]) -> float:
        """By how much the significant passages, or else the best one, exceed what chance gives."""
        chance = math.log(self.rate * max(n_words, 1))
        excess = sorted((self.decay * score - chance for _, _, score in passages), reverse=True)
        return sum(x for i, x in enumerate(excess) if i == 0 or x >= -math.log(MAX_EXPECTED)) if excess else -chance

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * evidence + self.offset))))


def stem_score(word: bytes, scores: Mapping[bytes, float]) -> float:
    """The score of the longest beginning that has one, or 0."""
    for n in STEM_BYTES:
        if n < len(word) and (score := scores.get(word[:n] + STEM)):
            return score
    return 0.0


def tokens(words: Iterable[bytes]) -> Iterator[bytes]:
    """The words and their beginnings."""
    for word in words:
        yield word
        for n in STEM_BYTES:
            if n < len(word):
                yield word[:n] + STEM


def scored_uses(words: list[bytes], scores: Mapping[bytes, float]) -> list[tuple[int, float]]:
    """Places and scores of all words that have one."""
    return [(i, score) for i, word in enumerate(words) if (score := scores.get(word) or stem_score(word, scores))]


def without_repeated_lines(words: list[bytes], uses: list[tuple[int, float]]) -> list[tuple[int, float]]:
    """The uses but those that follow or precede the same ``LINE_WORDS`` words as an earlier use of the word."""
    seen, kept = set(), []
    for i, score in uses:
        around = {(side, *part) for side, part in enumerate((words[max(i - LINE_WORDS, 0):i + 1], words[i:i + LINE_WORDS + 1])) if len(part) > LINE_WORDS}
        if seen.isdisjoint(around):
            kept.append((i, score))
        seen |= around
    return kept


def maximal(uses: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, stop, score), in linear time.

    Only words with a positive score can begin or end a segment. A candidate
    keeps the sums before and after it and the nearest earlier candidate that
    starts from a lower sum; a new word joins that one if this makes a better
    segment.
    """
    kept: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, stop, earlier candidate
    total, end = 0.0, 0
    for i, score in uses:
        before = total + other * (i - end)
        total, end = before + score, i + 1
        low, start, at = before, i, len(kept) - 1
        while True:
            while at >= 0 and kept[at][0] >= low:
                at = kept[at][4]
            if at < 0 or kept[at][1] >= total:
                kept.append((low, total, start, end, at))
                break
            low, _, start, _, earlier = kept[at]
            del kept[at:]
            at = earlier
    return [(start, stop, after - low) for low, after, start, stop, _ in kept]


def segments(words: list[bytes], scores: Mapping[bytes, float], other: float) -> list[tuple[int, int, float]]:
    """The maximal scoring segments of a text, every use of a word counted."""
    return maximal(scored_uses(words, scores), other)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def passages(text: Column, model: ToxicityModel) -> Column:
    """struct(score, passages) of a text column; passages are word ranges, the significant ones only."""
    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("score", pa.float64())])))])

    @F.arrow_udf(f"score double, passages {PASSAGE}")
    def batch(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = split_words(text.as_py())
            uses = scored_uses(words, model.scores)
            found = maximal(uses, model.other)
            evidence = model.evidence(len(words), maximal(without_repeated_lines(words, uses), model.other))
            least = (math.log(model.rate * max(len(words), 1)) - math.log(MAX_EXPECTED)) / model.decay
            rows.append({"score": model.probability(evidence),
                         "passages": [{"start": a, "stop": b, "score": s} for a, b, s in found if s >= least]})
        return pa.array(rows, kind)

    return batch.asNondeterministic()(text)


def token_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts of each fold and label that use each token, some hundred texts at a time; the empty token counts all different words."""
    beginnings: dict[bytes, tuple[bytes, ...]] = {}
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.iloc[start:start + 1000]
            counts: dict[tuple[int, bool], Counter] = {}
            beginnings.clear()
            for text, toxic, fold in zip(part["text"], part["toxic"], part["fold"]):
                words = set(split_words(text))
                for word in words:
                    if word not in beginnings:
                        beginnings[word] = tuple(tokens([word]))
                count = counts.setdefault((fold, toxic == 1), Counter())
                count.update(set().union(*map(beginnings.__getitem__, words)))
                count[b""] += len(words)
            for (fold, toxic), count in counts.items():
                yield pd.DataFrame({"token": list(count), "fold": fold, "toxic": toxic, "n": list(count.values())})


def clearness(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How clearly words are more frequent in toxic text: the signed root of the likelihood ratio, a z-score.

    It holds for small counts too, so a word that clean text never uses is clear after a few uses.
    """
    share = n_toxic / (n_toxic + n_clean)
    part = lambda count, expected: count * np.log(np.where(count > 0, count, 1) / np.where(count > 0, expected, 1))
    ratio = part(toxic, (toxic + clean) * share) + part(clean, (toxic + clean) * (1 - share))
    return np.sign(toxic * n_clean - clean * n_toxic) * np.sqrt(2 * np.maximum(ratio, 0))


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit the model on documents (doc_id, text) and labels (doc_id, toxic)."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, sample_rows / max(known.count(), 1))
    fold = F.floor(uniform(17, F.col("doc_id")) * FOLDS).cast("int").alias("fold")
    texts = docs.select("doc_id", "text")
    labelled = lookup_join(texts, known, ["doc_id"], "inner").select("text", "toxic", fold)

    sums = [F.sum(F.when((F.col("fold") == f) & (F.col("toxic") == toxic), F.col("n")).otherwise(0)).alias(f"{kind}{f}")
            for kind, toxic in (("toxic", True), ("clean", False)) for f in range(FOLDS)]
    counts = materialize(labelled.mapInPandas(token_counts, "token binary, fold int, toxic boolean, n long").groupBy("token").agg(*sums), "token-counts")
    totals = np.array((counts.where(F.length("token") == 0).drop("token").first() or [0] * 2 * FOLDS), np.int64).reshape(2, FOLDS)
    if not totals.sum(1).all():
        return ToxicityModel()

    def clear(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            toxic, clean = batch.iloc[:, 1:].to_numpy(float).reshape(-1, 2, FOLDS).sum(2).T
            # What a single text uses says nothing about others.
            yield batch[(toxic > 1) & (clearness(toxic, clean, *totals.sum(1)) >= min(MIN_Z))]

    found = counts.where(F.length("token") > 0).mapInPandas(clear, counts.schema).toPandas()
    uses = found.iloc[:, 1:].to_numpy(float).reshape(-1, 2, FOLDS)
    held = F.broadcast(known.where(uniform(18, F.col("doc_id")) < share))  # bounded by sample_rows
    levels = [[word_model(found["token"], uses.sum(2) - uses[:, :, f], totals.sum(1) - totals[:, f], least) for f in range(FOLDS)] for least in MIN_Z]
    tries = calibrated(levels, [word_model(found["token"], uses.sum(2), totals.sum(1), least) for least in MIN_Z],
                       texts.join(held, "doc_id").select("text", "toxic", fold))
    return min(tries, key=lambda t: t[0])[1]


def word_model(tokens: pd.Series, uses: np.ndarray, totals: np.ndarray, least: float) -> ToxicityModel:
    """A model with the scores of tokens at least so clear, and the lambda that follows from them.

    ``uses`` has for each token the toxic and the clean texts that use it, ``totals`` the sums over all tokens.
    """
    if not totals.all():
        return ToxicityModel()
    kept = (uses[:, 0] > 1) & (clearness(uses[:, 0], uses[:, 1], *totals) >= least)
    names = [bytes(t) for t in tokens[kept]]
    chance = (uses[kept] + PRIOR_USES) / (totals + 2 * PRIOR_USES)
    odds = np.log(chance[:, 0] / chance[:, 1])
    whole = np.array([not t.endswith(STEM) for t in names], bool)
    in_toxic, in_clean = np.minimum(chance[whole].sum(0), 0.999)
    other = min(-1e-4, math.log((1 - in_toxic) / (1 - in_clean)))
    return ToxicityModel(dict(zip(names, odds.tolist())), other, decay(chance[whole, 1], odds[whole], other))


def calibrated(levels: list[list[ToxicityModel]], models: list[ToxicityModel], labelled: DataFrame) -> list[tuple[float, ToxicityModel]]:
    """Fit K and the logistic curve of each model to labelled texts (text, toxic, fold); also the logarithmic loss.

    ``levels`` has for each model those that scan the texts, one for each fold, made without its texts.
    """

    def scanned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [split_words(t) for t in batch["text"]]
            found = [[[s for *_, s in maximal(without_repeated_lines(w, scored_uses(w, folds[f].scores)), folds[f].other)] for folds in levels]
                     for w, f in zip(words, batch["fold"])]
            yield pd.DataFrame({"toxic": batch["toxic"], "fold": batch["fold"], "words": [len(w) for w in words], "found": found})

    held = labelled.mapInPandas(scanned, "toxic int, fold int, words long, found array<array<double>>").toPandas()
    toxic = (held["toxic"] == 1).to_numpy(float)
    if not 0 < toxic.sum() < len(toxic):
        return [(math.inf, model) for model in models]
    tries = []
    for i, (folds, model) in enumerate(zip(levels, models)):
        own = [folds[f] for f in held["fold"]]
        found = [row[i] for row in held["found"]]
        chance = np.array([max(n, 1) * math.exp(-m.decay * max(f, default=0.0)) for m, n, f in zip(own, held["words"], found)])
        model.rate = float((toxic == 0).sum() / chance[toxic == 0].sum())
        for fold in folds:
            fold.rate = model.rate
        evidence = np.array([m.evidence(n, [(0, 0, s) for s in f]) for m, n, f in zip(own, held["words"], found)])
        model.slope, model.offset = logistic(evidence, toxic)
        guess = np.clip([model.probability(e) for e in evidence], 1e-9, 1 - 1e-9)
        tries.append((float(-np.log(np.where(toxic == 1, guess, 1 - guess)).mean()), model))
    return tries


def decay(chance: np.ndarray, scores: np.ndarray, other: float) -> float:
    """The positive lambda at which the expected exp(lambda score) of a clean word is 1."""
    low, high = 0.0, 1.0
    expected = lambda x: float((chance * np.exp(x * scores)).sum() + (1 - chance.sum()) * math.exp(x * other))
    while expected(high) < 1 and high < 64:
        high *= 2
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if expected(middle) < 1 else (low, middle)
    return max(high, 0.05)


def logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty on the slope."""
    scale = max(float(np.std(x)), 1e-9)
    inputs, weights = np.column_stack((x / scale, np.ones_like(x))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (p - y) + np.array([penalty * weights[0], 0])
        curve = (inputs * (p * (1 - p) + 1e-9)[:, None]).T @ inputs + np.diag([penalty, 1e-6])
        weights = weights - np.linalg.solve(curve, slope)
    return max(float(weights[0]), 0.0) / scale, float(weights[1])


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with ``toxicity``: a score from 0 to 1 and the significant passages."""
    return docs.withColumn("toxicity", passages(F.col("text"), model))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; rows whose id's crc32 leaves remainder 1 by 3 are held out of the fit."""
    docs = read_corpus(spark, tables, "documents", "doc_id", "text")
    held_out = remainder(F.col("doc_id"), 3) == 1
    model = fit(docs, read_corpus(spark, tables, "labels", "doc_id", "toxic").where(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= TOXIC_FROM).cast("int").alias("predicted"), F.size("toxicity.passages").alias("n_passages"))
