"""Ratcliff/Obershelp similarity of (candidate, name) pairs, Arrow-batched.

score(c, x) = 2M / (len(c) + len(x)), where M counts the characters of the
longest common substring (leftmost in c, then leftmost in x) plus, repeatedly,
those of the parts left and right of it. This is the ratio of Python's
``difflib.SequenceMatcher(None, c, x)``; the standard library computes it,
and this module only batches pairs so that each name's index is built once
per batch. Pairs scoring below their cutoff come back as NULL; a vectorised
character-count upper bound skips the exact computation for most of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from admitlake.functions.shipping import ship_by_value

ship_by_value(__name__)


def similarity(candidate: str, name: str) -> float:
    """The Ratcliff/Obershelp score of ``candidate`` against ``name``."""
    return SequenceMatcher(None, candidate, name, autojunk=False).ratio()


# Characters are counted in this many buckets (code point modulo the
# number). Summing min(count in candidate, count in name) over buckets bounds
# the matching characters from above, so the bound never drops a pair that
# reaches its cutoff; it only skips the exact computation for pairs that
# cannot.
_BUCKETS = 128


def _count_vectors(strings: list[str]) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    index = {s: i for i, s in enumerate(dict.fromkeys(strings))}
    counts = np.zeros((len(index), _BUCKETS), dtype=np.int32)
    lengths = np.zeros(len(index), dtype=np.int64)
    for s, i in index.items():
        points = np.frombuffer(s.encode("utf-32-le"), dtype=np.uint32)
        counts[i] = np.bincount(points % _BUCKETS, minlength=_BUCKETS)
        lengths[i] = len(points)
    return index, counts, lengths


def _scores(candidates: pd.Series, names: pd.Series, cutoffs: pd.Series) -> pd.Series:
    cands = candidates.tolist()
    nms = names.tolist()
    cuts = cutoffs.to_numpy(dtype="float64")
    out = np.full(len(nms), np.nan)
    if not nms:
        return pd.Series(out)
    index, counts, lengths = _count_vectors(cands + nms)
    ci = np.fromiter((index[c] for c in cands), dtype=np.int64, count=len(cands))
    ni = np.fromiter((index[n] for n in nms), dtype=np.int64, count=len(nms))
    common = np.minimum(counts[ci], counts[ni]).sum(axis=1)
    total = lengths[ci] + lengths[ni]
    bound = np.where(total > 0, 2.0 * common / np.maximum(total, 1), 1.0)
    survivors = np.nonzero(bound >= cuts - 1e-9)[0]
    matcher = SequenceMatcher(None, autojunk=False)
    current = None
    for i in sorted(survivors.tolist(), key=nms.__getitem__):
        name = nms[i]
        if name != current:
            matcher.set_seq2(name)
            current = name
        matcher.set_seq1(cands[i])
        score = matcher.ratio()
        if score >= cuts[i]:
            out[i] = score
    return pd.Series(out)


@pandas_udf(DoubleType())
def _score_udf(candidate: pd.Series, name: pd.Series, cutoff: pd.Series) -> pd.Series:
    return _scores(candidate, name, cutoff)


def score_at_least(candidate: Column, name: Column, cutoff: Column) -> Column:
    """The similarity of ``candidate`` to ``name`` if it reaches ``cutoff``, else NULL."""
    return _score_udf(candidate, name, cutoff)


def nearest_names(
    vocabulary: Mapping[str, list[str]], cutoffs: Mapping[str, float]
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """For batches of (kind, name): the most similar vocabulary name that reaches the kind's cutoff.

    ``vocabulary`` holds the distinct names of each kind. They are scored from
    the largest character-count bound down, until no bound reaches the best
    score. Ties go to the name greater in code-point order.
    """

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ordered = {kind: sorted(names, key=len) for kind, names in vocabulary.items()}
        known = {kind: _count_vectors(names)[1:] for kind, names in ordered.items()}
        matcher = SequenceMatcher(None, autojunk=False)

        def nearest(kind: str, name: str) -> tuple[float | None, str | None]:
            counts, lengths = known[kind]
            _, [own], [length] = _count_vectors([name])
            cutoff = cutoffs[kind]
            reach = (2 - cutoff) / cutoff
            first, last = np.searchsorted(lengths, [length / reach - 1, length * reach + 1])
            bounds = 2.0 * np.minimum(counts[first:last], own).sum(axis=1) / (lengths[first:last] + length)
            best = (cutoff, "")
            matcher.set_seq2(name)
            for i in np.argsort(-bounds):
                if bounds[i] < best[0]:
                    break
                candidate = ordered[kind][first + i]
                matcher.set_seq1(candidate)
                best = max(best, (matcher.ratio(), candidate))
            return best if best[1] else (None, None)

        for batch in batches:
            found = [nearest(kind, name) if kind in known else (None, None) for kind, name in zip(batch["kind"], batch["name"])]
            yield batch[["kind", "name"]].assign(match=[m for _, m in found], score=pd.Series([s for s, _ in found], batch.index, "float64"))

    return match
