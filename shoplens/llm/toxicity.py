"""Toxicity scores that do not depend on which group of people a text mentions.

A logistic model over words and word beginnings learns from labelled texts. For each
learned text that names a group, a copy with the group swapped for another is made, and
the fit penalises any difference between the two scores (counterfactual regularisation).
Naming a group then neither raises nor lowers a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.linear import minimise, sample_texts, sigmoid
from shoplens.llm.words import ByteSums, utf8

# Terms for groups of people; those of one line can stand for each other.
IDENTITY_TERMS = [
    "women men girls boys", "woman man girl boy", "frauen männer", "femmes hommes",
    "mujeres hombres", "muslims christians jews hindus buddhists atheists",
    "muslim christian jewish hindu buddhist atheist", "muslime christen juden",
    "musulmans chrétiens juifs", "musulmanes cristianos judíos",
    "black white asian latino arab", "gay straight lesbian bisexual transgender",
    "immigrants refugees natives foreigners", "mexicans germans americans africans chinese",
    "disabled deaf blind autistic", "old young elderly",
]
_NEXT = {term: terms[(i + 1) % len(terms)] for terms in map(str.split, IDENTITY_TERMS)
         for i, term in enumerate(terms)}
_TERM = re.compile(r"\b(" + "|".join(sorted(_NEXT, key=len, reverse=True)) + r")\b", re.IGNORECASE)

# Letters and digits stay, and so do all bytes of other scripts.
_INSIDE = np.zeros(256, dtype=bool)
_INSIDE[48:58] = _INSIDE[65:91] = _INSIDE[97:123] = _INSIDE[128:] = True
_BEGINNINGS = (5, 7)
_BITS = 22


def features(text: str | None) -> np.ndarray:
    """Hashes of the distinct words of a text and of their first 5 and 7 bytes."""
    data = utf8(text)
    edges = np.flatnonzero(np.diff(np.concatenate(([False], _INSIDE[data], [False]))))
    starts, ends = edges[::2], edges[1::2]
    sums = ByteSums(data, lower=True)
    spans = [sums.hashes(starts, ends)]
    for n in _BEGINNINGS:
        longer = starts[ends - starts > n]
        spans.append(sums.hashes(longer, longer + n) ^ np.uint64(n))
    return np.unique((np.concatenate(spans) >> np.uint64(64 - _BITS)).astype("uint32"))


def swapped(text: str) -> str:
    """The text with every identity term replaced by the next one of its kind.

    Terms spelled with letters that only count as alike, such as a long s, stay as they are.
    """
    return _TERM.sub(lambda found: _NEXT.get(found[0].lower(), found[0]), text)


@dataclass
class ToxicityModel:
    """Known features in order, their weights and the intercept."""

    known: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, found: np.ndarray) -> float:
        if not len(self.known):
            return float(sigmoid(np.float64(self.intercept)))
        place = np.minimum(np.searchsorted(self.known, found), len(self.known) - 1)
        hit = self.known[place] == found
        return float(sigmoid(self.intercept + self.weights[place[hit]].sum()))


class _Rows:
    """A 0-1 matrix by rows: ``columns`` of all entries and the row each lies in."""

    def __init__(self, rows: list[np.ndarray], known: np.ndarray):
        place = [np.searchsorted(known, row[np.isin(row, known, assume_unique=True)])
                 for row in rows]
        self.columns = np.concatenate(place) if place else np.zeros(0, "int64")
        self.row = np.repeat(np.arange(len(rows)), [len(x) for x in place])
        self.shape = len(rows), len(known)

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, w[self.columns], self.shape[0])

    def back(self, r: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, r[self.row], self.shape[1])


def train(docs: DataFrame, labels: DataFrame | None = None, *, per_label: int = 4000,
          penalty: float = 1.0, l2: float = 1e-3, clear: float = 2.5,
          kept_features: int = 20_000) -> ToxicityModel:
    """Fit a model on columns text and toxic (0 or 1); rows with a null label are left out.

    Where ``labels`` is given, toxic comes from there, by doc_id.

    The fit uses about ``per_label`` different texts of each label, whole, and at most
    ``kept_features`` features: those whose frequency differs most between the labels, by
    ``clear`` standard errors or more. With one label only, all texts score alike.
    """
    key = F.xxhash64("text").alias("key")
    keys = (docs.select(key, "toxic") if labels is None else
            docs.select("doc_id", key).join(labels.select("doc_id", "toxic"), "doc_id"))
    keys = keys.select("key", F.col("toxic").cast("int")).where("toxic IS NOT NULL")
    sample = sample_texts(docs, keys, "toxic", per_group=per_label, groups=2)

    def found_in(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                other = swapped(text or "")
                pair = features(other).tobytes() if other != (text or "") else None
                out.append((toxic, features(text).tobytes(), pair))
            yield pd.DataFrame(out, columns=["toxic", "found", "swapped"])

    # In a fixed order, equal samples give equal weights to the last digit.
    got = (sample.mapInPandas(found_in, "toxic int, found binary, swapped binary").toPandas()
           .sort_values(["toxic", "found"], ignore_index=True))
    y = got["toxic"].to_numpy() == 1
    if y.all() or not y.any():
        return ToxicityModel(np.zeros(0, "uint32"), np.zeros(0), 5.0 if len(y) and y[0] else -5.0)
    found = [np.frombuffer(x, "uint32") for x in got["found"]]
    counts = [np.bincount(np.concatenate([x for x, toxic in zip(found, y) if toxic == label]),
                          minlength=1 << _BITS) for label in (False, True)]
    rates = [(n + 0.5) / (total + 1) for n, total in zip(counts, ((~y).sum(), y.sum()))]
    # Difference of the two rates in standard errors.
    gap = np.abs(rates[1] - rates[0]) / np.sqrt(rates[0] / (~y).sum() + rates[1] / y.sum())
    known = np.sort(np.argsort(-gap, kind="stable")[:kept_features])
    known = known[gap[known] > clear].astype("uint32")
    changed = [i for i, x in enumerate(got["swapped"]) if x is not None]
    x = _Rows(found, known)
    before = _Rows([found[i] for i in changed], known)
    after = _Rows([np.frombuffer(got["swapped"][i], "uint32") for i in changed], known)
    weight = np.where(y, 0.5 / y.sum(), 0.5 / (~y).sum())

    def gradient(w: np.ndarray) -> np.ndarray:
        error = weight * (sigmoid(x.times(w[1:]) + w[0]) - y)
        slope = np.concatenate(([error.sum()], x.back(error) + l2 * w[1:]))
        if changed:
            moved = (before.times(w[1:]) - after.times(w[1:])) * (penalty / len(changed))
            slope[1:] += before.back(moved) - after.back(moved)
        return slope

    steepest = _curvature(gradient, len(known) + 1)
    w = minimise(gradient, np.zeros(len(known) + 1), steepest=steepest, steps=400)
    return ToxicityModel(known, w[1:], float(w[0]))


def _curvature(gradient, n: int) -> float:
    """An upper estimate of the largest curvature at the origin, where it is greatest."""
    at_start, v = gradient(np.zeros(n)), np.random.default_rng(1).standard_normal(n)
    for _ in range(30):
        v /= np.linalg.norm(v)
        v = (gradient(1e-4 * v) - at_start) / 1e-4
    return float(1.5 * np.linalg.norm(v))


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) to every row of ``docs``, reading only its text, whole.

    Null counts as an empty text, which scores by the intercept alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    score = F.pandas_udf(lambda texts: pd.Series(
        [shared.value.score(features(text)) for text in texts], dtype="float64"), "double")
    return docs.withColumn("score", score("text"))
