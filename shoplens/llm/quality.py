"""Quality filtering: rule statistics judged by an isolation forest.

Simple rules count words, symbols, repeated lines and repeated passages. A forest of
random splits, grown on a sample of these counts, isolates unusual documents after few
splits. How unusual a document may be is read off labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.linear import bounded_sample
from shoplens.llm.tables import staged
from shoplens.llm.words import ByteSums, utf8, window_hashes, word_bounds

WINDOW = 8
RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA = ["n_capitals", "n_marks", "n_bars"]
BINS = 2000

_CLASS = np.zeros(256, dtype=np.uint8)
_CLASS[[ord(c) for c in "#*$%&<>"]] = 1
_CLASS[ord("|")] = 2
_CLASS[65:91] = 3
_CLASS[[ord(c) for c in "!?"]] = 4


def repeated_words(words: np.ndarray) -> int:
    """Words that lie in a window of 8 words found twice or more, first places included."""
    windows = window_hashes(words, WINDOW)
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(windows, again))
    change = np.bincount(starts, minlength=len(words) + 1)
    change -= np.bincount(starts + WINDOW, minlength=len(words) + 1)
    return int((np.cumsum(change) > 0).sum())


def rule_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in RULES and EXTRA for one whole text; null counts as empty."""
    text = text or ""
    data = utf8(text)
    starts, ends = word_bounds(data)
    classes = np.bincount(_CLASS[data], minlength=5)
    seen: set[str] = set()
    repeats = 0
    for line in text.split("\n"):
        if line.strip(" \t\x0b\x0c\r"):
            repeats += line in seen
            seen.add(line)
    spaces = len(data) - int((ends - starts).sum())
    words = ByteSums(data).hashes(starts, ends)
    return (len(starts), len(text) - spaces, int(classes[1] + classes[2]), repeats,
            repeated_words(words), *(int(classes[i]) for i in (3, 4, 2)))


def shares(counts: pd.DataFrame) -> np.ndarray:
    """Counts made comparable between documents of different lengths.

    Repeats are left to the base rules: harmless ones are rare, so the forest would take
    them for the clearest anomalies.
    """
    words, chars = np.maximum(counts["n_words"], 1), np.maximum(counts["word_chars"], 1)
    return np.stack([
        counts["word_chars"] / words, counts["n_symbols"] / chars, counts["n_capitals"] / chars,
        counts["n_marks"] / chars, counts["n_bars"] / chars], axis=1).astype("float64")


@dataclass
class IsolationForest:
    """Trees as arrays: each node's feature (-1 at a leaf), split, children and path length."""

    trees: list[tuple[np.ndarray, ...]]
    usual_path: float

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """Near 1 for rows that few splits isolate, below 0.5 for usual ones."""
        if not self.trees:
            return np.zeros(len(x))
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, split, left, right, path in self.trees:
            at = np.zeros(len(x), dtype="int64")
            while True:
                inner = feature[at] >= 0
                if not inner.any():
                    break
                below = x[rows, feature[at]] < split[at]
                at = np.where(inner, np.where(below, left[at], right[at]), at)
            total += path[at]
        return 2 ** (-total / len(self.trees) / max(self.usual_path, 1e-9))


def _usual_path(n: int) -> float:
    """Mean depth of a row in a random search tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(sample: np.ndarray, *, trees: int = 100, rows: int = 256,
                seed: int = 5) -> IsolationForest:
    """Trees of random splits, each over ``rows`` random rows of the sample."""
    rng = np.random.default_rng(seed)
    size = min(rows, len(sample))
    deepest = int(np.ceil(np.log2(max(size, 2))))
    grown = []
    for _ in range(trees if size else 0):
        nodes: list[list[float]] = []

        def grow(x: np.ndarray, depth: int) -> int:
            here = len(nodes)
            nodes.append([-1, 0, 0, 0, depth + _usual_path(len(x))])
            low, high = x.min(axis=0), x.max(axis=0)
            open_features = np.flatnonzero(high > low)
            if depth < deepest and len(open_features):
                feature = rng.choice(open_features)
                split = rng.uniform(low[feature], high[feature])
                below = x[:, feature] < split
                if below.any() and not below.all():
                    nodes[here][:2] = feature, split
                    nodes[here][2] = grow(x[below], depth + 1)
                    nodes[here][3] = grow(x[~below], depth + 1)
            return here

        grow(sample[rng.choice(len(sample), size, replace=False)], 0)
        table = np.array(nodes)
        grown.append((table[:, 0].astype("int64"), table[:, 1], table[:, 2].astype("int64"),
                      table[:, 3].astype("int64"), table[:, 4]))
    return IsolationForest(grown, _usual_path(size))


def highest_usual(scores: DataFrame, *, most_lost: float) -> float:
    """The anomaly score above which documents go, from columns anomaly and quality (0 or 1).

    It drops as many poor documents as it can while at most a share ``most_lost`` of the
    good ones goes. Without labels nothing is dropped.
    """
    place = F.floor(F.col("anomaly") * BINS).cast("int")
    counts = np.zeros((2, BINS + 1))
    for row in scores.groupBy("quality", place.alias("bin")).count().collect():
        if row["quality"] in (0, 1):
            counts[row["quality"], row["bin"]] += row["count"]
    if not counts[1].sum() or not counts[0].sum():
        return 1.0
    lost = counts[1][::-1].cumsum()[::-1] / counts[1].sum()
    return float(np.flatnonzero(lost <= most_lost)[0] / BINS) if (lost <= most_lost).any() else 1.0


def judged(docs: DataFrame, labels: DataFrame, *, fewest_words: int = 20,
           most_repeated: int = 30, most_lost: float = 0.01, sample_rows: int = 25_600) -> DataFrame:
    """Rule counts and a verdict for every row of ``docs`` (doc_id, text).

    ``labels`` has doc_id and quality (1 good, 0 poor). A document fails the base rules
    with fewer than ``fewest_words`` words or more than ``most_repeated`` percent repeated
    words, and so do null and empty texts. The forest grows on about ``sample_rows`` of
    the others' counts; all rows are counted and scored, and all labelled ones set the
    threshold.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([rule_counts(text) for text in batch["text"]],
                               columns=RULES + EXTRA, dtype="int64")
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    schema = "doc_id long, " + ", ".join(f"{name} long" for name in RULES + EXTRA)
    failed = ((F.col("n_words") < fewest_words)
              | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    counts = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(count, schema)
                    .withColumn("base_failed", failed), "rule-counts")
    sample = bounded_sample(counts.where("NOT base_failed").withColumn("all", F.lit(1)), "all",
                            F.xxhash64("doc_id", *RULES), per_group=sample_rows, groups=1)
    forest = grow_forest(shares(sample.toPandas()))
    shared = docs.sparkSession.sparkContext.broadcast(forest)
    anomaly = F.pandas_udf(
        lambda row: pd.Series(shared.value.anomaly(shares(row)), dtype="float64"), "double")
    scored = staged(counts.withColumn("anomaly", anomaly(F.struct(*RULES, *EXTRA))), "anomalies")
    known = (scored.where("NOT base_failed").select("doc_id", "anomaly")
             .join(labels.select("doc_id", "quality"), "doc_id"))
    limit = highest_usual(known, most_lost=most_lost)
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < limit))
