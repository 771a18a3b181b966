"""Small linear models fitted on the driver from a bounded sample."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, group: str, key: Column, *, per_group: int,
                   groups: int) -> DataFrame:
    """At most ``per_group * groups`` rows, about ``per_group`` for each value of ``group``.

    The rows are those whose hash ``key`` is lowest, so the sample does not depend on
    partitioning. Only the ``groups`` most frequent values take part.
    """
    counts = (rows.groupBy(group).count().orderBy(F.desc("count"), group).limit(groups).collect())
    if not counts:
        return rows.limit(0)
    scale = 1_000_000
    share = F.create_map(*[F.lit(x) for row in counts for x in
                           (row[0], min(scale, -(-per_group * scale // row[1])))])
    place = F.pmod(key, F.lit(scale))
    return (rows.where(place < share[F.col(group)])
            .orderBy(place, key).limit(per_group * len(counts)))


def sample_texts(texts: DataFrame, keys: DataFrame, group: str, *, per_group: int,
                 groups: int | None = None, most: int | None = None) -> DataFrame:
    """About ``per_group`` different texts for each value of ``group``, or all if there are fewer.

    ``texts`` has the column text; ``keys`` has ``group`` and key, the ``xxhash64`` of a text.
    So texts stay where they are while their groups are looked up. Copies of a text within a
    group count as one, both for the share taken and in the sample: no text crowds out others.
    The texts are those with the lowest hashes, so the sample does not depend on partitioning.
    With ``groups``, only that many values, those with the most texts, take part. With ``most``,
    all values share about that many texts if ``per_group`` of each would be more.
    """
    counts = (keys.groupBy(group).agg(F.count_distinct("key").alias("texts"))
              .orderBy(F.desc("texts"), group).collect())[:groups]
    if not counts:
        kind = keys.schema[group].dataType
        return texts.select("text", F.lit(None).cast(kind).alias(group)).limit(0)
    if most is not None:
        per_group = max(1, min(per_group, most // len(counts)))
    scale = 1 << 40
    share = F.create_map(*[F.lit(x) for row in counts for x in
                           (row[0], min(scale, -(-per_group * scale // row[1])))])
    chosen = (keys.where(F.pmod("key", F.lit(scale)) < share[F.col(group)])
              .select("key", group).distinct())
    return (texts.select("text").join(F.broadcast(chosen), F.xxhash64("text") == F.col("key"))
            .select("text", group).distinct())


def minimise(gradient: Callable[[np.ndarray], np.ndarray], start: np.ndarray, *, steepest: float,
             steps: int = 150) -> np.ndarray:
    """Accelerated gradient descent on a convex function with curvature up to ``steepest``."""
    point = ahead = start
    speed = 1.0
    for _ in range(steps):
        new = ahead - gradient(ahead) / steepest
        faster = (1 + (1 + 4 * speed * speed) ** 0.5) / 2
        ahead = new + (speed - 1) / faster * (new - point)
        point, speed = new, faster
    return point


def fit_svm(x: np.ndarray, positive: np.ndarray, *, l2: float = 1e-4) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss.

    ``x`` has unit rows whose last column is constant. Both classes weigh the same.
    """
    sign = np.where(positive, 1.0, -1.0).astype("float32")
    weight = np.where(positive, 0.5 / max(1, positive.sum()),
                      0.5 / max(1, (~positive).sum())).astype("float32")

    def gradient(w: np.ndarray) -> np.ndarray:
        short = np.maximum(0, 1 - sign * (x @ w))
        return l2 * w - 2 * x.T @ (weight * sign * short)

    return minimise(gradient, np.zeros(x.shape[1], "float32"), steepest=4 + l2)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))
