"""Turns of conversations in order, and digests of ordered text.

A conversation's turns are ordered by turn number, nulls first. Turns of equal number are ordered
by role, then by the beginning of their text and a hash of it, so every run sees the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_ORDER = ["turn", "role", "beginning", "text_hash"]


def order_columns() -> list[Column]:
    """The columns named in ``TURN_ORDER``, short enough to be sorted without the texts."""
    return [F.col("turn").cast("bigint").alias("turn"), F.col("role"),
            F.substring("text", 1, 16).alias("beginning"), F.xxhash64("text").alias("text_hash")]


def joined_sha256(rows: DataFrame, group: str, text: str, separator: str) -> DataFrame:
    """SHA-256 (lowercase hex) of each group's texts, joined by ``separator``, as ``sha256``.

    The rows of a group must lie in one partition, in order. They are read as a stream, so a
    group of any size needs no memory; ``group`` is a long or a string.
    """
    kind = rows.schema[group].dataType.simpleString()
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            names, done = [], []
            for name, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or name != now:
                    if state is not None:
                        names.append(now)
                        done.append(state.hexdigest())
                    now, state = name, hashlib.sha256(part.encode())
                else:
                    state.update(between + part.encode())
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, batch.column(0).type), pa.array(done, pa.string())],
                names=[group, "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_pydict(
                {group: pa.array([now], pa.int64() if kind == "bigint" else pa.string()),
                 "sha256": pa.array([state.hexdigest()], pa.string())})

    return rows.select(group, text).mapInArrow(digest, f"{group} {kind}, sha256 string")
