"""Exact duplicates by counting quotient filters and a comparison of bytes.

Every partition folds its documents' 64-bit fingerprints into a counting quotient
filter: the high bits name a slot, the rest are kept as sorted remainders, each with
its count. Filters merge slot by slot into the filter of all rows, losing nothing.
Only fingerprints that the merged filter counts more than once can be duplicates;
documents with such a fingerprint are grouped by their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import staged

WHITE_SPACE = " \t\n\x0b\x0c\r"
SLOT = "slot long, remainders binary, counts binary"


def without_white_space(text: Column | str) -> Column:
    """The text without spaces and the controls from tab to carriage return; null is empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _slots(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> pd.DataFrame:
    """Filter slots from sorted fingerprints: one row per slot that is in use."""
    quotients = fingerprints >> np.uint64(64 - bits)
    remainders = fingerprints & np.uint64((1 << (64 - bits)) - 1)
    slots, first = np.unique(quotients, return_index=True)
    ends = np.append(first[1:], len(fingerprints))
    return pd.DataFrame({
        "slot": slots.astype("int64"),
        "remainders": [remainders[a:b].tobytes() for a, b in zip(first, ends)],
        "counts": [counts[a:b].astype("int64").tobytes() for a, b in zip(first, ends)]})


def merge_sorted(remainders: list[bytes], counts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One slot's remainders from several filters, in order, with their counts added up."""
    values = np.frombuffer(b"".join(remainders), dtype="uint64")
    numbers = np.frombuffer(b"".join(counts), dtype="int64")
    merged, place = np.unique(values, return_inverse=True)
    total = np.zeros(len(merged), dtype="int64")
    np.add.at(total, place, numbers)
    return merged, total


def repeated_fingerprints(rows: DataFrame, *, slot_bits: int) -> DataFrame:
    """Fingerprints (column ``fingerprint``) that occur in more than one row."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values, counts = np.zeros(0, "uint64"), np.zeros(0, "int64")
        for batch in batches:
            new, n = np.unique(batch["fingerprint"].to_numpy("int64").view("uint64"),
                               return_counts=True)
            values, counts = merge_sorted([values.tobytes(), new.tobytes()],
                                          [counts.tobytes(), n.astype("int64").tobytes()])
        if len(values):
            yield _slots(values, counts, slot_bits)

    def merge(slot: pd.DataFrame) -> pd.DataFrame:
        remainders, counts = merge_sorted(list(slot["remainders"]), list(slot["counts"]))
        high = np.uint64(slot["slot"].iloc[0]) << np.uint64(64 - slot_bits)
        return pd.DataFrame({"fingerprint": (remainders[counts > 1] | high).view("int64")})

    filters = rows.select("fingerprint").mapInPandas(build, SLOT)
    return filters.groupBy("slot").applyInPandas(merge, "fingerprint long")


def exact_duplicates(docs: DataFrame, *, slot_bits: int = 10,
                     carry: list[str] | None = None) -> DataFrame:
    """Which documents repeat another one's text, white space aside.

    Returns one row per row of ``docs`` (doc_id, text): doc_id, keep_id (the doc_id of
    the row of its group that stays), group_size, kept, text_sha256 and ``doc``, a
    struct of the columns named in ``carry`` (default: doc_id). Of a group, the
    row with the most characters stays, then that with the smallest doc_id (null last);
    of rows that agree in both, one stays. Null texts count as empty, and empty texts
    are equal. ``slot_bits`` sets how many slots the filter has; raise it by one
    whenever the number of documents doubles beyond a billion.
    """
    carry = carry or ["doc_id"]
    # The text is carried once: in ``doc`` if that has it, else beside it.
    text = F.col("doc.text") if "text" in carry else F.col("text")
    plain = without_white_space(text)
    rows = docs.select(
        F.col("doc_id").cast("long"), *([] if "text" in carry else ["text"]),
        F.xxhash64(without_white_space("text")).alias("fingerprint"), F.struct(*carry).alias("doc"))
    # Stored, so that Spark knows its size and moves no texts to join a small list.
    repeated = staged(repeated_fingerprints(rows, slot_bits=slot_bits), "repeated")
    copies = staged(
        rows.join(repeated, "fingerprint")
        .withColumns({"text_sha256": F.sha2(plain, 256), "row_id": F.monotonically_increasing_id(),
                      "chars": F.coalesce(F.length(text), F.lit(0))}), "copies")
    best = F.min(F.struct((-F.col("chars")).alias("order"), F.col("doc_id").isNull().alias("none"),
                          "doc_id", "row_id")).alias("best")
    # Each task folds its copies of a text into one row before the shuffle.
    groups = staged(
        copies.groupBy(plain.alias("plain"))
        .agg(F.count(F.lit(1)).alias("group_size"), best, F.first("text_sha256").alias("text_sha256"))
        .select("text_sha256", "group_size", F.col("best.doc_id").alias("keep_id"),
                F.col("best.row_id").alias("keep_row")), "groups")
    found = (copies.select("doc_id", "row_id", "text_sha256", "doc").join(groups, "text_sha256")
             .withColumn("kept", F.col("row_id") == F.col("keep_row")))
    single = (rows.join(repeated, "fingerprint", "left_anti")
              .withColumns({"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("long"),
                            "kept": F.lit(True), "text_sha256": F.sha2(plain, 256)}))
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256", "doc"]
    return single.select(columns).union(found.select(columns))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    return exact_duplicates(docs, carry=docs.columns).where("kept").select("doc.*")
