from __future__ import annotations

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np

from shoplens.llm import jobs
from shoplens.llm.exact_dedup import drop_exact_duplicates, merge_sorted
from tests.llm.plain import ordered, read


def expected_copies(docs: list[dict]) -> list[tuple]:
    groups = defaultdict(list)
    for doc in docs:
        groups[re.sub(r"[\x20\x09-\x0D]", "", doc["text"] or "")].append(doc)
    out = []
    for plain, rows in groups.items():
        rows.sort(key=lambda d: (-len(d["text"] or ""), d["doc_id"] is None, d["doc_id"] or 0))
        out += [(d["doc_id"], rows[0]["doc_id"] if len(rows) > 1 else d["doc_id"], len(rows), i == 0,
                 sha256(plain.encode()).hexdigest()) for i, d in enumerate(rows)]
    return out


def test_groups_equal_a_plain_grouping(spark, corpus_dir):
    found = jobs.exact_copies(spark, corpus_dir)
    assert ordered(found.collect()) == ordered(expected_copies(read(corpus_dir, "documents")))


def test_rows_that_stay_keep_all_their_columns(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == sum(row[3] for row in expected_copies(read(corpus_dir, "documents")))


def test_empty_table(spark, empty_dir):
    assert jobs.exact_copies(spark, empty_dir).count() == 0


def test_filters_merge_without_loss():
    rng = np.random.default_rng(3)
    parts = [np.unique(rng.integers(0, 50, 30, dtype="uint64"), return_counts=True) for _ in range(4)]
    values, counts = merge_sorted([v.tobytes() for v, _ in parts],
                                  [n.astype("int64").tobytes() for _, n in parts])
    whole = np.unique(np.concatenate([np.repeat(v, n) for v, n in parts]), return_counts=True)
    assert (values == whole[0]).all() and (counts == whole[1]).all()
