from __future__ import annotations

import numpy as np

from shoplens.llm import jobs
from shoplens.llm.quality import grow_forest
from tests.conftest import scale_dir
from tests.llm.plain import ordered, read, words


def expected_counts(text: str | None) -> tuple:
    text = text or ""
    found = words(text)
    windows: dict[tuple, list[int]] = {}
    for i in range(len(found) - 7):
        windows.setdefault(tuple(found[i:i + 8]), []).append(i)
    repeated = {i + j for places in windows.values() if len(places) > 1 for i in places for j in range(8)}
    lines = [line for line in text.split("\n") if words(line)]
    return (len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_and_base_rules(spark, corpus_dir):
    rows = jobs.document_quality(spark, corpus_dir).collect()
    expected = []
    for doc in read(corpus_dir, "documents"):
        counts = expected_counts(doc["text"])
        expected.append((doc["doc_id"], *counts, counts[0] < 20 or 100 * counts[4] > 30 * counts[0]))
    assert ordered(row[:7] for row in rows) == ordered(expected)
    assert not any(row.kept for row in rows if row.base_failed)


def test_good_documents_stay_and_poor_ones_go_more_often(spark):
    folder = scale_dir("sf0.01")
    kept = {row.doc_id: row.kept for row in jobs.document_quality(spark, folder).collect()
            if not row.base_failed}
    share = [np.mean([kept[x["doc_id"]] for x in read(folder, "labels")
                      if x["quality"] == quality and x["doc_id"] in kept]) for quality in (0, 1)]
    assert share[1] >= 0.98 and share[0] < share[1] - 0.1


def test_forest_finds_what_lies_apart():
    rng = np.random.default_rng(1)
    usual = rng.normal(size=(1000, 3))
    forest = grow_forest(usual)
    apart = forest.anomaly(np.full((1, 3), 9.0))[0]
    assert apart > np.quantile(forest.anomaly(usual), 0.99) and apart > 0.6


def test_empty_table(spark, empty_dir):
    assert jobs.document_quality(spark, empty_dir).count() == 0
