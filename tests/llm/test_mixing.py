from __future__ import annotations

from collections import defaultdict

import pytest

from shoplens.llm import jobs
from shoplens.llm.mixing import mixture
from tests.llm.plain import ordered, read, words


def expected_targets(sizes: dict, weights: list[float], budget: float, most: float) -> dict:
    weight = {s: weights[i % len(weights)]
              for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target: dict = {}
    while True:
        free = [s for s in sizes if s not in target]
        rest = budget - sum(target.values())
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        above = [s for s in free if share[s] >= most * sizes[s]]
        if not above:
            return target | share
        target |= {s: most * sizes[s] for s in above}


def test_sources_meet_their_targets(spark, corpus_dir):
    docs = read(corpus_dir, "documents")
    sizes: dict = defaultdict(int)
    for doc in docs:
        sizes[doc["source"]] += len(words(doc["text"]))
    target = expected_targets(sizes, [3, 1, 2], 1.5 * sum(sizes.values()), 2)
    source = {doc["doc_id"]: doc["source"] for doc in docs if doc["doc_id"] is not None}
    found = jobs.source_mix(spark, corpus_dir).collect()
    assert len(found) == len(docs)
    taken: dict = defaultdict(int)
    largest: dict = defaultdict(int)
    for row in found:
        assert row.taken in (0, row.size, 2 * row.size)
        if row.doc_id is not None:
            assert row.source_size == sizes[source[row.doc_id]]
            assert row.target == pytest.approx(target[source[row.doc_id]])
        taken[row.source_size, row.target] += row.taken
        largest[row.source_size, row.target] = max(largest[row.source_size, row.target], row.size)
    # No document is cut, so half of the largest one can be missing or too much.
    for (size, source_target), words_taken in taken.items():
        assert abs(words_taken - source_target) <= max(1, largest[size, source_target] / 2)


def test_reruns_agree(spark, corpus_dir):
    once = jobs.source_mix(spark, corpus_dir).collect()
    assert ordered(once) == ordered(jobs.source_mix(spark, corpus_dir).collect())


def test_mixture_repeats_whole_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    mix = mixture(docs.repartition(5), weights=[3, 1, 2], budget_share=1.5, max_epochs=2, seed=7)
    assert mix.columns == docs.columns
    assert set(mix.collect()) <= set(docs.collect())


def test_empty_table(spark, empty_dir):
    assert jobs.source_mix(spark, empty_dir).count() == 0
