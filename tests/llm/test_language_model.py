from __future__ import annotations

from collections import Counter
from math import log10

import numpy as np
import pandas as pd
import pytest

from shoplens.llm import jobs
from shoplens.llm.language_model import (
    END as END_HASH, PAIR, STEPS, _block, _packed, _tokens, _unpacked, added_counts, corpus_counts,
    learned_weights)
from tests.llm.plain import ordered, read, remainder, words

END = None


def test_counts_and_single_word_score(spark, corpus_dir):
    docs = [(d["doc_id"], remainder(d["doc_id"], 7) == 2, [*words(d["text"], lower=True), END])
            for d in read(corpus_dir, "documents")]
    seen = Counter(word for _, held_out, tokens in docs if not held_out for word in tokens)
    total = sum(seen.values())
    even = total + len(seen) + 1
    expected = [(i, held_out, len(tokens), sum(seen[w] > 0 for w in tokens), total,
                 sum(log10((seen[w] + 1) / even) for w in tokens)) for i, held_out, tokens in docs]
    rows = jobs.document_likelihood(spark, corpus_dir).collect()
    assert ordered(row[:5] for row in rows) == ordered(row[:5] for row in expected)
    assert sorted(row[5] for row in rows) == pytest.approx(sorted(row[5] for row in expected))
    assert all(np.isfinite(row.score) and row.score < 0 for row in rows)
    # Knowing the word before must help on texts that were not learned.
    held_out = [row for row in rows if row.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_no_two_of_millions_of_pairs_are_counted_as_one(spark):
    """Made-up text of random words, where nearly every pair is new."""
    words = np.random.default_rng(1).integers(1, 1 << 20, 5_000_000).astype("uint64") << np.uint64(40)
    block = _block(0, [(1, True, np.append(words, END_HASH))])
    pairs = _tokens(block["words"], block["tokens"], block["lengths"], block["train"]).pairs
    counts = corpus_counts(spark.createDataFrame(pd.DataFrame([block])), 1)
    assert counts.where(f"kind = {PAIR}").first().distinct == len(pairs)


def test_counts_beyond_32_bits():
    """Made-up blocks that together hold one word six billion times."""
    group = pd.DataFrame({
        "kind": 0, "range": 0, "block": [0, 1],
        "keys": [np.array(keys, "uint64").tobytes() for keys in ([3, 7], [7, 9])],
        "counts": [_packed(np.array(n, "uint32")) for n in ([1, 3_000_000_000], [3_000_000_000, 0])]})
    out = added_counts(group)
    assert [_unpacked(n, "uint64").tolist() for n in out["counts"]] == [[1, 6_000_000_000], [6_000_000_000, 0]]
    assert out["distinct"].tolist() == [2, 0]


def test_weights_are_found_by_expectation_maximisation():
    """Made-up estimates: of two buckets, pairs tell everything in one and nothing in the other."""
    high, none = 3 * STEPS + 2 * STEPS, -1
    table = pd.DataFrame({"bucket": [2, 5], "pair": [high, none], "word": [3 * STEPS, 3 * STEPS + STEPS],
                          "n": [10_000, 10_000]})
    weights = learned_weights(table)
    assert np.allclose(weights.sum(axis=1), 1)
    assert weights[2][0] > 0.9 and weights[5][0] < 0.01 and weights[5][1] > 0.9


def test_empty_table(spark, empty_dir):
    assert jobs.document_likelihood(spark, empty_dir).count() == 0
