from __future__ import annotations

import random

import numpy as np
import pytest

from shoplens.llm import jaccard_join, jobs
from shoplens.llm.jaccard_join import SKETCH_BITS, SetIndex, drop_near_duplicates, pairs_to_compare
from shoplens.llm.words import distinct, mix
from tests.llm.plain import ordered, read, words


def shingle_set(text: str | None, n: int) -> set:
    found = words(text, lower=True)
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def expected_groups(docs: list[dict], n: int, percent: int) -> list[tuple]:
    """Compare all pairs; a group is named after its smallest id, and null ids come last."""
    sets = [shingle_set(doc["text"], n) for doc in docs]
    group = list(range(len(docs)))

    def root(i: int) -> int:
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                group[root(i)] = root(j)
    least: dict[int, int] = {}
    for i, doc in enumerate(docs):
        if doc["doc_id"] is not None:
            least[root(i)] = min(least.get(root(i), doc["doc_id"]), doc["doc_id"])
    return [(doc["doc_id"], len(sets[i]), least.get(root(i))) for i, doc in enumerate(docs)]


def test_groups_equal_comparing_all_pairs(spark, corpus_dir):
    found = jobs.similar_documents(spark, corpus_dir)
    assert ordered(found.collect()) == ordered(expected_groups(read(corpus_dir, "documents"), 4, 85))


def test_chains_of_edited_copies(spark):
    """Made-up texts: copies of copies, each with a few words changed, far apart at the ends."""
    rng = random.Random(4)
    docs = []
    for base in range(6):
        text = [f"v{rng.randrange(400)}" for _ in range(rng.choice([12, 40, 150, 700]))]
        for _ in range(25):
            docs.append({"doc_id": len(docs), "text": " ".join(text)})
            for _ in range(rng.randrange(max(2, len(text) // 50))):
                text[rng.randrange(len(text))] = f"v{rng.randrange(400)}"
    rng.shuffle(docs)
    kept = drop_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    expected = {component for _, _, component in expected_groups(docs, 5, 80)}
    assert sorted(row.doc_id for row in kept.collect()) == sorted(expected)


@pytest.mark.parametrize("percent", [80, 85, 95])
def test_similar_sets_share_an_index_entry(percent):
    rng = np.random.default_rng(percent)
    frequent = np.sort(rng.integers(0, 1 << 63, 5000, dtype="uint64"))
    index = SetIndex(percent, frequent)
    for size in [*range(1, 60), *rng.integers(60, 3000, 150)]:
        quoted = rng.choice(frequent, rng.choice([0, size // 20, size // 3, size]), replace=False)
        one = rng.permutation(np.concatenate(
            (rng.integers(0, 1 << 63, size - len(quoted), dtype="uint64"), quoted)))
        most = 2 * size * (100 - percent) // (100 + percent)  # differences that keep the similarity
        gone = rng.integers(0, most + 1)
        other = np.concatenate((one[gone:], rng.integers(0, 1 << 63, most - gone, dtype="uint64")))
        if 100 * (size - gone) < percent * (size + most - gone):
            continue
        shared = np.intersect1d(index.entries(np.sort(one)), index.entries(np.sort(other)))
        assert len(shared) or (most == 0 and size < index.least_size)


def test_a_set_is_scrambled_once_for_both_its_size_bands(monkeypatch):
    """The bands of a set are cut from the same running sums, which take most of the time."""
    index, calls = SetIndex(85), []
    size = index.band_start(9) - 1
    hashes = np.sort(np.random.default_rng(1).integers(0, 1 << 64, size, dtype="uint64"))
    assert len(index.bands(len(hashes))) == 2
    monkeypatch.setattr(jaccard_join, "mix", lambda x: calls.append(len(x)) or mix(x))
    index.entries(hashes)
    assert calls.count(len(hashes)) == 1


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_distinct_hashes_are_sorted(size):
    hashes = np.random.default_rng(size).integers(0, 3000, size, dtype="uint64") << np.uint64(52)
    assert np.array_equal(distinct(hashes), np.unique(hashes))


def test_documents_with_a_common_passage_do_not_all_meet():
    """Made-up sets with one passage in all of them: pairs grow no faster than the sets."""
    rng = np.random.default_rng(0)
    passage = np.sort(rng.integers(0, 1 << 63, 46, dtype="uint64"))
    index, pairs, sets, seen = SetIndex(80, passage), {}, 0, {}
    for sets in range(1, 1601):
        rest = rng.integers(0, 1 << 63, rng.integers(350, 2000), dtype="uint64")
        for entry in index.entries(np.sort(np.concatenate((passage, rest)))).tolist():
            seen[entry] = seen.get(entry, 0) + 1
        if sets in (400, 1600):
            pairs[sets] = sum(n * (n - 1) // 2 for n in seen.values())
    assert pairs[1600] <= 4 * pairs[400] + 40


def test_sets_with_many_common_entries_are_paired_about_once(spark):
    """Made-up index: 40 sets in 20 groups, each in half of 600 entries; one pair meets once."""
    rng = np.random.default_rng(3)
    member = [(entry, node, node // 2, (1000, [0] * (SKETCH_BITS // 64)))
              for entry in rng.integers(-1 << 62, 1 << 62, 600).tolist()
              for node in np.flatnonzero(rng.random(40) < 0.5).tolist()]
    member += [(5, node, node, (1000, [0] * (SKETCH_BITS // 64))) for node in (100, 101)]
    found = [tuple(row) for row in pairs_to_compare(spark.createDataFrame(
        member, "entry long, node long, group long, set struct<size long, sketch array<long>>"), 80).collect()]
    expected = {(a, b) for b in range(40) for a in range(b) if a // 2 != b // 2} | {(100, 101)}
    assert set(found) == expected
    assert len(found) < 12 * len(expected)  # every pair has about 150 common entries


@pytest.mark.parametrize("tile", [7, 4096])
def test_no_pair_of_a_crowded_entry_is_lost(spark, tile):
    """Made-up index: an entry of 300 sets, each like some of the others, beside small entries."""
    rng = np.random.default_rng(5)
    kinds = rng.integers(-1 << 63, 1 << 63, (12, SKETCH_BITS // 64))
    sketches = [kinds[i % 12] ^ (1 << int(rng.integers(62))) for i in range(300)]
    member = [(entry, node, node // 2, (400 + node % 5, sketches[node].tolist()))
              for entry in range(-20, 20) for node in range(300) if entry == 0 or node % 40 == entry + 20]
    found = pairs_to_compare(spark.createDataFrame(
        member, "entry long, node long, group long, set struct<size long, sketch array<long>>"), 80, tile=tile)
    assert set(map(tuple, found.collect())) == {
        (a, b) for b in range(300) for a in range(b) if a // 2 != b // 2 and (b - a) % 12 == 0}


def test_empty_table(spark, empty_dir):
    assert jobs.similar_documents(spark, empty_dir).count() == 0
