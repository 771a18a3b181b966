from __future__ import annotations

from collections import defaultdict
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from shoplens.llm import jobs
from shoplens.llm.sharding import grid, permuted, shuffled_shards
from tests.llm.plain import ordered, read


def test_shards_are_even_and_slots_have_no_gaps(spark, corpus_dir):
    rows = jobs.shuffled_shards(spark, corpus_dir).collect()
    texts = [(doc["doc_id"], (doc["text"] or "").encode()) for doc in read(corpus_dir, "documents")]
    assert (ordered((r.doc_id, r.size, r.text_crc32) for r in rows)
            == ordered((i, len(text) + 1, crc32(text)) for i, text in texts))
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_whole_documents_are_placed(spark, corpus_dir, monkeypatch):
    placed = []

    def kept(*args, **settings):
        placed.append(shuffled_shards(*args, **settings))
        return placed[0]

    monkeypatch.setattr(jobs.sharding, "shuffled_shards", kept)
    jobs.shuffled_shards(spark, corpus_dir)
    assert (ordered(placed[0].select("doc.doc_id", "doc.text", "doc.source").collect())
            == ordered((d["doc_id"], d["text"], d["source"]) for d in read(corpus_dir, "documents")))


@pytest.mark.parametrize("n", [1, 2, 3, 5, 17, 97, 1000, 1009])
def test_permutation_meets_every_number_once(spark, n):
    found = spark.range(n).select(permuted(F.col("id"), n, 5).alias("p"))
    assert sorted(row.p for row in found.collect()) == list(range(n))
    a, b = grid(n)
    assert a * b >= n


def test_places_do_not_depend_on_partitions(spark):
    rows = spark.range(500).withColumn("name", F.md5(F.col("id").cast("string")))
    one, other = (shuffled_shards(df, ["id"], shards=7, seed=3)
                  for df in (rows.coalesce(1), rows.repartition(13, "name")))
    assert ordered(one.collect()) == ordered(other.collect())


def test_empty_table(spark, empty_dir):
    assert jobs.shuffled_shards(spark, empty_dir).count() == 0
