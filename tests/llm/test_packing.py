from __future__ import annotations

import os
from collections import defaultdict
from zlib import crc32

import numpy as np

from shoplens.llm import jobs
from shoplens.llm.packing import pack_documents, piece_lengths, write_buckets
from tests.llm.plain import ordered, read


def test_pieces_join_to_the_tokens_of_their_documents(spark, corpus_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet").where("doc_id IS NOT NULL")
    rows = pack_documents(docs.dropDuplicates(["doc_id"]), rank_file=jobs.token_ranks()).collect()
    pieces = defaultdict(list)
    for row in rows:
        assert row.length & (row.length - 1) == 0 and row.length <= 1024 and row.offset == 0
        pieces[row.doc_id].append((row.start, np.frombuffer(row.tokens, "<u4")))
    assert len({row.sequence_id for row in rows}) == len(rows)
    for doc in read(corpus_dir, "documents"):
        if doc["doc_id"] is not None:
            ids = np.concatenate([x for _, x in sorted(pieces[doc["doc_id"]], key=lambda p: p[0])])
            expected = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
            assert ids.tolist() == [*expected, 0]


def test_query_gives_the_tokenizers_ids_in_runs_of_one_length(spark, corpus_dir):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for doc in read(corpus_dir, "documents"):
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 0]
        start = 0
        for length in piece_lengths(len(ids), 1024):
            piece = np.array(ids[start:start + length], "<u4").tobytes()
            expected.append((doc["doc_id"], start, length, crc32(piece), len(ids)))
            start += length
    rows = jobs.packed_sequences(spark, corpus_dir).collect()
    assert ordered(tuple(row)[:5] for row in rows) == ordered(expected)
    ids = sorted((row.sequence_id, row.length) for row in rows)
    changes = sum(a[1] != b[1] for a, b in zip(ids, ids[1:]))
    assert len({i for i, _ in ids}) == len(ids) and changes < len(ids) / 20


def test_lengths_are_the_powers_of_two_in_a_number():
    for n in range(1, 300):
        lengths = piece_lengths(n, 64)
        assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)
        assert all(x & (x - 1) == 0 and x <= 64 for x in lengths)


def test_buckets_hold_one_length_each(spark, corpus_dir, tmp_path):
    pieces = pack_documents(spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(20),
                            rank_file=jobs.token_ranks())
    write_buckets(pieces, str(tmp_path / "buckets"))
    stored = spark.read.parquet(str(tmp_path / "buckets"))
    assert stored.where("length * 4 <> octet_length(tokens)").isEmpty()
    columns = ["doc_id", "start", "length"]
    assert ordered(stored.select(columns).collect()) == ordered(pieces.select(columns).collect())


def test_empty_table(spark, empty_dir):
    assert jobs.packed_sequences(spark, empty_dir).count() == 0
