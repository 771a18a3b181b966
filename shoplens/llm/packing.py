"""Packing documents into training sequences by power-of-two decomposition.

A document of n tokens is cut into pieces whose lengths are the powers of two in n
(a longest piece repeats as often as needed). Each piece is one sequence, so no
sequence holds tokens of two documents and none needs padding. Sequences of equal
length are gathered in buckets, so a trainer can draw batches of one length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# How the byte-level vocabulary splits text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

END_OF_TEXT = "<|endoftext|>"  # Its id follows those of the rank file.

BUCKET_TOKENS = 1 << 16
PIECES = "doc_id long, start long, length long, tokens binary, doc_tokens long"


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two, none above ``longest``, that add up to ``n``, in falling order."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << i for i in range(rest.bit_length() - 1, -1, -1)
                                         if rest >> i & 1]


def text_encoder(rank_file: str):
    """The byte-level encoder whose tokens and ids ``rank_file`` lists, one a line.

    A text may name the token ``END_OF_TEXT``.
    """
    import tiktoken

    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


def pack_documents(docs: DataFrame, *, rank_file: str, longest: int = 1024,
                   end_id: int = 0) -> DataFrame:
    """Cut every document into sequences; one row per piece.

    Returns doc_id, start (its document's tokens before it), length, tokens
    (little-endian unsigned 32-bit ids), doc_tokens, sequence_id and offset (always 0,
    as a sequence holds one piece). ``docs`` needs doc_id and text. ``end_id`` closes
    each document, so a null or empty text gives one piece of length 1. Repeated rows
    are packed like any others, texts of any length whole, and other columns are ignored.
    ``longest`` must be a power of two. Each task gathers pieces by length and returns them in
    runs of one length; ``write_buckets`` stores one folder per length.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")

    names = ["doc_id", "start", "length", "tokens", "doc_tokens"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(rank_file)
        buckets: dict[int, list[tuple]] = {}

        def emptied(length: int) -> pa.RecordBatch:
            columns = zip(*buckets.pop(length))
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(columns, kinds)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py() or "", allowed_special="all")
                ids.append(end_id)
                tokens, start, doc_id = np.array(ids, dtype="<u4"), 0, doc_id.as_py()
                for length in piece_lengths(len(ids), longest):
                    bucket = buckets.setdefault(length, [])
                    bucket.append((doc_id, start, length, tokens[start:start + length].tobytes(), len(ids)))
                    start += length
                    if len(bucket) * (length + 8) >= BUCKET_TOKENS:
                        yield emptied(length)
        for length in sorted(buckets):
            yield emptied(length)

    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)
    return pieces.select("*", F.monotonically_increasing_id().alias("sequence_id"),
                         F.lit(0).cast("long").alias("offset"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Store packed sequences with one folder per sequence length."""
    pieces.write.partitionBy("length").parquet(path)
