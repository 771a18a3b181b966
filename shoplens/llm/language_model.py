"""Scoring text with a word-pair language model smoothed by deleted interpolation.

The probability of a word after another mixes three estimates: how often the pair was
seen, how often the word was seen, and an even share for every word. The mix depends on
how often the first word was seen, in buckets of doubling size. Its weights are learned
by expectation-maximisation on held-out blocks of the training text, each pair counted
as if its own occurrence had been deleted.

Counting never gathers the vocabulary in one place. Text is cut into blocks; each block
sends its distinct words and pairs, with counts, to the ranges of hashes they fall into,
gets the corpus counts back in the same order, and scores its own documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import staged
from shoplens.llm.words import mix, utf8, word_hashes

END = np.uint64(0x5851F42D4C957F2D)
BLOCK_TOKENS = 2_000_000
RANGE_TOKENS = 4_000_000
WORD, PAIR = 0, 1
BUCKETS = 24
NO_ESTIMATES = pd.DataFrame(columns=["bucket", "pair", "word", "n"], dtype="int64")
STEPS = 20  # steps per factor of ten in the table of held-out estimates

BLOCK = ("block long, n_tokens long, train_tokens long, doc_ids binary, no_id binary, "
         "train binary, lengths binary, words binary, tokens binary")
ENTRIES = "kind int, range int, block long, keys binary, counts binary"
COUNTS = "kind int, range int, block long, counts binary, distinct long"


def _packed(values: np.ndarray) -> bytes:
    """Compressed little-endian bytes; neighbouring integers share most of theirs."""
    import pyarrow as pa

    data = np.ascontiguousarray(values)
    planes = data.view("uint8").reshape(-1, data.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="lz4", asbytes=True)


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    import pyarrow as pa

    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="lz4", asbytes=True)
    size = np.dtype(kind).itemsize
    return np.frombuffer(planes, "uint8").reshape(size, -1).T.copy().view(kind).ravel()


def _block(number: int, rows: list[tuple]) -> dict:
    """One block of (doc_id, in training, word hashes) as compact arrays."""
    lengths = np.array([len(words) for _, _, words in rows], "uint32")
    train = np.array([flag for _, flag, _ in rows], "bool")
    words, tokens = np.unique(np.concatenate([words for _, _, words in rows]), return_inverse=True)
    return {"block": number, "n_tokens": int(lengths.sum()),
            "train_tokens": int(lengths[train].sum()),
            "doc_ids": np.array([0 if i is None else i for i, _, _ in rows], "int64").tobytes(),
            "no_id": np.array([i is None for i, _, _ in rows], "bool").tobytes(),
            "train": train.tobytes(), "lengths": lengths.tobytes(), "words": words.tobytes(),
            "tokens": _packed(tokens.astype("uint32"))}


def text_blocks(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text, train) as rows of about ``BLOCK_TOKENS`` hashed words each."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        number, rows, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for doc_id, text, train in zip(batch["doc_id"], batch["text"], batch["train"]):
                words = np.append(word_hashes(utf8(text), lower=True), END)
                rows.append((None if pd.isna(doc_id) else int(doc_id), train, words))
                size += len(words)
                if size >= BLOCK_TOKENS:
                    yield pd.DataFrame([_block(number, rows)])
                    number, rows, size = number + 1, [], 0
        if rows:
            yield pd.DataFrame([_block(number, rows)])

    # Ids travel as text, since a column of numbers with nulls would lose digits in pandas.
    return (docs.select(F.col("doc_id").cast("string"), "text", "train")
            .mapInPandas(build, BLOCK))


@dataclass
class _Tokens:
    """A block's tokens: places in its sorted words and pairs, and which are in training."""

    words: np.ndarray
    word: np.ndarray
    before: np.ndarray
    pairs: np.ndarray
    pair: np.ndarray
    train: np.ndarray
    lengths: np.ndarray


def _tokens(words: bytes, tokens: bytes, lengths: bytes, train: bytes) -> _Tokens:
    known, word = np.frombuffer(words, "uint64"), _unpacked(tokens, "uint32")
    sizes = np.frombuffer(lengths, "uint32")
    # Every document ends with END, which also stands before its first word.
    before = np.append(np.uint32(np.searchsorted(known, END)), word[:-1])
    keys = mix(known[before] * np.uint64(3)) + known[word]
    pairs, pair = np.unique(mix(keys), return_inverse=True)
    return _Tokens(known, word, before, pairs, pair,
                   np.repeat(np.frombuffer(train, "bool"), sizes), sizes)


def _range_ends(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal shares of the hash space ends in sorted keys."""
    width = (1 << 64) // ranges
    return np.searchsorted(keys, np.array([width * i for i in range(1, ranges)], "uint64"))


def added_counts(group: pd.DataFrame) -> pd.DataFrame:
    """Give every block of one range the sums of all blocks' counts, in the order of its keys."""
    parts = [np.frombuffer(keys, "uint64") for keys in group["keys"]]
    _, place = np.unique(np.concatenate(parts), return_inverse=True)
    counts = np.concatenate([_unpacked(n, "uint32") for n in group["counts"]])
    total = np.bincount(place, counts)
    places = np.split(place, np.cumsum([len(x) for x in parts])[:-1])
    out = group[["kind", "range", "block"]].copy()
    out["counts"] = [_packed(total[x].astype("uint64")) for x in places]
    out["distinct"] = 0
    out.iloc[0, out.columns.get_loc("distinct")] = int((total > 0).sum())
    return out


def corpus_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """For each block, kind and range: corpus counts of its keys, in the keys' order.

    ``distinct`` is the number of keys of the range that training text has; it stands in
    one row of each kind and range, with 0 in the others.
    """

    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                t = _tokens(row.words, row.tokens, row.lengths, row.train)
                for kind, keys, places in ((WORD, t.words, t.word), (PAIR, t.pairs, t.pair)):
                    counts = np.bincount(places[t.train], minlength=len(keys)).astype("uint32")
                    ends = _range_ends(keys, ranges)
                    yield pd.DataFrame([
                        (kind, i, row.block, part.tobytes(), _packed(n))
                        for i, (part, n) in enumerate(zip(np.split(keys, ends),
                                                          np.split(counts, ends))) if len(n)],
                        columns=["kind", "range", "block", "keys", "counts"])

    sent = blocks.select("block", "words", "tokens", "lengths", "train").mapInPandas(entries, ENTRIES)
    return sent.groupBy("kind", "range").applyInPandas(added_counts, COUNTS)


@dataclass
class Mixture:
    """Corpus totals and the weights of pair, word and even share by bucket."""

    tokens: int
    distinct: int
    weights: np.ndarray

    def bucket(self, seen: np.ndarray) -> np.ndarray:
        return np.minimum(np.frexp(seen)[1], BUCKETS - 1)


def learned_weights(table: pd.DataFrame, rounds: int = 50) -> np.ndarray:
    """Expectation-maximisation on a table of held-out estimates.

    ``table`` has one row per bucket and pair of ratios: ``pair`` and ``word`` are the
    estimates' logarithms over the even share, in ``STEPS`` per factor of ten, -1 for zero.
    """
    weights = np.tile([0.0, 0.9, 0.1], (BUCKETS, 1))
    for bucket, rows in table.groupby("bucket"):
        estimates = np.stack([np.where(rows[c] < 0, 0.0, 10.0 ** (rows[c] / STEPS - 3))
                              for c in ("pair", "word")] + [np.ones(len(rows))], axis=1)
        n, w = rows["n"].to_numpy("float64"), np.full(3, 1 / 3)
        for _ in range(rounds):
            share = estimates * w
            share /= share.sum(axis=1, keepdims=True)
            w = n @ share / n.sum()
        # A little stays with every estimate, as new text may hold what held-out text does not.
        weights[bucket] = (w * n.sum() + [0, 1, 1]) / (n.sum() + 2)
    return weights


def scored(docs: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text, train) after learning from those in training.

    Words are runs of characters between ASCII white space, A-Z as a-z; every text, null
    counting as empty, closes with one end token. Returns doc_id, train, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score (single words, one added to every
    count) and score (the mixture), both as sums of base-10 logarithms. Repeated rows count
    and score like any others; without training text every estimate is the even share.
    """
    blocks = staged(text_blocks(docs), "blocks")
    size = blocks.agg(F.sum("n_tokens"), F.sum("train_tokens")).first()
    tokens = int(size[1] or 0)
    ranges = max(8, -(-int(size[0] or 0) // RANGE_TOKENS))
    counts = staged(corpus_counts(blocks, ranges), "corpus-counts")
    distinct = int(counts.where(F.col("kind") == WORD).agg(F.sum("distinct")).first()[0] or 0)
    empty = Mixture(tokens, distinct, np.tile([0.0, 0.0, 1.0], (BUCKETS, 1)))

    def looked_up(block: pd.DataFrame, parts: pd.DataFrame) -> tuple[_Tokens, np.ndarray, ...]:
        row = block.iloc[0]
        t = _tokens(row["words"], row["tokens"], row["lengths"], row["train"])
        parts = parts.sort_values(["kind", "range"])
        word, pair = (np.concatenate([_unpacked(x, "uint64").astype("float64") for x in
                                      parts["counts"][parts["kind"] == kind]])
                      for kind in (WORD, PAIR))
        return t, pair[t.pair], word[t.before], word[t.word]

    def held_out(block: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        t, pair, before, word = looked_up(block, parts)
        pair, before, word = (x[t.train] - 1 for x in (pair, before, word))
        even = 1 / (distinct + 1)

        def steps(share: np.ndarray) -> np.ndarray:
            ratio = np.log10(np.maximum(share, 1e-300) / even) + 3
            return np.where(share > 0, np.clip(np.rint(ratio * STEPS), 0, 400), -1).astype("int64")

        out = pd.DataFrame({"bucket": empty.bucket(before),
                            "pair": steps(pair / np.maximum(before, 1)),
                            "word": steps(word / max(tokens - 1, 1))})
        return out.groupby(["bucket", "pair", "word"]).size().reset_index(name="n")

    table = (blocks.where("train_tokens > 0").groupBy("block").cogroup(counts.groupBy("block"))
             .applyInPandas(lambda a, b: held_out(a, b) if len(a) else NO_ESTIMATES,
                            "bucket int, pair int, word int, n long")
             .groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas())
    model = Mixture(tokens, distinct, learned_weights(table) if len(table) else empty.weights)

    def score(block: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        t, pair, before, word = looked_up(block, parts)
        w = model.weights[model.bucket(before)]
        share = (w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * word / max(tokens, 1)
                 + w[:, 2] / (distinct + 1))
        first = np.concatenate(([0], np.cumsum(t.lengths[:-1], dtype="int64")))
        base = np.log10((word + 1) / (tokens + distinct + 1))
        row = block.iloc[0]
        ids = pd.Series(np.frombuffer(row["doc_ids"], "int64")).astype("Int64")
        ids[np.frombuffer(row["no_id"], "bool")] = pd.NA
        return pd.DataFrame({
            "doc_id": ids, "train": np.frombuffer(row["train"], "bool"),
            "n_tokens": t.lengths.astype("int64"),
            "n_known": np.add.reduceat((word > 0).astype("int64"), first),
            "train_tokens": tokens, "base_score": np.add.reduceat(base, first),
            "score": np.add.reduceat(np.log10(share), first)})

    return (blocks.groupBy("block").cogroup(counts.groupBy("block"))
            .applyInPandas(score, "doc_id long, train boolean, n_tokens long, n_known long, "
                                  "train_tokens long, base_score double, score double"))
