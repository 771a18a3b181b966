"""Linking documents whose sets of word sequences overlap almost wholly.

Two sets whose Jaccard similarity reaches the threshold differ in at most H elements,
where H follows from their size. All hashes are dealt into segments. If H elements are
spread over more than H segments, one segment holds the same subset in both sets; a
segment may also allow for one element more on either side, and then counts for two
(pigeonhole principle). So every set is indexed under its subset in each segment and,
where the cost model chooses so, under that subset with each one element left out.
Sets with a common index entry are compared in full.

All documents that quote one passage would meet under subsets made of nothing else. So word
sequences that are frequent in a sample don't count as content: a subset of such alone is not
indexed, and there are more segments to make up for it. Which sequences are taken for frequent
changes the work, not the result. Sets that hold little else are in the end indexed in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil, exp, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.tables import staged
from shoplens.llm.words import distinct, mix, utf8, window_hashes, word_hashes

GROWTH = 1.38
FALSE_MATCH_COST = 10.0
# Share of frequent elements that segments make up for, and the deals in which these don't count.
FREQUENT_SHARE = 0.15
SELECTIVE_DEALS = 2
SKETCH_BITS = 1024
PARTNERS = 4
FEW_PAIRS = 4
MARKS = 16
NO_MARK = 2 ** 63 - 1
TILE = 4096
ENTRY_BLOCK = 100_000
SETS = "doc_id long, row_key long, size long, node long, sketch array<long>"


@dataclass(frozen=True)
class Segments:
    """How sets of one size band are cut: ``same`` segments must agree in full, ``near``
    ones up to one element; segments of weight ``spare`` in all may be too empty to index."""

    same: int
    near: int
    spare: int


def _spare(size: float, same: int, near: int) -> int:
    """Weight of segments that hold too little to be indexed, with two deviations on top."""
    mean = size / (same + near)
    expected = same * exp(-mean) + 2 * near * exp(-mean) * (1 + mean)
    return ceil(expected + 2 * sqrt(expected)) if expected > 0.02 else 0


def allocate(smallest: int, largest: int, differ: int) -> Segments:
    """The cheapest segments for sets of a size band that may differ in ``differ`` elements.

    Costs are index entries plus expected entries shared by sets that are not similar.
    """
    middle = (smallest + largest) / 2

    def cost(plan: Segments) -> float:
        mean = middle / (plan.same + plan.near)
        entries = plan.same + plan.near * (1 + mean)
        return entries + (plan.same * exp(-mean) + plan.near * (1 + mean) * exp(-mean) / 4
                          ) * FALSE_MATCH_COST

    plans = []
    for near in sorted({round((differ + 1) / 2 * i / 10) for i in range(11)}):
        same = max(0, differ + 1 - 2 * near)
        spare = 0
        if same + near > 1:
            for _ in range(6):  # spare segments make all segments a little smaller
                spare = _spare(smallest * (1 - FREQUENT_SHARE), same + spare, near)
        plans.append(Segments(same + spare, near, spare))
    return min(plans, key=cost)


@lru_cache(maxsize=256)
def _cuts(n: int, salt: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``n`` segments meet in the range of hashes, and a name for each segment."""
    inner = np.arange(1, n, dtype="uint64") * np.uint64(((1 << 64) - 1) // n)
    return inner, mix(np.arange(n, dtype="uint64") + np.uint64(salt << 24))


def _running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, 2 ... values."""
    sums = np.zeros(len(values) + 1, values.dtype)
    np.cumsum(values, out=sums[1:])
    return sums


def _scrambled(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5))


class SetIndex:
    """Index entries of hashed sets for a similarity of ``percent`` or more.

    ``frequent`` holds sorted hashes that many sets have; all sets must be indexed with the same.
    """

    def __init__(self, percent: int, frequent: np.ndarray | None = None):
        self.percent = percent
        self.frequent = frequent if frequent is not None else np.zeros(0, "uint64")
        self.least_size = -(-percent // (100 - percent))  # smaller sets are linked when equal

    @lru_cache(maxsize=None)
    def band_start(self, band: int) -> int:
        if band == 0:
            return self.least_size
        return ceil(self.band_start(band - 1) * max(GROWTH, 100 / self.percent))

    @lru_cache(maxsize=None)
    def segments(self, band: int) -> Segments:
        largest = self.band_start(band + 1) - 1
        differ = 2 * largest * (100 - self.percent) // (100 + self.percent)
        smallest = ceil(self.band_start(band) * self.percent / 100)
        return allocate(smallest, largest, differ)

    def bands(self, size: int) -> list[int]:
        """The band of ``size`` and the next one if a similar set can be there."""
        band = 0
        while self.band_start(band + 1) <= size:
            band += 1
        reaches = 100 * size >= self.percent * self.band_start(band + 1)
        return [band, band + 1] if reaches else [band]

    def entries(self, hashes: np.ndarray) -> np.ndarray:
        """Entries of a set of sorted, distinct hashes; two similar sets share one at least."""
        if len(hashes) < self.least_size:
            return np.zeros(0, "uint64")
        found, rare = [], np.ones(len(hashes), "int64")
        if len(self.frequent):
            place = np.minimum(np.searchsorted(self.frequent, hashes), len(self.frequent) - 1)
            rare = (self.frequent[place] != hashes).astype("int64")
        scrambled = _scrambled(hashes)
        sums = _running(scrambled)
        for band in self.bands(len(hashes)):
            plan, dealt, counts, turn = self.segments(band), hashes, rare, 0
            values = scrambled, sums
            # A set with too many segments short of content is dealt anew as well. Of two similar
            # sets, the one that is content first shares an entry of that deal.
            while True:
                if turn >= SELECTIVE_DEALS:
                    counts = np.ones_like(counts)
                part, content = self._deal(dealt, counts, *values, plan, band << 20 | turn)
                found.append(part)
                if content:
                    break
                turn += 1
                dealt = mix(dealt + np.uint64(turn))
                order = np.argsort(dealt)
                dealt, counts = dealt[order], counts[order]
                again = _scrambled(dealt)
                values = again, _running(again)
        return distinct(np.concatenate(found))

    @staticmethod
    def _deal(hashes: np.ndarray, counts: np.ndarray, scrambled: np.ndarray, sums: np.ndarray,
              plan: Segments, salt: int) -> tuple[np.ndarray, bool]:
        """Entries of one deal, and whether enough segments have content; ``counts`` is 1 for
        the elements that are content and 0 for others, ``sums`` adds up ``scrambled`` hashes."""
        n = plan.same + plan.near
        inner, name = _cuts(n, salt)
        edges = np.concatenate(([0], np.searchsorted(hashes, inner), [len(hashes)]))
        held = np.diff(_running(counts)[edges])
        subset = sums[edges[1:]] - sums[edges[:-1]]
        out = [mix(subset + name)[held > 0]]
        short = int((held[:plan.same] == 0).sum())
        if plan.near:
            short += 2 * int((held[plan.same:] <= 1).sum())
            segment = np.repeat(np.arange(plan.same, n), np.diff(edges)[plan.same:])
            rest = slice(edges[plan.same], None)
            less = mix(subset[segment] - scrambled[rest] + name[segment])
            out.append(less[held[segment] > counts[rest]])
        # Nothing can be gained by dealing into a single segment anew once all elements count.
        return np.concatenate(out), short <= plan.spare or (n == 1 and bool(counts.all()))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A-Z as a-z.

    A text with fewer words is one run; a text without words, or null, has none.
    """
    found = word_hashes(utf8(text), lower=True)
    n = min(words, len(found))
    return distinct(window_hashes(found, n) + np.uint64(words - n)) if n else found


def _node(hashes: np.ndarray) -> int:
    """A name for a set: equal sets have equal names."""
    folded = np.array([hashes.sum(), np.bitwise_xor.reduce(mix(hashes))], "uint64")
    return int(mix(folded[:1] ^ mix(folded[1:])).view("int64")[0])


def _sketch(hashes: np.ndarray) -> np.ndarray:
    """Whether each of ``SKETCH_BITS`` buckets holds an odd number of the hashes, as bits."""
    counts = np.bincount((hashes & np.uint64(SKETCH_BITS - 1)).astype("int64"),
                         minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype("uint8")).view("int64")


def _may_be_similar(one: str, two: str, percent: int) -> Column:
    """False only where the sizes or sketches of two sets rule the similarity out.

    Each element that only one of the sets has changes one bit, so two sets differ in at
    least as many elements as their sketches in bits.
    """
    sizes = [F.col(f"{name}.size") for name in (one, two)]
    bits = sum(F.bit_count(F.col(f"{one}.sketch")[i].bitwiseXOR(F.col(f"{two}.sketch")[i]))
               for i in range(SKETCH_BITS // 64))
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & ((100 + percent) * bits <= (100 - percent) * (sizes[0] + sizes[1])))


def set_table(docs: DataFrame, *, words: int) -> DataFrame:
    """Size, name and sketch of every document's set; a task gives a set's sketch once."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = set()
        for batch in batches:
            sizes, nodes, sketches = [], [], []
            for text in batch["text"]:
                hashes = shingles(text, words)
                node = _node(hashes) if len(hashes) else None
                sizes.append(len(hashes))
                nodes.append(node)
                sketches.append(_sketch(hashes) if len(hashes) and node not in seen else None)
                seen.add(node)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].array, "row_key": batch["row_key"].array, "size": sizes,
                "node": pd.array(nodes, "Int64"),  # keeps all 64 bits beside nulls
                "sketch": sketches})

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.withColumn("row_key", F.xxhash64("doc_id", "text")).mapInPandas(describe, SETS)


def frequent_shingles(docs: DataFrame, *, words: int, sample: int = 10_000, least: int = 5,
                      most: int = 400_000) -> np.ndarray:
    """Hashes of the word sequences that ``least`` of about ``sample`` different texts have.

    If there are more than ``most``, the most frequent are taken.
    """
    share = sample / max(1, docs.count())
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    texts = docs.select("text").where(place < int(min(1.0, share) * (1 << 30))).distinct()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text in batch["text"]:
                yield pd.DataFrame({"shingle": shingles(text, words).view("int64")})

    counts = texts.mapInPandas(hashed, "shingle long").groupBy("shingle").count()
    rows = counts.where(F.col("count") >= least).orderBy(F.desc("count"), "shingle").limit(most)
    return np.sort(rows.select("shingle").toPandas()["shingle"].to_numpy("int64").view("uint64"))


def index_entries(docs: DataFrame, *, words: int, percent: int,
                  frequent: np.ndarray | None = None) -> DataFrame:
    """The index entries (entry, node) of all sets.

    They are many times the sets' number, so they go to the shuffle without being stored.
    Entries are given once per set and task, so that a text copied a million times adds no
    more than one row per task to an entry.
    """

    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sets, seen = SetIndex(percent, shared.value), set()
        nodes, entries, held = [], [], 0
        for text in (text for batch in batches for text in batch["text"]):
            hashes = shingles(text, words)
            node = _node(hashes) if len(hashes) else None
            if node is None or node in seen:
                continue
            seen.add(node)
            nodes.append(node)
            entries.append(sets.entries(hashes).view("int64"))
            held += len(entries[-1])
            if held >= ENTRY_BLOCK:
                yield _entry_rows(nodes, entries)
                nodes, entries, held = [], [], 0
        if nodes:
            yield _entry_rows(nodes, entries)

    return docs.select("text").mapInPandas(index, "entry long, node long")


def _entry_rows(nodes: list[int], entries: list[np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"entry": np.concatenate(entries),
                         "node": np.repeat(np.array(nodes, "int64"), [len(e) for e in entries])})


def _similar(pairs: DataFrame, texts: DataFrame, *, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets reach the similarity, by comparing them in full."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: tuple[str | None, np.ndarray] = (None, np.zeros(0, "uint64"))
        for batch in batches:
            keep = []
            for a, b in zip(batch["text_a"], batch["text_b"]):
                if a != last[0]:
                    last = a, shingles(a, words)
                other = shingles(b, words)
                common = len(np.intersect1d(last[1], other, assume_unique=True))
                keep.append(100 * common >= percent * (len(last[1]) + len(other) - common))
            yield batch.loc[keep, ["a", "b"]]

    one = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(one, "a").join(two, "b").mapInPandas(compare, "a long, b long")


def _promising(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """The distinct pairs (a, b) that sizes and sketches do not rule out."""
    return (pairs.distinct()
            .join(known.select(F.col("node").alias("a"), F.col("set").alias("set_a")), "a")
            .join(known.select(F.col("node").alias("b"), F.col("set").alias("set_b")), "b")
            .where(_may_be_similar("set_a", "set_b", percent)).select("a", "b"))


def _undecided(member: DataFrame, groups: DataFrame) -> DataFrame:
    """Members (entry, node, group) of the entries whose nodes are in several groups so far."""
    member = (member.select("entry", "node").join(groups, "node", "left")
              .select("entry", "node", F.coalesce("component", "node").alias("group")))
    split = (member.groupBy("entry").agg(F.min("group").alias("low"), F.max("group").alias("high"))
             .where("low <> high").select("entry"))
    return member.join(split, "entry")


def _pairs_per_member(member: DataFrame) -> float:
    """Pairs between different groups that the entries hold, per member of an entry."""
    sizes = member.groupBy("entry", "group").agg(F.count(F.lit(1)).cast("double").alias("n"))
    entries = sizes.groupBy("entry").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("own"))
    rows, pairs = entries.agg(F.sum("n"), F.sum(F.col("n") * F.col("n") - F.col("own")) / 2).first()
    return pairs / rows if rows else 0.0


def _partners(member: DataFrame, turn: int, percent: int) -> DataFrame:
    """For each node up to ``PARTNERS`` likely links (a, b) to nodes of other groups.

    Every entry offers ``PARTNERS`` of its nodes, chosen by a seeded hash. Of those that all
    its entries offer, a node takes some that sizes and sketches do not rule out.
    """
    columns = [f"by_{turn * PARTNERS + i}" for i in range(PARTNERS)]
    offered = member.groupBy("entry").agg(*[
        F.min_by(F.struct("node", "group", "set"), F.xxhash64(F.lit(name), "entry", "node"))
        .alias(name) for name in columns])
    likely = [F.when((F.col(f"{name}.group") != F.col("group"))
                     & _may_be_similar("set", f"{name}.set", percent), F.col(f"{name}.node"))
              for name in columns]
    taken = (member.join(offered, "entry").groupBy("node").agg(F.array(*map(F.min, likely)).alias("others"))
             .select("node", F.explode("others").alias("other")).where("other IS NOT NULL"))
    return taken.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()


def _close_pairs(rows: pa.Table, percent: int) -> pa.RecordBatch:
    """The pairs (a, b) that ``pairs_to_compare`` finds in whole, sorted tiles.

    Every row is held against the next one of its tile, then all against the second next, and
    so on, so that many small tiles cost no more than a large one.
    """
    entry, low, high, part, node, group, size = (rows[name].to_numpy() for name in (
        "entry", "low", "high", "part", "node", "group", "size"))
    sketch, marks = (rows[name].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
                     for name in ("sketch", "marks"))
    words = np.ascontiguousarray(sketch.T).view("uint64")  # signed numbers would lose their sign bit
    starts = (np.diff(entry) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
    tile = np.concatenate(([0], np.cumsum(starts)))
    at, apart, found = np.arange(len(rows)), 0, [np.zeros((2, 0), "int64")]
    while len(at):
        apart += 1
        at = at[at < len(rows) - apart]
        at = at[tile[at] == tile[at + apart]]
        one, two = at, at + apart
        fit = ((group[one] != group[two]) & ((part[one] != part[two]) | (low[one] == high[one]))
               & (100 * np.minimum(size[one], size[two]) >= percent * np.maximum(size[one], size[two])))
        one, two = one[fit], two[fit]
        bits = np.bitwise_count(words[:, one] ^ words[:, two]).sum(axis=0, dtype="int64")
        fit = (100 + percent) * bits <= (100 - percent) * (size[one] + size[two])
        one, two = one[fit], two[fit]
        common = np.where(marks[one] == marks[two], marks[one], NO_MARK).min(axis=1, initial=NO_MARK)
        fit = entry[one] <= common
        found.append(np.stack((node[one[fit]], node[two[fit]])))
    pairs = np.sort(np.concatenate(found, axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])


def pairs_to_compare(member: DataFrame, percent: int, *, tile: int = TILE) -> DataFrame:
    """All pairs (a, b) of nodes in different groups that share an entry and may be similar.

    Large sets that are almost similar share hundreds of entries. So each node carries marks,
    its smallest entry in each of ``MARKS`` classes, and an entry leaves a pair to a smaller one
    that is a mark of both. The smallest entry of a pair never does, so no pair is lost.

    An entry with more than about ``tile`` nodes is dealt into parts, and every two parts meet
    in a tile of their own, so that no task has to hold or compare a whole crowded entry.
    """
    of_class = F.pmod("entry", F.lit(MARKS))
    marks = member.groupBy("node").agg(F.array(*[
        F.coalesce(F.min(F.when(of_class == i, F.col("entry"))), F.lit(NO_MARK))
        for i in range(MARKS)]).alias("marks"))
    # One row for at least ``tile`` members, so this table is small.
    crowded = (member.groupBy("entry").agg(F.ceil(F.count(F.lit(1)) / tile).alias("parts"))
               .where("parts > 1"))
    parts = F.coalesce("parts", F.lit(1))
    meets = F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda other: F.struct(
        F.least("part", other).alias("low"), F.greatest("part", other).alias("high")))
    rows = (member.join(marks, "node").join(F.broadcast(crowded), "entry", "left")
            .withColumn("part", F.pmod(F.xxhash64("node"), parts))
            .select("entry", "node", "group", "set.size", "set.sketch", "marks", "part",
                    F.explode(meets).alias("tile"))
            .select("*", "tile.low", "tile.high").drop("tile"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            # The last tile may go on in the next batch.
            last = np.ones(len(rows), bool)
            for name in ("entry", "low", "high"):
                values = rows[name].to_numpy()
                last &= values == values[-1:]
            whole = len(rows) - int(last.sum())
            if whole:
                yield _close_pairs(rows.slice(0, whole), percent)
            rest = rows.slice(whole)
        if rest is not None and len(rest):
            yield _close_pairs(rest, percent)

    # Work grows faster than rows, so tasks are not merged by their number of bytes.
    tasks = int(member.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = ["entry", "low", "high"]
    return (rows.repartition(tasks, *key).sortWithinPartitions(*key)
            .mapInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar word sequences.

    Two documents (doc_id, text) are linked when the Jaccard similarity of their sets of
    ``words``-word sequences is ``percent`` or more. Returns one row per row of ``docs``:
    doc_id, n_shingles (size of its set), component_id (the smallest doc_id reachable by
    links, its own included), row_key (a hash of doc_id and text) and keep_key (that of the
    row with the smallest doc_id). Texts without words are linked with nothing; a null doc_id
    counts only where a group has no other.

    Sets that share an index entry are first compared with the entry's smallest one only,
    then, while that merges most groups of crowded entries, with a few partners each. What
    this links needs no comparison among itself. In the end every pair of sets that share
    an entry is in one group, was compared, or is ruled out by sizes and sketches.
    """
    sets = staged(set_table(docs, words=words), "sets")
    # Rows of an entry after its first; where the node is the same, a task repeated the set.
    first = F.first("node").over(Window.partitionBy("entry").orderBy("node"))
    frequent = frequent_shingles(docs, words=words)
    shared = staged(
        index_entries(docs, words=words, percent=percent, frequent=frequent).withColumn("first", first)
        .where("node <> first").distinct(), "shared-entries")
    wanted = shared.select("node").union(shared.select("first")).distinct()
    known = staged(sets.where("sketch IS NOT NULL").join(wanted, "node").groupBy("node")
                   .agg(F.min("row_key").alias("row_key"),
                        F.first(F.struct("size", "sketch")).alias("set")), "known-sets")
    source = docs.select(F.xxhash64(F.col("doc_id").cast("long"), "text").alias("row_key"), "text")
    texts = staged(source.join(known.select("node", "row_key"), "row_key")
                   .dropDuplicates(["node"]).select("node", "text"), "compared-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        return staged(_similar(pairs, texts, words=words, percent=percent), "similar")

    def undecided(member: DataFrame) -> DataFrame:
        return staged(_undecided(member, groups).join(known.select("node", "set"), "node"), "undecided")

    tried = shared.select(F.col("first").alias("a"), F.col("node").alias("b"))
    groups = staged(components(linked(_promising(tried, known, percent))), "groups")
    stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    member, turn, before = undecided(shared), 0, float("inf")
    # Another turn pays while it leaves less than half of the pairs.
    while FEW_PAIRS < (now := _pairs_per_member(member)) < before / 2:
        groups = staged(components(stars.union(linked(_partners(member, turn, percent)))), "groups")
        stars = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        member, turn, before = undecided(member), turn + 1, now
    left = pairs_to_compare(member, percent).distinct()
    more = _similar(left, texts, words=words, percent=percent)
    groups = staged(components(stars.union(more)), "groups")
    rows = (sets.select("doc_id", "row_key", "size", "node").join(groups, "node", "left")
            .withColumn("group", F.coalesce("component", "node")))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    least = rows.where("group IS NOT NULL").groupBy("group").agg(F.min(order).alias("least"))
    return (rows.join(least, "group", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("least.doc_id", "doc_id").alias("component_id"),
                    "row_key", F.coalesce("least.row_key", "row_key").alias("keep_key")))


def drop_near_duplicates(docs: DataFrame, *, words: int = 5, percent: int = 80) -> DataFrame:
    """The row with the smallest doc_id of every group, with all its columns.

    Rows repeated in full count as one; texts without words stay.
    """
    kept = (near_duplicates(docs, words=words, percent=percent).where("row_key = keep_key")
            .select(F.col("row_key").alias("_key")).distinct())
    keyed = docs.withColumn("_key", F.xxhash64(F.col("doc_id").cast("long"), "text"))
    return keyed.join(kept, "_key").dropDuplicates(["_key"]).drop("_key")
