"""Mixing sources to target weights without repeating any source too often.

A budget of words is shared among sources in proportion to their weights. A source
that would need more than the allowed number of epochs is held at that number, and
what it leaves is shared among the others by weight, until no source is above its
limit (capped water-filling). Each source then repeats all its documents a whole
number of times, and a seeded part of them once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.tables import staged

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code point order with null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(values, place % len(weights)))


def water_filled(sources: DataFrame, *, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of sources with ``source_size`` and ``weight``.

    Only two sums a round reach the driver. Every round holds at least one more source
    at its limit, and the first round that adds none settles the shares.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))

    def shares(level: float) -> tuple[float, float, int]:
        full = F.lit(level) * F.col("weight") >= limit
        row = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))),
                          F.count(F.when(full, 1))).first()
        return row[0] or 0.0, row[1] or 0.0, row[2]

    level, held = 0.0, -1
    while True:
        used, open_weight, full = shares(level)
        if full == held or not open_weight:
            break
        level, held = (budget - used) / open_weight, full
    share = F.lit(level) * F.col("weight") if open_weight else limit
    return sources.withColumn("target", F.least(limit, share))


def mixed(docs: DataFrame, *, weights: list[float], budget_share: float, max_epochs: int,
          seed: int, carry: list[str] | None = None) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs doc_id, text and source; null is a source of its own and null text
    has no words. The mix holds ``budget_share`` times the words of all documents, or
    less where every source is at ``max_epochs``. Returns doc_id, size (words),
    source_size, target (its source's words in the mix), times (whole repetitions, at
    most ``max_epochs``), taken (size * times) and ``doc``, a struct of the columns in
    ``carry``. Rows repeated in full are taken alike. The choice depends on the rows
    and ``seed`` alone.

    Documents fall into bins by a seeded hash. A source takes whole bins once more while
    they fit into the fraction it still needs, then the one document that comes closest
    to the gap. No document is cut.
    """
    size = word_count(F.col("text"))
    rows = staged(docs.select(
        F.col("doc_id").cast("long"), "source", size.alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", F.crc32(F.coalesce("text", F.lit("")))).alias("key"),
        F.struct(*(carry or ["doc_id"])).alias("doc")), "sizes")
    rows = rows.withColumn("bin", F.pmod("key", F.lit(BINS)).cast("int"))
    bins = staged(rows.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")), "bins")
    sources = staged(cycled_weights(
        bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights), "sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
    sources = (water_filled(sources, budget=total * budget_share, max_epochs=max_epochs)
               .withColumn("whole", F.coalesce(epochs, F.lit(0)))
               .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
               .withColumnRenamed("source", "mixed_source"))
    same = F.col("source").eqNullSafe(F.col("mixed_source"))
    running = F.sum("bin_size").over(Window.partitionBy("source").orderBy("bin"))
    fits = F.col("filled") <= F.col("rest")
    # At most BINS rows a source; a source without a fitting bin keeps cut 0.
    cuts = staged(bins.withColumn("filled", running).join(sources, same)
                  .groupBy(*[c for c in sources.columns])
                  .agg(F.coalesce(F.max(F.when(fits, F.col("bin") + 1)), F.lit(0)).alias("cut"),
                       (F.col("rest") - F.coalesce(F.max(F.when(fits, F.col("filled"))), F.lit(0)))
                       .alias("gap")), "cuts")
    miss = F.abs(F.col("size") - F.col("gap"))
    last = (rows.join(cuts, same).where((F.col("bin") >= F.col("cut")) & (miss < F.col("gap")))
            .groupBy(F.col("mixed_source").alias("last_source"))
            .agg(F.min(F.struct(miss.alias("miss"), "key", "doc_id", "size")).alias("last")))
    plan = staged(cuts.join(last, F.col("mixed_source").eqNullSafe(F.col("last_source")), "left"),
                  "mix")
    chosen = (F.col("bin") < F.col("cut")) | F.coalesce(
        (F.col("key") == F.col("last.key")) & (F.col("size") == F.col("last.size"))
        & F.col("doc_id").eqNullSafe(F.col("last.doc_id")), F.lit(False))
    times = F.col("whole") + chosen.cast("long")
    return (rows.join(plan, same)
            .select("doc_id", "size", "source_size", "target", times.alias("times"),
                    (F.col("size") * times).alias("taken"), "doc"))


def mixture(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` takes them, with all their columns."""
    rows = mixed(docs, carry=docs.columns, **settings)
    return (rows.where("times > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "times")))
            .select("doc.*"))
