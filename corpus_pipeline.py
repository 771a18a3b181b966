"""From raw documents to packed training sequences.

Every stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last
return the columns of ``documents``. ``run`` stores each stage's result before the next
one reads it, so a lost executor costs the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import exact_dedup, jaccard_join, languages, mixing, packing
from shoplens.llm.jobs import token_ranks
from shoplens.llm.tables import staged
from shoplens.sources.tables import table_path


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told; fill in the language where it is missing.

    It can be told if the text is scored like those of known language, or if the language
    found is the one stated.
    """
    model = languages.train(docs)
    found = languages.detect(docs.select(F.struct(*docs.columns).alias("doc"), "text"), model)
    sure = ((F.col("score") >= languages.least_usual_score(docs, model))
            | F.col("doc.lang").eqNullSafe(F.col("lang_pred")))
    known = (F.col("lang_pred") != languages.UNKNOWN) & sure
    return (found.where(known).select("doc.*", "lang_pred")
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with equal text, white space aside."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 percent of its five-word sequences."""
    return jaccard_join.drop_near_duplicates(docs, words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source gets its share of the words."""
    return mixing.mixture(docs, weights=[3, 1, 2], budget_share=1.5, max_epochs=2, seed=7)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut documents into token sequences of 1024 or a smaller power of two."""
    return packing.pack_documents(docs, rank_file=token_ranks(), longest=1024)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name)
    return docs
