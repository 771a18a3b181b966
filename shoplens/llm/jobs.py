"""Entry points: each function takes (spark, data_dir) and returns one job's result.

``data_dir`` holds the tables ``documents``, ``pages`` and ``labels`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    exact_dedup, jaccard_join, language_model, languages, mixing, packing, page_text, quality,
    sharding, toxicity, warc)
from shoplens.llm.tables import scratch_path
from shoplens.sources.tables import table_path

SHARDS = 16


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def token_ranks() -> str:
    """The tokenizer's rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document in a mix of 1.5 times the corpus, two epochs at most."""
    rows = mixing.mixed(_table(spark, data_dir, "documents"), weights=[3, 1, 2],
                        budget_share=1.5, max_epochs=2, seed=7)
    return rows.select("doc_id", "size", "source_size", "target", "taken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies after packing to 1024 tokens."""
    pieces = packing.pack_documents(_table(spark, data_dir, "documents"),
                                    rank_file=token_ranks(), longest=1024)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with equal text, white space aside, and the row that stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents")).drop("doc")


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document after a reproducible shuffle."""
    docs = _table(spark, data_dir, "documents")

    def measures(text: str) -> list[Column]:
        text = F.coalesce(text, F.lit(""))
        return [(F.octet_length(text) + 1).cast("long").alias("size"),
                F.crc32(text).alias("text_crc32")]

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *measures("text"),
                       F.struct(*docs.columns).alias("doc"))
    placed = sharding.shuffled_shards(rows, ["doc_id", "text_crc32", "size"], shards=SHARDS,
                                      seed=11)
    return placed.select("doc_id", *measures("doc.text"), F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def _remainder(n: int):
    """Remainder by ``n`` of the checksum of a document's id; it deals rows into folds."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _remainder(4) == 2)
    model = languages.train(docs.where("NOT held_out"))
    return languages.detect(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _remainder(3) == 1)
    model = toxicity.train(docs.where("NOT held_out"), _table(spark, data_dir, "labels"))
    return toxicity.scored(docs, model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts of every document and whether it is good enough to keep."""
    rows = quality.judged(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))
    return rows.select("doc_id", *quality.RULES, "base_failed", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives and list the captures read back from them."""
    captures = warc.archived_captures(_table(spark, data_dir, "pages"),
                                      scratch_path(spark, "warc"), date="2025-01-01T00:00:00Z")
    field = F.from_json("metadata.fields", "map<string,string>")
    page = {name: F.when(field[name] != "", field[name]).cast("long")
            for name in ("page-id", "refers-to-page-id")}
    return captures.select(
        page["page-id"].alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.substring_index("response.payload_digest", ":", -1).alias("payload_digest"),
        F.col("response.type").alias("record_type"), page["refers-to-page-id"].alias("refers_to"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of six sevenths of them."""
    docs = _table(spark, data_dir, "documents").withColumn("train", _remainder(7) != 2)
    return language_model.scored(docs).select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word sequences."""
    rows = jaccard_join.near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=85)
    return rows.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, without what surrounds the article."""
    pages = _table(spark, data_dir, "pages")
    texts = page_text.main_texts(pages, page_text.train(pages))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
