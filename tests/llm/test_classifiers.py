from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from shoplens.llm import jobs, languages, toxicity
from tests.conftest import scale_dir
from tests.llm.plain import read, remainder


def test_language_of_held_out_documents(spark):
    folder = scale_dir("sf0.01")
    truth = {doc["doc_id"]: doc["lang"] for doc in read(folder, "documents")}
    rows = jobs.document_languages(spark, folder).collect()
    assert len(rows) == len(truth)
    assert all(row.held_out == (remainder(row.doc_id, 4) == 2) for row in rows)
    right = [row.lang_pred == truth[row.doc_id] for row in rows if row.held_out]
    assert np.mean(right) >= 0.97


def test_language_of_odd_texts(spark, corpus_dir):
    rows = jobs.document_languages(spark, corpus_dir).collect()
    assert len(rows) == len(read(corpus_dir, "documents"))
    assert all(0 <= row.score <= 1 for row in rows)
    unknown = {row.doc_id for row in rows if row.lang_pred == "und" and row.doc_id}
    assert unknown == {900_001, 900_002, 900_003, 900_012}


def test_every_language_is_learned(spark):
    """Made-up languages, 65 of them, with two texts each."""
    rows = [(f"text {i} of language {n}", f"x{n}") for n in range(65) for i in range(2)]
    model = languages.train(spark.createDataFrame(rows, "text string, lang string"))
    assert len(model.families) == 65


def test_texts_in_unlearned_languages_go_and_short_clean_ones_stay(spark):
    """Made-up sentences without a stated language join documents in four others."""
    gone = ["Wczoraj wieczorem poszliśmy do kina, ale film był bardzo nudny.",
            "Eilen illalla menimme elokuviin, mutta elokuva oli hyvin tylsä.",
            "Dün akşam sinemaya gittik ama film çok sıkıcıydı ve eve erken döndük.",
            "ذهبنا إلى السينما مساء أمس لكن الفيلم كان مملا جدا"]
    stay = ["The cat sat on the mat.", "Der Hund schläft."]
    folder = scale_dir("sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    added = spark.createDataFrame([(-1, text, None) for text in gone + stay], docs.schema)
    kept = corpus_pipeline.identify_language(spark, docs.union(added), folder).collect()
    assert {row.text: row.lang for row in kept if row.doc_id == -1} == dict(zip(stay, ["en", "de"]))
    assert len(kept) >= 0.998 * docs.count()


def test_usual_scores_come_from_all_texts_of_known_language(spark):
    """Made-up texts: 20,000 clear ones and some in two languages, none of these with a low hash."""
    mixed = F.col("id") % 100 < 2
    texts = spark.range(20_000).select(
        F.when(mixed, F.concat(F.lit("casa garden "), F.hex("id")))
        .when(F.col("id") % 2 == 0, F.concat(F.lit("the house and the garden with a tree "), F.hex("id")))
        .otherwise(F.concat(F.lit("la casa y el jardín con un árbol "), F.hex("id"))).alias("text"),
        F.when(F.col("id") % 2 == 0, "en").otherwise("es").alias("lang"), mixed.alias("mixed"))
    texts = texts.where(~F.col("mixed") | (F.pmod(F.xxhash64("text"), F.lit(1 << 40)) > 1 << 39))
    model = languages.train(texts.where("not mixed"), per_language=20)
    lowest = languages.detect(texts, model).where("lang_pred = lang").agg(F.min("score")).first()[0]
    assert languages.least_usual_score(texts, model, most_below=0.0) == lowest


def test_toxicity_of_held_out_documents(spark):
    folder = scale_dir("sf0.1")
    toxic = {x["doc_id"]: x["toxic"] for x in read(folder, "labels")}
    rows = jobs.document_toxicity(spark, folder).collect()
    assert all(row.held_out == (remainder(row.doc_id, 3) == 1) for row in rows[:500])
    held_out = [row for row in rows if row.held_out and toxic.get(row.doc_id) is not None]
    found = [np.mean([row.predicted for row in held_out if toxic[row.doc_id] == x]) for x in (0, 1)]
    assert found[0] <= 0.02 and found[1] >= 0.8


def test_toxicity_of_odd_texts(spark, corpus_dir):
    rows = jobs.document_toxicity(spark, corpus_dir).collect()
    assert len(rows) == len(read(corpus_dir, "documents"))
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows)


def test_a_text_copied_often_does_not_crowd_out_others(spark):
    """Made-up sentences: nearly all clean rows are copies of one text."""
    clean = [(f"the weather in town {i} was mild", 0) for i in range(300)]
    rows = [(f"you awful idiot number {i}", 1) for i in range(300)] + clean
    copies = spark.range(30_000).select(F.lit("terms of use apply").alias("text"), F.lit(0).alias("toxic"))
    model = toxicity.train(spark.createDataFrame(rows, "text string, toxic int").union(copies), per_label=100)
    texts = spark.createDataFrame([("the weather was mild",), ("you awful idiot",)], "text string")
    mild, awful = (r.score for r in toxicity.scored(texts, model).orderBy("text").collect())
    assert mild < 0.3 and awful > 0.7


def test_naming_a_group_does_not_raise_the_score(spark):
    """Made-up sentences: one group is named in most of the toxic ones."""
    rows = [(f"{group} {'are awful idiots' if toxic else 'walked home early'} {i}", toxic)
            for i in range(200) for toxic in (0, 1)
            for group in (["muslims"] if toxic and i % 10 else ["christians"])]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    texts = spark.createDataFrame([("muslims bake bread",), ("christians bake bread",)], "text string")

    def gap(penalty: float) -> float:
        model = toxicity.train(labelled, penalty=penalty)
        scores = [r.score for r in toxicity.scored(texts, model).orderBy(F.desc("text")).collect()]
        return abs(scores[0] - scores[1])

    assert gap(10.0) < 0.1 < gap(0.0)


def test_empty_tables(spark, empty_dir):
    assert jobs.document_languages(spark, empty_dir).count() == 0
    assert jobs.document_toxicity(spark, empty_dir).count() == 0


def test_swapping_groups_leaves_unusual_letters_alone():
    """Made-up sentence, as scanned old books spell it."""
    assert toxicity.swapped("Chriſtians, christıans and Christians") == "Chriſtians, christıans and jews"
