"""Cleaned tracking labels and the stored tables that carry them."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.plans import labels

from .conftest import normalized, scale_dir

# Made-up spellings.
PATHS = {"/Cart/": "/cart", " /home ": "/home", "/a//?x=/b/": "/a", "?q": "/", "": "/", " / / ": "/",
         "/É/ ": "/é", "/a b": "/a b", None: None}
CAMPAIGNS = {"Non-Brand ": "nonbrand", " - ": None, "-a -": "a", "": None, None: None, "\tb": "\tb"}


def test_made_up_spellings(spark):
    for rule, cases in ((labels.clean_path, PATHS), (labels.clean_campaign, CAMPAIGNS)):
        frame = spark.createDataFrame([(raw,) for raw in cases], "raw string")
        once = rule(F.col("raw"))
        rows = frame.select("raw", once.alias("once"), rule(once).alias("twice")).collect()
        assert {row.raw: row.once for row in rows} == cases
        assert all(row.once == row.twice for row in rows)


def test_stored_copies_keep_rows_and_other_columns(spark):
    folder = scale_dir("odd")
    spellings = {(r.column_name, r.raw_value): r.clean_value
                 for r in jobs.clean_tracking_labels(spark, folder).collect()}
    jobs.clean_tracking_labels(spark, folder)
    for name, rules in (("website_sessions", labels.SESSION_LABELS),
                        ("website_pageviews", labels.HIT_LABELS)):
        raw = spark.read.parquet(f"{folder}/{name}.parquet")
        expected = [tuple(spellings.get((c, v)) if c in rules else v for c, v in row.asDict().items())
                    for row in raw.collect()]
        stored = spark.table(f"clean_{name}").select(*raw.columns)
        assert normalized(stored.collect()) == normalized(expected)
