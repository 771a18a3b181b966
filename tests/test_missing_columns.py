"""A column that only some files of a table lack fails the job instead of turning into NULLs."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from shoplens import jobs
from shoplens.sources import SchemaMismatch, read_table
from shoplens.sources.schemas import SCHEMAS
from shoplens.streaming import pageviews

from .conftest import normalized, scale_dir


def _in_parts(spark, folder, name, dropped=None):
    """The smallest test table as three files, the last without the column ``dropped``."""
    rows = read_table(spark, scale_dir("sf0.001"), name)
    path = f"{folder}/{name}.parquet"
    for part in rows.randomSplit([1.0, 1.0], 3):
        part.coalesce(1).write.mode("append").parquet(path)
    if dropped:
        rows.limit(5).drop(dropped).coalesce(1).write.mode("append").parquet(path)
    return path


@pytest.mark.parametrize("name, dropped", [
    ("website_pageviews", "pageview_url"), ("website_pageviews", "created_at"),
    ("website_sessions", "is_repeat_session"), ("order_items", "cogs_usd"), ("order_items", "order_id")])
def test_reading_fails(spark, tmp_path, name, dropped):
    _in_parts(spark, tmp_path, name, dropped)
    with pytest.raises((SchemaMismatch, PySparkException), match=dropped):
        read_table(spark, str(tmp_path), name).collect()


def test_whole_files_read_as_before(spark, tmp_path):
    for name in SCHEMAS:
        _in_parts(spark, tmp_path, name)
        got = read_table(spark, str(tmp_path), name)
        assert normalized(got.collect()) == normalized(read_table(spark, scale_dir("sf0.001"), name).collect())


def test_search_reads_footers_only(spark, tmp_path):
    """The condition on missing columns reaches the Parquet reader, which then skips all rows."""
    _in_parts(spark, tmp_path, "website_sessions")
    found = read_table(spark, str(tmp_path), "website_sessions").where("utm_source = 'searchly'")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(utm_source,searchly)" in plan


def test_ingest_fails(spark, tmp_path):
    for name in SCHEMAS:
        _in_parts(spark, tmp_path / "data", name, "pageview_url" if name == "website_pageviews" else None)
    spark.conf.set("shoplens.output.dir", str(tmp_path / "out"))
    try:
        with pytest.raises(SchemaMismatch, match="pageview_url"):
            jobs.ingest_shop_tables(spark, str(tmp_path / "data")).collect()
    finally:
        spark.conf.unset("shoplens.output.dir")


def test_stream_fails_on_a_later_file(spark, tmp_path):
    source = _in_parts(spark, tmp_path, "website_pageviews")
    places = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    pageviews.ingest_pageviews(spark, source, *places).awaitTermination()
    (read_table(spark, scale_dir("sf0.001"), "website_pageviews").limit(3).drop("pageview_url")
     .coalesce(1).write.mode("append").parquet(source))
    with pytest.raises(PySparkException, match="pageview_url"):
        pageviews.ingest_pageviews(spark, source, *places).awaitTermination()
