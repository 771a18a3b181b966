"""Stored tables: complete-or-invisible writes, reruns, restarts and schema checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shoplens import jobs
from shoplens.operators.sessions import PAGEVIEW
from shoplens.plans import merge, refresh
from shoplens.plans.merge import DailyPageHits
from shoplens.sources import SchemaMismatch, read_table
from shoplens.sources import store
from shoplens.sources.schemas import WEBSITE_PAGEVIEWS

from .conftest import normalized, scale_dir


def _attempts(spark, root, name):
    return store.committed_folders(spark, f"{root}/{name}/*/*")


def test_incomplete_attempt_is_invisible(spark, tmp_path):
    root = str(tmp_path / "tables")
    df = spark.range(5).withColumnRenamed("id", "x")
    # A stopped writer leaves data without a commit marker behind.
    df.write.parquet(f"{root}/t/v1/a-stopped/data")
    assert store.complete_path(spark, root, "t", "v1") is None
    path = store.store_table(df, root, "t", "v1")
    assert path.endswith("/data") and "a-stopped" not in path
    assert store.read_stored(spark, root, "t").count() == 5
    reused = store.store_table(df, root, "t", "v1")
    assert reused.rsplit("/", 2)[-2] == path.rsplit("/", 2)[-2]


def test_refresh_is_repeatable_and_resumes(spark, tmp_path, monkeypatch):
    data = scale_dir("sf0.001")
    out = str(tmp_path / "reports")
    real_store = refresh.store_table
    calls = {"n": 0}

    def stop_after_five(df, root, name, version=None, **kwargs):
        if calls["n"] == 5:
            raise RuntimeError("stopped")
        calls["n"] += 1
        return real_store(df, root, name, version, **kwargs)

    monkeypatch.setattr(refresh, "store_table", stop_after_five)
    with pytest.raises(RuntimeError):
        refresh.refresh_report_tables(spark, data, out)
    monkeypatch.setattr(refresh, "store_table", real_store)
    first = {r.report_name: r.row_count for r in
             refresh.refresh_report_tables(spark, data, out).collect()}
    assert set(first) == set(refresh.REPORT_NAMES)
    for name in refresh.REPORT_NAMES:
        assert len(_attempts(spark, out, name)) == 1
    again = {r.report_name: r.row_count for r in
             refresh.refresh_report_tables(spark, data, out).collect()}
    assert again == first
    for name in refresh.REPORT_NAMES:
        assert len(_attempts(spark, out, name)) == 1
    stored = spark.table("monthly_conversion")
    direct = jobs.monthly_conversion(spark, data)
    assert normalized(stored.collect()) == normalized(direct.collect())


def test_ingest_fails_on_schema_mismatch(spark, tmp_path):
    bad = tmp_path / "data"
    pv = read_table(spark, scale_dir("sf0.001"), "website_pageviews")
    pv.drop("pageview_url").write.parquet(str(bad / "website_pageviews.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(bad), "website_pageviews")
    pv.withColumn("website_session_id", F.col("website_session_id").cast("string")).write.parquet(
        str(bad / "other" / "website_pageviews.parquet"))
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(bad / "other"), "website_pageviews")


def test_merge_batches_equal_full_recompute(spark, tmp_path, duck_sf001):
    data = scale_dir("sf0.01")
    hits = read_table(spark, data, "website_pageviews")
    root = str(tmp_path / "daily")
    merged = DailyPageHits(spark, root)
    # Batches in file order (not id order), so late hits and repeated rows
    # land in different batches; one batch is replayed.
    tagged = hits.withColumn("_b", F.pmod(F.xxhash64("website_pageview_id", "created_at"), F.lit(3)))
    for b in (0, 1, 1, 2):
        merged.merge(tagged.where(F.col("_b") == b).drop("_b"), b)
    assert set(merged.merged_batches()) == {0, 1, 2}
    from shoplens.plans import reference_sql
    expected = duck_sf001.execute(reference_sql("merge_daily_page_hits")).fetchall()
    assert normalized(merged.current().collect()) == normalized(expected)
    assert WEBSITE_PAGEVIEWS is not None


def test_merge_reads_a_batch_once(spark, tmp_path):
    """Made-up hits: one comes three times, others lack a page or a visit, and a batch is empty."""
    noon = dt.datetime(2022, 1, 1, 12)
    rows = [(1, noon, 1, "/home"), (2, noon, 1, "/home"), (2, noon, 1, "/home"),
            (3, noon, None, "/home"), (4, noon, 2, None)]
    hits = spark.createDataFrame(rows, WEBSITE_PAGEVIEWS)
    read = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            read.add(len(part))
            yield part

    merged = DailyPageHits(spark, str(tmp_path / "daily"))
    merged.merge(hits.mapInPandas(counted, WEBSITE_PAGEVIEWS), 0)
    assert read.value == len(rows)
    merged.merge(hits.where(f"{PAGEVIEW} = 2"), 1)
    merged.merge(hits.limit(0), 2)
    day = noon.date()
    assert normalized(merged.current().collect()) == normalized(
        [(day, "/home", 3, 1, 3), (day, None, 1, 1, 4)])
    with pytest.raises(SparkRuntimeException, match="a hit has no time"):
        merged.merge(hits.withColumn("created_at", F.lit(None).cast("timestamp_ntz")), 3)


def test_merge_job_resumes_and_takes_new_hits(spark, tmp_path, monkeypatch):
    data = tmp_path / "shop"
    source = str(data / "website_pageviews.parquet")
    hits = read_table(spark, scale_dir("sf0.001"), "website_pageviews")
    middle = hits.approxQuantile("website_pageview_id", [0.5], 0.01)[0]
    hits.where(F.col("website_pageview_id") <= middle).write.parquet(source)
    spark.conf.set("shoplens.output.dir", str(tmp_path / "out"))
    real_merge, calls = DailyPageHits.merge, []

    def stop_after_two(self, batch, number):
        if len(calls) == 2:
            raise RuntimeError("stopped")
        calls.append(number)
        return real_merge(self, batch, number)

    try:
        monkeypatch.setattr(DailyPageHits, "merge", stop_after_two)
        with pytest.raises(RuntimeError):
            jobs.merge_daily_page_hits(spark, str(data), batches=8)
        monkeypatch.setattr(DailyPageHits, "merge", real_merge)
        jobs.merge_daily_page_hits(spark, str(data), batches=3)
        hits.where(F.col("website_pageview_id") > middle).write.mode("append").parquet(source)
        got = jobs.merge_daily_page_hits(spark, str(data), batches=2).collect()
    finally:
        spark.conf.unset("shoplens.output.dir")
    expected = (hits.distinct().groupBy(F.to_date("created_at").alias("hit_date"), "pageview_url")
                .agg(F.count(F.lit(1)), F.count_distinct("website_session_id"),
                     F.max("website_pageview_id")))
    assert normalized(got) == normalized(expected.collect())


def test_merge_job_loses_no_hits_after_two_stops(spark, tmp_path, monkeypatch):
    """Made-up hits of one day. The first stop comes between the ledger and the commit, the
    second after a smaller batch; the day then holds later hits than any committed batch."""
    noon = dt.datetime(2022, 1, 1, 12)
    rows = [(i, noon + dt.timedelta(days=i in (5, 6)), i, "/home") for i in range(1, 9)]
    source = str(tmp_path / "shop" / "website_pageviews.parquet")
    spark.createDataFrame(rows, WEBSITE_PAGEVIEWS).write.parquet(source)
    spark.conf.set("shoplens.output.dir", str(tmp_path / "out"))
    real_commit, stops = merge.commit, []

    def stopped(*args):
        if len(stops) in (0, 2):
            stops.append("stopped")
            raise RuntimeError("stopped")
        stops.append("committed")
        return real_commit(*args)

    try:
        monkeypatch.setattr(merge, "commit", stopped)
        with pytest.raises(RuntimeError):
            jobs.merge_daily_page_hits(spark, str(tmp_path / "shop"), batches=1)
        with pytest.raises(RuntimeError):
            jobs.merge_daily_page_hits(spark, str(tmp_path / "shop"), batches=4)
        got = jobs.merge_daily_page_hits(spark, str(tmp_path / "shop"), batches=1).collect()
    finally:
        spark.conf.unset("shoplens.output.dir")
    assert sorted((r.hits, r.last_hit_id) for r in got) == [(2, 6), (6, 8)]


def test_quarantine_leaves_other_views_alone(spark, tmp_path):
    spark.conf.set("shoplens.output.dir", str(tmp_path / "out"))
    try:
        spark.range(3).createOrReplaceTempView("order_item_refunds")
        listing = jobs.quarantine_orphans(spark, scale_dir("sf0.01"))
        assert spark.table("order_item_refunds").columns == ["id"]
        failed = store.read_stored(spark, str(tmp_path / "out/quarantine/failed"), "order_item_refunds")
        passed = store.read_stored(spark, str(tmp_path / "out/quarantine/passed"), "order_item_refunds")
    finally:
        spark.conf.unset("shoplens.output.dir")
        spark.catalog.dropTempView("order_item_refunds")
    ids = listing.where("table_name = 'order_item_refunds'").select("record_id").distinct()
    assert ids.count() == failed.select("order_item_refund_id").distinct().count() > 0
    assert passed.join(ids, F.col("record_id") == F.col("order_item_refund_id")).isEmpty()
