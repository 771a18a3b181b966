"""Streams over several micro-batches, stopped and restarted, end where the
batch reports are."""

from __future__ import annotations

from pyspark.sql import functions as F

from shoplens.plans import reference_sql
from shoplens.sources import read_table
from shoplens.streaming import carts, counts, orders, pageviews

from .conftest import normalized, scale_dir


def _split(spark, table, folder, parts, seed_col, in_order=False):
    """Write the sf0.01 table as ``parts`` files; returns the file folders in
    order. With ``in_order`` the files hold consecutive ranges of ``seed_col``
    (arrival order); otherwise rows are spread by a hash, so ids arrive out of
    order across files."""
    df = read_table(spark, scale_dir("sf0.01"), table)
    if in_order:
        top = df.agg(F.max(seed_col)).first()[0] + 1
        part = F.least(F.floor(F.col(seed_col) * parts / top), F.lit(parts - 1))
    else:
        part = F.pmod(F.xxhash64(seed_col), F.lit(parts))
    tagged = df.withColumn("_p", part)
    for p in range(parts):
        (tagged.where(F.col("_p") == p).drop("_p").coalesce(1)
         .write.parquet(f"{folder}/staging/part{p}"))
    return [f"{folder}/staging/part{p}" for p in range(parts)]


def _feed(spark, parts, source, upto):
    for i, part in enumerate(parts[:upto]):
        spark.read.parquet(part).coalesce(1).write.mode("append").parquet(source)


def test_landing_page_bounce_stream_restarts(spark, tmp_path, duck_sf001):
    folder = str(tmp_path)
    parts = _split(spark, "website_pageviews", folder, 4, "website_pageview_id")
    source = f"{folder}/source"
    _feed(spark, parts, source, 2)
    q = pageviews.landing_page_bounce_stream(spark, source, f"{folder}/result",
                                             f"{folder}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    _feed(spark, parts[2:], source, 2)
    q = pageviews.landing_page_bounce_stream(spark, source, f"{folder}/result",
                                             f"{folder}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    got = pageviews.landing_page_bounce_result(spark, f"{folder}/result")
    expected = duck_sf001.execute(reference_sql("stream_landing_page_bounce")).fetchall()
    assert normalized(got.collect()) == normalized(expected)


def test_ingest_stream_appends_each_row_once(spark, tmp_path, duck_sf001):
    folder = str(tmp_path)
    parts = _split(spark, "website_pageviews", folder, 3, "created_at")
    source = f"{folder}/source"
    _feed(spark, parts, source, 1)
    pageviews.ingest_pageviews(spark, source, f"{folder}/sink", f"{folder}/ckpt",
                               max_files_per_trigger=1).awaitTermination()
    _feed(spark, parts[1:], source, 2)
    pageviews.ingest_pageviews(spark, source, f"{folder}/sink", f"{folder}/ckpt",
                               max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(f"{folder}/sink")
    expected = duck_sf001.execute(reference_sql("stream_ingest_pageviews")).fetchall()
    assert normalized(got.collect()) == normalized(expected)


def test_hourly_sessions_stream_counts_late_visits(spark, tmp_path, duck_sf001):
    folder = str(tmp_path)
    parts = _split(spark, "website_sessions", folder, 3, "website_session_id", in_order=True)
    source = f"{folder}/source"
    _feed(spark, parts, source, 3)
    counts.hourly_channel_sessions_stream(spark, source, f"{folder}/result", f"{folder}/ckpt",
                                          max_files_per_trigger=1).awaitTermination()
    got = counts.hourly_channel_sessions_result(spark, f"{folder}/result")
    expected = duck_sf001.execute(reference_sql("stream_hourly_channel_sessions")).fetchall()
    assert normalized(got.collect()) == normalized(expected)


def test_daily_order_revenue_stream_restarts(spark, tmp_path, duck_sf001):
    folder = str(tmp_path)
    parts = _split(spark, "shop_orders", folder, 3, "order_id")
    source = f"{folder}/source"
    _feed(spark, parts, source, 2)
    counts.daily_order_revenue_stream(spark, source, f"{folder}/result", f"{folder}/ckpt",
                                      max_files_per_trigger=1).awaitTermination()
    _feed(spark, parts[2:], source, 1)
    counts.daily_order_revenue_stream(spark, source, f"{folder}/result", f"{folder}/ckpt",
                                      max_files_per_trigger=1).awaitTermination()
    got = counts.daily_order_revenue_result(spark, f"{folder}/result")
    expected = duck_sf001.execute(reference_sql("stream_daily_order_revenue")).fetchall()
    assert normalized(got.collect()) == normalized(expected)


def test_landing_page_bounce_stream_keeps_up_with_many_visits(spark, tmp_path):
    """Made-up hits of 500,000 visits; one Python call per visit would take minutes."""
    import time

    from shoplens.sources.schemas import WEBSITE_PAGEVIEWS

    folder = str(tmp_path)
    hits = {"website_pageview_id": F.col("id"), "created_at": F.expr("TIMESTAMP_NTZ'2014-01-01 00:00:00'"),
            "website_session_id": F.col("id") % 500_000, "pageview_url": F.lit("/home")}
    (spark.range(600_000).select([hits[f.name].cast(f.dataType).alias(f.name) for f in WEBSITE_PAGEVIEWS])
     .write.parquet(f"{folder}/source"))
    start = time.monotonic()
    pageviews.landing_page_bounce_stream(
        spark, f"{folder}/source", f"{folder}/result", f"{folder}/ckpt").awaitTermination()
    assert time.monotonic() - start < 60
    got = pageviews.landing_page_bounce_result(spark, f"{folder}/result").collect()
    assert [tuple(row) for row in got] == [("/home", 500_000, 400_000)]


def test_landing_page_bounce_stream_odd_hits(spark, tmp_path):
    """Made-up hits: a visit with most of the rows spread over many Arrow
    batches, redelivered copies, hits without an id, a visit without an id and
    a late hit that moves a landing page."""
    import datetime as dt

    import duckdb

    from shoplens.sources.schemas import WEBSITE_PAGEVIEWS

    t = dt.datetime(2014, 1, 1)
    hot = [(i, t, 1, "/home" if i == 10 else f"/p{i % 7}") for i in range(10, 3010)]
    rows = hot + [
        (5000, t, 2, "/lander-1"), (5000, t, 2, "/lander-1"),
        (5001, t, 3, "/lander-2"), (None, t, 3, "/lost"),
        (None, t, 4, "/nothing"),
        (5002, t, None, "/orphan"), (5003, t, None, "/orphan-2"),
        (5004, t, 5, None),
    ]
    late = [(4, t, 1, "/late-entry"), (4999, t, 2, "/lander-3"), (5005, t, 4, "/now-one")]
    folder = str(tmp_path)
    source = f"{folder}/source"
    spark.createDataFrame(rows, WEBSITE_PAGEVIEWS).repartition(3).write.parquet(source)
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "250")
    try:
        for _ in range(2):
            pageviews.landing_page_bounce_stream(
                spark, source, f"{folder}/result", f"{folder}/ckpt").awaitTermination()
            spark.createDataFrame(late, WEBSITE_PAGEVIEWS).coalesce(1).write.mode(
                "append").parquet(source)
            late = []
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    got = pageviews.landing_page_bounce_result(spark, f"{folder}/result")
    con = duckdb.connect()
    con.register("website_pageviews", spark.read.parquet(source).toPandas())
    expected = con.execute(reference_sql("stream_landing_page_bounce")).fetchall()
    assert normalized(got.collect()) == normalized(expected)
    as_dict = {r["landing_page"]: (r["total_sessions"], r["total_bounces"]) for r in got.collect()}
    assert as_dict["/late-entry"] == (1, 0)
    assert as_dict["/lander-3"] == (1, 0)


def test_ingest_stream_keeps_rows_sharing_an_id(spark, tmp_path):
    """Made-up hits: exact copies arrive in later micro-batches and are
    dropped; a row reusing an id with another URL is a distinct row and kept."""
    import datetime as dt

    from shoplens.sources.schemas import WEBSITE_PAGEVIEWS

    t = dt.datetime(2014, 1, 1)
    first = [(1, t, 10, "/home"), (2, t, 10, "/products"), (3, t, 11, None)]
    later = [(1, t, 10, "/home"), (2, t, 10, "/cart"), (3, t, 11, None), (4, t, 12, "/home")]
    folder = str(tmp_path)
    source = f"{folder}/source"
    spark.createDataFrame(first, WEBSITE_PAGEVIEWS).coalesce(1).write.parquet(source)
    for _ in range(2):
        pageviews.ingest_pageviews(spark, source, f"{folder}/sink",
                                   f"{folder}/ckpt").awaitTermination()
        if later:
            spark.createDataFrame(later, WEBSITE_PAGEVIEWS).coalesce(1).write.mode(
                "append").parquet(source)
            later = []
    got = sorted(tuple(r) for r in spark.read.parquet(f"{folder}/sink").collect())
    assert got == sorted(set(first) | {(2, t, 10, "/cart"), (4, t, 12, "/home")})


def test_hourly_sessions_stream_ignores_session_time_zone(spark, tmp_path):
    """Made-up visits counted under a half-hour-offset session time zone still
    fall into whole wall-clock hours."""
    import datetime as dt

    from shoplens.sources.schemas import WEBSITE_SESSIONS

    def visit(sid, at, source):
        return (sid, at, None, 0, source, None, None, "mobile", None)

    t = dt.datetime(2014, 3, 9, 10, 0, 0)
    rows = [visit(1, t + dt.timedelta(minutes=5), "a"), visit(2, t + dt.timedelta(minutes=45), "a"),
            visit(3, t + dt.timedelta(minutes=70), "a"), visit(4, t + dt.timedelta(minutes=20), None)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, WEBSITE_SESSIONS).coalesce(1).write.parquet(f"{folder}/source")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        counts.hourly_channel_sessions_stream(spark, f"{folder}/source", f"{folder}/result",
                                              f"{folder}/ckpt").awaitTermination()
        got = sorted((tuple(r) for r in
                      counts.hourly_channel_sessions_result(spark, f"{folder}/result").collect()),
                     key=lambda r: (r[0], r[1] or ""))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [(t, None, 1), (t, "a", 2), (t + dt.timedelta(hours=1), "a", 1)]


def test_order_channels_stream_waits_for_either_side(spark, tmp_path, duck_sf001):
    """Late visits meet early orders and the other way round, over a stop and a restart."""
    folder = str(tmp_path)
    visits = _split(spark, "website_sessions", f"{folder}/v", 2, "website_session_id")
    placed = _split(spark, "shop_orders", f"{folder}/o", 2, "order_id")
    for part in range(2):
        _feed(spark, visits[part:], f"{folder}/visits", 1)
        _feed(spark, placed[part:], f"{folder}/orders", 1)
        for _ in range(2):  # The second run finds nothing new and adds nothing.
            orders.order_channels_stream(
                spark, f"{folder}/visits", f"{folder}/orders", f"{folder}/sink", f"{folder}/ckpt",
                max_files_per_trigger=1).awaitTermination()
    got = spark.read.parquet(f"{folder}/sink")
    expected = duck_sf001.execute(reference_sql("stream_order_channels")).fetchall()
    assert normalized(got.collect()) == normalized(expected)


def test_open_carts_stream_never_revives_a_cart(spark, tmp_path, duck_sf001):
    """Orders before, between and after the hits of their visit, over a stop and a restart."""
    folder = str(tmp_path)
    hits = _split(spark, "website_pageviews", f"{folder}/h", 2, "website_pageview_id")
    placed = _split(spark, "shop_orders", f"{folder}/o", 2, "order_id")
    expected = normalized(duck_sf001.execute(reference_sql("stream_open_carts")).fetchall())
    for part in range(2):
        _feed(spark, hits[part:], f"{folder}/hits", 1)
        _feed(spark, placed[part:], f"{folder}/orders", 1)
        carts.open_carts_stream(
            spark, f"{folder}/hits", f"{folder}/orders", f"{folder}/changes", f"{folder}/ckpt",
            max_files_per_trigger=1).awaitTermination()
    assert normalized(carts.open_carts(spark, f"{folder}/changes").collect()) == expected
    # A batch that is written again after a stop changes nothing.
    spark.read.parquet(f"{folder}/changes").write.parquet(f"{folder}/again")
    spark.read.parquet(f"{folder}/again").write.mode("append").parquet(f"{folder}/changes")
    assert normalized(carts.open_carts(spark, f"{folder}/changes").collect()) == expected
