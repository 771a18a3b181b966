"""Streaming page hits: de-duplicated ingest and live landing-page bounce counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.schemas import WEBSITE_PAGEVIEWS
from shoplens.sources.tables import check_schema, fail_where_missing, with_markers
from shoplens.streaming.sinks import BatchVersionedTable

PAGEVIEW = "website_pageview_id"
SESSION = "website_session_id"
URL = "pageview_url"


def read_stream(spark: SparkSession, source: str, schema, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of Parquet files under ``source`` with the declared schema.

    The files present now are checked against the declaration first (footers
    only), so a missing column or a wrong type stops the job before it starts. A
    file that lacks a column stops it when the file is read, also if it arrives later.
    A single Parquet file is streamed by reading its folder filtered to its name.
    """
    check_schema(name, spark.read.parquet(source).schema, schema)
    reader = spark.readStream.schema(with_markers(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.endswith(".parquet") and _is_single_file(spark, source):
        folder, file_name = source.rsplit("/", 1)
        rows = reader.option("pathGlobFilter", file_name).parquet(folder)
    else:
        rows = reader.parquet(source)
    return fail_where_missing(rows, schema.fields, name)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    listing = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    return len(listing) == 1 and listing[0]["path"].rstrip("/").endswith(path.rsplit("/", 1)[1])


def ingest_pageviews(spark: SparkSession, source: str, sink: str, checkpoint: str, *,
                     max_files_per_trigger: int | None = None,
                     available_now: bool = True) -> StreamingQuery:
    """Append every distinct row to the Parquet table ``sink`` exactly once.

    A redelivered copy repeats its row exactly, so rows are de-duplicated on
    all columns; two rows that share a hit id but differ elsewhere are both
    kept. The rows seen so far are kept in the query's state store and
    restored from ``checkpoint`` after a restart. The file sink commits each
    micro-batch through its own log, so a replayed batch is never written twice.
    """
    hits = read_stream(spark, source, WEBSITE_PAGEVIEWS, "website_pageviews",
                       max_files_per_trigger)
    writer = (hits.dropDuplicates().writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(sink)


BOUNCE_SCHEMA = "landing_page string, total_sessions long, total_bounces long"


def landing_page_bounce_stream(spark: SparkSession, source: str, result_root: str,
                               checkpoint: str, *, max_files_per_trigger: int | None = None,
                               available_now: bool = True) -> StreamingQuery:
    """Keep visits and bounces per landing page current while hits stream in.

    The state of a visit is its lowest hit id with that hit's URL, and its highest id. A visit
    is a bounce when both ids are equal. Hits are folded into one row per visit and task before
    the shuffle, so a visit with most of the hits ships few rows.

    A late hit with a smaller id can change a visit's landing page or end its bounce, so each
    micro-batch counts all visits in the state anew and stores the counts as a new committed
    version. That takes time in proportion to the visits seen so far; with many of them, fewer
    and larger batches are better.
    """
    hits = read_stream(spark, source, WEBSITE_PAGEVIEWS, "website_pageviews",
                       max_files_per_trigger).select(SESSION, PAGEVIEW, URL)
    # A visit whose hits all lack an id still counts, without a landing page.
    first = F.min(F.when(F.col(PAGEVIEW).isNotNull(), F.struct(PAGEVIEW, URL)))
    visits = hits.groupBy(SESSION).agg(first.alias("first"), F.max(PAGEVIEW).alias("last_id"))
    table = BatchVersionedTable(spark, result_root, BOUNCE_SCHEMA)

    def publish(batch: DataFrame, batch_id: int) -> None:
        per_page = batch.groupBy(F.col("first")[URL].alias("landing_page")).agg(
            F.count(F.lit(1)).alias("total_sessions"),
            F.count_if(F.col("first")[PAGEVIEW] == F.col("last_id")).alias("total_bounces"))
        table.replace(per_page, batch_id)

    writer = (visits.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def landing_page_bounce_result(spark: SparkSession, result_root: str) -> DataFrame:
    """The latest committed counts per landing page."""
    return BatchVersionedTable(spark, result_root, BOUNCE_SCHEMA).latest()
