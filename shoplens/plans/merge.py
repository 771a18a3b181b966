"""A stored table of daily hits per page, kept current as hit batches arrive.

Late hits update past days, and a hit redelivered in a later batch must not
count twice, so the store keeps two append-only parts under its root:

* ``ledger/``  - the hits of every batch as they came (date, URL, hit id, visit id),
  partitioned by month, so a batch only reads the months it touches;
* ``days/batch=<id>/attempt=<n>/`` - for each merged batch, the recomputed rows of every
  day the batch touched, followed by a ``committed`` marker.

Merging a batch appends its hits to the ledger, notes their days in the same pass,
recomputes those days from the ledger's distinct hits and commits them as the batch's
folder. The current table takes, for each day, the rows of the latest batch that touched
it. A batch whose folder is committed is skipped on replay, so a restart resumes after the
last merged batch; a batch interrupted before its commit is simply merged again (ledger
rows that it left behind are repeats and count once). Nothing is rewritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import calendar as cal
from shoplens.operators.sessions import PAGEVIEW, SESSION, URL
from shoplens.sources.store import commit, committed_folders

KEY = ["hit_date", URL]
EMPTY_SCHEMA = ("hit_date date, pageview_url string, hits bigint, sessions bigint, "
                "last_hit_id bigint")


class DailyPageHits:
    """Merge-on-read store of daily hits per (hit_date, pageview_url)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger_path = f"{self.root}/ledger"
        self.days_path = f"{self.root}/days"

    def _attempt_path(self, batch_id: int) -> str:
        return f"{self.days_path}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"

    def merged_batches(self) -> dict[int, str]:
        """Committed batches: batch id to the folder of its committed day rows."""
        merged = {}
        for folder, _ in committed_folders(self.spark, f"{self.days_path}/batch=*/attempt=*"):
            merged[int(folder.split("batch=")[1].split("/")[0])] = f"{folder}/data"
        return merged

    def highest_merged_id(self) -> int | None:
        """The largest hit id of all merged batches; None before the first hit.

        Days can hold later hits, from batches that were stopped before their commit.
        """
        committed = self.merged_batches()
        if not committed:
            return None
        days = self.spark.read.schema("batch_last_id bigint").parquet(*committed.values())
        return days.agg(F.max("batch_last_id")).first()[0]

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge one batch of raw hits; returns False when it was merged before."""
        if batch_id in self.merged_batches():
            return False
        day = F.coalesce(cal.day("created_at"), F.raise_error(F.lit("a hit has no time")).cast("date"))
        hits = (batch.select(day.alias("hit_date"), URL, PAGEVIEW, SESSION)
                .withColumn("hit_month", F.trunc("hit_date", "month")))
        found = Observation()
        (hits.observe(found, F.collect_set("hit_date").alias("days"), F.max(PAGEVIEW).alias("last_id"))
         .write.mode("append").partitionBy("hit_month").parquet(self.ledger_path))
        days, last_id = found.get["days"], found.get["last_id"]
        if days:
            months = sorted({d.replace(day=1) for d in days})
            touched = (self.spark.read.parquet(self.ledger_path)
                       .where(F.col("hit_month").isin(months) & F.col("hit_date").isin(days)))
            recomputed = (touched.select(*KEY, SESSION, PAGEVIEW).distinct().groupBy(*KEY)
                          .agg(F.count(F.lit(1)).alias("hits"),
                               F.count_distinct(SESSION).alias("sessions"),
                               F.max(PAGEVIEW).alias("last_hit_id")))
        else:
            recomputed = self.spark.createDataFrame([], EMPTY_SCHEMA)
        attempt = self._attempt_path(batch_id)
        (recomputed.withColumn("batch", F.lit(batch_id).cast("bigint"))
         .withColumn("batch_last_id", F.lit(last_id).cast("bigint"))
         .write.mode("errorifexists").parquet(f"{attempt}/data"))
        commit(self.spark, attempt)
        return True

    def current(self) -> DataFrame:
        """The table as of the last merged batch: per day, the latest batch's rows.

        All committed batch folders are read by one scan (each row carries its
        batch id), so the plan stays a single scan however many batches have
        been merged.
        """
        committed = self.merged_batches()
        if not committed:
            return self.spark.createDataFrame([], EMPTY_SCHEMA)
        days = self.spark.read.schema(f"{EMPTY_SCHEMA}, batch bigint").parquet(
            *committed.values())
        latest = F.max("batch").over(Window.partitionBy("hit_date"))
        return (days.withColumn("_latest", latest).where(F.col("batch") == F.col("_latest"))
                .select("hit_date", URL, "hits", "sessions", "last_hit_id"))
