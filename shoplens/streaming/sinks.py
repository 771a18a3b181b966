"""Exactly-once result tables for streaming aggregates.

A streaming query hands each micro-batch to ``foreachBatch`` together with a
batch id that is replayed unchanged after a failure. The table below stores
one complete version per batch id under ``<root>/batch=<id>/attempt=<n>/``;
the version becomes visible only once its ``committed`` marker is written after
the data. A replayed batch that already committed is skipped, and
one that did not is recomputed from the last committed version before it, so
the table never double counts. Nothing is rewritten or deleted.

These tables hold aggregates (per landing page, per hour and source, per day),
whose size depends on the calendar and the number of pages, not on the number
of events, so rewriting one version per micro-batch stays cheap.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.store import commit, committed_folders


class BatchVersionedTable:
    """A small result table with one committed version per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def committed(self) -> dict[int, str]:
        found = {}
        for folder, _ in committed_folders(self.spark, f"{self.root}/batch=*/attempt=*"):
            found[int(folder.split("batch=")[1].split("/")[0])] = f"{folder}/data"
        return found

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(folder)

    def latest(self, before: int | None = None) -> DataFrame:
        """The newest committed version (older than batch ``before`` if given)."""
        versions = {b: f for b, f in self.committed().items() if before is None or b < before}
        if not versions:
            return self.spark.createDataFrame([], self.schema)
        return self._read(versions[max(versions)])

    def _commit(self, df: DataFrame, batch_id: int) -> None:
        attempt = f"{self.root}/batch={batch_id}/attempt={uuid.uuid4().hex[:12]}"
        df.write.mode("errorifexists").parquet(f"{attempt}/data")
        commit(self.spark, attempt)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """New version: ``rows`` alone."""
        if batch_id not in self.committed():
            self._commit(rows, batch_id)

    def upsert(self, updates: DataFrame, batch_id: int, keys: Sequence[str]) -> None:
        """New version: the previous one with the rows of ``updates`` replacing
        those of equal keys (NULL keys match NULL keys)."""
        if batch_id in self.committed():
            return
        base = self.latest(before=batch_id)
        condition = None
        for key in keys:
            match = base[key].eqNullSafe(updates[key])
            condition = match if condition is None else condition & match
        kept = base.join(updates, condition, "left_anti")
        self._commit(kept.unionByName(updates.select(*base.columns)), batch_id)
