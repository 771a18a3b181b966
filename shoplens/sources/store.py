"""Stored tables that readers only ever see whole.

A stored table lives under ``<root>/<name>/<version>/<attempt>/data``. Every
write goes to a fresh attempt folder; only after Spark has committed all data
files is a small ``committed`` marker dataset written beside them, so an
attempt is either complete (marker present) or ignored. Readers pick the newest complete
attempt and a view named after the table is re-pointed at it in one catalog
step. Nothing is ever deleted or overwritten: a stopped job leaves an
incomplete attempt behind that no reader uses, and a restart simply writes a
new attempt. Old versions are left to the storage's retention policy.

A version is a caller-chosen string. Jobs that must be repeatable key it by a
fingerprint of their inputs (file names, sizes and modification times), so a
rerun on unchanged input finds its tables already complete and skips them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A version label that sorts by creation time."""
    return dt.datetime.now(dt.timezone.utc).strftime("v%Y%m%dT%H%M%S%fZ")


def source_name(path: str) -> str:
    """A folder name for what is kept about the source at ``path``, whatever files arrive there."""
    return uuid.uuid5(uuid.NAMESPACE_URL, path.rstrip("/")).hex


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A fingerprint of the files under ``paths``: names, sizes and modification times.

    Only file metadata is read (the binary-file source skips file contents
    when they are not selected); the hash is an order-independent sum computed
    on the cluster, so it does not collect the file list anywhere.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(paths).select("path", "modificationTime", "length"))
    digest = F.xxhash64("path", F.col("modificationTime").cast("long"), "length")
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(digest.cast("decimal(38,0)")).alias("s")).first()
    return f"f{row['n']}x{abs(int(row['s'] or 0)) % (1 << 64):016x}"


def commit(spark: SparkSession, folder: str) -> None:
    """Mark ``folder`` complete by writing its ``committed`` marker dataset.

    Called only after the data under ``folder`` has been fully written, so the
    marker's presence means the folder holds a whole result.
    """
    stamp = dt.datetime.now(dt.timezone.utc).isoformat()
    spark.range(1).select(F.lit(stamp).alias("committed_at")).coalesce(1).write.json(
        f"{folder}/committed")


def committed_folders(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """(folder, commit time) of every committed folder matching the glob ``pattern``."""
    try:
        markers = (spark.read.format("binaryFile").load(f"{pattern}/committed")
                   .select("path", F.col("modificationTime").cast("long").alias("t"))
                   .collect())
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    found: dict[str, int] = {}
    for m in markers:
        folder = m["path"].rsplit("/committed/", 1)[0]
        found[folder] = max(found.get(folder, 0), m["t"])
    return list(found.items())


def complete_path(spark: SparkSession, root: str, name: str,
                  version: str | None = None) -> str | None:
    """Data folder of the newest complete attempt of ``name`` (of ``version`` if given)."""
    attempts = committed_folders(spark, f"{root}/{name}/{version or '*'}/*")
    if not attempts:
        return None
    return max(attempts, key=lambda a: a[1])[0] + "/data"


def publish_view(spark: SparkSession, name: str, path: str) -> None:
    """Point the view ``name`` at the stored folder ``path``."""
    spark.read.parquet(path).createOrReplaceTempView(name)


def store_table(df: DataFrame, root: str, name: str, version: str | None = None, *,
                partition_by: list[str] | None = None, reuse: bool = True,
                publish: bool = True) -> str:
    """Write ``df`` as a new attempt of ``name``/``version``, by default with a view of that name.

    With ``reuse`` a complete attempt of the same version is kept instead of
    writing again. Returns the folder readers now see.
    """
    spark = df.sparkSession
    version = version or new_version()
    done = complete_path(spark, root, name, version) if reuse else None
    if done is None:
        attempt = f"{root}/{name}/{version}/a-{uuid.uuid4().hex[:12]}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{attempt}/data")
        commit(spark, attempt)
        done = f"{attempt}/data"
    if publish:
        publish_view(spark, name, done)
    return done


def read_stored(spark: SparkSession, root: str, name: str,
                version: str | None = None) -> DataFrame:
    """The newest complete attempt of a stored table."""
    path = complete_path(spark, root, name, version)
    if path is None:
        raise FileNotFoundError(f"no complete stored table {name} under {root}")
    return spark.read.parquet(path)
