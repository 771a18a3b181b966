"""Spark session helpers: a tuned builder and the shared folders jobs write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every shoplens job relies on. Adaptive execution re-plans joins and
# shuffle sizes from runtime statistics (turning a small side into a broadcast
# only after measuring it) and splits skewed join partitions.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # The streams keep one state entry per distinct hit (ingest) or per visit
    # (bounce counts), which grows with the data; RocksDB holds that state on
    # executor disk instead of the JVM heap. A checkpoint keeps the provider it
    # was started with.
    STATE_STORE:
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "shoplens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Reliable checkpoints and intermediate tables go there, so they survive the
    loss of an executor. The setting belongs to the cluster; this only reads it
    and hands it to the SparkContext when the context has none yet.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_dir(spark: SparkSession) -> str:
    """Root folder for stored tables: ``shoplens.output.dir`` or the warehouse."""
    configured = spark.conf.get("shoplens.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
