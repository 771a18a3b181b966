"""Ingest the raw shop tables into clean stored copies.

Each table is read with its declared schema (a missing column or an unreadable
value fails the job), exact repeated rows are kept once and nothing else is
touched: text is not trimmed or case-folded. The clean copy is stored as a
version keyed by the fingerprint of the raw files, so a rerun on the same input
reuses the finished copy and a restart never appends to or exposes a partial
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.spread import spread
from shoplens.sources.schemas import TABLE_NAMES
from shoplens.sources.store import input_fingerprint, store_table
from shoplens.sources.tables import read_table, table_path


def ingest_table(spark: SparkSession, data_dir: str, name: str, out_dir: str) -> DataFrame:
    """Store the de-duplicated copy of one table; return its one summary row."""
    raw = read_table(spark, data_dir, name)
    version = input_fingerprint(spark, [table_path(data_dir, name)])
    once = spread(raw, raw.count(), *raw.columns).distinct()
    stored = store_table(once, out_dir, name, version)
    rows_in = raw.select(F.count(F.lit(1))).scalar()
    rows_out = spark.read.parquet(stored).select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(F.lit(name).alias("table_name"),
                                 rows_in.alias("rows_in"), rows_out.alias("rows_out"),
                                 (rows_in - rows_out).alias("repeats"))


def ingest_shop_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Ingest all six tables; one row per table with rows read, stored and dropped."""
    parts = [ingest_table(spark, data_dir, name, out_dir) for name in TABLE_NAMES]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
