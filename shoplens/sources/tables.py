"""Loading the shop tables with their declared schemas.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet`` (a file or a
folder of files). The schema is read from the Parquet footers only, checked
against the declaration, and every column is cast to its declared type under
ANSI rules, so a missing column or an unreadable value fails the job instead of
turning into NULLs. Reads stay lazy: column pruning and filters from the
reports reach the Parquet scan.

Spark takes the schema from one file and fills columns that another file lacks
with NULL. Here they are filled with a marker instead, through the default
value that Spark keeps for columns added to a table later. No stored value comes
near the markers, so a search for them reads little more than file footers.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.errors import PySparkValueError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.sources.schemas import SCHEMAS


class SchemaMismatch(PySparkValueError):
    """A stored table lacks a declared column or holds an incompatible type."""


# Stored types that may be widened to the declared one without loss.
_WIDENINGS = {
    T.LongType: (T.IntegerType, T.ShortType, T.ByteType, T.LongType),
    T.IntegerType: (T.ShortType, T.ByteType, T.IntegerType),
    T.TimestampNTZType: (T.TimestampNTZType,),
    T.StringType: (T.StringType,),
}


# Per type, the SQL literal that stands for a column missing from a file.
_MARKERS = {
    T.StringType: "'\u0001column missing'", T.LongType: f"{-2 ** 63 + 1}L",
    T.IntegerType: str(-2 ** 31 + 1), T.TimestampNTZType: "TIMESTAMP_NTZ'0001-01-01 00:00:01'",
}


def _marker(field: T.StructField) -> str | None:
    kind = field.dataType
    if isinstance(kind, T.DecimalType):
        return f"CAST('-{'9' * (kind.precision - kind.scale)}' AS {kind.simpleString()})"
    return _MARKERS.get(type(kind))


def with_markers(schema: T.StructType) -> T.StructType:
    """``schema`` for a Parquet reader that is to mark columns missing from a file."""
    return T.StructType([
        T.StructField(f.name, f.dataType, True, {"CURRENT_DEFAULT": _marker(f), "EXISTS_DEFAULT": _marker(f)})
        if _marker(f) else f for f in schema.fields])


def _is_missing(field: T.StructField) -> Column:
    return F.col(field.name) == F.expr(_marker(field))


def fail_where_missing(df: DataFrame, fields: list[T.StructField], name: str) -> DataFrame:
    """``df``, read with markers, whose rows fail the job if a column was missing from their file."""
    return df.withColumns({
        f.name: F.when(_is_missing(f), F.raise_error(F.lit(f"{name}: a file lacks column {f.name}")))
        .otherwise(F.col(f.name)) for f in fields if _marker(f)})


def _read_whole_columns(spark: SparkSession, path: str, name: str, stored: T.StructType) -> DataFrame:
    """Read several files, none of which may lack a declared column.

    Wall-clock times can't be looked up in footers, so they are checked as they are read.
    """
    fields = [f for f in stored.fields if f.name in SCHEMAS[name].names]
    rows = spark.read.schema(with_markers(T.StructType(fields))).parquet(path)
    times = [f for f in fields if isinstance(f.dataType, T.TimestampNTZType)]
    others = [f for f in fields if f not in times and _marker(f)]
    found = rows.where(reduce(or_, map(_is_missing, others))).select(
        "_metadata.file_path", *[_is_missing(f).alias(f.name) for f in others]).first()
    if found:
        lacking = [f.name for f in others if found[f.name]]
        raise SchemaMismatch(f"{name}: {found['file_path']} lacks {', '.join(lacking)}")
    return fail_where_missing(rows, times, name)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _compatible(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.DecimalType):
        if isinstance(stored, T.DecimalType):
            return (stored.precision - stored.scale <= declared.precision - declared.scale
                    and stored.scale <= declared.scale)
        return isinstance(stored, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))
    allowed = _WIDENINGS.get(type(declared), (type(declared),))
    return isinstance(stored, allowed)


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Raise ``SchemaMismatch`` unless every declared column exists with a compatible type."""
    fields = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in fields:
            problems.append(f"missing column {field.name}")
        elif not _compatible(fields[field.name], field.dataType):
            problems.append(f"{field.name} is {fields[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name`` and cast to it."""
    declared = SCHEMAS[name]
    check_schema(name, df.schema, declared)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one shop table, checked and cast to its declared schema."""
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    check_schema(name, df.schema, SCHEMAS[name])
    if len(df.inputFiles()) > 1:
        df = _read_whole_columns(spark, path, name, df.schema)
    return conform(df, name)


class ShopTables:
    """Lazy accessors for the six shop tables under one folder.

    Each property builds a lazy DataFrame; nothing is read until an action runs.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    @property
    def sessions(self) -> DataFrame:
        return self.table("website_sessions")

    @property
    def pageviews(self) -> DataFrame:
        return self.table("website_pageviews")

    @property
    def orders(self) -> DataFrame:
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        return self.table("order_items")

    @property
    def refunds(self) -> DataFrame:
        return self.table("order_item_refunds")

    @property
    def products(self) -> DataFrame:
        return self.table("products")
