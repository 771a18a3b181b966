"""Bringing the many spellings of tracking labels to one form.

Sources, campaigns, devices and page paths reach the tables as the tracking links and browsers
spelled them. The rules below are plain column expressions, so cleaning a table is a projection:
no lookup and no shuffle, however many spellings there are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean_label(raw: Column) -> Column:
    """Lower case without outer spaces; NULL if nothing is left."""
    return F.nullif(F.trim(F.lower(raw)), F.lit(""))


def clean_campaign(raw: Column) -> Column:
    """Like other labels, and without hyphens: non-brand and nonbrand are one campaign."""
    return clean_label(F.replace(raw, F.lit("-"), F.lit("")))


def clean_path(raw: Column) -> Column:
    """The path in lower case, without query string, outer spaces and final slashes.

    A path with nothing left is the root, ``/``.
    """
    path = F.ltrim(F.rtrim(F.lower(F.substring_index(raw, "?", 1)), F.lit("/ ")))
    return F.when(path == "", F.lit("/")).otherwise(path)


SESSION_LABELS = {"utm_source": clean_label, "utm_campaign": clean_campaign,
                  "device_type": clean_label}
HIT_LABELS = {"pageview_url": clean_path}


def cleaned(table: DataFrame, rules: dict) -> DataFrame:
    """``table`` with the columns of ``rules`` cleaned; rows and other columns stay."""
    return table.withColumns({name: rule(F.col(name)) for name, rule in rules.items()})


def label_spellings(table: DataFrame, rules: dict) -> DataFrame:
    """Each raw value of the columns of ``rules``, its clean form and its number of rows.

    Rows are first counted by all these columns together, so the table is read once and
    only combinations of values are taken apart.
    """
    counts = table.groupBy(*rules).agg(F.count(F.lit(1)).alias("rows"))
    values = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw_value"),
                                rule(F.col(name)).alias("clean_value"))
                       for name, rule in rules.items()])
    return (counts.select(F.inline(values), "rows").where("raw_value IS NOT NULL")
            .groupBy("column_name", "raw_value", "clean_value")
            .agg(F.sum("rows").alias("row_count")))


def tracking_label_spellings(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """The spellings found in visits and page hits."""
    return reduce(DataFrame.unionByName, [label_spellings(sessions, SESSION_LABELS),
                                          label_spellings(pageviews, HIT_LABELS)])
