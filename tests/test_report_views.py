"""Published views can be read by other sessions and follow their tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shoplens import jobs
from shoplens.plans.views import REPORT_VIEWS, publish_report_views
from shoplens.sources.schemas import ORDER_ITEMS, SCHEMAS

from .conftest import normalized, scale_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_views_return_the_reports(spark, folder):
    published = jobs.publish_report_views(spark, scale_dir(folder)).collect()
    assert {row.report_name for row in published} == set(REPORT_VIEWS)
    other = spark.newSession()
    for row in published:
        view, report = other.table(row.view_name), getattr(jobs, row.report_name)
        expected = report(spark, scale_dir(folder))
        assert [(f.name, f.dataType) for f in view.schema] == \
            [(f.name, f.dataType) for f in expected.schema]
        rows = normalized(view.collect())
        assert rows == normalized(expected.collect()) and len(rows) == row.row_count


def test_views_show_rows_added_later(spark, tmp_path):
    """Made-up order lines are added after the views were published."""
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    spark.sql("CREATE SCHEMA IF NOT EXISTS later_reports")
    spark.sql("CREATE OR REPLACE VIEW later_reports.of_another_job AS SELECT 1 AS one")
    counts = publish_report_views(spark, str(tmp_path), schema="later_reports").collect()
    assert {row.row_count for row in counts} == {0}
    line = (1, dt.datetime(2022, 3, 4), 1, 1, 1, Decimal("10.00"), None)
    (spark.createDataFrame([line, (2, *line[1:])], ORDER_ITEMS)
     .write.mode("append").parquet(f"{tmp_path}/order_items.parquet"))
    rows = spark.newSession().table("later_reports.monthly_sales").collect()
    assert [tuple(row) for row in rows] == [(2022, 3, 1, Decimal(20), None)]
    assert spark.table("later_reports.of_another_job").first().one == 1
