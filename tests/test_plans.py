"""Physical plans have the shape the design relies on."""

from __future__ import annotations

import contextlib
import io

import pytest

from shoplens import jobs

from .conftest import scale_dir

VISIT_GRAIN = ["monthly_conversion", "quarterly_conversion_change", "quarterly_revenue_efficiency",
               "quarterly_channel_orders", "quarterly_channel_conversion", "landing_page_bounce",
               "landing_page_revenue", "conversion_funnel", "monthly_channel_device_trend",
               "device_source_conversion", "daily_channel_kpis", "device_funnel"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", VISIT_GRAIN)
def test_no_row_expansion_or_python(spark, name):
    text = plan_text(getattr(jobs, name)(spark, scale_dir("sf0.001")))
    assert "Expand" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_funnel_filter_reaches_parquet_scan(spark):
    text = plan_text(jobs.funnel_dropoff(spark, scale_dir("sf0.001")))
    assert "PushedFilters: [In(pageview_url" in text
    assert "ReadSchema: struct<website_session_id:bigint,pageview_url:string>" in text


def test_top_k_is_trimmed_before_the_window(spark):
    text = plan_text(jobs.top_channels_per_quarter(spark, scale_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def final_plan(result) -> str:
    result.collect()
    return result._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


@pytest.mark.parametrize("report", [
    jobs.page_transition_counts, jobs.late_pageviews_report, jobs.repeat_purchase_rate])
def test_reports_that_read_their_table_once(spark, report):
    assert final_plan(report(spark, scale_dir("sf0.001"))).count("FileScan") == 1


def test_conversion_drivers_count_visits_and_orders_once(spark):
    assert final_plan(jobs.conversion_change_drivers(spark, scale_dir("sf0.001"))).count("FileScan") == 2


def test_cross_sell_reads_only_extra_lines_and_pairs_by_key(spark):
    text = plan_text(jobs.product_cross_sell(spark, scale_dir("sf0.001")))
    assert "EqualTo(is_primary_item,0)" in text
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,is_primary_item:int>" in text
    assert "NestedLoop" not in text and "Cartesian" not in text


def test_hourly_slots_grid_comes_from_date_bounds(spark):
    text = plan_text(jobs.hourly_weekday_sessions(spark, scale_dir("sf0.001")))
    assert "NestedLoop" not in text and "Cartesian" not in text
    assert "ReadSchema: struct<created_at:timestamp_ntz>" in text


def test_landing_page_triage_reads_hits_once(spark):
    """The site-wide totals come from the same shuffled rows as the pages."""
    assert "ReusedExchange" in final_plan(jobs.landing_page_triage(spark, scale_dir("sf0.001")))
