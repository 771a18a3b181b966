"""The reports agree with their reference queries on the odd tables too:
NULLs in keys and URLs, exactly repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from shoplens import jobs
from shoplens.plans import reference_sql, reference_sql_names

from .conftest import duck_for, normalized, scale_dir

# Stored-table jobs write files; they are covered at sf0.01 and in test_stores.
_SKIP = {"ingest_shop_tables", "merge_daily_page_hits", "session_facts", "quarantine_orphans",
         "conversion_funnel", "stream_ingest_pageviews", "stream_landing_page_bounce",
         "stream_hourly_channel_sessions", "stream_daily_order_revenue"}


@pytest.fixture(scope="module")
def duck_odd():
    con = duck_for(scale_dir("odd"))
    yield con
    con.close()


@pytest.mark.parametrize("name", [n for n in reference_sql_names() if n not in _SKIP])
def test_odd_matches_reference(spark, duck_odd, name):
    result = getattr(jobs, name)(spark, scale_dir("odd"))
    ours = normalized(tuple(r) for r in result.collect())
    expected = normalized(duck_odd.execute(reference_sql(name)).fetchall())
    assert ours == expected
