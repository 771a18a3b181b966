"""Every report with a reference query returns exactly the reference rows at sf0.01."""

from __future__ import annotations

import pytest

from shoplens import jobs
from shoplens.plans import reference_sql, reference_sql_names

from .conftest import normalized, scale_dir


@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference(spark, duck_sf001, name):
    result = getattr(jobs, name)(spark, scale_dir("sf0.01"))
    ours = normalized(tuple(r) for r in result.collect())
    expected = normalized(duck_sf001.execute(reference_sql(name)).fetchall())
    assert len(ours) == len(expected)
    assert ours == expected
