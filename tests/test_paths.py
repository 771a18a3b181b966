"""Page moves and the reach probability against a direct linear solve."""

from __future__ import annotations

import numpy as np
import pytest

from shoplens import jobs
from shoplens.sources import ShopTables

from .conftest import scale_dir


def test_reach_probability_solves_the_chain(spark):
    tables = ShopTables(spark, scale_dir("sf0.01"))
    counts = jobs.page_transition_counts(spark, scale_dir("sf0.01")).toPandas()
    urls = sorted(set(counts.from_url) | set(counts.to_url))
    index = {u: i for i, u in enumerate(urls)}
    moves = np.zeros((len(urls), len(urls)))
    for row in counts.itertuples():
        moves[index[row.from_url], index[row.to_url]] += row.transitions
    probs = moves / np.maximum(moves.sum(axis=1, keepdims=True), 1)
    target, leave = index["/thank-you"], index["exit"]
    free = [i for i in range(len(urls)) if i not in (target, leave)]
    q = probs[np.ix_(free, free)]
    solved = np.linalg.solve(np.eye(len(free)) - q, probs[free, target])
    expected = {urls[i]: p for i, p in zip(free, solved)}
    expected["/thank-you"] = 1.0

    got = jobs.page_reach_probability(spark, scale_dir("sf0.01")).collect()
    non_null_urls = {r[0] for r in tables.pageviews.where("pageview_url is not null")
                     .select("pageview_url").distinct().collect()}
    assert {r.pageview_url for r in got} == non_null_urls
    for row in got:
        assert abs(row.reach_probability - expected[row.pageview_url]) < 1e-9
        assert 0.0 <= row.reach_probability <= 1.0
    moves_out = counts.groupby("from_url").transitions.sum().to_dict()
    assert {r.pageview_url: r.moves_out for r in got} == moves_out


def test_every_hit_makes_one_move(spark):
    counts = jobs.page_transition_counts(spark, scale_dir("sf0.001"))
    tables = ShopTables(spark, scale_dir("sf0.001"))
    hits = tables.pageviews.where("pageview_url is not null").distinct().count()
    visits = (tables.pageviews.where("pageview_url is not null")
              .select("website_session_id").distinct().count())
    total = counts.groupBy().sum("transitions").first()[0]
    exits = counts.where("to_url = 'exit'").groupBy().sum("transitions").first()[0]
    assert total == hits
    assert exits == visits


def _visit(spark, urls):
    return spark.createDataFrame([(i, 1, url) for i, url in enumerate(urls)],
                                 "website_pageview_id long, website_session_id long, pageview_url string")
