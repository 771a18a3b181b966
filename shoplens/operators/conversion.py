"""Visits, orders and revenue per period and traffic dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.operators.sessions import (REVENUE, SESSION, carried_order_columns,
                                         with_session_orders)


def conversion_by(sessions: DataFrame, orders: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Per group of ``keys`` (aliased column expressions over ``sessions``):
    ``total_sessions``, ``total_orders`` and ``total_revenue``.

    Orders count in the group of their visit; orders of unknown visits are
    ignored; ``total_revenue`` is NULL for a group without orders. The visits
    are reduced to their keys, joined once to per-visit order totals and then
    aggregated with ``count``/``sum`` (partial aggregation before the shuffle;
    no distinct counts, no ``Expand``).
    """
    carried = carried_order_columns(sessions)
    frame = sessions.select(SESSION, *keys, *carried)
    names = [c for c in frame.columns if c != SESSION and c not in carried]
    per_visit = with_session_orders(frame, orders)
    return (per_visit.groupBy(*names)
            .agg(F.count(F.lit(1)).alias("total_sessions"),
                 F.sum("n_orders").cast("bigint").alias("total_orders"),
                 F.sum("revenue").cast(REVENUE).alias("total_revenue")))
