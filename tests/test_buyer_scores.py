"""Exact limits of equal shares, and buyer scores worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from shoplens.operators.ranking import part_limits
from shoplens.plans.buyers import buyer_value_scores
from shoplens.session import checkpoint_dir
from shoplens.sources.schemas import ORDER_ITEM_REFUNDS, SHOP_ORDERS


@pytest.mark.parametrize("rows", [0, 1, 4, 7, 30_000])
def test_part_limits_match_sorted_values(spark, rows):
    """Spread values, values that are mostly equal, and negative ones."""
    rng = random.Random(rows)
    data = [(rng.randrange(1 << 50), rng.choice([1, 1, 1, 1, 2, 3]), -rng.randrange(100))
            for _ in range(rows)]
    found = part_limits(spark.createDataFrame(data, "a long, b long, c long"), 5)
    for place, name in enumerate("abc"):
        values = sorted(row[place] for row in data)
        assert found[name] == [values[-(-k * rows // 5) - 1] for k in range(1, 5) if rows]


def test_buyer_scores_by_hand(spark):
    """Made-up orders of five buyers; buyer 5 got more back than one order was worth."""
    checkpoint_dir(spark)
    bought = [(1, 1, 1, "10.00"), (2, 2, 2, "20.00"), (3, 3, 3, "30.00"), (4, 4, 4, "30.00"),
              (5, 5, 5, "5.00"), (6, 1, 5, "90.00")]
    orders = spark.createDataFrame(
        [(order, dt.datetime(2024, 1, day), 100 + order, buyer, 1, 1, Decimal(price), Decimal(1))
         for order, day, buyer, price in bought], SHOP_ORDERS)
    back = [(1, 6, "80.00"), (1, 6, "80.00"), (2, 5, "5.00"), (3, 99, "7.00")]
    refunds = spark.createDataFrame(
        [(i, dt.datetime(2024, 2, 1), order, order, Decimal(amount)) for i, order, amount in back],
        ORDER_ITEM_REFUNDS)
    got = {row.user_id: tuple(row)[2:] for row in buyer_value_scores(orders, refunds).collect()}
    assert got == {1: (1, Decimal("10.00"), 1, 1, 1), 2: (1, Decimal("20.00"), 2, 1, 3),
                   3: (1, Decimal("30.00"), 3, 1, 4), 4: (1, Decimal("30.00"), 4, 1, 4),
                   5: (2, Decimal("10.00"), 5, 5, 1)}
    assert buyer_value_scores(orders.limit(0), refunds).count() == 0
