"""Reusable building blocks: session grain, conversion, ranking, ordering, funnels."""

from shoplens.operators.conversion import conversion_by
from shoplens.operators.funnel import CHECKOUT_STAGES, SHOP_FUNNEL, SHOP_PAGES, FunnelSpec
from shoplens.operators.ranking import previous_value, rank_within
from shoplens.operators.sessions import (distinct_hits, order_totals, session_depth, session_entry,
                                         session_orders, session_page_flags, session_rollup,
                                         with_session_orders)

__all__ = ["CHECKOUT_STAGES", "SHOP_FUNNEL", "SHOP_PAGES", "FunnelSpec", "conversion_by",
           "distinct_hits", "order_totals", "previous_value",
           "rank_within", "session_depth", "session_entry", "session_orders",
           "session_page_flags", "session_rollup", "with_session_orders"]
