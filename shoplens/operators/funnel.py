"""Named page sets of the shop and the funnel built from them.

A page set is a tuple of URL paths; a visit "saw" the set when one of its hits
has exactly one of those paths (case, slashes, spaces and query strings
matter, NULL matches nothing).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's page paths, grouped into the page sets the reports look for.
# Billing ran as two pages (/billing and its test page /billing-2).
SHOP_PAGES: dict[str, tuple[str, ...]] = {
    "home": ("/home",),
    "lander_1": ("/lander-1",),
    "lander_2": ("/lander-2",),
    "lander_3": ("/lander-3",),
    "lander_4": ("/lander-4",),
    "lander_5": ("/lander-5",),
    "products": ("/products",),
    "product_1": ("/the-velvet-otter",),
    "product_2": ("/the-cloud-lamb",),
    "product_3": ("/the-cafe-koala-duo",),
    "product_4": ("/the-pocket-fox-mini",),
    "cart": ("/cart",),
    "shipping": ("/shipping",),
    "billing": ("/billing", "/billing-2"),
    "thankyou": ("/thank-you",),
}

PRODUCT_PAGES: tuple[str, ...] = (
    SHOP_PAGES["product_1"] + SHOP_PAGES["product_2"]
    + SHOP_PAGES["product_3"] + SHOP_PAGES["product_4"])

THANK_YOU = SHOP_PAGES["thankyou"][0]
CART = SHOP_PAGES["cart"][0]


def page_flag(url: Column, urls: tuple[str, ...]) -> Column:
    """1 when ``url`` is exactly one of ``urls``, else 0 (also for NULL)."""
    return F.when(url.isin(*urls), F.lit(1)).otherwise(F.lit(0))


@dataclass(frozen=True)
class FunnelSpec:
    """Entry segments in priority order, funnel steps and the fallback label.

    ``segments`` and ``steps`` map an output name to a page-set name of
    ``pages``. A visit's segment is the first segment whose page set it saw.
    """

    segments: tuple[tuple[str, str], ...]
    steps: tuple[tuple[str, str], ...]
    fallback: str = "other"
    pages: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(SHOP_PAGES))

    def page_sets(self) -> dict[str, tuple[str, ...]]:
        used = [p for _, p in self.segments] + [p for _, p in self.steps]
        return {name: self.pages[name] for name in dict.fromkeys(used)}


# The shop's entry-segment funnel: home page first, then landers 1-5.
SHOP_FUNNEL = FunnelSpec(
    segments=(
        ("saw_homepage", "home"),
        ("saw_lander_1", "lander_1"),
        ("saw_lander_2", "lander_2"),
        ("saw_lander_3", "lander_3"),
        ("saw_lander_4", "lander_4"),
        ("saw_lander_5", "lander_5"),
    ),
    steps=(
        ("products", "products"),
        ("product_1", "product_1"),
        ("product_2", "product_2"),
        ("product_3", "product_3"),
        ("product_4", "product_4"),
        ("cart", "cart"),
        ("shipping", "shipping"),
        ("billing", "billing"),
        ("thankyou", "thankyou"),
    ),
)

# Ordered checkout stages; stage 2 is any product page.
CHECKOUT_STAGES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("products", SHOP_PAGES["products"]),
    ("product_page", PRODUCT_PAGES),
    ("cart", SHOP_PAGES["cart"]),
    ("shipping", SHOP_PAGES["shipping"]),
    ("billing", SHOP_PAGES["billing"]),
    ("thankyou", SHOP_PAGES["thankyou"]),
)
