"""Offers to persons of the campaigns against a plain count over all persons."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from shoplens import jobs

from .conftest import duck_views

BOUGHT = """
SELECT DISTINCT c.customer_unique_id, p.product_category_name
FROM shop_orders o JOIN shop_customers c USING (customer_id) JOIN shop_order_items i USING (order_id) JOIN shop_products p USING (product_id)
WHERE lower(o.order_status) = 'delivered' AND p.product_category_name IS NOT NULL AND c.customer_unique_id IS NOT NULL
"""


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_winback_offers(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    has = defaultdict(set)
    for person, category in duck_views(base_dir).execute(BOUGHT).fetchall():
        has[person].add(category)
    single = Counter(c for own in has.values() for c in own)
    both = Counter((a, b) for own in has.values() for a in own for b in own if a != b)
    expected = []
    for target in jobs.winback_targets(spark, base_dir).collect():
        own, found = has.get(target.customer_unique_id, set()), {}
        for (a, b), n in both.items():
            if a in own and b not in own and n * len(has) > single[a] * single[b]:
                found[b] = min(found.get(b, (0, "")), (-Fraction(n, single[a]), a))
        ranked = sorted((pair[0], b, pair[1]) for b, pair in found.items())[:3]
        expected += [(target.customer_unique_id, target.campaign, i, b, a, float(-c)) for i, (c, b, a) in enumerate(ranked, 1)]
    assert expected
    assert sorted(map(tuple, jobs.winback_offers(spark, base_dir).collect())) == sorted(expected)
