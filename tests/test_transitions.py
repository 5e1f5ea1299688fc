"""Gateway transitions against a plain count over the customers' lines."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pandas as pd
import pytest

from regulars.operators.gateway import in_cohort_dates
from regulars.plans import gateways, reports
from regulars.sources.tables import StarTables
from regulars.spec import CohortSpec
from tests.tables import line, product, write_star


def plain_count(src: str) -> tuple[Counter, Counter, Counter]:
    """Customers per (gateway, destination), per gateway, and per pair with a third order."""
    lines, products = (pd.read_parquet(os.path.join(src, f"{t}.parquet")) for t in ("order_lines", "products"))
    lines = lines[lines.customerkey.notna() & lines.orderdate.notna()]
    anchor = pd.Timestamp(lines.orderdate.max())
    name = {k: n if isinstance(n, str) else None for k, n in zip(products.productkey, products.subcategoryname)}
    bought: dict = defaultdict(lambda: defaultdict(set))
    for customer, day, product in zip(lines.customerkey, lines.orderdate, lines.productkey):
        if product in name:
            bought[customer][pd.Timestamp(day)].add(name[product])
    pairs, totals, third = Counter(), Counter(), Counter()
    for days in bought.values():
        first = min(days)
        orders = sorted(d for d in days if (d - first).days <= 365)
        if anchor - pd.DateOffset(months=24) <= first <= anchor - pd.DateOffset(months=12) and len(orders) > 1:
            for gateway in days[orders[0]] - {None}:
                totals[gateway] += 1
                for destination in days[orders[1]]:
                    pairs[gateway, destination] += 1
                    third[gateway, destination] += len(orders) > 2
    return pairs, totals, third


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_transitions_equal_a_plain_count(spark, request, folder):
    src = request.getfixturevalue(folder)
    pairs, totals, third = plain_count(src)
    rows = reports.gateway_transitions(spark, src).collect()
    assert {(r[0], r[1]): r.pair_customer_count for r in rows} == pairs
    assert all(r.total_gateway_retained_customers == totals[r[0]] and r.customers_reaching_3plus_orders == third[r[0], r[1]] for r in rows)
    assert {r[0]: r[1] for r in gateways.gateway_retained_totals(spark, src).collect()} == totals
    best = {(r.gateway, r.destination): r.pair_customer_count for r in gateways.top_destinations(spark, src).collect()}
    assert all(pairs[k] == n for k, n in best.items())
    for gateway in {g for g, _ in best}:
        own = sorted((n for (g, _), n in pairs.items() if g == gateway), reverse=True)[:3]
        assert sorted((n for (g, _), n in best.items() if g == gateway), reverse=True) == own


def test_baskets_read_only_the_cohorts_dates(spark):
    days = ["2020-02-28", "2020-02-29", "2021-05-05", "2022-02-28", "2022-03-01", "2022-03-15"]
    lines = [line(i, 0, day, 1, 1, 1, 5.0) for i, day in enumerate(days)]
    t = StarTables(spark, write_star(spark, order_lines=lines, products=[product(1, 1, "a")]))
    kept = in_cohort_dates(t.order_lines, CohortSpec(min_age_months=12, max_age_months=24, window_days=350))
    assert sorted(str(r.orderdate) for r in kept.collect()) == days[2:4]
