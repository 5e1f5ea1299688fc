"""Day baskets equal a brute-force version."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from regulars.operators import gateway as G
from regulars.sources.tables import StarTables
from regulars.spec import CohortSpec
from tests.tables import line, product, write_star


def _tables(spark):
    # 140 names S000..S139, a trailing-space and a lower-case variant
    # of S000 (distinct names), and one product without a subcategory.
    names = {k: f"S{k:03d}" for k in range(140)}
    names[140], names[141], names[142] = "S000 ", "s000", None
    products = [product(k, k, n) for k, n in names.items()]
    products.append(product(5, 5, "S005"))  # a repeated catalogue row for product 5
    picks = [(1, "2023-01-05", [0, 63, 64, 127, 128, 139]), (1, "2023-01-05", [63, 140]),
             (1, "2023-02-01", [142]), (1, "2023-03-01", [141, 142, 62]), (2, "2023-01-05", [999]),
             (2, "2023-01-06", [1, 999, 65]), (None, "2023-01-05", [3]), (3, None, [4]), (4, "2023-04-04", [5])]
    lines, n = [], 0
    for customer, day, keys in picks:
        for key in keys:
            n += 1
            lines.append(line(n, 1, day, customer, key, 1, 10.0))
    return names, picks, StarTables(spark, write_star(spark, order_lines=lines, products=products))


def test_baskets_equal_brute_force(spark):
    names, picks, t = _tables(spark)
    found = {(r.customerkey, r.orderdate): (list(r.subcategories), r.has_null_subcategory, r.line_count)
             for r in G.basket_days(t.order_lines, t.products).collect()}
    expected = defaultdict(lambda: (set(), False, 0))
    for customer, day, keys in picks:
        if customer is None or day is None:
            continue
        for key in keys:
            if key not in names:
                continue
            seen, has_null, count = expected[(customer, dt.date.fromisoformat(day))]
            repeats = 2 if key == 5 else 1
            if names[key] is None:
                expected[(customer, dt.date.fromisoformat(day))] = (seen, True, count + repeats)
            else:
                expected[(customer, dt.date.fromisoformat(day))] = (seen | {names[key]}, has_null, count + repeats)
    brute = {k: (sorted(s), h, c) for k, (s, h, c) in expected.items()}
    assert found == brute
    assert found[(1, dt.date(2023, 1, 5))][0] == ["S000", "S000 ", "S063", "S064", "S127", "S128", "S139"]


def test_catalogue_without_names_gives_empty_baskets(spark):
    for products in ([], [product(1, 1, None)]):
        t = StarTables(spark, write_star(spark, order_lines=[line(1, 1, "2023-01-01", 1, 1, 1, 5.0)],
                                         products=products))
        got = [(r.customerkey, list(r.subcategories), r.has_null_subcategory)
               for r in G.basket_days(t.order_lines, t.products).collect()]
        assert got == ([(1, [], True)] if products else [])


def test_profiles_of_all_customers_hold_the_cohorts(spark):
    _, _, t = _tables(spark)
    # An anchor 18 months on puts every customer of the made-up lines into the cohort.
    lines = t.order_lines.union(spark.createDataFrame([line(99, 1, "2024-08-01", 9, 1, 1, 10.0)], t.order_lines.schema))
    cohort = G.gateway_cohort(lines, t.products, CohortSpec())
    everyone = G.gateway_cohort(lines, t.products, CohortSpec(), cohort_only=False)
    assert everyone.columns == cohort.columns
    rows = sorted(map(tuple, everyone.filter("customerkey < 9").collect()))
    assert rows == sorted(map(tuple, cohort.collect())) and len(rows) == 3


def test_profiles_of_all_customers_move_the_lines_once(spark, sf001):
    t = StarTables(spark, sf001)
    everyone = G.gateway_cohort(t.order_lines, t.products, CohortSpec(), cohort_only=False)
    # Lines to days, and days to customers.
    assert everyone._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
