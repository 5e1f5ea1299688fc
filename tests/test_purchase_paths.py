"""Frequent paths against a plain search over all sequences of names."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from regulars.plans import paths
from tests.tables import line, product, write_star

NAMES = {1: "a", 2: "b", 3: "a ", 4: None, 5: "never"}


def follows(days, path):
    """Whether the names come up in this order, each on a later day: the earliest way decides."""
    at = 0
    for day in sorted(days):
        if at < len(path) and path[at] in days[day]:
            at += 1
    return at == len(path)


def search(customers, least):
    found, longest = {}, [()]
    while longest:
        counts = {(*p, n): sum(follows(c, (*p, n)) for c in customers) for p in longest for n in ("a", "b", "a ", "never")}
        longest = [p for p, n in counts.items() if n >= least]
        found |= {p: counts[p] for p in longest}
    return {p: (len(p), n, pytest.approx(100 * n / found[p[:-1]])) for p, n in found.items() if len(p) > 1}


@pytest.mark.parametrize("together, share, customers", [(100_000, 0.05, 2), (3, 0.0, 7)])
def test_paths_match_a_plain_search(spark, monkeypatch, together, share, customers):
    monkeypatch.setattr(paths, "TOGETHER", together)
    monkeypatch.setattr(paths, "LOOKUPS", 5 * together)
    dice, lines, people = random.Random(together), [], {}
    for i in range(400):
        customer, product_, day = dice.choice([*range(60), 1, 1, 1, None]), dice.choice([1, 1, 2, 3, 4, 9]), dt.date(2023, 1, dice.randrange(1, 29))
        lines += [line(i, k, day, customer, product_, 1, 5.0) for k in range(1 + i % 2)]
        if customer is not None and NAMES.get(product_):
            people.setdefault(customer, {}).setdefault(day, set()).add(NAMES[product_])
    lines.append(line(999, 0, None, 5, 1, 1, 5.0))
    src = write_star(spark, order_lines=lines, products=[product(k, k, n) for k, n in NAMES.items()])
    rows = {tuple(r.path): tuple(r)[1:] for r in paths.frequent_purchase_paths(spark, src, share, customers).collect()}
    expected = search(list(people.values()), max(customers, share * len(people)))
    assert rows == expected and max(map(len, rows)) >= 3


def test_no_purchases_no_paths(spark):
    assert paths.frequent_purchase_paths(spark, write_star(spark)).count() == 0
    assert paths.frequent_purchase_paths(spark, write_star(spark, products=[product(1, 1, "a")])).count() == 0


def test_only_paths_that_can_be_frequent_are_counted():
    frequent = {(0, 1): 9, (1, 2): 8, (0, 2): 7, (2, 2): 5}
    assert paths.longer_paths(frequent) == [(0, 1, 2), (1, 2, 2), (0, 2, 2), (2, 2, 2)]
    del frequent[0, 2]
    assert paths.longer_paths(frequent) == [(1, 2, 2), (2, 2, 2)]


def test_days_before_1900_count_like_others(spark):
    days = [dt.date(1899, 12, 30), dt.date(1899, 12, 31), dt.date(1900, 1, 1)]
    lines = [line(10 * c + k, 0, day, c, k + 1, 1, 5.0) for c in range(5) for k, day in enumerate(days)]
    src = write_star(spark, order_lines=lines, products=[product(k + 1, k, n) for k, n in enumerate("abc")])
    rows = {"".join(r.path): r.customers for r in paths.frequent_purchase_paths(spark, src).collect()}
    assert rows == {"ab": 5, "ac": 5, "bc": 5, "abc": 5}
