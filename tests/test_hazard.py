"""The regression of return times against its objective, written out customer by customer."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from regulars.plans import hazard
from tests.tables import line, product, shopper, write_star

START, ANCHOR = dt.date(2022, 1, 1), dt.date(2023, 6, 30)
NAMES = {1: "a", 2: "b", 3: "b ", 4: None}


def made_up(spark):
    """A star of 300 customers, and what the objective needs of each: country, days, returned, traits."""
    dice, lines, shoppers, people = random.Random(4), [], [], []
    for c in range(300):
        first = START + dt.timedelta(days=dice.randrange(540))
        bought = [(dice.choice([1, 2, 3, 4, 9]), dice.choice([1, 999999]), dice.choice([0.25, 5.0, 40.0])) for _ in range(dice.randrange(1, 4))]
        lines += [line(10 * c + i, 0, first, c, p, 2, price, storekey=store, exchangerate=None if c % 50 == 0 else 1.0)
                  for i, (p, store, price) in enumerate(bought)]
        gap = dice.choice([None, 30, 30, 100, 365, 366, dice.randrange(1, 500)])
        if gap and first + dt.timedelta(days=gap) <= ANCHOR:
            lines += [line(10 * c + 9, i, first + dt.timedelta(days=gap), c, 1, 1, 5.0) for i in range(2)]
        else:
            gap = None
        country = (None, "Italy", "France")[c % 3] if c % 7 else "missing"
        if country != "missing":
            shoppers += [shopper(c, "x", "y", 30, "Spain", dt.datetime(2019, 1, 1)), shopper(c, "x", "y", 30, country)]
        revenue = 0 if c % 50 == 0 else sum(2 * price for *_, price in bought)
        traits = [any(NAMES.get(p) == n for p, *_ in bought) for n in ("a", "b", "b ")] + [any(s == 999999 for _, s, _ in bought), 0, math.log(max(revenue, 1))]
        days = min(365, (ANCHOR - first).days, gap or 999)
        people.append((None if country == "missing" else country, days, gap is not None and gap <= 365, np.array(traits, float)))
    lines.append(line(99999, 0, ANCHOR, 0, 9, 1, 1.0))  # a later date of one who may have come back before
    if people[0][2] is False:
        gap = (ANCHOR - lines[0][2]).days
        people[0] = (people[0][0], min(365, gap), gap <= 365, people[0][3])
    products = [product(k, k, n) for k, n in NAMES.items()]
    return write_star(spark, order_lines=lines, products=products, shoppers=shoppers), people


def objective(weights, people):
    total = -weights @ weights / 2
    for country, days, returned, x in people:
        if returned:
            total += weights @ x - math.log(sum(math.exp(weights @ y) for c, d, _, y in people if c == country and d >= days))
    return total


def test_weights_and_errors_match_the_objective(spark):
    src, people = made_up(spark)
    rows = {(r.kind, r.trait): r for r in hazard.return_hazard_factors(spark, src).collect()}
    keys = [("subcategory", "a"), ("subcategory", "b"), ("subcategory", "b "), ("online", ""), ("discount", ""), ("order_value", "")]
    assert set(rows) == {k for k in keys if k[0] != "discount"}  # nobody has one
    for i, key in enumerate(keys):
        if key in rows:
            own = [returned for _, _, returned, x in people if x[i] > 0]
            assert (rows[key].customers, rows[key].returned) == (len(own), sum(own))
    weights = np.array([math.log(rows[k].hazard_ratio) if k in rows else 0 for k in keys])
    errors = [(math.log(rows[k].high) - math.log(rows[k].low)) / 3.92 if k in rows else 1 for k in keys]
    h, ways = 1e-3, 1e-3 * np.eye(6)
    slope = [(objective(weights + w, people) - objective(weights - w, people)) / (2 * h) for w in ways]
    assert np.abs(slope).max() < 1e-3
    bent = [[(objective(weights + v + w, people) - objective(weights + v - w, people) - objective(weights - v + w, people)
              + objective(weights - v - w, people)) / (4 * h * h) for w in ways] for v in ways]
    assert errors == pytest.approx(np.sqrt(np.diag(np.linalg.inv(-np.array(bent)))), rel=1e-3)


def test_no_customers_no_factors(spark):
    assert hazard.return_hazard_factors(spark, write_star(spark)).count() == 0
