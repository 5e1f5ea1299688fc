"""The purchase-count model against numeric integrals over rates and stopping probabilities."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from regulars.plans import purchase_counts as P
from tests.tables import line, write_star

HISTORIES = [(0, 0, 0), (0, 0, 900), (1, 40, 45), (1, 40, 1200), (6, 300, 330), (25, 700, 1500)]


def by_integral(fitted, x, last, age, days):
    """Likelihood, chance of being active and expected purchases, summed over a fine grid of the two unknowns."""
    r, alpha, a, b = fitted
    rate = np.exp(np.linspace(-50, 2, 4000))[:, None]
    odds = np.linspace(-30, 30, 2000)
    p, rest = 1 / (1 + np.exp(-odds)), 1 / (1 + np.exp(odds))
    prior = np.exp(r * np.log(rate * alpha) - rate * alpha) * np.exp(a * np.log(p) + b * np.log(rest))
    prior /= prior.sum()
    bought = prior * rate**x * rest**x
    stopped, active = bought * p * np.exp(-rate * last), bought * rest * np.exp(-rate * age)
    total = stopped.sum() + active.sum()
    return np.log(total), active.sum() / total, (active * -np.expm1(-rate * p * days) / p).sum() / total


@pytest.mark.parametrize("fitted", [P.Fit(0.4, 60.0, 0.7, 2.5), P.Fit(3.0, 500.0, 5.0, 1.5)])
def test_closed_forms_match_integrals(fitted):
    x, last, age = np.array(HISTORIES).T
    value, slopes = P.likelihood(np.log(fitted), x, last, age)
    active, bought = P.outlook(fitted, x, last, age, 365)
    for i, history in enumerate(HISTORIES):
        expected = by_integral(fitted, *history, 365)
        assert (value[i], active[i], bought[i]) == pytest.approx(expected, rel=2e-4)
    for k in range(4):
        step = 1e-5 * np.eye(4)[k]
        up, down = (P.likelihood(np.log(fitted) + s, x, last, age)[0] for s in (step, -step))
        assert slopes[k] == pytest.approx((up - down) / 2e-5, abs=1e-5)


def simulated(count, fitted, seed):
    """(repeats, last, age) of made-up customers who behave as the model says."""
    dice, rows = np.random.default_rng(seed), []
    for _ in range(count):
        rate, stop, age = dice.gamma(fitted.rate_shape) / fitted.rate_scale_days, dice.beta(fitted.stop_a, fitted.stop_b), int(dice.integers(1500))
        now, last, n = 0.0, 0.0, 0
        while dice.random() > stop and (now := now + dice.exponential(1 / rate)) <= age:
            last, n = now, n + 1
        rows.append((n, round(last), age, 1))
    return rows


def test_fit_is_the_best_and_near_the_truth(spark):
    truth = P.Fit(0.8, 90.0, 0.9, 3.0)
    rows = simulated(8000, truth, 1)
    fitted = P.fit(spark.createDataFrame(rows, "repeats long, last long, age long, n long").repartition(3))
    assert np.abs(np.log(np.array(fitted) / truth)).max() < 0.35
    x, last, age, _ = np.array(rows).T
    best = P.likelihood(np.log(fitted), x, last, age)[0].sum()
    dice = np.random.default_rng(2)
    assert all(P.likelihood(np.log(fitted) + dice.normal(0, s, 4), x, last, age)[0].sum() <= best + 1e-6 for s in (0.003, 0.03, 0.3) for _ in range(40))


def test_parameters_at_infinity_give_finite_forecasts(spark):
    # All buy every 10 days to the end: rates don't differ, and nobody stops.
    groups = spark.createDataFrame([(n, 10 * n, 10 * n + 3, 5) for n in range(1, 40)], "repeats long, last long, age long, n long")
    active, bought = P.outlook(P.fit(groups), np.array([30]), np.array([300]), np.array([303]), 100)
    assert active[0] == pytest.approx(1, abs=0.01) and bought[0] == pytest.approx(10, rel=0.05)
    nobody = spark.createDataFrame([(0, 0, 500, 50)], "repeats long, last long, age long, n long")
    assert np.isfinite(P.outlook(P.fit(nobody), np.array([0]), np.array([0]), np.array([500]))).all()


def test_equal_histories_get_equal_forecasts(spark, tmp_path):
    start = dt.date(2022, 1, 1)
    days = [(1, 0), (1, 0), (1, 40), (2, 0), (2, 40), (3, 5), (4, 0), (4, 9), (4, 700), (None, 3)]
    src = write_star(spark, order_lines=[line(i, 0, start + dt.timedelta(days=d), c, 1, 1, 5.0) for i, (c, d) in enumerate(days)])
    rows = {r.customerkey: tuple(r)[1:] for r in P.purchase_count_forecast(spark, src, dest=str(tmp_path)).collect()}
    assert rows[1] == rows[2] and {c: r[0] for c, r in rows.items()} == {1: 2, 2: 2, 3: 1, 4: 3}
    assert spark.read.json(str(tmp_path / "backtest")).first().actual == 1 and spark.read.json(str(tmp_path / "parameters")).count() == 1
    assert P.purchase_count_forecast(spark, write_star(spark)).count() == 0
