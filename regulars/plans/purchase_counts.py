"""How often customers will buy, and who has stopped for good: a "buy till you die" model.

While active, a customer buys at a constant rate. After each purchase, the first
included, they stop for good with a constant probability. Rates differ between customers
as a gamma distribution says, stopping probabilities as a beta distribution.

All that the model needs of a customer is how many purchases followed the first, when the
last one was and how long ago the first. Customers are counted by these three numbers
once; each step of the fit then sums the likelihood's slopes over that table in Spark,
and only those sums reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.operators.cohort import anchor_value, known_lines
from regulars.session import pickle_by_value
from regulars.sources.sinks import output_dir, write_table
from regulars.sources.tables import StarTables

HORIZON = 365
#: Limits of the parameters' logarithms. Where the best fit lies at infinity, it is as good as reached there.
LOWEST, HIGHEST = -14.0, 14.0
STEPS, SLOPE_STEP = 100, 1e-4
NODES = 40


class Fit(NamedTuple):
    """Purchases per day follow Gamma(rate_shape, rate_scale_days), stopping probabilities Beta(stop_a, stop_b)."""

    rate_shape: float
    rate_scale_days: float
    stop_a: float
    stop_b: float


def histories(lines: DataFrame, anchor=None) -> DataFrame:
    """customerkey, repeats (purchase dates after the first), last and age (days from the first to the last one and to the anchor)."""
    days = lines.select("customerkey", "orderdate").distinct().groupBy("customerkey").agg(
        F.count(F.lit(1)).alias("n"), F.min("orderdate").alias("first"), F.max("orderdate").alias("latest"))
    anchor = anchor_value(lines) if anchor is None else F.lit(anchor)
    return days.select("customerkey", (F.col("n") - 1).alias("repeats"), F.datediff("latest", "first").cast("long").alias("last"),
                       F.datediff(anchor, "first").cast("long").alias("age"))


def _sums(start: float, most: int, power: int) -> np.ndarray:
    """Sums of log(start + i), or of 1 / (start + i), over i below 0, 1, ... ``most`` + 1."""
    terms = start + np.arange(most + 1)
    return np.r_[0, np.cumsum(np.log(terms) if power else 1 / terms)]


def likelihood(logs: np.ndarray, x: np.ndarray, last: np.ndarray, age: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log likelihood of each history, and its slopes by the parameters' logarithms."""
    r, alpha, a, b = np.exp(logs)
    most = int(x.max(initial=0))
    stopped = np.log(a) - (r + x) * np.log(alpha + last)
    active = np.log(b + x) - (r + x) * np.log(alpha + age)
    either = np.logaddexp(stopped, active)
    value = _sums(r, most, 1)[x] + r * np.log(alpha) + _sums(b, most, 1)[x] - _sums(a + b, most, 1)[x + 1] + either
    p = np.exp(stopped - either)  # the chance that the customer has stopped
    both = _sums(a + b, most, 0)[x + 1]
    slopes = (
        r * (_sums(r, most, 0)[x] + np.log(alpha) - p * np.log(alpha + last) - (1 - p) * np.log(alpha + age)),
        r - alpha * (r + x) * (p / (alpha + last) + (1 - p) / (alpha + age)),
        p - a * both,
        b * (_sums(b, most, 0)[x] - both + (1 - p) / (b + x)),
    )
    return value, np.array(slopes)


def _totals(groups: DataFrame, logs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Mean log likelihood at ``logs`` with its first and second derivatives."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(22)
        for batch in batches:
            x, last, age, n = (batch[c].to_numpy() for c in ("repeats", "last", "age", "n"))
            value, slopes = likelihood(logs, x, last, age)
            total[:6] += n.sum(), value @ n, *(slopes @ n)
            for i, step in enumerate(SLOPE_STEP * np.eye(4)):
                bent = likelihood(logs + step, x, last, age)[1] - likelihood(logs - step, x, last, age)[1]
                total[6 + 4 * i : 10 + 4 * i] += bent @ n / (2 * SLOPE_STEP)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(22)), pa.array(total)], ["place", "total"])

    rows = groups.mapInArrow(each, "place long, total double").groupBy("place").agg(F.sum("total")).collect()
    total = np.zeros(22)
    for place, value in rows:
        total[place] = value
    bent = total[6:].reshape(4, 4) / max(total[0], 1)
    return total[1] / max(total[0], 1), total[2:6] / max(total[0], 1), (bent + bent.T) / 2


def fit(groups: DataFrame) -> Fit:
    """The parameters of greatest likelihood for customers counted (n) by repeats, last and age.

    Newton's steps, shortened wherever the likelihood isn't a dome or a step doesn't raise it.
    """
    logs, damping = np.array([0.0, 5.0, 0.0, 0.0]), 1e-2
    value, slope, bent = _totals(groups, logs)
    for _ in range(STEPS):
        strength, ways = np.linalg.eigh(-bent)
        step = ways @ (ways.T @ slope / (np.abs(strength) + damping * np.abs(slope).max() + 1e-12))
        step *= min(1.0, 3.0 / max(np.abs(step).max(), 1e-12))
        there = np.clip(logs + step, LOWEST, HIGHEST)
        gain = slope @ (there - logs)
        if gain < 1e-12:
            break
        found = _totals(groups, there)
        if found[0] >= value:
            logs, damping = there, damping / 5
            value, slope, bent = found
        else:
            damping = max(damping, 1e-3) * 10
    return Fit(*np.exp(logs).tolist())


def _beta_nodes(a: float, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and weights, a row for each ``b``, whose weighted sums give means over Beta(a, b) (Gauss and Jacobi)."""
    n, s = np.arange(NODES), (a + b - 2)[:, None]
    middle = (a - b)[:, None] * s / ((2 * n + s) * (2 * n + s + 2))
    middle[:, 0] = (a - b) / (a + b)
    k = n[1:]
    side = 4 * k * (k + b[:, None] - 1) * (k + a - 1) * (k + s) / ((2 * k + s) ** 2 * (2 * k + s + 1) * (2 * k + s - 1))
    side[:, 0] = 4 * a * b / ((a + b) ** 2 * (a + b + 1))
    matrix = np.zeros((len(b), NODES, NODES))
    matrix[:, n, n] = middle
    matrix[:, k, k - 1] = np.sqrt(side)
    places, ways = np.linalg.eigh(matrix)
    return np.clip((places + 1) / 2, 1e-15, 1), ways[:, 0] ** 2


def outlook(fitted: Fit, x: np.ndarray, last: np.ndarray, age: np.ndarray, days: int = HORIZON) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each customer is still active, and the purchases to expect in the next ``days``."""
    r, alpha, a, b = fitted
    stopped = np.log(a) - np.log(b + x) + (r + x) * (np.log(alpha + age) - np.log(alpha + last))
    active = np.exp(-np.logaddexp(0, stopped))
    repeats, own = np.unique(x, return_inverse=True)
    places, weights = _beta_nodes(a, b + repeats + 1.0)
    p = places[own]
    bought = -np.expm1(-(r + x)[:, None] * np.log1p(p * (days / (alpha + age))[:, None])) / p
    return active, active * (weights[own] * bought).sum(1)


def forecast(customers: DataFrame, fitted: Fit, days: int = HORIZON) -> DataFrame:
    """customerkey, purchase_days, p_active and expected_purchases of every history."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, last, age = (batch[c].to_numpy() for c in ("repeats", "last", "age"))
            yield pa.RecordBatch.from_arrays(
                [batch["customerkey"], pa.array(x + 1), *map(pa.array, outlook(fitted, x, last, age, days))],
                ["customerkey", "purchase_days", "p_active", "expected_purchases"])

    return customers.mapInArrow(each, "customerkey long, purchase_days long, p_active double, expected_purchases double")


def _fitted(customers: DataFrame, folder: str) -> Fit:
    groups = customers.groupBy("repeats", "last", "age").agg(F.count(F.lit(1)).alias("n"))
    return fit(write_table(groups, folder))


def purchase_count_forecast(spark: SparkSession, src: str, as_of=None, dest: str | None = None) -> DataFrame:
    """How likely each customer is still to buy, and how often in the next 365 days.

    ``<dest>/parameters`` takes the fitted parameters. ``<dest>/backtest`` takes the
    purchases that a fit on all but the last 365 days expects in these, for the customers
    known by then, beside those that they made.
    """
    out = output_dir(spark, "purchase_counts", dest)
    lines = known_lines(StarTables(spark, src).order_lines, as_of)
    days = write_table(lines.select("customerkey", "orderdate").distinct(), f"{out}/days")
    customers = write_table(histories(days), f"{out}/histories")
    fitted = _fitted(customers, f"{out}/groups")
    spark.createDataFrame([fitted]).coalesce(1).write.mode("overwrite").json(f"{out}/parameters")

    split = days.agg(F.date_sub(F.max("orderdate"), HORIZON)).first()[0]
    past = histories(days.where(F.col("orderdate") <= F.lit(split)), split) if split else customers
    before = forecast(past, _fitted(past, f"{out}/past_groups"))
    later = days.where(F.col("orderdate") > F.lit(split)).groupBy("customerkey").agg(F.count(F.lit(1)).alias("bought"))
    before.join(later, "customerkey", "left").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("expected_purchases").alias("expected"),
        F.coalesce(F.sum("bought"), F.lit(0)).alias("actual")).write.mode("overwrite").json(f"{out}/backtest")
    return forecast(customers, fitted)


# Python workers get the functions above with the task, so they need no copy of the package.
pickle_by_value(__name__)
