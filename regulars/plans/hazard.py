"""Which traits of a first purchase bring customers back sooner, each with the others held equal.

A proportional-hazards (Cox) regression: on every day, a customer's chance to return is
their country's own chance for that day times exp(weights * traits). Customers without a
return count for as long as they have been followed.

The regression needs sums over everyone still waiting on a day ("at risk"). One
aggregate adds up customers by country and day, a table as large as the countries'
days, whose running totals give each day's sums. What a customer adds to the curvature
depends only on their own traits and the hazard up to their last day, so a second
aggregate adds that up within tasks. Each of Newton's steps takes these two passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.money import net_revenue
from regulars.operators.cohort import anchor_value, customer_profile, known_lines
from regulars.operators.dimensions import latest_version
from regulars.session import pickle_by_value
from regulars.sources.sinks import output_dir, write_table
from regulars.sources.tables import StarTables
from regulars.spec import ONLINE_STORE

WINDOW = 365
#: Traits besides the subcategories, which come before them.
OTHER_TRAITS = ("online", "discount", "order_value")
STEPS, ENOUGH = 50, 1e-10
BLOCK = 8192

Batches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


def followed_customers(lines: DataFrame, products: DataFrame, shoppers: DataFrame, window_days: int = WINDOW) -> DataFrame:
    """Per customer: country, days followed, whether they returned on the last of these, and the first day's traits.

    ``subcategories`` lists the names bought on the first day; ``online`` and ``discount`` are
    0 or 1, ``order_value`` is the logarithm of the day's revenue, 0 below 1.
    """
    known = known_lines(lines).join(products.select("productkey", "subcategoryname"), "productkey", "left")
    days = known.groupBy("customerkey", "orderdate").agg(
        F.collect_set("subcategoryname").alias("subcategories"),
        F.max((F.col("storekey") == ONLINE_STORE).cast("int")).alias("online"),
        F.max((F.col("netprice") < F.col("unitprice")).cast("int")).alias("discount"),
        F.sum(net_revenue()).alias("revenue"))
    profile = customer_profile(days, window_days, carry=("subcategories", "online", "discount"))
    gap = F.col("days_to_second_order")
    age = F.datediff(anchor_value(known_lines(lines)), "first_purchase_date")
    country = latest_version(shoppers).select("customerkey", F.col("countryfull").alias("country"))
    return profile.join(country, "customerkey", "left").select(
        "customerkey", "country", F.least(gap, age, F.lit(window_days)).alias("days"),
        F.coalesce(gap <= window_days, F.lit(False)).alias("returned"), F.col("subcategories_1").alias("subcategories"),
        F.col("online_1").cast("double").alias("online"), F.col("discount_1").cast("double").alias("discount"),
        F.log(F.greatest(F.coalesce("order_1_revenue", F.lit(1.0)), F.lit(1.0))).alias("order_value"))


def _numbered(column: str, names: list[str]) -> Column:
    """Place of a column's value among ``names``, from 1 on; 0 for NULL."""
    return F.coalesce(F.array_position(F.lit(names).cast("array<string>"), F.col(column)), F.lit(0)).cast("int")


class Regression:
    """The sums over all customers that one step of the fit needs.

    ``table`` has country and subcategories as numbers; there are ``countries`` and ``traits`` of them.
    """

    def __init__(self, table: DataFrame, countries: int, traits: int):
        self.table, self.countries, self.traits = table, countries, traits

    def _collect(self, key: list[str], width: int, sums: Callable[[Batches], tuple[np.ndarray, ...]]) -> np.ndarray:
        """What ``sums`` gives for the batches of each task (integer keys, then rows of ``width`` values), added up by key."""
        values, traits = [f"v{i}" for i in range(width)], self.traits

        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            *keys, rows = sums(_blocks(batches, traits))
            yield pa.RecordBatch.from_arrays([*map(pa.array, keys), *map(pa.array, rows.T.copy())], [*key, *values])

        schema = ", ".join([*(f"{k} long" for k in key), *(f"{v} double" for v in values)])
        found = self.table.mapInArrow(each, schema).groupBy(*key).agg(*(F.sum(v).alias(v) for v in values))
        return found.toPandas().to_numpy(np.float64).reshape(-1, len(key) + width)

    def totals(self) -> np.ndarray:
        """For each trait: customers who have it, those of them who returned, and its sum over all who returned."""
        traits = self.traits

        def sums(blocks: Batches) -> tuple[np.ndarray, ...]:
            total = np.zeros((traits, 3))
            for x, _, _, returned in blocks:
                total += np.stack([(x > 0).sum(0), (x[returned] > 0).sum(0), x[returned].sum(0)], 1)
            return np.arange(traits), total

        found = self._collect(["trait"], 3, sums)
        return found[found[:, 0].argsort(), 1:]

    def by_day(self, weights: np.ndarray) -> np.ndarray:
        """By country and last day followed: returned customers, summed risk, and risk times each trait."""
        shape = (self.countries, WINDOW + 1, self.traits + 2)

        def sums(blocks: Batches) -> tuple[np.ndarray, ...]:
            total = np.zeros(shape)
            for x, country, day, returned in blocks:
                risk = np.exp(x @ weights)
                np.add.at(total, (country, day), np.c_[returned, risk, risk[:, None] * x])
            country, day = np.nonzero(total[:, :, 1])
            return country, day, total[country, day]

        found, total = self._collect(["country", "day"], shape[2], sums), np.zeros(shape)
        total[found[:, 0].astype(int), found[:, 1].astype(int)] = found[:, 2:]
        return total

    def products(self, weights: np.ndarray, hazard: np.ndarray) -> np.ndarray:
        """Sum over customers of the risk that they have gone through times the products of their traits."""
        traits = self.traits

        def sums(blocks: Batches) -> tuple[np.ndarray, ...]:
            total = np.zeros((traits, traits))
            for x, country, day, _ in blocks:
                total += (x * (np.exp(x @ weights) * hazard[country, day])[:, None]).T @ x
            return np.arange(traits), total

        found = self._collect(["trait"], traits, sums)
        return found[found[:, 0].argsort(), 1:]


def _blocks(batches: Iterator[pa.RecordBatch], traits: int) -> Batches:
    """Traits (a row for each customer), country, day and returned of blocks of customers."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK):
            part = batch.slice(at, BLOCK)
            x = np.zeros((len(part), traits))
            names = part["subcategories"]
            x[np.repeat(np.arange(len(part)), names.value_lengths().to_numpy()), names.flatten().to_numpy() - 1] = 1
            for i, trait in enumerate(OTHER_TRAITS, traits - len(OTHER_TRAITS)):
                x[:, i] = part[trait].to_numpy()
            yield x, part["country"].to_numpy(), part["days"].to_numpy(), part["returned"].to_numpy(zero_copy_only=False)


def fit(regression: Regression, returned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights of greatest likelihood, less half the sum of their squares, and their standard errors.

    ``returned`` has each trait's sum over the customers who returned.
    """

    def at(weights: np.ndarray) -> tuple[float, np.ndarray, Callable[[], np.ndarray]]:
        own = regression.by_day(weights)
        events, waiting = own[:, :, 0], own[:, ::-1, 1:].cumsum(1)[:, ::-1]  # all who are followed at least so long
        risk = np.where(events > 0, waiting[:, :, 0], 1)
        hazard = (events / risk).cumsum(1)
        value = returned @ weights - (events * np.log(risk)).sum() - weights @ weights / 2
        slope = returned - np.einsum("cd,cdt->t", hazard, own[:, :, 2:]) - weights

        def curvature() -> np.ndarray:
            mean = waiting[:, :, 1:] / risk[:, :, None]
            return regression.products(weights, hazard) - np.einsum("cd,cdi,cdj->ij", events, mean, mean, optimize=True) + np.eye(len(weights))

        return value, slope, curvature

    weights = np.zeros(regression.traits)
    value, slope, curvature = at(weights)
    for _ in range(STEPS):
        bent = curvature()
        step = np.linalg.solve(bent, slope)
        if slope @ step < ENOUGH:
            break
        while (found := at(weights + step))[0] < value and slope @ step >= ENOUGH:
            step /= 2
        weights = weights + step
        value, slope, curvature = found
    return weights, np.sqrt(np.diag(np.linalg.inv(bent)))


def return_hazard_factors(spark: SparkSession, src: str, dest: str | None = None) -> DataFrame:
    """How each trait of a first purchase changes the daily chance to return, with 95 % confidence limits."""
    t, out = StarTables(spark, src), output_dir(spark, "return_hazard", dest)
    followed = write_table(followed_customers(t.order_lines, t.products, t.shoppers), f"{out}/followed")
    # Both lists are as long as the catalogue's and the world's.
    names = sorted(r[0] for r in followed.select(F.explode("subcategories")).distinct().collect())
    countries = sorted(r[0] for r in followed.select("country").distinct().dropna().collect())
    numbered = followed.withColumn("country", _numbered("country", countries)).withColumn(
        "subcategories", F.transform("subcategories", lambda name: F.array_position(F.lit(names).cast("array<string>"), name).cast("int")))
    table = write_table(numbered.select("country", "days", "returned", "subcategories", *OTHER_TRAITS), f"{out}/numbered")
    regression = Regression(table, len(countries) + 1, len(names) + len(OTHER_TRAITS))
    customers, returned, sums = regression.totals().T
    weights, errors = fit(regression, sums)
    labels = [("subcategory", name) for name in names] + [(kind, "") for kind in OTHER_TRAITS]
    ratios = np.exp([weights, weights - 1.96 * errors, weights + 1.96 * errors]).T.tolist()
    rows = [(*label, int(n), int(k), *ratio) for label, n, k, ratio in zip(labels, customers, returned, ratios) if n]
    return spark.createDataFrame(
        rows, "kind string, trait string, customers long, returned long, hazard_ratio double, low double, high double").orderBy("kind", "trait")


# Python workers get the functions above with the task, so they need no copy of the package.
pickle_by_value(__name__)
