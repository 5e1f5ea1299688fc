"""Sequences of subcategories that many customers follow from order to order.

Every path is grown from shorter ones: a path can only be frequent if it stays so without
any one of its names. Each pass over the customers counts who follows the paths of the next
length for which that holds. Where a customer's earliest way through a path ends is all that
the next step needs to know, so a walk looks up one day for each step, for many customers at
once. Only counts leave the tasks. Passes end when no longer path can be frequent.

What goes to all tasks is the tree of these paths. Its size depends on how much customers
have in common and on the thresholds, not on the number of customers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.operators.cohort import known_lines
from regulars.session import pickle_by_value
from regulars.sources.sinks import output_dir, write_table
from regulars.sources.tables import StarTables

#: Purchases of customers who are walked together, at most; fewer where that many would have more next steps than LOOKUPS.
TOGETHER, LOOKUPS = 100_000, 4_000_000


def bought_by_customer(lines: DataFrame, products: DataFrame, names: list[str]) -> DataFrame:
    """One row per customer: ``bought``, the day and place in ``names`` of each subcategory on each day, once, and the number of ``days``."""
    place = F.array_position(F.lit(names).cast("array<string>"), F.col("subcategoryname")) - 1
    days = known_lines(lines).join(products.select("productkey", "subcategoryname").dropna(), "productkey").select(
        "customerkey", F.datediff("orderdate", F.lit("1900-01-01").cast("date")).alias("day"), place.cast("int").alias("name")).distinct()
    return days.groupBy("customerkey").agg(F.collect_list(F.struct("day", "name")).alias("bought")).select(
        "bought", F.size(F.array_distinct("bought.day")).alias("days"))


def _next_days(who: np.ndarray, day: np.ndarray, name: np.ndarray, customers: int, names: int) -> tuple[np.ndarray, np.ndarray]:
    """Each customer's starting place, and for each name (row) and place (column) the place of the customer's next day with it, or -1.

    Places are numbered customer by customer: one to start from, then one for each day with a purchase.
    """
    first, days = day.min(), int(day.max()) - int(day.min()) + 2
    places, at = np.unique(np.r_[np.arange(customers) * days, who * days + (day - first) + 1], return_inverse=True)
    starts, at, end = at[:customers], at[customers:], len(places)
    found = np.full((names, end + 1), end, np.int32)
    found[name, at] = at
    later = np.minimum.accumulate(found[:, ::-1], axis=1)[:, -2::-1]
    ends = np.r_[starts[1:], end]
    return starts, np.where(later < np.repeat(ends, ends - starts), later, -1)


def _walk(later: np.ndarray, at: np.ndarray, tree: dict, counts: np.ndarray) -> None:
    """Add to ``counts`` how many of the customers who are ``at`` these places go on along each path of ``tree``."""
    for name, longer in tree.items():
        then = later[name].take(at)
        then = then[then >= 0]
        if not isinstance(longer, dict):
            counts[longer] += len(then)
        elif len(then):
            _walk(later, then, longer, counts)


def followers(bought: DataFrame, paths: list[tuple[int, ...]], names: int) -> list[int]:
    """How many customers follow each of ``paths``, which are of one length."""
    tree: dict = {}
    for number, path in enumerate(paths):
        node = tree
        for name in path[:-1]:
            node = node.setdefault(name, {})
        node[path[-1]] = number
    sent, number_of_paths = bought.sparkSession.sparkContext.broadcast(tree), len(paths)
    together = min(TOGETHER, max(1, LOOKUPS // names))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(number_of_paths, np.int64)
        for batch in batches:
            lists = batch["bought"]
            ends = lists.offsets.to_numpy()
            cuts = np.r_[0, np.flatnonzero(np.diff(ends // together)) + 1, len(lists)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                values = lists.slice(a, b - a).flatten()
                if len(values):
                    who = np.repeat(np.arange(b - a), np.diff(ends[a : b + 1]))
                    starts, later = _next_days(who, values.field("day").to_numpy(), values.field("name").to_numpy(), b - a, names)
                    _walk(later, starts, sent.value, counts)
        path = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(path), pa.array(counts[path])], ["path", "n"])

    # Whoever has fewer days than the paths have names can't follow any.
    able = bought.filter(F.col("days") >= len(paths[0])).select("bought")
    found = dict(map(tuple, able.mapInArrow(each, "path long, n long").groupBy("path").agg(F.sum("n")).collect()))
    return [found.get(number, 0) for number in range(number_of_paths)]


def longer_paths(frequent: dict[tuple[int, ...], int]) -> list[tuple[int, ...]]:
    """The paths with one name more that can be frequent, given all ``frequent`` paths of one length."""
    last = defaultdict(list)
    for path in frequent:
        last[path[:-1]].append(path[-1])
    longer = ((*path, name) for path in frequent for name in last[path[1:]])
    return [path for path in longer if all(path[:i] + path[i + 1 :] in frequent for i in range(1, len(path) - 1))]


def frequent_paths(bought: DataFrame, names: list[str], least: int) -> list[tuple[list[str], int, int]]:
    """Every path of two and more names that at least ``least`` customers follow: its names, those customers, and those of the path without its last name."""
    buyers = bought.select(F.explode(F.array_distinct("bought.name")).alias("name")).groupBy("name").count().collect()
    found, frequent = [], {(name,): n for name, n in sorted(map(tuple, buyers)) if n >= least}
    while paths := longer_paths(frequent):
        counts = {path: n for path, n in zip(paths, followers(bought, paths, len(names))) if n >= least}
        found += [([names[name] for name in path], n, frequent[path[:-1]]) for path, n in counts.items()]
        frequent = counts
    return found


def frequent_purchase_paths(spark: SparkSession, src: str, min_share: float = 0.01, min_customers: int = 5,
                            dest: str | None = None) -> DataFrame:
    """Paths of two and more subcategories with the customers who follow them, and how many of those who get so far take the last step.

    A customer follows a path who bought its names in that order, each on a later day than
    the one before, whatever they bought in between. A path needs ``min_customers`` and
    ``min_share`` of all customers who bought any subcategory.
    """
    t = StarTables(spark, src)
    names = sorted(r[0] for r in t.products.select("subcategoryname").dropna().distinct().collect())
    bought = write_table(bought_by_customer(t.order_lines, t.products, names), output_dir(spark, "purchase_paths", dest))
    share = Fraction(str(min_share)) * bought.count()
    paths = frequent_paths(bought, names, max(min_customers, -(-share.numerator // share.denominator), 1)) if names else []
    rows = [(path, len(path), n, 100.0 * n / before) for path, n, before in paths]
    return spark.createDataFrame(rows, "path array<string>, steps int, customers long, continuation_pct double").orderBy(
        "steps", F.desc("customers"), "path")


# Python workers get the functions above with the task, so they need no copy of the package.
pickle_by_value(__name__)
