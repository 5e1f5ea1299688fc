"""Gateway building blocks: subcategory baskets of a customer's first orders.

A *gateway* is a subcategory bought on a customer's first purchase date; a
*destination* one bought on the second. Lines whose product is missing from
the catalogue are dropped before first purchases are found, while the anchor
still comes from every line. The catalogue is a fixed-size dimension (about
2,400 products at any data size), so the planner broadcasts it from its file
size and the line scan never shuffles for this join.

Baskets are arrays of distinct subcategory names per purchase day, bounded by
the number of subcategories. Names are compared exactly, trailing spaces and
case included. A NULL subcategory never enters a basket; it is carried as a
separate flag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regulars.functions.money import net_revenue
from regulars.operators.cohort import anchor_value, customer_profile, known_lines, mature_cohort, purchase_days
from regulars.spec import CohortSpec

BASKET_COLUMNS = ("subcategories", "has_null_subcategory")


def product_lines(lines: DataFrame, products: DataFrame, as_of=None) -> DataFrame:
    """Known lines with a products row, enriched with the subcategory.

    Adds ``subcategorykey``, ``subcategoryname`` (as stored), ``net_revenue``
    and ``first_purchase_date``, the customer's earliest date among these
    lines only.

    The first date comes from a per-customer aggregate joined back on the key,
    not from a window over lines: a window cannot split one customer's lines,
    while adaptive execution splits a skewed join partition (the reseller
    account holds about a tenth of all lines).
    """
    enriched = (known_lines(lines, as_of)
                .join(products.select("productkey", "subcategorykey", "subcategoryname"), "productkey")
                .withColumn("net_revenue", net_revenue()))
    firsts = enriched.groupBy("customerkey").agg(F.min("orderdate").alias("first_purchase_date"))
    return enriched.join(firsts, "customerkey").select(
        "orderkey", "linenumber", "customerkey", "orderdate", "productkey", "subcategorykey",
        "subcategoryname", "net_revenue", "first_purchase_date")


def basket_days(lines: DataFrame, products: DataFrame, as_of=None, column: str = "subcategoryname",
                extra: tuple = ()) -> DataFrame:
    """Purchase days over lines with a product row, with the day's basket.

    ``subcategories`` holds the day's distinct non-NULL values of ``column``
    in binary order; ``has_null_subcategory`` tells whether a line had NULL.
    ``extra`` adds further aggregate columns of the day.
    """
    return with_column(known_lines(lines, as_of), products, column).groupBy("customerkey", "orderdate").agg(
        F.sum(net_revenue()).alias("revenue"),
        F.count(F.lit(1)).alias("line_count"),
        *day_basket(column),
        *extra,
    )


def day_basket(column: str) -> tuple[Column, Column]:
    """The aggregates ``BASKET_COLUMNS`` of a day's lines."""
    return (F.array_sort(F.collect_set(column)).alias("subcategories"),
            F.bool_or(F.col(column).isNull()).alias("has_null_subcategory"))


def with_column(known: DataFrame, products: DataFrame, column: str) -> DataFrame:
    """Lines with a product row, with the product's ``column``."""
    return known.join(products.select(*{"productkey", column}), "productkey")


def gateway_profiles(lines: DataFrame, products: DataFrame, spec: CohortSpec, cohort_only: bool = True,
                     column: str | None = None) -> DataFrame:
    """Mature-cohort profiles built from lines with a product row.

    With ``cohort_only`` false every customer's profile is returned. With
    ``column`` the profiles carry the first two days' baskets of its values.
    """
    known = known_lines(lines, spec.as_of)
    sold = with_column(known, products, column or "productkey")
    days = purchase_days(sold, extra=day_basket(column) if column else ())
    profile = customer_profile(days, spec.window_days, carry=BASKET_COLUMNS if column else ())
    return mature_cohort(profile, anchor_value(known), spec) if cohort_only else profile


def in_cohort_dates(lines: DataFrame, spec: CohortSpec) -> DataFrame:
    """The lines dated from the cohort's first possible purchase to the last day of its last member's first year.

    Both ends are constants by the time the lines are read, so the filter reaches the scan.
    """
    latest = F.max("orderdate")
    start = lines.agg(F.add_months(latest, -spec.max_age_months)).scalar()
    end = lines.agg(F.date_add(F.add_months(latest, -spec.min_age_months), spec.window_days)).scalar()
    return lines.filter((F.col("orderdate") >= start) & (F.col("orderdate") <= end))


def gateway_cohort(lines: DataFrame, products: DataFrame, spec: CohortSpec,
                   column: str = "subcategoryname", cohort_only: bool = True) -> DataFrame:
    """``gateway_profiles`` with the baskets of each customer's first orders.

    Adds ``subcategories_1`` and ``has_null_subcategory_1`` for the first
    purchase date and the same with ``_2`` for the second in-window date.

    First purchases need the whole history, but only as purchase days. Baskets
    come from the lines of the cohort's own dates, each product group of a
    customer's day once, joined to the first two of those days. When every
    customer is wanted, most days are among those two, so each day brings its
    basket along and the lines are read and moved once.
    """
    if not cohort_only:
        everyone = gateway_profiles(lines, products, spec, cohort_only, column)
        baskets = [f"{c}_{n}" for n in (1, 2) for c in BASKET_COLUMNS]
        return everyone.select(*[c for c in everyone.columns if c not in baskets], *baskets)
    chosen = gateway_profiles(lines, products, spec)
    sold = with_column(in_cohort_dates(known_lines(lines, spec.as_of), spec), products, column)
    bought = sold.select("customerkey", "orderdate", column).distinct()
    returned = F.col("orders_in_window") >= 2
    dates = F.array("first_purchase_date", F.when(returned, F.col("second_purchase_date")))
    days = chosen.withColumn("orderdate", F.explode(dates))
    first = F.col("orderdate") == F.col("first_purchase_date")
    baskets = []
    for n, day in ((1, first), (2, ~first)):
        baskets += [F.array_sort(F.collect_set(F.when(day, F.col(column)))).alias(f"subcategories_{n}"),
                    F.bool_or(day & F.col(column).isNull()).alias(f"has_null_subcategory_{n}")]
    # One column each, so that a report reads only the lines' columns that it needs.
    profile = [F.first(c).alias(c) for c in chosen.columns if c != "customerkey"]
    found = bought.join(days, ["customerkey", "orderdate"]).groupBy("customerkey").agg(*profile, *baskets)
    second = [F.when(returned, F.col(c)).alias(c) for c in ("subcategories_2", "has_null_subcategory_2")]
    return found.select(*chosen.columns, "subcategories_1", "has_null_subcategory_1", *second)


def destinations(basket: str = "subcategories_2", has_null: str = "has_null_subcategory_2"):
    """The second-order basket with NULL appended when a line had no subcategory."""
    return F.when(F.col(has_null), F.concat(F.col(basket), F.array(F.lit(None).cast("string")))) \
        .otherwise(F.col(basket))


def order_transitions(cohort: DataFrame) -> DataFrame:
    """One row per retained customer and (gateway, destination) pair.

    Pairs come from two ``explode``s on the customer's own row, never from a
    self-join: the output is the product of two baskets of one customer,
    each bounded by the number of subcategories.
    """
    return (cohort.filter(F.col("orders_in_window") >= 2)
            .select("customerkey",
                    F.explode("subcategories_1").alias("gateway"),
                    destinations().alias("_dest"),
                    (F.col("orders_in_window") >= 3).alias("reached_3plus"))
            .select("customerkey", "gateway", F.explode("_dest").alias("destination"), "reached_3plus"))
