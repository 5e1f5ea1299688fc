"""Cohort building blocks: purchase days, anchor, gate and the customer profile.

The unit of every cohort analysis is a *purchase day*: one customer on one
order date. Several orders on one day, or repeated copies of a line, make one
purchase day, so "two orders" always means two distinct dates.

The plan shape every report shares::

    order lines -> purchase days -> customer profile -> cohort gate -> small aggregate
         \\-> max(orderdate) as a scalar subquery -----------^

Lines collapse to days with a map-side partial aggregate keyed on
(customerkey, orderdate), which also spreads a hot customer's lines over all
its dates. The profile then needs one exchange on customerkey; a customer's
rows there are bounded by the days in the date span, never by its line count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.money import net_revenue
from regulars.spec import CohortSpec


def _date(value: dt.date | str) -> Column:
    return F.lit(str(value)).cast("date")


def known_lines(lines: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Lines with a customer and an order date, dated on or before ``as_of``.

    The ``as_of`` bound reaches the Parquet scan as a pushed filter. There is
    deliberately no lower bound: first purchases need the whole history.
    """
    out = lines.filter(F.col("customerkey").isNotNull() & F.col("orderdate").isNotNull())
    if as_of is not None:
        out = out.filter(F.col("orderdate") <= _date(as_of))
    return out


def purchase_days(lines: DataFrame, orders: bool = False, products: bool = False, extra: tuple[Column, ...] = ()) -> DataFrame:
    """One row per (customerkey, orderdate): revenue and line count.

    ``revenue`` sums each line's revenue, skipping NULL terms (NULL if all are
    NULL); ``line_count`` counts lines, copies included. With ``orders`` the
    day's distinct order keys are counted, however many there are, and with
    ``products`` its distinct product keys, at most the catalogue's, are listed
    in ascending order. ``extra`` adds further aggregate columns of the day.
    """
    aggs = [F.sum(net_revenue()).alias("revenue"), F.count(F.lit(1)).alias("line_count")]
    if orders:
        aggs.append(F.count_distinct("orderkey").alias("order_count"))
    if products:
        aggs.append(F.array_sort(F.collect_set("productkey")).alias("products"))
    return lines.groupBy("customerkey", "orderdate").agg(*aggs, *extra)


def with_cohort(days: DataFrame) -> DataFrame:
    """Adds each customer's ``first_purchase_date`` over all history, and its ``cohort_year``."""
    first = F.min("orderdate").over(Window.partitionBy("customerkey"))
    return days.withColumn("first_purchase_date", first).withColumn("cohort_year", F.year("first_purchase_date"))


def gate_frame(anchor: DataFrame, spec: CohortSpec) -> DataFrame:
    """Adds ``gate_start`` and ``gate_end`` to a one-row anchor frame.

    Calendar months back from the anchor, clamped to the month's last day when
    the day does not exist (2024-02-29 gives 2022-02-28 and 2023-02-28).
    """
    return anchor.select(
        "anchor_date",
        F.add_months("anchor_date", -spec.max_age_months).alias("gate_start"),
        F.add_months("anchor_date", -spec.min_age_months).alias("gate_end"),
    )


def anchor_value(lines: DataFrame) -> Column:
    """The latest order date of ``lines`` as an uncorrelated scalar subquery.

    Spark evaluates it once, before the main query, from a one-column scan;
    the reports then compare against a constant instead of joining a row.
    """
    return lines.agg(F.max("orderdate")).scalar()


def latest_month_start(lines: DataFrame) -> Column:
    """Midnight (UTC) on the first day of the latest order date's month, as a scalar subquery."""
    first = F.unix_date(F.trunc(F.max("orderdate"), "month")).cast("long")
    return lines.agg(F.timestamp_seconds(first * 86_400)).scalar()


def customer_profile(days: DataFrame, window_days: int = 365, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per customer summarizing their purchase days.

    Columns: ``first_purchase_date``, ``cohort_year``, ``cohort_month``,
    ``last_purchase_date``, ``purchase_days`` (all history),
    ``orders_in_window`` and ``revenue_in_window`` (dates up to the first plus
    ``window_days``, that day included; revenue 0 when every term is NULL),
    ``order_1_revenue`` and ``order_2_revenue`` (first and second date, the
    second only inside the window), ``second_purchase_date`` and
    ``days_to_second_order`` (any time, NULL if none). Each column in
    ``carry`` is kept for the first and second date as ``<name>_1`` and
    ``<name>_2`` (the second again only inside the window).

    One window ordered by date per customer numbers the days and gives the
    first date; the aggregate that follows reuses its partitioning, so the
    whole profile costs one exchange on customerkey.
    """
    ordered = Window.partitionBy("customerkey").orderBy("orderdate")
    numbered = (days
                .withColumn("_n", F.row_number().over(ordered))
                .withColumn("_first", F.min("orderdate").over(ordered)))
    in_window = F.col("orderdate") <= F.date_add("_first", window_days)
    first = F.col("_n") == 1
    second = (F.col("_n") == 2) & in_window

    aggs = [
        F.min("orderdate").alias("first_purchase_date"),
        F.max("orderdate").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("purchase_days"),
        F.count_if(in_window).alias("orders_in_window"),
        F.coalesce(F.sum(F.when(in_window, F.col("revenue"))), F.lit(0.0)).alias("revenue_in_window"),
        F.max(F.when(first, F.col("revenue"))).alias("order_1_revenue"),
        F.max(F.when(second, F.col("revenue"))).alias("order_2_revenue"),
        F.max(F.when(F.col("_n") == 2, F.col("orderdate"))).alias("second_purchase_date"),
    ]
    for name in carry:
        aggs.append(F.first(F.when(first, F.col(name)), ignorenulls=True).alias(f"{name}_1"))
        aggs.append(F.first(F.when(second, F.col(name)), ignorenulls=True).alias(f"{name}_2"))
    return (numbered.groupBy("customerkey").agg(*aggs)
            .withColumn("cohort_year", F.year("first_purchase_date"))
            .withColumn("cohort_month", F.month("first_purchase_date"))
            .withColumn("days_to_second_order",
                        F.datediff("second_purchase_date", "first_purchase_date")))


def profile_of(lines: DataFrame, spec: CohortSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """The customer profile of raw order lines under ``spec``."""
    return customer_profile(purchase_days(known_lines(lines, spec.as_of)), spec.window_days, carry)


def in_gate(first_purchase: Column | str, anchor: Column, spec: CohortSpec) -> Column:
    """True when the first purchase lies in the inclusive gate before ``anchor``."""
    first_purchase = F.col(first_purchase) if isinstance(first_purchase, str) else first_purchase
    return first_purchase.between(F.add_months(anchor, -spec.max_age_months),
                                  F.add_months(anchor, -spec.min_age_months))


def mature_cohort(profile: DataFrame, anchor: Column, spec: CohortSpec) -> DataFrame:
    """Profiles of customers whose first purchase lies in the gate before ``anchor``."""
    return profile.filter(in_gate("first_purchase_date", anchor, spec))


def eligible_customers(profile: DataFrame, anchor: Column, spec: CohortSpec) -> DataFrame:
    """Profiles of customers acquired at least ``min_age_months`` before ``anchor``.

    These have had a full first year by the anchor; the yearly analyses use
    them with no lower bound.
    """
    return profile.filter(F.col("first_purchase_date") <= F.add_months(anchor, -spec.min_age_months))


def cohort_of(lines: DataFrame, spec: CohortSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """Mature-cohort profiles straight from raw order lines."""
    known = known_lines(lines, spec.as_of)
    profile = customer_profile(purchase_days(known), spec.window_days, carry)
    return mature_cohort(profile, anchor_value(known), spec)
