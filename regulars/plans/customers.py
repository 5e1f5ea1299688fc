"""Customer-level building blocks: lines, purchase days, profiles and the cohort.

These expose the intermediate tables the reports are built from, so that
audiences, dashboards and joins can start from the same definitions. Every
function takes ``(spark, src)`` plus keyword parameters and returns a lazy
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.functions.labels import cadence_bucket, frequency_bucket, retention_segment
from regulars.functions.money import net_revenue
from regulars.operators import cohort as C
from regulars.operators.dimensions import customer_demographics as demographics_of
from regulars.sources.tables import StarTables
from regulars.spec import CohortSpec, resolve_spec


def net_revenue_lines(spark: SparkSession, src: str) -> DataFrame:
    """Every order line occurrence with its revenue in dollars; copies and NULL keys kept."""
    lines = StarTables(spark, src).order_lines
    return lines.select("orderkey", "linenumber", "customerkey", "orderdate",
                        net_revenue().alias("net_revenue"))


def purchase_days(spark: SparkSession, src: str) -> DataFrame:
    """One row per customer and purchase date: revenue, lines, orders and products."""
    lines = C.known_lines(StarTables(spark, src).order_lines)
    return C.purchase_days(lines, orders=True, products=True)


def customer_demographics(spark: SparkSession, src: str) -> DataFrame:
    """Display name, age and country of every buyer, buyers without a record included."""
    t = StarTables(spark, src)
    buyers = t.order_lines.filter(F.col("customerkey").isNotNull())
    return demographics_of(buyers, t.shoppers)


def first_purchase_cohort(spark: SparkSession, src: str) -> DataFrame:
    """Each customer's first and last purchase date, acquisition year and month, and purchase days."""
    days = C.purchase_days(C.known_lines(StarTables(spark, src).order_lines))
    return (days.groupBy("customerkey")
            .agg(F.min("orderdate").alias("first_purchase_date"),
                 F.max("orderdate").alias("last_purchase_date"),
                 F.count(F.lit(1)).alias("purchase_days"))
            .select("customerkey", "first_purchase_date",
                    F.year("first_purchase_date").alias("cohort_year"),
                    F.month("first_purchase_date").alias("cohort_month"),
                    "last_purchase_date", "purchase_days"))


def anchor_date(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """The latest order date on or before ``as_of`` and the cohort gate around it.

    Lines without a customer still date the data here. With no dated line the
    single row holds NULLs.
    """
    spec = resolve_spec(as_of, spec)
    lines = StarTables(spark, src).order_lines.filter(F.col("orderdate").isNotNull())
    if spec.as_of is not None:
        lines = lines.filter(F.col("orderdate") <= F.lit(str(spec.as_of)).cast("date"))
    return C.gate_frame(lines.agg(F.max("orderdate").alias("anchor_date")), spec)


def mature_cohort_members(spark: SparkSession, src: str, as_of=None, min_age_months: int | None = None,
                          max_age_months: int | None = None, spec: CohortSpec | None = None) -> DataFrame:
    """Customers whose first purchase lies 24 to 12 months before the anchor."""
    spec = resolve_spec(as_of, spec, min_age_months=min_age_months, max_age_months=max_age_months)
    known = C.known_lines(StarTables(spark, src).order_lines, spec.as_of)
    anchor = C.anchor_value(known)
    firsts = known.groupBy("customerkey").agg(F.min("orderdate").alias("first_purchase_date"))
    return (firsts.filter(C.in_gate("first_purchase_date", anchor, spec))
            .select("customerkey", "first_purchase_date",
                    F.datediff(anchor, "first_purchase_date").alias("days_before_anchor")))


def activation_window_days(spark: SparkSession, src: str, window_days: int = 365) -> DataFrame:
    """Each customer's purchase dates within their first year, numbered, with revenue."""
    days = C.purchase_days(C.known_lines(StarTables(spark, src).order_lines))
    ordered = Window.partitionBy("customerkey").orderBy("orderdate")
    numbered = (days
                .withColumn("day_offset", F.datediff("orderdate", F.min("orderdate").over(ordered)))
                .withColumn("order_number", F.row_number().over(ordered)))
    return (numbered.filter(F.col("day_offset") <= window_days)
            .select("customerkey", "orderdate", "day_offset", "order_number", "revenue"))


def customer_profile(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """One row per customer: first-year orders and revenue, first two order values, time to return."""
    profile = C.profile_of(StarTables(spark, src).order_lines, resolve_spec(as_of, spec))
    return profile.select("customerkey", "first_purchase_date", "cohort_year", "orders_in_window",
                          "revenue_in_window", "order_1_revenue", "order_2_revenue", "days_to_second_order")


def customer_segment_labels(spark: SparkSession, src: str, as_of=None,
                            spec: CohortSpec | None = None) -> DataFrame:
    """Segment and order-frequency labels of every mature-cohort customer."""
    cohort = C.cohort_of(StarTables(spark, src).order_lines, resolve_spec(as_of, spec))
    return cohort.select("customerkey", "orders_in_window",
                         retention_segment("orders_in_window").alias("customer_segment"),
                         frequency_bucket("orders_in_window").alias("order_frequency_bucket"))


def order_sequence(spark: SparkSession, src: str) -> DataFrame:
    """Each customer's purchase dates over all history, numbered, with the gap since the last."""
    days = C.purchase_days(C.known_lines(StarTables(spark, src).order_lines))
    ordered = Window.partitionBy("customerkey").orderBy("orderdate")
    return days.select(
        "customerkey", "orderdate",
        F.row_number().over(ordered).alias("order_number"),
        F.datediff("orderdate", F.lag("orderdate").over(ordered)).alias("days_since_previous"),
        "line_count")


def time_to_second_order(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Second purchase date, days to it and cadence bucket of each returning cohort customer."""
    cohort = C.cohort_of(StarTables(spark, src).order_lines, resolve_spec(as_of, spec))
    return (cohort.filter(F.col("second_purchase_date").isNotNull())
            .select("customerkey", "second_purchase_date",
                    F.col("days_to_second_order").alias("days_to_second"),
                    cadence_bucket("days_to_second_order").alias("return_window_bucket")))


def top_customers_by_value(spark: SparkSession, src: str, k: int = 100) -> DataFrame:
    """The ``k`` customers with the highest lifetime revenue.

    ``orderBy(...).limit(k)`` plans a per-partition top-k merged on one task,
    so only ``k`` rows per partition travel; no full sort of all customers.
    """
    days = C.purchase_days(C.known_lines(StarTables(spark, src).order_lines))
    per_customer = days.groupBy("customerkey").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("lifetime_revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.min("orderdate").alias("first_purchase_date"),
        F.max("orderdate").alias("last_purchase_date"))
    top = per_customer.orderBy(F.desc("lifetime_revenue"), "customerkey").limit(k)
    ranked = Window.orderBy(F.desc("lifetime_revenue"), "customerkey")
    return top.select(F.row_number().over(ranked).alias("value_rank"), "customerkey", "lifetime_revenue",
                      "orders", "first_purchase_date", "last_purchase_date").orderBy("value_rank")
