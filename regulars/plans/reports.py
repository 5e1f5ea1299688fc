"""The base view and the six cohort reports.

Each report has a DataFrame-level builder (``*_report``) that takes the
mature cohort's profiles, and a job function taking ``(spark, src)`` that
scans the star tables in ``src`` and runs it. Every report ends in an
aggregate of at most a few dozen rows, so the windows that compute shares
over "all rows" run on those few aggregated rows, never on customers or lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.functions.labels import cadence_bucket, frequency_bucket, months_covered, retention_segment
from regulars.functions.money import pct, pct_units, ratio, share, units_to_double
from regulars.operators.cohort import (
    anchor_value,
    cohort_of,
    customer_profile,
    eligible_customers,
    known_lines,
    purchase_days,
    with_cohort,
)
from regulars.operators.dimensions import with_display_details
from regulars.operators.gateway import destinations, gateway_cohort
from regulars.sources.tables import StarTables, register_view
from regulars.spec import CohortSpec, resolve_spec


def _all_rows() -> Window:
    """A window over every row; used only on a handful of aggregated rows."""
    return Window.partitionBy()


# ---------------------------------------------------------------------------
# Base view: revenue per customer and purchase date, with demographics.


def cohort_analysis_view(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Revenue per customer and purchase date with name, age, country and cohort.

    Lines collapse to purchase days before the dimension join, so the join
    carries one row per day instead of one per line, and only the three
    display columns of the dimension travel. ``num_orders`` counts lines.
    """
    days = with_cohort(purchase_days(known_lines(lines)))
    return with_display_details(days, shoppers).select(
        "customerkey",
        "orderdate",
        F.col("revenue").alias("total_net_revenue"),
        F.col("line_count").alias("num_orders"),
        "full_name",
        "age",
        "countryfull",
        "first_purchase_date",
        "cohort_year",
    )


def cohort_analysis(spark: SparkSession, src: str, view_name: str = "cohort_analysis") -> DataFrame:
    """The shared base view, registered under ``view_name`` for SQL users."""
    t = StarTables(spark, src)
    return register_view(cohort_analysis_view(t.order_lines, t.shoppers), view_name)


# ---------------------------------------------------------------------------
# Retention and lifetime value by segment, and by order frequency.


def share_of_total(measure: str, places: int = 1, exact: bool = True):
    """Each group's percentage of the total ``measure`` over all (aggregated) rows.

    ``exact`` counts use integer rounding; money uses decimal rounding.
    """
    total = F.sum(measure).over(_all_rows())
    return pct(measure, total, places) if exact else share(measure, total, places)


def ltv_multiplier(average: str, order_by: str):
    """Each row's unrounded ``average`` over the first row's (in ``order_by`` order), 2 places."""
    return ratio(average, F.first(average).over(Window.orderBy(order_by)), 2)


def lift_vs_baseline(rate_units, baseline_units):
    """Rate minus baseline in points, both already rounded to 2 places, in exact units."""
    return units_to_double(rate_units - baseline_units, 2)


def _segment_table(cohort: DataFrame, label, name: str) -> DataFrame:
    grouped = cohort.groupBy(label.alias(name)).agg(
        F.count(F.lit(1)).alias("total_customer_count"),
        F.sum("revenue_in_window").alias("total_segment_revenue"),
    )
    return grouped.select(
        name,
        "total_customer_count",
        share_of_total("total_customer_count").alias("customer_share_pct"),
        "total_segment_revenue",
        share_of_total("total_segment_revenue", exact=False).alias("revenue_share_pct"),
        (F.col("total_segment_revenue") / F.col("total_customer_count")).alias("_avg"),
    )


def retention_ltv_report(cohort: DataFrame) -> DataFrame:
    """Churned against retained: counts, revenue shares, first-year value and multiplier.

    The multiplier divides each segment's unrounded mean by the mean of the
    alphabetically first segment present (churned, when there is one).
    """
    return (_segment_table(cohort, retention_segment("orders_in_window"), "customer_segment")
            .select("customer_segment", "total_customer_count", "customer_share_pct",
                    "total_segment_revenue", "revenue_share_pct",
                    F.round("_avg", 2).alias("avg_ltv"),
                    ltv_multiplier("_avg", "customer_segment").alias("ltv_multiplier"))
            .orderBy("customer_segment"))


def retention_ltv(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Retention and first-year value of the mature cohort, churned against retained."""
    return retention_ltv_report(cohort_of(StarTables(spark, src).order_lines, resolve_spec(as_of, spec)))


def order_frequency_report(cohort: DataFrame) -> DataFrame:
    """Customers and first-year revenue by one, two, or three or more orders."""
    return (_segment_table(cohort, frequency_bucket("orders_in_window"), "order_frequency_bucket")
            .drop("_avg").orderBy("order_frequency_bucket"))


def order_frequency(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Mature-cohort customers and first-year revenue by first-year order count."""
    return order_frequency_report(cohort_of(StarTables(spark, src).order_lines, resolve_spec(as_of, spec)))


# ---------------------------------------------------------------------------
# Return cadence: days to the second purchase, with no first-year cut.


def return_cadence_report(cohort: DataFrame) -> DataFrame:
    """Histogram of days from first to second purchase among returning customers.

    One aggregate gives every bucket and, as the NULL bucket, the customers
    who never returned; the shares' denominators are window sums over those
    at most six rows.
    """
    grouped = cohort.groupBy(cadence_bucket("days_to_second_order").alias("return_window_bucket")).agg(
        F.count(F.lit(1)).alias("repeat_customer_count"))
    cohort_size = F.sum("repeat_customer_count").over(_all_rows())
    returners = F.sum(F.when(F.col("return_window_bucket").isNotNull(),
                             F.col("repeat_customer_count"))).over(_all_rows())
    return (grouped.select(
                "return_window_bucket",
                "repeat_customer_count",
                pct("repeat_customer_count", returners, 1).alias("repeat_buyer_share_pct"),
                pct("repeat_customer_count", cohort_size, 1).alias("cohort_conversion_pct"))
            .filter(F.col("return_window_bucket").isNotNull())
            .orderBy("return_window_bucket"))


def return_cadence(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """How soon mature-cohort customers come back for a second purchase."""
    return return_cadence_report(cohort_of(StarTables(spark, src).order_lines, resolve_spec(as_of, spec)))


# ---------------------------------------------------------------------------
# Yearly retention and order values.


def cohort_years(eligible: DataFrame) -> DataFrame:
    """Per acquisition year of eligible customers: coverage, counts and order-value sums.

    Months covered are a 12-bit mask OR-ed together per year, which replaces a
    distinct count (and the row-doubling ``Expand`` it plans) with a plain
    partial aggregate.
    """
    retained = F.col("orders_in_window") >= 2
    return eligible.groupBy("cohort_year").agg(
        months_covered("cohort_month").alias("months_covered"),
        F.count(F.lit(1)).alias("acquired"),
        F.count_if(F.col("orders_in_window") == 1).alias("churned"),
        F.count_if(retained).alias("retained"),
        F.coalesce(F.sum(F.when(retained, F.col("order_1_revenue"))), F.lit(0.0)).alias("order_1_sum"),
        F.coalesce(F.sum(F.when(retained, F.col("order_2_revenue"))), F.lit(0.0)).alias("order_2_sum"),
    )


def eligible_of(lines: DataFrame, spec: CohortSpec) -> DataFrame:
    """Profiles of customers acquired at least ``min_age_months`` before the anchor."""
    known = known_lines(lines, spec.as_of)
    profile = customer_profile(purchase_days(known), spec.window_days)
    return eligible_customers(profile, anchor_value(known), spec)


def yearly_retention_aov_report(eligible: DataFrame) -> DataFrame:
    """Per complete acquisition year with a retained customer: retention and order values."""
    return (cohort_years(eligible)
            .filter((F.col("months_covered") == 12) & (F.col("retained") > 0))
            .select(
                F.col("cohort_year").cast("int"),
                F.col("acquired").alias("total_acquired_customers"),
                F.col("churned").alias("churned_customer_count"),
                F.col("retained").alias("retained_customer_count"),
                pct("retained", "acquired", 2).alias("retention_rate_pct"),
                ratio("order_1_sum", "retained", 2).alias("retained_order_1_aov"),
                ratio("order_2_sum", "retained", 2).alias("retained_order_2_aov"))
            .orderBy("cohort_year"))


def yearly_retention_aov(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Retention rate and first/second order values per complete acquisition year."""
    return yearly_retention_aov_report(eligible_of(StarTables(spark, src).order_lines, resolve_spec(as_of, spec)))


# ---------------------------------------------------------------------------
# Gateways: retention by first-order subcategory, and first-to-second transitions.


def gateway_table(cohort: DataFrame, basket: str = "subcategories_1", name: str = "subcategoryname",
                  key_type: str = "string") -> DataFrame:
    """Acquired and retained customers per gateway, with the cohort-wide row.

    Each customer's first-day basket is exploded together with one NULL entry;
    grouping by name then yields every gateway and, under NULL, the whole
    cohort with each customer counted once. Basket names are never NULL, so
    the NULL group is exactly the baseline, and no second pass over the cohort
    is needed. Columns: ``subcategoryname``, ``acquired``, ``retained``,
    ``cohort_customers``, ``cohort_retained`` (the last two from the NULL row).
    """
    grouped = (cohort
               .select(F.explode(F.concat(basket, F.array(F.lit(None).cast(key_type)))).alias(name),
                       (F.col("orders_in_window") >= 2).alias("_retained"))
               .groupBy(name)
               .agg(F.count(F.lit(1)).alias("acquired"), F.count_if("_retained").alias("retained")))
    total = F.col(name).isNull()
    return (grouped
            .withColumn("cohort_customers", F.max(F.when(total, F.col("acquired"))).over(_all_rows()))
            .withColumn("cohort_retained", F.max(F.when(total, F.col("retained"))).over(_all_rows()))
            .filter(~total))


def gateway_retention_report(cohort: DataFrame) -> DataFrame:
    """Retention per gateway against the cohort baseline, in points.

    The gap subtracts the two rounded rates, as published, in exact units.
    """
    rate = pct_units("retained", "acquired", 2)
    baseline = pct_units("cohort_retained", "cohort_customers", 2)
    return (gateway_table(cohort)
            .filter(F.col("retained") > 0)
            .select(
                "subcategoryname",
                F.col("retained").alias("retained_customer_count"),
                F.col("acquired").alias("total_acquired_customer_count"),
                units_to_double(rate, 2).alias("subcategory_retention_rate_pct"),
                units_to_double(baseline, 2).alias("company_baseline_rate_pct"),
                lift_vs_baseline(rate, baseline).alias("vs_baseline_pct_points"))
            .orderBy(F.desc("retained_customer_count"), "subcategoryname"))


def gateway_retention(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Retention of mature-cohort customers per first-order subcategory against the baseline."""
    t = StarTables(spark, src)
    return gateway_retention_report(gateway_cohort(t.order_lines, t.products, resolve_spec(as_of, spec)))


def gateway_transitions_report(cohort: DataFrame) -> DataFrame:
    """First-to-second-order subcategory pairs of retained customers.

    Each retained customer's row explodes into (gateway, destination) pairs
    plus one marker per gateway whose count is the gateway's denominator, so
    pair counts and totals come out of a single aggregate.
    """
    retained = cohort.filter(F.col("orders_in_window") >= 2)
    def marked(is_total, name):
        return F.named_struct(F.lit("is_total"), F.lit(is_total), F.lit("name"), name)

    dest = F.transform(destinations(), lambda d: marked(False, d))
    dest_with_total = F.concat(dest, F.array(marked(True, F.lit(None).cast("string"))))
    rows = (retained
            .select(F.explode("subcategories_1").alias("order1_gateway_subcategory"),
                    F.explode(dest_with_total).alias("_d"),
                    (F.col("orders_in_window") >= 3).alias("_three"))
            .groupBy("order1_gateway_subcategory", F.col("_d.is_total").alias("_is_total"),
                     F.col("_d.name").alias("order2_destination_subcategory"))
            .agg(F.count(F.lit(1)).alias("pair_customer_count"),
                 F.count_if("_three").alias("customers_reaching_3plus_orders")))
    per_gateway = Window.partitionBy("order1_gateway_subcategory")
    return (rows
            .withColumn("total_gateway_retained_customers",
                        F.max(F.when(F.col("_is_total"), F.col("pair_customer_count"))).over(per_gateway))
            .filter(~F.col("_is_total"))
            .select(
                "order1_gateway_subcategory",
                "order2_destination_subcategory",
                "pair_customer_count",
                "total_gateway_retained_customers",
                pct("pair_customer_count", "total_gateway_retained_customers", 2).alias("incidence_rate_pct"),
                "customers_reaching_3plus_orders",
                pct("customers_reaching_3plus_orders", "pair_customer_count", 2)
                .alias("pair_to_order3_conversion_pct"))
            .orderBy("order1_gateway_subcategory", F.desc("pair_customer_count"),
                     F.asc_nulls_last("order2_destination_subcategory")))


def gateway_transitions(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Which second-order subcategories follow each gateway, and how often they lead to a third order."""
    t = StarTables(spark, src)
    return gateway_transitions_report(gateway_cohort(t.order_lines, t.products, resolve_spec(as_of, spec)))
