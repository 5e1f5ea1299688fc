"""Analyses by acquisition year or month: coverage, retention, value curves, trends.

All of them reduce customers to a handful of rows per year or month before any
window runs, so the windows here partition by year or month over aggregated
rows, never over customers or lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.functions.labels import months_covered
from regulars.functions.money import pct, ratio
from regulars.operators import cohort as C
from regulars.plans.reports import cohort_years, eligible_of, yearly_retention_aov
from regulars.sources.tables import StarTables
from regulars.spec import CohortSpec, resolve_spec


def complete_cohort_years(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Acquisition years of eligible customers and whether their first purchases cover all 12 months."""
    spec = resolve_spec(as_of, spec)
    known = C.known_lines(StarTables(spark, src).order_lines, spec.as_of)
    firsts = known.groupBy("customerkey").agg(F.min("orderdate").alias("first_purchase_date"))
    eligible = firsts.filter(F.col("first_purchase_date") <= F.add_months(C.anchor_value(known),
                                                                           -spec.min_age_months))
    return (eligible.groupBy(F.year("first_purchase_date").alias("cohort_year"))
            .agg(months_covered(F.month("first_purchase_date")).alias("months_covered"),
                 F.count(F.lit(1)).alias("eligible_customers"))
            .withColumn("is_complete", F.col("months_covered") == 12)
            .orderBy("cohort_year"))


def retention_by_cohort_year(spark: SparkSession, src: str, as_of=None,
                             spec: CohortSpec | None = None) -> DataFrame:
    """Acquired, churned and retained customers and retention rate for every acquisition year."""
    years = cohort_years(eligible_of(StarTables(spark, src).order_lines, resolve_spec(as_of, spec)))
    return years.select(F.col("cohort_year").cast("int"), "acquired", "churned", "retained",
                        pct("retained", "acquired", 2).alias("retention_rate_pct")).orderBy("cohort_year")


def aov_by_order_rank(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Mean value of retained customers' first and second orders, per acquisition year."""
    years = cohort_years(eligible_of(StarTables(spark, src).order_lines, resolve_spec(as_of, spec)))
    ranks = years.filter(F.col("retained") > 0).select(
        "cohort_year", "retained",
        F.explode(F.array(F.struct(F.lit(1).alias("order_rank"), F.col("order_1_sum").alias("total")),
                          F.struct(F.lit(2).alias("order_rank"), F.col("order_2_sum").alias("total"))))
        .alias("r"))
    return (ranks.select(F.col("cohort_year").cast("int"), F.col("r.order_rank").alias("order_rank"),
                         F.col("retained").alias("retained_customers"),
                         ratio("r.total", "retained", 2).alias("aov"))
            .orderBy("cohort_year", "order_rank"))


def _days_since_first(lines: DataFrame) -> DataFrame:
    """Purchase days with the customer's first date and the calendar months since it."""
    days = C.purchase_days(C.known_lines(lines))
    first = F.min("orderdate").over(Window.partitionBy("customerkey"))
    return (days.withColumn("first_purchase_date", first)
            .withColumn("months_since",
                        (F.year("orderdate") - F.year("first_purchase_date")) * 12
                        + F.month("orderdate") - F.month("first_purchase_date")))


def cumulative_value_curve(spark: SparkSession, src: str) -> DataFrame:
    """Average cumulative revenue per acquired customer by months since first purchase.

    One aggregate by (cohort_year, months_since) gives revenue and, from each
    customer's first day, the number of customers acquired; missing months are
    filled from a per-year sequence, and the running sums run over at most one
    row per month of the date span.
    """
    days = _days_since_first(StarTables(spark, src).order_lines)
    grid = (days.groupBy(F.year("first_purchase_date").alias("cohort_year"), "months_since")
            .agg(F.sum("revenue").alias("revenue"),
                 F.count_if(F.col("orderdate") == F.col("first_purchase_date")).alias("newcomers")))
    per_year = grid.groupBy("cohort_year").agg(F.sum("newcomers").alias("customers"),
                                               F.max("months_since").alias("last_month"))
    months = per_year.select("cohort_year", "customers",
                             F.explode(F.sequence(F.lit(0), F.col("last_month"))).alias("months_since"))
    running = Window.partitionBy("cohort_year").orderBy("months_since").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    filled = months.join(grid.select("cohort_year", "months_since", "revenue"),
                         ["cohort_year", "months_since"], "left")
    cumulative = F.coalesce(F.sum("revenue").over(running), F.lit(0.0))
    return (filled.select("cohort_year", "months_since", "customers", cumulative.alias("cumulative_revenue"))
            .withColumn("value_per_customer", F.col("cumulative_revenue") / F.col("customers"))
            .orderBy("cohort_year", "months_since"))


def monthly_cohort_matrix(spark: SparkSession, src: str) -> DataFrame:
    """Cohort triangle: share of each acquisition month's customers buying in each later month.

    Days first collapse to customer-months on the customer partitioning the
    first-date window already made, so counting active customers per cell is a
    plain count, not a distinct count.
    """
    days = _days_since_first(StarTables(spark, src).order_lines)
    customer_months = (days.groupBy("customerkey", F.trunc("first_purchase_date", "month").alias("cohort_month"),
                                    "months_since")
                       .agg(F.sum("revenue").alias("revenue")))
    cells = customer_months.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month"))
    return (cells.withColumn("cohort_size", size)
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    pct("active_customers", "cohort_size", 2).alias("active_pct"), "revenue")
            .orderBy("cohort_month", "months_since"))


def second_order_gap_quantiles(spark: SparkSession, src: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of days to second purchase per acquisition year.

    ``percentile_approx`` keeps a bounded sketch per year and merges partial
    sketches across partitions; its rank error is at most ``1/accuracy`` of
    the year's returners.
    """
    profile = C.profile_of(StarTables(spark, src).order_lines, CohortSpec())
    returners = profile.filter(F.col("days_to_second_order").isNotNull())
    q = F.percentile_approx("days_to_second_order", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (returners.groupBy("cohort_year")
            .agg(F.count(F.lit(1)).alias("returners"), q.alias("_q"))
            .select(F.col("cohort_year").cast("int"), "returners",
                    *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))])
            .orderBy("cohort_year"))


def retention_trend_by_anchor(spark: SparkSession, src: str, spec: CohortSpec | None = None) -> DataFrame:
    """Mature-cohort retention and value multiplier as of every month end.

    A cohort member's first year always ends on or before its anchor, so the
    whole-history profile is exact for every month end. Each customer is
    matched by an equi-join on the anchor's month to the 13 months whose
    anchor could hold its first purchase in the gate, never to every month;
    month ends that share an anchor (a month without orders) share its cohort.
    """
    spec = spec or CohortSpec()
    known = C.known_lines(StarTables(spark, src).order_lines)
    profile = C.customer_profile(C.purchase_days(known), spec.window_days)
    # Month ends and the anchor of each: the latest order date on or before it.
    monthly = known.groupBy(F.last_day("orderdate").alias("as_of")).agg(F.max("orderdate").alias("_latest"))
    bounds = known.agg(F.min("orderdate").alias("lo"), F.max("orderdate").alias("hi"))
    ends = bounds.select(F.explode(F.sequence(F.last_day(F.add_months("lo", spec.max_age_months)),
                                              F.last_day("hi"), F.expr("INTERVAL 1 MONTH"))).alias("as_of"))
    ends = ends.select(F.last_day("as_of").alias("as_of"))
    anchors = (ends.join(monthly, "as_of", "full")
               .withColumn("anchor_date", F.max("_latest").over(
                   Window.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
               .drop("_latest").join(ends, "as_of", "left_semi"))
    anchors = anchors.withColumn("anchor_month", F.trunc("anchor_date", "month"))
    # A customer can only be in the cohort of an anchor 12 to 24 months after its first purchase.
    candidates = profile.select(
        "orders_in_window", "revenue_in_window", "first_purchase_date",
        F.explode(F.transform(F.sequence(F.lit(spec.min_age_months), F.lit(spec.max_age_months)),
                              lambda m: F.add_months(F.trunc("first_purchase_date", "month"), m)))
        .alias("anchor_month"))
    matched = (candidates.join(anchors, "anchor_month")
               .filter(C.in_gate("first_purchase_date", F.col("anchor_date"), spec)))
    retained = F.col("orders_in_window") >= 2
    per_month = matched.groupBy("as_of", "anchor_date").agg(
        F.count(F.lit(1)).alias("cohort_customers"),
        F.count_if(retained).alias("retained_customers"),
        F.sum(F.when(retained, F.col("revenue_in_window"))).alias("_ret_rev"),
        F.sum(F.when(~retained, F.col("revenue_in_window"))).alias("_churn_rev"))
    churned = F.col("cohort_customers") - F.col("retained_customers")
    multiplier = ratio(F.col("_ret_rev") / F.col("retained_customers"), F.col("_churn_rev") / churned, 2)
    return (per_month.select(
                "as_of", "anchor_date", "cohort_customers", "retained_customers",
                pct("retained_customers", "cohort_customers", 2).alias("retention_rate_pct"),
                F.when((F.col("retained_customers") > 0) & (churned > 0), multiplier).alias("ltv_multiplier"))
            .orderBy("as_of"))


def cohort_trend(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Year-over-year trend of complete-cohort retention and second-order value growth."""
    yearly = yearly_retention_aov(spark, src, as_of, spec)
    in_order = Window.orderBy("cohort_year")
    everything = Window.partitionBy()
    rate = F.col("retention_rate_pct")
    return (yearly.select(
                "cohort_year", "retention_rate_pct",
                F.round(rate - F.lag(rate).over(in_order), 2).alias("change_pts"),
                ratio(rate, F.first(rate).over(in_order), 2).alias("growth_vs_first"),
                (rate == F.max(rate).over(everything)).alias("is_peak"),
                (rate == F.min(rate).over(everything)).alias("is_low"),
                F.when(F.col("retained_order_1_aov") != 0,
                       F.round(F.lit(100.0) * (F.col("retained_order_2_aov") - F.col("retained_order_1_aov"))
                               / F.col("retained_order_1_aov"), 1)).alias("aov_2_vs_1_pct"))
            .orderBy("cohort_year"))


def growth_accounting(spark: SparkSession, src: str) -> DataFrame:
    """Monthly growth accounting of active customers.

    Each month's active customers are split into new (first purchase that
    month), retained (also active the month before) and resurrected (back
    after at least one inactive month); churned counts customers active the
    month before but not this one. ``quick_ratio`` is (new + resurrected) /
    churned. Lines collapse to customer-months with a partial aggregate, and
    one window per customer (at most one row per month of the span) finds
    the previous and next active months.
    """
    known = C.known_lines(StarTables(spark, src).order_lines)
    months = known.groupBy("customerkey", F.trunc("orderdate", "month").alias("month")).agg(
        F.sum(C.net_revenue()).alias("revenue"))
    ordered = Window.partitionBy("customerkey").orderBy("month")
    flagged = (months
               .withColumn("_prev", F.lag("month").over(ordered))
               .withColumn("_next", F.lead("month").over(ordered))
               .withColumn("_status", F.when(F.col("_prev").isNull(), "new")
                           .when(F.col("_prev") == F.add_months("month", -1), "retained")
                           .otherwise("resurrected")))
    last_month = known.agg(F.trunc(F.max("orderdate"), "month")).scalar()
    churn_month = F.add_months("month", 1)
    # A customer churns in the month after an active month that is not followed by the next one.
    churn = (flagged.filter((F.col("_next").isNull() | (F.col("_next") != churn_month)) & (churn_month <= last_month))
             .select(churn_month.alias("month"), F.lit("churned").alias("_status"),
                     F.lit(None).cast("double").alias("revenue")))
    events = flagged.select("month", "_status", "revenue").unionByName(churn)
    per_month = events.groupBy("month").agg(
        F.count_if(F.col("_status") != "churned").alias("active_customers"),
        *[F.count_if(F.col("_status") == s).alias(f"{s}_customers")
          for s in ("new", "retained", "resurrected", "churned")],
        *[F.coalesce(F.sum(F.when(F.col("_status") == s, F.col("revenue"))), F.lit(0.0)).alias(f"{s}_revenue")
          for s in ("new", "retained", "resurrected")])
    gained = F.col("new_customers") + F.col("resurrected_customers")
    return (per_month.withColumn("quick_ratio", F.when(F.col("churned_customers") > 0,
                                                      gained / F.col("churned_customers")))
            .orderBy("month"))
