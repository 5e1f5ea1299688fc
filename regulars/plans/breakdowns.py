"""Mature-cohort retention broken down by channel, store, age, country and return timing.

Each breakdown attaches one label per cohort customer (or, for stores, the
first day's distinct stores) and aggregates to one row per label. Labels
from the customer dimension come from its latest version, joined on
customerkey after the cohort is reduced to one row per customer; both sides
are then partitioned by that key, so the join adds no exchange of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.functions.labels import age_band
from regulars.functions.money import pct, ratio, share
from regulars.operators import cohort as C
from regulars.operators.dimensions import latest_version
from regulars.plans.reports import retention_ltv_report
from regulars.sources.tables import StarTables
from regulars.spec import ONLINE_STORE, CohortSpec, resolve_spec


def retention_breakdown(cohort: DataFrame, label: Column, name: str) -> DataFrame:
    """Customers, retained, retention rate, mean first-year value and multiplier per label.

    The multiplier divides the retained customers' unrounded mean value by
    the churned customers' one; NULL when either group is empty.
    """
    retained = F.col("orders_in_window") >= 2
    grouped = cohort.groupBy(label.alias(name)).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(retained).alias("retained"),
        F.sum("revenue_in_window").alias("_rev"),
        F.sum(F.when(retained, F.col("revenue_in_window"))).alias("_ret_rev"),
        F.sum(F.when(~retained, F.col("revenue_in_window"))).alias("_churn_rev"))
    churned = F.col("customers") - F.col("retained")
    multiplier = ratio(F.col("_ret_rev") / F.col("retained"), F.col("_churn_rev") / churned, 2)
    return (grouped.select(
                name, "customers", "retained",
                pct("retained", "customers", 2).alias("retention_rate_pct"),
                ratio("_rev", "customers", 2).alias("avg_ltv"),
                F.when((F.col("retained") > 0) & (churned > 0), multiplier).alias("ltv_multiplier"))
            .orderBy(F.asc_nulls_last(name)))


def retention_by_channel(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Retention and first-year value by the channel of the first purchase day.

    ``online`` when every first-day line is from the web shop, ``store`` when
    none is, ``both`` otherwise.
    """
    spec = resolve_spec(as_of, spec)
    known = C.known_lines(StarTables(spark, src).order_lines, spec.as_of)
    online = F.col("storekey") == ONLINE_STORE
    days = (known.groupBy("customerkey", "orderdate")
            .agg(F.sum(C.net_revenue()).alias("revenue"),
                 F.count(F.lit(1)).alias("line_count"),
                 F.count_if(online).alias("_online"))
            .withColumn("channel", F.when(F.col("_online") == F.col("line_count"), "online")
                        .when(F.col("_online") == 0, "store").otherwise("both")))
    profile = C.customer_profile(days, spec.window_days, carry=("channel",))
    cohort = C.mature_cohort(profile, C.anchor_value(known), spec)
    return retention_breakdown(cohort, F.col("channel_1"), "channel")


def store_cohort_retention(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Acquisition and retention per store of the first purchase day, with country and status."""
    spec = resolve_spec(as_of, spec)
    t = StarTables(spark, src)
    known = C.known_lines(t.order_lines, spec.as_of)
    days = known.groupBy("customerkey", "orderdate").agg(
        F.sum(C.net_revenue()).alias("revenue"), F.count(F.lit(1)).alias("line_count"),
        F.collect_set("storekey").alias("stores"))
    profile = C.customer_profile(days, spec.window_days, carry=("stores",))
    cohort = C.mature_cohort(profile, C.anchor_value(known), spec)
    per_store = (cohort.select(F.explode("stores_1").alias("storekey"),
                               (F.col("orders_in_window") >= 2).alias("_retained"))
                 .groupBy("storekey")
                 .agg(F.count(F.lit(1)).alias("acquired"), F.count_if("_retained").alias("retained")))
    return (per_store.join(t.stores.select("storekey", "countryname", "status"), "storekey", "left")
            .select("storekey", "countryname", "status", "acquired", "retained",
                    pct("retained", "acquired", 2).alias("retention_rate_pct"))
            .orderBy("storekey"))


def _with_shopper_column(cohort: DataFrame, shoppers: DataFrame, column: str) -> DataFrame:
    latest = latest_version(shoppers, (column,)).select("customerkey", column)
    return cohort.join(latest, "customerkey", "left")


def retention_by_age_band(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Retention and first-year value by the customer's age band (``unknown`` without a record)."""
    t = StarTables(spark, src)
    cohort = _with_shopper_column(C.cohort_of(t.order_lines, resolve_spec(as_of, spec)), t.shoppers, "age")
    return retention_breakdown(cohort, age_band("age"), "age_band")


def retention_by_country(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Retention and first-year value by the customer's country (NULL without a record)."""
    t = StarTables(spark, src)
    cohort = _with_shopper_column(C.cohort_of(t.order_lines, resolve_spec(as_of, spec)), t.shoppers, "countryfull")
    return retention_breakdown(cohort, F.col("countryfull"), "countryfull")


def winback_split(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Returning cohort customers split into back within the first year and later win-backs."""
    spec = resolve_spec(as_of, spec)
    cohort = C.cohort_of(StarTables(spark, src).order_lines, spec)
    gap = F.col("days_to_second_order")
    group = F.when(gap <= spec.window_days, "Retained").when(gap.isNotNull(), "Win_back")
    grouped = cohort.groupBy(group.alias("return_group")).agg(F.count(F.lit(1)).alias("customers"))
    everyone = F.sum("customers").over(Window.partitionBy())
    returners = F.sum(F.when(F.col("return_group").isNotNull(), F.col("customers"))).over(Window.partitionBy())
    return (grouped.select("return_group", "customers",
                           pct("customers", returners, 1).alias("share_of_returners_pct"),
                           pct("customers", everyone, 1).alias("share_of_cohort_pct"))
            .filter(F.col("return_group").isNotNull())
            .orderBy("return_group"))


def ltv_uplift(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None,
               conversion: float = 0.10) -> DataFrame:
    """Value gap between retained and churned customers, and the revenue won by converting a share of churners."""
    segments = retention_ltv_report(C.cohort_of(StarTables(spark, src).order_lines, resolve_spec(as_of, spec)))
    both = segments.agg(
        F.max(F.when(F.col("customer_segment") == "Churned_Cust", F.col("total_customer_count"))).alias("churned"),
        F.max(F.when(F.col("customer_segment") == "Churned_Cust",
                     F.col("total_segment_revenue") / F.col("total_customer_count"))).alias("churned_avg_ltv"),
        F.max(F.when(F.col("customer_segment") == "Retained_Cust",
                     F.col("total_segment_revenue") / F.col("total_customer_count"))).alias("retained_avg_ltv"))
    gap = F.col("retained_avg_ltv") - F.col("churned_avg_ltv")
    return (both.filter(F.col("churned").isNotNull() & F.col("retained_avg_ltv").isNotNull())
            .select(F.col("churned").alias("churned_customers"), "churned_avg_ltv", "retained_avg_ltv",
                    gap.alias("ltv_gap"),
                    share(gap, "churned_avg_ltv", 1).alias("ltv_gap_pct"),
                    (F.col("churned") * F.lit(conversion) * gap).alias("uplift_revenue")))
