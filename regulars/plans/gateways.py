"""Gateway analyses: what first purchases bring customers in, and where they go next.

Built on the gateway cohort (``regulars.operators.gateway``): mature-cohort
profiles over lines with a catalogue row, carrying the subcategory baskets
of the first and second order. Every report below aggregates exploded
baskets, which are bounded by the number of subcategories per customer, and
ends in at most (subcategories + 1)^2 rows; the windows and small joins that
follow run on those aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.functions.money import pct, pct_units, ratio, units_to_double
from regulars.operators import cohort as C
from regulars.operators import gateway as G
from regulars.plans.reports import gateway_table, gateway_transitions_report
from regulars.session import job_dir
from regulars.sources.sinks import write_table
from regulars.sources.tables import StarTables
from regulars.spec import CohortSpec, resolve_spec


def _cohort(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None, **kw) -> DataFrame:
    t = StarTables(spark, src)
    return G.gateway_cohort(t.order_lines, t.products, resolve_spec(as_of, spec), **kw)


def product_lines(spark: SparkSession, src: str, as_of=None) -> DataFrame:
    """Order lines with a catalogue row, their subcategory and the customer's first purchase among them."""
    t = StarTables(spark, src)
    return G.product_lines(t.order_lines, t.products, as_of)


def gateway_acquisition(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Mature-cohort customers brought in by each first-order subcategory."""
    table = gateway_table(_cohort(spark, src, as_of, spec))
    return (table.select("subcategoryname", F.col("acquired").alias("acquired_customers"),
                         pct("acquired", "cohort_customers", 2).alias("share_of_cohort_pct"))
            .orderBy(F.desc("acquired_customers"), "subcategoryname"))


def approx_gateway_reach(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Customers acquired per gateway.

    A customer's basket lists a name once, so a plain count that is summed
    map-side is exact, and costs less than a sketch of distinct customers.
    """
    exploded = _cohort(spark, src, as_of, spec).select(F.explode("subcategories_1").alias("subcategoryname"))
    return (exploded.groupBy("subcategoryname").agg(F.count(F.lit(1)).alias("acquired_customers"))
            .orderBy(F.desc("acquired_customers"), "subcategoryname"))


def baseline_retention(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """The cohort-wide retention rate gateways are compared with, each customer counted once."""
    t = StarTables(spark, src)
    cohort = G.gateway_profiles(t.order_lines, t.products, resolve_spec(as_of, spec))
    totals = cohort.agg(F.count(F.lit(1)).alias("cohort_customers"),
                        F.count_if(F.col("orders_in_window") >= 2).alias("retained_customers"))
    return totals.select("cohort_customers", "retained_customers",
                         pct("retained_customers", "cohort_customers", 2).alias("baseline_rate_pct"))


def order_baskets(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Subcategories of each retained cohort customer's first and second order."""
    cohort = _cohort(spark, src, as_of, spec).filter(F.col("orders_in_window") >= 2)

    def order(n: int, date: str, basket: str, has_null: str, revenue: str):
        return F.struct(F.lit(n).alias("order_number"), F.col(date).alias("orderdate"),
                        F.col(basket).alias("subcategories"), F.col(has_null).alias("has_null_subcategory"),
                        F.col(revenue).alias("revenue"))

    both = F.array(order(1, "first_purchase_date", "subcategories_1", "has_null_subcategory_1", "order_1_revenue"),
                   order(2, "second_purchase_date", "subcategories_2", "has_null_subcategory_2", "order_2_revenue"))
    return (cohort.select("customerkey", F.inline(both))
            .select("customerkey", "order_number", "orderdate", "subcategories", "has_null_subcategory",
                    "revenue"))


def order_transitions(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Every first-order × second-order subcategory pairing of each retained cohort customer."""
    return G.order_transitions(_cohort(spark, src, as_of, spec))


def gateway_retained_totals(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """Retained cohort customers per first-order subcategory: the transition rates' denominator."""
    table = gateway_table(_cohort(spark, src, as_of, spec))
    return (table.filter(F.col("retained") > 0)
            .select("subcategoryname", F.col("retained").alias("retained_customers"))
            .orderBy(F.desc("retained_customers"), "subcategoryname"))


def gateway_product_retention(spark: SparkSession, src: str, as_of=None,
                              spec: CohortSpec | None = None) -> DataFrame:
    """Retention per product bought on the first purchase date, against the cohort baseline."""
    t = StarTables(spark, src)
    cohort = G.gateway_cohort(t.order_lines, t.products, resolve_spec(as_of, spec), column="productkey")
    table = gateway_table(cohort, name="productkey", key_type="bigint")
    rate = pct_units("retained", "acquired", 2)
    baseline = pct_units("cohort_retained", "cohort_customers", 2)
    return (table.join(t.products.select("productkey", "productname", "subcategoryname"), "productkey", "left")
            .select("productkey", "productname", "subcategoryname", "acquired", "retained",
                    units_to_double(rate, 2).alias("retention_rate_pct"),
                    units_to_double(baseline, 2).alias("baseline_rate_pct"),
                    units_to_double(rate - baseline, 2).alias("vs_baseline_pct_points"))
            .orderBy(F.desc("retained"), "productkey"))


def _gateway_rows(cohort: DataFrame) -> DataFrame:
    """gateway_retention's rows plus the cohort size, from one pass."""
    table = gateway_table(cohort).filter(F.col("retained") > 0)
    rate = pct_units("retained", "acquired", 2)
    baseline = pct_units("cohort_retained", "cohort_customers", 2)
    return table.select(
        "subcategoryname", F.col("retained").alias("retained_customer_count"),
        F.col("acquired").alias("total_acquired_customer_count"),
        units_to_double(rate, 2).alias("subcategory_retention_rate_pct"),
        units_to_double(rate - baseline, 2).alias("vs_baseline_pct_points"),
        "cohort_customers")


def gateway_quadrants(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None,
                      volume_share: float = 0.15) -> DataFrame:
    """Volume-by-performance quadrant of each gateway.

    High volume means at least ``volume_share`` of the cohort; above means a
    retention rate above the baseline.
    """
    rows = _gateway_rows(_cohort(spark, src, as_of, spec))
    high = F.col("total_acquired_customer_count") >= F.lit(volume_share) * F.col("cohort_customers")
    above = F.col("vs_baseline_pct_points") > 0
    quadrant = (F.when(high & above, "Core Drivers").when(~high & above, "Hidden Gems")
                .when(high, "Acquisition Workhorses").otherwise("Laggards"))
    return (rows.select("subcategoryname", quadrant.alias("quadrant"), "total_acquired_customer_count",
                        "subcategory_retention_rate_pct", "vs_baseline_pct_points")
            .orderBy("subcategoryname"))


def gateway_ranking(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None,
                    k: int = 2) -> DataFrame:
    """The ``k`` best and worst gateways by retention rate and the ``k`` largest by volume."""
    rows = _gateway_rows(_cohort(spark, src, as_of, spec))
    lists = rows.select("subcategoryname", F.inline(F.array(
        F.struct(F.lit("best").alias("list"), F.col("subcategory_retention_rate_pct").alias("value"),
                 (-F.col("subcategory_retention_rate_pct")).alias("_order")),
        F.struct(F.lit("worst").alias("list"), F.col("subcategory_retention_rate_pct").alias("value"),
                 F.col("subcategory_retention_rate_pct").alias("_order")),
        F.struct(F.lit("largest").alias("list"), F.col("total_acquired_customer_count").cast("double").alias("value"),
                 (-F.col("total_acquired_customer_count")).cast("double").alias("_order")))))
    ranked = lists.withColumn("rank", F.row_number().over(
        Window.partitionBy("list").orderBy("_order", "subcategoryname")))
    return (ranked.filter(F.col("rank") <= k).select("list", "rank", "subcategoryname", "value")
            .orderBy("list", "rank"))


def shortlist(gateway_rows: DataFrame, volume_share: float = 0.15, min_points: float = 2.0,
              gateways: Sequence[str] | None = None) -> DataFrame:
    """Gateways worth following: the given names, else high volume or clearly above baseline."""
    if gateways is not None:
        return gateway_rows.sparkSession.createDataFrame([(g,) for g in gateways], "gateway string")
    keep = ((F.col("total_acquired_customer_count") >= F.lit(volume_share) * F.col("cohort_customers"))
            | (F.col("vs_baseline_pct_points") >= min_points))
    return gateway_rows.filter(keep).select(F.col("subcategoryname").alias("gateway"))


def top_destinations(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None, k: int = 3,
                     volume_share: float = 0.15, gateways: Sequence[str] | None = None) -> DataFrame:
    """The ``k`` most common second-order destinations of each shortlisted gateway."""
    # Written once: the shortlist and the transitions both come from it.
    cohort = write_table(_cohort(spark, src, as_of, spec), job_dir(spark, "gateway_cohort"))
    chosen = shortlist(_gateway_rows(cohort), volume_share, gateways=gateways)
    pairs = gateway_transitions_report(cohort).withColumnRenamed("order1_gateway_subcategory", "gateway")
    ranked = (pairs.join(chosen, "gateway", "left_semi")
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy("gateway").orderBy(F.desc("pair_customer_count"),
                                                        F.asc_nulls_last("order2_destination_subcategory")))))
    return (ranked.filter(F.col("rank") <= k)
            .select("gateway", "rank", F.col("order2_destination_subcategory").alias("destination"),
                    "pair_customer_count", "incidence_rate_pct", "pair_to_order3_conversion_pct")
            .orderBy("gateway", "rank"))


def top_pathways(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None,
                 k: int = 4) -> DataFrame:
    """The shortlisted gateway-to-destination pairs that best convert to a third order."""
    rows = top_destinations(spark, src, as_of, spec)
    order = [F.desc("pair_to_order3_conversion_pct"), F.desc("pair_customer_count"),
             F.asc_nulls_last("gateway"), F.asc_nulls_last("destination")]
    best = rows.orderBy(*order).limit(k)
    return (best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "gateway", "destination",
                        "pair_customer_count", "pair_to_order3_conversion_pct")
            .orderBy("rank"))


def destination_reach(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None) -> DataFrame:
    """How many shortlisted gateways each destination follows, and its incidence range."""
    rows = top_destinations(spark, src, as_of, spec)
    return (rows.groupBy("destination")
            .agg(F.count_if(F.col("rank") == 1).alias("gateways_first"),
                 F.count(F.lit(1)).alias("gateways_top"),
                 F.min("incidence_rate_pct").alias("min_incidence_pct"),
                 F.max("incidence_rate_pct").alias("max_incidence_pct"))
            .orderBy(F.desc("gateways_top"), F.asc_nulls_last("destination")))


def _kpis(grouped: DataFrame, name: str) -> DataFrame:
    churned = F.col("acquired") - F.col("retained")
    multiplier = ratio(F.col("_ret_rev") / F.col("retained"), F.col("_churn_rev") / churned, 2)
    return grouped.select(
        F.col(name).alias("gateway"), "acquired",
        pct("retained", "acquired", 2).alias("retention_rate_pct"),
        F.when((F.col("retained") > 0) & (churned > 0), multiplier).alias("ltv_multiplier"),
        pct("_back90", "acquired", 2).alias("back_within_90_pct"))


def kpis_by_gateway(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None,
                    gateways: Sequence[str] | None = None) -> DataFrame:
    """Dashboard measures per gateway, plus a ``(selected)`` row over a chosen set of gateways."""
    cohort = _cohort(spark, src, as_of, spec)
    retained = F.col("orders_in_window") >= 2
    measures = [F.count(F.lit(1)).alias("acquired"), F.count_if("_retained").alias("retained"),
                F.sum(F.when(F.col("_retained"), F.col("revenue_in_window"))).alias("_ret_rev"),
                F.sum(F.when(~F.col("_retained"), F.col("revenue_in_window"))).alias("_churn_rev"),
                F.count_if(F.col("days_to_second_order") <= 90).alias("_back90")]
    base = cohort.select("subcategories_1", "revenue_in_window", "days_to_second_order",
                         retained.alias("_retained"))
    per_gateway = (base.select(F.explode("subcategories_1").alias("subcategoryname"), "*")
                   .groupBy("subcategoryname").agg(*measures))
    out = _kpis(per_gateway, "subcategoryname")
    if gateways:
        chosen = F.array(*[F.lit(g) for g in gateways])
        selected = (base.filter(F.arrays_overlap("subcategories_1", chosen))
                    .agg(*measures).withColumn("subcategoryname", F.lit("(selected)"))
                    .filter(F.col("acquired") > 0))
        out = out.unionByName(_kpis(selected, "subcategoryname"))
    return out.orderBy("gateway")


def cross_sell_suggestions(spark: SparkSession, src: str, as_of=None, spec: CohortSpec | None = None,
                           k: int = 3) -> DataFrame:
    """Most likely next subcategories for each single-purchase customer.

    A destination's score is its best incidence rate among the transition rows
    of the customer's first-order subcategories. It depends on the basket alone,
    so baskets that customers share are scored once. The transition table is an
    aggregate bounded by the catalogue's subcategories squared; it is written out,
    and the planner broadcasts it when its size allows.
    """
    spec = resolve_spec(as_of, spec)
    t = StarTables(spark, src)
    out = job_dir(spark, "cross_sell")
    # Written once: the transitions and the single-purchase customers both come from it.
    profiles = write_table(G.gateway_cohort(t.order_lines, t.products, spec, cohort_only=False).select(
        "customerkey", "first_purchase_date", "purchase_days", "orders_in_window", "subcategories_1", "subcategories_2",
        "has_null_subcategory_2"), f"{out}/profiles")
    anchor = C.anchor_value(C.known_lines(t.order_lines, spec.as_of))
    transitions = write_table(gateway_transitions_report(C.mature_cohort(profiles, anchor, spec))
                              .filter(F.col("order2_destination_subcategory").isNotNull())
                              .select(F.col("order1_gateway_subcategory").alias("gateway"),
                                      F.col("order2_destination_subcategory").alias("subcategoryname"),
                                      "incidence_rate_pct"), f"{out}/transitions")
    single = profiles.filter(F.col("purchase_days") == 1).select("customerkey", F.col("subcategories_1").alias("basket"))
    scores = (single.select("basket").distinct().select("basket", F.explode("basket").alias("gateway"))
              .join(transitions, "gateway")
              .groupBy("basket", "subcategoryname").agg(F.max("incidence_rate_pct").alias("score")))
    ranked = scores.withColumn("rank", F.row_number().over(
        Window.partitionBy("basket").orderBy(F.desc("score"), "subcategoryname")))
    return (single.join(ranked.filter(F.col("rank") <= k), "basket")
            .select("customerkey", "rank", "subcategoryname", "score").orderBy("customerkey", "rank"))


def basket_affinity_pairs(spark: SparkSession, src: str) -> DataFrame:
    """Subcategories bought together on one purchase day: support, confidence and lift.

    A basket is one customer's distinct subcategories on one day, at most the
    catalogue's subcategory count. One pass explodes each basket into its
    ordered pairs, its single names (pair with NULL) and one total marker;
    the aggregate then holds at most n^2 + n + 1 rows for n subcategories.
    """
    t = StarTables(spark, src)
    baskets = (G.basket_days(t.order_lines, t.products).filter(F.size("subcategories") > 0)
               .select("customerkey", "orderdate", F.col("subcategories").alias("b")))
    idx = F.sequence(F.lit(0), F.size("b") - 1)

    def item(a, b):
        return F.named_struct(F.lit("a"), a, F.lit("b"), b)

    pairs = F.flatten(F.transform(idx, lambda i: F.transform(
        F.filter(idx, lambda j: j > i), lambda j: item(F.element_at("b", i + 1), F.element_at("b", j + 1)))))
    singles = F.transform("b", lambda x: item(x, F.lit(None).cast("string")))
    total = F.array(item(F.lit(None).cast("string"), F.lit(None).cast("string")))
    counts = (baskets.select(F.inline(F.concat(pairs, singles, total)))
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")))
    # The aggregate is small, so windows over it attach the basket total and each first name's count.
    with_totals = (counts
                   .withColumn("baskets", F.max(F.when(F.col("a").isNull(), F.col("n"))).over(Window.partitionBy()))
                   .withColumn("na", F.max(F.when(F.col("b").isNull(), F.col("n"))).over(Window.partitionBy("a"))))
    nb = with_totals.filter(F.col("a").isNotNull() & F.col("b").isNull()).select(
        F.col("a").alias("b"), F.col("n").alias("nb"))
    return (with_totals.filter(F.col("b").isNotNull()).join(nb, "b")
            .select(F.col("a").alias("subcategory_a"), F.col("b").alias("subcategory_b"),
                    F.col("n").alias("together"),
                    (F.col("n") / F.col("baskets")).alias("support"),
                    (F.col("n") / F.col("na")).alias("confidence_a_b"),
                    (F.col("n") / F.col("nb")).alias("confidence_b_a"),
                    ((F.col("n") / F.col("na")) * (F.col("baskets") / F.col("nb"))).alias("lift"))
            .orderBy("subcategory_a", "subcategory_b"))


def category_churn(spark: SparkSession, src: str, as_of=None) -> DataFrame:
    """Per category: first-year buyers of it and how many bought it again within 365 days."""
    t = StarTables(spark, src)
    lines = C.known_lines(t.order_lines, as_of).join(t.products.select("productkey", "categoryname"), "productkey")
    days = lines.select("customerkey", "categoryname", "orderdate").distinct()
    first = F.min("orderdate").over(Window.partitionBy("customerkey", "categoryname"))
    again = (F.col("orderdate") > F.col("_first")) & (F.col("orderdate") <= F.date_add("_first", 365))
    per_buyer = (days.withColumn("_first", first)
                 .groupBy("customerkey", "categoryname").agg(F.bool_or(again).alias("_repeat")))
    return (per_buyer.groupBy("categoryname")
            .agg(F.count(F.lit(1)).alias("buyers"), F.count_if("_repeat").alias("repeat_buyers"))
            .withColumn("repeat_rate_pct", pct("repeat_buyers", "buyers", 2))
            .orderBy("categoryname"))
