"""When customers come back: a forecast for recent acquisition months, and what late returners replace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.functions.money import pct
from regulars.operators import cohort as C
from regulars.sources.sinks import output_dir, write_table
from regulars.sources.tables import StarTables

# A first year, in days after the first purchase.
YEAR = 365


def return_curve(customers: DataFrame) -> DataFrame:
    """Chance of having come back by each day 0 to ``YEAR`` after the first purchase.

    ``customers`` has age (days from first purchase to anchor), gap (days to the second
    purchase date, NULL if none) and n, the customers that have these. A customer counts
    as at risk until the day they return or, if they have not, the day their history
    ends, so recent customers inform the early days of the curve.
    """
    last_seen = F.least(F.coalesce("gap", "age"), F.lit(YEAR + 1)).cast("long")
    leaving = customers.groupBy(last_seen.alias("day")).agg(
        F.sum("n").alias("leaving"), F.sum(F.when(F.col("gap").isNotNull(), F.col("n"))).alias("returned"))
    days = customers.sparkSession.range(YEAR + 2).withColumnRenamed("id", "day").join(leaving, "day", "left").fillna(0)
    # One row for each day of a year.
    by_day = Window.orderBy("day")
    at_risk = F.sum("leaving").over(by_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    stay = F.when(F.col("at_risk") > 0, 1 - F.col("returned") / F.col("at_risk")).otherwise(1.0)
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (days.withColumn("at_risk", at_risk).withColumn("stay", stay)
            .select(F.col("day").cast("int"), "returned", "at_risk", (1 - F.product("stay").over(so_far)).alias("returned_share"))
            .where(F.col("day") <= YEAR))


def cohort_retention_forecast(spark: SparkSession, src: str, as_of=None, dest: str | None = None) -> DataFrame:
    """Expected first-year retention of each acquisition month that has customers younger than a year.

    Customers who are back already count in full; each of the others adds the chance,
    from the return curve, of coming back in what is left of their first year. The curve
    is written to ``<dest>/return_curve``. Customers collapse to counts by first purchase
    date and gap, so everything after one pass over the lines is small.
    """
    out = output_dir(spark, "retention_forecast", dest)
    known = C.known_lines(StarTables(spark, src).order_lines, as_of)
    days = known.select("customerkey", "orderdate").distinct().withColumn("revenue", F.lit(0.0))
    counts = write_table(
        C.customer_profile(days).groupBy("first_purchase_date", F.col("days_to_second_order").alias("gap"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("last_purchase_date").alias("last")), f"{out}/customers")
    customers = counts.withColumn("age", F.datediff(counts.agg(F.max("last")).scalar(), "first_purchase_date"))
    curve = write_table(return_curve(customers), f"{out}/return_curve")

    by_end = curve.where(F.col("day") == YEAR).select("returned_share").scalar()
    by_now = F.col("returned_share")
    waiting = F.col("gap").isNull() & (F.col("age") < YEAR) & (by_now < 1)
    chance = F.when(waiting, (by_end - by_now) / (1 - by_now)).otherwise(0.0)
    back = F.when(F.col("gap") <= YEAR, F.col("n")).otherwise(0)
    return (customers.join(curve, F.col("age") == F.col("day"), "left")
            .groupBy(F.trunc("first_purchase_date", "month").alias("cohort_month"))
            .agg(F.sum("n").alias("customers"), F.sum(back).alias("retained_so_far"),
                 F.sum(back + F.col("n") * chance).alias("expected_retained"), F.min("age").alias("youngest"))
            .where(F.col("youngest") < YEAR).drop("youngest")
            .withColumn("expected_rate_pct", 100 * F.col("expected_retained") / F.col("customers"))
            .orderBy("cohort_month"))


def replacement_cycles(spark: SparkSession, src: str, as_of=None) -> DataFrame:
    """Per subcategory, how many purchases of customers back after over a year replace an earlier one, and its age.

    Baskets hold distinct names, at most one for each subcategory, and both windows run
    on one exchange by customer.
    """
    t = StarTables(spark, src)
    named = C.known_lines(t.order_lines, as_of).join(t.products.select("productkey", "subcategoryname"), "productkey", "left")
    days = named.groupBy("customerkey", "orderdate").agg(F.collect_set("subcategoryname").alias("names"))
    away = F.datediff("orderdate", F.lag("orderdate").over(Window.partitionBy("customerkey").orderBy("orderdate")))
    bought = days.withColumn("away", away).select("customerkey", "orderdate", "away", F.explode("names").alias("subcategoryname"))
    last_bought = F.lag("orderdate").over(Window.partitionBy("customerkey", "subcategoryname").orderBy("orderdate"))
    return (bought.withColumn("cycle", F.datediff("orderdate", last_bought)).where(F.col("away") > YEAR)
            .groupBy("subcategoryname")
            .agg(F.count(F.lit(1)).alias("winback_purchases"), F.count("cycle").alias("replacements"),
                 F.median("cycle").alias("median_cycle_days"))
            .select("subcategoryname", "winback_purchases", "replacements",
                    pct("replacements", "winback_purchases", 2).alias("replacement_pct"), "median_cycle_days")
            .orderBy("subcategoryname"))
