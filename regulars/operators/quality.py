"""Data-quality checks over order lines and the dimensions.

Every check runs on all line occurrences, copies included. The product
catalogue is small, so lines are joined to its keys, which are broadcast from
their file size. Customer keys grow with the data, so only those that lines have
and the dimension lacks are joined: they are few, and the planner broadcasts them
from their file size, so that lines stay where they were read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.labels import after_days_from_start
from regulars.session import job_dir
from regulars.sources.sinks import write_table

# A line is late when it arrives more than this many days after the start of its order date.
LATE_ARRIVAL_DAYS = 7


def unknown_customers(lines: DataFrame, shoppers: DataFrame) -> DataFrame:
    """The customer keys on ``lines`` that ``shoppers`` lacks.

    One aggregate over the keys of both tables: neither side is held whole in memory, however many customers there are.
    """
    bought = lines.select("customerkey", F.lit(False).alias("known"))
    keys = bought.union(shoppers.select("customerkey", F.lit(True))).filter("customerkey is not null")
    return keys.groupBy("customerkey").agg(F.bool_or("known").alias("known")).filter("not known").select("customerkey")


def with_dimension_flags(lines: DataFrame, shoppers: DataFrame, products: DataFrame) -> DataFrame:
    """Adds ``known_customer`` and ``known_product`` flags to each line.

    The unknown customer keys are written out first, below the shared folder.
    """
    unknown = write_table(unknown_customers(lines, shoppers), job_dir(lines.sparkSession, "unknown_customers"))
    product_keys = products.select("productkey").distinct().withColumn("known_product", F.lit(True))
    return (lines.join(unknown.withColumn("_unknown", F.lit(True)), "customerkey", "left")
            .join(product_keys, "productkey", "left")
            .withColumn("known_customer", F.col("customerkey").isNotNull() & F.col("_unknown").isNull())
            .withColumn("known_product", F.coalesce("known_product", F.lit(False)))
            .drop("_unknown"))


def broken_rules(late_days: int = LATE_ARRIVAL_DAYS) -> Column:
    """Names of every rule a flagged line breaks, as an array (empty when valid)."""
    rules = [
        ("null_customer", F.col("customerkey").isNull()),
        ("null_orderdate", F.col("orderdate").isNull()),
        ("null_rate", F.col("exchangerate").isNull()),
        ("zero_rate", F.col("exchangerate") == 0),
        ("unknown_product", ~F.col("known_product")),
        ("unknown_customer", F.col("customerkey").isNotNull() & ~F.col("known_customer")),
        ("late_arrival", after_days_from_start("loaded_at", "orderdate", late_days)),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def quarantine_reason() -> Column:
    """The first reason a line cannot be loaded, NULL for a loadable line."""
    return (F.when(F.col("customerkey").isNull(), "null_customer")
            .when(F.col("orderdate").isNull(), "null_orderdate")
            .when(F.col("exchangerate").isNull(), "null_rate")
            .when(F.col("exchangerate") == 0, "zero_rate"))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One copy of each (orderkey, linenumber).

    Among differing copies the earliest ``loaded_at`` wins, then the smallest
    value column by column in table order, NULLs last. The planner keeps only
    the first copy of each line within every input partition before the
    shuffle on the line identity (a partial window group limit), so even a
    line copied across a large share of the table reaches its reducer as at
    most one row per input partition.
    """
    others = [c for c in lines.columns if c not in ("orderkey", "linenumber", "loaded_at")]
    order = [F.asc_nulls_last("loaded_at")] + [F.asc_nulls_last(c) for c in others]
    w = Window.partitionBy("orderkey", "linenumber").orderBy(*order)
    return lines.withColumn("_copy", F.row_number().over(w)).filter("_copy = 1").drop("_copy")


def duplicate_keys(table: DataFrame, table_name: str, key: str) -> DataFrame:
    """Key values occurring in two or more rows, with their row and distinct-row counts.

    Rows first collapse to distinct rows with their multiplicity, so the
    per-key step counts rows instead of collecting them.
    """
    distinct_rows = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (distinct_rows.groupBy(F.col(key).cast("long").alias("key_value"))
            .agg(F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("row_count") >= 2)
            .select(F.lit(table_name).alias("table_name"), "key_value", "row_count", "distinct_rows"))
