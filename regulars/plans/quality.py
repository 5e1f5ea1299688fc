"""Data-quality jobs: quarantine, deduplication, dimension upkeep, audits and the typed load.

Jobs that must leave a table behind write it under ``dest`` (or a fresh
folder under the shared checkpoint folder), replacing any earlier version,
and return the table read back from storage.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.money import net_revenue
from regulars.operators import dimensions as D
from regulars.operators import quality as Q
from regulars.sources.schemas import TABLES
from regulars.sources.sinks import output_dir, write_table
from regulars.sources.tables import StarTables, scan


def quarantine_bad_lines(spark: SparkSession, src: str, dest: str | None = None) -> DataFrame:
    """Every order line occurrence with each validation rule it breaks, written to a quarantine table."""
    t = StarTables(spark, src)
    flagged = Q.with_dimension_flags(t.order_lines, t.shoppers, t.products)
    failures = (flagged.select("orderkey", "linenumber", "loaded_at", F.explode(Q.broken_rules()).alias("rule"))
                .select("orderkey", "linenumber", "rule", "loaded_at"))
    return write_table(failures, output_dir(spark, "quarantine", dest))


def dedupe_order_lines(spark: SparkSession, src: str, dest: str | None = None) -> DataFrame:
    """The order lines with one copy of each (orderkey, linenumber), written as a fact table."""
    lines = StarTables(spark, src).order_lines
    return write_table(Q.dedupe_lines(lines), output_dir(spark, "order_lines_deduped", dest))


def current_shoppers(spark: SparkSession, src: str, dest: str | None = None) -> DataFrame:
    """The current customer dimension, after the versions in ``src`` are merged into the table below ``dest``."""
    return merge_shoppers(StarTables(spark, src).shoppers, output_dir(spark, "current_shoppers", dest))


def merge_shoppers(updates: DataFrame, path: str) -> DataFrame:
    """Upsert a batch of shopper versions into the current-customer table below ``path`` and return the table.

    A row is replaced only by a later version (or, at the same time, by the
    tie-break winner), so applying batches in any order and grouping gives the
    same table as one pass over all rows, and so does a batch that is merged
    again. Each merge writes the whole table to a new ``merge=N`` folder; readers
    take the latest, which a merge that fails leaves as it is.
    """
    spark = updates.sparkSession
    try:
        last = spark.read.schema("merge int").parquet(path).agg(F.max("merge")).first()[0]
    except AnalysisException:  # no table yet
        last = None
    if last is not None:
        updates = spark.read.parquet(os.path.join(path, f"merge={last}")).unionByName(updates)
    return write_table(D.current_shoppers(updates), os.path.join(path, f"merge={0 if last is None else last + 1}"))


def shopper_history(spark: SparkSession, src: str, dest: str | None = None) -> DataFrame:
    """Every customer version with its validity interval, written as a versioned table."""
    shoppers = StarTables(spark, src).shoppers
    return write_table(D.shopper_history(shoppers), output_dir(spark, "shopper_history", dest))


def dimension_key_audit(spark: SparkSession, src: str) -> DataFrame:
    """Dimension keys that occur more than once, with their row and distinct-row counts."""
    t = StarTables(spark, src)
    return (Q.duplicate_keys(t.shoppers, "shoppers", "customerkey")
            .unionByName(Q.duplicate_keys(t.products, "products", "productkey"))
            .unionByName(Q.duplicate_keys(t.stores, "stores", "storekey"))
            .orderBy("table_name", "key_value"))


def orphan_line_audit(spark: SparkSession, src: str) -> DataFrame:
    """Lines whose customer or product has no dimension row, with their revenue and date range."""
    t = StarTables(spark, src)
    flagged = Q.with_dimension_flags(t.order_lines, t.shoppers, t.products)
    kinds = F.array_compact(F.array(
        F.when(F.col("customerkey").isNotNull() & ~F.col("known_customer"),
               F.struct(F.lit("missing_customer").alias("kind"), F.col("customerkey").alias("key"))),
        F.when(~F.col("known_product"),
               F.struct(F.lit("missing_product").alias("kind"), F.col("productkey").alias("key")))))
    orphans = flagged.select("orderdate", net_revenue().alias("rev"), F.explode(kinds).alias("o"))
    return (orphans.groupBy(F.col("o.kind").alias("kind"))
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_distinct("o.key").alias("distinct_keys"),
                 F.sum("rev").alias("revenue"),
                 F.min("orderdate").alias("first_orderdate"),
                 F.max("orderdate").alias("last_orderdate"))
            .orderBy("kind"))


def exchange_rate_audit(spark: SparkSession, src: str, tolerance: float = 1e-4) -> DataFrame:
    """Each line's exchange rate against the published daily USD rate of its currency.

    The rate table has one row per day and currency pair whatever the data
    size, so the join against it is planned as a broadcast from its file size.
    """
    t = StarTables(spark, src)
    lines = (t.order_lines.filter(F.col("orderdate").isNotNull() & F.col("exchangerate").isNotNull())
             .select("orderdate", "exchangerate", F.upper(F.trim("currencycode")).alias("currency")))
    usd = (t.currency_rates.filter(F.col("fromcurrency") == "USD")
           .select(F.col("ratedate").alias("orderdate"), F.col("tocurrency").alias("currency"),
                   F.col("exchange").alias("reference")))
    matched = lines.join(usd, ["orderdate", "currency"], "left")
    rel = F.abs(F.col("exchangerate") - F.col("reference")) / F.col("reference")
    return (matched.groupBy("currency")
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.count_if(F.col("reference").isNull()).alias("missing_rate"),
                 F.count_if(rel > tolerance).alias("mismatched"),
                 F.max(rel).alias("max_rel_diff"))
            .orderBy("currency"))


def load_star_tables(spark: SparkSession, src: str, dest: str | None = None) -> DataFrame:
    """Bulk-load the five tables with their declared schemas into typed tables.

    Order lines no report can use (no customer, no date, no usable rate) go to
    a quarantine table with their reason instead. Reruns replace the tables.
    Returns one row per table with rows read, loaded and quarantined.
    """
    out = output_dir(spark, "star_tables", dest)
    counts = []
    for name in TABLES:
        raw = scan(spark, src, name)
        if name == "order_lines":
            tagged = raw.withColumn("_reason", Q.quarantine_reason())
            loaded = write_table(tagged.filter(F.col("_reason").isNull()).drop("_reason"),
                                 os.path.join(out, name))
            quarantined = write_table(tagged.filter(F.col("_reason").isNotNull())
                                      .withColumnRenamed("_reason", "reason"),
                                      os.path.join(out, "order_lines_quarantine"))
            n_loaded, n_quarantined = loaded.count(), quarantined.count()
        else:
            n_loaded, n_quarantined = write_table(raw, os.path.join(out, name)).count(), 0
        counts.append((name, raw.count(), n_loaded, n_quarantined))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_loaded bigint, rows_quarantined bigint")
