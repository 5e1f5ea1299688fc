"""Customer dimension upkeep: current rows, version history, display details.

``shoppers`` may hold several versions of a customer, told apart by
``updated_at``. Every consumer picks the latest version with a window
partitioned by customerkey, so the dimension is never collected or broadcast
on purpose: it grows with the facts, and adaptive execution broadcasts it only
when its measured size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regulars.functions.labels import full_name

# Tie-break among versions sharing the latest updated_at: smallest names, then city, NULLs last.
NAME_TIE_BREAK = ("givenname", "surname", "city")


def latest_version(shoppers: DataFrame, tie_break: tuple[str | Column, ...] = NAME_TIE_BREAK) -> DataFrame:
    """One row per customerkey: the version with the latest ``updated_at``.

    Among versions sharing that time, the smallest ``tie_break`` values win,
    compared in binary order with NULLs last.
    """
    order = [F.col("updated_at").desc()]
    for c in tie_break:
        order.append((F.col(c) if isinstance(c, str) else c).asc_nulls_last())
    w = Window.partitionBy("customerkey").orderBy(*order)
    return shoppers.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1").drop("_rank")


def current_shoppers(shoppers: DataFrame) -> DataFrame:
    """The current customer dimension: every shoppers column of the latest version."""
    return latest_version(shoppers).select(*shoppers.columns)


def shopper_history(shoppers: DataFrame) -> DataFrame:
    """Every version with its validity interval (a type-2 slowly changing dimension).

    ``valid_from`` is the version's ``updated_at``; ``valid_to`` the next strictly
    later ``updated_at`` of the same customer (NULL for the latest);
    ``version`` the dense rank of ``valid_from`` within the customer.
    """
    by_key = Window.partitionBy("customerkey")
    # Timestamps ordered as microseconds so that "strictly later" is a range frame.
    micros = F.unix_micros("updated_at")
    return (shoppers
            .withColumn("_t", micros)
            .withColumn("version", F.dense_rank().over(by_key.orderBy("_t")))
            .withColumn("_next", F.min("_t").over(by_key.orderBy("_t")
                                                   .rangeBetween(1, Window.unboundedFollowing)))
            .withColumn("_latest", F.max("_t").over(by_key))
            .select(
                "customerkey",
                F.col("version").cast("int").alias("version"),
                "givenname", "surname", "city", "state", "countryfull",
                F.col("updated_at").alias("valid_from"),
                F.timestamp_micros("_next").alias("valid_to"),
                (F.col("_t") == F.col("_latest")).alias("is_current"),
            ))


def with_display_details(df: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Adds ``full_name``, ``age``, ``countryfull`` and ``has_record`` to rows keyed by customerkey.

    Details come from the latest version of each customer; customers without
    a record keep their rows with a single-space name, NULL age and country,
    and ``has_record`` false.
    """
    details = latest_version(shoppers, ("givenname", "surname")).select(
        "customerkey", full_name().alias("full_name"), "age", "countryfull", F.lit(True).alias("has_record"))
    return (df.join(details, "customerkey", "left")
            .withColumn("full_name", F.coalesce("full_name", F.lit(" ")))
            .withColumn("has_record", F.coalesce("has_record", F.lit(False))))


def customer_demographics(buyers: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Display details for each distinct buyer in ``buyers`` (a frame with customerkey)."""
    return with_display_details(buyers.select("customerkey").distinct(), shoppers).select(
        "customerkey", "full_name", "age", "countryfull", "has_record")
