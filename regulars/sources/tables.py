"""Typed scans of the star tables.

Each table is read from ``<src>/<name>.parquet`` (a file or a folder of files)
with its declared schema, so a drifting file schema fails loudly instead of
silently changing a type. Scans are lazy: Catalyst prunes the columns a report
does not read and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from regulars.sources.schemas import TABLES


def table_path(src: str, name: str) -> str:
    return os.path.join(src, f"{name}.parquet")


def scan(spark: SparkSession, src: str, name: str) -> DataFrame:
    """Read one star table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(src, name))


def scan_order_lines(spark: SparkSession, src: str) -> DataFrame:
    return scan(spark, src, "order_lines")


def scan_shoppers(spark: SparkSession, src: str) -> DataFrame:
    return scan(spark, src, "shoppers")


def scan_products(spark: SparkSession, src: str) -> DataFrame:
    return scan(spark, src, "products")


def scan_stores(spark: SparkSession, src: str) -> DataFrame:
    return scan(spark, src, "stores")


def scan_currency_rates(spark: SparkSession, src: str) -> DataFrame:
    return scan(spark, src, "currency_rates")


class StarTables:
    """The five tables of one data folder, scanned on first use."""

    def __init__(self, spark: SparkSession, src: str):
        self.spark = spark
        self.src = src

    @cached_property
    def order_lines(self) -> DataFrame:
        return scan_order_lines(self.spark, self.src)

    @cached_property
    def shoppers(self) -> DataFrame:
        return scan_shoppers(self.spark, self.src)

    @cached_property
    def products(self) -> DataFrame:
        return scan_products(self.spark, self.src)

    @cached_property
    def stores(self) -> DataFrame:
        return scan_stores(self.spark, self.src)

    @cached_property
    def currency_rates(self) -> DataFrame:
        return scan_currency_rates(self.spark, self.src)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return the view's DataFrame.

    The view is not materialized: later queries that scan it inline its plan,
    and Catalyst optimizes the whole thing together.
    """
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)
