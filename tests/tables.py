"""Build small star tables for tests and write them as Parquet folders."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from regulars.sources.schemas import struct


def _date(value):
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def line(orderkey, linenumber, orderdate, customerkey, productkey, quantity, netprice, exchangerate=1.0,
         storekey=1, loaded_at=None, currencycode="USD"):
    """An order line with the columns the analyses read; the rest get plain defaults."""
    day = _date(orderdate)
    loaded = loaded_at or (dt.datetime.combine(day, dt.time(12)) if day else dt.datetime(2024, 1, 1))
    return (orderkey, linenumber, day, day, customerkey, storekey, productkey, quantity, netprice, netprice,
            netprice / 2, currencycode, exchangerate, loaded)


def product(productkey, subcategorykey, subcategoryname, categoryname="Everything"):
    return (productkey, f"P{productkey}", f"Product {productkey}", "Maker", "Brand", "Black", 1.0, "kg",
            1.0, 2.0, 1, categoryname, subcategorykey, subcategoryname)


def shopper(customerkey, givenname, surname, age, countryfull, updated_at=dt.datetime(2020, 1, 1), state="S",
            city="C", birthday=dt.date(1990, 1, 1)):
    return (customerkey, givenname, surname, "female", birthday, age, city, state, countryfull, "Continent",
            updated_at)


def write_star(spark: SparkSession, order_lines=(), products=(), shoppers=(), stores=(), rates=()) -> str:
    """Write the given rows as the five star tables in a new folder; returns the folder."""
    folder = tempfile.mkdtemp(prefix="star-")
    tables = {"order_lines": order_lines, "products": products, "shoppers": shoppers, "stores": stores,
              "currency_rates": rates}
    for name, rows in tables.items():
        spark.createDataFrame(list(rows), struct(name)).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
