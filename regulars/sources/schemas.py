"""Declared schemas of the five star tables, as Spark DDL."""

from __future__ import annotations

from pyspark.sql.types import StructType, _parse_datatype_string

ORDER_LINES = (
    "orderkey BIGINT, linenumber INT, orderdate DATE, deliverydate DATE, customerkey BIGINT, "
    "storekey BIGINT, productkey BIGINT, quantity INT, unitprice DOUBLE, netprice DOUBLE, "
    "unitcost DOUBLE, currencycode STRING, exchangerate DOUBLE, loaded_at TIMESTAMP"
)
SHOPPERS = (
    "customerkey BIGINT, givenname STRING, surname STRING, gender STRING, birthday DATE, age INT, "
    "city STRING, state STRING, countryfull STRING, continent STRING, updated_at TIMESTAMP"
)
PRODUCTS = (
    "productkey BIGINT, productcode STRING, productname STRING, manufacturer STRING, brand STRING, "
    "color STRING, weight DOUBLE, weightunit STRING, cost DOUBLE, price DOUBLE, categorykey INT, "
    "categoryname STRING, subcategorykey INT, subcategoryname STRING"
)
STORES = (
    "storekey BIGINT, storecode INT, countryname STRING, state STRING, city STRING, "
    "squaremeters INT, opendate DATE, closedate DATE, status STRING"
)
CURRENCY_RATES = "ratedate DATE, fromcurrency STRING, tocurrency STRING, exchange DOUBLE"

TABLES: dict[str, str] = {
    "order_lines": ORDER_LINES,
    "shoppers": SHOPPERS,
    "products": PRODUCTS,
    "stores": STORES,
    "currency_rates": CURRENCY_RATES,
}


def struct(table: str) -> StructType:
    """The StructType of one of the star tables."""
    parsed = _parse_datatype_string(TABLES[table])
    assert isinstance(parsed, StructType)
    return parsed
