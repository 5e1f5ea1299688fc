"""Typed scans of the star tables, bulk loads and report exports."""

from regulars.sources.tables import (
    StarTables,
    register_view,
    scan,
    scan_currency_rates,
    scan_order_lines,
    scan_products,
    scan_shoppers,
    scan_stores,
)

__all__ = [
    "StarTables",
    "register_view",
    "scan",
    "scan_currency_rates",
    "scan_order_lines",
    "scan_products",
    "scan_shoppers",
    "scan_stores",
]
