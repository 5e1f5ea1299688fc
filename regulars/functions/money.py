"""Revenue and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def net_revenue(quantity: str = "quantity", netprice: str = "netprice",
                exchangerate: str = "exchangerate") -> Column:
    """Revenue of one line in the reporting currency.

    ``quantity * netprice / exchangerate``: the rate is units of the shopper's
    currency per dollar, so dividing converts to dollars. A NULL rate gives
    NULL; a zero rate raises under ANSI mode instead of producing infinity.
    """
    return F.col(quantity) * F.col(netprice) / F.col(exchangerate)


def pct_units(part: Column | str, whole: Column | str, places: int) -> Column:
    """``100 * part / whole`` in units of ``10^-places``, rounded half away from zero.

    Computed in integer arithmetic, ``(2*part*100*10^k + whole) div (2*whole)``,
    so ties such as 23 of 160 (14.375) round up as a person would and never
    fall victim to binary floating point. NULL when ``whole`` is 0 or NULL.
    """
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    scale = 10 ** (places + 2)
    numerator = part.cast("long") * F.lit(2 * scale) + whole.cast("long")
    return F.when(whole > 0, F.call_function("div", numerator, whole.cast("long") * F.lit(2)))


def units_to_double(units: Column, places: int) -> Column:
    """A count of ``10^-places`` units as the nearest double (1438, 2 -> 14.38)."""
    return units.cast("double") / F.lit(float(10 ** places))


def pct(part: Column | str, whole: Column | str, places: int) -> Column:
    """``100 * part / whole`` for non-negative counts, exactly rounded to ``places``."""
    return units_to_double(pct_units(part, whole, places), places)


def share(part: Column | str, whole: Column | str, places: int) -> Column:
    """``100 * part / whole`` for money, rounded half away from zero; NULL when whole is 0."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.when(whole != 0, F.round(F.lit(100.0) * part / whole, places))


def ratio(part: Column | str, whole: Column | str, places: int) -> Column:
    """``part / whole`` rounded half away from zero; NULL when whole is 0 or NULL."""
    part = F.col(part) if isinstance(part, str) else part
    whole = F.col(whole) if isinstance(whole, str) else whole
    return F.when(whole != 0, F.round(part / whole, places))


def nearly_equal(a: Column | str, b: Column | str, relative: float = 1e-9) -> Column:
    """Whether two sums are the same but for the order of adding up; NULL equals NULL only."""
    a, b = (F.col(c) if isinstance(c, str) else c for c in (a, b))
    return F.coalesce(F.abs(a - b) <= relative * F.greatest(F.abs(a), F.abs(b)), a.isNull() & b.isNull())


def round_half_up(value: Column | str, places: int) -> Column:
    """Round a double half away from zero on its shortest decimal form.

    Spark's ``round`` works on the decimal the double prints as, so 2.675
    becomes 2.68, never ``bround``'s 2.67.
    """
    value = F.col(value) if isinstance(value, str) else value
    return F.round(value, places)
