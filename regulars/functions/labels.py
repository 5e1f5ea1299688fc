"""Label expressions: segments, buckets, bands and display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment names; the churned one sorts first, which makes it the base of the multiplier.
CHURNED = "Churned_Cust"
RETAINED = "Retained_Cust"

# Order-frequency buckets, in report order.
FREQUENCY_BUCKETS = ("1_Order", "2_Orders", "3+_Orders")

# Days-to-second-order buckets: upper day of each bucket and its label; beyond the last is the fifth label.
CADENCE_EDGES = (90, 180, 270, 365)
CADENCE_LABELS = ("01. 0-90 Days", "02. 91-180 Days", "03. 181-270 Days", "04. 271-365 Days", "05. 365+ Days")

# Age bands in whole years: lower bound of each band and its name.
AGE_BANDS = ((0, "under_25"), (25, "25_34"), (35, "35_44"), (45, "45_54"), (55, "55_64"), (65, "65_plus"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def retention_segment(orders: Column | str) -> Column:
    """``Churned_Cust`` for one first-year order, ``Retained_Cust`` for two or more."""
    orders = _col(orders)
    return F.when(orders == 1, F.lit(CHURNED)).when(orders >= 2, F.lit(RETAINED))


def frequency_bucket(orders: Column | str) -> Column:
    """``1_Order``, ``2_Orders`` or ``3+_Orders`` by first-year order count."""
    orders = _col(orders)
    return (F.when(orders == 1, F.lit(FREQUENCY_BUCKETS[0]))
            .when(orders == 2, F.lit(FREQUENCY_BUCKETS[1]))
            .when(orders >= 3, F.lit(FREQUENCY_BUCKETS[2])))


def cadence_bucket(days: Column | str, edges: tuple[int, ...] = CADENCE_EDGES,
                   labels: tuple[str, ...] = CADENCE_LABELS) -> Column:
    """Bucket label of the days between first and second purchase; NULL stays NULL."""
    days = _col(days)
    expr = None
    for edge, label in zip(edges, labels):
        expr = F.when(days <= edge, F.lit(label)) if expr is None else expr.when(days <= edge, F.lit(label))
    return expr.when(days.isNotNull(), F.lit(labels[len(edges)]))


def age_band(age: Column | str) -> Column:
    """Age band name, or ``unknown`` when the age is NULL."""
    age = _col(age)
    expr = F.when(age.isNull(), F.lit("unknown"))
    for lower, name in reversed(AGE_BANDS):
        expr = expr.when(age >= lower, F.lit(name))
    return expr.otherwise(F.lit(AGE_BANDS[0][1]))


def full_name(given: Column | str = "givenname", surname: Column | str = "surname") -> Column:
    """Trimmed given name, one space, trimmed surname; NULL parts count as empty.

    Only spaces at either end are removed; case and accents are kept, so an
    unknown customer shows as a single space.
    """
    return F.concat(F.coalesce(F.trim(_col(given)), F.lit("")), F.lit(" "),
                    F.coalesce(F.trim(_col(surname)), F.lit("")))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    ts = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def after_days_from_start(ts: Column | str, day: Column | str, days: int) -> Column:
    """True when ``ts`` is more than ``days`` days after the start (UTC) of ``day``."""
    ts, day = _col(ts), _col(day)
    return F.unix_micros(ts) > (F.unix_date(day).cast("long") + F.lit(days)) * F.lit(86_400_000_000)


def months_covered(month: Column | str) -> Column:
    """Aggregate: how many distinct months (1-12) occur among ``month`` values.

    Each month sets one bit of a 12-bit mask; OR-ing masks is a plain partial
    aggregate, unlike a distinct count.
    """
    return F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), _col(month) - 1))).cast("int")
