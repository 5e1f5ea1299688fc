"""Hand-worked cases: boundaries, NULLs, ties and rounding, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from regulars.functions.money import pct
from regulars.operators.cohort import gate_frame
from regulars.plans import customers, gateways, reports
from regulars.plans.breakdowns import winback_split
from regulars.spec import CohortSpec
from tests.tables import line, product, shopper, write_star

# Made-up order lines around the anchor 2024-04-20: gate [2022-04-20, 2023-04-20].
EDGE_LINES = [
    line(101, 0, "2022-04-20", 1, 10, 1, 100.0),      # on the lower bound
    line(101, 1, "2022-04-20", 1, 11, 2, 25.0, 0.5),  # same subcategory twice; divides by the rate
    line(201, 0, "2022-04-19", 2, 10, 1, 10.0),       # one day too early
    line(202, 0, "2022-05-01", 2, 20, 1, 10.0),       # must not look like a new customer
    line(301, 0, "2023-04-20", 3, 10, 1, 100.0),      # on the upper bound
    line(302, 0, "2024-04-19", 3, 20, 1, 200.0),      # day 365 across a leap day: retained
    line(401, 0, "2023-04-21", 4, 10, 1, 10.0),       # one day too late
    line(402, 0, "2024-04-20", 4, 10, 1, 10.0),       # sets the anchor
    line(501, 0, "2022-06-01", 5, 40, 1, 60.0),       # gateway with nobody retained
    line(502, 0, "2022-06-01", 5, 40, 1, 40.0),       # second order on the same day: churned
    line(601, 0, "2022-06-01", 6, 20, 1, 150.0),
    line(602, 0, "2023-06-02", 6, 20, 1, 999.0),      # day 366: win-back; revenue excluded
    line(701, 0, "2022-07-01", 7, 10, 1, 100.0),      # two gateways
    line(701, 1, "2022-07-01", 7, 20, 1, 50.0),
    line(702, 0, "2022-09-29", 7, 20, 1, 50.0),       # day 90; two destinations
    line(702, 1, "2022-09-29", 7, 30, 1, 100.0),
    line(703, 0, "2023-01-17", 7, 10, 1, 200.0),      # third order
    line(801, 0, "2022-07-01", 8, 11, 1, 80.0),       # no customer row
    line(802, 0, "2022-09-30", 8, 20, 1, 120.0),      # day 91
    line(901, 0, "2022-08-01", 9, 99, 1, 100.0),      # no product row
    line(902, 0, "2023-02-01", 9, 20, 1, 300.0),      # retained in R1 but a one-time buyer in R5
]
EDGE_PRODUCTS = [product(10, 1, "Audio"), product(11, 1, "Audio"), product(20, 2, "Books"),
                 product(30, 3, "Cables "), product(40, 4, "Desks")]
EDGE_SHOPPERS = [shopper(1, " Ada ", " Park ", 30, "Canada"), shopper(2, "Bo", None, 41, "France")]


@pytest.fixture(scope="module")
def edge(spark):
    return write_star(spark, EDGE_LINES, EDGE_PRODUCTS, EDGE_SHOPPERS)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_base_view(spark, edge):
    view = {(r.customerkey, r.orderdate): r for r in reports.cohort_analysis(spark, edge).collect()}
    assert len(view) == 17
    ada = view[(1, dt.date(2022, 4, 20))]
    assert (ada.total_net_revenue, ada.num_orders, ada.full_name) == (200.0, 2, "Ada Park")
    assert view[(2, dt.date(2022, 4, 19))].full_name == "Bo "
    assert view[(8, dt.date(2022, 7, 1))].full_name == " "
    assert view[(8, dt.date(2022, 7, 1))].age is None


def test_retention_ltv(spark, edge):
    assert rows(reports.retention_ltv(spark, edge)) == [
        ("Churned_Cust", 3, 42.9, 450.0, 24.3, 150.0, 1.0),
        ("Retained_Cust", 4, 57.1, 1400.0, 75.7, 350.0, 2.33),
    ]


def test_order_frequency(spark, edge):
    assert rows(reports.order_frequency(spark, edge)) == [
        ("1_Order", 3, 42.9, 450.0, 24.3),
        ("2_Orders", 3, 42.9, 900.0, 48.6),
        ("3+_Orders", 1, 14.3, 500.0, 27.0),
    ]


def test_return_cadence(spark, edge):
    got = rows(reports.return_cadence(spark, edge))
    assert [r[0] for r in got] == ["01. 0-90 Days", "02. 91-180 Days", "03. 181-270 Days",
                                   "04. 271-365 Days", "05. 365+ Days"]
    assert all(r[1:] == (1, 20.0, 14.3) for r in got)


def test_yearly_has_no_complete_year(spark, edge):
    assert reports.yearly_retention_aov(spark, edge).count() == 0


def test_gateway_retention_rounds_before_subtracting(spark, edge):
    assert rows(reports.gateway_retention(spark, edge)) == [
        ("Audio", 3, 4, 75.0, 42.86, 32.14),
        ("Books", 1, 3, 33.33, 42.86, -9.53),
    ]


def test_gateway_transitions(spark, edge):
    assert rows(reports.gateway_transitions(spark, edge)) == [
        ("Audio", "Books", 3, 3, 100.0, 1, 33.33),
        ("Audio", "Cables ", 1, 3, 33.33, 1, 100.0),
        ("Books", "Books", 1, 1, 100.0, 1, 100.0),
        ("Books", "Cables ", 1, 1, 100.0, 1, 100.0),
    ]


def test_winback_split_law(spark, edge):
    split = dict((r[0], r[1]) for r in rows(winback_split(spark, edge)))
    retained = dict((r[0], r[1]) for r in rows(reports.retention_ltv(spark, edge)))["Retained_Cust"]
    assert split["Retained"] == retained


# ---------------------------------------------------------------------------
# Yearly fixture: one new customer per listed month, returners 30 days later.


def yearly_lines():
    out, key = [], 1000
    plan = {2020: (range(1, 13), ()), 2021: (range(1, 13), (1, 2, 3)), 2022: (range(1, 12), (1,))}
    for year, (months, returners) in plan.items():
        for month in months:
            key += 1
            first = dt.date(year, month, 15)
            out.append(line(key, 0, first, key, 10, 1, 100.0))
            if month in returners:
                out.append(line(key + 100000, 0, first + dt.timedelta(days=30), key, 10, 1, 150.0))
    out.append(line(9, 0, "2024-04-20", 9, 10, 1, 1.0))
    return out


def test_yearly_retention_aov(spark):
    src = write_star(spark, yearly_lines(), EDGE_PRODUCTS)
    assert rows(reports.yearly_retention_aov(spark, src)) == [(2021, 12, 9, 3, 25.0, 100.0, 150.0)]


# ---------------------------------------------------------------------------
# Single-purpose cases.


def test_empty_sales_give_no_rows(spark):
    src = write_star(spark, [], EDGE_PRODUCTS)
    for job in (reports.retention_ltv, reports.order_frequency, reports.return_cadence,
                reports.yearly_retention_aov, reports.gateway_retention, reports.gateway_transitions):
        assert job(spark, src).count() == 0


def test_only_retained_customers(spark):
    src = write_star(spark, [line(1, 0, "2022-06-01", 1, 10, 1, 10.0), line(2, 0, "2022-07-01", 1, 10, 1, 10.0),
                             line(3, 0, "2024-04-20", 2, 10, 1, 1.0)], EDGE_PRODUCTS)
    got = rows(reports.retention_ltv(spark, src))
    assert len(got) == 1 and got[0][0] == "Retained_Cust" and got[0][-1] == 1.0


def test_zero_rate_is_an_error(spark):
    src = write_star(spark, [line(1, 0, "2022-06-01", 1, 10, 1, 10.0, 0.0),
                             line(3, 0, "2024-04-20", 2, 10, 1, 1.0)], EDGE_PRODUCTS)
    with pytest.raises(Exception) as caught:
        reports.retention_ltv(spark, src).collect()
    assert "DIVIDE_BY_ZERO" in str(caught.value) or isinstance(caught.value, ArithmeticException)


def test_null_revenue_still_counts_the_customer(spark):
    src = write_star(spark, [line(1, 0, "2022-06-01", 1, 10, 1, 100.0), line(2, 0, "2022-06-01", 2, 10, 1, 50.0, None),
                             line(3, 0, "2024-04-20", 3, 10, 1, 1.0)], EDGE_PRODUCTS)
    got = rows(reports.retention_ltv(spark, src))
    assert got[0][0] == "Churned_Cust" and got[0][1] == 2 and got[0][5] == 50.0


def test_null_subcategories(spark):
    products = EDGE_PRODUCTS + [product(50, None, None)]
    lines = [line(1, 0, "2022-06-01", 1, 50, 1, 10.0), line(2, 0, "2022-07-01", 1, 10, 1, 10.0),  # NULL on order 1
             line(3, 0, "2022-06-01", 2, 10, 1, 10.0), line(4, 0, "2022-07-01", 2, 50, 1, 10.0),  # NULL on order 2
             line(5, 0, "2024-04-20", 3, 10, 1, 1.0)]
    src = write_star(spark, lines, products)
    gateways_found = rows(reports.gateway_retention(spark, src))
    assert [g[0] for g in gateways_found] == ["Audio"]
    assert gateways_found[0][4] == 100.0  # both customers count in the baseline
    assert rows(gateways.baseline_retention(spark, src)) == [(2, 2, 100.0)]
    assert rows(reports.gateway_transitions(spark, src)) == [("Audio", None, 1, 1, 100.0, 0, 0.0)]


def test_leap_day_gate(spark):
    anchor = spark.createDataFrame([(dt.date(2024, 2, 29),)], "anchor_date date")
    assert gate_frame(anchor, CohortSpec()).collect()[0][1:] == (dt.date(2022, 2, 28), dt.date(2023, 2, 28))


def test_exact_percentages(spark):
    got = spark.range(1).select(pct(F.lit(23), F.lit(160), 2), pct(F.lit(201), F.lit(20000), 2),
                                pct(F.lit(1807), F.lit(8601), 2), pct(F.lit(30), F.lit(64), 2),
                                pct(F.lit(106), F.lit(309), 2), pct(F.lit(1807), F.lit(8601), 1)).collect()[0]
    assert tuple(got) == (14.38, 1.01, 21.01, 46.88, 34.30, 21.0)


def test_mature_cohort_members_edges(spark, edge):
    members = {r.customerkey for r in customers.mature_cohort_members(spark, edge).collect()}
    assert members == {1, 3, 5, 6, 7, 8, 9}
