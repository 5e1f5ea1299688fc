"""Persons with several keys, the profile change feed and the retention forecast, on made-up rows and against plain counts."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from regulars.operators import cohort as C
from regulars.operators import components
from regulars.plans import change_feed, customers, people, returns
from regulars.sources.tables import StarTables
from tests.tables import line, product, write_star

BORN, OTHER = dt.date(1990, 5, 1), dt.date(1985, 2, 3)
ACCOUNT = "customerkey long, givenname string, surname string, birthday date, city string, state string, countryfull string"


def test_accounts_of_one_person_meet(spark, tmp_path):
    # Made-up people: 1 to 4 are one who moved, then changed surname; 5 and 6 are twins; 7 and 8 write their name in Greek.
    accounts = [(1, "Zoé", "Lind", BORN, "Bonn", "NW"), (2, " ZOE ", "lind", BORN, "Köln", "NW"), (4, "zoe", "Berg", BORN, "KOLN", "NW"),
                (3, unicodedata.normalize("NFD", "Zoé"), "Berg", BORN, None, None), (5, "Ida", "Roth", OTHER, "Bonn", "NW"),
                (6, "Eva", "Roth", OTHER, "Bonn", "NW"), (7, "Ελένη", "Δρυ", OTHER, None, None), (8, "ΕΛΕΝΗ", "ΔΡΥ", OTHER, "Bonn", "NW"),
                (9, None, "Roth", OTHER, "Bonn", "NW"), (10, "Ida", "Roth", None, "Bonn", "NW"), (11, " ", "Roth", OTHER, "Bonn", "NW")]
    rows = [(*a, "Germany") for a in accounts] + [(12, *accounts[0][1:], "Austria"), (13, *accounts[0][1:], None)]
    found = dict(map(tuple, people.person_keys(spark.createDataFrame(rows, ACCOUNT), str(tmp_path)).collect()))
    assert found == {k: {2: 1, 3: 1, 4: 1, 8: 7}.get(k, k) for k in range(1, 14)}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_persons_match_a_plain_search(spark, request, folder):
    src = request.getfixturevalue(folder)
    tables = [pd.read_parquet(os.path.join(src, f"{t}.parquet")) for t in ("shoppers", "other_accounts")]
    columns = ["customerkey", "birthday", "givenname", "surname", "city", "state", "countryfull"]
    person: dict[int, int] = {}

    def root(key):
        while person.setdefault(key, key) != key:
            key = person[key]
        return key

    def plain(text):
        parts = unicodedata.normalize("NFD", text.upper()) if isinstance(text, str) else ""
        return "".join(c for c in parts if unicodedata.category(c) != "Mn").strip()

    first: dict[tuple, int] = {}
    for key, born, *texts in pd.concat([t[columns] for t in tables]).itertuples(index=False):
        given, surname, city, state, country = map(plain, texts)
        root(key)
        for place in ((surname,), (city, state)):
            if born and given and country and all(place):
                a, b = root(key), root(first.setdefault((born, given, country, *place), key))
                person[max(a, b)] = min(a, b)
    rows = people.customer_identity_resolution(spark, src).collect()
    assert len(rows) == len(person) and {tuple(r) for r in rows} == {(key, root(key)) for key in person}


def test_one_node_with_a_third_of_all_links_is_shared_out(spark):
    links = spark.range(3000).selectExpr("id + 10 node", "if(id < 1000, 0, id % 500 + 5000) other").selectExpr(
        "greatest(node, other) other", "least(node, other) node").where("node <> other")
    settings = {"spark.sql.shuffle.partitions": "64", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = components._with_least(links, links, 3000)
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == links.count() and max(sizes) < 0.06 * sum(sizes)


def test_return_under_another_key_is_retention(spark):
    days = spark.createDataFrame([(1, "2023-01-10", 10.0), (2, "2023-03-10", 30.0), (3, "2023-01-10", 20.0), (9, "2024-06-01", 1.0)],
                                 "customerkey long, orderdate string, revenue double").withColumn("orderdate", F.to_date("orderdate"))
    same = days.select("customerkey", F.col("customerkey").alias("person_key")).distinct()
    merged = same.withColumn("person_key", F.when(F.col("customerkey") == 2, 1).otherwise(F.col("customerkey")))
    rows = {r[0]: r for r in people.retention_by_person(days, merged).collect()}
    assert rows["Churned_Cust"].key_customer_count == 3 and rows["Churned_Cust"].person_customer_count == 1
    assert rows["Retained_Cust"].key_customer_count is None and rows["Retained_Cust"].person_avg_ltv == 40.0
    assert rows["Retained_Cust"].person_ltv_multiplier == 2.0
    for r in people.retention_by_person(days, same).collect():
        assert r[1::2] == r[2::2]


def test_loads_in_any_order_end_in_the_same_profiles(spark, sf001, tmp_path):
    lines = StarTables(spark, sf001).order_lines
    parts = [lines.where(F.pmod(F.hash("orderkey"), F.lit(3)) == i) for i in range(3)]
    whole = {r.customerkey: r for r in customers.customer_profile(spark, sf001).collect()}
    for name, order in (("a", (0, 1, 2)), ("b", (2, 0, 1))):
        for load, part in enumerate(order):
            changes = change_feed.merge_load(parts[part], load, str(tmp_path / name))
        again = change_feed.merge_load(parts[order[-1]], 2, str(tmp_path / name))  # repeated, counts once
        assert again.count() == changes.count() > 0
        stored = spark.read.parquet(str(tmp_path / name / "profiles" / "load=2")).collect()
        assert len(stored) == len(whole)
        for r in stored:
            own = whole[r.customerkey]
            assert (r.first_purchase_date, r.orders_in_window, r.days_to_second_order) == (
                own.first_purchase_date, own.orders_in_window, own.days_to_second_order)
            assert r.revenue_in_window == pytest.approx(own.revenue_in_window)


def test_forecast_matches_plain_counts(spark, sf001, tmp_path):
    rows = returns.cohort_retention_forecast(spark, sf001, dest=str(tmp_path)).collect()
    dates: dict = {}
    for r in C.known_lines(StarTables(spark, sf001).order_lines).select("customerkey", "orderdate").distinct().collect():
        dates.setdefault(r.customerkey, []).append(r.orderdate)
    anchor = max(d for own in dates.values() for d in own)
    people_ = [(min(own), (anchor - min(own)).days, (sorted(own)[1] - min(own)).days if len(own) > 1 else None) for own in dates.values()]
    share, stay = [0.0], 1.0
    for day in range(1, 366):
        at_risk = sum(gap >= day if gap is not None else age >= day for _, age, gap in people_)
        stay *= 1 - sum(gap == day for *_, gap in people_) / at_risk if at_risk else 1
        share.append(1 - stay)
    expected: dict = {}
    for first, age, gap in people_:
        month = expected.setdefault(first.replace(day=1), [0, 0, 0.0, age])
        back = gap is not None and gap <= 365
        waits = gap is None and age < 365 and share[age] < 1
        month[:] = month[0] + 1, month[1] + back, month[2] + back + ((share[365] - share[age]) / (1 - share[age]) if waits else 0), min(month[3], age)
    expected = {m: v for m, v in expected.items() if v[3] < 365}
    assert {r.cohort_month: (r.customers, r.retained_so_far) for r in rows} == {m: (v[0], v[1]) for m, v in expected.items()}
    assert all(r.expected_retained == pytest.approx(expected[r.cohort_month][2]) for r in rows) and len(rows) >= 12
    assert spark.read.parquet(str(tmp_path / "return_curve")).count() == 366


def test_replacement_needs_an_earlier_purchase(spark):
    bought = [("2020-01-01", 1), ("2022-01-01", 1), ("2022-01-01", 2), ("2022-06-01", 2)]
    src = write_star(spark, order_lines=[line(i, 0, day, 7, p, 1, 1.0) for i, (day, p) in enumerate(bought)],
                     products=[product(1, 1, "Cables "), product(2, 2, "Lamps")])
    assert [tuple(r) for r in returns.replacement_cycles(spark, src).collect()] == [("Cables ", 1, 1, 100.0, 731.0), ("Lamps", 1, 0, 0.0, None)]
