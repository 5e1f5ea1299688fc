"""Jobs without reference SQL: approximations against exact answers, models, laws and brute force."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from regulars.operators import cohort as C
from regulars.plans import gateways, quality, reports, suite, yearly
from regulars.sources.tables import StarTables
from regulars.spec import CohortSpec
from tests.tables import product, shopper


def test_gap_quantiles_are_within_one_percent_of_exact_rank(spark, sf01):
    got = {r.cohort_year: r for r in yearly.second_order_gap_quantiles(spark, sf01).collect()}
    profile = C.customer_profile(C.purchase_days(C.known_lines(StarTables(spark, sf01).order_lines)))
    gaps = defaultdict(list)
    for r in profile.filter(F.col("days_to_second_order").isNotNull()).collect():
        gaps[r.cohort_year].append(r.days_to_second_order)
    assert set(got) == set(gaps)
    for year, values in gaps.items():
        values.sort()
        n = len(values)
        assert got[year].returners == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = getattr(got[year], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(0.01 * n, 0)


def test_approx_reach_against_exact_acquisition(spark, sf01):
    exact = {r.subcategoryname: r.acquired_customers for r in gateways.gateway_acquisition(spark, sf01).collect()}
    approx = {r.subcategoryname: r.acquired_customers for r in gateways.approx_gateway_reach(spark, sf01).collect()}
    assert set(exact) == set(approx)
    for name, count in exact.items():
        if count < 1000:
            assert approx[name] == count
        else:
            assert abs(approx[name] - count) <= 0.05 * count


def test_restatement_with_a_cutoff_matches_reports_on_loaded_lines(spark, sf001, tmp_path):
    cutoff = "2023-06-01 00:00:00"
    changes = suite.late_line_restatement(spark, sf001, cutoff=cutoff).collect()
    lines = StarTables(spark, sf001).order_lines
    early = str(tmp_path / "early")
    os.makedirs(early)
    lines.filter(F.col("loaded_at") <= F.lit(cutoff).cast("timestamp")).write.parquet(
        os.path.join(early, "order_lines.parquet"))
    before = {r[0]: r for r in reports.retention_ltv(spark, early).collect()}
    after = {r[0]: r for r in reports.retention_ltv(spark, sf001).collect()}
    seen = {(c.row_key, c.measure): c for c in changes if c.report_name == "retention_ltv"}
    for key in set(before) | set(after):
        for measure in reports.retention_ltv(spark, sf001).columns[1:]:
            b = before.get(key)[measure] if key in before else None
            a = after.get(key)[measure] if key in after else None
            if b != a:
                change = seen[(key, measure)]
                assert change.before_value == pytest.approx(b) and change.after_value == pytest.approx(a)
            else:
                assert (key, measure) not in seen


def test_reconciliation_passes(spark, sf001):
    checks = {r.check_name: r for r in suite.reconcile_reports(spark, sf001).collect()}
    assert len(checks) == 8
    for name, row in checks.items():
        if name != "baseline_vs_rate":
            assert row.passed, name


def first_cohort_count(spark, src):
    return C.known_lines(StarTables(spark, src).order_lines).select("customerkey").distinct().count()


def test_merging_shopper_batches_in_any_order_gives_one_pass(spark, sf001, tmp_path):
    shoppers = StarTables(spark, sf001).shoppers
    one_pass = sorted(map(tuple, quality.current_shoppers(spark, sf001, dest=None).collect()))
    parts = shoppers.randomSplit([0.3, 0.3, 0.4], seed=3)
    for order in ((0, 1, 2), (2, 0, 1)):
        for i in (*order, order[0]):  # the last one repeats the first
            current = quality.merge_shoppers(parts[i], str(tmp_path / str(order)))
        assert sorted(map(tuple, current.collect())) == one_pass
    assert sorted(map(tuple, quality.current_shoppers(spark, sf001, dest=str(tmp_path / str(order))).collect())) == one_pass


def test_dedupe_is_idempotent_and_keeps_one_row_per_line(spark, sf001, tmp_path):
    once = quality.dedupe_order_lines(spark, sf001, dest=str(tmp_path / "once"))
    again_src = str(tmp_path / "again_src")
    os.makedirs(again_src)
    once.write.parquet(os.path.join(again_src, "order_lines.parquet"))
    twice = quality.dedupe_order_lines(spark, again_src, dest=str(tmp_path / "twice"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    lines = StarTables(spark, sf001).order_lines
    assert once.count() == lines.select("orderkey", "linenumber").distinct().count()


def test_load_replaces_on_rerun(spark, sf001, tmp_path):
    first = sorted(map(tuple, quality.load_star_tables(spark, sf001, dest=str(tmp_path)).collect()))
    second = sorted(map(tuple, quality.load_star_tables(spark, sf001, dest=str(tmp_path)).collect()))
    assert first == second
    assert all(r[1] == r[2] + r[3] for r in first)
    assert spark.read.parquet(str(tmp_path / "order_lines")).count() == dict((r[0], r[2]) for r in first)["order_lines"]


def test_selected_gateways_row_counts_each_customer_once(spark, sf01):
    chosen = ["Wall Displays", "Power Banks"]
    rows = {r.gateway: r for r in gateways.kpis_by_gateway(spark, sf01, gateways=chosen).collect()}
    t = StarTables(spark, sf01)
    from regulars.operators.gateway import gateway_cohort
    cohort = gateway_cohort(t.order_lines, t.products, CohortSpec())
    having = cohort.filter(F.arrays_overlap("subcategories_1", F.array(*[F.lit(g) for g in chosen])))
    assert rows["(selected)"].acquired == having.count()
    assert rows["(selected)"].acquired <= rows["Wall Displays"].acquired + rows["Power Banks"].acquired


def test_top_destinations_for_given_gateways(spark, sf01):
    rows = gateways.top_destinations(spark, sf01, gateways=["Speakers"], k=2).collect()
    assert [r.gateway for r in rows] == ["Speakers", "Speakers"] and [r.rank for r in rows] == [1, 2]
    pairs = [r for r in reports.gateway_transitions(spark, sf01).collect() if r.order1_gateway_subcategory == "Speakers"]
    assert [(r.destination, r.pair_customer_count) for r in rows] == [
        (p.order2_destination_subcategory, p.pair_customer_count) for p in pairs[:2]]


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_cross_sell_suggests_what_follows_the_basket(spark, request, tables):
    src = request.getfixturevalue(tables)
    t = StarTables(spark, src)
    bought, days = defaultdict(set), defaultdict(set)
    for r in C.known_lines(t.order_lines).join(t.products, "productkey").select("customerkey", "orderdate", "subcategoryname").collect():
        days[r.customerkey].add(r.orderdate)
        bought[r.customerkey].add(r.subcategoryname)
    rates = defaultdict(dict)
    for r in reports.gateway_transitions(spark, src).filter("order2_destination_subcategory is not null").collect():
        rates[r.order1_gateway_subcategory][r.order2_destination_subcategory] = r.incidence_rate_pct
    expected = []
    for customer in (c for c in days if len(days[c]) == 1):
        best = defaultdict(float)
        for name in bought[customer]:
            for destination, rate in rates.get(name, {}).items():
                best[destination] = max(best[destination], rate)
        ranked = sorted(best.items(), key=lambda x: (-x[1], x[0].encode()))[:3]
        expected += [(customer, rank, *pick) for rank, pick in enumerate(ranked, 1)]
    got = [tuple(r) for r in gateways.cross_sell_suggestions(spark, src).collect()]
    assert got == sorted(expected) and got
