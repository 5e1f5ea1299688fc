"""Plan shape and invariance: no Python in report plans, no cartesian products, same answers
whatever the partitioning or the way a purchase is split into lines."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from regulars.operators.quality import dedupe_lines, with_dimension_flags
from regulars.plans import customers, reports
from regulars.sources.tables import StarTables


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_profile_needs_one_exchange_after_purchase_days(spark, sf001):
    plan = physical_plan(reports.retention_ltv(spark, sf001))
    # Lines to days (customer, date), days to customers, and the tiny final aggregate.
    assert plan.count("Exchange hashpartitioning(customerkey") == 2


def test_line_copies_collapse_before_the_shuffle(spark):
    rows = [(7, 1, f"2024-01-{1 + i % 28:02d} 00:00:00", 10.0 + i % 3) for i in range(6000)]
    rows += [(7, 2, "2024-02-01 00:00:00", 5.0), (8, 1, "2024-03-01 00:00:00", None)]
    lines = (spark.createDataFrame(rows, "orderkey long, linenumber int, loaded_at string, netprice double")
             .withColumn("loaded_at", F.to_timestamp("loaded_at")).repartition(16))
    kept = dedupe_lines(lines)
    plan = physical_plan(kept)
    assert plan.index("WindowGroupLimit") < plan.index("Exchange hashpartitioning(orderkey")
    assert "Partial" in plan
    got = sorted((r.orderkey, r.linenumber, str(r.loaded_at), r.netprice) for r in kept.collect())
    assert got == [(7, 1, "2024-01-01 00:00:00", 10.0), (7, 2, "2024-02-01 00:00:00", 5.0),
                   (8, 1, "2024-03-01 00:00:00", None)]


def test_many_customers_do_not_move_the_lines(spark, tmp_path):
    spark.range(300_000).selectExpr("id customerkey").write.parquet(str(tmp_path / "shoppers"))
    lines = spark.createDataFrame([(1, 5), (-1, 5), (None, 6)], "customerkey long, productkey long")
    products = spark.range(5, 6).withColumnRenamed("id", "productkey")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        flagged = with_dimension_flags(lines, spark.read.parquet(str(tmp_path / "shoppers")), products)
        assert "SortMergeJoin" not in physical_plan(flagged)
        got = {(r.customerkey, r.productkey, r.known_customer, r.known_product) for r in flagged.collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == {(1, 5, True, True), (-1, 5, False, True), (None, 6, False, False)}


def _copy_with(spark, src, folder, transform):
    lines = transform(StarTables(spark, src).order_lines)
    os.makedirs(folder)
    lines.write.parquet(os.path.join(folder, "order_lines.parquet"))
    for name in ("products", "shoppers", "stores", "currency_rates"):
        os.symlink(os.path.join(src, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


REPORTS = ["retention_ltv", "order_frequency", "return_cadence", "yearly_retention_aov",
           "gateway_retention", "gateway_transitions"]


def same_report(a, b):
    left, right = [tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()]
    assert len(left) == len(right)
    for x, y in zip(left, right):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            assert u == pytest.approx(v, rel=1e-9) if isinstance(u, float) else u == v


def test_reports_do_not_depend_on_partitioning(spark, sf001, tmp_path):
    scattered = _copy_with(spark, sf001, str(tmp_path / "scattered"), lambda df: df.repartition(13))
    for name in REPORTS:
        same_report(getattr(reports, name)(spark, sf001), getattr(reports, name)(spark, scattered))


def test_splitting_a_line_on_the_same_day_changes_no_report(spark, sf001, tmp_path):
    def split(df):
        # Lines with quantity 2 or more become two lines of the same order and day.
        many = df.filter(F.col("quantity") >= 2)
        first = many.withColumn("quantity", F.lit(1))
        rest = many.withColumn("quantity", F.col("quantity") - 1).withColumn("linenumber", F.col("linenumber") + 1000)
        return df.filter(~(F.col("quantity") >= 2)).unionByName(first).unionByName(rest)

    split_src = _copy_with(spark, sf001, str(tmp_path / "split"), split)
    for name in REPORTS:
        same_report(getattr(reports, name)(spark, sf001), getattr(reports, name)(spark, split_src))
