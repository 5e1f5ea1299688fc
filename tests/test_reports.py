"""The base view and the six cohort reports against their reference SQL."""

from __future__ import annotations

import pytest

from regulars.plans import reports
from regulars.plans.reference_sql import reference_sql
from tests.compare import check_against_sql

ORDERED = ["retention_ltv", "order_frequency", "return_cadence", "yearly_retention_aov",
           "gateway_retention"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_cohort_analysis_matches_reference_sql(spark, request, folder):
    src = request.getfixturevalue(folder)
    df = reports.cohort_analysis(spark, src)
    check_against_sql(df, reference_sql("cohort_analysis"), src)
    assert spark.table("cohort_analysis").count() == df.count()


def test_suite_and_exports_equal_reports_run_alone(spark, sf001, tmp_path):
    from regulars.plans import suite

    dest = str(tmp_path / "suite")
    first = {r.report_name: r.row_count for r in suite.run_report_suite(spark, sf001, dest=dest).collect()}
    again = {r.report_name: r.row_count for r in suite.run_report_suite(spark, sf001, dest=dest).collect()}
    assert first == again
    for name in suite.REPORTS:
        alone = getattr(reports, name)(spark, sf001)
        written = spark.read.parquet(str(tmp_path / "suite" / name))
        assert sorted(map(tuple, written.collect())) == sorted(map(tuple, alone.collect())), name
        assert first[name] == alone.count()
    exported = suite.export_reports(spark, sf001, dest=str(tmp_path / "exports")).collect()
    for row in exported:
        alone = getattr(reports, row.report_name)(spark, sf001)
        csv = spark.read.option("header", True).schema(alone.schema).csv(str(tmp_path / "exports" / row.report_name / "csv"))
        assert [tuple(r) for r in csv.collect()] == [tuple(r) for r in alone.collect()], row.report_name
        assert row.rows_written == alone.count()
        assert row.columns == ",".join(alone.columns)
