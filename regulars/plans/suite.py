"""Running the reports together: exports, the resumable suite, reconciliation, restatement."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.labels import frequency_bucket, retention_segment
from regulars.functions.money import nearly_equal, net_revenue, pct
from regulars.operators import cohort as C
from regulars.operators import gateway as G
from regulars.operators.dimensions import with_display_details
from regulars.plans import reports as R
from regulars.session import shared_dir
from regulars.sources.sinks import export_report, output_dir, write_table
from regulars.sources.tables import StarTables
from regulars.spec import CohortSpec, resolve_spec

# The six reports in their numbered order.
REPORTS = ("retention_ltv", "order_frequency", "return_cadence", "yearly_retention_aov",
           "gateway_retention", "gateway_transitions")


class SuiteInputs:
    """The two customer profiles the six reports share, each written once per run.

    The plain profile feeds retention, frequency, cadence and the yearly
    report; the gateway profile (lines with a catalogue row, with baskets)
    feeds the gateway reports. Writing them to the shared folder means the
    line scan and both shuffles run once for all six reports, and later
    stages restart from the written tables if an executor is lost.
    """

    def __init__(self, spark: SparkSession, src: str, work: str, as_of=None, spec: CohortSpec | None = None):
        self.spark, self.work = spark, work
        self.spec = resolve_spec(as_of, spec)
        self.tables = StarTables(spark, src)

    @cached_property
    def profile(self) -> DataFrame:
        known = C.known_lines(self.tables.order_lines, self.spec.as_of)
        built = C.customer_profile(C.purchase_days(known), self.spec.window_days)
        return write_table(built, os.path.join(self.work, "profile"))

    @cached_property
    def gateway_profile(self) -> DataFrame:
        days = G.basket_days(self.tables.order_lines, self.tables.products, self.spec.as_of)
        built = C.customer_profile(days, self.spec.window_days, carry=G.BASKET_COLUMNS)
        return write_table(built, os.path.join(self.work, "gateway_profile"))

    @property
    def anchor(self):
        """The latest order date: every known line's date is some customer's purchase day."""
        return self.profile.agg(F.max("last_purchase_date")).scalar()

    def cohort(self) -> DataFrame:
        return C.mature_cohort(self.profile, self.anchor, self.spec)

    def gateway_cohort(self) -> DataFrame:
        return C.mature_cohort(self.gateway_profile, self.anchor, self.spec)

    def report(self, name: str) -> DataFrame:
        cohort, gateway = self.cohort, self.gateway_cohort
        builders: dict[str, Callable[[], DataFrame]] = {
            "retention_ltv": lambda: R.retention_ltv_report(cohort()),
            "order_frequency": lambda: R.order_frequency_report(cohort()),
            "return_cadence": lambda: R.return_cadence_report(cohort()),
            "yearly_retention_aov": lambda: R.yearly_retention_aov_report(
                C.eligible_customers(self.profile, self.anchor, self.spec)),
            "gateway_retention": lambda: R.gateway_retention_report(gateway()),
            "gateway_transitions": lambda: R.gateway_transitions_report(gateway()),
        }
        return builders[name]()


def export_reports(spark: SparkSession, src: str, dest: str | None = None, as_of=None) -> DataFrame:
    """Write the six reports for spreadsheets and BI tools: one headed CSV and one Parquet copy each."""
    out = output_dir(spark, "report_exports", dest)
    inputs = SuiteInputs(spark, src, os.path.join(out, "_inputs"), as_of)
    rows = []
    for name in REPORTS:
        report = inputs.report(name)
        written = export_report(report, os.path.join(out, name))
        rows.append((name, written, ",".join(report.columns)))
    return spark.createDataFrame(rows, "report_name string, rows_written bigint, columns string")


def _fingerprint(spark: SparkSession, src: str, as_of) -> str:
    """Identity of the suite's inputs: ``as_of`` and path, size and change time of every file of the three tables it reads."""
    t = StarTables(spark, src)
    about = [F.col(f"_metadata.{c}").cast("string") for c in ("file_path", "file_size", "file_modification_time")]
    files = sorted(tuple(r) for df in (t.order_lines, t.shoppers, t.products) for r in df.select(*about).distinct().collect())
    return hashlib.sha256(json.dumps([files, str(as_of)]).encode()).hexdigest()[:16]


def _completed(spark: SparkSession, marker: str, fingerprint: str) -> int | None:
    """Row count recorded by a finished step with the same inputs, else None."""
    try:
        record = spark.read.json(marker).collect()
    except Exception:
        return None
    if record and record[0]["fingerprint"] == fingerprint:
        return int(record[0]["row_count"])
    return None


def run_report_suite(spark: SparkSession, src: str, dest: str | None = None, as_of=None) -> DataFrame:
    """Run the base view and the six reports in order, each written as a table; resumable.

    After a report's table is written, a completion record with the inputs'
    fingerprint is written beside it. A rerun with the same inputs and
    ``as_of`` skips every report whose record exists and redoes the rest, so
    a stop part-way through never leaves a half-written table counted as done.
    """
    fingerprint = _fingerprint(spark, src, as_of)
    out = dest or os.path.join(shared_dir(spark), "report_suite", fingerprint)
    t = StarTables(spark, src)
    inputs = SuiteInputs(spark, src, os.path.join(out, "_inputs", fingerprint), as_of)
    steps = [("cohort_analysis", lambda: R.cohort_analysis_view(C.known_lines(t.order_lines, as_of), t.shoppers))]
    steps += [(name, (lambda n=name: inputs.report(n))) for name in REPORTS]
    rows = []
    for step, (name, build) in enumerate(steps, start=1):
        marker = os.path.join(out, "_done", name)
        count = _completed(spark, marker, fingerprint)
        if count is None:
            count = write_table(build(), os.path.join(out, name)).count()
            spark.createDataFrame([(fingerprint, count)], "fingerprint string, row_count bigint") \
                .coalesce(1).write.mode("overwrite").json(marker)
        rows.append((step, name, count))
    return spark.createDataFrame(rows, "step int, report_name string, row_count bigint")


def customer_summary_table(spark: SparkSession, src: str, dest: str | None = None, as_of=None,
                           spec: CohortSpec | None = None) -> DataFrame:
    """One row per customer for BI tools: profile, labels, cohort membership and display details."""
    spec = resolve_spec(as_of, spec)
    t = StarTables(spark, src)
    known = C.known_lines(t.order_lines, spec.as_of)
    profile = C.customer_profile(C.purchase_days(known), spec.window_days)
    summary = with_display_details(profile, t.shoppers).select(
        "customerkey", "first_purchase_date", "cohort_year", "orders_in_window", "revenue_in_window",
        "days_to_second_order", "full_name", "age", "countryfull",
        C.in_gate("first_purchase_date", C.anchor_value(known), spec).alias("in_mature_cohort"),
        F.coalesce(retention_segment("orders_in_window"), F.lit("Retained_Cust")).alias("customer_segment"),
        frequency_bucket("orders_in_window").alias("order_frequency_bucket"))
    return write_table(summary, output_dir(spark, "customer_summary", dest))


def _check(spark: SparkSession, name: str, left: DataFrame, right: DataFrame) -> DataFrame:
    """One reconciliation row from two one-value frames, each read as a scalar subquery."""
    joined = spark.range(1).select(left.select(F.col(left.columns[0]).cast("double")).scalar().alias("left_value"),
                                   right.select(F.col(right.columns[0]).cast("double")).scalar().alias("right_value"))
    return joined.select(F.lit(name).alias("check_name"), "left_value", "right_value",
                         F.coalesce(F.col("left_value") == F.col("right_value"),
                                    F.col("left_value").isNull() & F.col("right_value").isNull())
                         .alias("passed"))


def reconcile_reports(spark: SparkSession, src: str, as_of=None, dest: str | None = None) -> DataFrame:
    """Cross-checks between the six reports, one row per check with both sides and the verdict.

    The reports are built from the suite's two written profiles, so the order
    lines are scanned and shuffled once for all of them.
    """
    inputs = SuiteInputs(spark, src, output_dir(spark, "reconcile", dest), as_of)
    r1, r2, r3, r4, r5, r6 = (inputs.report(name) for name in REPORTS)
    cohort = inputs.cohort()

    def one(df: DataFrame, expr) -> DataFrame:
        return df.agg(expr.alias("v"))

    seg = F.col("customer_segment")
    retained = F.sum(F.when(seg == "Retained_Cust", F.col("total_customer_count")))
    churned = F.sum(F.when(seg == "Churned_Cust", F.col("total_customer_count")))
    bucket = F.col("order_frequency_bucket")
    baseline = r5.agg(F.max("company_baseline_rate_pct").alias("v"))
    rate = r1.agg(F.coalesce(retained, F.lit(0)).alias("r"), F.sum("total_customer_count").alias("n")) \
        .select(pct("r", "n", 2).alias("v"))
    totals = r5.select(F.col("subcategoryname").alias("order1_gateway_subcategory"), "retained_customer_count")
    zero = spark.range(1).select(F.lit(0).alias("v"))
    checks = [
        _check(spark, "retained_vs_cadence", one(r1, retained),
               one(r3, F.sum(F.when(F.col("return_window_bucket") != "05. 365+ Days",
                                    F.col("repeat_customer_count"))))),
        _check(spark, "cohort_vs_cadence", one(r1, F.sum("total_customer_count")), one(cohort, F.count(F.lit(1)))),
        _check(spark, "churned_vs_frequency", one(r1, churned),
               one(r2, F.sum(F.when(bucket == "1_Order", F.col("total_customer_count"))))),
        _check(spark, "retained_vs_frequency", one(r1, retained),
               one(r2, F.sum(F.when(bucket != "1_Order", F.col("total_customer_count"))))),
        _check(spark, "baseline_vs_rate", rate, baseline),
        _check(spark, "gateway_totals",
               one(r6.join(totals, "order1_gateway_subcategory", "left"),
                   F.count_if(~F.coalesce(F.col("total_gateway_retained_customers")
                                          == F.col("retained_customer_count"), F.lit(False)))), zero),
        _check(spark, "yearly_sum",
               one(r4, F.count_if(F.col("churned_customer_count") + F.col("retained_customer_count")
                                  != F.col("total_acquired_customers"))), zero),
        _check(spark, "pair_bounds",
               one(r6, F.count_if(~((F.col("customers_reaching_3plus_orders") <= F.col("pair_customer_count"))
                                    & (F.col("pair_customer_count") <= F.col("total_gateway_retained_customers"))))),
               zero),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def _long_form(df: DataFrame, report: str, key: str) -> DataFrame:
    """A report as (report_name, row_key, measure, value) rows."""
    measures = [c for c in df.columns if c != key]
    return (df.select(F.col(key).alias("row_key"), *[F.col(m).cast("double").alias(m) for m in measures])
            .unpivot("row_key", measures, "measure", "value")
            .withColumn("report_name", F.lit(report)))


def _restatable_reports(days: DataFrame, spec: CohortSpec) -> DataFrame:
    cohort = C.mature_cohort(C.customer_profile(days, spec.window_days), C.anchor_value(days), spec)
    return (_long_form(R.retention_ltv_report(cohort), "retention_ltv", "customer_segment")
            .unionByName(_long_form(R.order_frequency_report(cohort), "order_frequency", "order_frequency_bucket"))
            .unionByName(_long_form(R.return_cadence_report(cohort), "return_cadence", "return_window_bucket")))


def late_line_restatement(spark: SparkSession, src: str, cutoff=None, as_of=None, dest: str | None = None) -> DataFrame:
    """Report values that change once lines loaded after ``cutoff`` arrive.

    Compares retention_ltv, order_frequency and return_cadence computed from
    lines loaded at or before ``cutoff`` with the same reports over all lines.
    Without a cutoff the reports are taken as published when the latest order
    date's month began. One pass over the lines writes both versions of every
    purchase day; all reports come from that table.
    """
    lines = StarTables(spark, src).order_lines
    published = F.lit(str(cutoff)).cast("timestamp") if cutoff else C.latest_month_start(lines)
    early = F.col("loaded_at") <= published
    days = C.known_lines(lines, as_of).groupBy("customerkey", "orderdate").agg(
        F.sum(net_revenue()).alias("revenue"), F.sum(F.when(early, net_revenue())).alias("early_revenue"), F.bool_or(early).alias("early"))
    days = write_table(days, output_dir(spark, "restatement", dest))
    spec = CohortSpec(as_of=as_of)
    published_days = days.where("early").select("customerkey", "orderdate", F.col("early_revenue").alias("revenue"))
    before = _restatable_reports(published_days, spec).withColumnRenamed("value", "before_value")
    after = _restatable_reports(days, spec).withColumnRenamed("value", "after_value")
    keys = ["report_name", "row_key", "measure"]
    changed = before.join(after, keys, "full_outer").filter(~nearly_equal("before_value", "after_value"))
    return changed.select(*keys, "before_value", "after_value").orderBy(*keys)
