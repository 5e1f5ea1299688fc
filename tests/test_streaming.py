"""Streaming jobs equal their batch counterparts, including across a stop and restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from regulars.functions.money import net_revenue
from regulars.operators import cohort as C
from regulars.operators.quality import dedupe_lines, quarantine_reason
from regulars.sources.tables import scan_order_lines
from regulars.streaming import jobs
from tests.compare import assert_same_rows


def split_source(src: str, parts: int) -> tuple[str, list[str]]:
    """Copy order_lines into ``parts`` files in arrival order, in a new folder; returns (folder, files)."""
    table = pq.read_table(os.path.join(src, "order_lines.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    chunk = -(-table.num_rows // parts)
    staged = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * chunk, chunk), path)
        staged.append(path)
    return folder, staged


def arrive(files: list[str], dest_folder: str, start: int) -> None:
    """Move staged files into the watched folder with rising modification times."""
    os.makedirs(dest_folder, exist_ok=True)
    for i, path in enumerate(files):
        target = os.path.join(dest_folder, os.path.basename(path))
        os.rename(path, target)
        os.utime(target, (1_700_000_000 + start + i, 1_700_000_000 + start + i))


@pytest.fixture(scope="module")
def staged(sf001):
    """A source folder receiving sf0.001's lines in two instalments of three files each."""
    folder, files = split_source(sf001, 6)
    source = tempfile.mkdtemp(prefix="stream-watch-")
    watched = os.path.join(source, "order_lines.parquet")
    return source, watched, files


def run_in_two_halves(spark, job, staged, **kw):
    source, watched, files = staged
    dest = tempfile.mkdtemp(prefix="stream-out-")
    if not os.path.exists(watched) or not os.listdir(watched):
        arrive(files[:3], watched, 0)
    first = job(spark, source, dest=dest, max_files_per_trigger=1, **kw).count()
    if any(os.path.exists(f) for f in files[3:]):
        arrive(files[3:], watched, 10)
    return first, job(spark, source, dest=dest, max_files_per_trigger=1, **kw)


def test_ingest_keeps_each_valid_line_once(spark, sf001):
    result = jobs.stream_order_lines_ingest(spark, sf001, dest=tempfile.mkdtemp(prefix="ingest-"))
    lines = scan_order_lines(spark, sf001)
    expected = dedupe_lines(lines.filter(quarantine_reason().isNull()))
    assert result.columns == lines.columns
    assert_same_rows(result.collect(), expected.collect())


def test_profile_stream_equals_batch_profile_after_restart(spark, sf001, staged):
    first, result = run_in_two_halves(spark, jobs.stream_customer_profile, staged)
    assert first > 0
    lines = dedupe_lines(scan_order_lines(spark, sf001))
    profile = C.customer_profile(C.purchase_days(C.known_lines(lines)))
    expected = profile.select("customerkey", "first_purchase_date", "orders_in_window", "revenue_in_window",
                              "second_purchase_date", "last_purchase_date")
    assert_same_rows(result.collect(), expected.collect())


def test_second_order_events_equal_batch(spark, sf001):
    dest = tempfile.mkdtemp(prefix="events-")
    result = jobs.stream_second_order_events(spark, sf001, dest=dest)
    profile = C.customer_profile(C.purchase_days(C.known_lines(scan_order_lines(spark, sf001))))
    expected = (profile.filter(F.col("second_purchase_date").isNotNull())
                .select("customerkey", "first_purchase_date", "second_purchase_date",
                        F.col("days_to_second_order").alias("days_between"),
                        (F.col("days_to_second_order") <= 365).alias("within_365")))
    assert_same_rows(result.collect(), expected.collect())
    again = jobs.stream_second_order_events(spark, sf001, dest=dest)
    assert again.count() == result.count()


def test_arrival_lateness_equals_batch(spark, sf001):
    result = jobs.stream_arrival_lateness(spark, sf001, dest=tempfile.mkdtemp(prefix="lateness-"))
    lines = scan_order_lines(spark, sf001)
    day = F.to_date(F.date_format(F.to_utc_timestamp("loaded_at", spark.conf.get("spark.sql.session.timeZone")),
                                  "yyyy-MM-dd"))
    delay = F.datediff(day, "orderdate")
    expected = (lines.groupBy(day.alias("arrival_date"))
                .agg(F.count(F.lit(1)), F.count_if(delay > 3), F.count_if(F.col("orderdate").isNull()), F.max(delay)))
    assert_same_rows(result.collect(), expected.collect())


def test_active_buyers_within_three_percent(spark, sf001):
    result = {r.month: r for r in jobs.approx_daily_active_buyers(spark, sf001,
                                                                 dest=tempfile.mkdtemp(prefix="buyers-")).collect()}
    known = C.known_lines(scan_order_lines(spark, sf001))
    exact = (known.groupBy(F.trunc("orderdate", "month").alias("month"))
             .agg(F.count_distinct("customerkey").alias("b"), F.count(F.lit(1)).alias("n"),
                  F.sum(net_revenue()).alias("r")).collect())
    assert len(exact) == len(result)
    for row in exact:
        got = result[row.month]
        assert got.lines == row.n
        assert got.revenue == pytest.approx(row.r, rel=1e-9)
        assert abs(got.buyers - row.b) <= max(1, 0.03 * row.b)


def test_profile_stream_on_odd_rows_equals_batch(spark, odd):
    result = jobs.stream_customer_profile(spark, odd, dest=tempfile.mkdtemp(prefix="odd-profile-"))
    lines = dedupe_lines(scan_order_lines(spark, odd))
    profile = C.customer_profile(C.purchase_days(C.known_lines(lines)))
    expected = profile.select("customerkey", "first_purchase_date", "orders_in_window", "revenue_in_window",
                              "second_purchase_date", "last_purchase_date")
    assert_same_rows(result.collect(), expected.collect())
