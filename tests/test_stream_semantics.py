"""Streaming corner cases on made-up lines: late earlier dates and copies arriving later."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from regulars.sources.schemas import struct
from regulars.sources.tables import scan_order_lines
from regulars.streaming import alerts, jobs
from regulars.streaming.common import BatchLog
from tests.tables import line


def deliver(spark, source: str, batch: int, rows) -> None:
    """Drop one more file of made-up order lines into the watched folder."""
    folder = os.path.join(source, "order_lines.parquet")
    staging = os.path.join(tempfile.mkdtemp(prefix="batch-"), "rows")
    spark.createDataFrame(rows, struct("order_lines")).coalesce(1).write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(staging):
        if name.endswith(".parquet"):
            target = os.path.join(folder, f"batch-{batch:03d}-{name}")
            os.rename(os.path.join(staging, name), target)
            os.utime(target, (1_700_000_000 + batch, 1_700_000_000 + batch))


def test_late_earlier_date_corrects_the_event(spark):
    source, dest = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="events-")
    deliver(spark, source, 0, [line(1, 0, "2023-03-01", 7, 10, 1, 10.0), line(2, 0, "2023-05-01", 7, 10, 1, 10.0)])
    first = [tuple(r) for r in jobs.stream_second_order_events(spark, source, dest=dest).collect()]
    assert first == [(7, dt.date(2023, 3, 1), dt.date(2023, 5, 1), 61, True)]
    late = dt.datetime(2023, 6, 1, 12)
    deliver(spark, source, 1, [line(3, 0, "2022-01-10", 7, 10, 1, 10.0, loaded_at=late)])
    second = [tuple(r) for r in jobs.stream_second_order_events(spark, source, dest=dest).collect()]
    assert second == [(7, dt.date(2022, 1, 10), dt.date(2023, 3, 1), 415, False)]


def test_copy_arriving_in_a_later_batch_is_not_written_again(spark):
    source, dest = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="ingest-")
    original = line(1, 0, "2023-03-01", 7, 10, 1, 10.0)
    deliver(spark, source, 0, [original, line(2, 0, "2023-03-02", 8, 10, 1, 10.0)])
    assert jobs.stream_order_lines_ingest(spark, source, dest=dest).count() == 2
    deliver(spark, source, 1, [original, line(3, 0, "2023-03-03", 9, 10, 1, 10.0, None)])
    facts = jobs.stream_order_lines_ingest(spark, source, dest=dest)
    assert sorted(r.orderkey for r in facts.collect()) == [1, 2]
    quarantined = spark.read.parquet(os.path.join(dest, "quarantine"))
    assert [(r.orderkey, r.reason) for r in quarantined.collect()] == [(3, "null_rate")]


def test_one_pass_finds_invalid_lines_and_the_dates_of_the_others(spark, monkeypatch):
    source, dest, spans = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="ingest-"), []
    write = BatchLog.write_new_lines

    def noted(self, lines, batch_id, dates=None):
        spans.append(dates)
        return write(self, lines, batch_id, dates)

    monkeypatch.setattr(BatchLog, "write_new_lines", noted)
    deliver(spark, source, 0, [line(1, 0, "2023-03-01", 7, 10, 1, 10.0), line(2, 0, "2023-03-04", 8, 10, 1, 10.0)])
    deliver(spark, source, 1, [line(3, 0, "2020-01-01", None, 10, 1, 10.0), line(4, 0, None, 8, 10, 1, 10.0)])
    deliver(spark, source, 2, [line(2, 0, "2023-03-04", 8, 10, 1, 10.0), line(5, 0, "2023-03-02", 8, 10, 1, 10.0), line(6, 0, "2024-01-01", 8, 10, 1, 10.0, 0.0)])
    facts = jobs.stream_order_lines_ingest(spark, source, dest=dest, max_files_per_trigger=1)
    assert spans == [None, (None, None), (dt.date(2023, 3, 2), dt.date(2023, 3, 4))]
    assert sorted(r.orderkey for r in facts.collect()) == [1, 2, 5]
    assert sorted(r.orderkey for r in spark.read.parquet(os.path.join(dest, "quarantine")).collect()) == [3, 4, 6]


def test_profile_follows_a_late_earlier_first_date(spark):
    source, dest = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="profile-")
    deliver(spark, source, 0, [line(1, 0, "2023-03-01", 7, 10, 1, 10.0), line(2, 0, "2023-05-01", 7, 10, 2, 10.0)])
    jobs.stream_customer_profile(spark, source, dest=dest).collect()
    # 168 days late: within the lateness bound the de-duplication keeps state for.
    deliver(spark, source, 1, [line(3, 0, "2022-12-15", 7, 10, 1, 5.0, loaded_at=dt.datetime(2023, 6, 1))])
    row = jobs.stream_customer_profile(spark, source, dest=dest).filter(F.col("customerkey") == 7).collect()[0]
    assert (row.first_purchase_date, row.orders_in_window, row.revenue_in_window) == (dt.date(2022, 12, 15), 3, 35.0)
    assert (row.second_purchase_date, row.last_purchase_date) == (dt.date(2023, 3, 1), dt.date(2023, 5, 1))
    # Another earlier line, and a copy of one already counted: the copy changes nothing.
    deliver(spark, source, 2, [line(4, 0, "2022-11-01", 7, 10, 1, 1.0, loaded_at=dt.datetime(2023, 6, 2)),
                               line(3, 0, "2022-12-15", 7, 10, 1, 5.0, loaded_at=dt.datetime(2023, 6, 1))])
    row = jobs.stream_customer_profile(spark, source, dest=dest).filter(F.col("customerkey") == 7).collect()[0]
    assert (row.first_purchase_date, row.orders_in_window, row.revenue_in_window) == (dt.date(2022, 11, 1), 4, 36.0)
    assert row.second_purchase_date == dt.date(2022, 12, 15)


def test_streams_over_an_empty_table_return_no_rows(spark):
    source = tempfile.mkdtemp(prefix="src-")
    deliver(spark, source, 0, [])
    for job in (jobs.stream_order_lines_ingest, jobs.stream_customer_profile, jobs.stream_second_order_events,
                jobs.stream_arrival_lateness, jobs.approx_daily_active_buyers, alerts.lapse_alerts):
        assert job(spark, source).collect() == []


def test_alerts_do_not_depend_on_batches_and_stops(spark, sf001):
    lines = sorted(scan_order_lines(spark, sf001).collect(), key=lambda r: r.loaded_at)
    whole = {tuple(r) for r in alerts.lapse_alerts(spark, sf001).collect()}
    source, dest = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="alerts-")
    for batch in range(6):
        own = lines[batch * len(lines) // 6 : (batch + 1) * len(lines) // 6]
        deliver(spark, source, batch, own[::-1] + own[:40])
        if batch in (1, 2, 5):  # stops and restarts
            rows = [tuple(r) for r in alerts.lapse_alerts(spark, source, dest, max_files_per_trigger=1).collect()]
            assert len(rows) == len(set(rows)) == len({r[0] for r in rows})
    assert set(rows) == whole and len(whole) > 100


def test_alert_needs_no_further_line_and_stays(spark):
    source, dest = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="alerts-")

    def arrive(batch, *rows):
        deliver(spark, source, batch, [line(n, 0, day, customer, 1, 1, 5.0, loaded_at=dt.datetime.fromisoformat(at)) for n, (customer, day, at) in enumerate(rows)])
        return {tuple(r)[::2] for r in alerts.lapse_alerts(spark, source, dest).collect()}

    assert arrive(0, (1, "2023-01-01", "2023-01-01T10"), (2, "2023-01-01", "2023-01-01T10"), (3, "2022-01-01", "2023-01-02T10")) == set()
    assert arrive(1, (2, "2023-05-01", "2023-09-28T23"), (4, "2023-09-28", "2023-09-28T23:59:59")) == {(3, dt.date(2023, 1, 2))}
    due = {(3, dt.date(2023, 1, 2)), (1, dt.date(2023, 9, 28))}
    assert arrive(2, (None, None, "2023-09-29T00")) == due
    assert arrive(3, (1, "2023-09-30", "2023-09-30T08"), (3, "2023-09-30", "2023-09-30T08")) == due


def test_alerts_count_lines_from_files_in_any_order(spark):
    source, dest = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="alerts-")
    for batch, (customer, day) in enumerate([(1, "2023-12-01"), (2, "2023-01-01"), (3, "2023-11-01")]):
        deliver(spark, source, batch, [line(batch, 0, day, customer, 1, 1, 5.0, loaded_at=dt.datetime.fromisoformat(f"{day}T10"))])
        rows = [tuple(r) for r in alerts.lapse_alerts(spark, source, dest).collect()]
    assert rows == [(2, dt.date(2023, 1, 1), dt.date(2023, 9, 28))]


def test_no_event_while_nobody_has_returned(spark):
    source = tempfile.mkdtemp(prefix="src-")
    deliver(spark, source, 0, [line(1, 0, "2023-03-01", 7, 10, 1, 10.0)])
    assert jobs.stream_second_order_events(spark, source).collect() == []
