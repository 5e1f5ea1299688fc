"""Ranks, files and dates that small tables do not put to the test."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from regulars.functions.labels import after_days_from_start
from regulars.operators.quality import dedupe_lines, quarantine_reason
from regulars.plans.suite import _fingerprint
from regulars.sources.sinks import CSV_OPTIONS
from regulars.sources.tables import scan_order_lines
from regulars.streaming import jobs
from tests.compare import assert_same_rows
from tests.tables import line, write_star
from tests.test_stream_semantics import deliver


def test_csv_keeps_outer_spaces(spark, tmp_path):
    spark.createDataFrame([("Cables ",), (" x",)], "name string").write.options(**CSV_OPTIONS).csv(str(tmp_path / "a"))
    assert sorted(r.name for r in spark.read.csv(str(tmp_path / "a"), header=True).collect()) == [" x", "Cables "]


def test_changed_input_is_another_input(spark):
    src = write_star(spark, order_lines=[line(1, 0, "2023-01-01", 1, 1, 1, 5.0)])
    before = _fingerprint(spark, src, None)
    assert _fingerprint(spark, src, None) == before
    folder = os.path.join(src, "order_lines.parquet")
    for name in os.listdir(folder):
        os.utime(os.path.join(folder, name), (1_700_000_000, 1_700_000_000))
    assert _fingerprint(spark, src, None) != before


def test_half_a_second_past_the_limit_is_late(spark):
    at = dt.datetime(2023, 1, 8, 0, 0, 0, 500_000)
    row = spark.createDataFrame([(at, dt.date(2023, 1, 1))], "ts timestamp, day date")
    assert row.select(after_days_from_start("ts", "day", 7)).first()[0]


def test_files_in_any_order_give_the_same_facts(spark, sf001):
    source, dest = tempfile.mkdtemp(prefix="src-"), tempfile.mkdtemp(prefix="ingest-")
    lines = scan_order_lines(spark, sf001).orderBy(F.desc("orderdate")).collect()
    for batch in range(4):  # newest first; every file also repeats some of the one before
        deliver(spark, source, batch, lines[max(0, batch * len(lines) // 4 - 50) : (batch + 1) * len(lines) // 4])
        if batch in (1, 3):  # a stop and a restart
            facts = jobs.stream_order_lines_ingest(spark, source, dest=dest, max_files_per_trigger=1)
    expected = dedupe_lines(scan_order_lines(spark, sf001).filter(quarantine_reason().isNull()))
    assert_same_rows(facts.collect(), expected.collect())
