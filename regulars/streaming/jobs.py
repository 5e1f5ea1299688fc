"""Structured Streaming jobs over arriving order lines.

All of them read ``order_lines`` as a file stream, keep their progress in a
checkpoint folder and run with ``availableNow``: each call processes what has
arrived since the last one, in bounded micro-batches, then stops. Calling
again with the same ``dest`` resumes from the checkpoint, so a stopped job
neither loses nor repeats lines.

No line is ever too late. Lines and customers' purchase days are kept in tables on
the shared storage, not in streaming state: each batch is compared with what those
tables hold for its own dates and customers. The aggregates by arrival day or calendar
month keep one row of state each.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from regulars.functions.labels import utc_date
from regulars.functions.money import net_revenue
from regulars.operators.cohort import customer_profile, purchase_days
from regulars.operators.quality import quarantine_reason
from regulars.sources.sinks import output_dir
from regulars.streaming.common import BatchLog, KeyedUpsertSink, order_line_stream, run_to_end


def _folders(spark: SparkSession, job: str, dest: str | None) -> tuple[str, str]:
    out = output_dir(spark, job, dest)
    return os.path.join(out, "table"), os.path.join(out, "checkpoint")


def _each_batch(lines: DataFrame, handle, checkpoint: str) -> None:
    """Run ``handle(batch, batch_id)`` over what has arrived since the last call."""
    run_to_end(lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
               .trigger(availableNow=True).start())


def stream_order_lines_ingest(spark: SparkSession, src: str, dest: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the order-line stream into a clean fact table, each line exactly once.

    Valid lines (customer, date and a non-zero rate present) that the fact
    table lacks are added to it; invalid lines go to a quarantine table with
    their reason. Returns the fact table.
    """
    out = output_dir(spark, "order_lines_ingest", dest)
    facts, quarantine = (BatchLog(os.path.join(out, name)) for name in ("facts", "quarantine"))
    lines = order_line_stream(spark, src, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", quarantine_reason())
        noted, dates = tagged, None
        if batch_id:  # the pass that picks out the invalid lines also notes the dates of the valid ones
            dates, valid = Observation(), F.when(F.col("reason").isNull(), F.col("orderdate"))
            noted = tagged.observe(dates, F.min(valid).alias("low"), F.max(valid).alias("high"))
        quarantine.write(noted.filter("reason is not null"), batch_id)
        facts.write_new_lines(tagged.filter("reason is null").drop("reason"), batch_id, dates and (dates.get["low"], dates.get["high"]))

    _each_batch(lines, handle, os.path.join(out, "checkpoint"))
    return spark.read.parquet(facts.path).select(*lines.columns)


# ---------------------------------------------------------------------------
# Customers, from their purchase days.


def changed_profiles(lines: DataFrame, log: BatchLog, batch_id: int, window_days: int) -> DataFrame:
    """Add the lines' purchase days to ``log`` and profile the customers that bought on them.

    Lines collapse to days before anything is grouped by customer, so an
    account with very many lines has one row for each day.
    """
    new = log.write(purchase_days(lines), batch_id)
    days = log.upto(lines.sparkSession, batch_id).join(new.select("customerkey").distinct(), "customerkey", "left_semi")
    merged = days.groupBy("customerkey", "orderdate").agg(F.sum("revenue").alias("revenue"))
    return customer_profile(merged, window_days)


def stream_customer_profile(spark: SparkSession, src: str, dest: str | None = None,
                            max_files_per_trigger: int | None = None, window_days: int = 365) -> DataFrame:
    """Keep a per-customer first-year profile table current from the order-line stream.

    Every line counts once, whenever it or a copy of it arrives. Each batch's
    customers are profiled anew from all their purchase days and upserted, so a
    late line with an earlier date moves the first date and the window.
    """
    table, checkpoint = _folders(spark, "customer_profile_stream", dest)
    lines, days = (BatchLog(os.path.join(os.path.dirname(table), name)) for name in ("lines", "days"))
    sink = KeyedUpsertSink(table, ("customerkey",))
    columns = ["customerkey", "first_purchase_date", "orders_in_window", "revenue_in_window", "second_purchase_date", "last_purchase_date"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = lines.write_new_lines(batch, batch_id)
        sink.write_batch(changed_profiles(new, days, batch_id, window_days).select(*columns), batch_id)

    arriving = order_line_stream(spark, src, max_files_per_trigger).filter("customerkey is not null and orderdate is not null")
    _each_batch(arriving.select("orderkey", "linenumber", "orderdate", "customerkey", "quantity", "netprice", "exchangerate"), handle, checkpoint)
    return sink.read(spark).select(*columns)


def stream_second_order_events(spark: SparkSession, src: str, dest: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """One event per customer when a second distinct purchase date is seen.

    Events are upserted by customer, so a late line that changes the first two
    dates corrects the event in place.
    """
    table, checkpoint = _folders(spark, "second_order_events", dest)
    days, sink = BatchLog(os.path.join(os.path.dirname(table), "days")), KeyedUpsertSink(table, ("customerkey",))
    gap = F.col("days_to_second_order")

    def handle(batch: DataFrame, batch_id: int) -> None:
        returned = changed_profiles(batch, days, batch_id, 365).filter("second_purchase_date is not null")
        sink.write_batch(returned.select("customerkey", "first_purchase_date", "second_purchase_date",
                                         gap.alias("days_between"), (gap <= 365).alias("within_365")), batch_id)

    _each_batch(order_line_stream(spark, src, max_files_per_trigger).filter("customerkey is not null and orderdate is not null"), handle, checkpoint)
    return sink.read(spark).select("customerkey", "first_purchase_date", "second_purchase_date", "days_between", "within_365")


# ---------------------------------------------------------------------------
# Streaming aggregates keyed by arrival day or month.


def _upserted_aggregate(spark: SparkSession, aggregated: DataFrame, keys: tuple[str, ...], job: str,
                        dest: str | None) -> DataFrame:
    table, checkpoint = _folders(spark, job, dest)
    sink = KeyedUpsertSink(table, keys)
    query = (aggregated.writeStream.outputMode("update").foreachBatch(sink.write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_to_end(query)
    return sink.read(spark)


def stream_arrival_lateness(spark: SparkSession, src: str, dest: str | None = None,
                            max_files_per_trigger: int | None = None, late_after_days: int = 3) -> DataFrame:
    """Per arrival day: lines, late lines, undated lines and the longest delay.

    Every arriving row counts, copies included. The state is one row per
    arrival day, and each batch only updates the days its own rows arrived on.
    """
    lines = order_line_stream(spark, src, max_files_per_trigger)
    arrival = utc_date("loaded_at")
    delay = F.datediff(arrival, F.col("orderdate"))
    per_day = (lines.groupBy(arrival.alias("arrival_date"))
               .agg(F.count(F.lit(1)).alias("lines"),
                    F.count_if(delay > late_after_days).alias("late_lines"),
                    F.count_if(F.col("orderdate").isNull()).alias("undated_lines"),
                    F.max(delay).alias("max_delay_days")))
    return _upserted_aggregate(spark, per_day, ("arrival_date",), "arrival_lateness", dest) \
        .select("arrival_date", "lines", "late_lines", "undated_lines", "max_delay_days").orderBy("arrival_date")


def approx_daily_active_buyers(spark: SparkSession, src: str, dest: str | None = None,
                               max_files_per_trigger: int | None = None, rsd: float = 0.01) -> DataFrame:
    """Per calendar month of the order date: approximate distinct buyers, exact lines and revenue.

    Buyers are counted with a HyperLogLog++ sketch per month held in state,
    so a late line simply updates its month. ``rsd`` 0.01 keeps 95% of
    estimates within about 2% of the exact count.
    """
    lines = (order_line_stream(spark, src, max_files_per_trigger)
             .filter(F.col("customerkey").isNotNull() & F.col("orderdate").isNotNull()))
    per_month = (lines.groupBy(F.trunc("orderdate", "month").alias("month"))
                 .agg(F.approx_count_distinct("customerkey", rsd).alias("buyers"),
                      F.count(F.lit(1)).alias("lines"),
                      F.sum(net_revenue()).alias("revenue")))
    return _upserted_aggregate(spark, per_month, ("month",), "active_buyers", dest) \
        .select("month", "buyers", "lines", "revenue").orderBy("month")
