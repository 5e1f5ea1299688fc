"""Alerts for customers who reach day 270 after their first purchase without a second.

Time is the stream's own: the latest ``loaded_at`` that has arrived. When it passes the
end of a customer's alert day, the alert needs no further line of the customer. What has
arrived is kept in tables on the shared storage: the purchase days, and each customer's
first purchase with its alert day. A batch looks only at customers whose alert day has
ended since the batch before, and at those that it brings.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.labels import utc_date
from regulars.sources.sinks import output_dir
from regulars.streaming.common import BatchLog, order_line_stream, run_to_end

LAPSE_DAYS = 270


def arrivals(lines: DataFrame) -> DataFrame:
    """customerkey, orderdate, and the first and latest arrival of that day's lines.

    Lines without a customer or date stay, under NULL, because their arrival moves the time on.
    """
    known = F.when(F.col("orderdate").isNotNull(), F.col("customerkey")).alias("customerkey")
    return (lines.select(known, F.when(F.col("customerkey").isNotNull(), F.col("orderdate")).alias("orderdate"), "loaded_at")
            .groupBy("customerkey", "orderdate").agg(F.min("loaded_at").alias("first_at"), F.max("loaded_at").alias("latest_at")))


def first_purchases(days: DataFrame) -> DataFrame:
    """Each customer's first purchase to arrive, with the day at whose end an alert is due."""
    first = F.min(F.struct("first_at", "orderdate")).alias("f")
    return (days.filter("customerkey is not null").groupBy("customerkey").agg(first)
            .select("customerkey", F.col("f.orderdate").alias("first_purchase_date"),
                    F.greatest(F.date_add("f.orderdate", LAPSE_DAYS), utc_date("f.first_at")).alias("alert_date")))


def lapsed(waiting: DataFrame, days: DataFrame) -> DataFrame:
    """Those of ``waiting`` of whom no other purchase day had arrived by the end of their alert day."""
    other = days.select("customerkey", "orderdate", utc_date("first_at").alias("arrived"))
    returned = (other.join(waiting, "customerkey")
                .filter((F.col("orderdate") != F.col("first_purchase_date")) & (F.col("arrived") <= F.col("alert_date"))))
    return waiting.join(returned.select("customerkey").distinct(), "customerkey", "left_anti")


def lapse_alerts(spark: SparkSession, src: str, dest: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert for every customer who reached day 270 after their first purchase without a second.

    An alert stays, whatever arrives later. Calling again with the same ``dest`` goes on
    where the last call stopped: alerts are neither lost nor repeated.
    """
    out = output_dir(spark, "lapse_alerts", dest)
    days, firsts, alerts = (BatchLog(os.path.join(out, name)) for name in ("days", "firsts", "alerts"))

    def handle(lines: DataFrame, batch_id: int) -> None:
        session = lines.sparkSession
        new = days.write(arrivals(lines), batch_id)
        begun = first_purchases(new)
        if batch_id:
            known = firsts.upto(session, batch_id - 1).join(new.select("customerkey").distinct(), "customerkey", "left_semi")
            begun = begun.join(known.select("customerkey"), "customerkey", "left_anti")
        firsts.write(begun, batch_id)
        arrived, earlier = days.upto(session, batch_id), F.col("batch") < batch_id
        now, before = arrived.agg(utc_date(F.max("latest_at")), utc_date(F.max(F.when(earlier, F.col("latest_at"))))).first()
        ended = (F.col("alert_date") < F.lit(now)) & (~earlier | (F.col("alert_date") >= F.lit(before)))
        waiting = firsts.upto(session, batch_id).filter(ended).drop("batch")
        alerts.write(lapsed(waiting, arrived), batch_id)

    run_to_end(order_line_stream(spark, src, max_files_per_trigger).writeStream.foreachBatch(handle)
               .option("checkpointLocation", os.path.join(out, "checkpoint")).trigger(availableNow=True).start())
    return spark.read.parquet(alerts.path).drop("batch")
