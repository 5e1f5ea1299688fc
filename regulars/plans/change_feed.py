"""A stored table of customer profiles that loads of order lines are merged into, and what each load changed."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.functions.money import nearly_equal
from regulars.operators.cohort import known_lines, latest_month_start
from regulars.sources.sinks import output_dir, write_table
from regulars.sources.tables import StarTables
from regulars.streaming.common import BatchLog
from regulars.streaming.jobs import changed_profiles

PROFILE = ("first_purchase_date", "cohort_year", "orders_in_window", "revenue_in_window", "order_1_revenue", "order_2_revenue",
           "days_to_second_order")


def merge_load(lines: DataFrame, load: int, path: str) -> DataFrame:
    """Merge load number ``load`` (0, 1, ...) into the profile table below ``path`` and return the profiles it changed.

    ``path``/profiles/load=N is the whole table after load N, with one row for each
    customer. Only customers with lines in the load are profiled anew, from their stored
    purchase days. A load reads what the one before it left and writes folders of its own,
    its changes last, so a load that was stopped is repeated from its start and one that
    was finished is not counted again.
    """
    spark = lines.sparkSession
    try:
        return spark.read.parquet(f"{path}/changes/load={load}")
    except AnalysisException:  # not merged yet
        pass
    profiles = changed_profiles(known_lines(lines), BatchLog(f"{path}/days"), load, 365).select("customerkey", *PROFILE)
    after = write_table(profiles, f"{path}/merged/load={load}")
    before = spark.read.parquet(f"{path}/profiles/load={load - 1}") if load else after.limit(0)
    write_table(before.join(after, "customerkey", "left_anti").unionByName(after), f"{path}/profiles/load={load}")

    both = after.join(before.select("customerkey", F.struct(*PROFILE).alias("old")), "customerkey", "left")
    same = F.lit(True)
    for c in PROFILE:
        new, old = F.col(c), F.col(f"old.{c}")
        same = same & (nearly_equal(new, old) if "revenue" in c else new.eqNullSafe(old))
    change = F.when(F.col("old").isNull(), "new").otherwise("changed").alias("change")
    return write_table(both.where(F.col("old").isNull() | ~same).select("customerkey", change, *PROFILE), f"{path}/changes/load={load}")


def customer_change_feed(spark: SparkSession, src: str, since=None, dest: str | None = None) -> DataFrame:
    """Customers whose profile is new or changed by the lines that arrived after ``since``.

    Without ``since`` that is the first day of the latest order date's month. The table
    starts from the lines that had arrived by then, and the later ones are one load.
    """
    lines = StarTables(spark, src).order_lines
    since = F.lit(str(since)).cast("timestamp") if since else latest_month_start(lines)
    path = output_dir(spark, "customer_changes", dest)
    merge_load(lines.where(F.col("loaded_at") <= since), 0, path)
    return merge_load(lines.where(F.col("loaded_at") > since), 1, path)
