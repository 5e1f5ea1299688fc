"""Writing tables and report files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from regulars.session import job_dir


def output_dir(spark: SparkSession, job: str, dest: str | None) -> str:
    """``dest`` when given, else a new folder for this run under the shared folder."""
    return dest if dest else job_dir(spark, job)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to ``path``, replacing earlier contents, and return the written table.

    Spark's commit protocol makes the replacement all-or-nothing per job, and
    reading the files back cuts the lineage for whatever comes next.
    """
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


#: CSV files keep the spaces around a value.
CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_report(df: DataFrame, path: str) -> int:
    """Write a small, ordered report as one headed CSV file and one Parquet copy.

    Returns the row count. Reports are aggregates of at most a few thousand
    rows, so one CSV writer keeps their order without a bottleneck; the
    ``coalesce(1)`` after the report's sort merges partitions in order.
    """
    spark = df.sparkSession
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(os.path.join(path, "csv"))
    df.write.mode("overwrite").parquet(os.path.join(path, "parquet"))
    return spark.read.parquet(os.path.join(path, "parquet")).count()
