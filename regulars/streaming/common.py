"""Shared pieces of the streaming jobs: the order-line source and a keyed upsert sink."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from regulars.sources.schemas import ORDER_LINES


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    A folder is watched for new files. A single file becomes a glob matching
    only that file, since the streaming source lists folders or globs.
    """
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    head, tail = os.path.split(path)
    return os.path.join(head, f"{tail[:-1]}[{tail[-1]}]")


def order_line_stream(spark: SparkSession, src: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``<src>/order_lines.parquet`` read as a stream with the declared schema.

    Files are taken oldest first, so a folder that receives files in arrival
    order is read in arrival order. ``max_files_per_trigger`` bounds each
    micro-batch.
    """
    reader = spark.readStream.schema(ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(os.path.join(src, "order_lines.parquet")))


class BatchLog:
    """A table to which every micro-batch adds one ``batch=<id>`` folder.

    A batch that is replayed after a failure overwrites its own folder and sees
    only what earlier batches left, so it ends as it would have the first time.
    """

    def __init__(self, path: str):
        self.path = path

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        folder = os.path.join(self.path, f"batch={batch_id}")
        rows.write.mode("overwrite").parquet(folder)
        return rows.sparkSession.read.parquet(folder)

    def upto(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.parquet(self.path).filter(F.col("batch") <= batch_id)

    def write_new_lines(self, lines: DataFrame, batch_id: int, dates: tuple | None = None) -> DataFrame:
        """Add the dated order lines that no earlier batch has, each once, and return them.

        A copy has its line's order date, so only earlier lines from the batch's
        span of dates are read; how late a copy arrives does not matter. ``dates``
        are the first and last order date of ``lines``, if known; else they are
        looked up, before copies are dropped, so that no line moves for it.
        """
        keys = ["orderkey", "linenumber"]
        new = lines.dropDuplicates(keys)
        if batch_id:
            low, high = dates or lines.agg(F.min("orderdate"), F.max("orderdate")).first()
            seen = self.upto(lines.sparkSession, batch_id - 1).filter(F.col("orderdate").between(low, high))
            new = new.join(seen.select(*keys), keys, "left_anti").select(*lines.columns)
        return self.write(new, batch_id)


class KeyedUpsertSink:
    """A table keyed by ``keys`` that each micro-batch upserts into (merge on read).

    Every batch's rows are written to their own ``batch=<id>`` folder with
    overwrite, so replaying a batch after a failure rewrites the same folder
    and never duplicates it. Readers take, per key, the row of the latest
    batch. ``compact`` rewrites the latest rows as one snapshot when the
    change log grows long.
    """

    def __init__(self, path: str, keys: tuple[str, ...]):
        self.path = path
        self.keys = keys

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add a batch, an empty one too, so that the table can be read whatever has arrived."""
        batch.write.mode("overwrite").parquet(os.path.join(self.path, f"batch={batch_id}"))

    def read(self, spark: SparkSession) -> DataFrame:
        log = spark.read.parquet(self.path)
        latest = Window.partitionBy(*self.keys).orderBy(F.desc("batch"))
        return log.withColumn("_r", F.row_number().over(latest)).filter("_r = 1").drop("_r", "batch")

    def compact(self, spark: SparkSession, snapshot: str) -> DataFrame:
        self.read(spark).write.mode("overwrite").parquet(snapshot)
        return spark.read.parquet(snapshot)


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising the first failure."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
