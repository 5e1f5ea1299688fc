"""Shards that keep documents with similar metadata together.

Language, source and text size are quantised into ``2 ** BITS`` cells each. The cells'
place on a Hilbert curve orders the documents, so that neighbours on the curve are
alike in all three, and runs of that order with equally many documents become the
shards. A reader that filters on any of the three skips most shards by their minima
and maxima.

Cells are bounded by quantiles. Strings count by the first bytes after the prefix
that all values share. Documents of one cell follow by doc_id, so a cell with a third of the
corpus still spreads over shards. Positions come from counts per sorted partition.

Missing metadata takes the lowest cell and a missing text has size 1; repeated rows
get slots of their own. Other columns are not looked at.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.llm.texts import documents
from regulars.session import job_dir
from regulars.sources.sinks import write_table

BITS = 5
SHARDS = 16
DIMENSIONS = ("lang", "source", "size")


def hilbert_index(cells: list[np.ndarray], bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of points with ``bits``-bit coordinates.

    From the highest bit down, each bit of a coordinate that is set flips the lower
    bits of the first coordinate, and each that is not swaps them with the first's;
    a Gray decoding of the rest gives the index, whose bits are then interleaved.
    """
    x = [np.array(c, np.int64) for c in cells]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            flip = (x[i] >> bit & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    carry = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        carry ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for c in x:
            index = index << 1 | ((c ^ carry) >> bit & 1)
    return index


def _ordinal(name: str, low: str | None, high: str | None) -> Column:
    """A string column as a number that keeps its order, from six bytes after what all values share."""
    same = len(os.path.commonprefix([(low or "").encode(), (high or "").encode()]))
    tail = F.rpad(F.hex(F.substring(F.encode(name, "UTF-8"), same + 1, 6)), 12, "0")
    return F.conv(tail, 16, 10).cast("double")


def _cells(docs: DataFrame, bits: int) -> DataFrame:
    """``docs`` with its cell in each dimension."""
    ends = docs.agg(*(f(c).alias(f"{c}_{f.__name__}") for c in DIMENSIONS[:2] for f in (F.min, F.max))).first()
    values = {c: _ordinal(c, ends[f"{c}_min"], ends[f"{c}_max"]) for c in DIMENSIONS[:2]} | {"size": F.col("size").cast("double")}
    steps = [i / 2**bits for i in range(1, 2**bits)]
    cuts = docs.agg(*(F.percentile_approx(v, steps, 1000).alias(c) for c, v in values.items())).first()
    for c, value in values.items():
        # A frequent value is several quantiles at once and leaves as many cells before the next value.
        bounds = Counter(cuts[c] or [])
        cell = sum((F.when(value >= bound, times).otherwise(0) for bound, times in bounds.items()), F.lit(0))
        docs = docs.withColumn(f"{c}_cell", cell)
    return docs


def shards(docs: DataFrame, folder: str, count: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row; shard sizes differ by one row at most.

    ``folder`` takes the order, without texts.
    """

    @F.pandas_udf("long")
    def curve(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index([a.to_numpy(), b.to_numpy(), c.to_numpy()]))

    text = F.coalesce(F.col("text"), F.lit(""))
    facts = write_table(docs.select(
        "doc_id", F.col("lang").cast("string"), F.col("source").cast("string"),
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")), f"{folder}/facts")
    placed = _cells(facts, BITS).withColumn("curve", curve(*(f"{c}_cell" for c in DIMENSIONS)))
    order = ["curve", "doc_id", "text_crc32"]
    runs = write_table(
        placed.repartitionByRange(*order).select(*order, "size", F.spark_partition_id().alias("run")), f"{folder}/order")
    # One row for each partition of the sort: few enough for one task and to be sent to all.
    ahead = runs.groupBy("run").count().select(
        "run",
        (F.sum("count").over(Window.orderBy("run")) - F.col("count")).alias("ahead"),
        F.sum("count").over(Window.partitionBy()).alias("rows"))
    rank = F.col("ahead") + F.row_number().over(Window.partitionBy("run").orderBy(*order)) - 1
    shard = F.expr(f"rank * {count} div rows")
    begin = F.expr(f"(shard * rows + {count - 1}) div {count}")
    return (
        runs.join(F.broadcast(ahead), "run").withColumn("rank", rank)
        .withColumn("shard", shard).withColumn("slot", F.col("rank") - begin)
        .select("doc_id", "size", "text_crc32", F.col("shard").cast("int"), "slot")
    )


def write_shards(docs: DataFrame, placed: DataFrame, path: str) -> None:
    """Write ``docs`` to ``path``/shard=N in the order of their slots; doc_id must be unique. Columns named shard or slot are replaced."""
    rows = docs.drop("shard", "slot").join(placed.select("doc_id", "shard", "slot"), "doc_id")
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def hilbert_shards(spark: SparkSession, src: str) -> DataFrame:
    """The whole corpus in ``SHARDS`` shards of equally many documents."""
    return shards(documents(spark, src), job_dir(spark, "hilbert")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
