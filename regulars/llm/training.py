"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_label(rows: DataFrame, label: str, each: int) -> DataFrame:
    """About ``each`` rows of every label, all of a rarer one, the same rows each time.

    ``rows`` has a doc_id, by whose hash the sample is drawn. Labels must be few.
    """
    counts = rows.groupBy(label).count()
    share = F.least(F.lit(1.0), F.lit(float(each)) / F.col("count"))
    spot = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(counts), label).where(spot < share).drop("count")
