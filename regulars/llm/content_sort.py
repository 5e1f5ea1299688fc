"""Exact duplicates, found by sorting the corpus by content.

Texts are equal when they agree after all ASCII white space is removed; of equal
texts the longest original stays, then the one with the smallest doc_id. Spark
samples splitters and deals the documents into ranges of the sort key, each range
is sorted externally, and neighbours in that order are compared in full.

The sort key is the start of the normalised text, its digest and one of ``PARTS``
parts chosen by doc_id. Copies of one text therefore lie side by side in up to
``PARTS`` places instead of one, so a text that fills a third of the corpus keeps
many tasks busy; the winners of those places then meet by digest, a few rows a text.

A missing text counts as empty, and all empty texts are equal. Rows repeated with
the same doc_id and text are copies of each other: one of them stays. A missing
doc_id loses against any other at equal length. Columns other than doc_id and text
are carried along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.llm.texts import SPACE, documents
from regulars.session import job_dir
from regulars.sources.sinks import write_table

PARTS = 64


def _normalised(text):
    return F.regexp_replace(F.coalesce(text, F.lit("")), f"[{SPACE}]", "")


def _best_first(row: str = "row"):
    """Which of several equal texts comes first."""
    return F.desc("length"), F.asc_nulls_last(f"{row}.doc_id")


def sorted_copies(docs: DataFrame) -> DataFrame:
    """The documents in content order, as ``row``, with their place among neighbouring equal texts.

    ``place`` is 1 for the best row of a run of equal neighbours and ``run`` is the
    run's length. Runs of one text share its ``digest``.
    """
    norm = _normalised(F.col("text"))
    dealt = docs.select(
        F.struct("*").alias("row"),
        F.substring(norm, 1, 16).alias("head"),
        F.sha2(norm, 256).alias("digest"),
        F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).alias("part"),
    ).repartitionByRange("head", "digest", "part")
    equal = Window.partitionBy("head", "digest", "part", "norm")
    return (
        dealt.withColumn("norm", _normalised(F.col("row.text")))
        .withColumn("length", F.char_length(F.coalesce("row.text", F.lit(""))))
        .withColumn("place", F.row_number().over(equal.orderBy(*_best_first())))
        .withColumn("run", F.count(F.lit(1)).over(equal))
        .select("row", "digest", "length", "place", "run")
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    winners = sorted_copies(docs).where("place = 1")
    best = F.row_number().over(Window.partitionBy("digest").orderBy(*_best_first()))
    return winners.withColumn("best", best).where("best = 1").select("row.*")


def copies(docs: DataFrame, folder: str) -> DataFrame:
    """For every row: doc_id, keep_id (the row that stays), group_size, kept, text_sha256.

    ``folder`` takes the sorted rows without their texts, so that the sort runs once, and their groups.
    """
    rows = write_table(
        sorted_copies(docs.select("doc_id", "text")).select("row.doc_id", "digest", "length", "place", "run"), f"{folder}/rows")
    first = F.min(F.struct((-F.col("length")).alias("short"), F.isnull("doc_id").alias("unnamed"), "doc_id"))
    # Written, so that the join below reads plain shuffles and Spark can split a text with very many copies.
    groups = write_table(
        rows.where("place = 1").groupBy("digest").agg(first.alias("first"), F.sum("run").alias("group_size")), f"{folder}/groups")
    keep_id = F.col("first.doc_id")
    return rows.join(groups, "digest").select(
        "doc_id",
        keep_id.alias("keep_id"),
        "group_size",
        ((F.col("place") == 1) & F.col("doc_id").eqNullSafe(keep_id)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def content_sort_dedup(spark: SparkSession, src: str) -> DataFrame:
    """Which documents are copies of which, over the whole corpus."""
    return copies(documents(spark, src), job_dir(spark, "content_sort"))
