"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept and returns those that it
keeps, with their columns; the last returns the packed pieces. ``run`` writes each
stage's result as Parquet to the folder shared by the cluster and reads it back, so a
lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm import content_sort, language_id, packing, simhash_dedup, toxicity
from regulars.llm.texts import documents
from regulars.llm.vocabulary import tokenizer_dir
from regulars.session import job_dir
from regulars.sources.sinks import write_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labels in ``sf_dir``, does not reject."""
    model = toxicity.fit_on_labels(spark, docs, sf_dir)
    return docs.where(~toxicity.severity(spark, model)["toxic"])


def in_a_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; without any labels to learn from, all that have a letter."""
    model = language_id.fit(docs)
    if not model.langs:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    return docs.where(language_id.language(spark, model)["lang_pred"] != language_id.UNKNOWN)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return content_sort.without_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates; those without a doc_id stay."""
    groups = simhash_dedup.near_duplicates(docs, job_dir(spark, "pipeline_simhash"))
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents in training sequences."""
    return packing.pack(docs, tokenizer_dir())


STAGES = [
    ("toxicity", without_toxic),
    ("language_id", in_a_language),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; the last one's result."""
    docs, folder = documents(spark, sf_dir), job_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs


