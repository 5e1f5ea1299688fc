"""Toxicity by cumulative-link ordinal regression.

Severity has ordered grades. One weight vector over sparse text features is shared by
all grades, and each grade above the lowest has a threshold of its own: the chance of
grade k or worse is the logistic function of the weighted features minus threshold k.
The sum of these chances is the expected severity.

Features are a text's words and the beginnings of its words, which stand for their
other forms. The model is fitted on at most ``DOCS`` documents of each label and the
``FEATURES`` features that differ most between labels.

Labels that only say toxic or not give two grades; ``graded`` splits the toxic ones at
the median number of different words typical of them, so that texts full of abuse
rank above those with a remark.

A missing text counts as empty. Without labels of both kinds nothing counts as toxic.
Columns other than the named ones are not looked at.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm.texts import documents
from regulars.llm.training import sample_by_label
from regulars.session import job_dir
from regulars.sources.sinks import write_table
from regulars.sources.tables import table_path

DOCS = 6_000
FEATURES = 2_000
#: Lengths of word beginnings.
STEMS = (4, 6)
#: A feature must differ between labels by so many standard errors.
SURE = 5.0
STEPS, RATE, SHRINK = 1500, 0.05, 1e-6
REMEMBERED = 300_000
WORD = re.compile(r"\w+")


class Model(NamedTuple):
    weights: dict[str, float]
    thresholds: np.ndarray  # ascending


def features(word: str) -> list[str]:
    return [word, *(f"{word[:n]}~" for n in STEMS if len(word) >= n)]


def _found(text: str) -> set[str]:
    return {f for word in set(WORD.findall(text.lower())) for f in features(word)}


def _typical(rows: DataFrame) -> pd.DataFrame:
    """The features that differ most between toxic and other texts: feature, z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: tuple[Counter, Counter] = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                seen[toxic].update(_found(text.as_py() or ""))
            both = list(seen[0] | seen[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(both, pa.string()), *(pa.array([s[f] for f in both], pa.int64()) for s in seen)], ["feature", "clean", "toxic"])

    totals = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(totals) < 2:
        return pd.DataFrame({"feature": [], "z": []})
    a, b = F.col("toxic") / totals[1], F.col("clean") / totals[0]
    mean = (F.col("toxic") + F.col("clean") + 1) / (totals[0] + totals[1] + 2)
    error = F.sqrt(mean * (1 - mean) * (1 / totals[0] + 1 / totals[1]))
    counts = rows.select("text", "toxic").mapInArrow(count, "feature string, clean long, toxic long")
    summed = counts.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    z = summed.select("feature", ((a - b) / error).alias("z")).where(F.abs("z") >= SURE)
    return z.orderBy(F.desc(F.abs("z")), "feature").limit(FEATURES).toPandas()


def _regress(x: list[np.ndarray], grade: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood, by Adam's gradient steps."""
    n, levels = np.arange(len(x)), np.arange(1, grade.max() + 1)
    row = np.repeat(n, [len(i) for i in x])
    column = np.concatenate([*x, []]).astype(np.int64)
    share = (grade[:, None] >= levels).mean(0)
    values = np.r_[np.zeros(size), np.log((1 - share) / share)]
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        weights, thresholds = values[:size], values[size:]
        chance = 1 / (1 + np.exp(thresholds - np.bincount(row, weights[column], len(x))[:, None]))
        # The chance of just this grade is that of reaching it less that of reaching the next.
        edges = np.c_[np.ones(len(x)), chance, np.zeros(len(x))]
        likely = np.maximum(edges[n, grade] - edges[n, grade + 1], 1e-9)[:, None]
        slope = ((levels == grade[:, None]) * 1.0 - (levels == grade[:, None] + 1)) * chance * (1 - chance) / likely
        up = np.r_[np.bincount(column, slope.sum(1)[row], size) / len(x) - SHRINK * weights, -slope.mean(0)]
        mean, square = 0.9 * mean + 0.1 * up, 0.99 * square + 0.01 * up**2
        values = values + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        values[size:].sort()
    return values[:size], values[size:]


def graded(typical: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0 (not toxic), 1 and 2 from yes-or-no labels: 2 has more typical words than the median toxic text."""
    return np.where(toxic, 1 + (typical > np.median(typical[toxic])), 0)


def fit(labelled: DataFrame, folder: str, docs: int = DOCS) -> Model:
    """A model from doc_id, text and toxic (0 or 1); ``folder`` takes the bounded sample. Null labels are left out."""
    rows = labelled.select("doc_id", F.coalesce(F.col("text"), F.lit("")).alias("text"), F.col("toxic").cast("int")).where("toxic in (0, 1)")
    rows = write_table(rows, folder)
    best = _typical(rows)
    if not len(best):
        return Model({}, np.array([np.inf]))
    number = dict(zip(best["feature"], range(len(best))))
    more = set(best["feature"][best["z"] > 0])

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, typical = [], []
            for text in batch["text"]:
                words = set(WORD.findall(text.as_py().lower()))
                found.append(sorted({number[f] for w in words for f in features(w) if f in number}))
                typical.append(sum(not more.isdisjoint(features(w)) for w in words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.int64())), pa.array(typical, pa.int64()), batch["toxic"]], ["found", "typical", "toxic"])

    x = rows.mapInArrow(sparse, "found array<long>, typical long, toxic int").toPandas()
    grade = graded(x["typical"].to_numpy(), x["toxic"].to_numpy() == 1)
    weights, thresholds = _regress(list(x["found"]), grade, len(best))
    return Model(dict(zip(best["feature"], weights.tolist())), thresholds)


def severity(spark: SparkSession, model: Model, text: str = "text") -> Column:
    """Expected severity of a text column and whether it is toxic, that is, likelier grade 1 or worse than not."""
    sent = spark.sparkContext.broadcast(tuple(model))

    @F.pandas_udf("severity double, toxic boolean")
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights, thresholds = sent.value
        known: dict[str, frozenset] = {}
        for texts in batches:
            sums = []
            for text in texts:
                found: set[str] = set()
                for word in set(WORD.findall((text or "").lower())):
                    own = known.get(word)
                    if own is None:
                        if len(known) > REMEMBERED:
                            known.clear()
                        own = known[word] = frozenset(f for f in features(word) if f in weights)
                    if own:
                        found |= own
                sums.append(sum(weights[f] for f in sorted(found)))
            chance = 1 / (1 + np.exp(np.clip(thresholds - np.array(sums)[:, None], -700, 700)))
            yield pd.DataFrame({"severity": chance.sum(1), "toxic": chance[:, 0] > 0.5})

    return each(F.col(text).cast("string"))


def fit_on_labels(spark: SparkSession, docs: DataFrame, src: str) -> Model:
    """A model from ``docs`` and the table of labels in ``src``."""
    labels = spark.read.parquet(table_path(src, "labels")).select("doc_id", "toxic").where("toxic in (0, 1)")
    chosen = sample_by_label(labels, "toxic", DOCS)  # bounded, so it may go to all tasks
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), job_dir(spark, "toxicity"))


def toxicity_severity(spark: SparkSession, src: str) -> DataFrame:
    """Every document's expected severity, whether it is toxic, and whether it is kept."""
    docs = documents(spark, src)
    model = fit_on_labels(spark, docs, src)
    return docs.select("doc_id", severity(spark, model).alias("found")).select(
        "doc_id", "found.*", (~F.col("found.toxic")).alias("kept"))
