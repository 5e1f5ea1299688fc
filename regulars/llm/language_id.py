"""Language identification, word first.

A known word scores each language by the logarithm of its frequency there. A word that
the model has not seen backs off to its character n-grams, the longest length first,
down to single letters. The languages' sums over a whole text, per word, decide.

The model is fitted on at most ``DOCS`` documents of each language and keeps the
``WORDS`` most frequent words and ``GRAMS`` n-grams of each, so its size is bounded.

A text that is missing or has no letters gets ``und`` with score 0. If no document has
a language, all do. Repeated rows get the same language. Columns other than the named ones are not looked at.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.llm.texts import documents
from regulars.llm.training import sample_by_label

DOCS = 4_000
WORDS, GRAMS = 40_000, 20_000
LONGEST = 4
#: Words that a task remembers at once.
REMEMBERED = 300_000
UNKNOWN = "und"
#: Words, which may still have numerals such as fractions and superscripts in them.
WORD = re.compile(r"[^\W\d_]+")


def _most_frequent(counts: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` rows of each language with the highest n, and the language's total."""
    by = Window.partitionBy("lang")
    place = F.row_number().over(by.orderBy(F.desc("n"), key))
    return counts.withColumn("total", F.sum("n").over(by)).withColumn("place", place).where(F.col("place") <= most).drop("place")


class Model:
    """Log frequencies of words and n-grams by language."""

    def __init__(self, langs: list[str], words: dict[str, np.ndarray], grams: dict[str, np.ndarray]):
        self.langs, self.words, self.grams = langs, words, grams

    def backed_off(self, word: str) -> np.ndarray:
        """Mean over the longest n-grams of ``word`` that the model knows."""
        marked = f" {word} "
        for n in range(min(LONGEST, len(marked)), 0, -1):
            known = [self.grams[g] for i in range(len(marked) - n + 1) if (g := marked[i : i + n]) in self.grams]
            if known:
                return np.mean(known, axis=0)
        return np.zeros(len(self.langs))


class Scores(dict):
    """Word to its scores, as a row number of ``table``; -1 for a word without letters."""

    def __init__(self, model: Model):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.table = np.zeros((len(self.model.words) + REMEMBERED, len(self.model.langs)), np.float32)
        for i, (word, row) in enumerate(self.model.words.items()):
            self[word], self.table[i] = i, row

    def __missing__(self, word: str) -> int:
        letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
        if letters != word:
            self[word] = self[letters] if letters else -1
            return self[word]
        at = len(self)
        if at == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table[:REMEMBERED])])
        self.table[at] = self.model.backed_off(word)
        self[word] = at
        return at

    def of(self, text: str) -> np.ndarray | None:
        if len(self) > len(self.model.words) + REMEMBERED // 2:
            self.forget()
        words = WORD.findall(text.lower())
        rows = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        rows = rows[rows >= 0]
        return self.table[rows].mean(0) if len(rows) else None


def fit(labelled: DataFrame, docs: int = DOCS) -> Model:
    """A model from doc_id, text and lang; rows without a text or language are left out."""
    rows = sample_by_label(labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null"), "lang", docs)
    found = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    counts = rows.select("lang", F.explode(found).alias("word")).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("n"))
    words = _most_frequent(counts, "word", WORDS).toPandas()
    marked = F.concat(F.lit(" "), "word", F.lit(" "))
    every = F.flatten(F.array(*(
        F.transform(F.sequence(F.lit(1), F.greatest(F.length(marked) - n + 1, F.lit(1))), lambda i, n=n: F.substring(marked, i, n))
        for n in range(1, LONGEST + 1))))
    grams = counts.select("lang", "n", F.explode(every).alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    grams = _most_frequent(grams, "gram", GRAMS).toPandas()
    langs = sorted(set(words["lang"]))

    def logs(table: pd.DataFrame, key: str) -> dict[str, np.ndarray]:
        if not langs:
            return {}
        wide = table.pivot(index=key, columns="lang", values="n").reindex(columns=langs).fillna(0).to_numpy(np.float64)
        totals = table.groupby("lang")["total"].first().reindex(langs).to_numpy(np.float64)
        return dict(zip(sorted(set(table[key])), np.log((wide + 0.5) / totals).astype(np.float32)))

    return Model(langs, logs(words, "word"), logs(grams, "gram"))


def language(spark: SparkSession, model: Model, text: str = "text") -> Column:
    """The language of a text column and the score: its probability per word against the others."""
    sent = spark.sparkContext.broadcast((model.langs, model.words, model.grams))

    @F.pandas_udf("lang_pred string, score double")
    def each(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = Scores(Model(*sent.value))
        for texts in batches:
            rows = []
            for text in texts:
                row = scores.of(text) if text and scores.model.langs else None
                if row is None:
                    rows.append((UNKNOWN, 0.0))
                    continue
                odds = np.exp(row - row.max())
                rows.append((scores.model.langs[int(row.argmax())], float(1 / odds.sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return each(F.col(text).cast("string"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, by a checksum of their ids, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def language_backoff(spark: SparkSession, src: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = documents(spark, src)
    model = fit(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), language(spark, model).alias("found")).select(
        "doc_id", "held_out", "found.*")
