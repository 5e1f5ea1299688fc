"""How quality filters overlap: what each would remove, in any order of application.

A table-driven finite-state transducer reads each text's UTF-8 bytes once. Its two
states are "between words" and "inside a word"; its table says for every state and byte
what begins there: a code point, a capital, a symbol, a word, or the space after one.
Since a byte alone decides the next state, numpy looks whole blocks up at once. The
words' spans then go into a hash table, which compares their bytes where hashes agree.

The filters, by letter:

* A: fewer than ``FEW_WORDS`` words
* B: fewer than ``DISTINCT`` percent of the words are different
* C: more than ``CAPITALS`` percent of the code points are capitals A to Z
* D: has one of ``SYMBOLS``
* E: the same text stands under a smaller doc_id

Only counts by part, failed filters and labels go on from there, and those are spread
over all orders of the filters. Duplicates need no join: of every text's copies one
aggregate finds the first, and all others fail.

A missing text counts as empty, a missing language as the empty string, a missing label
as not set; of a document's repeated labels the largest counts. Rows without a doc_id
come last among copies; of rows that repeat doc_id and text one passes E. Columns
other than the named ones are not looked at. Without documents there is no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regulars.llm.texts import documents
from regulars.session import job_dir
from regulars.sources.sinks import write_table
from regulars.sources.tables import table_path

FILTERS = "ABCDE"
FEW_WORDS, DISTINCT, CAPITALS = 200, 50, 3
SYMBOLS = b"#$%&*|"
SPACES = b" \t\n\v\f\r"

#: Bytes looked up at once.
BLOCK = 1 << 20

#: What the transducer says at a byte.
POINT, CAPITAL, SYMBOL, BEGIN, END = 1, 2, 4, 8, 16
#: Its states.
BETWEEN, INSIDE = 0, 1


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte, and what is said in each state at each byte."""
    after, says = np.full(256, INSIDE, np.uint8), np.zeros((2, 256), np.uint8)
    after[list(SPACES)] = BETWEEN
    says[:, [b for b in range(256) if b >> 6 != 0b10]] |= POINT
    says[:, ord("A") : ord("Z") + 1] |= CAPITAL
    says[:, list(SYMBOLS)] |= SYMBOL
    says[BETWEEN, after == INSIDE] |= BEGIN
    says[INSIDE, after == BETWEEN] |= END
    return after, says


AFTER, SAYS = _tables()


def measures(data: np.ndarray) -> tuple[int, int, int, int, int]:
    """Words, different words, capitals, code points and symbols of one text's bytes."""
    raw, table, counts = data.tobytes(), set(), np.zeros(4, np.int64)
    state, opened = BETWEEN, 0
    for at in range(0, len(data), BLOCK):
        part = data[at : at + BLOCK]
        after = AFTER[part]
        said = SAYS[np.concatenate([[state], after[:-1]]), part]
        counts += [np.count_nonzero(said & what) for what in (BEGIN, CAPITAL, POINT, SYMBOL)]
        begin, end = ((np.flatnonzero(said & what) + at).tolist() for what in (BEGIN, END))
        if state == INSIDE:
            begin.insert(0, opened)
        state = after[-1]
        if state == INSIDE:
            opened = begin.pop()
        table.update(raw[a:b] for a, b in zip(begin, end))
    if state == INSIDE:
        table.add(raw[opened:])
    words, *others = counts.tolist()
    return words, len(table), *others


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, digest of the text and n_words, n_distinct, n_capitals, n_points, n_symbols of every row."""
    names = ("n_words", "n_distinct", "n_capitals", "n_points", "n_symbols")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1].tolist()
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            found = np.array([measures(data[a:b]) for a, b in zip(edges, edges[1:])], np.int64).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["lang"], batch["digest"], *map(pa.array, found.T.copy())], ["doc_id", "lang", "digest", *names])

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                       F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"))
    return rows.mapInArrow(each, f"doc_id long, lang string, digest binary, {', '.join(f'{n} long' for n in names)}")


def failed() -> Column:
    """The letters of the filters A to D that a measured text fails, in order."""
    rules = {
        "A": F.col("n_words") < FEW_WORDS,
        "B": 100 * F.col("n_distinct") < DISTINCT * F.col("n_words"),
        "C": 100 * F.col("n_capitals") > CAPITALS * F.col("n_points"),
        "D": F.col("n_symbols") > 0,
    }
    return F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in rules.items()))


def failures(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Number n of documents by part (language), failed (letters of all filters that they fail), good and toxic."""
    judged = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = measured(docs).select("doc_id", F.col("lang").alias("part"), "digest", failed().alias("failed"))
    rows = rows.join(judged, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    rows = write_table(rows, f"{folder}/failures")
    kind = ["part", "failed", "good", "toxic"]
    first = rows.groupBy("digest").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", *kind)).alias("first")).select("first.*")
    # All fail E, and then the first of every text's copies does not.
    with_e = F.concat("failed", F.lit("E")).alias("failed")
    counts = rows.groupBy(*kind).agg(F.count(F.lit(1)).alias("n")).select("part", with_e, "good", "toxic", "n")
    passing = first.groupBy(*kind).agg(F.count(F.lit(1)).alias("n"))
    rest = passing.select("part", with_e, "good", "toxic", (-F.col("n")).alias("n"))
    return counts.union(rest).union(passing).groupBy(*kind).agg(F.sum("n").alias("n")).where("n > 0")


def interactions(failures: DataFrame) -> DataFrame:
    """What each filter removes at each step of every order of the filters, by part."""
    orders = F.array(*(F.lit("".join(order)) for order in permutations(FILTERS)))
    steps = (
        failures.withColumn("filter_order", F.explode(orders))
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
        .withColumn("filter", F.expr("substring(filter_order, step, 1)"))
        .withColumn("gone", F.expr("translate(substring(filter_order, 1, step - 1), failed, '') <> substring(filter_order, 1, step - 1)"))
        .withColumn("fails", F.expr("contains(failed, filter)"))
    )
    here = F.col("fails") & ~F.col("gone")

    def total(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    return (
        steps.groupBy("part", "filter_order", "step", "filter").agg(
            total(~F.col("fails") & ~F.col("gone")).alias("kept"),
            total(here).alias("removed"),
            total(F.col("fails") & F.col("gone")).alias("redundant"),
            total(F.col("failed") == F.col("filter")).alias("unique_fails"),
            total(here & F.col("good")).alias("good_lost"),
            total(here & F.col("toxic")).alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
        .drop("filter")
    )


def filter_audit(spark: SparkSession, src: str) -> DataFrame:
    """The interactions of the filters over the whole corpus."""
    labels = spark.read.parquet(table_path(src, "labels"))
    return interactions(failures(documents(spark, src), labels, job_dir(spark, "filter_audit")))
