"""Byte-level BPE by a table of distinct words.

A word here is a run of white space with the run of other characters after it. The
vocabulary never merges across the start of such a word, so a text's ids are its
words' ids in order. Spark splits all texts and counts the words; the most frequent, at
most ``WORDS`` of up to ``LONGEST`` characters, are encoded once and their table, which
has a bounded size, is sent to all tasks, which join the ids back by position. Words
beyond the table are encoded where they occur, once for as long as a task remembers
them, so every text comes out whole.
(Shuffling each position of each text to its word, and back, would move a multiple
of the corpus.) Decoding joins each id to its piece of bytes.

A missing text counts as empty and has no ids. Columns other than doc_id and text are
not looked at; repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm.texts import documents
from regulars.llm.vocabulary import WHITE, encode as encode_text, load, pieces, tokenizer_dir
from regulars.session import job_dir
from regulars.sources.sinks import write_table

WORD = f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+"
#: Words in the table, and words beyond it that a task remembers at once.
WORDS = 200_000
REMEMBERED = 300_000
#: Characters of a word that is worth keeping.
LONGEST = 100


def word_table(docs: DataFrame, folder: str, words: int = WORDS) -> pa.Table:
    """The most frequent words of all texts with their ids (little-endian, 4 bytes each)."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(folder)
        for batch in batches:
            ids = [encode_text(encoding, w).tobytes() for w in batch["word"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(ids, pa.binary())], ["word", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, split = Counter(), re.compile(WORD).findall

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch["text"]:
                seen.update(w for w in split(text.as_py() or "") if len(w) <= LONGEST)
                if len(seen) > REMEMBERED:
                    yield rows()
                    seen.clear()
        yield rows()

    found = docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
    counts = found.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
    counts = write_table(counts.withColumn("level", F.floor(16 * F.log2("n"))), job_dir(docs.sparkSession, "word_table"))
    # Whole levels of frequency from the top, as many as fit; there are at most 1,024 levels, so nothing is sorted.
    levels = sorted(counts.groupBy("level").count().collect(), reverse=True)
    fitting = [level for (level, _), total in zip(levels, accumulate(n for _, n in levels)) if total <= words]
    common = counts.where(F.col("level") >= min(fitting, default=1024)).select("word")
    return common.mapInArrow(encode, "word string, ids binary").toArrow()


class Words(dict):
    """The table, with room for the words that it lacks."""

    def __init__(self, table: pa.Table, encoding):
        super().__init__()
        self.table, self.encoding = table, encoding
        self.forget()

    def forget(self) -> None:
        """Keep only the words of the table."""
        self.clear()
        self.update(zip(*(self.table[c].to_pylist() for c in ("word", "ids"))))

    def __missing__(self, word: str) -> bytes:
        if len(self) > len(self.table) + REMEMBERED:
            self.forget()
        ids = encode_text(self.encoding, word).tobytes()
        if len(word) <= LONGEST:
            self[word] = ids
        return ids


def encode(docs: DataFrame, folder: str, words: int = WORDS) -> DataFrame:
    """doc_id and ids (array of int) of every row."""
    table = docs.sparkSession.sparkContext.broadcast(word_table(docs, folder, words))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = Words(table.value, load(folder)), re.compile(WORD).findall
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [b"".join(map(known.__getitem__, split(t.as_py() or ""))) for t in part["text"]]
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)], ["doc_id", "ids"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(each, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, folder: str) -> DataFrame:
    """The rows of ``encoded`` (doc_id, ids) with their text."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = np.array(pieces(load(folder)), object)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [b"".join(piece[ids.values.to_numpy()].tolist()).decode("utf-8", "replace") for ids in part["ids"]]
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.mapInArrow(each, "doc_id long, ids array<int>, text string")


def word_table_bpe(spark: SparkSession, src: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    folder = tokenizer_dir(vocabulary)
    return decode(encode(documents(spark, src), folder), folder).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
