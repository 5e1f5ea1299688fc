"""Quality rules by how well a text compresses.

Repetitive text shrinks far more than prose, and encoded or random data hardly at
all. Each text's Zstandard ratio, over the whole and over chunks of ``CHUNK`` bytes,
must lie within a band. Longer texts compress better, so the band's limits rise with the
length: the upper ones lie 0.2 above the median of prose of that length in four languages,
which a text littered with signs or a table of words exceeds, the lower ones far below it.
Plain counts of words, symbols, repeated lines and repeated phrases come first.

A missing text has no words and fails the plain rules, as every text of fewer than
``MIN_WORDS`` words does. Repeated rows are judged one by one. Columns other than doc_id
and text are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm.texts import documents

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
MIN_WORDS = 50
CHUNK = 4096
#: Bytes, lowest and highest ratio; between two lengths the limits follow the length's logarithm.
BANDS = (
    (256, 1.15, 1.85),
    (512, 1.25, 1.92),
    (1024, 1.40, 2.07),
    (2048, 1.55, 2.22),
    (4096, 1.70, 2.35),
    (8192, 1.80, 2.45),
    (16384, 1.90, 2.54),
    (32768, 1.95, 2.60),
    (65536, 2.00, 2.65),
    (1048576, 2.00, 2.85),
)
#: A text fails when more than this share of its chunks lie outside the band.
BAD_CHUNKS = 0.3
SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, ratio double, bad_chunks double")


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word phrases that the text has twice or more."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(number) + ids[1:], return_inverse=True)[1]
    _, phrase, times = np.unique(pairs[:-1] * len(number) + ids[2:], return_inverse=True, return_counts=True)
    again = np.zeros(len(words), bool)
    for i in range(3):
        again[i : len(words) - 2 + i] |= times[phrase] > 1
    return int(again.sum())


def within_band(size: int, packed: int) -> bool:
    sizes, low, high = zip(*BANDS)
    at = np.log2([max(size, 1), *sizes])
    return bool(np.interp(at[0], at[1:], low) <= size / packed <= np.interp(at[0], at[1:], high))


def measures(text: str, compressor: zstandard.ZstdCompressor) -> tuple:
    """The columns after doc_id for one text."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > 50 * len(words)
    packed = len(compressor.compress(raw))
    # A short rest belongs to the chunk before it.
    cuts = [*range(0, max(1, len(raw) - CHUNK // 2), CHUNK), len(raw)]
    chunks = [raw[a:b] for a, b in zip(cuts, cuts[1:])]
    bad = sum(not within_band(len(c), len(compressor.compress(c))) for c in chunks) / len(chunks)
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeats, failed, not failed and within_band(len(raw), packed) and bad <= BAD_CHUNKS, len(raw) / packed, bad)


def quality(docs: DataFrame) -> DataFrame:
    """The measures of every row and whether it is kept."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=3)
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
        for batch in batches:
            if not len(batch):
                continue
            columns = zip(*(measures(t.as_py() or "", compressor) for t in batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), *map(pa.array, columns, kinds)], [c.split()[0] for c in SCHEMA.split(", ")])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(each, SCHEMA)


def compression_quality(spark: SparkSession, src: str) -> DataFrame:
    """Quality of the whole corpus."""
    return quality(documents(spark, src))
