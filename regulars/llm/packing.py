"""Packing documents into training sequences without changing their order.

The documents of a partition, each followed by id 0, form one stream of tokens that
is cut into windows of at most ``WINDOW``. A dynamic program picks the cuts with the
least padding plus penalties: none for a cut between documents, ``SENTENCE`` tokens
for one between sentences, ``INSIDE`` for one within a sentence, which is offered only
where sentences are long. The best predecessor of a cut is the smallest entry of a
sliding window, which a monotone queue keeps at its head, so the work is linear.

The stream is handled in stretches of about ``STRETCH`` tokens; what follows a
stretch's last full window moves on to the next stretch. Sequences are local to a
partition: their ids start with its number, and only its last one can end early.

A missing text counts as empty: its document is id 0 alone. Repeated rows are packed
as often as they occur. Columns other than doc_id and text are not looked at.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm.texts import documents
from regulars.llm.vocabulary import encode, load, pieces, tokenizer_dir

WINDOW = 1024
#: What cuts cost, in tokens of padding.
SENTENCE, INSIDE = 4, 16
#: Sentences are also cut after so many tokens.
LONG = 64
STRETCH = 1_000_000
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def best_cuts(place: np.ndarray, penalty: np.ndarray, window: int = WINDOW) -> list[int]:
    """Indices of the cheapest cuts among ``place`` (ascending, from 0; gaps of at most ``window``), last one included.

    A window that ends at a cut costs its padding plus the cut's penalty.
    """
    places, costs = place.tolist(), (penalty + window - place).tolist()
    before = [0] * len(places)
    # The queue holds (place, cost up to there + place, index), costs ascending.
    queue = deque([(0, 0, 0)])
    for i in range(1, len(places)):
        at = places[i]
        while at - queue[0][0] > window:
            queue.popleft()
        _, best, before[i] = queue[0]
        best += costs[i] + at
        while queue and queue[-1][1] >= best:
            queue.pop()
        queue.append((at, best, i))
    cuts, i = [], len(places) - 1
    while i:
        cuts.append(i)
        i = before[i]
    return cuts[::-1]


def _candidates(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where ``ids`` may be cut, with their penalties."""
    penalty = np.full(len(ids) + 1, -1, np.int32)
    penalty[1:][ends[ids]] = SENTENCE
    penalty[starts] = 0
    penalty[[0, -1]] = 0
    place = np.flatnonzero(penalty >= 0)
    extra = np.diff(place, append=place[-1]) // LONG  # cuts within long sentences
    first = np.repeat(place, extra)
    inner = first + LONG * (np.arange(len(first)) - np.repeat(np.cumsum(extra) - extra, extra) + 1)
    inner = inner[penalty[inner] < 0]
    penalty[inner] = INSIDE
    place = np.flatnonzero(penalty >= 0)
    return place, penalty[place]


def pack(docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A piece is ``length`` ids of the document from ``start`` on, placed at ``offset``
    of its sequence; ``folder`` holds the vocabulary.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(folder)
        ends = np.array([p.rstrip(b" ")[-1:] in (b".", b"!", b"?", b"\n") for p in pieces(encoding)])
        sequence = TaskContext.get().partitionId() << 33
        # The documents in the stretch: id, length, and ids that earlier stretches have placed.
        names, sizes, placed, tokens = [], [], [], []

        def cut(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, names, sizes, placed, tokens
            ids = np.concatenate(tokens)
            starts = np.r_[0, np.cumsum(np.fromiter(map(len, tokens), np.int64))]
            place, penalty = _candidates(ids, starts, ends)
            cuts = place[best_cuts(place, penalty)]
            cuts = cuts if last else cuts[:-1]
            if not len(cuts):
                return
            edges = np.unique(np.r_[starts[starts < cuts[-1]], 0, cuts])
            begin, length = edges[:-1], np.diff(edges)
            doc = np.searchsorted(starts, begin, side="right") - 1
            window = np.searchsorted(cuts, begin, side="right")
            done, raw = np.array(placed), memoryview(ids.astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
            columns = (pa.array(names, pa.int64()).take(pa.array(doc)), begin - starts[doc] + done[doc], length, sums,
                       np.array(sizes)[doc], sequence + window, begin - np.r_[0, cuts][window])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [c.split()[0] for c in SCHEMA.split(", ")])
            sequence += len(cuts)
            here = int(np.searchsorted(starts, cuts[-1], side="right")) - 1  # the document that goes on
            if here == len(tokens):
                names, sizes, placed, tokens = [], [], [], []
                return
            skip = int(cuts[-1] - starts[here])
            names, sizes, placed, tokens = names[here:], sizes[here:], placed[here:], tokens[here:]
            placed[0] += skip
            tokens[0] = tokens[0][skip:]

        count = 0
        for batch in batches:
            for name, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(encoding, text.as_py() or ""), np.uint32(0))
                names.append(name)
                sizes.append(len(ids))
                placed.append(0)
                tokens.append(ids)
                count += len(ids)
                if count >= STRETCH:
                    yield from cut(False)
                    count = sum(map(len, tokens))
        if tokens:
            yield from cut(True)

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(each, SCHEMA)


def window_packing(spark: SparkSession, src: str, vocabulary: str | None = None) -> DataFrame:
    """The whole corpus packed into sequences of at most ``WINDOW`` tokens."""
    return pack(documents(spark, src), tokenizer_dir(vocabulary))
