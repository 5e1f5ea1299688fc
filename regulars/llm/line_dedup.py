"""Repeated passages across documents, by aligning the documents that share some.

A line is a text's stretch up to a line break or the end of a clause, so that a passage
that begins and ends amid sentences still has whole lines inside. Longer stretches also
end after some words, chosen by their hashes among ``SPAN`` words in a row: equal passages
are cut at equal places whatever stands around them, and lose fewer than 2 * ``SPAN``
words at their ends.

Which documents to compare: from every line on, and from every line back, the shortest
run of lines with at least ``WORDS`` words is hashed and points to the first document, by
doc_id, that has it. A document is paired with all that its runs point to. Common runs
thus give one pair for each document, not one for every two.

Each pair is aligned on the texts themselves by patience diff: runs that both have only
once are put in their longest common order, and each grows to the block of equal lines
around it. What lies outside that order, or comes several times, is aligned again until
every shared run lies in a block. The blocks are deleted from the later document. So every
passage of whole lines with at least ``WORDS`` words that any earlier document has goes,
wherever it stands, in whatever order and however often. Texts are compared as they
came; lines that become neighbours when a passage between them goes are not looked at
again.

White space counts only where it breaks a line. Missing and empty texts have no lines.
Rows without a doc_id stay as they are. Of rows that repeat a doc_id none is compared
with the others. Columns other than doc_id and text are carried along.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm.texts import documents
from regulars.session import job_dir
from regulars.sources.sinks import write_table

#: Fewest words in the whole lines of a passage that is deleted.
WORDS = 25
#: Most words in a line.
SPAN = 12
#: A clause ends with a word that ends so.
MARKS = np.isin(np.arange(256), list(b".!?,;:"))
#: Base of the runs' hashes, and its inverse modulo 2 ** 64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Bytes of text that are split into lines at once.
PORTION = 4 << 20
#: White space in UTF-8: single bytes, and characters of several bytes with the bytes that begin them.
BLANK = np.array([i < 128 and chr(i).isspace() for i in range(256)])
WIDE = [c.encode() for c in map(chr, range(128, 0xD800)) if c.isspace()]
LEAD = np.isin(np.arange(256), [c[0] for c in WIDE])


def portions(*texts: pa.Array) -> Iterator[slice]:
    """Rows in a row whose texts have about ``PORTION`` bytes together."""
    sizes = sum(pc.fill_null(pc.binary_length(t), 0).to_numpy(zero_copy_only=False).astype(np.int64) for t in texts)
    edges = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // PORTION)) + 1).tolist(), len(sizes)]
    return (slice(i, j) for i, j in zip(edges, edges[1:]) if i < j)


class Lines:
    """The lines of several texts, one text after the other."""

    def __init__(self, texts: pa.Array):
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        self.bytes = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        #: Where each text begins, in bytes.
        self.bounds = bounds - bounds[0]
        blank = self._blanks()
        starts, ends = self._words(blank)
        # Equal words have equal numbers.
        places = pa.py_buffer(np.concatenate([[0], np.cumsum(ends - starts)]))
        solid = pa.py_buffer(self.bytes[~blank])
        words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, places, solid]).dictionary_encode()
        self.words, known = words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False)
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, known), np.uint64, len(known))[self.words]
        # Lines end with clauses, rows and texts.
        last = MARKS[self.bytes[ends - 1]]
        rows = np.searchsorted(starts, np.flatnonzero(self.bytes == ord("\n")))
        last[rows[rows > 0] - 1] = True
        first = np.searchsorted(starts, self.bounds)  # each text's first word
        last[first[1:][first[1:] > first[:-1]] - 1] = True
        self._end_long_stretches(last)
        #: Number of words before each line, and each text's first line.
        self.edges = np.concatenate([[0], np.flatnonzero(last) + 1])
        self.first = np.searchsorted(self.edges[1:], first, "right")
        #: Each line's text, and where it begins and ends in bytes.
        self.owner = np.repeat(np.arange(len(texts)), np.diff(self.first))
        some = self.first[1:] > self.first[:-1]
        self.begin = starts[self.edges[:-1]]
        self.begin[self.first[:-1][some]] = self.bounds[:-1][some]
        self.end = np.append(self.begin[1:], 0)[: len(self.begin)]
        self.end[self.first[1:][some] - 1] = self.bounds[1:][some]

    def _blanks(self) -> np.ndarray:
        """Which bytes are white space."""
        blank, lead = BLANK[self.bytes], np.flatnonzero(LEAD[self.bytes])
        for char in WIDE if len(lead) else ():
            found = lead
            for i, byte in enumerate(char):
                found = found[self.bytes[found + i] == byte]
            for i in range(len(char)):
                blank[found + i] = True
        return blank

    def _words(self, blank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where every word begins, and where it is over."""
        edge = np.ones(len(blank) + 1, bool)  # between texts and beside white space
        edge[1:-1] = blank[1:] | blank[:-1]
        edge[self.bounds] = True
        return np.flatnonzero(edge[:-1] & ~blank), np.flatnonzero(edge[1:] & ~blank) + 1

    def _end_long_stretches(self, last: np.ndarray) -> None:
        """Of any SPAN words of one stretch, a line ends after the one with the smallest hash, the last such."""
        n = len(last)
        if n < SPAN:
            return
        stretch = np.cumsum(last) - last
        least = self.hashes >> np.uint64(32) << np.uint64(32) | np.arange(n, 0, -1, dtype=np.uint64)
        width = 1
        while width < SPAN:
            step = min(width, SPAN - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        least = least[stretch[SPAN - 1 :] == stretch[: n - SPAN + 1]]
        last[n - (least & np.uint64(0xFFFFFFFF)).astype(np.int64)] = True

    def numbers(self) -> np.ndarray:
        """A number for every line, the same for lines of the same words."""
        places = pa.py_buffer(self.edges * self.words.itemsize)
        lines = pa.Array.from_buffers(pa.large_binary(), len(self.begin), [None, places, pa.py_buffer(self.words)])
        return lines.dictionary_encode().indices.to_numpy()


def cut(text: str) -> list[str]:
    """The lines of a text; put together they are the text."""
    found, whole = Lines(pa.array([text])), text.encode()
    return [whole[i:j].decode() for i, j in zip(found.begin.tolist(), found.end.tolist())] or [text]


class Runs:
    """The shortest runs with ``least`` words from every line on and from every line back, text by text."""

    def __init__(self, lines: Lines, least: int = WORDS):
        total, owner = lines.edges, lines.owner
        after = np.searchsorted(total, total[:-1] + least)  # where the run from each line on is over
        before = np.searchsorted(total, total[1:] - least, "right") - 1  # where the run up to each line begins
        on, back = np.flatnonzero(after <= lines.first[owner + 1]), np.flatnonzero(before >= lines.first[owner])
        back = back[after[before[back]] != back + 1]  # the others are there already
        start, stop = np.concatenate([on, before[back]]), np.concatenate([after[on], back + 1])
        by_text = np.argsort(owner[start], kind="stable")
        #: Every run's first line, the line behind it, its text and its hash.
        self.start, self.stop = start[by_text], stop[by_text]
        self.owner = owner[self.start]
        n = len(lines.hashes)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(lines.hashes * np.cumprod(np.full(n, BASE, np.uint64)), out=sums[1:])
        shift = np.cumprod(np.full(n, INVERSE, np.uint64))[total[self.start]]
        self.hash = ((sums[total[self.stop]] - sums[total[self.start]]) * shift).view(np.int64)
        # Every text's hashes in order, each once.
        order = np.lexsort((self.hash, self.owner))
        ordered, texts = self.hash[order], self.owner[order]
        new = np.ones(len(order), bool)
        new[1:] = (ordered[1:] != ordered[:-1]) | (texts[1:] != texts[:-1])
        #: Every different run of a text: its hash, its text, its first place there and how often it comes.
        self.known, self.known_owner, self.place = ordered[new], texts[new], self.start[order][new]
        self.known_times = np.diff(np.append(np.flatnonzero(new), len(new)))
        #: How often every run comes in its text.
        self.times = np.empty(len(order), np.int64)
        self.times[order] = np.repeat(self.known_times, self.known_times)
        each = np.arange(len(lines.first))
        self.first, self.known_first = np.searchsorted(self.owner, each), np.searchsorted(self.known_owner, each)


def in_common_order(places: np.ndarray) -> list[int]:
    """Indices of a longest part of ``places`` that never falls."""
    if (places[1:] >= places[:-1]).all():
        return list(range(len(places)))
    ends, tails, before = [], [], []
    for i, place in enumerate(places.tolist()):
        at = bisect_right(ends, place)
        before.append(tails[at - 1] if at else -1)
        ends[at : at + 1], tails[at : at + 1] = [place], [i]
    chain = [tails[-1]]
    while before[chain[-1]] >= 0:
        chain.append(before[chain[-1]])
    return chain[::-1]


def equal_lines(one: np.ndarray, other: np.ndarray) -> int:
    """How many lines are equal from the first on."""
    most = min(len(one), len(other))
    done, part = 0, 32
    while done < most:
        end = min(done + part, most)
        differs = one[done:end] != other[done:end]
        place = int(differs.argmax())
        if differs[place]:
            return done + place
        done, part = end, 2 * part
    return most


def common_blocks(lines: Lines, numbers: np.ndarray, runs: Runs, later: int, earlier: int) -> np.ndarray:
    """The lines of text ``later`` in blocks that text ``earlier`` has too; equal lines have equal ``numbers``."""
    low, high = lines.first[later : later + 2].tolist()
    low_there, high_there = lines.first[earlier : earlier + 2].tolist()
    own, others = numbers[low:high], numbers[low_there:high_there]
    gone = np.zeros(high - low, bool)
    mine, theirs = slice(*runs.first[later : later + 2]), slice(*runs.known_first[earlier : earlier + 2])
    known, hashes = runs.known[theirs], runs.hash[mine]
    if not len(known):
        return np.flatnonzero(gone)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    shared = np.flatnonzero(known[at] == hashes)
    shared = shared[np.argsort(runs.start[mine][shared], kind="stable")]
    once = (runs.known_times[theirs][at[shared]] == 1) & (runs.times[mine][shared] == 1)
    starts, stops, places = runs.start[mine][shared] - low, runs.stop[mine][shared] - low, runs.place[theirs][at[shared]] - low_there
    while len(starts):
        anchors = np.flatnonzero(once) if once.any() else np.arange(len(once))
        chain, reached = anchors[in_common_order(places[anchors])], 0
        for start, stop, there in zip(starts[chain].tolist(), stops[chain].tolist(), places[chain].tolist()):
            if stop <= reached or gone[start:stop].all():
                continue
            on = equal_lines(own[start:], others[there:])
            if on < stop - start:  # equal hashes of different texts
                continue
            back = equal_lines(own[:start][::-1], others[:there][::-1])
            gone[start - back : start + on], reached = True, start + on
        covered = np.concatenate([[0], np.cumsum(gone)])
        open_ = covered[stops] - covered[starts] < stops - starts
        open_[chain] = False
        starts, stops, places, once = starts[open_], stops[open_], places[open_], once[open_]
    return np.flatnonzero(gone)


def partners(docs: DataFrame, folder: str, least: int = WORDS) -> DataFrame:
    """doc_id and first: every document with the earlier ones that were the first to have one of its runs."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in portions(batch["text"]):
                found = Runs(Lines(batch["text"][rows]), least)
                ids = batch["doc_id"][rows].take(pa.array(found.known_owner))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found.known)], ["doc_id", "hash"])

    each = write_table(docs.mapInArrow(split, "doc_id long, hash long"), f"{folder}/runs")
    # Written, so that the join below reads plain shuffles and Spark can split a very common run's rows.
    first = write_table(
        each.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"),
        f"{folder}/first")
    return each.join(first.select("hash", "first"), "hash").where("first < doc_id").select("doc_id", "first").distinct()


def aligned_pairs(ids: pa.Array, firsts: pa.Array, texts: pa.Array, others: pa.Array, least: int) -> pa.RecordBatch:
    """doc_id and places: for every pair, the lines of its text in blocks that the other text has too."""
    first = firsts.to_numpy()
    new = np.append(True, first[1:] != first[:-1])  # pairs with one earlier document come in a row
    earlier = np.cumsum(new) - 1
    same = pc.fill_null(pc.equal(texts, others), False).to_numpy(zero_copy_only=False)
    lines = Lines(pa.concat_arrays([others.filter(pa.array(new)), texts.filter(pa.array(~same))]))
    numbers, runs, later = lines.numbers(), Runs(lines, least), earlier[-1] + np.cumsum(~same)
    # Equal texts are one block, which has a run or they would not be here.
    places = [np.arange(lines.first[e + 1] - lines.first[e]) if s else common_blocks(lines, numbers, runs, t, e)
              for s, t, e in zip(same.tolist(), later.tolist(), earlier.tolist())]
    offsets = np.cumsum([0, *map(len, places)], dtype=np.int32)
    blocks = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(places).astype(np.int32)))
    return pa.RecordBatch.from_arrays([ids, blocks], ["doc_id", "places"])


def repeated_lines(docs: DataFrame, folder: str, least: int = WORDS) -> DataFrame:
    """doc_id and repeated (places of the lines to delete) of documents that repeat an earlier one's passages."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in portions(batch["text"], batch["other"]):
                yield aligned_pairs(*(batch[c][rows] for c in ("doc_id", "first", "text", "other")), least)

    kept = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    pairs = write_table(partners(kept, folder, least), f"{folder}/pairs")
    # Texts grow with the corpus, so neither side is ever sent to all tasks.
    # Both joins read the texts dealt out by doc_id, which Spark does once.
    later, earlier = (kept.alias(side).hint("merge") for side in ("later", "earlier"))
    both = pairs.join(later, pairs["doc_id"] == F.col("later.doc_id")).join(earlier, pairs["first"] == F.col("earlier.doc_id"))
    texts = both.select(pairs["doc_id"], "first", "later.text", F.col("earlier.text").alias("other"))
    aligned = texts.mapInArrow(align, "doc_id long, places array<int>").where("size(places) > 0")
    return aligned.groupBy("doc_id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("repeated"))


def without_lines(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Every text without its lines at ``places``."""
    lines = Lines(texts)
    owner, place = pc.list_parent_indices(places).to_numpy(), places.flatten().to_numpy()
    gone = (lines.first[owner] + place)[place < np.diff(lines.first)[owner]]
    change = np.zeros(len(lines.bytes) + 1, np.int8)
    change[lines.begin[gone]] += 1
    change[lines.end[gone]] -= 1
    left = np.cumsum(change[:-1], dtype=np.int8) == 0
    bounds = np.concatenate([[0], np.cumsum(left)])[lines.bounds]
    kept = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(lines.bytes[left])])
    return pc.if_else(texts.is_valid(), kept, None).cast(texts.type)


def without_repeats(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """``docs`` with the lines in ``repeats`` deleted from their texts, and the number of those lines, n_repeated_lines."""

    @F.arrow_udf("string")
    def rest(texts: pa.Array, places: pa.Array) -> pa.Array:
        return pa.concat_arrays([without_lines(texts[rows], places[rows]) for rows in portions(texts)] or [texts])

    # The repeats grow with the corpus, so they are never sent to all tasks.
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(repeats.select("doc_id", "repeated").hint("merge"), "doc_id", "left")
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in ("text", "n_repeated_lines")]
    # Texts without repeats stay out of Python.
    cleaned = F.when(F.col("repeated").isNull(), F.col("row.text")).otherwise(rest(F.when(F.col("repeated").isNotNull(), F.col("row.text")), "repeated"))
    return rows.select(*others, cleaned.alias("text"), F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated_lines"))


def line_alignment_dedup(spark: SparkSession, src: str) -> DataFrame:
    """Every document without the passages that it repeats: doc_id, text, n_repeated_lines."""
    docs = documents(spark, src).select("doc_id", "text")
    return without_repeats(docs, write_table(repeated_lines(docs, folder := job_dir(spark, "line_dedup")), f"{folder}/repeats"))
