"""Near duplicates: SimHash fingerprints compared in BK-trees.

A fingerprint has a bit for each bit of the shingles' hashes that most of them set.
Texts are near duplicates when their fingerprints differ in at most ``MAX_BITS``
bits, directly or through others.

The fingerprints are cut into ``MAX_BITS + 2`` blocks. Two that are that close agree
in at least two whole blocks, so each pair of blocks, with the bits found there, is a
shard, and near duplicates meet in one. A shard has its own BK-tree, which goes to the
tasks with that shard's queries; a search follows only edges within the radius. A
shard of more than ``TREE`` fingerprints has several trees, and each is sent to every
part of the shard's queries, so no tree or task outgrows a bound and no pair is missed.
From its trees a task returns what hangs together, not every pair.

Documents with one fingerprint are a single item in all this, however many there are.

A missing text counts as empty; texts without a word have fingerprint zero and are
linked like any others. Of rows without a doc_id only the fingerprint is known unless
others share it. Columns other than doc_id and text are not looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.llm.bktree import merge, plant, search
from regulars.llm.texts import documents
from regulars.operators.components import components
from regulars.session import job_dir
from regulars.sources.sinks import write_table

SHINGLE = 4
MAX_BITS = 4
#: Most fingerprints in one tree.
TREE = 20_000
#: Rows whose trees a task builds together.
BATCH = 200_000


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, as an unsigned 64-bit number."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, runs, repeat(42)), dtype="<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """doc_id and simhash (the fingerprint's 64 bits as a long) of every row."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py() or "", shingle) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(prints.view(np.int64))], ["doc_id", "simhash"])

    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(each, "doc_id long, simhash long")


def _masks(max_bits: int) -> list[int]:
    """Bits of each pair among max_bits + 2 blocks, as signed 64-bit numbers."""
    edges = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [int(np.uint64(a | b).view(np.int64)) for a, b in combinations(blocks, 2)]


def _hang_together(table: pa.Table, radius: int) -> pa.RecordBatch:
    """(node, other) for all but one node of each set that the trees of whole shards connect."""
    cols = {c: table[c].to_numpy() for c in table.column_names}
    names = ("mask", "bits", "tree", "query")
    new = np.r_[True, np.logical_or.reduce([cols[c][1:] != cols[c][:-1] for c in names])]
    shard, prints, node = np.cumsum(new) - 1, cols["simhash"].view(np.uint64), cols["node"]
    held, asked = (np.flatnonzero(cols["part"] == cols[c]) for c in ("tree", "query"))
    forest = plant(prints[held], shard[held], shard[-1] + 1)
    label = np.arange(len(node))
    for query, found in search(forest, prints[asked], shard[asked], radius):
        label = merge(label, asked[query], held[found])
    tied = np.flatnonzero(label != np.arange(len(label)))
    return pa.RecordBatch.from_arrays([pa.array(node[tied]), pa.array(node[label[tied]])], ["node", "other"])


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(node, other) rows that connect all of ``prints`` (node, simhash; both distinct) within ``max_bits``."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= BATCH:
                table = pa.Table.from_batches(waiting).combine_chunks()
                last = np.logical_and.reduce([table[c].to_numpy() == table[c][-1].as_py() for c in ("mask", "bits", "tree", "query")])
                cut = int(np.argmax(last))  # the last shard may go on in the next batch
                if cut:
                    yield _hang_together(table.slice(0, cut), max_bits)
                waiting = table.slice(cut).to_batches()
        if waiting and sum(map(len, waiting)):
            yield _hang_together(pa.Table.from_batches(waiting).combine_chunks(), max_bits)

    masks = F.array(*(F.col("simhash").bitwiseAND(F.lit(m)) for m in _masks(max_bits)))
    sharded = prints.select("node", "simhash", F.posexplode(masks).alias("mask", "bits"))
    sizes = sharded.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / TREE).cast("int")
    dealt = (
        sharded.join(sizes, ["mask", "bits"])
        .withColumn("part", F.pmod(F.xxhash64("simhash"), parts).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("tree", F.least("part", "with"))
        .withColumn("query", F.greatest("part", "with"))
        .select("mask", "bits", "tree", "query", "part", "node", "simhash")
    )
    keys = ["mask", "bits", "tree", "query"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(each, "node long, other long")


def near_duplicates(docs: DataFrame, folder: str, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """For every row: doc_id, fingerprint (16 hex digits), component_id (smallest doc_id of its near duplicates).

    Intermediate tables, none with texts, are written below ``folder``.
    """
    prints = write_table(fingerprints(docs, shingle), f"{folder}/fingerprints")
    nodes = write_table(
        prints.groupBy("simhash").agg(F.min("doc_id").alias("node")).where("node is not null"), f"{folder}/nodes")
    tied = components(links(nodes, max_bits), f"{folder}/links")
    ids = nodes.join(tied, "node", "left").select("simhash", F.coalesce("component", "node").alias("component_id"))
    return prints.join(ids, "simhash", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_near_dedup(spark: SparkSession, src: str) -> DataFrame:
    """Groups of near duplicates over the whole corpus."""
    return near_duplicates(documents(spark, src), job_dir(spark, "simhash"))
