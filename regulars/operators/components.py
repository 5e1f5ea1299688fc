"""Connected components of a graph that is too large for one machine.

Alternates two steps on the table of links. The large step ties every neighbour
that is larger than a node to the smallest node around it; the small step does the
same for the smaller neighbours. Each round shrinks the distance to the smallest
node of a component, until all its nodes hang directly on that one.

A node may have a large share of all links. Its minimum is aggregated within tasks
before the shuffle. Where minima are joined back to links, the links of every node with
more than one in ``HEAVY`` of them (so there are at most two times ``HEAVY`` such nodes, and
their list may go to all tasks) are dealt into ``PARTS`` parts, each of which gets a copy of the
minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regulars.sources.sinks import write_table


HEAVY, PARTS = 1000, 64


def _with_least(rows: DataFrame, around: DataFrame, total: int) -> DataFrame:
    """``rows`` (node, other) with ``least``, the smallest node around each node in ``around``, itself included.

    ``total`` is the number of links.
    """
    found = around.groupBy("node").agg(F.least("node", F.min("other")).alias("least"), F.count(F.lit(1)).alias("n"))
    heavy = F.col("n") * HEAVY > total
    parts = F.broadcast(found.where(heavy).select("node", F.lit(PARTS).alias("parts")))
    dealt = rows.join(parts, "node", "left").withColumn("part", F.pmod(F.xxhash64("other"), F.coalesce("parts", F.lit(1))))
    copies = F.explode(F.sequence(F.lit(0).cast("long"), F.when(heavy, F.lit(PARTS - 1)).otherwise(0).cast("long")))
    return dealt.join(found.select("node", "least", copies.alias("part")), ["node", "part"]).select("node", "other", "least")


def _large(links: DataFrame, total: int) -> DataFrame:
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _with_least(both.where("other > node"), both, total).select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small(links: DataFrame, total: int) -> DataFrame:
    down = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    ties = _with_least(down, down, total)
    # Every smaller neighbour is tied to the smallest, and so is the node itself.
    return ties.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other")).where("node <> other").distinct()


def _state(links: DataFrame) -> tuple:
    return links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()


def components(links: DataFrame, folder: str) -> DataFrame:
    """(node, other) rows to (node, component) for every linked node but the smallest of its component.

    ``component`` is the smallest node that can be reached. Each round is written below ``folder``.
    """
    links = write_table(links.select("node", "other").where("node <> other").distinct(), f"{folder}/round=0")
    before, turn = _state(links), 0
    while before[0]:
        turn += 1
        links = write_table(_small(_large(links, before[0]), before[0]), f"{folder}/round={turn}")
        after = _state(links)
        if after == before:
            break
        before = after
    return links.withColumnRenamed("other", "component")
