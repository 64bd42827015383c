"""Near-duplicate texts: SuperMinHash signatures, banding, exact verification, grouping.

Texts whose word-run sets overlap enough belong to one group, also by way of
others. Equal sets are one node from the start, so exact copies cost nothing
further. Nodes that share a band of their signatures form candidate clusters;
inside these every link is decided on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellpulse.config import materialize
from cellpulse.llm.text import chunks, column_bytes, mix, shingles, words

SLOTS = 487               # of a signature; a prime, so that steps through the slots visit all
BANDS, ROWS = 60, 8       # 60 bands of 8 slots miss a pair at similarity 0.8 once in 60,000 times
PART_SHINGLES = 300_000   # word runs compared in one group; larger clusters are split
LEADERS = 8               # nodes that every part of a split cluster is compared with
_ROWS_AT_ONCE = 1000
_EMPTY = np.uint64(2**64 - 1)


def _sets(column, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct word runs of each text, ordered by text and hash, and their text numbers."""
    hashes, owner = shingles(*words(*column_bytes(column)), size)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])][:len(hashes)]
    return hashes[new], owner[new]


def signatures(hashes: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """SuperMinHash signature of each of ``n`` sets.

    Every element visits the slots in an order of its own and leaves there its
    rank plus a random fraction; a slot keeps the least. Once no slot of a set
    is empty, later ranks can't change it and its elements stop.
    """
    found = np.full((n, SLOTS), _EMPTY)
    first = mix(hashes + np.uint64(1))
    slot = (first % np.uint64(SLOTS)).astype(np.int64)
    step = 1 + ((first >> np.uint64(32)) % np.uint64(SLOTS - 1)).astype(np.int64)
    for rank in range(SLOTS):
        fraction = mix(hashes ^ np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(10)
        np.minimum.at(found.ravel(), owner * SLOTS + slot, fraction | np.uint64(rank << 54))
        open_sets = np.zeros(n, bool)
        open_sets[np.unique(owner)] = True
        open_sets[open_sets] = (found[open_sets] == _EMPTY).any(axis=1)
        going = open_sets[owner]
        if not going.any():
            break
        hashes, owner, slot, step = hashes[going], owner[going], slot[going], step[going]
        slot = (slot + step) % SLOTS
    return found


def _buckets(found: np.ndarray) -> np.ndarray:
    """One hash for each band of each signature."""
    bands = found[:, :BANDS * ROWS].reshape(len(found), BANDS, ROWS)
    hashed = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(found), 1), np.uint64)
    for k in range(ROWS):
        hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, k])
    return hashed


def _describe(size: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_AT_ONCE):
                for part in chunks(batch.slice(start, _ROWS_AT_ONCE)):
                    hashes, owner = _sets(part.column("text"), size)
                    n = part.num_rows
                    counts = np.bincount(owner, minlength=n)
                    total = np.r_[np.uint64(0), np.cumsum(mix(hashes))]
                    again = np.r_[np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(0xD1342543DE82EF95)))]
                    ends = np.cumsum(counts)
                    buckets = _buckets(signatures(hashes, owner, n)).view(np.int64)
                    filled = np.where(counts > 0, BANDS, 0)
                    yield pa.RecordBatch.from_arrays([
                        part.column("id"), pa.array(counts.astype(np.int64)),
                        pa.array((total[ends] - total[ends - counts]).view(np.int64)),
                        pa.array((again[ends] - again[ends - counts]).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(filled)], pa.int32()),
                                                 pa.array(buckets[counts > 0].ravel())),
                    ], ["id", "n_shingles", "print1", "print2", "buckets"])

    return describe


def _linked(hashes: np.ndarray, owner: np.ndarray, n: int, percent: int) -> np.ndarray:
    """Group number of each of ``n`` sets, linked where the overlap is at least ``percent`` of the union.

    From one set on, all links of a set are found at once through the lists of
    sets that hold each word run. A search ends early when no set is left over.
    """
    sizes = np.bincount(owner, minlength=n)
    order = np.argsort(hashes, kind="stable")
    holders = owner[order]
    new = np.r_[True, hashes[order][1:] != hashes[order][:-1]][:len(order)]
    first = np.flatnonzero(new)
    length = np.diff(np.r_[first, len(order)])
    run = np.empty(len(order), np.int64)
    run[order] = np.cumsum(new) - 1
    begin = np.r_[0, np.cumsum(sizes)]
    group, left = np.full(n, -1), n
    for seed in range(n):
        if group[seed] >= 0:
            continue
        group[seed], waiting, left = seed, [seed], left - 1
        while waiting and left:
            a = waiting.pop()
            runs = run[begin[a]:begin[a + 1]]
            lists = length[runs]
            at = np.repeat(first[runs] - np.cumsum(lists) + lists, lists) + np.arange(lists.sum())
            both = np.bincount(holders[at], minlength=n)
            near = np.flatnonzero((100 * both >= percent * (sizes + sizes[a] - both)) & (both > 0) & (group < 0))
            group[near] = seed
            left -= len(near)
            waiting += near.tolist()
    return group


def _verify(size: int, percent: int):
    """Links between the nodes of one part of a cluster, each to the least of its group."""
    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node").sort_values("node")
        nodes = rows["node"].to_numpy(np.int64)
        hashes, owner = _sets(pa.array(rows["text"], pa.large_string()), size)
        group = _linked(hashes, owner, len(rows), percent)
        return pd.DataFrame({"cluster": rows["cluster"].to_numpy(), "node": nodes, "root": nodes[group]})

    return verify


def components(edges: DataFrame) -> DataFrame:
    """node and root, the least node reachable, for every node of the undirected ``edges`` (node, root).

    Union-find in rounds: each node's larger neighbours, then its smaller
    ones, are hung under the least node it knows, until nothing moves.
    """
    def settled(e: DataFrame):
        return e.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()

    edges = materialize(edges.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
                        .filter("node > root").distinct(), "edges")
    state = settled(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        large = both.join(least, "node").filter("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = materialize(large.distinct(), "edges")
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node")
        edges = materialize(
            small.select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
            .filter("node > root").distinct(), "edges")
        before, state = state, settled(edges)
        if state == before:
            return edges.groupBy("node").agg(F.min("root").alias("root"))


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, doc_id: str = "doc_id",
                          text: str = "text", part_shingles: int = PART_SHINGLES) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (the least id of its group) and kept.

    Texts are linked if the overlap of their sets of ``size``-word runs is at
    least ``percent`` percent of the union; ASCII letters are lower-cased. A
    shorter text is one run. Null texts and texts without words are linked
    with nothing. ``doc_id`` must be an integer; rows that share one count as
    one document; a row with a null id is linked with nothing and kept.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    described = materialize(texts.mapInArrow(
        _describe(size), "id long, n_shingles long, print1 long, print2 long, buckets array<long>"), "signatures")
    named = described.filter("n_shingles > 0 and id is not null")
    prints = ["print1", "print2"]
    nodes = materialize(named.groupBy(*prints).agg(F.min("id").alias("node"), F.max("n_shingles").alias("n"),
                                                   F.first("buckets").alias("buckets")), "nodes")

    held = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared = held.groupBy("bucket").agg(F.min("node").alias("root"), F.max("node").alias("most")).filter("most > root")
    # Both sides of this join, and of those with texts, grow with the input: never broadcast them.
    clusters = components(held.join(shared.drop("most").hint("merge"), "bucket").select("node", "root"))
    clusters = clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct())
    members = materialize(clusters.withColumnRenamed("root", "cluster")
                          .join(nodes.groupBy("node").agg(F.sum("n").alias("n")), "node"), "clusters")

    # A cluster too large for one task is split into parts that share a few leaders.
    parts = (members.groupBy("cluster").agg(F.ceil(F.sum("n") / part_shingles).alias("parts")))
    leaders = (members.join(parts.filter("parts > 1"), "cluster")
               .groupBy("cluster", "parts", F.pmod(F.xxhash64("node"), F.lit(LEADERS))).agg(F.min("node").alias("node"))
               .select("cluster", "node", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                       "parts"))
    placed = members.join(parts, "cluster").select(
        "cluster", "node", F.pmod(F.xxhash64(F.lit(7), "node"), "parts").alias("part"), "parts")
    known = texts.withColumnRenamed("id", "node")
    link = _verify(size, percent)
    where = placed.unionByName(leaders)
    # Only these texts are compared; written once, so that all texts are shuffled no more than once.
    candidates = materialize(
        where.groupBy("node").agg(F.collect_set(F.struct("cluster", "part")).alias("at"))
        .join(known.hint("merge"), "node").select("node", "text", "at"), "candidate-texts")
    links = materialize(
        candidates.select("node", "text", F.explode("at").alias("at")).select("node", "text", "at.*")
        .groupBy("cluster", "part").applyInPandas(link, "cluster long, node long, root long"), "links")
    split = materialize(parts.filter("parts > 1"), "split-clusters")
    if split.isEmpty():
        roots = links.select("node", "root")
    else:
        whole = links.join(split, "cluster", "left_anti").select("node", "root")
        rooted = _join_parts(links.join(split, "cluster", "left_semi"))
        # What is not in the largest group of a split cluster may still be linked across parts.
        groups = rooted.groupBy("cluster", "root").count()
        largest = groups.groupBy("cluster").agg(F.max(F.struct("count", "root"))["root"].alias("root"))
        others = rooted.join(largest, ["cluster", "root"], "left_anti").select("cluster", "node")
        crossing = (others.join(split, "cluster")
                    .select("cluster", "node", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
        again = crossing.unionByName(placed.filter("parts > 1").select("cluster", "node", "part")
                                     .join(crossing.select("cluster", "part").distinct(), ["cluster", "part"], "left_semi"))
        more = (again.groupBy("node").agg(F.collect_set(F.struct("cluster", "part")).alias("at"))
                .join(candidates.select("node", "text").hint("merge"), "node")
                .select("node", "text", F.explode("at").alias("at")).select("node", "text", "at.*")
                .groupBy("cluster", "part").applyInPandas(link, "cluster long, node long, root long"))
        roots = whole.unionByName(_join_parts(rooted.unionByName(more)).select("node", "root"))

    roots = roots.groupBy("node").agg(F.min("root").alias("root"))
    owners = nodes.select(*prints, "node").join(roots, "node", "left").select(
        *prints, F.coalesce("root", "node").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return (described.drop("buckets").join(owners, prints, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("n_shingles") > 0, component).otherwise(F.col("id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _join_parts(links: DataFrame) -> DataFrame:
    """cluster, node and root after joining the groups found in different parts."""
    links = materialize(links, "part-links")
    joined = components(links.select("node", "root")).withColumnRenamed("root", "least")
    return materialize(links.select("cluster", "node").distinct().join(joined, "node", "left")
                       .select("cluster", "node", F.coalesce("least", "node").alias("root")), "joined-parts")


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` without those that are near copies of a kept document."""
    dropped = group_near_duplicates(docs, doc_id=doc_id, **options).filter("not kept").select(F.col("doc_id").alias("_copy"))
    return docs.join(dropped, F.col(doc_id) == F.col("_copy"), "left_anti")
