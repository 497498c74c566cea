"""Similar rows that meet under a common key, compared without writing out pairs.

Rows that share a key form a bucket.  A large bucket is cut into blocks, and
each pair of blocks is one small piece of work, so no task holds a whole
bucket.  A piece returns a line per row, not per pair: how many rows it is
linked to, and a label that linked rows share.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesure.llm.common import group_ends, whole_groups, write_stage

#: From the flat payload values and the offsets of some rows to the matrix of similar rows.
Compare = Callable[[np.ndarray, np.ndarray], np.ndarray]


def shared_buckets(keyed: DataFrame) -> DataFrame:
    """Buckets of two rows or more (key, n), from rows (node, key).

    Of buckets with the same members only that of the smallest key is left.
    """
    member = F.xxhash64("node")
    buckets = keyed.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(member).alias("x"), F.sum(F.col("node") % (1 << 40)).alias("s"))
    return buckets.where("n > 1").groupBy("n", "x", "s").agg(F.min("key").alias("key")).select("key", "n")


def meetings(keyed: DataFrame) -> DataFrame:
    """The buckets that each node has to visit: node, meets (key, n)."""
    return keyed.join(shared_buckets(keyed), "key").groupBy("node").agg(F.collect_list(F.struct("key", "n")).alias("meets"))


def _local_labels(node: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Smallest node reachable over the hits, for each row."""
    label = node.copy()
    while True:
        reach = np.where(hits, label[None, :], np.iinfo(np.int64).max).min(1)
        new = np.minimum(label, reach)
        if (new == label).all():
            return label
        label = new


def _compared(b: pa.RecordBatch, cuts: np.ndarray, compare: Compare) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each group of rows between ``cuts``: nodes with links, sums of their partners' copies, labels."""
    node, copies, key, side = (b[c].to_numpy() for c in ("node", "copies", "key", "side"))
    keys = b["keys"].flatten().to_numpy().reshape(len(b["keys"]), -1) if len(node) else None
    payload = b["payload"]
    values, offsets = payload.flatten().to_numpy(), np.concatenate([[0], np.cumsum(payload.value_lengths().to_numpy())])
    for lo, hi in zip(cuts[:-1], cuts[1:]):
        if hi - lo < 2:
            continue
        own = node[lo:hi]
        hits = compare(values[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo])
        fresh = np.concatenate([[True], own[1:] != own[:-1]])  # rows repeated in the input count once
        hits &= (own[:, None] != own[None, :]) & fresh[:, None] & fresh[None, :]
        if side[lo:hi].any():  # two blocks: only links between them, those within have a piece of their own
            hits &= side[lo:hi, None] != side[None, lo:hi]
        i, j = np.nonzero(hits)
        if not len(i):
            continue
        # Rows may meet under several keys; the link counts under the smallest.
        first = np.full(len(i), np.iinfo(np.int64).max)
        for k in range(keys.shape[1]):
            mine = keys[lo + i, k]
            first = np.where((keys[lo + j] == mine[:, None]).any(1), np.minimum(first, mine), first)
        counted = first == key[lo]
        links = np.bincount(i[counted], copies[lo + j[counted]].astype(float), hi - lo).astype(np.int64)
        some = np.unique(i)
        yield own[some], links[some], _local_labels(own, hits)[some]


def links_in_buckets(rows: DataFrame, compare: Compare, block_rows: int = 256) -> DataFrame:
    """Links of each node that has any: node, links, labels.

    ``rows`` has node, copies (rows it stands for), keys (all its keys, as
    many for every row), meets (as of ``meetings``) and payload, an array of
    numbers for ``compare``.
    """
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    met = rows.select("node", "copies", "keys", "payload", F.inline("meets")).withColumn("blocks", blocks)
    met = met.withColumn("block", F.pmod(F.xxhash64("node", "key"), "blocks").cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select(
        "key",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).cast("int").alias("side"),
        "node",
        "copies",
        "keys",
        "payload",
    )

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in whole_groups(batches, ["key", "low", "high"]):
            found = list(_compared(b, group_ends(b, ["key", "low", "high"]), compare))
            if found:
                node, links, label = (np.concatenate(x) for x in zip(*found))
                yield pa.record_batch({"node": node, "links": links, "label": label})

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = met.repartition(tasks, "key", "low", "high").sortWithinPartitions("key", "low", "high", "node")
    found = sorted_rows.mapInArrow(work, "node long, links long, label long")
    return write_stage(found.groupBy("node").agg(F.sum("links").alias("links"), F.collect_set("label").alias("labels")), "links")


def components(edges: DataFrame) -> DataFrame:
    """Smallest node that each node of ``edges`` (a, b) can reach: node, component.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows.
    """

    def mark(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    edges = write_stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before, now = None, mark(edges)
    while now != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = write_stage(small.select("e.*").where("a <> b").distinct(), "edges")
        before, now = now, mark(edges)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def grouped(members: DataFrame, links: DataFrame) -> DataFrame:
    """One row per member (id, node): id, n_links, group_id.

    ``group_id`` is the smallest id that links and copies lead to.  A member
    without a node stands alone.
    """
    edges = links.select(F.col("node").alias("a"), F.explode("labels").alias("b"))
    sizes = members.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("id").alias("first"))
    nodes = sizes.join(links.select("node", "links"), "node", "left").join(components(edges), "node", "left")
    nodes = write_stage(nodes.withColumn("component", F.coalesce("component", "node")), "nodes")
    groups = nodes.groupBy("component").agg(F.min("first").alias("group_id"))
    nodes = nodes.join(groups, "component").select("node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "group_id")
    alone = members.where("node is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("group_id"))
    return members.join(nodes, "node").select("id", "n_links", "group_id").unionByName(alone)
