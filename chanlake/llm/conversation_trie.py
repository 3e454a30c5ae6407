"""A trie of conversations: which beginnings they share, and how much text that saves.

A node stands for a sequence of first turns; its members are the conversations that begin
with it. Conversations are sorted by their turns and dealt into shards at splitters, which
come from a sample. All members of a node stand next to each other, so a node lies in one
shard unless a splitter begins with it. The trie of the splitters, the skeleton, is small
and known to every task: each shard finishes all other nodes on its own and gives only
partial sums for those of the skeleton, which are then added up.

Turns are compared by their MD5 digests; a conversation is a row with one digest a turn.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chanlake import session

DIGEST = 16  # bytes for each turn
SKELETON_DEPTH = 256  # turns of a splitter that count: bounds the skeleton at shards * SKELETON_DEPTH nodes
SAMPLE = 30  # conversations looked at for each splitter
BLOCK = 5_000  # conversation ids sent on together
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row for each conv_id with its turns in order: digests and lengths in code points.

    ``turns``: conv_id, turn, role, text. Turns without a number come first; equal numbers are ordered by role, then
    digest. A null role or text is an empty one. Rows without a conv_id belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), role.alias("role"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.length(text).cast("long").alias("size"))
    return (turns.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["digest"], t["size"])).alias("turns")))


def share_beginnings(turns: DataFrame, group: int = 100, most: int = 6) -> DataFrame:
    """Conversations whose first turns are those of another, as when an assistant's answers are sampled anew.

    Of every ``group`` ids in a row, the first one leads: conversation c gets the leader's first h turns, then its own
    after its first h, where h is the CRC-32 of c as text modulo ``most``. Without a leader it keeps only its own.
    """
    own, leader = gather_turns(turns), F.col("conv_id") - F.col("conv_id") % group
    leaders = gather_turns(turns.where(F.col("conv_id") % group == 0)).select(
        F.col("conv_id").alias("_leader"), F.slice("turns", 1, most - 1).alias("_first"))
    h = (F.crc32(F.col("conv_id").cast("string")) % most).cast("int")
    none = F.slice("turns", 1, 0)
    return own.join(leaders, leader == F.col("_leader"), "left").select(
        "conv_id", F.concat(F.slice(F.coalesce("_first", none), F.lit(1), h), F.slice("turns", h + 1, F.greatest(F.size("turns"), F.lit(1)))).alias("turns"))


class Skeleton:
    """The splitters and the trie of their beginnings; node 0 is the root."""

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self.splitters = splitters
        self.child: dict[tuple[int, bytes], int] = {}
        self.parent, self.depth = [-1], [0]
        for path, _ in splitters:
            node = 0
            for at in range(0, len(path), DIGEST):
                key = (node, path[at:at + DIGEST])
                if key not in self.child:
                    self.child[key] = len(self.parent)
                    self.parent.append(node)
                    self.depth.append(self.depth[node] + 1)
                node = self.child[key]

    def shard(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.splitters, (path, conv_id))


def choose_splitters(paths: DataFrame, shards: int) -> list[tuple[bytes, int]]:
    """Up to ``shards`` - 1 places that part the sorted conversations evenly, from a sample of bounded size."""
    n = paths.count()
    wanted = SAMPLE * shards
    sample = paths.select(F.substring("path", 1, DIGEST * SKELETON_DEPTH).alias("path"), "conv_id")
    if n > wanted:
        sample = sample.sample(wanted / n, seed=7)
    rows = sorted((bytes(r["path"]), r["conv_id"]) for r in sample.collect())
    return sorted({rows[len(rows) * i // shards] for i in range(1, shards)}) if rows else []


class Open:
    """A node whose members are still being read."""

    def __init__(self, place: int, size: int):
        self.place, self.size = place, size  # number in the skeleton, or -1; length of the last text
        self.n = self.children = self.leaves = self.saved = 0
        self.least: int | None = None
        self.ends, self.ended = hashlib.sha256(), False
        self.ids: list[str] = []  # of a skeleton node's members that end here, since the last block
        self.waiting: list[dict] = []  # finished children that still lack this node's smallest member

    def add(self, n: int, least: int) -> None:
        self.n += n
        self.least = least if self.least is None else min(self.least, least)

    def block(self) -> dict:
        ids, self.ids = self.ids, []
        return {"place": self.place, "first": int(ids[0]), "ids": ",".join(ids)}


def close(stack: list[Open]) -> Iterator[dict]:
    """Take the last node off the stack, and give what is known of it."""
    node, depth, up = stack.pop(), len(stack), stack[-1] if stack else None
    if up:
        up.add(node.n, node.least)
    if node.place >= 0 and node.ids:
        yield node.block()
    node.saved += (node.n - 1) * node.size if node.place < 0 else 0
    node.leaves = node.leaves or int(node.place < 0)
    row = {"conv_id": node.least, "depth": depth, "n_convs": node.n, "n_children": node.children, "n_leaves": node.leaves, "saved_tokens": node.saved}
    if node.place >= 0:
        yield row | {"place": node.place, "size": node.size}
        return
    yield from (x | {"parent_conv_id": node.least} for x in node.waiting)
    up.children, up.leaves, up.saved = up.children + 1, up.leaves + node.leaves, up.saved + node.saved
    row["ends_sha256"] = node.ends.hexdigest()
    if up.place >= 0:
        yield row | {"below": up.place}
    else:
        up.waiting.append(row)


def walk_shards(rows: Iterator[tuple[int, bytes, list[int], int]], skeleton: Skeleton) -> Iterator[dict]:
    """The nodes of sorted conversations (shard, path, sizes, conv_id).

    Three kinds of rows: finished nodes, with ``below`` where the parent is the skeleton's node of that number; with
    ``place`` and ``size``, what a shard adds to a skeleton node, without what hangs from the skeleton's further nodes;
    with ``place`` and ``ids``, members that end at a skeleton node, from ``first`` on.
    """
    stack: list[Open] = []
    path_before, shard_before = b"", None
    for shard, path, sizes, conv_id in rows:
        if shard != shard_before:
            while stack:
                yield from close(stack)
            stack.append(Open(0, 0))
            path_before, shard_before = b"", shard
        shared, most = 0, min(len(path), len(path_before))
        while shared < most and path[shared:shared + DIGEST] == path_before[shared:shared + DIGEST]:
            shared += DIGEST
        while len(stack) > shared // DIGEST + 1:
            yield from close(stack)
        for at in range(shared, len(path), DIGEST):
            place = stack[-1].place
            stack.append(Open(skeleton.child.get((place, path[at:at + DIGEST]), -1) if place >= 0 else -1, sizes[at // DIGEST]))
        node = stack[-1]
        node.add(1, conv_id)
        if node.place >= 0:
            node.ids.append(str(conv_id))
            if len(node.ids) == BLOCK:
                yield node.block()
        else:
            node.ends.update(b"%s%d" % (b"," if node.ended else b"", conv_id))
            node.ended = True
        path_before = path
    while stack:
        yield from close(stack)


def finish_skeleton(nodes: DataFrame, skeleton: Skeleton) -> DataFrame:
    """The skeleton's nodes: the shards' sums are added up in Spark, then along the skeleton, which has a bounded size."""
    sums = nodes.where("size is not null").groupBy("place").agg(
        F.min("conv_id").alias("conv_id"), F.max("size").alias("size"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")))
    rows = {r["place"]: r.asDict() for r in sums.collect()}
    for place in sorted(rows, reverse=True):  # a node's number is higher than its parent's
        row, up = rows[place], rows.get(skeleton.parent[place])
        row["saved_tokens"] += (row["n_convs"] - 1) * row["size"]
        row["n_leaves"] = row["n_leaves"] or 1
        row["depth"], row["parent_conv_id"] = skeleton.depth[place], up and up["conv_id"]
        if up:
            up["n_children"] += 1
            up["n_leaves"] += row["n_leaves"]
            up["saved_tokens"] += row["saved_tokens"]
    columns = [c for c in COLUMNS if c != "ends_sha256"]
    finished = nodes.sparkSession.createDataFrame([(p, *(r[c] for c in columns)) for p, r in rows.items()],
                                                  "place int, " + ", ".join(f"{c} long" for c in columns))
    return finished.join(hash_ends(nodes), "place", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def hash_ends(nodes: DataFrame) -> DataFrame:
    """place and ends_sha256 of skeleton nodes at which members end; a task reads the ids as a stream, a block at a time."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (b for batch in batches for b in zip(batch.column("place").to_pylist(), batch.column("ids").to_pylist(), strict=True))
        for place, own in groupby(blocks, key=itemgetter(0)):
            digest, between = hashlib.sha256(), b""
            for _, ids in own:
                digest.update(between + ids.encode())
                between = b","
            yield pa.RecordBatch.from_arrays([pa.array([place], pa.int32()), pa.array([digest.hexdigest()])], ["place", "ends_sha256"])

    return (nodes.where("ids is not null").select("place", "first", "ids").repartition("place")
            .sortWithinPartitions("place", "first").mapInArrow(hashed, "place int, ends_sha256 string"))


def build_trie(conversations: DataFrame) -> DataFrame:
    """One row for each node of the trie of ``conversations``: conv_id (unique) and turns, an array of (digest, size).

    Columns: conv_id, the smallest member, and depth, which together name a node; parent_conv_id, the parent's conv_id
    (null for the root); n_convs, members; n_children; n_leaves, nodes without children at or below this one;
    saved_tokens, the length of text that needn't be stored again, at or below; ends_sha256, a digest of the members
    that have no further turn, in rising order with commas between. No conversations give no nodes.
    """
    spark = conversations.sparkSession
    paths = session.materialize_once(conversations.select(
        F.unhex(F.array_join(F.transform("turns", lambda t: t["digest"]), "")).alias("path"),
        F.transform("turns", lambda t: t["size"]).alias("sizes"), "conv_id"), "conversations")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    skeleton = Skeleton(choose_splitters(paths, shards))
    shared = spark.sparkContext.broadcast(skeleton)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = [shared.value.shard(*row) for row in zip(batch.column("path").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shard, pa.int32())], [*batch.schema.names, "shard"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ("shard", "path", "sizes", "conv_id")
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns), strict=True))
        found = walk_shards(rows, shared.value)
        while part := list(islice(found, 2_000)):
            yield pa.RecordBatch.from_pylist(part, schema=fields)

    long = pa.int64()
    fields = pa.schema([("place", pa.int32()), ("below", pa.int32()), ("size", long), ("first", long), ("ids", pa.string()),
                        *((c, pa.string() if c == "ends_sha256" else long) for c in COLUMNS)])
    nodes = session.materialize_once(
        paths.mapInArrow(deal, paths.select("*").schema.add("shard", "integer")).repartitionById(shards, "shard")
        .sortWithinPartitions("shard", "path", "conv_id").mapInArrow(walk, from_arrow_schema(fields)), "trie")
    top = finish_skeleton(nodes, skeleton)
    parents = top.select(F.col("place").alias("below"), F.col("conv_id").alias("_above"))
    rest = nodes.where("place is null").join(F.broadcast(parents), "below", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "_above"))
    return top.select(*COLUMNS).unionByName(rest.select(*COLUMNS))
