"""Groups of near-duplicate texts, by an exact join in the metric space of Jaccard distances.

Two texts link when their sets of five-word shingles have a Jaccard similarity
of 0.75 or more, and a group is all that links reach.

Nearly all texts are at distance 1 from every other one, where pivots tell
nothing apart. These go first, exactly: a text can only link if three quarters
of its shingles occur in other sets too. Tasks send shingles, packed by hash
range, to the task that finds the shared ones. What is left falls into blocks:
sorted rarest first, linked sets share several of their first shingles, so texts
that no such run of evidence connects never link. One shared shingle is not
enough: in a large corpus, phrases that meet by chance would chain most texts
into one block, whose join takes time in proportion to its square.

In each block a few sets become pivots. Every other set belongs to the Voronoi
region of its nearest pivot and, by the triangle inequality, is also copied to
each region whose pivot is at most twice the join radius further away; then both
ends of every link lie in one region. Regions are joined in the same way until
they are small or stop shrinking, and then set by set. Blocks too large for one
task are cut, and every pair of cuts is joined.

Equal sets are one point throughout. Joins return a link to one member of a
group, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake import session
from chanlake.llm.words import distinct_per_text, mix, shingles, slices, split_words, text_bytes
from chanlake.operators.components import connected_components

SHINGLE, PERCENT = 5, 75
RANGE_BYTES = 24 << 20  # of text whose shingles make up one hash range
PACK_SHINGLES = 1_000_000  # that a task sends to the ranges at once
BLOCK_SHINGLES = 2_000_000  # of the sets that one task joins
PIVOTS, SMALL = 8, 64
EVIDENCE = 8  # shingles among the first ones that linked sets have in common, if they have so many
CROWD = 64  # a shingle in more sets than this puts them all in one block


def text_sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their offsets, and a key for each whole set."""
    values, offsets = distinct_per_text(*shingles(split_words(*text_bytes(batch.column("text"))), SHINGLE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64)])
    sizes = np.diff(offsets)
    return values, offsets, mix(sums[offsets[1:]] - sums[offsets[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def document_sets(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_key) of every text; texts with equal sets have the same key."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=2 << 20):
            _, offsets, keys = text_sets(batch)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(offsets)), pa.array(keys)],
                                             ["doc_id", "n_shingles", "set_key"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_key long")


def squeeze(values: np.ndarray) -> bytes:
    """An integer array as compressed bytes, those of equal weight together."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unsqueeze(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=n * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).ravel()


PACKED = "part int, keys binary, sizes binary, gaps binary, owner binary"


def shared_sets(docs: DataFrame, parts: int) -> DataFrame:
    """The sets that may link: set_key, size, shared (shingles that other sets have too), first, counts (see below).

    ``first`` holds the set's rarest shared shingles and ``counts`` in how many sets each occurs. Two sets that
    link have ``EVIDENCE`` of them in common, or all shingles that they share if these are fewer.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, ...]]]:
        """Sets of several slices: each costs a row for every range, and long rows compress better."""
        held, texts, total = [], 0, 0
        for batch in slices(batches, limit=2 << 20):
            if held and (total >= PACK_SHINGLES or texts + batch.num_rows > 65535):
                yield held
                held, texts, total = [], 0, 0
            values, offsets, keys = text_sets(batch)
            held.append((values, np.diff(offsets), keys))
            texts, total = texts + batch.num_rows, total + len(values)
        if held:
            yield held

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in gather(batches):
            values, sizes, keys = (np.concatenate(x) for x in zip(*held, strict=True))
            owner = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
            order = np.argsort(values)
            values, owner = values[order], owner[order]
            cut = np.searchsorted((values >> np.uint64(32)).astype(np.int64) * parts >> 32, np.arange(parts + 1))
            rows = []
            for p, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)):
                if b > a:  # only the sets that own a shingle of the range go along
                    sets, own = np.unique(owner[a:b], return_inverse=True)
                    rows.append((p, squeeze(keys[sets]), squeeze(sizes[sets].astype(np.int32)),
                                 squeeze(np.diff(values[a:b], prepend=np.uint64(0))), squeeze(own.astype(np.uint16))))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.binary() if i else pa.int32()) for i, x in enumerate(zip(*rows, strict=True))],
                    ["part", "keys", "sizes", "gaps", "owner"])

    def find_shared(group: pa.Table) -> pa.Table:
        values = np.concatenate([np.cumsum(unsqueeze(x.as_py(), np.uint64), dtype=np.uint64) for x in group.column("gaps")])
        keys, sizes = [], []
        for key, size, owner in zip(*(group.column(c) for c in ("keys", "sizes", "owner")), strict=True):
            own = unsqueeze(owner.as_py(), np.uint16)
            keys.append(unsqueeze(key.as_py(), np.int64)[own])
            sizes.append(unsqueeze(size.as_py(), np.int32)[own])
        order = np.argsort(values)
        again = values[order][1:] == values[order][:-1]
        order = order[np.concatenate([[False], again]) | np.concatenate([again, [False]])]
        values, keys, sizes = values[order], np.concatenate(keys)[order], np.concatenate(sizes)[order]
        order = np.lexsort((keys, values))  # equal sets count once
        values, keys, sizes = values[order], keys[order], sizes[order]
        new = np.ones(len(values), bool)
        new[1:] = (values[1:] != values[:-1]) | (keys[1:] != keys[:-1])
        values, keys, sizes = values[new], keys[new], sizes[new]
        _, word, count = np.unique(values, return_inverse=True, return_counts=True)
        count = count[word]
        to = ((keys.view(np.uint64) >> np.uint64(32)).astype(np.int64) * parts >> 32).astype(np.int32)
        order = np.lexsort((keys, to))
        order = order[count[order] > 1]
        cut = np.searchsorted(to[order], np.arange(parts + 1))
        rows = [[p] + [squeeze(x[order[a:b]]) for x in (keys, sizes, values, count.astype(np.int32))]
                for p, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if b > a]
        return pa.table({c: pa.array([r[i] for r in rows], pa.binary() if i else pa.int32())
                         for i, c in enumerate(("part", "keys", "sizes", "gaps", "owner"))})

    def assemble(group: pa.Table) -> pa.Table:
        keys, sizes, values, count = (np.concatenate([unsqueeze(x.as_py(), k) for x in group.column(c)]) for c, k in
                                      (("keys", np.int64), ("sizes", np.int32), ("gaps", np.uint64), ("owner", np.int32)))
        order = np.lexsort((values, count, keys))
        keys, sizes, values, count = keys[order], sizes[order], values[order], count[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
        ends, out = np.append(starts[1:], len(keys)), []
        need = -(-sizes[starts].astype(np.int64) * PERCENT // 100)  # shingles that a linked set shares at least
        for a, b, least in zip(starts, ends, need, strict=True):
            if b - a >= least:
                own = values[a:b].view(np.int64)
                head = min(b - a - least + EVIDENCE, b - a)
                out.append((keys[a], sizes[a], np.sort(own).tobytes(), own[:head], count[a:a + head]))
        return pa.table({"set_key": pa.array([x[0] for x in out], pa.int64()), "size": pa.array([x[1] for x in out], pa.int32()),
                         "shared": pa.array([x[2] for x in out], pa.binary()),
                         "first": pa.array([x[3] for x in out], pa.list_(pa.int64())),
                         "counts": pa.array([x[4] for x in out], pa.list_(pa.int32()))})

    return (docs.select("text").mapInArrow(pack, PACKED).groupBy("part").applyInArrow(find_shared, PACKED)
            .groupBy("part").applyInArrow(assemble, "set_key long, size int, shared binary, first array<long>, counts array<int>"))


class Region:
    """Sets of one block; finds which of them links connect."""

    def __init__(self, sizes: np.ndarray, shared: list[np.ndarray]):
        self.sizes, length = sizes.astype(np.int64), np.array([len(x) for x in shared])
        names, flat, count = np.unique(np.concatenate(shared), return_inverse=True, return_counts=True)
        kept = count[flat] > 1  # what only one set of the block has is in no overlap
        self.flat = flat[kept]
        self.length = np.bincount(np.repeat(np.arange(len(sizes)), length)[kept], minlength=len(sizes))
        self.start = np.concatenate([[0], np.cumsum(self.length)])
        self.mark, self.group = np.zeros(len(names), np.int64), np.arange(len(sizes))

    def overlap(self, one: int, members: np.ndarray) -> np.ndarray:
        """Shingles that each member has in common with set ``one``."""
        own = self.flat[self.start[one]:self.start[one + 1]]
        self.mark[own] = 1
        length = self.length[members]
        ends = np.cumsum(length)
        at = np.arange(ends[-1]) + np.repeat(self.start[members] - ends + length, length)
        total = np.concatenate([[0], np.cumsum(self.mark[self.flat[at]])])
        out = total[ends] - total[ends - length]
        self.mark[own] = 0
        return out

    def in_reach(self, one: int, members: np.ndarray) -> np.ndarray:
        """The members in other groups that ``one`` could link with, by the number of their shingles alone."""
        most = np.minimum(self.length[one], self.length[members])
        far = (100 + PERCENT) * most < PERCENT * (self.sizes[one] + self.sizes[members])
        return members[~far & (self.group[members] != self.group[one])]

    def link(self, one: int, members: np.ndarray) -> np.ndarray:
        """Connect ``one`` with the members near enough; returns all distances."""
        both = self.overlap(one, members)
        union = self.sizes[one] + self.sizes[members] - both
        near = np.unique(self.group[members[100 * both >= PERCENT * union]])
        if len(near):
            near = np.append(near, self.group[one])
            self.group[np.isin(self.group, near)] = near.min()
        return 1 - both / union

    def join(self, members: np.ndarray) -> None:
        """Find all links among ``members``."""
        if len(np.unique(self.group[members])) == 1:
            return
        if len(members) > SMALL:
            distance = np.array([self.link(p, members) for p in members[:: max(1, len(members) // PIVOTS)][:PIVOTS]])
            window = distance <= distance.min(axis=0) + 2 * (1 - PERCENT / 100) + 1e-9
            if (window.sum(axis=1) ** 2).sum() <= 0.8 * len(members) ** 2:  # else the regions overlap too much to save work
                for inside in window:
                    self.join(members[inside])
                return
        for i, one in enumerate(members[:-1]):
            others = self.in_reach(one, members[i + 1:])
            if len(others):
                self.link(one, others)


def join_region(group: pa.Table) -> pa.Table:
    """(a, b): each set that links connect to others, with one member of its group."""
    keys = group.column("set_key").to_numpy()
    region = Region(group.column("size").to_numpy(), [np.frombuffer(x.as_buffer(), np.int64) for x in group.column("shared")])
    region.join(np.arange(len(keys)))
    linked = region.group != np.arange(len(keys))
    return pa.table({"a": keys[linked], "b": keys[region.group[linked]]})


def block_edges(sets: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Edges (a, b) that connect all sets with enough of their first shingles in common, and few others."""
    need = F.least(F.lit(EVIDENCE), F.ceil(F.col("size") * PERCENT / 100)).cast("int").alias("need")
    first = F.explode(F.arrays_zip("first", "counts")).alias("e")
    entries = lambda sets, *more: sets.select("set_key", need, *more, first).select(
        "set_key", "need", *more, F.col("e.first").alias("shingle"), (F.col("e.counts") > crowd).alias("crowded"))
    # Most copies of a text share enough with the smallest set at hand. Only sets that this leaves apart are compared in pairs.
    every = entries(sets)
    least = every.groupBy("shingle").agg(F.min("set_key").alias("b"))
    near = session.materialize_once(
        every.join(least, "shingle").where("set_key <> b").groupBy(F.col("set_key").alias("a"), "b")
        .agg(F.count("*").alias("n"), F.max("need").alias("need"), F.max("crowded").alias("crowded"))
        .where("crowded or n >= need").select("a", "b"), "block-edges")
    hubs = near.groupBy(F.col("a").alias("set_key")).agg(F.min("b").alias("hub"))
    hubs = sets.join(hubs, "set_key", "left").withColumn("hub", F.coalesce("hub", "set_key"))
    one = entries(hubs, "hub").where("not crowded").drop("crowded")
    other = one.select("shingle", F.col("set_key").alias("b"), F.col("need").alias("b_need"), F.col("hub").alias("b_hub"))
    pairs = one.join(other, "shingle").where("set_key < b and hub <> b_hub").groupBy(F.col("set_key").alias("a"), "b").agg(
        F.count("*").alias("n"), F.max(F.least("need", "b_need")).alias("need")).where("n >= need")
    return near.unionByName(pairs.select("a", "b"))


def set_links(sets: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Links (a, b) that connect all near sets of ``shared_sets``."""
    blocks = connected_components(block_edges(sets))
    inside = sets.drop("first", "counts").join(blocks.select(F.col("node").alias("set_key"), F.col("component").alias("block")), "set_key")
    cuts = inside.groupBy("block").agg(F.ceil(F.sum("size") / block_shingles).cast("int").alias("cuts"))
    own = F.pmod(F.xxhash64("set_key"), F.col("cuts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("cuts") - 1), lambda x: F.struct(F.least(x, own).alias("i"), F.greatest(x, own).alias("j")))
    return (inside.join(cuts, "block").withColumn("cell", F.explode(pairs)).select("block", "cell.*", "set_key", "size", "shared")
            .groupBy("block", "i", "j").applyInArrow(join_region, "a long, b long"))


def near_duplicates(docs: DataFrame, range_bytes: int = RANGE_BYTES, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links reach, itself included. A text with fewer than five
    words is one shingle; a null text or one without words has none and links with nothing. Rows without
    doc_id are left out.
    """
    session.prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(4, math.ceil(size / range_bytes))
    known = session.materialize_once(document_sets(docs), "document-sets")
    sets = session.materialize_once(shared_sets(docs, parts), "shared-sets")
    groups = connected_components(set_links(sets, block_shingles)).withColumnRenamed("node", "set_key")
    known = known.join(groups, "set_key", "left").withColumn("component", F.coalesce("component", "set_key"))
    # The smallest document of each group is joined back; a window would gather a group in one task.
    least = known.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return known.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
