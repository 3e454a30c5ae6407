"""Documents that contain items of a benchmark.

A window of an item's own length slides over each text. Its fingerprint is a
64-bit SimHash of its five-word shingles, weighted by their letters. All items
whose fingerprint differs in at most RADIUS bits are looked up in a multi-index:
cut in RADIUS + 1 blocks, two such fingerprints agree in one block at least. For
these, the share of the item's shingle weight that the window holds is computed
exactly; from 0.75 on, the item has leaked.

A text shorter than an item is one window, whose share of that item is computed at once.

A window without any shingle of an item can't pass, so fingerprints are only
taken around shared shingles, and for the lengths of the items that have them.

The benchmark is the stated query set: it is indexed in blocks of a fixed number
of items, and every text meets each block where it lies; texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.llm.words import shingles, slices, split_words, text_bytes

SHINGLE, SIMILARITY, RADIUS = 5, 0.75, 23
ITEMS_AT_ONCE = 20_000
BITS = np.arange(64, dtype=np.uint64)
CUTS = np.linspace(0, 64, RADIUS + 2).astype(np.uint64)


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of each text in order, the letters in each, and the n+1 offsets of the texts."""
    found = split_words(*text_bytes(texts))
    values, offsets = shingles(found, SHINGLE)
    start = np.arange(len(values)) - np.repeat(offsets[:-1] - found.offsets[:-1], np.diff(offsets))
    end = np.minimum(start + SHINGLE, np.repeat(found.offsets[1:], np.diff(offsets)))
    letters = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
    return values, letters[end] - letters[start], offsets


def simhashes(values: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of every run of ``size`` shingles."""
    signs = ((values[:, None] >> BITS & np.uint64(1)).astype(np.int64) * 2 - 1) * weights[:, None]
    sums = np.concatenate([np.zeros((1, 64), np.int64), np.cumsum(signs, axis=0)])
    return ((sums[size:] - sums[:-size] > 0).astype(np.uint64) << BITS).sum(axis=1, dtype=np.uint64)


def blocks(fingerprints: np.ndarray) -> np.ndarray:
    """The blocks of each fingerprint, each with its number in the upper bits."""
    masks = (np.uint64(1) << (CUTS[1:] - CUTS[:-1])) - np.uint64(1)
    return (fingerprints[:, None] >> CUTS[:-1] & masks) | np.arange(len(masks), dtype=np.uint64) << np.uint64(32)


class Items:
    """Benchmark items, found by shingle and by fingerprint."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        values, weights, offsets = weighted_shingles(pa.array(texts, pa.string()))
        self.ids, self.size = ids, np.diff(offsets)
        self.shingles = [dict(zip(values[a:b].tolist(), weights[a:b].tolist(), strict=True))
                         for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        owner = np.repeat(np.arange(len(ids)), self.size)
        order = np.lexsort((owner, values))
        order = order[np.insert((np.diff(values[order]) != 0) | (np.diff(owner[order]) != 0), 0, True)[:len(order)]]
        self.values, self.owner, self.weights = values[order], owner[order], weights[order]
        self.total = np.bincount(self.owner, self.weights, minlength=len(ids))
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.values >> np.uint64(44)] = True
        self.by_size = {}
        for size in np.unique(self.size[self.size > 0]).tolist():
            items = np.flatnonzero(self.size == size)
            prints = np.concatenate([simhashes(values[offsets[i]:offsets[i + 1]], weights[offsets[i]:offsets[i + 1]], size)
                                     for i in items])
            keys = blocks(prints)
            order = np.argsort(keys, axis=None, kind="stable")
            self.by_size[size] = items, prints, keys.ravel()[order], order // keys.shape[1]

    def near(self, size: int, prints: np.ndarray) -> list[tuple[int, int]]:
        """(place in ``prints``, item) for all items of ``size`` within RADIUS of a fingerprint."""
        items, own, keys, at = self.by_size[size]
        wanted = blocks(prints)
        a, b = (np.searchsorted(keys, wanted.ravel(), side=s) for s in ("left", "right"))
        n = b - a
        window = np.repeat(np.arange(len(n)) // wanted.shape[1], n)
        item = at[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(a, n)]
        pairs = np.unique(window * len(items) + item)
        window, item = pairs // len(items), pairs % len(items)
        close = np.bitwise_count(prints[window] ^ own[item]) <= RADIUS
        return list(zip(window[close].tolist(), items[item[close]].tolist(), strict=True))

    def within(self, text: np.ndarray) -> Iterator[tuple[int, float]]:
        """(item, share) for the items of more shingles than ``text`` has, of which it holds enough all the same."""
        found = np.unique(text)
        a, b = (np.searchsorted(self.values, found, side=s) for s in ("left", "right"))
        at = np.concatenate([np.arange(x, y) for x, y in zip(a, b, strict=True)])
        at = at[self.size[self.owner[at]] > len(text)]
        items, place = np.unique(self.owner[at], return_inverse=True)
        share = np.bincount(place, self.weights[at], minlength=len(items)) / self.total[items]
        enough = share >= SIMILARITY
        return zip(items[enough].tolist(), share[enough].tolist(), strict=True)

    def leaks(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """(row, item, similarity) for each text and item that it contains."""
        values, weights, offsets = weighted_shingles(texts)
        hits = np.flatnonzero(self.seen[values >> np.uint64(44)])
        place = np.minimum(np.searchsorted(self.values, values[hits]), max(0, len(self.values) - 1))
        hits = hits[self.values[place] == values[hits]] if len(hits) else hits
        row = np.searchsorted(offsets, hits, side="right") - 1
        reach = int(self.size.max(initial=0))
        apart = np.flatnonzero((np.diff(hits) > reach) | (np.diff(row) > 0)) + 1
        best: dict[tuple[int, int], float] = {}
        for cluster in np.split(hits, apart) if len(hits) else []:
            at = int(np.searchsorted(offsets, cluster[0], side="right") - 1)
            a, b = (np.searchsorted(self.values, values[cluster], side=s) for s in ("left", "right"))
            items = np.unique(np.concatenate([self.owner[x:y] for x, y in zip(a, b, strict=True)]))
            whole = int(offsets[at + 1] - offsets[at])
            if self.size[items].max() > whole:  # the text is shorter than the reach, so this cluster has all its hits
                best.update({(at, item): share for item, share in self.within(values[offsets[at]:offsets[at + 1]])})
            for size in np.unique(self.size[items][self.size[items] <= whole]).tolist():
                first = max(int(offsets[at]), int(cluster[0]) - size + 1)
                last = min(int(offsets[at + 1]), int(cluster[-1]) + size)
                for start, item in self.near(size, simhashes(values[first:last], weights[first:last], size)):
                    own = self.shingles[item]
                    window = set(values[first + start:first + start + size].tolist())
                    share = sum(w for s, w in own.items() if s in window) / sum(own.values())
                    if share >= SIMILARITY:
                        best[at, item] = max(share, best.get((at, item), 0.0))
        for (at, item), share in best.items():
            yield at, item, share


def item_blocks(benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> Iterator[Items]:
    """The benchmark (item_id, text), indexed ``at_once`` items or so at a time."""
    items = benchmark.select("item_id", "text").where("text is not null")
    n = -(-items.count() // at_once)
    for block in range(n):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == block).collect()
        if rows:
            yield Items([r.item_id for r in rows], [r.text for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """(doc_id, item_id, similarity) for every document and item that it contains.

    Null texts, texts without words and empty items match nothing. A document or item with fewer than
    five words counts as one shingle, so such an item is found only where it is the whole text. Repeated
    rows give repeated results.
    """
    spark = docs.sparkSession
    out = spark.createDataFrame([], "doc_id long, item_id long, similarity double")
    for items in item_blocks(benchmark, at_once):
        held = spark.sparkContext.broadcast(items)

        def find(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, limit=1 << 20):
                found = list(held.value.leaks(batch.column("text")))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array([x[0] for x in found], pa.int64())),
                     pa.array([held.value.ids[x[1]] for x in found], pa.int64()),
                     pa.array([x[2] for x in found], pa.float64())], ["doc_id", "item_id", "similarity"])

        out = out.unionByName(docs.select("doc_id", "text").mapInArrow(find, out.schema))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """The rows of ``docs``, all columns, whose text contains no item of the benchmark (see ``find_leaks``)."""
    for items in item_blocks(benchmark, at_once):
        held = docs.sparkSession.sparkContext.broadcast(items)

        def clean(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches, limit=1 << 20):
                keep = np.ones(batch.num_rows, bool)
                keep[[x[0] for x in held.value.leaks(batch.column("text"))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
