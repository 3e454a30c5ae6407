"""Perplexity of texts under a hierarchical Pitman-Yor language model.

Every word is a dish, ordered in a restaurant that belongs to the word before
it. A previous word is known by its last two letters and some bits of its hash:
their number grows with the corpus as its vocabulary does, with the square root
of its size (see ``context_bits``). Restaurants whose words end in the same
two letters share a parent, those share one per last letter, and all end in a
single root, where a word never seen before has one share among all words.
Customers are the words of the training texts; each table that opens sends one
customer to the parent. Gibbs sweeps seat them anew, dish by dish. A text's
score uses the predictive probabilities averaged over sweeps, level by level;
those of all words after a given one, a new word among them, add up to 1.

Words are dealt out by hash range, with the documents that hold them, and each
range is seated by a task of its own: no vocabulary is gathered anywhere. While
it is seated, a range is a small restaurant chain with its share of the strength.
The first pass gives the tables of every restaurant, added up over the ranges.
The second seats each range once more, in just the same way, and scores it with
those totals. A document's number travels with its words, its id only once.

Beside it stands a baseline: words drawn independently, with add-one smoothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake import session
from chanlake.llm.near_duplicates import squeeze, unsqueeze
from chanlake.llm.words import LOWER, slices, split_words, text_bytes

SWEEPS, BURN_IN = 6, 2
RANGE_BYTES = 24 << 20  # of text whose words make up one hash range
PIECES = 4  # in which a task takes its hash range, to need less memory
DISCOUNT, STRENGTH = 0.75, 1.0
CLASS_BITS = (5, 5)  # for a word's last letter and the one before it

PACKED = {"part": pa.int32(), "batch": pa.int64(), "ids": pa.binary(), "words": pa.binary(), "entries": pa.binary(),
          "doc": pa.binary(), "context": pa.binary(), "times": pa.binary()}
PACKED_TYPE = "part int, batch long, " + ", ".join(f"{c} binary" for c in list(PACKED)[2:])


def context_bits(size: int) -> int:
    """Hash bits that tell apart previous words with the same last letters, for ``size`` bytes of text.

    There are about 8 * sqrt(size) restaurants, 65,536 at least: 2 million for 50 GB. Their totals are
    what every task is sent, eight bytes each.
    """
    return max(16, math.ceil(math.log2(8 * math.sqrt(size + 1)))) - sum(CLASS_BITS)


def contexts(data: np.ndarray, found, bits: int) -> np.ndarray:
    """For each word and each text's end, in text order: the restaurant of the word before it."""
    letter = np.full(256, 27, dtype=np.uint32)
    letter[97:123] = np.arange(1, 27)
    letter[128:] = 28 + (np.arange(128) & 3)
    last = letter[LOWER[data[found.ends - 1]]]
    before = np.where(found.ends - found.starts > 1, letter[LOWER[data[np.maximum(found.ends - 2, 0)]]], 0).astype(np.uint32)
    own = (last << 5 | before) << bits | (found.hashes & np.uint64((1 << bits) - 1)).astype(np.uint32)
    return np.insert(own, found.offsets[:-1], np.uint32(0))  # a text's first word follows no word


def packed_array(values: np.ndarray) -> bytes | None:
    return squeeze(values) if len(values) else None


def unpacked(column: pa.ChunkedArray, kind: type) -> list[np.ndarray]:
    return [unsqueeze(x.as_py(), kind) if x.is_valid else np.zeros(0, kind) for x in column]


def pack_words(docs: DataFrame, parts: int, bits: int, by_document: bool = True) -> DataFrame:
    """The words of documents (doc_id, text, learn), packed by hash range: one row per range and few MB of text.

    An entry is a word, a context and a document, by its place in the batch; ``times`` is negative in texts
    that are not learned from. Only one row of each batch has the ids of its documents. Unless ``by_document``,
    the documents of a batch count as one; they must all be learned from, or none.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches)):
            data, offsets = text_bytes(batch.column("text"))
            found = split_words(data, offsets)
            hashes = np.insert(found.hashes, found.offsets[1:], np.uint64(0))  # 0: the end of a text
            doc = np.repeat(np.arange(batch.num_rows, dtype=np.uint64) * np.uint64(by_document), np.diff(found.offsets) + 1)
            order = np.argsort(hashes, kind="stable")
            hashes = hashes[order]
            new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            # Few documents in a batch have many words, so the three numbers fit 64 bits.
            doc_bits = np.uint64(batch.num_rows.bit_length())
            context_end = np.uint64(bits + sum(CLASS_BITS)) + doc_bits
            keys, times = np.unique((np.cumsum(new) - 1).astype(np.uint64) << context_end
                                    | contexts(data, found, bits)[order].astype(np.uint64) << doc_bits | doc[order], return_counts=True)
            distinct = hashes[new]
            entries = np.bincount((keys >> context_end).astype(np.int64), minlength=len(distinct)).astype(np.uint32)
            doc = (keys & ((np.uint64(1) << doc_bits) - np.uint64(1))).astype(np.uint16)
            context = (keys >> doc_bits & np.uint64((1 << bits + sum(CLASS_BITS)) - 1)).astype(np.uint32)
            learned = np.asarray(batch.column("learn").fill_null(False))
            times = np.where(learned[doc], times, -times).astype(np.int32)
            cut = np.searchsorted((distinct >> np.uint64(32)).astype(np.int64) * parts >> 32, np.arange(parts + 1))
            ends = np.concatenate([[0], np.cumsum(entries, dtype=np.int64)])
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
            with_ids = (task + number) % parts
            rows = [(p, task << 32 | number, ids if p == with_ids else None, packed_array(distinct[a:b]), packed_array(entries[a:b]),
                     *(packed_array(x[ends[a]:ends[b]]) for x in (doc, context, times)))
                    for p, (a, b) in enumerate(zip(cut[:-1], cut[1:], strict=True)) if b > a or p == with_ids]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), PACKED.values(), strict=True)], list(PACKED))

    return docs.select("doc_id", "text", "learn").mapInArrow(pack, PACKED_TYPE)


KINDS = {"words": np.uint64, "entries": np.uint32, "doc": np.uint16, "context": np.uint32, "times": np.int32}


def unpack_range(group: pa.Table) -> tuple[int, dict[str, list[np.ndarray]]]:
    """The number of a hash range, and its arrays, one of each kind for every batch."""
    return group.column("part")[0].as_py(), {name: unpacked(group.column(name), kind) for name, kind in KINDS.items()}


class Range:
    """Part of a hash range: its dishes by restaurant, and the entries of the documents that hold them."""

    def __init__(self, part: int, arrays: dict[str, list[np.ndarray]], piece: int, parts: int, bits: int):
        # Words are sorted by hash, so a piece of the range is one stretch of each row.
        first = part * PIECES + piece
        words, entries = arrays["words"], arrays["entries"]
        cuts = [np.searchsorted((w >> np.uint64(32)).astype(np.int64) * parts * PIECES >> 32, [first, first + 1]) for w in words]
        ends = [np.concatenate([[0], np.cumsum(e, dtype=np.int64)])[cut] for e, cut in zip(entries, cuts, strict=True)]
        words, entries = (np.concatenate([x[a:b] for x, (a, b) in zip(y, cuts, strict=True)]) for y in (words, entries))
        self.doc, context, self.times = ([x[a:b] for x, (a, b) in zip(arrays[name], ends, strict=True)]
                                         for name in ("doc", "context", "times"))
        distinct, word = np.unique(words, return_inverse=True)
        width = bits + sum(CLASS_BITS)
        keys, self.pair = np.unique(np.repeat(word, entries) << width | np.concatenate(context), return_inverse=True)
        self.customers = np.bincount(self.pair, np.maximum(np.concatenate(self.times), 0), minlength=len(keys))
        self.word = keys >> width
        self.count = np.bincount(self.word, self.customers, minlength=len(distinct))  # of each word, in training texts
        self.share = STRENGTH / (parts * PIECES)
        # The same dish in the parent restaurants: for each level, the restaurant and the place one level up.
        self.at, self.up = [keys & ((1 << width) - 1)], []
        for shift in (bits, *CLASS_BITS):
            keys, place = np.unique(keys >> width << width | (keys & ((1 << width) - 1)) >> shift, return_inverse=True)
            self.at.append(keys & ((1 << width) - 1))
            self.up.append(place)

    def predict(self, tables: list[np.ndarray], present: list[np.ndarray], total: list[np.ndarray], strength: float,
                new_word: float) -> tuple[np.ndarray, list[np.ndarray]]:
        """Each dish's probability in its lowest restaurant, and on every level the weight of a new table.

        ``present`` and ``total``: tables and customers of the restaurant of each dish, on every level;
        ``new_word``: the root's base probability.
        """
        customers = [self.customers] + [np.bincount(up, t) for up, t in zip(self.up, tables, strict=False)]
        above, weight = np.full(len(self.at[-1]), new_word), [None] * len(self.at)
        for k in reversed(range(len(self.at))):
            weight[k] = (strength + DISCOUNT * present[k]) * above
            above = (np.maximum(customers[k] - DISCOUNT * tables[k], 0) + weight[k]) / (strength + total[k])
            if k:
                above = above[self.up[k - 1]]
        return above, weight

    def sample(self, seed: int, sweeps: int, burn_in: int) -> list[np.ndarray]:
        """Gibbs sweeps over this range alone. Returns each dish's mean number of tables after burn-in, on every level."""
        rng, places = np.random.default_rng(seed), [np.unique(at, return_inverse=True)[1] for at in self.at]
        tables, new_word = [np.minimum(self.customers, 1)], 1 / ((self.count > 0).sum() + 1)
        for up in self.up:
            tables.append(np.minimum(np.bincount(up, tables[-1]), 1))
        mean = [np.zeros(len(t)) for t in tables]
        for sweep in range(sweeps):
            come = [self.customers] + [np.bincount(up, t) for up, t in zip(self.up, tables, strict=False)]
            present, total = ([np.bincount(place, x)[place] for place, x in zip(places, y, strict=True)] for y in (tables, come))
            _, weight = self.predict(tables, present, total, self.share, new_word)
            guests = self.customers
            for k in range(len(tables)):
                tables[k] = seat(guests, weight[k], DISCOUNT, rng)
                if k < len(self.up):
                    guests = np.bincount(self.up[k], tables[k])
            if sweep >= burn_in:
                mean = [m + t / (sweeps - burn_in) for m, t in zip(mean, tables, strict=True)]
        return mean


def seat(customers: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers take when they have all left and come back one after another.

    ``pull`` is the weight of a new table: (strength + discount * tables) * the parent's
    probability of the dish. From the 32nd on, they come back in groups of a sixteenth of those seated.
    """
    tables = np.minimum(customers, 1).astype(np.float64)
    seated, rows = 1.0, np.flatnonzero(customers > 1)
    while len(rows):
        group = max(1.0, np.floor(seated / 16))
        come = np.minimum(group, customers[rows] - seated)
        new = pull[rows] / (np.maximum(seated - discount * tables[rows], 1e-9) + pull[rows])
        tables[rows] += rng.binomial(come.astype(np.int64), np.minimum(new, 1.0))
        seated += group
        rows = rows[customers[rows] > seated]
    return tables


def score_documents(docs: DataFrame, learn: Column, sweeps: int = SWEEPS, burn_in: int = BURN_IN,
                    range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Score every text of ``docs`` (doc_id, text), learning from the rows that ``learn`` marks.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities of the
    text under the baseline and the model). A null or empty text has one token, its end. Rows without
    doc_id are left out; rows that share a doc_id get the sums of their texts. Without training rows
    every word has the same probability. There are sweeps - burn_in samples, one at least.
    """
    session.prepare(docs.sparkSession)
    docs = docs.select("doc_id", "text", learn.alias("learn")).where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, bits = max(4, math.ceil(size / range_bytes)), context_bits(size)
    levels = [1 << bits + sum(CLASS_BITS), 1 << sum(CLASS_BITS), 1 << CLASS_BITS[1], 1]

    def seat_range(group: pa.Table) -> pa.Table:
        found, arrays = [], unpack_range(group)
        for piece in range(PIECES):
            own = Range(*arrays, piece, parts, bits)
            for kind, (at, value) in enumerate([*zip(own.at, own.sample(piece, sweeps, burn_in), strict=True), (own.at[0], own.customers),
                                                (np.zeros(len(own.count), int), own.count > 0)]):
                houses, place = np.unique(at, return_inverse=True)
                found.append((np.full(len(houses), kind, np.int32), houses.astype(np.int32), np.bincount(place, value)))
        kind, at, value = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"kind": kind, "at": at, "value": value}).filter(pa.array(value > 0))

    totals = [np.zeros(n) for n in (*levels, levels[0], 1)]
    # A dish without customers takes no part in the seating, so the second pass, which has more, repeats this one.
    seated = pack_words(docs.where("learn"), parts, bits, by_document=False).groupBy("part").applyInArrow(seat_range, "kind int, at int, value double")
    seated = seated.groupBy("kind", "at").agg(F.sum("value").alias("value")).toArrow()  # two rows at most for each restaurant
    kind, at, value = (seated.column(c).to_numpy() for c in ("kind", "at", "value"))
    for k, total in enumerate(totals):
        total[at[kind == k]] = value[kind == k]
    *present, guests, known = totals
    n, distinct = int(guests.sum()), int(known[0])
    customers = [guests] + [t.reshape(len(up), -1).sum(axis=1) for t, up in zip(present, present[1:], strict=False)]
    held = docs.sparkSession.sparkContext.broadcast([[x.astype(np.float32) for x in y] for y in (present, customers)])

    def score_range(group: pa.Table) -> pa.Table:
        arrays = unpack_range(group)
        sums = [np.zeros((4, int(x.max(initial=0)) + 1)) for x in arrays[1]["doc"]]
        for piece in range(PIECES):
            own = Range(*arrays, piece, parts, bits)
            whole = ([x[at].astype(float) for x, at in zip(y, own.at, strict=True)] for y in held.value)
            mean, _ = own.predict(own.sample(piece, sweeps, burn_in), *whole, STRENGTH, 1 / (distinct + 1))
            count, at = own.count[own.word], 0
            values = np.ones(len(count)), count > 0, np.log10((count + 1) / (n + distinct + 1)), np.log10(mean)
            for total, doc, times in zip(sums, own.doc, own.times, strict=True):
                pair, times = own.pair[at:at + len(doc)], np.abs(times)
                at += len(doc)
                for row, value in zip(total, values, strict=True):
                    row += np.bincount(doc, times * value[pair], minlength=len(row))
        present = [np.flatnonzero(x[0]) for x in sums]
        return pa.table({"batch": group.column("batch"), "ids": group.column("ids"),
                         "doc": pa.array([packed_array(x.astype(np.uint16)) for x in present], pa.binary()),
                         "sums": pa.array([packed_array(x[:, at].ravel()) for x, at in zip(sums, present, strict=True)], pa.binary())})

    def add_up(group: pa.Table) -> pa.Table:
        ids = np.frombuffer(group.column("ids").drop_null()[0].as_buffer(), np.int64)
        total = np.zeros((4, len(ids)))
        for doc, sums in zip(unpacked(group.column("doc"), np.uint16), unpacked(group.column("sums"), np.float64), strict=True):
            total[:, doc] += sums.reshape(4, len(doc))
        return pa.table({c: x.astype(t) for c, x, t in zip(
            ("doc_id", "n_tokens", "n_known", "base_score", "score"), (ids, *total), "qqqdd", strict=True)})

    # Each range has a share of its documents' sums: one row for those of a batch.
    return (pack_words(docs, parts, bits).groupBy("part").applyInArrow(score_range, "batch long, ids binary, doc binary, sums binary")
            .groupBy("batch").applyInArrow(add_up, "doc_id long, n_tokens long, n_known long, base_score double, score double")
            .groupBy("doc_id").agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                                   F.lit(n).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"),
                                   F.sum("score").alias("score")))
