"""Draw documents that resemble a target collection, by importance resampling on hashed n-grams.

A document's features are its runs of consecutive words, each hashed into a bucket. A
bucket's gain compares how often the target and the documents use it; a document's weight
is the sum over its features. Weights plus Gumbel noise, which depends on nothing but a seed
and the document's id, rank the documents: the first k are a sample without replacement.

Features are hashed by CRC-32 for a whole batch at once. The checksum is linear, so a byte
contributes a value that only depends on the byte and its distance from the feature's end:
these values come from a table, are combined by exclusive or, and a constant for the
feature's length is added. Features longer than the table are folded block by block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake import session
from chanlake.llm.words import LOWER, slices, text_bytes

IN_WORD = np.zeros(256, dtype=bool)
IN_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
REACH = 64  # bytes from a feature's end that the table covers
SPACE = 0x20


def contributions(reach: int) -> np.ndarray:
    """What each byte adds to the checksum of a text that goes on for 0 .. reach-1 bytes after it."""
    table = np.zeros((reach, 256), dtype=np.uint32)
    table[0] = [zlib.crc32(bytes([b])) ^ zlib.crc32(b"\0") for b in range(256)]
    for distance in range(1, reach):
        table[distance] = (table[distance - 1] >> np.uint32(8)) ^ table[0][table[distance - 1] & np.uint32(255)]
    return table


TABLE = contributions(REACH)
ZEROS = np.array([zlib.crc32(bytes(n)) for n in range(REACH + 1)], dtype=np.uint32)


def combined(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Contributions of spans of 1 .. REACH bytes, without their lengths' constants."""
    first = np.cumsum(lengths) - lengths
    left = np.repeat(first + lengths, lengths) - np.arange(lengths.sum())  # bytes to the span's end, this one included
    at = np.repeat(starts + lengths, lengths) - left
    return np.bitwise_xor.reduceat(TABLE.ravel()[(left - 1) * 256 + data[at]], first)


def crc32_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of at least one byte."""
    out = np.zeros(len(starts), dtype=np.uint32)
    short = lengths <= REACH
    if short.any():
        out[short] = combined(data, starts[short], lengths[short]) ^ ZEROS[lengths[short]]
    long = np.flatnonzero(~short)
    if len(long):
        head = (lengths[long] - 1) % REACH + 1
        at, value = starts[long], np.zeros(len(long), dtype=np.uint32)
        value = combined(data, at, head) ^ ZEROS[head]
        at, left = at + head, lengths[long] - head
        full = zlib.crc32(bytes(REACH)) ^ moved(np.zeros(1, np.uint32))[0]
        while len(long):
            value = moved(value) ^ combined(data, at, np.full(len(at), REACH)) ^ np.uint32(full)
            at, left = at + REACH, left - REACH
            over = left == 0
            out[long[over]] = value[over]
            long, at, left, value = (x[~over] for x in (long, at, left, value))
    return out


def moved(value: np.ndarray) -> np.ndarray:
    """Checksums after REACH further bytes, as far as they depend on the checksums before."""
    parts = (TABLE[REACH - 1 - i][(value >> np.uint32(8 * i)) & np.uint32(255)] for i in range(4))
    return np.bitwise_xor.reduce(list(parts))


def feature_buckets(data: np.ndarray, offsets: np.ndarray, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of words in each text, and text and bucket of every feature."""
    data = LOWER[data]
    filled = IN_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True  # a text's end also ends its last word
    starts = np.flatnonzero(filled & (edge[:-1] | ~np.concatenate([[False], filled[:-1]])))
    ends = np.flatnonzero(filled & (edge[1:] | ~np.concatenate([filled[1:], [False]]))) + 1
    text = np.searchsorted(offsets, starts, side="right") - 1
    n_words = np.bincount(text, minlength=len(offsets) - 1)
    # The words alone, each with one space behind it: a run of words is a span of this.
    length = ends - starts
    place = np.cumsum(length + 1) - length - 1
    joined = np.full(int((length + 1).sum()), SPACE, dtype=np.uint8)
    joined[np.arange(length.sum()) + np.repeat(np.arange(len(length)), length)] = data[filled]
    texts, found = [], []
    for run in range(1, longest + 1):
        first = np.arange(max(len(starts) - run + 1, 0))
        first = first[text[first] == text[first + run - 1]]
        last = first + run - 1
        texts.append(text[first])
        found.append(crc32_spans(joined, place[first], place[last] + length[last] - place[first]) % np.uint32(buckets))
    return n_words, np.concatenate(texts), np.concatenate(found).astype(np.int64)


def count_buckets(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; only these ``buckets`` sums reach Spark's driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in slices(batches):
            total += np.bincount(feature_buckets(*text_bytes(batch.column("text")), longest, buckets)[2], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for row in sums.collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's add-one frequency in the target to that in the source, rounded down."""
    n, total, aimed = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (total + n) / ((s + 1.0) * (aimed + n))))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame, longest: int = 2, buckets: int = 10_000) -> DataFrame:
    """doc_id, n_words, n_features and weight of each row of ``docs``, whose resemblance to ``target`` the weight tells.

    ``longest``: words in the longest feature. Null and empty texts have no features and weight 0; repeated rows
    count as often as they occur. An empty ``target`` is legal: then frequent features weigh least.
    """
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            n_words, text, bucket = feature_buckets(*text_bytes(batch.column("text")), longest, buckets)
            weight = np.zeros(batch.num_rows, dtype=np.int64)
            np.add.at(weight, text, gains.value[bucket])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()),
                 pa.array(np.bincount(text, minlength=batch.num_rows), pa.int64()), pa.array(weight, pa.int64())],
                ["doc_id", "n_words", "n_features", "weight"])

    schema = docs.select("doc_id").schema.add("n_words", "long").add("n_features", "long").add("weight", "long")
    return docs.select("doc_id", "text").mapInArrow(weigh, schema)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             longest: int = 2, buckets: int = 10_000) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more; those like ``target`` are drawn more often.

    Returns doc_id, n_words, n_features, weight, score and rank for every row: ranks 1, 2, 3 .. go to the highest
    scores, the smaller doc_id first where scores tie; rows not drawn have none. A null doc_id counts as an empty one.
    The same seed, id and tables always give the same draw.
    """
    chance = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((chance.cast("double") + 0.5) / float(1 << 32))))
    scored = session.materialize_once(
        weigh_documents(docs, target, longest, buckets).withColumn("score", F.col("weight") + noise), "weights")
    fit = F.col("n_words") >= least_words
    drawn = scored.where(fit).count() * percent // 100
    return rank_first(scored, [(~fit).asc(), F.col("score").desc(), F.col("doc_id").asc()], drawn)


def rank_first(rows: DataFrame, order: list, n: int) -> DataFrame:
    """``rows`` with the column rank: their place in the given order if it is ``n`` or less, else null.

    The rows are sorted in ranges. A row's place is its place in its range plus the rows of the ranges before,
    so no task sees all rows; only the sizes of the ranges reach Spark's driver.
    """
    spark = rows.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The generated id holds the partition above bit 33 and the row's place in it below.
    placed = session.materialize_once(rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                                      .withColumn("_place", F.monotonically_increasing_id()), "ranked")
    sizes = placed.groupBy(F.shiftright("_place", 33).alias("_range")).count().orderBy("_range").collect()
    before, starts = 0, []
    for part, size in sizes:
        starts.append((part, before))
        before += size
    starts = spark.createDataFrame(starts, "_range long, _before long")
    place = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return (placed.withColumn("_range", F.shiftright("_place", 33)).join(F.broadcast(starts), "_range")
            .select(*rows.columns, F.when(place <= n, place).alias("rank")))
