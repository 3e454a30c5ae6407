"""Text quality from learned subword embeddings.

A text is a bag of features: its words and its runs of 3 and 5 bytes, each
hashed to one of 2**18 rows. Every row has a learned vector; the text's vector
is their mean, and a softmax over it gives the probability of each class. One
feature more marks words equal to the word before them, so that repetition
counts whatever the word.

Vectors and softmax are trained together by stochastic gradient descent on a
bounded sample of labelled texts. For scoring, the softmax is linear in the
mean, so each row shrinks to one number per class difference: tasks get a table
of 2**18 floats and look every feature of every text up in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.llm.words import mix, slices, split_words, text_bytes

ROWS, SIZE = 1 << 18, 8
GRAMS = (3, 5)
SAMPLE_PER_CLASS = 2000
EPOCHS, RATE = 6, 1.0
REPEATED = 1  # row of the feature for a repeated word


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all features of all texts, and the text each belongs to."""
    found = split_words(data, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(found.offsets))
    rows, owners = [(found.hashes >> np.uint64(46)).astype(np.int32)], [text]
    same = np.flatnonzero((found.hashes[1:] == found.hashes[:-1]) & (text[1:] == text[:-1])) + 1
    # A repeated word weighs as much as its letters do, else long words would hide it.
    weight = 2 * (found.ends - found.starts)[same]
    rows.append(np.full(weight.sum(), REPEATED, np.int32))
    owners.append(np.repeat(text[same], weight))
    of_byte = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    wide = data.astype(np.uint64)
    for size in GRAMS:
        n = len(data) - size + 1
        if n <= 0:
            continue
        value = np.full(n, size, dtype=np.uint64)
        for i in range(size):
            value = value << np.uint64(8) | wide[i:i + n]
        inside = of_byte[:n] == of_byte[size - 1:]
        rows.append((mix(value[inside]) >> np.uint64(46)).astype(np.int32))
        owners.append(of_byte[:n][inside])
    return np.concatenate(rows), np.concatenate(owners)


def train(texts: list[str | None], labels: list[int], seed: int = 0) -> np.ndarray:
    """The weight of each feature row (and, last, of every text) for label 1 over label 0."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (ROWS, SIZE)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.1, (SIZE, 2)).astype(np.float32), np.zeros(2, np.float32)
    bags = []
    for text in texts:
        rows, n = np.unique(features(*text_bytes(pa.array([text], pa.string())))[0], return_counts=True)
        bags.append((rows, (n / max(1, n.sum())).astype(np.float32)))
    share = np.bincount(labels, minlength=2) / max(1, len(labels))
    steps, total = 0, EPOCHS * max(1, len(bags))
    for _ in range(EPOCHS):
        for i in rng.permutation(len(bags)):
            rate = RATE * (1 - steps / total)
            steps += 1
            rows, part = bags[i]
            mean = part @ vectors[rows]
            logits = mean @ softmax + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[labels[i]] -= 1
            error *= 0.5 / max(share[labels[i]], 1e-9)  # both classes weigh the same
            back = softmax @ error
            softmax -= rate * np.outer(mean, error)
            bias -= 0.1 * rate * error
            vectors[rows] -= rate * 20 * part[:, None] * back
    return np.append(vectors @ (softmax[:, 1] - softmax[:, 0]), bias[1] - bias[0]).astype(np.float32)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, per_class: int) -> list:
    """(text, label) of at most ``per_class`` texts of each class, those with the lowest hash of their doc_id."""
    known = (labels.where(learn & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
             .groupBy("doc_id").agg(F.min("label").alias("label")))
    ids = [known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    chosen = F.broadcast(ids[0].unionByName(ids[1]))  # 2 * per_class rows at most
    return docs.select("doc_id", "text").join(chosen, "doc_id").orderBy("doc_id", "text").select("text", "label").collect()


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", learn: Column | None = None,
                  per_class: int = SAMPLE_PER_CLASS, into: str = "score") -> DataFrame:
    """Every row of ``docs`` with its score in column ``into``, from 0 to 1: the probability of label 1.

    Learns from at most 2 * ``per_class`` texts whose doc_id has a 0 or 1 in ``labels`` and which
    ``learn``, a condition on doc_id, allows. Only the text is an input. A null text scores as an empty
    one does; without a labelled text all score 0.5. A column of ``docs`` named as ``into`` is replaced.
    """
    sample = labelled_sample(docs, labels, label, F.lit(True) if learn is None else learn, per_class)
    weights = train([r.text for r in sample], [r.label for r in sample]) if sample else np.zeros(ROWS + 1, np.float32)
    held = docs.sparkSession.sparkContext.broadcast(weights)
    docs = docs.drop(into)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held.value
        for batch in slices(batches, limit=1 << 20):
            rows, text = features(*text_bytes(batch.column("text")))
            n = np.bincount(text, minlength=batch.num_rows)
            mean = np.bincount(text, table[rows], minlength=batch.num_rows) / np.maximum(n, 1)
            value = 1 / (1 + np.exp(-np.clip(mean + table[-1], -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(value, pa.float64())], [*batch.schema.names, into])

    kind = docs.schema
    return docs.mapInArrow(score, type(kind)(list(kind.fields)).add(into, "double"))
