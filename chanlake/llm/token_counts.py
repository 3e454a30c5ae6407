"""Token counts of texts under a unigram vocabulary, without building the tokens.

A word's tokens are the pieces of its most probable segmentation. The distinct
words of many texts are put in a trie, and the best score of every prefix is
computed once, from those of its own prefixes; words that begin alike share that
work. The count of tokens on the best path is kept where a word ends.

The trie is grown one letter at a time for all words at once. Words are short;
the few of over LONG_WORD letters are followed one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chanlake.llm.words import slices

SPACE = "▁"
LONG_WORD = 200
KEPT_WORDS = 1_000_000
BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = -20.0  # log-probability of each byte of a letter without a piece


def read_log_probabilities(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with their log-probabilities.

    A unigram model stores them. One made by merges stores the order of the merges; by Zipf's law a
    piece's frequency falls with its place in that order, and that estimate is used.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in plain])
    if np.array_equal(scores, np.round(scores)):  # places, not logarithms
        place = np.argsort(np.argsort(-scores, kind="stable"), kind="stable")
        scores = -np.log(place + 10.0)
        scores -= np.log(np.exp(scores).sum())
    return {model.id_to_piece(i): float(s) for i, s in zip(plain, scores, strict=True)}


class UnigramCounter:
    """Counts tokens of words; remembers those it has counted."""

    def __init__(self, pieces: dict[str, float]):
        self.pieces, self.longest = pieces, max(map(len, pieces), default=1)
        self.power = np.multiply.accumulate(np.full(self.longest + 1, BASE, np.uint64))
        keys = np.array([self.key(p) for p in pieces] or [0], np.uint64)
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], np.array(list(pieces.values()) or [-np.inf])[order]
        self.counts: dict[str, int] = {}

    def key(self, piece: str) -> int:
        value = 0
        for letter in piece:
            value = (value * int(BASE) + ord(letter) + 1) & 0xFFFFFFFFFFFFFFFF
        return value

    def count_long(self, word: str) -> int:
        """Tokens of one word, by the same rule."""
        best, tokens = [0.0], [0]
        for end in range(1, len(word) + 1):
            n = len(word[end - 1].encode())
            top = (best[-1] + UNKNOWN * n, -tokens[-1] - n)
            for size in range(1, min(end, self.longest) + 1):
                score = self.pieces.get(word[end - size:end])
                if score is not None:
                    top = max(top, (best[end - size] + score, -tokens[end - size] - 1))
            best.append(top[0])
            tokens.append(-top[1])
        return tokens[-1]

    def count_trie(self, words: list[str]) -> np.ndarray:
        """Tokens of each word, from one trie of all."""
        length = np.array([len(w) for w in words])
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        start = np.cumsum(length) - length
        node = np.zeros(len(words), np.int64)  # each word's node on the present level
        out, alive = np.zeros(len(words), np.int64), np.arange(len(words))
        # Levels of the trie: parent of each node, hash of its prefix, best score and its tokens.
        parents, hashes, best, tokens = [np.zeros(1, np.int64)], [np.zeros(1, np.uint64)], [np.zeros(1)], [np.zeros(1, np.int64)]
        for depth in range(1, int(length.max(initial=0)) + 1):
            letter = letters[start[alive] + depth - 1]
            own, node = np.unique(node.astype(np.uint64) << np.uint64(21) | letter, return_inverse=True)
            parent, letter = (own >> np.uint64(21)).astype(np.int64), own & np.uint64(0x1FFFFF)
            value = hashes[-1][parent] * BASE + letter + np.uint64(1)
            n = 1 + (letter > 0x7F) + (letter > 0x7FF) + (letter > 0xFFFF)
            score, count = best[-1][parent] + UNKNOWN * n, tokens[-1][parent] + n
            above = parent
            for size in range(1, min(depth, self.longest) + 1):
                piece = value - hashes[-size][above] * self.power[size - 1]
                at = np.minimum(np.searchsorted(self.keys, piece), len(self.keys) - 1)
                hit = np.flatnonzero(self.keys[at] == piece)
                new, many = best[-size][above[hit]] + self.scores[at[hit]], tokens[-size][above[hit]] + 1
                better = (new > score[hit]) | (new == score[hit]) & (many < count[hit])
                score[hit[better]], count[hit[better]] = new[better], many[better]
                above = parents[-size][above] if size < depth else above
            parents, hashes, best, tokens = ([*x[1 - self.longest:], y] if self.longest > 1 else [y] for x, y in
                                             ((parents, parent), (hashes, value), (best, score), (tokens, count)))
            ends = length[alive] == depth
            out[alive[ends]] = count[node[ends]]
            alive, node = alive[~ends], node[~ends]
        return out

    def count(self, texts: list[str | None]) -> tuple[list[int], list[int]]:
        """Words and tokens of each text."""
        if len(self.counts) > KEPT_WORDS:
            self.counts = {}
        split = [text.split() if text else [] for text in texts]
        new = list({w for words in split for w in words}.difference(self.counts))
        short = [w for w in new if len(w) <= LONG_WORD]
        self.counts.update(zip(short, self.count_trie([SPACE + w for w in short]).tolist(), strict=True))
        self.counts.update((w, self.count_long(SPACE + w)) for w in new if len(w) > LONG_WORD)
        return [len(words) for words in split], [sum(map(self.counts.__getitem__, words)) for words in split]


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_words, n_tokens) for every row of ``docs`` (doc_id, text).

    ``model_file``: a SentencePiece model, read on the driver only. Words are what white space parts, each with
    a blank before it; a letter without a piece counts as its UTF-8 bytes. Of equally probable segmentations the
    one with fewer tokens counts. A null or empty text has none of either.
    """
    held = docs.sparkSession.sparkContext.broadcast(read_log_probabilities(model_file))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = UnigramCounter(held.value)
        for batch in slices(batches):
            words, tokens = counter.count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
