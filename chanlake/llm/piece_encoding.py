"""SentencePiece encoding and decoding with a BPE model, many words at a time.

Symbols of all words lie in one flat array. Each round finds every word's best
pair, the one whose joint piece has the highest score and of these the leftmost,
merges it in all words at once and closes the gaps, until no pair is left.

A text is cut where no piece of the vocabulary can reach across: before blanks
and around newlines. So each distinct word is merged once per task, and texts
are put together from the results.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chanlake.llm.words import slices

SPACE = "▁"
NONE = np.iinfo(np.int64).max
LONG_WORD = 200  # symbols; longer words are merged one by one, with a queue of pairs
KEPT_WORDS = 500_000


def read_pieces(model_file: str) -> dict:
    """Vocabulary of a SentencePiece BPE model with byte fallback: pieces, scores and special ids."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    n = model.get_piece_size()
    pieces = [model.id_to_piece(i) for i in range(n)]
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(n)]
    if any(p and ("\n" in x or SPACE in x.lstrip(SPACE)) for x, p in zip(pieces, plain, strict=True)):
        raise ValueError("pieces that reach across a newline or before a blank are not supported")
    return {"pieces": pieces, "plain": plain, "scores": [model.get_score(i) for i in range(n)],
            "bytes": [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], "begin": model.bos_id(), "end": model.eos_id()}


class PieceCoder:
    """Encodes and decodes texts; remembers the words it has merged."""

    def __init__(self, vocabulary: dict):
        pieces, plain = vocabulary["pieces"], vocabulary["plain"]
        self.size, self.bytes = len(pieces), np.array(vocabulary["bytes"], np.int64)
        self.begin, self.end = vocabulary["begin"], vocabulary["end"]
        ids = {p: i for i, p in enumerate(pieces) if plain[i]}
        # Characters without a piece get numbers past the vocabulary; no pair has them.
        self.letter = np.arange(0x110000, dtype=np.int64) + self.size
        for p, i in ids.items():
            if len(p) == 1:
                self.letter[ord(p)] = i
        order = {s: r for r, s in enumerate(sorted({-x for x in vocabulary["scores"]}))}
        pairs = sorted((ids[p[:k]] * self.size + ids[p[k:]], order[-vocabulary["scores"][i]], i)
                       for p, i in ids.items() for k in range(1, len(p)) if p[:k] in ids and p[k:] in ids)
        self.pair, self.rank, self.joint = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        of_byte = {int(i): bytes([b]) for b, i in enumerate(self.bytes)}
        spelled = [of_byte.get(i) or (p.replace(SPACE, " ").encode() if plain[i] else b"") for i, p in enumerate(pieces)]
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_size = np.array([len(x) for x in spelled])
        self.spelled_at = np.cumsum(self.spelled_size) - self.spelled_size
        self.cut = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.forget()

    def forget(self) -> None:
        self.words, self.ids, self.at, self.length = {}, np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (NONE without a joint piece) and joint piece of each pair."""
        key = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
        return np.where(self.pair[at] == key, self.rank[at], NONE), self.joint[at]

    def merge(self, symbols: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words of the given lengths; returns ids and new lengths."""
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        word = np.arange(len(length))
        rank, joint = np.full(len(symbols), NONE), np.zeros(len(symbols), np.int64)
        inner = np.ones(len(symbols), bool)
        inner[np.cumsum(length) - 1] = False  # a word's last symbol begins no pair
        at = np.flatnonzero(inner)
        rank[at], joint[at] = self.ranked(symbols[at], symbols[at + 1])
        while len(word):
            start = np.cumsum(length) - length
            least = np.minimum.reduceat(rank, start)
            over = least == NONE
            if over.any():
                own = np.repeat(over, length)
                done.append((word[over], length[over], symbols[own]))
                word, length, least = word[~over], length[~over], least[~over]
                symbols, rank, joint = symbols[~own], rank[~own], joint[~own]
                if not len(word):
                    break
                start = np.cumsum(length) - length
            best = np.flatnonzero(rank == np.repeat(least, length))
            of = np.searchsorted(start, best, side="right") - 1
            first = best[np.concatenate([[True], of[1:] != of[:-1]])]  # the leftmost of each word
            symbols[first] = joint[first]
            keep = np.ones(len(symbols), bool)
            keep[first + 1] = False
            last = first + 1 == start + length - 1
            symbols, rank, joint = symbols[keep], rank[keep], joint[keep]
            first = first - np.arange(len(first))
            length = length - 1
            start = np.cumsum(length) - length
            rank[first[last]] = NONE
            at = np.concatenate([first[~last], first[first > start] - 1])
            rank[at], joint[at] = self.ranked(symbols[at], symbols[at + 1])
        word, length = (np.concatenate([x[i] for x in done]) for i in (0, 1))
        symbols, start = np.concatenate([x[2] for x in done]), np.cumsum(length) - length
        order = np.argsort(word)
        return symbols[ragged(start[order], length[order])], length[order]

    def merge_long(self, symbols: list[int]) -> list[int]:
        """The same for one long word."""
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        queue: list[tuple[int, int, int, int, int]] = []

        def offer(at: np.ndarray) -> None:
            left, right = (np.array(x, np.int64) for x in zip(*((symbols[i], symbols[after[i]]) for i in at), strict=True))
            for i, rank, joint, a, b in zip(at, *(x.tolist() for x in (*self.ranked(left, right), left, right)), strict=True):
                if rank != NONE:
                    heapq.heappush(queue, (rank, i, joint, a, b))

        if len(symbols) > 1:
            offer(range(len(symbols) - 1))
        while queue:
            _, i, joint, a, b = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != a or j >= len(symbols) or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = joint, -1, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            near = [x for x in (before[i], i) if x >= 0 and after[x] < len(symbols)]
            if near:
                offer(near)
        return [x for x in symbols if x >= 0]

    def learn(self, words: list[str]) -> None:
        """Encode words not met before."""
        length = np.array([len(w) for w in words])
        symbols = self.letter[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        short = length <= LONG_WORD
        if short.all():
            ids, length = self.merge(symbols, length)
        else:
            own = np.repeat(short, length)
            ids, size = self.merge(symbols[own], length[short]) if short.any() else (symbols[:0], length[:0])
            parts = [self.merge_long(x.tolist()) for x in np.split(symbols[~own], np.cumsum(length[~short])[:-1])]
            ids = np.concatenate([ids, *(np.array(x, np.int64) for x in parts)])
            order = np.argsort(np.concatenate([np.flatnonzero(short), np.flatnonzero(~short)]))
            length = np.concatenate([size, [len(x) for x in parts]]).astype(np.int64)
            start = np.cumsum(length) - length
            ids, length = ids[ragged(start[order], length[order])], length[order]
        odd = np.flatnonzero(ids >= self.size)
        if len(odd):  # characters without a piece become the pieces of their bytes
            word = np.repeat(np.arange(len(length)), length)
            spelled = [chr(c - self.size).encode() for c in ids[odd].tolist()]
            many = np.ones(len(ids), np.int64)
            many[odd] = [len(x) for x in spelled]
            at = np.repeat(ids >= self.size, many)
            ids = np.repeat(ids, many)
            ids[at] = self.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
            length = np.bincount(np.repeat(word, many), minlength=len(length))
        self.at = np.concatenate([self.at, len(self.ids) + np.cumsum(length) - length])
        self.ids, self.length = np.concatenate([self.ids, ids]), np.concatenate([self.length, length])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, begin and end included, and the n+1 offsets of the texts."""
        if len(self.words) > KEPT_WORDS:
            self.forget()
        words, known = self.words, len(self.words)
        found, n = [], []
        for text in texts:
            own = self.cut.findall(SPACE + text.replace(" ", SPACE)) if text else []
            found += [words.setdefault(w, len(words)) for w in own]
            n.append(len(own))
        if len(words) > known:
            self.learn(list(words)[known:])
        found = np.array(found, np.int64)
        length = self.length[found]
        ids = self.ids[ragged(self.at[found], length)]
        ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(n)]).astype(np.int64)]
        at = np.repeat(ends, 2)[1:-1]
        ids = np.insert(ids, at, np.tile([self.begin, self.end], len(texts)))
        return ids, ends + 2 * np.arange(len(ends))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """The texts that ``ids[offsets[i]:offsets[i+1]]`` stand for."""
        size = self.spelled_size[ids]
        data = self.spelled[ragged(self.spelled_at[ids], size)].tobytes()
        ends = np.concatenate([[0], np.cumsum(size)])[offsets].tolist()
        # The blank that encoding puts before a text goes again.
        return [data[a + data.startswith(b" ", a, b):b].decode(errors="replace") for a, b in zip(ends[:-1], ends[1:], strict=True)]


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0] .. start[0]+length[0]-1, start[1] .., and so on."""
    return np.arange(length.sum()) + np.repeat(start - (np.cumsum(length) - length), length)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Each row of ``docs`` with n_tokens, ids (little-endian unsigned 32-bit integers) and decoded text.

    ``model_file``: a SentencePiece BPE model, read on the driver only. Ids include begin and end, so a null
    or empty text has two. ``docs`` columns other than text stay; those named as the new ones are replaced.
    """
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_pieces(model_file))
    docs = docs.drop("n_tokens", "ids", "decoded")
    kept = [c for c in docs.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(vocabulary.value)
        for batch in slices(batches, limit=1 << 20):
            ids, offsets = coder.encode(batch.column("text").to_pylist())
            data = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.diff(offsets), pa.int64()),
                 pa.array([data[4 * a:4 * b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)], pa.binary()),
                 pa.array(coder.decode(ids, offsets), pa.string())], [*kept, "n_tokens", "ids", "decoded"])

    schema = docs.select(*kept).schema.add("n_tokens", "long").add("ids", "binary").add("decoded", "string")
    return docs.mapInArrow(encode, schema)
