"""BPE encoding and decoding that encodes passages shared by several texts once.

Texts are cut into chunks where a rolling hash of the last bytes says so, so equal
passages give equal chunks wherever they stand. A chunk met before costs one look-up.

A cut can fall into a word, so a chunk's ids hold only between its first and its last
blank. Each join is repaired: what lies around it is encoded anew, as far as the next
blank on either side, over several chunks if need be. No token and no normalisation
reaches across a blank, so from there on both encodings agree exactly.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chanlake.llm.words import BLANKS, mix, slices, text_bytes

CUT_BITS = 7  # a chunk has 2**CUT_BITS bytes on average
LEAST_CHUNK = 16  # bytes
KEPT_CHUNKS, KEPT_WORDS = 200_000, 500_000
SIDES = frozenset(bytes([b]) for b in BLANKS)
GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def read_tokenizer(tokenizer_file: str) -> str:
    """The text of a tokenizer file whose tokens end at blanks; other kinds raise a ValueError."""
    with open(tokenizer_file, encoding="utf-8") as file:
        text = file.read()
    form = json.loads(text)
    if form["model"]["type"] != "BPE" or not form["model"].get("end_of_word_suffix") or form.get("decoder") or form.get("post_processor"):
        raise ValueError("only BPE tokenizers with word ends, and without decoder and post-processor, are supported")
    if any(" " in token["content"] for token in form["added_tokens"]):
        raise ValueError("added tokens with blanks are not supported")
    return text


def cut_chunks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which the texts ``data[offsets[i]:offsets[i+1]]`` are cut, their starts and ends included."""
    rolled = GEAR[data]
    for step in (1, 2, 4, 8):  # now over 2, 4, 8 and 16 bytes
        longer = rolled.copy()
        longer[step:] += rolled[:-step] << np.uint32(step)
        rolled = longer
    cuts = np.flatnonzero(rolled >> np.uint32(32 - CUT_BITS) == 0) + 1
    cuts = cuts[np.diff(cuts, prepend=-LEAST_CHUNK) >= LEAST_CHUNK]
    return np.union1d(cuts, offsets)


class ChunkCoder:
    """Encodes and decodes texts; remembers the chunks and words that it has encoded."""

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer)
        self.library.no_truncation()
        self.library.no_padding()
        size = max(self.library.get_vocab().values()) + 1
        self.tokens = [self.library.id_to_token(i) or "" for i in range(size)]
        self.words: dict[bytes, bytes] = {}
        self.chunks: dict[bytes, tuple[bytes, bytes | None, bytes]] = {}

    def learn_words(self, words: set[bytes]) -> None:
        """Encode words, runs without blanks, that were not met before."""
        new = [w for w in words if w not in self.words]
        coded = self.library.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.words.update((w, array("I", c.ids).tobytes()) for w, c in zip(new, coded, strict=True))

    def learn_chunks(self, chunks: set[bytes]) -> None:
        """Keep each new chunk as what precedes its first blank, the ids of its whole words, and what follows its last blank."""
        split, inner = [], set()
        for chunk in chunks:
            if chunk in self.chunks:
                continue
            words = chunk.split()
            open_left, open_right = chunk[:1] not in SIDES, chunk[-1:] not in SIDES
            if len(words) == 1 and open_left and open_right:
                self.chunks[chunk] = (chunk, None, b"")
                continue
            head = words.pop(0) if open_left else b""
            tail = words.pop() if open_right else b""
            inner.update(words)
            split.append((chunk, head, words, tail))
        self.learn_words(inner)
        for chunk, head, words, tail in split:
            self.chunks[chunk] = (head, b"".join([self.words[w] for w in words]), tail)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        if len(self.chunks) > KEPT_CHUNKS:
            self.chunks.clear()
        cuts = cut_chunks(data, offsets)
        text, at = data.tobytes(), cuts.tolist()
        chunks = [text[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
        self.learn_chunks(set(chunks))
        parts: list[bytes] = []
        joins: dict[int, bytes] = {}  # words around cuts, by their place in parts
        ends = [0]
        first = np.searchsorted(cuts, offsets).tolist()
        for a, b in zip(first[:-1], first[1:], strict=True):
            around: list[bytes] = []
            for chunk in chunks[a:b]:
                head, ids, tail = self.chunks[chunk]
                around.append(head)
                if ids is not None:
                    joins[len(parts)] = b"".join(around)
                    parts += (b"", ids)
                    around = [tail]
            joins[len(parts)] = b"".join(around)
            parts.append(b"")
            ends.append(len(parts))
        self.learn_words({w for w in joins.values() if w})
        for place, word in joins.items():
            if word:
                parts[place] = self.words[word]
        return [b"".join(parts[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def decode(self, ids: bytes) -> str:
        """The tokens with a blank between them: what the library gives for a tokenizer without a decoder."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each row of ``docs`` with n_tokens, ids (little-endian unsigned 32-bit integers) and decoded text.

    ``tokenizer_file``: a BPE tokenizer of the tokenizers library, read on Spark's driver only. A null or empty text
    has no ids and decodes to an empty text. Repeated rows are each encoded. ``docs`` columns other than text stay;
    those named as the new ones are replaced. Chunks are shared within a task: ids are about as large as the text, so
    moving them between machines would cost more than encoding them there.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))
    docs = docs.drop("n_tokens", "ids", "decoded")
    kept = [c for c in docs.columns if c != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChunkCoder(tokenizer.value)
        for batch in slices(batches, limit=1 << 20):
            ids = coder.encode(*text_bytes(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([coder.decode(x) for x in ids], pa.string())], [*kept, "n_tokens", "ids", "decoded"])

    schema = docs.select(*kept).schema.add("n_tokens", "long").add("ids", "binary").add("decoded", "string")
    return docs.mapInArrow(encode, schema)
