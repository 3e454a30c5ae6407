"""Conversation nodes, resampling and word encoding against plain versions, on rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from chanlake.llm import chunk_encoding, conversation_trie, importance_resampling, queries

PIECES = ["a", "B", "é", "é", " ", "  ", "\n", "'s", "'", "'re", "9", "½", "<|endoftext|>", "<|end", "\x1c", " ", "中", "😀",
          "İ", "J̌", "Σ", "́", "x" * 70, " hello ", " world", "\x00", "_", "-", "가"]


def odd_texts(n: int, seed: int) -> list[str | None]:
    draw = random.Random(seed)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 150))) for _ in range(n)]
    return [*texts, texts[0], "", None, "long" * 50_000, " ".join(f"w{i % 700}" for i in range(30_000)), " \n\t"]


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_word_encodings_equal_the_library(spark, tmp_path):
    from tokenizers import Tokenizer

    texts = odd_texts(400, seed=1)
    save(spark, tmp_path, "documents", [(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, ids long")
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    got = {r.doc_id: tuple(r)[1:] for r in queries.word_encodings(spark, str(tmp_path)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False).encode())), text


def test_shared_passages_are_cut_alike():
    passage = np.frombuffer(" ".join(f"shared{i * i}" for i in range(300)).encode(), np.uint8)
    places = []
    for before in (b"", b"other words first. "):
        data = np.concatenate([np.frombuffer(before, np.uint8), passage])
        cuts = chunk_encoding.cut_chunks(data, np.array([0, len(data)]))
        places.append({int(c) - len(before) for c in cuts})
    assert len(places[0] & places[1]) > 5 and len(places[0] ^ places[1]) <= 3


def test_checksums_of_spans_equal_zlib():
    data = random.Random(2).randbytes(9_000)
    spans = [(at, n) for at in range(0, 3_000, 97) for n in (1, 2, 63, 64, 65, 128, 129, 5_000)]
    got = importance_resampling.crc32_spans(np.frombuffer(data, np.uint8), *(np.array(x) for x in zip(*spans, strict=True)))
    assert got.tolist() == [zlib.crc32(data[at:at + n]) for at, n in spans]


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_matches_a_plain_version(spark, longest):
    texts, items = odd_texts(150, seed=3), odd_texts(5, seed=4)

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return len(words), [zlib.crc32(" ".join(words[i:i + k]).encode()) % 500 for k in range(1, longest + 1) for i in range(len(words) - k + 1)]

    source, target = (Counter(f for t in x for f in features(t)[1]) for x in (texts, items))
    gain = [math.floor(1000 * math.log((target[b] + 1) * (source.total() + 500) / ((source[b] + 1) * (target.total() + 500)))) for b in range(500)]
    want = {}
    for i, text in enumerate(texts):
        n, found = features(text)
        h = int(sha(b"9:%d" % i)[:8], 16)
        weight = sum(gain[f] for f in found)
        want[i] = [n, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    fit = sorted((-row[3], i) for i, row in want.items() if row[0] >= 20)
    for rank, (_, i) in enumerate(fit[:len(fit) * 30 // 100], 1):
        want[i][4] = rank
    tables = [spark.createDataFrame([(i, t, 1) for i, t in enumerate(x)], "doc_id long, text string, score int") for x in (texts, items)]
    drawn = importance_resampling.resample(*tables, percent=30, seed=9, longest=longest, buckets=500)
    assert {r[0]: list(r)[1:] for r in drawn.collect()} == want and drawn.where("rank is not null").count() > 5


def test_conversation_nodes_match_a_plain_version(spark, tmp_path, monkeypatch):
    # Chat turns made up for the test: many alike, some null, some with equal numbers, one long conversation.
    draw = random.Random(5)
    rows = [(c, draw.choice([None, k, k]), draw.choice(["user", "assistant", None]), draw.choice(["yes", "no", "maybe 😀", None, ""]))
            for c in range(0, 700, 2) for k in range(draw.randint(1, 7))]
    rows += [(c, 0, "user", "the same") for c in range(1, 700, 2)] + [(204, k, "user", str(k)) for k in range(400)] + [(None, 1, "user", "lost")]
    save(spark, tmp_path, "conversations", [(*r, 3) for r in rows], "conv_id long, turn long, role string, text string, depth int")

    own = defaultdict(list)
    for c, turn, role, text in rows:
        if c is not None:
            role, text = role or "", text or ""
            own[c].append((turn is not None, turn or 0, role, hashlib.md5(f"{len(role)}:{role}{text}".encode()).digest(), text))
    own = {c: [(t[2], t[4]) for t in sorted(v)] for c, v in own.items()}
    members = defaultdict(list)
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6
        turns = own.get(c - c % 100, [])[:h] + turns[h:]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, len(turns)))
    want, children, leaves, saved = [], Counter(), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        ids = sorted(c for c, _ in members[node])
        leaves[node] += not children[node]
        saved[node] += (len(ids) - 1) * len(node[-1][1]) if node else 0
        above = node[:-1] if node else None
        if node:
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
        ends = ",".join(str(c) for c, n in sorted(members[node]) if n == len(node))
        want.append((ids[0], len(node), min(members[above])[0] if node else None, len(ids), children[node], leaves[node], saved[node], sha(ends.encode())))

    monkeypatch.setattr(conversation_trie, "BLOCK", 7)
    got = queries.conversation_nodes(spark, str(tmp_path)).select(*conversation_trie.COLUMNS)
    assert Counter(map(tuple, got.collect())) == Counter(want)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance_resampling.resample(none, none).count() == 0
    assert chunk_encoding.encode_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.build_trie(conversation_trie.share_beginnings(turns)).count() == 0
