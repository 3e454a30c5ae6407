"""Randomized search patterns: Spark matching equals a regular-expression reading of the LIKE rules."""

from __future__ import annotations

import random
import re

from chanlake.functions.text import keyword_match

ALPHABET = "aAbB_%\\ é\n"


def oracle(text: str | None, query: str, literal: bool) -> bool:
    """LIKE over '%' + query + '%' with backslash escapes, case-folded; or a plain substring test."""
    if text is None:
        return False
    if literal:
        return query.lower() in text.lower()
    pattern = "%" + query + "%"
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            out.append(re.escape(pattern[i + 1]))
            i += 2
            continue
        out.append(".*" if ch == "%" else "." if ch == "_" else re.escape(ch))
        i += 1
    return re.fullmatch("".join(out), text.lower(), flags=re.S) is not None


def _lowered_oracle(text, query, literal):
    return oracle(text, query.lower(), literal)


def test_random_patterns(spark):
    rng = random.Random(99)
    texts = [None] + ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8))) for _ in range(80)]
    queries = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(2, 5))) for _ in range(60)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    cols = [keyword_match("t", qy).alias(f"m{j}") for j, qy in enumerate(queries)]
    cols += [keyword_match("t", qy, literal=True).alias(f"l{j}") for j, qy in enumerate(queries)]
    rows = {r["i"]: r for r in df.select("i", *cols).collect()}
    for i, t in enumerate(texts):
        for j, qy in enumerate(queries):
            assert rows[i][f"m{j}"] == _lowered_oracle(t, qy, False), (t, qy)
            assert rows[i][f"l{j}"] == _lowered_oracle(t, qy, True), (t, qy)
