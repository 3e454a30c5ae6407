"""Randomized landing files: the Spark verdict and elements equal the plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json
import random

from chanlake import schemas
from chanlake.operators import ingest
from tests import brute
from tests.conftest import normalize, sort_key, spark_rows

VALUES = {
    "id": [1, 2, 3, 2 ** 62, -5, "7", None, 1.5, True, 2 ** 64],
    "date": ["2025-12-14T10:00:00+00:00", "2025-12-14T10:00:00.250000+03:00", "2025-12-14T10:00:00Z",
             None, "2025-11-31T25:61:00+00:00", "2025-12-14", "2025-02-29T00:00:00+00:00", 5],
    "message": ["a", "", "  x  ", "Crème", None, 3, "C# @a http://x"],
    "from_id": [7, None, "7", False],
    "chat_id": [100, None, 2.0],
    "media": [True, False, None, "true", 1],
}


def random_file(rng: random.Random) -> str:
    """A landing file body made up for the test."""
    elements = []
    for _ in range(rng.randint(0, 4)):
        if rng.random() < 0.05:
            elements.append(rng.choice([5, "x", [1]]))
            continue
        e = {}
        for key, options in VALUES.items():
            if key in ("id", "date") and rng.random() < 0.05:
                continue
            if key not in ("id", "date") and rng.random() < 0.3:
                continue
            # Mostly valid values, sometimes odd ones.
            e[key] = options[0] if rng.random() < 0.6 else rng.choice(options)
        if rng.random() < 0.1:
            e["views"] = 3
        elements.append(e)
    text = json.dumps(elements, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 2]))
    roll = rng.random()
    if roll < 0.05:
        text = text[: max(1, len(text) // 2)]
    elif roll < 0.08:
        text = "﻿" + text
    elif roll < 0.10:
        text = json.dumps({"id": 1, "date": None})
    return text


def test_random_landing_files(spark):
    rng = random.Random(20250101)
    t = dt.datetime(2025, 12, 15, 2)
    items = [(f"l/w/m/2025-12-15/f{i:03d}.json", t, 0, random_file(rng)) for i in range(400)]
    files = spark.createDataFrame(items, schemas.LANDING_FILES)
    parsed = ingest.parse_landing(files)
    got = dict(spark_rows(ingest.reject_bad_files(parsed)))
    want = {p: brute.verdict(c) for p, _, _, c in items if brute.verdict(c)}
    assert got == want
    assert 0 < len(want) < len(items)
    cols = ["file_path", "pos", "id", "date", "message", "from_id", "chat_id", "media"]
    rows = []
    for p, _, _, c in items:
        if brute.verdict(c):
            continue
        for pos, e in enumerate(json.loads(c)):
            rows.append((p, pos, e["id"], brute.instant(e["date"]), e.get("message"), e.get("from_id"),
                         e.get("chat_id"), e.get("media")))
    got_rows = spark_rows(ingest.landing_elements(parsed).select(*cols))
    assert sorted(got_rows, key=sort_key) == sorted((tuple(normalize(v) for v in r) for r in rows), key=sort_key)
