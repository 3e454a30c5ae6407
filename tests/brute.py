"""Plain-Python versions of the landing and enrichment rules, used as test oracles."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$")


def rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool) and -2 ** 63 <= v < 2 ** 63


def verdict(content: str):
    """The reason a landing file is rejected, or None when it loads."""
    if content.startswith("﻿"):
        return "not_json_array"
    try:
        data = json.loads(content)
    except ValueError:
        return "not_json_array"
    if not isinstance(data, list):
        return "not_json_array"
    if any(not isinstance(e, dict) or "id" not in e or "date" not in e for e in data):
        return "missing_key"
    for e in data:
        if not _int(e["id"]):
            return "bad_value"
        d = e["date"]
        if d is not None:
            if not isinstance(d, str) or not ISO.match(d):
                return "bad_value"
            try:
                dt.datetime.fromisoformat(d.replace("Z", "+00:00"))
            except ValueError:
                return "bad_value"
        if e.get("message") is not None and not isinstance(e["message"], str):
            return "bad_value"
        if any(e.get(k) is not None and not _int(e[k]) for k in ("from_id", "chat_id")):
            return "bad_value"
        if e.get("media") is not None and not isinstance(e["media"], bool):
            return "bad_value"
    return None


def instant(text):
    if text is None:
        return None
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def landing_files(folder: str) -> list[dict]:
    return [r for r in rows(folder, "landing_files") if r["path"].endswith(".json")]


def elements(folder: str) -> list[dict]:
    """Every element of every valid landing file, with lineage."""
    out = []
    for f in landing_files(folder):
        if verdict(f["content"]) is not None:
            continue
        path = f["path"]
        channel = path.rsplit("/", 1)[-1][: -len(".json")]
        day = path.rsplit("/", 2)[-2]
        for pos, e in enumerate(json.loads(f["content"])):
            out.append({"file_path": path, "pos": pos, "id": e["id"], "date": instant(e["date"]),
                        "message": e.get("message"), "from_id": e.get("from_id"), "chat_id": e.get("chat_id"),
                        "media": e.get("media"), "channel": channel, "day": day,
                        "modified_at": f["modified_at"]})
    return out


def first_per_key(els: list[dict], order=("file_path", "pos")) -> dict[int, dict]:
    best: dict[int, dict] = {}
    for e in els:
        k = tuple(e[c] for c in order)
        if e["id"] not in best or k < tuple(best[e["id"]][c] for c in order):
            best[e["id"]] = e
    return best


def utc_naive(t):
    if t is None:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def stamp(t):
    t = utc_naive(t)
    return None if t is None else t.strftime("%Y-%m-%d_%H-%M-%S")


def detect(b: bytes):
    """The stand-in detector rule: None when unreadable, else (class ids, scores)."""
    if b is None or len(b) < 16 or b[:2] != b"\xff\xd8" or b[-2:] != b"\xff\xd9":
        return None
    k = b[4] % 4
    return [b[5 + 2 * i] % 40 for i in range(k)], [(b[6 + 2 * i] + 1) / 257 for i in range(k)]


def resolved(folder: str, pending_only: bool = True) -> list[dict]:
    """Pending media messages, or all of them, with their photo path (None when missing)."""
    raw = rows(folder, "raw_messages")
    detected = {d["message_id"] for d in rows(folder, "image_detections")} if pending_only else set()
    paths = [r["path"] for r in pq.read_table(f"{folder}/image_files.parquet", columns=["path"]).to_pylist()]
    pathset = set(paths)
    by_suffix: dict[str, str] = {}
    for p in paths:
        parts = p.rsplit("/", 2)
        if len(parts) == 3 and parts[1] and parts[2].startswith("photo_") and parts[2].endswith(".jpg"):
            key = "/" + parts[1] + "/" + parts[2]
            if key not in by_suffix or p < by_suffix[key]:
                by_suffix[key] = p
    out = []
    for m in raw:
        if m["media"] is not True or m["id"] in detected:
            continue
        image = m["file_path"] if m["file_path"] in pathset else None
        s = stamp(m["date"])
        if image is None and s is not None:
            image = by_suffix.get(f"/{m['channel']}/photo_{s}.jpg")
        out.append({"message_id": m["id"], "channel": m["channel"], "image_path": image})
    return out
