"""Landing validation, lineage and the first-write-wins merge, against plain-Python oracles."""

from __future__ import annotations

import os

import pytest

from chanlake import schemas
from chanlake.operators import ingest
from chanlake.plans import queries as q
from chanlake.sources.tables import ParquetTable
from tests import brute
from tests.conftest import data_dir, normalize, sort_key, spark_rows

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def landing_rows(spark, items):
    """Landing files made up for the test: (path, content) pairs."""
    import datetime as dt

    t = dt.datetime(2025, 12, 15, 2, 0, 0)
    data = [(p, t + dt.timedelta(seconds=i), len(c.encode()), c) for i, (p, c) in enumerate(items)]
    return spark.createDataFrame(data, schemas.LANDING_FILES)


@pytest.mark.parametrize("folder", FOLDERS)
def test_reject_reasons_match_python(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = sorted(spark_rows(q.reject_bad_files(spark, root)))
    want = sorted((f["path"], brute.verdict(f["content"])) for f in brute.landing_files(root)
                  if brute.verdict(f["content"]))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_read_landing_matches_python(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = sorted(spark_rows(q.read_landing(spark, root)), key=sort_key)
    cols = ["file_path", "pos", "id", "date", "message", "from_id", "chat_id", "media", "channel"]
    want = sorted((tuple(normalize(e[c]) for c in cols) for e in brute.elements(root) if e["day"] == "2025-12-15"),
                  key=sort_key)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_per_key_matches_python(spark, folder):
    root = os.path.join(data_dir(), folder)
    els = brute.elements(root)
    best = brute.first_per_key(els)
    offers = {}
    for e in els:
        offers[e["id"]] = offers.get(e["id"], 0) + 1
    want = sorted((i, e["channel"], e["file_path"], e["pos"], offers[i]) for i, e in best.items())
    assert sorted(spark_rows(q.first_per_key(spark, root))) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_and_load_report_match_python(spark, folder):
    root = os.path.join(data_dir(), folder)
    stored = {r["id"]: r for r in brute.rows(root, "raw_messages")}
    best = brute.first_per_key(brute.elements(root))
    new = {i: e for i, e in best.items() if i not in stored}
    table = q.backfill_landing(spark, root)
    assert table.count() == len(stored) + len(new)
    got_new = table.join(spark.read.parquet(f"{root}/raw_messages.parquet").select("id"), "id", "left_anti")
    cols = ["id", "date", "message", "from_id", "chat_id", "media", "channel", "file_path"]
    assert sorted(spark_rows(got_new.select(*cols)), key=sort_key) == sorted(
        (tuple(normalize(e[c]) for c in cols) for e in new.values()), key=sort_key)
    # stored rows are untouched, loaded_at included
    kept = table.join(spark.read.parquet(f"{root}/raw_messages.parquet").select("id"), "id", "left_semi")
    assert sorted(spark_rows(kept), key=sort_key) == sorted(
        spark_rows(spark.read.parquet(f"{root}/raw_messages.parquet").select(*table.columns)), key=sort_key)
    inserted = {}
    for e in new.values():
        inserted[e["file_path"]] = inserted.get(e["file_path"], 0) + 1
    want = []
    for f in brute.landing_files(root):
        reason = brute.verdict(f["content"])
        offered = None if reason == "not_json_array" else len(__import__("json").loads(f["content"]))
        want.append((f["path"], "rejected" if reason else "loaded", offered, 0 if reason else inserted.get(f["path"], 0)))
    assert sorted(spark_rows(q.load_report(spark, root)), key=sort_key) == sorted(want, key=sort_key)


def test_load_is_idempotent(spark, tmp_root):
    root = os.path.join(data_dir(), "sf0.01")
    table = ParquetTable(path=f"{tmp_root}/idem/raw", schema=schemas.RAW_MESSAGES,
                         seeds=(f"{root}/raw_messages.parquet",)).ensure(spark)
    els = ingest.landing_elements(ingest.parse_landing(q.table(spark, root, "landing_files")))
    first = ingest.load_messages(els, table).count()
    assert first > 0
    assert ingest.load_messages(els, table).count() == 0
    assert table.read(spark).count() == table.read(spark).select("id").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_id_collisions_and_ignored_edits_match_python(spark, folder):
    root = os.path.join(data_dir(), folder)
    els = brute.elements(root)
    raw = brute.rows(root, "raw_messages")
    stored = {r["id"]: r for r in raw}
    chans: dict[int, set] = {}
    for r in raw:
        chans.setdefault(r["id"], set()).add(r["channel"])
    for e in els:
        chans.setdefault(e["id"], set()).add(e["channel"])
    best = brute.first_per_key(els)
    want = sorted((i, tuple(sorted(c)), stored[i]["channel"] if i in stored else best[i]["channel"])
                  for i, c in chans.items() if len(c) >= 2)
    assert sorted(spark_rows(q.id_collision_report(spark, root))) == want
    edits = sorted((e["file_path"], e["pos"], e["id"], stored[e["id"]]["message"], e["message"]) for e in els
                   if e["id"] in stored and stored[e["id"]]["channel"] == e["channel"]
                   and stored[e["id"]]["message"] != e["message"])
    assert sorted(spark_rows(q.ignored_edits(spark, root)), key=sort_key) == sorted(edits, key=sort_key)


def test_hand_written_landing_cases(spark):
    # Landing files made up for the test, one per rule.
    items = [
        ("l/w1/m/2025-12-15/a.json", '[{"id": 1, "date": "2025-12-14T10:00:00+00:00", "message": "x"}]'),
        ("l/w1/m/2025-12-15/b.json", '[{"id": 1, "date": "2025-12-14T11:00:00+00:00", "message": "y"}]'),
        ("l/w1/m/2025-12-15/trunc.json", '[{"id": 2, "date": null}, {"id": 3'),
        ("l/w1/m/2025-12-15/nodate.json", '[{"id": 4}]'),
        ("l/w1/m/2025-12-15/strid.json", '[{"id": "x", "date": null}]'),
        ("l/w1/m/2025-12-15/nullid.json", '[{"id": null, "date": null}]'),
        ("l/w1/m/2025-12-15/baddate.json", '[{"id": 5, "date": "2025-11-31T25:61:00+00:00"}]'),
        ("l/w1/m/2025-12-15/bom.json", '﻿[{"id": 6, "date": null}]'),
        ("l/w1/m/2025-12-15/empty.json", "[]"),
        ("l/w1/m/2025-12-15/a b.v2.json", '[{"id": 7, "date": null, "views": 3}]'),
        ("l/w1/m/2025-12-15/upper.JSON", '[{"id": 8, "date": null}]'),
        ("l/w1/m/2025-12-15/tmp.json.tmp", '[{"id": 9, "date": null}]'),
    ]
    files = landing_rows(spark, items)
    parsed = ingest.parse_landing(files)
    reasons = dict(spark_rows(ingest.reject_bad_files(parsed)))
    assert reasons == {
        "l/w1/m/2025-12-15/trunc.json": "not_json_array",
        "l/w1/m/2025-12-15/nodate.json": "missing_key",
        "l/w1/m/2025-12-15/strid.json": "bad_value",
        "l/w1/m/2025-12-15/nullid.json": "bad_value",
        "l/w1/m/2025-12-15/baddate.json": "bad_value",
        "l/w1/m/2025-12-15/bom.json": "not_json_array",
    }
    els = ingest.landing_elements(parsed)
    winners = {r["id"]: (r["file_path"], r["offers"]) for r in ingest.first_per_key(els).collect()}
    assert winners[1] == ("l/w1/m/2025-12-15/a.json", 2)
    assert {r["channel"] for r in els.collect()} == {"a", "b", "a b.v2"}
    row7 = els.where("id = 7").first()
    assert row7["date"] is None and row7["message"] is None
    assert ingest.read_landing(files, "2025-12-16").count() == 0
    lineage = {r["path"]: (r["day"], r["channel"]) for r in ingest.file_lineage(files).collect()}
    assert "l/w1/m/2025-12-15/upper.JSON" not in lineage and "l/w1/m/2025-12-15/tmp.json.tmp" not in lineage
    assert lineage["l/w1/m/2025-12-15/a b.v2.json"][1] == "a b.v2"


def test_missed_load_days(spark):
    import datetime as dt

    rows = [(1, "r1/2025-01-01/a.json"), (2, "r1/2025-01-04/a.json"), (3, "r2/2025-01-02/a.json"), (4, "nofolder.json")]
    raw = spark.createDataFrame(rows, "id long, file_path string")
    got = sorted(spark_rows(ingest.missed_load_days(raw)))
    assert got == [("r1", dt.date(2025, 1, 2)), ("r1", dt.date(2025, 1, 3))]


def test_per_channel_key_keeps_both_channels(spark, tmp_root):
    # Two landing files made up for the test: one id used by two channels.
    files = landing_rows(spark, [
        ("l/w/m/2025-12-15/a.json", '[{"id": 1, "date": null, "message": "from a"}]'),
        ("l/w/m/2025-12-15/b.json", '[{"id": 1, "date": null, "message": "from b"}]'),
    ])
    els = ingest.landing_elements(ingest.parse_landing(files))
    single = ParquetTable(path=f"{tmp_root}/key/single", schema=schemas.RAW_MESSAGES).ensure(spark)
    assert [r["channel"] for r in ingest.load_messages(els, single).collect()] == ["a"]
    both = ParquetTable(path=f"{tmp_root}/key/both", schema=schemas.RAW_MESSAGES).ensure(spark)
    got = ingest.load_messages(els, both, key=ingest.MESSAGE_KEY_PER_CHANNEL)
    assert sorted(r["channel"] for r in got.collect()) == ["a", "b"]
    assert ingest.load_messages(els, both, key=ingest.MESSAGE_KEY_PER_CHANNEL).count() == 0
