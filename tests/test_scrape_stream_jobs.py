"""Scrape output round trips, the streaming loader, and the warehouse jobs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chanlake import schemas
from chanlake.plans import jobs
from chanlake.plans import queries as q
from chanlake.session import materialize_once
from chanlake.sources.landing import read_landing_files
from chanlake.sources.tables import ParquetTable
from chanlake.schemas import QUARANTINE
from chanlake.streaming.landing_stream import stream_load_landing
from tests import brute
from tests.conftest import data_dir, normalize, sort_key, spark_rows


def _write_arrivals(spark, files, folder, first, last):
    ordered = files.orderBy("modified_at", "path").collect()
    for row in ordered[first:last]:
        spark.createDataFrame([row], schemas.LANDING_FILES).coalesce(1).write.mode("append").parquet(folder)


def test_stream_resumes_and_matches_arrival_order(spark, tmp_root):
    root = os.path.join(data_dir(), "sf0.001")
    files = q.table(spark, root, "landing_files")
    n = files.count()
    run = f"{tmp_root}/stream"
    table = ParquetTable(path=f"{run}/raw", schema=schemas.RAW_MESSAGES,
                         seeds=(f"{root}/raw_messages.parquet",)).ensure(spark)

    def run_once():
        stream = (spark.readStream.schema(schemas.LANDING_FILES).option("maxFilesPerTrigger", 2)
                  .parquet(f"{run}/arrivals"))
        stream_load_landing(stream, table, f"{run}/checkpoint").awaitTermination()

    _write_arrivals(spark, files, f"{run}/arrivals", 0, n // 2)
    run_once()
    middle = table.read(spark).count()
    _write_arrivals(spark, files, f"{run}/arrivals", n // 2, n)
    run_once()
    run_once()
    got = table.read(spark)
    els = brute.elements(root)
    stored = {r["id"] for r in brute.rows(root, "raw_messages")}
    best = brute.first_per_key(els, order=("modified_at", "file_path", "pos"))
    want_new = sorted((i, e["file_path"]) for i, e in best.items() if i not in stored)
    got_new = sorted(spark_rows(got.join(spark.read.parquet(f"{root}/raw_messages.parquet").select("id"),
                                         "id", "left_anti").select("id", "file_path")))
    assert got_new == want_new
    assert got.count() == len(stored) + len(want_new) >= middle


def test_replay_equals_day_ordered_first_write(spark):
    root = os.path.join(data_dir(), "sf0.01")
    got = q.replay_daily_loads(spark, root)
    els = [e for e in brute.elements(root) if "2025-11-10" <= e["day"] <= "2025-12-31"]
    stored = {r["id"] for r in brute.rows(root, "raw_messages")}
    best = brute.first_per_key(els, order=("day", "file_path", "pos"))
    cols = ["id", "date", "message", "from_id", "chat_id", "media", "channel", "file_path"]
    want = sorted((tuple(normalize(e[c]) for c in cols) for i, e in best.items() if i not in stored), key=sort_key)
    new = got.join(spark.read.parquet(f"{root}/raw_messages.parquet").select("id"), "id", "left_anti")
    assert sorted(spark_rows(new.select(*cols)), key=sort_key) == want


def test_build_publishes_only_when_checks_pass(spark, tmp_root):
    root = os.path.join(data_dir(), "sf0.01")
    raw = q.table(spark, root, "raw_messages")
    det = q.table(spark, root, "image_detections")
    wh = f"{tmp_root}/warehouse"
    failed = jobs.build_star_schema(raw, det, wh)
    assert not failed["published"]
    with pytest.raises(Exception):
        jobs.published_mart(spark, wh, "dim_channels")
    # A raw table without NULL chat ids and dates, and detections of staged messages only, passes every check.
    clean = raw.where(F.col("chat_id").isNotNull() & F.col("date").isNotNull())
    chats = clean.select("chat_id", "channel").distinct().groupBy("chat_id").count().where("count = 1").select("chat_id")
    clean = clean.join(chats, "chat_id", "left_semi")
    stg_ids = clean.where((F.coalesce(F.col("message"), F.lit("")) != "") | F.coalesce(F.col("media"), F.lit(False)))
    good_det = det.join(stg_ids.select(F.col("id").alias("message_id")), "message_id", "left_semi")
    ok = jobs.build_star_schema(clean, good_det, wh)
    assert ok["published"], spark_rows(ok["report"].where("failures > 0"))
    counts = dict(spark_rows(ok["counts"]))
    assert counts["fct_messages"] == jobs.published_mart(spark, wh, "fct_messages").count()
    assert counts["fct_image_detections"] == good_det.count()


def test_run_daily_stops_at_first_failure(spark):
    root = os.path.join(data_dir(), "sf0.01")
    steps = spark_rows(q.run_daily(spark, root))
    names = [s[0] for s in steps]
    assert names[:3] == ["enrich_images", "load_landing_day", "build_star_schema"]
    assert all(s[1] == "ok" for s in steps[:-1])
    # The sample tables hold orphan detections, so the checks fail and end the run.
    assert steps[-1][0] == "quality_checks" and steps[-1][1] == "failed"


def test_run_counts_add_up(spark):
    root = os.path.join(data_dir(), "sf0.01")
    totals = q.run_counts(spark, root).first().asDict()
    report = spark_rows(q.load_report(spark, root))
    assert totals["files_loaded"] == sum(1 for r in report if r[1] == "loaded")
    assert totals["rows_inserted"] == sum(r[3] for r in report)
    statuses = [r[2] for r in spark_rows(q.enrich_report(spark, root))]
    assert totals["pending_messages"] == len(statuses)
    assert totals["images_missing"] == statuses.count("missing")


def test_materialize_publishes_once(spark, tmp_root):
    from chanlake.sources.tables import materialize

    df = spark.range(3)
    view = materialize(df, "three", "view")
    assert spark.table("three").count() == 3 and view.count() == 3
    path = f"{tmp_root}/materialized/three"
    assert materialize(df, "three_t", "table", path).count() == 3
    with pytest.raises(Exception):
        materialize(df, "three_t", "table", path)


def test_file_stream_source_loads_landing_folder(spark, tmp_root):
    from chanlake.sources.landing import stream_landing_files

    # Landing files made up for the test, written as real files.
    base = tempfile.mkdtemp(prefix="chanlake-landing-")
    day = f"{base}/landing/w001/telegram_messages/2025-12-15"
    os.makedirs(day)
    docs = {
        "shop a.json": '[{"id": 11, "date": "2025-12-14T10:00:00+00:00", "message": "hi", "media": false}]',
        "ፋርማ.json": '[{"id": 12, "date": null, "chat_id": 5}, {"id": 11, "date": null}]',
        "bad.json": '[{"id": 13',
        "notes_1.txt": "rerun",
    }
    for name, text in docs.items():
        with open(f"{day}/{name}", "w", encoding="utf-8") as f:
            f.write(text)
    table = ParquetTable(path=f"{tmp_root}/filestream/raw", schema=schemas.RAW_MESSAGES).ensure(spark)
    stream = stream_landing_files(spark, f"{base}/landing", base=base)
    stream_load_landing(stream, table, f"{tmp_root}/filestream/ckpt").awaitTermination()
    got = {r["id"]: (r["channel"], r["file_path"]) for r in table.read(spark).collect()}
    assert got == {11: ("shop a", "landing/w001/telegram_messages/2025-12-15/shop a.json"),
                   12: ("ፋርማ", "landing/w001/telegram_messages/2025-12-15/ፋርማ.json")}
    quarantine = ParquetTable(path=f"{tmp_root}/filestream/raw_quarantine", schema=QUARANTINE)
    assert [r["reason"] for r in quarantine.read(spark).collect()] == ["not_json_array"]


def test_day_read_lists_only_that_day(spark):
    # Landing folders made up for the test.
    base = tempfile.mkdtemp(prefix="chanlake-days-")
    for day in ("2025-12-14", "2025-12-15"):
        folder = f"{base}/landing/w1/telegram_messages/{day}"
        os.makedirs(folder)
        with open(f"{folder}/shop.json", "w", encoding="utf-8") as f:
            f.write("[]")
    got = [r["path"] for r in read_landing_files(spark, f"{base}/landing", base, day="2025-12-15").collect()]
    assert got == ["landing/w1/telegram_messages/2025-12-15/shop.json"]
    assert read_landing_files(spark, f"{base}/landing", base, day="2025-12-16").count() == 0
