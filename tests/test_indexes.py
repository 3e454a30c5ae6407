"""Key index and media queue: equal to reading everything, while reading little."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from chanlake import schemas
from chanlake.operators import enrich, ingest, reports, totals
from chanlake.operators.media_queue import MediaQueue
from chanlake.plans import jobs, queries as q
from chanlake.session import run_folder
from chanlake.sources.files import list_files
from chanlake.sources.indexes import key_index
from chanlake.sources.tables import ParquetTable
from tests.conftest import data_dir, sort_key, spark_rows


def same(got, want):
    assert sorted(spark_rows(got), key=sort_key) == sorted(spark_rows(want), key=sort_key)


def tables(spark, name, run):
    """Growing copies of the raw messages and detections, in a new folder."""
    base = run_folder(spark, run)
    raw, detections = (ParquetTable(f"{base}/{n}", q.TABLES[n]) for n in ("raw_messages", "image_detections"))
    folder = os.path.join(data_dir(), name)
    return base, raw, detections, {n: q.table(spark, folder, n) for n in ("raw_messages", "image_detections", "landing_files")}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_indexed_loads_insert_what_full_reads_do(spark, name):
    base, raw, _, given = tables(spark, name, "test-index")
    plain = ParquetTable(f"{base}/plain", schemas.RAW_MESSAGES)
    for table in (raw, plain):
        table.append(given["raw_messages"])
    index = key_index(raw, f"{base}/ids", span=500)
    columns = [c for c in ingest.RAW_COLUMNS if c != "loaded_at"]
    days = [r[0] for r in given["landing_files"].select(ingest.day_of("path").alias("d")).dropna().distinct().orderBy("d").limit(3).collect()]
    for day in days:
        got = jobs.load_landing_day(given["landing_files"], raw, day, index=index)["inserted"]
        same(got.select(*columns), jobs.load_landing_day(given["landing_files"], plain, day)["inserted"].select(*columns))
    assert jobs.load_landing_day(given["landing_files"], raw, days[0], index=index)["inserted"].count() == 0


def test_a_small_load_reads_few_key_files(spark):
    base, raw, _, _ = tables(spark, "sf0.001", "test-index")
    raw.append(spark.range(10_000).select("id", *[F.lit(None).alias(c) for c in ingest.RAW_COLUMNS if c != "id"]))
    index = key_index(raw, f"{base}/ids", span=500)
    assert (index.update(spark) > 0, index.update(spark)) == (True, 0)
    near = index.near(spark.createDataFrame([(3,), (999,), (-5,), (20_000,), (None,)], "id long"))
    assert spark_rows(near.agg(F.min("id"), F.max("id"), F.count("id"))) == [(0, 999, 1000)]
    every = index.parts(spark, range(100))
    assert 0 < near._jdf.queryExecution().executedPlan().execute().getNumPartitions() < len(every.inputFiles()) / 2
    with pytest.raises(ValueError, match="the index is on id"):
        ingest.load_messages(spark.createDataFrame([], "id long, date timestamp, message string, from_id long, chat_id long, media boolean, "
                                                   "channel string, file_path string, pos int"), raw, key=("channel", "id"), index=index)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_media_queue_follows_loads_and_scans(spark, name):
    base, raw, detections, given = tables(spark, name, "test-queue")
    queue = MediaQueue(raw, detections, f"{base}/queue", span=500)
    part = lambda df, column, k: df.where(F.coalesce(F.pmod(F.col(column), F.lit(3)), F.lit(0)) == k)
    # Detections arrive before, with and after their messages.
    for messages, scans in ((0, 1), (None, 0), (1, None), (2, 2), (None, None)):
        if messages is not None:
            raw.append(part(given["raw_messages"], "id", messages))
        if scans is not None:
            detections.append(part(given["image_detections"], "message_id", scans))
        same(queue.update(spark), enrich.pending_media(raw.read(spark), detections.read(spark)))


def test_totals_give_the_reports(spark):
    base, raw, detections, given = tables(spark, "odd", "test-totals")
    activity, products = totals.activity_totals(raw, f"{base}/activity"), totals.product_totals(detections, f"{base}/products")
    for half in ("id % 2 = 0", "coalesce(id % 2, 1) <> 0"):
        raw.append(given["raw_messages"].where(half))
        detections.append(given["image_detections"].where(half.replace("id", "message_id")))
        assert spark_rows(totals.top_products(spark, products, 7)) == spark_rows(reports.top_products(detections.read(spark), 7))
        for channel in (q.DEFAULT_CHANNEL, "nobody"):
            assert spark_rows(totals.channel_activity(spark, activity, channel)) == spark_rows(reports.channel_activity(raw.read(spark), channel))


def test_files_are_listed_by_tasks(spark, tmp_path):
    want = []
    for i, path in enumerate(["a.jpg", "d/b c.jpg", "d/e/f/é+%41.png", "d/_hidden/x.jpg", "d/.x.jpg"]):
        os.makedirs(os.path.dirname(tmp_path / "media" / path), exist_ok=True)
        (tmp_path / "media" / path).write_bytes(b"x" * i)
        want.append((f"media/{path}", i))
    (tmp_path / "media/empty").mkdir()
    found = list_files(spark, str(tmp_path), "media")
    assert sorted(tuple(r)[:2] for r in found.collect()) == sorted(want[:3]) and not found.where("modification_time is null").count()
