"""Enrichment: pending media, photo resolution, the detector job and the detection merge."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from chanlake import schemas
from chanlake.operators import enrich
from chanlake.operators.detector import ByteSignatureDetector
from chanlake.plans import queries as q
from chanlake.sources.tables import ParquetTable
from tests import brute
from tests.conftest import data_dir, sort_key, spark_rows


def _images(root):
    return {r["path"]: r["content"] for r in pq.read_table(f"{root}/image_files.parquet",
                                                          columns=["path", "content"]).to_pylist()}


def _labels(root):
    return {r["class_id"]: r["object_class"] for r in brute.rows(root, "class_labels")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_resolve_and_report_match_python(spark, folder):
    root = os.path.join(data_dir(), folder)
    res = brute.resolved(root)
    want = sorted((r["message_id"], r["image_path"], "found" if r["image_path"] else "missing") for r in res)
    assert sorted(spark_rows(q.resolve_images(spark, root)), key=sort_key) == sorted(want, key=sort_key)
    images = _images(root)
    report = []
    for r in res:
        if r["image_path"] is None:
            report.append((r["message_id"], None, "missing", 0))
            continue
        out = brute.detect(images[r["image_path"]])
        if out is None:
            report.append((r["message_id"], r["image_path"], "unreadable", 0))
        elif not out[0]:
            report.append((r["message_id"], r["image_path"], "no_objects", 0))
        else:
            report.append((r["message_id"], r["image_path"], "detected", len(out[0])))
    assert sorted(spark_rows(q.enrich_report(spark, root)), key=sort_key) == sorted(report, key=sort_key)
    missing = {}
    for r in res:
        if r["image_path"] is None:
            missing[r["channel"]] = missing.get(r["channel"], 0) + 1
    assert sorted(spark_rows(q.missing_images(spark, root))) == sorted(missing.items())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_label_and_load_detections_match_python(spark, folder):
    root = os.path.join(data_dir(), folder)
    images, labels = _images(root), _labels(root)
    labelled = []
    for r in brute.resolved(root):
        if r["image_path"] is None:
            continue
        out = brute.detect(images[r["image_path"]])
        if out is None:
            continue
        for i, (c, s) in enumerate(zip(*out)):
            labelled.append((r["message_id"], r["image_path"], i, labels.get(c), s))
    assert sorted(spark_rows(q.label_detections(spark, root)), key=sort_key) == sorted(labelled, key=sort_key)
    stored = {(d["message_id"], d["object_class"], d["confidence"]) for d in brute.rows(root, "image_detections")}
    new = {(m, c, s) for m, _, _, c, s in labelled} - stored
    assert sorted(spark_rows(q.load_detections(spark, root)), key=sort_key) == sorted(new, key=sort_key)


def test_enrich_job_second_run_adds_nothing(spark, tmp_root):
    root = os.path.join(data_dir(), "sf0.01")
    table = ParquetTable(path=f"{tmp_root}/enrich/det", schema=schemas.IMAGE_DETECTIONS,
                         seeds=(f"{root}/image_detections.parquet",)).ensure(spark)
    args = (q.table(spark, root, "raw_messages"), table, q.table(spark, root, "image_files"),
            q.table(spark, root, "class_labels"), ByteSignatureDetector)
    first = enrich.enrich_images(*args)
    added = first["inserted"].count()
    assert added > 0
    after = first["detections"].count()
    second = enrich.enrich_images(*args)
    assert second["inserted"].count() == 0
    assert second["detections"].count() == after
    key = ["message_id", "object_class", "confidence"]
    assert second["detections"].select(*key).distinct().count() == after


def test_bad_and_missing_images_are_isolated(spark):
    # Media rows and image bytes made up for the test.
    t = dt.datetime(2025, 7, 19, 22, 30, 5)
    raw = spark.createDataFrame([
        (1, t, "", None, 10, True, "shop", "landing/x/2025-07-20/shop.json", t),
        (2, t, "", None, 10, True, "shop", "landing/x/2025-07-20/shop.json", t),
        (3, t + dt.timedelta(seconds=1), "", None, 10, True, "shop", "landing/x/2025-07-20/shop.json", t),
        (4, t + dt.timedelta(seconds=2), "", None, 10, True, "shop", "landing/x/2025-07-20/shop.json", t),
        (5, None, "", None, 10, True, "shop", "landing/x/2025-07-20/shop.json", t),
        (6, t, "hi", None, 10, False, "shop", "landing/x/2025-07-20/shop.json", t),
    ], schemas.RAW_MESSAGES)
    good = bytes([0xFF, 0xD8, 0xFF, 0xE0, 2, 7, 100, 45, 200]) + bytes(7) + bytes([0xFF, 0xD9])
    empty_objects = bytes([0xFF, 0xD8, 0xFF, 0xE0, 4]) + bytes(11) + bytes([0xFF, 0xD9])
    images = spark.createDataFrame([
        ("media/w1/2025-07-21/shop/photo_2025-07-19_22-30-05.jpg", t, len(good), bytearray(good)),
        ("media/w1/2025-07-20/shop/photo_2025-07-19_22-30-05.jpg", t, len(good), bytearray(good)),
        ("media/w1/2025-07-20/shop/photo_2025-07-19_22-30-06.jpg", t, 5, bytearray(b"<html")),
        ("media/w1/2025-07-20/shop/photo_2025-07-19_22-30-07.jpg", t, len(empty_objects), bytearray(empty_objects)),
    ], schemas.IMAGE_FILES)
    labels = spark.createDataFrame([(i, f"class{i}") for i in range(40)], schemas.CLASS_LABELS)
    dets = spark.createDataFrame([], schemas.IMAGE_DETECTIONS)
    resolved = enrich.resolve_images(enrich.pending_media(raw, dets), images)
    paths = {r["message_id"]: r["image_path"] for r in resolved.collect()}
    assert paths[1] == paths[2] == "media/w1/2025-07-20/shop/photo_2025-07-19_22-30-05.jpg"
    assert paths[5] is None and 6 not in paths
    outputs = enrich.detect_objects(enrich.photos_to_scan(resolved, images), ByteSignatureDetector)
    assert outputs.count() == 3
    report = {r["message_id"]: (r["status"], r["objects"]) for r in enrich.enrich_report(resolved, outputs).collect()}
    assert report == {1: ("detected", 2), 2: ("detected", 2), 3: ("unreadable", 0), 4: ("no_objects", 0),
                      5: ("missing", 0)}
    labelled = enrich.label_detections(resolved, outputs, labels)
    got = sorted((r["message_id"], r["object_index"], r["object_class"], r["confidence"]) for r in labelled.collect())
    assert got == [(1, 0, "class7", 101 / 257), (1, 1, "class5", 201 / 257),
                   (2, 0, "class7", 101 / 257), (2, 1, "class5", 201 / 257)]


def test_detector_rule():
    d = ByteSignatureDetector()
    b = bytes([0xFF, 0xD8, 0xFF, 0xE0, 3, 41, 0, 2, 255, 80, 1]) + bytes(5) + bytes([0xFF, 0xD9])
    assert d.detect(b) == ([1, 2, 0], [1 / 257, 256 / 257, 2 / 257])
    with pytest.raises(ValueError):
        d.detect(b[:-1])


def test_photos_read_from_storage_by_path(spark):
    # Photo bytes made up for the test, written as files.
    import tempfile

    base = tempfile.mkdtemp(prefix="chanlake-media-")
    good = bytes([0xFF, 0xD8, 0xFF, 0xE0, 1, 3, 9]) + bytes(9) + bytes([0xFF, 0xD9])
    os.makedirs(f"{base}/media/d/shop")
    with open(f"{base}/media/d/shop/photo_a.jpg", "wb") as f:
        f.write(good)
    resolved = spark.createDataFrame([(1, "shop", "media/d/shop/photo_a.jpg", "found"),
                                      (2, "shop", "media/d/shop/photo_a.jpg", "found"),
                                      (3, "shop", "media/d/shop/gone.jpg", "found"),
                                      (4, "shop", None, "missing")],
                                     "message_id long, channel string, image_path string, status string")
    photos = enrich.photos_from_storage(resolved, base)
    got = {r["path"]: r["content"] for r in photos.collect()}
    assert got == {"media/d/shop/photo_a.jpg": bytearray(good), "media/d/shop/gone.jpg": None}
    outputs = enrich.detect_objects(photos, ByteSignatureDetector)
    report = {r["message_id"]: r["status"] for r in enrich.enrich_report(resolved, outputs).collect()}
    assert report == {1: "detected", 2: "detected", 3: "unreadable", 4: "missing"}


class _NoModel:
    def detect(self, image):
        raise AssertionError("the model must not run again")


def test_output_cache_infers_each_photo_once(spark, tmp_root):
    root = os.path.join(data_dir(), "sf0.01")
    det = ParquetTable(path=f"{tmp_root}/cache/det", schema=schemas.IMAGE_DETECTIONS,
                       seeds=(f"{root}/image_detections.parquet",)).ensure(spark)
    cache = ParquetTable(path=f"{tmp_root}/cache/outputs", schema=schemas.DETECTOR_OUTPUT)
    raw, images, labels = (q.table(spark, root, n) for n in ("raw_messages", "image_files", "class_labels"))
    first = enrich.enrich_images(raw, det, images, labels, ByteSignatureDetector, cache=cache)
    report_first = sorted(spark_rows(first["report"]), key=sort_key)
    assert first["inserted"].count() > 0
    scanned = cache.read(spark).count()
    second = enrich.enrich_images(raw, det, images, labels, _NoModel, cache=cache)
    assert second["inserted"].count() == 0
    assert cache.read(spark).count() == scanned
    # Messages whose photos had no objects stay pending and keep their status from the cached output.
    still = {r[0] for r in spark_rows(second["report"])}
    assert still == {r[0] for r in report_first if r[2] != "detected"}
    assert sorted(spark_rows(second["report"]), key=sort_key) == [r for r in report_first if r[2] != "detected"]
