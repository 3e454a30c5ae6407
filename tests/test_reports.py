"""Reports: activity grains, search patterns, top-k and the heavy-hitter sketch."""

from __future__ import annotations

import datetime as dt
import os
import random
import unicodedata

import pytest

from chanlake import schemas
from chanlake.functions.text import keyword_match
from chanlake.operators import reports
from chanlake.plans import queries as q
from tests.conftest import data_dir, sort_key, spark_rows


def raw_rows(spark, rows):
    """Raw message rows made up for the test: (id, date, message, channel)."""
    t = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(i, d, m, None, 1, False, ch, "l/2025-01-01/a.json", t) for i, d, m, ch in rows],
                                 schemas.RAW_MESSAGES)


def test_activity_grains(spark):
    t = dt.datetime(2025, 3, 4, 10, 0)
    raw = raw_rows(spark, [(1, t, "a", "shop"), (2, t, "", "shop"), (3, t + dt.timedelta(hours=1), None, "shop"),
                           (4, None, "x", "shop"), (5, t, "x", "Shop"), (6, t, "x", "shop ")])
    day = spark_rows(reports.channel_activity(raw, "shop"))
    assert day == [(dt.datetime(2025, 3, 4), 3), (None, 1)]
    ts = spark_rows(reports.channel_activity(raw, "shop", grain="timestamp"))
    assert sorted(ts[:2]) == [(dt.datetime(2025, 3, 4), 1), (dt.datetime(2025, 3, 4), 2)] and ts[2] == (None, 1)
    assert reports.channel_activity(raw, "nobody").count() == 0


def test_search_patterns_and_order(spark):
    t = dt.datetime(2025, 3, 4)
    raw = raw_rows(spark, [(1, t, "axb", "c"), (2, t, "ab", "c"), (3, t, None, "c"), (4, None, "AXB", "c"),
                           (5, t, "a_b", "c"), (6, t + dt.timedelta(days=1), "xaxbx", "c")])
    assert [r[0] for r in spark_rows(reports.search_messages(raw, "a_b"))] == [4, 6, 5, 1]
    assert [r[0] for r in spark_rows(reports.search_messages(raw, "a\\b"))] == [2]
    assert [r[0] for r in spark_rows(reports.search_messages(raw, "a\\_b"))] == [5]
    assert [r[0] for r in spark_rows(reports.search_messages(raw, "a_b", literal=True))] == [5]
    tail = raw_rows(spark, [(1, t, "xab%", "c"), (2, t, "ab%x", "c"), (3, t, "xab\\", "c")])
    # A trailing backslash escapes the closing wildcard: the text must end in 'ab%'.
    assert [r[0] for r in spark_rows(reports.search_messages(tail, "ab\\"))] == [1]
    for bad in (dict(query="a"), dict(query="x" * 101), dict(query="ab", limit=0), dict(query="ab", limit=101)):
        with pytest.raises(ValueError):
            reports.search_messages(raw, **bad)
    with pytest.raises(ValueError):
        reports.top_products(raw, limit=0)


def test_keyword_match_is_code_point_exact(spark):
    composed = unicodedata.normalize("NFC", "Crème")
    decomposed = unicodedata.normalize("NFD", "Crème")
    raw = raw_rows(spark, [(1, None, composed, "c"), (2, None, decomposed, "c"), (3, None, None, "c")])
    got = dict(spark_rows(raw.select("id", keyword_match("message", "cr_me"))))
    assert got == {1: True, 2: False, 3: False}


def test_top_products_ties(spark):
    det = spark.createDataFrame([(1, "b", 0.5), (2, "a", 0.5), (3, "c", 0.5), (4, "c", 0.6)],
                                "message_id long, object_class string, confidence double")
    assert spark_rows(reports.top_products(det, 2)) == [("c", 2), ("a", 1)]


def test_heavy_hitters_within_bounds(spark):
    # A skewed class column made up for the test: one class holds a third of the rows.
    rng = random.Random(7)
    # Far more distinct classes than the sketch tracks, so its counts are estimates.
    weights = [0.33] + [0.02] * 10 + [0.006, 0.004] + [0.00002] * 40_000
    classes = ["hot"] + [f"mid{i}" for i in range(10)] + ["edge_hi", "edge_lo"] + [f"rare{i}" for i in range(40_000)]
    rows = [(i, c, 0.5) for i, c in enumerate(rng.choices(classes, weights, k=200_000))]
    det = spark.createDataFrame(rows, "message_id long, object_class string, confidence double").repartition(8)
    n = len(rows)
    true = {}
    for _, c, _ in rows:
        true[c] = true.get(c, 0) + 1
    got = dict(spark_rows(reports.top_products_approx(det)))
    for c, k in true.items():
        if k >= 0.005 * n:
            assert c in got
        if k < 0.003 * n:
            assert c not in got
    for c, k in got.items():
        assert abs(k - true[c]) <= 0.001 * n


@pytest.mark.parametrize("name", ["top_products_per_channel", "product_trend_daily", "enrichment_coverage",
                                  "detections_per_message", "shared_images", "channel_activity_all"])
def test_results_do_not_depend_on_partitioning(spark, name):
    root = os.path.join(data_dir(), "sf0.01")
    before = sorted(spark_rows(getattr(q, name)(spark, root)), key=sort_key)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(spark_rows(getattr(q, name)(spark, root)), key=sort_key)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_approx_over_sample_matches_exact_within_bounds(spark):
    root = os.path.join(data_dir(), "sf0.01")
    exact = dict(spark_rows(reports.product_counts(q.table(spark, root, "image_detections"))))
    n = sum(exact.values())
    got = dict(spark_rows(q.top_products_approx(spark, root)))
    assert {c for c, k in exact.items() if k >= 0.01 * n} <= set(got)
    assert all(abs(k - exact[c]) <= 0.001 * n for c, k in got.items())


def _kind(b: bytes) -> str:
    if not b:
        return "empty"
    if b[:3] == b"\xff\xd8\xff":
        return "jpeg" if b[-2:] == b"\xff\xd9" else "truncated_jpeg"
    if b[:4] == b"\x89PNG":
        return "png"
    if b[:4] == b"%PDF":
        return "pdf"
    if b[4:8] == b"ftyp":
        return "mp4"
    if b[:64].decode("utf-8", "replace").lstrip(" ").startswith("<"):
        return "html"
    return "other"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_added_reports_match_python(spark, folder):
    import pyarrow.parquet as pq

    from tests import brute

    root = os.path.join(data_dir(), folder)
    images = pq.read_table(f"{root}/image_files.parquet", columns=["path", "length", "content"]).to_pylist()
    want = sorted((r["path"], r["length"], r["path"].rsplit(".", 1)[-1].lower() if "." in r["path"].rsplit("/", 1)[-1]
                   else "", _kind(r["content"])) for r in images)
    assert sorted(spark_rows(q.image_file_health(spark, root))) == want

    raw = brute.rows(root, "raw_messages")
    reg = brute.rows(root, "channels")
    handles = {r["channel"] for r in reg}
    posted = {}
    for r in raw:
        posted[r["channel"]] = posted.get(r["channel"], 0) + 1
    folded = {}
    for h in sorted(handles):
        folded.setdefault(h.lower(), h)
    drift = [(c, "unregistered", folded.get(c.lower()), n) for c, n in posted.items() if c not in handles]
    drift += [(r["channel"], "silent", None, 0) for r in reg if r["active"] and r["channel"] not in posted]
    assert sorted(spark_rows(q.registry_drift(spark, root)), key=sort_key) == sorted(set(drift), key=sort_key)

    import re

    per = {}
    for r in raw:
        m = re.match(r"^(.*)/(\d{4}-\d{2}-\d{2})/[^/]+$", r["file_path"])
        if not m:
            continue
        try:
            day = dt.date.fromisoformat(m.group(2))
        except ValueError:
            continue
        t = brute.utc_naive(r["loaded_at"])
        k = (m.group(1), day)
        lo, hi, n = per.get(k, (t, t, 0))
        per[k] = (min(lo, t), max(hi, t), n + 1)
    want = sorted((root_, day, n, lo, hi, (lo.date() - day).days, (hi.date() - day).days)
                  for (root_, day), (lo, hi, n) in per.items())
    assert sorted(spark_rows(q.load_latency(spark, root))) == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_confidence_by_class_matches_python(spark, folder):
    from tests import brute

    root = os.path.join(data_dir(), folder)
    per = {}
    for d in brute.rows(root, "image_detections"):
        per.setdefault(d["object_class"], []).append(d["confidence"])
    got = {r[0]: r[1:] for r in spark_rows(q.detection_confidence_by_class(spark, root))}
    assert set(got) == set(per)
    for c, vals in per.items():
        n, lo, med, hi = got[c]
        vals.sort()
        assert (n, lo, hi) == (len(vals), vals[0], vals[-1])
        assert med in vals and abs(vals.index(med) - (len(vals) - 1) / 2) <= max(1, 0.001 * len(vals)) + 1
