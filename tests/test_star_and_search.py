"""The refreshed star schema and both search indexes against plain versions."""

from __future__ import annotations

import collections
import datetime as dt
import os
import unicodedata

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake import schemas
from chanlake.functions.text import composed
from chanlake.operators import letter_index, reports
from chanlake.plans import queries as q
from chanlake.plans.star import refresh_star_schema
from chanlake.session import run_folder
from chanlake.sources.indexes import key_index
from chanlake.sources.tables import ParquetTable
from tests import brute
from tests.conftest import data_dir, sort_key, spark_rows

FOLDERS = pytest.mark.parametrize("name", ["sf0.001", "odd"])


def folder(name):
    return os.path.join(data_dir(), name)


def same(got, want):
    assert sorted(got, key=sort_key) == sorted(want, key=sort_key)


@FOLDERS
def test_refresh_star_schema(spark, name):
    raw = [m for m in brute.rows(folder(name), "raw_messages") if m["message"] or m["media"]]
    counts = collections.Counter(d["message_id"] for d in brute.rows(folder(name), "image_detections"))
    old = lambda m: m["loaded_at"] is None or brute.utc_naive(m["loaded_at"]) < dt.datetime(2025, 1, 1)
    keys = {}
    for part in (filter(old, raw), (m for m in raw if not old(m))):
        pairs = {(m["channel"], m["chat_id"]) for m in part} - set(keys)
        for channel, chat in sorted(pairs, key=lambda p: ((p[0] or "").encode(), p[1] is None, p[1] or 0)):
            keys[channel, chat] = len(keys) + 1
    want = [(m["id"], None if m["chat_id"] is None else keys[m["channel"], m["chat_id"]],
             m["date"] and brute.utc_naive(m["date"]).date(), counts[m["id"]]) for m in raw]
    same(spark_rows(q.refresh_star_schema(spark, folder(name))), want)


def test_refreshing_step_by_step_equals_one_build(spark):
    raw, detections = (q.table(spark, folder("sf0.001"), n) for n in ("raw_messages", "image_detections"))
    steps, once = run_folder(spark, "test-star"), run_folder(spark, "test-star")
    cuts = [r[0] for r in raw.select(F.explode(F.percentile_approx(F.unix_micros("loaded_at"), [0.4, 0.8]))).collect()]
    for cut in (*cuts, 1 << 60):
        # Detections run ahead of the messages: some wait for theirs.
        out = refresh_star_schema(raw.where(F.unix_micros("loaded_at") <= cut), detections if cut != cuts[0] else detections.limit(50), steps)
        assert out["report"].count() == 24
    again = refresh_star_schema(raw, detections.where("false"), steps)
    assert again["report"] is None and again["added"] == {"fct_messages": 0, "fct_image_detections": 0}
    whole = refresh_star_schema(raw, detections, once)["star"]
    plain = lambda star, name: spark_rows(star.read(name).drop("channel_id", "created_at", "updated_at"))
    for name in ("dim_channels", "dim_dates", "fct_messages"):
        same(plain(again["star"], name), plain(whole, name))
    assert again["star"].read("fct_messages").where("channel_id is null").count() == whole.read("fct_messages").where("channel_id is null").count()


def words(text):
    return set(regex.findall(r"[\p{L}\p{M}\p{Nd}]+", unicodedata.normalize("NFC", text or "").lower()))


@FOLDERS
@pytest.mark.parametrize("query", ["Syrup, VITAMIN", "vitamin", "--"])
def test_search_by_words(spark, name, query):
    asked = words(query)
    found = [m for m in brute.rows(folder(name), "raw_messages") if asked and asked <= words(m["message"])]
    found.sort(key=lambda m: (m["date"] is None, brute.utc_naive(m["date"]) or dt.datetime.min, m["id"]), reverse=True)
    got = q.search_by_words(spark, folder(name), query)
    assert [r.message_id for r in got.collect()] == [m["id"] for m in found[:20]]
    with pytest.raises(ValueError, match="limit"):
        q.search_by_words(spark, folder(name), query, limit=101)


def test_an_update_writes_its_index_rows_once(spark):
    base = run_folder(spark, "test-once")
    table = ParquetTable(f"{base}/raw", T.StructType([T.StructField("id", T.LongType())]))
    table.append(spark.range(1000).repartition(4))
    index, folders = key_index(table, f"{base}/ids", span=100), set(os.listdir(os.path.dirname(base)))
    assert index.update(spark) > 0 and index.parts(spark, range(10)).count() == 1000
    assert set(os.listdir(os.path.dirname(base))) == folders  # no second copy beside the index


def test_only_texts_that_can_change_are_composed(spark):
    texts = ["plain", "caf\u00e9 \u02ff", "cafe\u0301", "\u1112\u1161\u11ab", "\u212b", "\U0001f600 a\u030a", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(composed("t"))
    assert [r[0] for r in rows.collect()] == [t and unicodedata.normalize("NFC", t) for t in texts]


def test_letter_index_finds_what_a_full_search_does(spark):
    rows = q.table(spark, folder("sf0.001"), "raw_messages")
    base = run_folder(spark, "test-letters")
    table = ParquetTable(f"{base}/raw", schemas.RAW_MESSAGES)
    for part in range(4):
        table.append(rows.where(F.col("id") % 5 == part).coalesce(1))
    # Texts made up for the test.
    odd = [(10**9 + i, t) for i, t in enumerate(["100% Xq7zz_ok", "ΑΣ ΑΣΑ", "a\\b", "😀😀😀x", "xQ7ZZ"])]
    table.append(spark.createDataFrame(odd, "id long, message string").select(
        *[F.col(c) if c in ("id", "message") else F.lit(None).alias(c) for c in table.schema.fieldNames()]))
    index = letter_index.letter_index(table, f"{base}/letters")
    index.update(spark)
    rare = letter_index.candidates(spark, index, "q7zz")
    assert len(rare.inputFiles()) < len(table.read(spark).inputFiles()) / 2
    table.append(rows.where(F.col("id") % 5 == 4))  # not indexed yet
    for query, literal in [("vitamin", False), ("q7zz", False), ("vit%in", False), ("v_tam", False), ("% off", True), ("ok", False), ("0% x", True),
                           ("ΑΣ", False), ("a\\\\b", False), ("😀😀😀", True), ("%%%", False), ("nowhere at all", False)]:
        got = letter_index.search_messages(spark, index, query, 100, literal)
        assert spark_rows(got) == spark_rows(reports.search_messages(table.read(spark), query, 100, literal)), query
