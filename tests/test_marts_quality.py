"""Staging, the star schema and the 24 quality checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chanlake import schemas
from chanlake.functions import calendar as cal
from chanlake.operators import marts, quality, staging
from chanlake.plans import queries as q
from tests.conftest import data_dir, duck_rows, sort_key, spark_rows

AUDIT = ("created_at", "updated_at")

STG = "(SELECT * FROM raw_messages WHERE coalesce(message, '') <> '' OR coalesce(media, false))"
DIM_CHANNELS_SQL = f"""
SELECT row_number() OVER (ORDER BY channel COLLATE "C" ASC NULLS LAST, chat_id ASC NULLS LAST) AS channel_id,
       channel, chat_id
FROM (SELECT DISTINCT channel, chat_id FROM {STG})
"""
FCT_MESSAGES_SQL = f"""
WITH d AS ({DIM_CHANNELS_SQL})
SELECT s.id AS message_id, d.channel_id, CAST(timezone('UTC', s.date) AS DATE) AS date_id, s.message AS message_text,
       s.media, lower(coalesce(s.message, '')) LIKE '%http%', coalesce(s.message, '') LIKE '%#%',
       coalesce(s.message, '') LIKE '%@%', CAST(timezone('UTC', s.date) AS DATE)
FROM {STG} s LEFT JOIN d ON s.channel = d.channel AND s.chat_id = d.chat_id
"""
FCT_DETECTIONS_SQL = f"""
WITH f AS ({FCT_MESSAGES_SQL})
SELECT x.message_id, f.channel_id, f.date_id, x.object_class, x.confidence
FROM image_detections x LEFT JOIN f ON f.message_id = x.message_id
"""


def raw_rows(spark, rows):
    """Raw message rows made up for the test: (id, date, message, chat_id, media, channel)."""
    t = dt.datetime(2025, 1, 1)
    full = [(i, d, m, None, c, media, ch, "landing/w/2025-01-02/x.json", t) for i, d, m, c, media, ch in rows]
    return spark.createDataFrame(full, schemas.RAW_MESSAGES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_marts_match_sql(spark, folder):
    root = os.path.join(data_dir(), folder)
    for name, sql in (("dim_channels", DIM_CHANNELS_SQL), ("fct_messages", FCT_MESSAGES_SQL),
                      ("fct_image_detections", FCT_DETECTIONS_SQL)):
        got = spark_rows(getattr(q, name)(spark, root).drop(*AUDIT))
        want = duck_rows(root, sql)
        assert sorted(got, key=sort_key) == sorted(want, key=sort_key), name
    stg_count = q.build_staging(spark, root).count()
    assert q.fct_messages(spark, root).count() == stg_count
    spine = [r[0] for r in q.date_spine(spark, root).orderBy("date_id").collect()]
    assert all((b - a).days == 1 for a, b in zip(spine, spine[1:]))


def test_dimensions_by_hand(spark):
    raw = raw_rows(spark, [
        (1, dt.datetime(2024, 12, 29, 23, 0), "a", 5, False, "alpha"),
        (2, dt.datetime(2025, 1, 1, 0, 30), "b", 7, False, "Zeta"),
        (3, dt.datetime(2025, 1, 1, 1, 0), "c", 6, False, "Zeta"),
        (4, dt.datetime(2025, 1, 1, 2, 0), "d", None, False, "Zeta"),
        (5, None, "", None, None, "alpha"),
        (6, dt.datetime(2025, 3, 1), "", None, False, "alpha"),
    ])
    stg = staging.stg_messages(raw)
    assert sorted(r["id"] for r in stg.collect()) == [1, 2, 3, 4]
    dim = [(r["channel_id"], r["channel"], r["chat_id"]) for r in marts.dim_channels(stg).orderBy("channel_id").collect()]
    assert dim == [(1, "Zeta", 6), (2, "Zeta", 7), (3, "Zeta", None), (4, "alpha", 5)]
    fct = {r["message_id"]: r["channel_id"] for r in marts.fct_messages(stg, marts.dim_channels(stg)).collect()}
    assert fct == {1: 4, 2: 2, 3: 1, 4: None}
    dates = marts.dim_dates(stg).orderBy("date_id").collect()
    assert [d["date_id"] for d in dates] == [dt.date(2024, 12, 29) + dt.timedelta(days=i) for i in range(4)]
    first = dates[0]
    assert (first["day_of_week"], first["day_name"], first["month_name"], first["week_start"]) == (
        0, "Sunday   ", "December ", dt.date(2024, 12, 23))
    assert dates[3]["quarter_start"] == dt.date(2025, 1, 1) and dates[0]["yyyymmdd"] == 20241229
    assert marts.date_spine(staging.stg_messages(raw.where("id = 5"))).count() == 0


def test_staging_rules_by_hand(spark):
    # Text and media pairs made up for the test.
    raw = raw_rows(spark, [
        (1, None, None, 1, None, "c"), (2, None, "", 1, False, "c"), (3, None, "", 1, True, "c"),
        (4, None, " ", 1, False, "c"), (5, None, "see HTTP://x", 1, None, "c"), (6, None, "www.x.com", 1, None, "c"),
        (7, None, "a@b.c", 1, None, "c"), (8, None, "C#", 1, None, "c"),
    ])
    kept = {r["id"]: (r["has_url"], r["has_hashtag"], r["has_mention"], r["message_text_clean"])
            for r in staging.stg_messages(raw).collect()}
    assert set(kept) == {3, 4, 5, 6, 7, 8}
    assert kept[5][0] and not kept[6][0] and kept[7][2] and kept[8][1] and kept[4][3] == " "
    assert [r["id"] for r in quality.check_text_or_media(raw).collect()] == [2]


def test_session_zone_does_not_change_days(spark):
    root = os.path.join(data_dir(), "sf0.01")
    utc = sorted(spark_rows(q.photo_stamp(spark, root).join(q.calendar_parts(spark, root), "id")), key=sort_key)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        raw = spark.read.parquet(f"{root}/raw_messages.parquet")
        d = cal.utc_date("date")
        parts = cal.calendar_parts(d)
        other = raw.select("id", cal.photo_stamp("date").alias("stamp"), d.alias("date_id"),
                           *[parts[k].alias(k) for k in ("year", "month", "day", "yyyymmdd", "day_of_week")])
        assert sorted(spark_rows(other), key=sort_key) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _report_sql():
    nn = lambda model, src, cols: " UNION ALL ".join(
        f"SELECT '{model}', 'not_null', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {src}" for c in cols)
    uq = lambda model, src, c: (f"SELECT '{model}', 'unique', '{c}', count(*) FROM (SELECT {c} FROM {src} "
                                f"WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)")
    rel = lambda model, src, c, parent, f: (f"SELECT '{model}', 'relationships', '{c}', count(*) FROM {src} x "
                                            f"WHERE x.{c} IS NOT NULL AND x.{c} NOT IN (SELECT {f} FROM {parent} "
                                            f"WHERE {f} IS NOT NULL)")
    dates = f"""(SELECT CAST(d AS DATE) AS date_id FROM (SELECT min(CAST(timezone('UTC', date) AS DATE)) lo,
                 max(CAST(timezone('UTC', date) AS DATE)) hi FROM {STG}) b, generate_series(lo, hi, INTERVAL 1 DAY) t(d))"""
    dim = f"({DIM_CHANNELS_SQL})"
    fct = f"(SELECT message_id, channel_id, date_id FROM ({FCT_MESSAGES_SQL}))"
    det = f"({FCT_DETECTIONS_SQL})"
    parts = [
        nn("stg_messages", STG, ["id", "chat_id", "channel", "date"]),
        nn("dim_channels", dim, ["channel_id", "channel", "chat_id"]),
        uq("dim_channels", dim, "channel_id"), uq("dim_channels", dim, "chat_id"),
        nn("dim_dates", dates, ["date_id"]), uq("dim_dates", dates, "date_id"),
        nn("fct_messages", fct, ["message_id"]), uq("fct_messages", fct, "message_id"),
        rel("fct_messages", fct, "channel_id", dim, "channel_id"), rel("fct_messages", fct, "date_id", dates, "date_id"),
        nn("fct_image_detections", det, ["message_id", "channel_id", "date_id", "object_class", "confidence"]),
        rel("fct_image_detections", det, "message_id", fct, "message_id"),
        rel("fct_image_detections", det, "channel_id", dim, "channel_id"),
        rel("fct_image_detections", det, "date_id", dates, "date_id"),
        f"SELECT 'stg_messages', 'text_or_media', NULL, count(*) FROM {STG} "
        "WHERE coalesce(message, '') = '' AND media IS NOT DISTINCT FROM false",
    ]
    return " UNION ALL ".join(parts)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_report_matches_sql(spark, folder):
    root = os.path.join(data_dir(), folder)
    got = spark_rows(q.quality_report(spark, root))
    assert len(got) == 24
    assert sorted(got, key=sort_key) == sorted(duck_rows(root, _report_sql()), key=sort_key)


def test_each_check_catches_a_seeded_defect(spark):
    dup = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d")], "k long, v string")
    assert spark_rows(quality.check_unique(dup, "k")) == [(1, 2)]
    assert len(spark_rows(quality.check_not_null(dup, ["k"], key="v"))) == 2
    parent = spark.createDataFrame([(1,)], "k long")
    child = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    assert spark_rows(quality.check_relationship(child, "k", parent, "k")) == [(2,)]
    report = spark.createDataFrame([("m", "unique", "k", 1)], "model string, check_name string, column_name string, failures long")
    with pytest.raises(quality.QualityCheckFailed):
        quality.assert_passed(report)
    quality.assert_passed(report.where(F.lit(False)))
