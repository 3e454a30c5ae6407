"""Physical-plan properties the jobs rely on at scale, read from ``explain``."""

from __future__ import annotations

import io
import os
from contextlib import redirect_stdout

from chanlake.operators import ingest
from chanlake.plans import queries as q
from tests.conftest import data_dir


def plan(df, mode: str = "formatted") -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()


def root():
    return os.path.join(data_dir(), "sf0.01")


def test_channel_filter_and_columns_reach_the_scan(spark):
    text = plan(q.channel_activity(spark, root()))
    assert "EqualTo(channel,MegaPharmaDeals)" in text
    assert "ReadSchema: struct<date:timestamp,channel:string>" in text
    assert "partial_count" in text


def test_channel_dimension_is_broadcast_into_the_fact(spark):
    # With Spark's own size-based broadcasting off, the broadcast left is the checked one.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(q.fct_messages(spark, root()))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in text and "LeftOuter" in text


def test_landing_content_is_parsed_once(spark):
    files = q.table(spark, root(), "landing_files")
    text = plan(ingest.landing_elements(ingest.parse_landing(files)))
    assert text.count("from_json(") == 1


def test_photo_resolution_reads_no_image_bytes(spark):
    text = plan(q.resolve_images(spark, root()))
    schemas = [ln for ln in text.splitlines() if "ReadSchema" in ln]
    assert schemas and all("content" not in ln for ln in schemas)


def test_search_is_a_top_k(spark):
    text = plan(q.search_messages(spark, root()))
    assert "TakeOrderedAndProject" in text
    assert "ReadSchema: struct<id:bigint,date:timestamp,message:string,channel:string>" in text


def test_size_checked_helpers_agree_on_both_paths(spark):
    from chanlake.operators import sizing

    big = spark.range(0, 5000).selectExpr("id", "id % 7 AS k")
    small = spark.createDataFrame([(3,), (4,), (4,), (9999,)], "id long")
    for max_rows in (0, 1_000_000):
        anti = sorted(r[0] for r in sizing.anti_join_small(small, big, ["id"], max_rows).collect())
        semi = sorted(r[0] for r in sizing.semi_join_small(big, small, ["id"], max_rows).collect())
        both = sizing.broadcast_if_small(small, max_rows).join(big, "id").count()
        assert (anti, semi, both) == ([9999], [3, 4], 3)


def test_small_load_probes_stored_ids_without_shuffling_them(spark):
    files = q.table(spark, root(), "landing_files")
    stored = q.table(spark, root(), "raw_messages")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(ingest.new_messages(ingest.landing_elements(ingest.parse_landing(files)), stored), mode="simple")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    semi = [ln for ln in text.splitlines() if "BroadcastHashJoin" in ln and "LeftSemi" in ln]
    assert semi
