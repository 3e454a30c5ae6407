"""Channel master, takedown, adverts, word index, text history, rekeying and rescans against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import os
import statistics
import unicodedata

import pytest
import regex
from pyspark.sql import functions as F

from chanlake import schemas
from chanlake.operators import adverts, history, ingest, registry, word_index
from chanlake.plans import jobs, queries as q
from chanlake.session import run_folder
from chanlake.sources.landing import read_landing_files
from chanlake.sources.tables import ParquetTable
from chanlake.streaming.landing_stream import stream_load_landing
from tests import brute
from tests.conftest import data_dir, sort_key, spark_rows

FOLDERS = pytest.mark.parametrize("name", ["sf0.001", "odd"])


def folder(name):
    return os.path.join(data_dir(), name)


def same(got, want):
    assert sorted(got, key=sort_key) == sorted(want, key=sort_key)


PRICE = regex.compile(r"(?<![0-9,.])((?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?)\s*(?:[eE][tT][bB]|[bB][iI][rR][rR]|ብር)")


@FOLDERS
def test_compare_prices(spark, name):
    offers = collections.defaultdict(list)
    for m in brute.rows(folder(name), "raw_messages"):
        start = 0
        for p in PRICE.finditer(m["message"] or ""):
            for product in adverts.PRODUCTS:
                if product in m["message"][start:p.start()].lower():
                    offers[product, m["channel"]].append(float(p[1].replace(",", "")))
            start = p.end()
    want = [(*k, len(v), min(v), statistics.median(v), max(v)) for k, v in offers.items()]
    same(spark_rows(q.compare_prices(spark, folder(name))), want)


def test_price_forms(spark):
    texts = ["cream 1,200.50 ETB serum 12 Birr", "cream 12,34 birr", "cream 1.2.3 birr", "creams, CREAM 300ብር 400 etb", "5 birr cream", None, ""]
    df = spark.createDataFrame([("a", t) for t in texts], "channel string, message string")
    same(spark_rows(adverts.price_offers(df)), [("cream", "a", 1200.5), ("serum", "a", 12.0), ("cream", "a", 300.0)])


@FOLDERS
def test_copied_adverts(spark, name):
    groups = collections.defaultdict(list)
    for m in brute.rows(folder(name), "raw_messages"):
        text = regex.sub("[​‌‍﻿]", "", unicodedata.normalize("NFC", m["message"] or "")).lower()
        groups[" ".join(text.split())].append(m)
    want = []
    for text, group in groups.items():
        if text and len({m["channel"] for m in group}) >= 2:
            first = min(group, key=lambda m: (m["date"] is None, brute.utc_naive(m["date"]) or dt.datetime.min, m["id"]))
            want.append((first["id"], first["channel"], brute.utc_naive(first["date"]), len({m["channel"] for m in group}), len(group)))
    same([(a, b, c, d, e) for a, b, c, d, e in spark_rows(q.copied_adverts(spark, folder(name)))], want)


@FOLDERS
def test_word_index(spark, name):
    want = collections.Counter()
    for m in brute.rows(folder(name), "raw_messages"):
        for word in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", unicodedata.normalize("NFC", m["message"] or "").lower()):
            want[word, m["id"]] += 1
    same(spark_rows(q.build_search_index(spark, folder(name))), [(*k, n) for k, n in want.items()])


def test_word_index_adds_only_new_messages(spark):
    rows = [(1, "#VitaminC 1,200"), (2, None), (3, "café café"), (4, "vitaminc")]
    df = spark.createDataFrame(rows, "id long, message string")
    path = run_folder(spark, "test-index")
    word_index.update_index(df.where("id < 4"), path)
    word_index.update_index(df, path)
    word_index.update_index(df, path)
    same(spark_rows(word_index.read_index(spark, path)),
         [("vitaminc", 1, 1), ("1", 1, 1), ("200", 1, 1), ("café", 3, 2), ("vitaminc", 4, 1)])
    found = word_index.find_word(spark, path, "vitaminc")
    same(spark_rows(found), [(1, 1), (4, 1)])
    assert len(found.inputFiles()) == len(word_index.read_index(spark, path).inputFiles())  # one table
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(part" in plan and "PushedFilters: [IsNotNull(word), EqualTo(word,vitaminc)]" in plan


@FOLDERS
def test_message_history(spark, name):
    texts = collections.defaultdict(list)
    for m in brute.rows(folder(name), "raw_messages"):
        texts[m["channel"], m["id"]].append((m["message"], brute.utc_naive(m["loaded_at"]).date()))
    for e in sorted(brute.elements(folder(name)), key=lambda e: (e["day"], e["file_path"], e["pos"])):
        texts[e["channel"], e["id"]].append((e["message"], dt.date.fromisoformat(e["day"])))
    want = []
    for key, seen in texts.items():
        versions = [t for i, t in enumerate(seen) if i == 0 or t[0] != seen[i - 1][0]]
        want += [(*key, i + 1, *t, i + 1 == len(versions)) for i, t in enumerate(versions)]
    same(spark_rows(q.message_history(spark, folder(name))), want)


def test_history_tells_null_from_empty_and_keeps_returns(spark):
    day = dt.date(2025, 1, 2)
    stored = spark.createDataFrame([("a", 1, None, dt.datetime(2025, 1, 1, 12))], "channel string, id long, message string, loaded_at timestamp")
    offered = spark.createDataFrame([("a", 1, t, day, "f", i) for i, t in enumerate([None, "", "x", "x", ""])],
                                    "channel string, id long, message string, day date, file_path string, pos int")
    got = [(r.version, r.message, r.is_current) for r in history.message_history(stored, offered).orderBy("version").collect()]
    assert got == [(1, None, False), (2, "", False), (3, "x", False), (4, "", True)]


@FOLDERS
def test_rekey_messages(spark, name):
    raw = brute.rows(folder(name), "raw_messages")
    counts = collections.Counter(d["message_id"] for d in brute.rows(folder(name), "image_detections"))
    stored, ids = {(m["channel"], m["id"]) for m in raw}, {m["id"] for m in raw}
    want = [(m["channel"], m["id"], m["file_path"], False, counts[m["id"]]) for m in raw]
    for e in sorted(brute.elements(folder(name)), key=lambda e: (e["file_path"], e["pos"])):
        if (e["channel"], e["id"]) not in stored:
            stored.add((e["channel"], e["id"]))
            want.append((e["channel"], e["id"], e["file_path"], e["id"] in ids, 0))
    same(spark_rows(q.rekey_messages(spark, folder(name)).select("channel", "id", "file_path", "restored", "detections")), want)


def test_rekeying_again_changes_nothing_and_survives_a_stopped_run(spark):
    raw, files, detections = (q.table(spark, folder("sf0.001"), n) for n in ("raw_messages", "landing_files", "image_detections"))
    warehouse = run_folder(spark, "test-rekey")
    # What a run leaves that stops while it copies: some rows in a folder that was never completed.
    for part in ("messages", "keyed-stopped/messages", "keyed-stopped/detections"):
        raw.limit(3).write.parquet(f"{warehouse}/{part}")
    once = spark_rows(jobs.rekey_messages(raw, files, detections, warehouse))
    assert len(once) > raw.count()
    same(spark_rows(jobs.rekey_messages(raw, files, detections, warehouse)), once)
    assert sum(row[-1] for row in once) >= detections.join(raw.withColumnRenamed("id", "message_id"), "message_id", "left_semi").count()


def test_no_load_brings_an_erased_channel_back(spark, tmp_path):
    t = {n: q.table(spark, folder("sf0.01"), n) for n in ("channels", "raw_messages", "landing_files", "image_detections")}
    shop = ingest.landing_elements(ingest.parse_landing(t["landing_files"])).groupBy("channel").count().orderBy(F.desc("count")).first()[0]
    other = t["channels"].where(F.lower("channel") != shop.lower()).first()["channel"]
    files = t["landing_files"].where(ingest.channel_of("path").isin(shop, other))
    days = [r[0] for r in files.select(ingest.day_of("path")).dropna().distinct().collect()]

    def stream(table):
        files.write.parquet(f"{tmp_path}/arrivals")
        source = spark.readStream.schema(schemas.LANDING_FILES).parquet(f"{tmp_path}/arrivals")
        stream_load_landing(source, table, f"{tmp_path}/checkpoint").awaitTermination()

    loads = {
        "day": lambda table: [jobs.load_landing_day(files, table, day) for day in days[:2]],
        "backfill": lambda table: jobs.backfill_landing(files, table),
        "replay": lambda table: jobs.replay_daily_loads(files, table, days[:2]),
        "stream": stream,
    }
    for name, load in loads.items():
        target = run_folder(spark, f"test-erase-{name}")
        # Two takedowns, one after the other: the second keeps the first one's list.
        jobs.erase_channel({"channels": t["channels"], "raw_messages": t["raw_messages"].where("false")}, shop, f"{target}-first")
        first = {n: spark.read.parquet(f"{target}-first/{n}") for n in ("channels", "raw_messages", "blocked_channels")}
        jobs.erase_channel(first, "Nobody", target)
        table = ParquetTable(f"{target}/raw_messages", schemas.RAW_MESSAGES)
        load(table)
        assert not table.read(spark).where(F.lower("channel") == shop.lower()).count(), name
    keyed = jobs.rekey_messages(table.read(spark), files, t["image_detections"], target)
    assert not keyed.where(F.lower("channel") == shop.lower()).count()


@FOLDERS
def test_rescan_images(spark, name):
    photos = {r["path"]: r["content"] for r in brute.rows(folder(name), "image_files")}
    labels = {r["class_id"]: r["object_class"] for r in brute.rows(folder(name), "class_labels")}
    want, scanned = set(), set()
    for m in brute.resolved(folder(name), pending_only=False):
        found = brute.detect(photos.get(m["image_path"]))
        if found is not None:
            scanned.add(m["message_id"])
            want |= {(m["message_id"], labels.get(c), s) for c, s in zip(*found)}
    kept = [(d["message_id"], d["object_class"], d["confidence"]) for d in brute.rows(folder(name), "image_detections")
            if d["message_id"] not in scanned]
    same(spark_rows(q.rescan_images(spark, folder(name)).drop("detected_at")), [*want, *kept])


def offers(text):
    """(product, strength) pairs of a text, found by walking back from each strength word by word."""
    text = unicodedata.normalize("NFC", regex.sub("[\u200b\u200c\u200d\ufeff]", "", text or "")).lower()
    word, found, free = r"[\p{L}\p{M}\p{Nd}]", set(), 0
    for m in regex.finditer(rf"(?<=[ \t\xa0])([0-9]+(?:\.[0-9]+)?)[ \t\xa0]*(mg|mcg|g|ml|iu|tabs)(?!{word})", text):
        names, end = [], m.start()
        while w := regex.search(rf"(?<!{word})(\p{{L}}{word}*)[ \t\xa0]+\Z", text[free:end]):
            names.insert(0, w[1])
            end = free + w.start()
        free = m.end()
        if names:
            found.add((" ".join(names), m[1] + m[2]))
    return found


# Texts made up for the test.
@pytest.mark.parametrize(("text", "want"), [
    ("New! Vitamin\u00a0 C 500 MG, 20tabs", {("vitamin c", "500mg")}),
    ("b12 5mg 5ml syrup x 1.5g", {("b12", "5mg"), ("syrup x", "1.5g")}),
    (" 5 mg zinc 10mg\nzinc\n10mg zinc10mg 3d zinc 7mgs", {("zinc", "10mg")}),
    ("cre\u200bme e\u0301 2 g", {("creme é", "2g")}), (None, set()), ("a 1.2.3mg", set()),
])
def test_offers_of_a_text(spark, text, want):
    assert offers(text) == want
    rows = spark.createDataFrame([(text, "c", None)], "message string, channel string, date timestamp")
    assert {(r.product, r.strength) for r in adverts.product_catalogue(rows).collect()} == want


@FOLDERS
def test_build_product_catalogue(spark, name):
    seen = collections.defaultdict(list)
    for m in brute.rows(folder(name), "raw_messages"):
        for offer in offers(m["message"]):
            seen[offer].append((m["channel"], brute.utc_naive(m["date"])))
    want = [(*offer, len(rows), len({c for c, _ in rows}), min((d for _, d in rows if d), default=None), max((d for _, d in rows if d), default=None))
            for offer, rows in seen.items()]
    assert len(want) > 5
    same(spark_rows(q.build_product_catalogue(spark, folder(name))), want)


@FOLDERS
def test_unify_channels(spark, name):
    channels, raw = (brute.rows(folder(name), t) for t in ("channels", "raw_messages"))
    parent = {c["channel"]: c["channel"] for c in channels}

    def root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    handles = set(parent)
    for r in channels + raw:
        if r["channel"] in handles and r["chat_id"] is not None:
            parent[root(r["chat_id"])] = root(r["channel"])
    want = []
    for top in {root(h) for h in handles}:
        names = tuple(sorted(h for h in handles if root(h) == top))
        ids = tuple(sorted(n for n in parent if isinstance(n, int) and root(n) == top))
        messages = sum(m["chat_id"] in ids if m["chat_id"] is not None else m["channel"] in names for m in raw)
        want.append((names[0], names, ids, messages))
    same(spark_rows(q.unify_channels(spark, folder(name))), want)


def test_unify_follows_long_chains(spark):
    # Made-up registry: each handle shares a chat id with the next one.
    pairs = [(f"c{i:02}", j) for i in range(20) for j in (i, i + 1)] + [("alone", None)]
    channels = spark.createDataFrame(pairs, "channel string, chat_id long")
    got = spark_rows(registry.unify_channels(channels, channels.where("false")))
    same(got, [("alone", ("alone",), (), 0), ("c00", tuple(f"c{i:02}" for i in range(20)), tuple(range(21)), 0)])


@FOLDERS
def test_erase_channel(spark, name):
    names = ("channels", "message_exports", "landing_files", "raw_messages", "image_files", "image_detections")
    t = {n: brute.rows(folder(name), n) for n in names}
    shop = "vitacare_shop"
    named = lambda c: (c or "").lower() == shop
    chats = {c["chat_id"] for c in t["channels"] if named(c["channel"]) and c["chat_id"] is not None}
    gone = {m["id"] for m in t["raw_messages"] if named(m["channel"]) or m["chat_id"] in chats}
    want = {
        "channels": sum(named(c["channel"]) for c in t["channels"]),
        "message_exports": sum(named(m["channel"]) or (m["chat"] or {}).get("id") in chats for m in t["message_exports"]),
        "landing_files": sum((f["path"] or "").rsplit("/", 1)[-1].lower().startswith(shop + ".") for f in t["landing_files"]),
        "raw_messages": sum(named(m["channel"]) or m["chat_id"] in chats for m in t["raw_messages"]),
        "image_files": sum(named((f["path"] or "").split("/")[-2]) for f in t["image_files"]),
        "image_detections": sum(d["message_id"] in gone for d in t["image_detections"]),
    }
    target = run_folder(spark, "test-erase")
    got = spark_rows(jobs.erase_channel({n: q.table(spark, folder(name), n) for n in names}, shop.upper(), target))
    same(got, [(n, want[n], len(t[n]) - want[n]) for n in names])
    left = {n: spark.read.parquet(f"{target}/{n}") for n in names}
    again = spark_rows(jobs.erase_channel(left, shop, run_folder(spark, "test-erase")))
    assert all(removed == 0 for _, removed, _ in again)
    # A later scrape of the untouched exports leaves the blocked channel out.
    blocked = spark.read.parquet(f"{target}/blocked_channels")
    docs = jobs.scrape_day(q.table(spark, folder(name), "message_exports"), q.table(spark, folder(name), "channels"),
                           run_folder(spark, "test-scrape"), "2026-01-01", blocked=blocked)
    assert docs.count() and not docs.where(F.lower("channel") == shop).count()


@FOLDERS
def test_scrape_and_refresh(spark, name):
    exports, raw = (brute.rows(folder(name), t) for t in ("message_exports", "raw_messages"))
    active = {c["channel"] for c in brute.rows(folder(name), "channels") if c["active"]}
    held, new = {m["id"] for m in raw}, {}
    for channel in sorted(active):
        mine = {(m["date"] is not None, brute.utc_naive(m["date"]) or dt.datetime.min, m["id"], m["message"] is not None, m["message"] or "")
                for m in exports if m["channel"] == channel}
        for dated, date, id_, _, text in sorted(mine, reverse=True)[:1500]:
            if id_ not in held:
                new.setdefault(id_, (id_, date if dated else None, channel, f"data/raw/telegram_messages/2026-01-01/{channel}.json", True))
    want = [(m["id"], brute.utc_naive(m["date"]), m["channel"], m["file_path"], False) for m in raw] + list(new.values())
    same(spark_rows(q.scrape_and_refresh(spark, folder(name)).select("id", "date", "channel", "file_path", "is_new")), want)


def test_an_export_replaces_the_whole_day(spark):
    exports = q.table(spark, folder("sf0.001"), "message_exports")
    root = run_folder(spark, "test-export")
    first = jobs.export_day(exports, root, "2026-01-01")
    assert jobs.current_export(spark, root, "2026-01-01").count() == first.count() > 1
    one = jobs.export_day(exports.where(F.col("channel") == first.first()["channel"]), root, "2026-01-01")
    same(spark_rows(jobs.current_export(spark, root, "2026-01-01").select("path", "content")), spark_rows(one.select("path", "content")))
    # Readers of the whole landing root see the same, beside files that no export wrote.
    jobs.scrape_day(exports, q.table(spark, folder("sf0.001"), "channels"), root, "2026-01-02")
    assert [r.content for r in read_landing_files(spark, root, day="2026-01-01").collect()] == [r.content for r in one.collect()]
    everything = read_landing_files(spark, root).where("path like '%.json'")
    assert everything.where("path like '%/2026-01-01/%'").count() == 1 < everything.count()


def test_a_compacted_table_keeps_channels_apart(spark):
    import pyarrow.parquet as pq

    rows = q.table(spark, folder("sf0.01"), "raw_messages")
    table = ParquetTable(f"{run_folder(spark, 'test-compact')}/raw", schemas.RAW_MESSAGES, cluster_by=("channel", "date"))
    for part in range(3):
        table.append(rows.where(F.col("id") % 3 == part))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # stands for a table of many partitions
    try:
        small = table.compact(spark, f"{run_folder(spark, 'test-compact')}/raw")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert small.read(spark).exceptAll(rows).isEmpty() and small.read(spark).count() == rows.count()
    files = [f.removeprefix("file:").replace("///", "/") for f in small.read(spark).inputFiles()]
    ranges = [pq.read_metadata(f).row_group(0).column(6).statistics for f in files if pq.read_metadata(f).num_rows]
    channel = rows.agg(F.min("channel")).first()[0]
    assert 0 < sum(r.min <= channel <= r.max for r in ranges) < len(ranges) / 2
