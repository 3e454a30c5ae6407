"""The command line over small folders written by the test."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from chanlake import schemas
from chanlake.__main__ import main
from chanlake.session import checkpoint_root


def left_over(spark):
    """Intermediate folders in the session's checkpoint folder."""
    root = checkpoint_root(spark).removeprefix("file:")
    return set(os.listdir(f"{root}/chanlake")) if os.path.isdir(f"{root}/chanlake") else set()


def test_load_enrich_build_and_report(spark, capsys):
    before = left_over(spark)
    # Landing files, a photo and a label map made up for the test.
    base = tempfile.mkdtemp(prefix="chanlake-cli-")
    day = f"{base}/landing/w1/telegram_messages/2025-07-20"
    os.makedirs(day)
    with open(f"{day}/shop.json", "w", encoding="utf-8") as f:
        f.write('[{"id": 2, "date": "2025-07-19T22:30:05+00:00", "message": "", "from_id": null, '
                '"chat_id": 1001, "media": true},'
                ' {"id": 1, "date": "2025-07-17T08:00:00+00:00", "message": "50% off #sale", '
                '"from_id": 7, "chat_id": 1001, "media": false}]')
    photo_dir = f"{base}/media/w1/telegram_images/2025-07-20/shop"
    os.makedirs(photo_dir)
    with open(f"{photo_dir}/photo_2025-07-19_22-30-05.jpg", "wb") as f:
        f.write(bytes([0xFF, 0xD8, 0xFF, 0xE0, 1, 2, 128]) + bytes(9) + bytes([0xFF, 0xD9]))
    labels = f"{base}/labels"
    spark.createDataFrame([(i, f"class{i}") for i in range(40)], "class_id int, object_class string") \
        .write.parquet(labels)
    wh = f"{base}/warehouse"
    main(["--warehouse", wh, "load-day", "--landing", f"{base}/landing", "--base", base, "--day", "2025-07-20"])
    main(["--warehouse", wh, "enrich", "--media", f"{base}/media", "--labels", labels, "--base", base])
    main(["--warehouse", wh, "build"])
    main(["--warehouse", wh, "report", "top-products"])
    main(["--warehouse", wh, "report", "channel-activity", "--channel", "shop"])
    try:
        main(["--warehouse", wh, "report", "channel-activity", "--channel", "Shop"])
    except SystemExit as stop:
        assert stop.code == 2
    # One exported message made up for the test, scraped into the same landing root.
    spark.createDataFrame([(5, None, "hello", None, None, None, "shop")], schemas.MESSAGE_EXPORTS).write.parquet(f"{base}/exports")
    spark.createDataFrame([("shop", None, None, None, True, None)], schemas.CHANNELS).write.parquet(f"{base}/channels")
    main(["--warehouse", wh, "scrape", "--exports", f"{base}/exports", "--channels", f"{base}/channels",
          "--landing", f"{base}/landing", "--day", "2025-07-21"])
    main(["--warehouse", wh, "load-day", "--landing", f"{base}/landing", "--base", base, "--day", "2025-07-21"])
    out = capsys.readouterr().out
    assert "1 landing files written" in out
    assert not left_over(spark) - before
    assert "channel not found: Shop" in out
    assert "1 detections added" in out and "class2" in out
    raw = spark.read.parquet(f"{wh}/raw_messages")
    assert sorted(r["id"] for r in raw.collect()) == [1, 2, 5]
    assert raw.where("id = 1").first()["file_path"] == "landing/w1/telegram_messages/2025-07-20/shop.json"


def test_full_run_searches_and_takedown(spark, capsys):
    # Messages, a photo and a registry made up for the test.
    base, before = tempfile.mkdtemp(prefix="chanlake-cli-"), left_over(spark)
    when = dt.datetime(2025, 7, 20, 8, tzinfo=dt.timezone.utc)
    rows = [(i, when, f"Vitamin syrup {i}", None, (cid,), ("photo",), c) for i, (c, cid) in enumerate([("shop", 7), ("other", 8), ("shop", 7)], 1)]
    spark.createDataFrame(rows, schemas.MESSAGE_EXPORTS).write.parquet(f"{base}/exports")
    spark.createDataFrame([("shop", 7, None, None, True, None), ("other", 8, None, None, True, None)], schemas.CHANNELS).write.parquet(f"{base}/channels")
    spark.createDataFrame([(i, f"class{i}") for i in range(40)], "class_id int, object_class string").write.parquet(f"{base}/labels")
    os.makedirs(f"{base}/media/w1/2025-07-20/shop")
    with open(f"{base}/media/w1/2025-07-20/shop/photo_2025-07-20_08-00-00.jpg", "wb") as f:
        f.write(bytes([0xFF, 0xD8, 0xFF, 0xE0, 1, 2, 128]) + bytes(9) + bytes([0xFF, 0xD9]))
    wh, exported = ["--warehouse", f"{base}/wh"], ["--exports", f"{base}/exports", "--landing", f"{base}/landing", "--day", "2025-07-21"]
    photos = ["--media", f"{base}/media", "--labels", f"{base}/labels", "--base", base]
    main([*wh, "full-run", *exported, "--channels", f"{base}/channels", *photos])
    assert spark.read.parquet(f"{base}/wh/raw_messages").count() == 3
    assert spark.read.parquet(f"{base}/wh/image_detections").count() == 2
    main([*wh, "refresh-star"])
    main([*wh, "report", "search", "--query", "syrup 2"])
    main([*wh, "report", "search-words", "--query", "SYRUP 3"])
    out = capsys.readouterr().out
    assert "quality_checks" in out and "'fct_messages': 3" in out and "|Vitamin syrup 2|" in out and "|Vitamin syrup 3|" in out
    main([*wh, "rescan", *photos])
    main([*wh, "enrich", *photos])
    main([*wh, "report", "top-products"])
    assert "0 detections added" in (out := capsys.readouterr().out) and "|2 " in out.replace("       ", " ")
    main([*wh, "export", *exported])
    main([*wh, "rekey", "--landing", f"{base}/landing"])
    main([*wh, "erase", "--channels", f"{base}/channels", "--channel", "SHOP", "--target", f"{base}/wh2"])
    main(["--warehouse", f"{base}/wh2", "backfill", "--landing", f"{base}/landing"])
    assert [r["channel"] for r in spark.read.parquet(f"{base}/wh2/raw_messages").collect()] == ["other"]
    assert not left_over(spark) - before
