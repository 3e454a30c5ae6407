"""Command line: ``spark-submit -m chanlake <command> ...`` or ``python -m chanlake <command> ...``.

The warehouse folder holds ``raw_messages``, ``image_detections`` (append-only
Parquet tables), ``marts`` (published star-schema builds) and the quarantine
tables. Landing files and media are read from their folders with Spark's
binaryFile source; ``--base`` is stripped from their paths so that stored
paths stay relative.
"""

from __future__ import annotations

import argparse
import importlib
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import schemas, session
from chanlake.operators import letter_index, quality, reports, totals, word_index
from chanlake.operators.detector import ByteSignatureDetector
from chanlake.operators.media_queue import MediaQueue
from chanlake.operators.registry import block_list
from chanlake.plans import jobs
from chanlake.plans.star import refresh_star_schema
from chanlake.sources.files import list_files
from chanlake.sources.indexes import key_index
from chanlake.sources.landing import read_landing_files, stream_landing_files
from chanlake.sources.tables import ParquetTable, Versions, read_parquet
from chanlake.streaming.landing_stream import stream_load_landing


def _tables(warehouse: str, spark: SparkSession | None = None) -> tuple[ParquetTable, ParquetTable, ParquetTable]:
    """Raw messages, detections (with ``spark``: those of the last full rescan on) and detector outputs."""
    w = warehouse.rstrip("/")
    rescanned = Versions(f"{w}/current_tables").current(spark, "image_detections") if spark else None
    raw = ParquetTable(f"{w}/raw_messages", schemas.RAW_MESSAGES, cluster_by=("channel", "date"))
    det = ParquetTable(rescanned or f"{w}/image_detections", schemas.IMAGE_DETECTIONS, cluster_by=("message_id",))
    cache = ParquetTable(f"{w}/detector_outputs", schemas.DETECTOR_OUTPUT, cluster_by=("path",))
    return raw, det, cache


def _detector(spec: str):
    """'stand-in', or 'module:callable' naming a factory that returns a detector."""
    if spec == "stand-in":
        return ByteSignatureDetector
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


def print_load(report: DataFrame | None, rejected: DataFrame) -> None:
    """Totals of a load by status, if a report is given, and every rejected file."""
    if report is not None:
        report.groupBy("status").agg(F.count("*").alias("files"), F.sum("offered").alias("offered"),
                                     F.sum("inserted").alias("inserted")).show()
    for row in rejected.toLocalIterator():
        print(f"rejected {row['file_path']}: {row['reason']}")


def parse(argv: list[str] | None) -> argparse.Namespace:
    """The arguments of a call. Each group of options belongs to the commands named beside it."""
    parser = argparse.ArgumentParser(prog="chanlake", description=__doc__.splitlines()[0])
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse tables")
    sub = parser.add_subparsers(dest="command", required=True)
    commands = {name: sub.add_parser(name, help=text) for name, text in {
        "scrape": "write the newest messages of each registered channel as landing files",
        "export": "write all exported messages of a day as landing files, in place of its earlier export",
        "load-day": "load one day's landing files", "backfill": "load all landing files", "stream": "load landing files as they arrive",
        "enrich": "detect objects in new photos", "rescan": "detect objects in all photos again",
        "build": "rebuild and check the star schema", "refresh-star": "add new rows to the star schema",
        "daily": "enrich, load, build and check", "full-run": "scrape, load, enrich, build and check",
        "erase": "write a new warehouse without one channel, which later loads leave out",
        "rekey": "move the raw messages to the key (channel, id)", "compact": "rewrite the tables into few files, for a new warehouse folder",
        "report": "print a report",
    }.items()}

    def option(flag: str, used_by: str, needed: bool = True, **how) -> None:
        for name in used_by.split():
            commands[name].add_argument(flag, required=needed, **how)

    option("--exports", "scrape export full-run", help="Parquet table of exported messages")
    option("--channels", "scrape full-run erase", help="Parquet table of the scrape registry")
    option("--landing", "scrape export load-day backfill stream daily full-run rekey", help="landing root folder")
    option("--day", "scrape export load-day daily full-run", help="scrape day, yyyy-MM-dd")
    option("--depth", "load-day daily", needed=False, type=int, help="folders between the landing root and the day's, to list only those")
    option("--checkpoint", "stream", help="stream progress folder (shared storage)")
    option("--media", "enrich rescan daily full-run", help="media root folder")
    option("--labels", "enrich rescan daily full-run", help="Parquet table of (class_id, object_class)")
    option("--detector", "enrich rescan daily full-run", needed=False, default="stand-in", help="'stand-in' or module:factory")
    option("--base", "load-day backfill stream enrich rescan daily full-run rekey", needed=False, help="prefix stripped from stored file paths")
    option("--channel", "erase")
    option("--target", "erase compact", help="new warehouse folder")
    report = commands["report"]
    report.add_argument("name", choices=["top-products", "channel-activity", "search", "search-words"])
    report.add_argument("--channel")
    report.add_argument("--grain", choices=["day", "timestamp"], default="day")
    report.add_argument("--query")
    report.add_argument("--limit", type=int, default=None)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> None:
    args = parse(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    spark = session.prepare(SparkSession.builder.appName(f"chanlake {args.command}").getOrCreate())
    with session.scratch_scope(spark):
        run(spark, args)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one command. Beside the tables, the warehouse keeps the indexes and totals that make later runs cheap."""
    warehouse = args.warehouse.rstrip("/")
    raw, det, cache = (table.ensure(spark) for table in _tables(warehouse, spark))
    marts, kept = f"{warehouse}/marts", f"{warehouse}/kept"
    scans = f"{kept}/{det.path.rsplit('/', 1)[1]}"  # a rescan starts these anew
    ids = key_index(raw, f"{kept}/ids")
    given = lambda name, schema: read_parquet(spark, getattr(args, name), schema)

    def store() -> jobs.Warehouse:
        media, base = args.media.rstrip("/"), (args.base or "/").rstrip("/") + "/"
        images = list_files(spark, base, media.removeprefix(base)) if media.startswith(base) else list_files(spark, media, "")
        return jobs.Warehouse(raw, det, images, given("labels", schemas.CLASS_LABELS), _detector(args.detector), marts, cache,
                              base if media.startswith(base) else media, ids, MediaQueue(raw, det, f"{scans}-queue"))

    def print_steps(steps: DataFrame) -> None:
        steps.show(truncate=False)
        if steps.where("status = 'failed'").count():
            raise SystemExit(1)

    if args.command == "load-day":
        files = read_landing_files(spark, args.landing, args.base, args.day, args.depth)
        out = jobs.load_landing_day(files, raw, args.day, index=ids)
        print_load(out["report"], out["rejected"])
    elif args.command == "backfill":
        out = jobs.backfill_landing(read_landing_files(spark, args.landing, args.base), raw)
        print_load(None, out["rejected"])
    elif args.command == "scrape":
        docs = jobs.scrape_day(given("exports", schemas.MESSAGE_EXPORTS), given("channels", schemas.CHANNELS), args.landing, args.day,
                               blocked=block_list(spark, raw))
        print(f"{docs.count()} landing files written")
    elif args.command == "export":
        print(f"{jobs.export_day(given('exports', schemas.MESSAGE_EXPORTS), args.landing, args.day).count()} landing files written")
    elif args.command == "stream":
        stream_load_landing(stream_landing_files(spark, args.landing, args.base), raw, args.checkpoint).awaitTermination()
    elif args.command == "enrich":
        print("%d detections added; %s" % store().enrich())
    elif args.command == "rescan":
        new = store()
        photos = new.images.withColumn("content", F.lit(None).cast("binary"))
        jobs.rescan_images(raw.read(spark), det.read(spark), photos, new.labels, new.model_factory, warehouse, new.photo_base)
    elif args.command == "compact":
        for table, new in zip((raw, det, cache), _tables(args.target)):
            table.compact(spark, new.path)
    elif args.command == "erase":
        tables = {"channels": given("channels", schemas.CHANNELS), "raw_messages": raw.read(spark), "image_detections": det.read(spark)}
        if (blocked := block_list(spark, raw)) is not None:
            tables["blocked_channels"] = blocked
        jobs.erase_channel(tables, args.channel, args.target).show(truncate=False)
    elif args.command == "rekey":
        rows = jobs.rekey_messages(raw.read(spark), read_landing_files(spark, args.landing, args.base), det.read(spark), warehouse)
        rows.groupBy("restored").count().show()
    elif args.command == "build":
        out = jobs.build_star_schema(raw.read(spark), det.read(spark), marts)
        out["report"].show(24, truncate=False)
        if not out["published"]:
            raise SystemExit(quality.QualityCheckFailed("build not published: quality checks failed"))
    elif args.command == "refresh-star":
        out = refresh_star_schema(raw.read(spark), det.read(spark), warehouse)
        print(f"new rows: {out['added']}")
        if out["report"] is not None:
            out["report"].show(24, truncate=False)
    elif args.command == "daily":
        steps = jobs.run_steps(store(), read_landing_files(spark, args.landing, args.base, args.day, args.depth), args.day)
        print_steps(steps)
    elif args.command == "full-run":
        print_steps(jobs.scrape_and_refresh(given("exports", schemas.MESSAGE_EXPORTS), given("channels", schemas.CHANNELS),
                                            args.landing, args.day, store()))
    elif args.command == "report":
        if args.name == "top-products":
            df = totals.top_products(spark, totals.product_totals(det, f"{scans}-products"), args.limit or 10)
        elif args.name == "channel-activity":
            df = (totals.channel_activity(spark, totals.activity_totals(raw, f"{kept}/activity"), args.channel) if args.grain == "day"
                  else reports.channel_activity(raw.read(spark), args.channel, args.grain))
            if df.isEmpty():
                print(f"channel not found: {args.channel}")
                raise SystemExit(2)
        elif args.name == "search":
            index = letter_index.letter_index(raw, f"{kept}/letters")
            index.update(spark)
            df = letter_index.search_messages(spark, index, args.query, args.limit or 20)
        else:
            df = word_index.search_by_words(raw.read(spark), f"{kept}/words", args.query, args.limit or 20)
        df.show(df.count(), truncate=False)


if __name__ == "__main__":
    main()
