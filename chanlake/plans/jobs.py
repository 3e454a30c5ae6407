"""The warehouse jobs: daily load, backfill, replay, star-schema build and the daily run.

Each job is one Spark application step: it reads tables, runs the operators
in order and writes its results. Table writes are appends or new folders, so
a rerun after a failure starts from what was committed.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake import schemas
from chanlake.functions.text import ascii_lower
from chanlake.operators import enrich, ingest, marts, quality, registry, scrape, staging
from chanlake.operators.detector import Detector
from chanlake.operators.media_queue import MediaQueue
from chanlake.operators.sizing import anti_join_small, broadcast_if_small, semi_join_small
from chanlake.session import ARROW_BATCH, FILE_BATCH_ROWS, conf_scope, materialize_once
from chanlake.sources.files import read_files, write_files
from chanlake.sources.indexes import KeyIndex
from chanlake.sources.landing import export_versions, read_landing_files
from chanlake.sources.tables import ParquetTable, Versions

log = logging.getLogger(__name__)

MART_NAMES = ("dim_channels", "dim_dates", "fct_messages", "fct_image_detections")


def load_landing_day(files: DataFrame, table: ParquetTable, day: dt.date | str,
                     at: dt.datetime | None = None, index: KeyIndex | None = None) -> dict[str, DataFrame]:
    """Load one scrape day's landing files into the raw table, idempotently.

    Creates the table when missing, quarantines invalid files with their
    reason, appends only new ids and logs the totals; the report has them per file.
    With ``index``, an index of the table's ids, the load doesn't read all of them.
    Returns ``inserted``, ``rejected``, ``report`` and ``table`` (after the load).
    """
    spark = files.sparkSession
    table.ensure(spark)
    day_files = ingest.landing_only(files).where(ingest.day_of("path") == F.lit(str(day)).cast("date"))
    parsed = materialize_once(ingest.parse_landing(day_files))
    at = at or ingest.now_utc()
    rejected = ingest.quarantine_files(parsed, ingest.quarantine_table(table), f"day-{day}-{at.isoformat()}", at)
    inserted = ingest.load_messages(ingest.landing_elements(parsed), table, at=at, index=index)
    report = ingest.load_report(parsed, inserted_rows=inserted)
    report = materialize_once(report, "load-report")
    for r in report.groupBy("status").agg(F.count("*").alias("files"), F.sum("offered").alias("offered"),
                                          F.sum("inserted").alias("inserted")).collect():
        log.info("%s files %s, %s messages offered, %s inserted", r["files"], r["status"], r["offered"], r["inserted"])
    return {"inserted": inserted, "rejected": rejected, "report": report, "table": table.read(spark)}


def backfill_landing(files: DataFrame, table: ParquetTable, at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Load every landing day at once, with the daily load's validation and first-write-wins rule."""
    spark = files.sparkSession
    table.ensure(spark)
    parsed = materialize_once(ingest.parse_landing(files))
    at = at or ingest.now_utc()
    rejected = ingest.quarantine_files(parsed, ingest.quarantine_table(table), f"backfill-{at.isoformat()}", at)
    inserted = ingest.load_messages(ingest.landing_elements(parsed), table, at=at)
    return {"inserted": inserted, "rejected": rejected, "table": table.read(spark)}


def replay_daily_loads(files: DataFrame, table: ParquetTable, days: Iterable[dt.date]) -> DataFrame:
    """Load each day in ascending order, committing a day before the next one starts.

    What the daily loads would insert is fixed by the landing files alone: a
    new id takes its offer from the earliest day, then the lowest (file_path,
    position). So the landing files are validated and merged against the
    stored table once, and the rows are then appended one day at a time in
    date order; each day's commit holds exactly that day's inserts, and a
    stop after any day leaves the table as the daily schedule would have. A
    day without files loads nothing. Returns the final table.
    """
    spark = files.sparkSession
    table.ensure(spark)
    days = sorted(set(days))
    elements = ingest.landing_elements(ingest.parse_landing(files)).where(F.col("day").isin(days))
    order = ("day", "file_path", "pos")
    winners = ingest.first_per_key(ingest.allowed(elements, table), order=order, keep=ingest.PAYLOAD + order)
    fresh = materialize_once(anti_join_small(winners, table.read(spark), ["id"]), "replay")
    per_day = {r["day"]: r["n"] for r in fresh.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    columns = [c for c in ingest.RAW_COLUMNS if c != "loaded_at"]
    for day in days:
        if not per_day.get(day):
            log.info("day %s: nothing new to load", day)
            continue
        rows = fresh.where(F.col("day") == F.lit(day)).select(*columns)
        table.append(rows.withColumn("loaded_at", F.lit(ingest.now_utc()).cast("timestamp")))
    return table.read(spark)


def scrape_day(exports: DataFrame, channels: DataFrame, landing_root: str, day: str,
               folder: str = "landing/scrape/telegram_messages", n: int = 1500,
               blocked: DataFrame | None = None) -> DataFrame:
    """The daily scrape: write one landing file per active channel for ``day``; returns the documents.

    Files go to ``<landing_root>/<folder>/<day>/<channel>.json``, replacing a
    file already written for that day and channel. The number of messages
    and how many the cap keeps are logged. ``blocked`` channels are not scraped.
    """
    exports = registry.without_blocked(exports, blocked, F.col("channel"), F.col("chat")["id"])
    channels = registry.without_blocked(channels, blocked, F.col("channel"), F.col("chat_id"))
    totals = scrape.channel_totals(exports, channels, n).agg(F.count("*"), F.sum("total"), F.sum("kept")).first()
    log.info("%s channels: %s messages, %s kept", *totals)
    docs = materialize_once(scrape.scrape_documents(exports, channels, folder, day, n), "scrape")
    write_files(docs, landing_root)
    return docs


def export_day(exports: DataFrame, landing_root: str, day: str,
               folder: str = "landing/export/telegram_messages") -> DataFrame:
    """Write one landing file per exported channel for ``day``, in place of all files of an earlier export.

    Each export goes to a folder of its own under ``<landing_root>/exports``; the day's current one is
    the last that was completed, and the only one that ``read_landing_files`` reads. Returns the documents.
    """
    spark = exports.sparkSession
    docs = materialize_once(scrape.export_documents(exports, folder, day), "export")
    target = f"{landing_root.rstrip('/')}/exports/{day}-{uuid.uuid4().hex[:12]}"
    write_files(docs, target)
    export_versions(landing_root).publish(spark, day, target)
    return docs


def current_export(spark: SparkSession, landing_root: str, day: str) -> DataFrame:
    """The landing files of the day's last complete export."""
    target = export_versions(landing_root).current(spark, day)
    if target is None:
        raise LookupError(f"no export of {day}")
    return read_landing_files(spark, target, base=target)


def rekey_messages(raw: DataFrame, files: DataFrame, detections: DataFrame, warehouse: str) -> DataFrame:
    """Move the raw messages to the key (channel, id) and add those that another channel's id kept out.

    The first run copies every stored message and its detections, which gain the message's channel, to a new
    folder that counts once both are complete: after a stopped run the next one copies again. Every run adds the
    messages of valid landing files that are missing, so a second one adds nothing. Invalid files are
    quarantined, and channels taken down in ``warehouse`` are left out. ``restored`` is true for an added message
    whose id ``raw`` holds for another channel. Returns the messages with their number of ``detections``.
    """
    spark, warehouse = raw.sparkSession, warehouse.rstrip("/")
    versions, place = Versions(f"{warehouse}/current_tables"), ParquetTable(f"{warehouse}/keyed", schemas.KEYED_MESSAGES)
    parsed = materialize_once(ingest.parse_landing(files), "parsed")
    ingest.quarantine_files(parsed, ingest.quarantine_table(place), f"rekey-{uuid.uuid4().hex[:12]}")
    current = versions.current(spark, "keyed")
    target = current or f"{warehouse}/keyed-{uuid.uuid4().hex[:12]}"
    messages = ParquetTable(f"{target}/messages", schemas.KEYED_MESSAGES, cluster_by=("channel", "id"))
    keyed = ParquetTable(f"{target}/detections", schemas.KEYED_DETECTIONS, cluster_by=("channel", "message_id"))
    offered = ingest.allowed(ingest.landing_elements(parsed), place)
    new = materialize_once(ingest.new_messages(offered, messages.read(spark) if current else raw, key=ingest.MESSAGE_KEY_PER_CHANNEL), "unkeyed")
    taken = semi_join_small(raw.select("id"), new.select("id"), ["id"]).distinct().withColumn("restored", F.lit(True))
    new = new.join(taken, "id", "left").withColumn("restored", F.coalesce("restored", F.lit(False))).withColumn(
        "loaded_at", F.lit(ingest.now_utc()).cast("timestamp"))
    if current:
        messages.append(new)
    else:
        owners = raw.select(F.col("id").alias("message_id"), "channel")
        keyed.append(detections.join(owners, "message_id", "left"))
        messages.append(raw.withColumn("restored", F.lit(False)).unionByName(new))
        versions.publish(spark, "keyed", target)
    counts = keyed.read(spark).groupBy("channel", F.col("message_id").alias("id")).agg(F.count("*").alias("detections"))
    return messages.read(spark).join(counts, ["channel", "id"], "left").withColumn(
        "detections", F.coalesce("detections", F.lit(0)).cast("long"))


def rescan_images(raw: DataFrame, detections: DataFrame, images: DataFrame, labels: DataFrame,
                  model_factory: Callable[[], Detector], warehouse: str, photo_base: str | None = None) -> DataFrame:
    """Scan all photos again and publish the new detection table, once it is complete; returns it.

    With ``photo_base`` the photos are opened by path under that folder, else ``images`` holds their bytes.
    """
    table = enrich.rescan_images(raw, detections, images, labels, model_factory, photo_base=photo_base)
    target = f"{warehouse.rstrip('/')}/detections-{uuid.uuid4().hex[:12]}"
    written = _write(table, target)
    Versions(f"{warehouse.rstrip('/')}/current_tables").publish(raw.sparkSession, "image_detections", target)
    return written


ERASED = "table_name string, removed long, kept long"


def erase_channel(tables: dict[str, DataFrame], name: str, target: str) -> DataFrame:
    """Write tables without a channel to the new warehouse folder ``target``, and block it there for good.

    ``tables`` holds channels, raw_messages and any of message_exports, landing_files, image_files,
    image_detections and the blocked_channels of earlier takedowns. The name is compared ignoring ASCII case;
    messages also go by the chat ids that the registry has for it, landing files by a name starting with it and
    a full stop, photos by their folder, detections by their message. Every load into the raw messages of
    ``target`` reads ``<target>/blocked_channels`` and leaves those channels out. Returns the rows removed and
    kept per table.
    """
    spark = tables["channels"].sparkSession
    target = target.rstrip("/")
    entries = registry.blocked_entries(tables["channels"], name)
    if "blocked_channels" in tables:
        entries = entries.unionByName(tables["blocked_channels"]).distinct()
    blocked = _write(entries, f"{target}/blocked_channels")
    wanted = ascii_lower(F.lit(name))
    file_name = ascii_lower(F.regexp_extract("path", r"([^/]*)$", 1))
    raw = registry.mark_blocked(tables["raw_messages"], blocked, F.col("channel"), F.col("chat_id"))
    gone = raw.where("_blocked").select(F.col("id").alias("message_id")).distinct().withColumn("_hit", F.lit(True))
    marked = {
        "channels": lambda t: registry.mark_blocked(t, blocked, F.col("channel")),
        "message_exports": lambda t: registry.mark_blocked(t, blocked, F.col("channel"), F.col("chat")["id"]),
        "landing_files": lambda t: t.withColumn("_blocked", F.startswith(file_name, F.concat(wanted, F.lit(".")))),
        "raw_messages": lambda t: raw,
        "image_files": lambda t: t.withColumn("_blocked", ascii_lower(F.regexp_extract("path", r"([^/]+)/[^/]*$", 1)) == wanted),
        "image_detections": lambda t: t.join(broadcast_if_small(gone), "message_id", "left").withColumn("_blocked", F.col("_hit").isNotNull()),
    }
    counts = []
    for table, mark in marked.items():
        if table not in tables:
            continue
        seen = Observation()
        out = F.coalesce("_blocked", F.lit(False))
        rows = mark(tables[table]).observe(seen, F.count("*").alias("rows"), F.count_if(out).alias("removed"))
        rows.where(~out).select(*tables[table].columns).write.parquet(f"{target}/{table}")
        removed = int(seen.get.get("removed") or 0)
        counts.append((table, removed, int(seen.get.get("rows") or 0) - removed))
    return spark.createDataFrame(counts, ERASED)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_star_schema(raw: DataFrame, detections: DataFrame, warehouse: str,
                      at: dt.datetime | None = None) -> dict:
    """Rebuild the four marts from the raw tables, check them, and publish only when all checks pass.

    Every build writes a new folder ``<warehouse>/builds/<build_id>/<table>``;
    publishing appends the build id to ``<warehouse>/published``, and readers
    take the latest published build. An unpublished build is never read, so a
    failed check leaves the previous marts in place. Facts are always rebuilt
    together with the dimensions whose keys they carry.
    """
    spark = raw.sparkSession
    at = at or ingest.now_utc()
    build_id = f"{at.strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:8]}"
    base = f"{warehouse.rstrip('/')}/builds/{build_id}"
    stg = staging.stg_messages(raw)
    dim_channels = _write(marts.dim_channels(stg, at), f"{base}/dim_channels")
    dim_dates = _write(marts.dim_dates(stg, at), f"{base}/dim_dates")
    fct_messages = _write(marts.fct_messages(stg, dim_channels, at), f"{base}/fct_messages")
    fct_detections = _write(marts.fct_image_detections(detections, fct_messages, at), f"{base}/fct_image_detections")
    written = dict(zip(MART_NAMES, (dim_channels, dim_dates, fct_messages, fct_detections)))
    totals = quality.quality_report(stg, dim_channels, dim_dates, fct_messages, fct_detections).collect()
    report = spark.createDataFrame(totals, quality.REPORT_SCHEMA)
    failed = quality.failed_checks(report)
    if failed:
        log.warning("build %s not published: %d checks failed", build_id, len(failed))
    else:
        publish(spark, warehouse, build_id)
    counts = None
    for name, df in written.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return {"build_id": build_id, "counts": counts, "report": report, "published": not failed,
            "tables": written}


PUBLISHED = T.StructType([T.StructField("build_id", T.StringType()), T.StructField("published_at", T.TimestampType())])


def publish(spark: SparkSession, warehouse: str, build_id: str) -> None:
    """Record a build as published (append-only log)."""
    row = spark.createDataFrame([(build_id, ingest.now_utc())], PUBLISHED)
    row.write.mode("append").parquet(f"{warehouse.rstrip('/')}/published")


def published_mart(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """A mart of the latest published build."""
    log_df = spark.read.schema(PUBLISHED).parquet(f"{warehouse.rstrip('/')}/published")
    latest = log_df.orderBy(F.col("published_at").desc(), F.col("build_id").desc()).first()
    if latest is None:
        raise LookupError("no published build")
    return spark.read.parquet(f"{warehouse.rstrip('/')}/builds/{latest['build_id']}/{name}")


STEPS = T.StructType([
    T.StructField("step", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("detail", T.StringType()),
])


class Steps:
    """Steps of a run, one after the other; after a failure the later ones are not started."""

    def __init__(self) -> None:
        self.results: list[tuple] = []

    def run(self, name: str, fn: Callable[[], tuple[int | None, str | None]]) -> None:
        """Run ``fn``, which returns rows and a detail, unless an earlier step failed."""
        if any(status == "failed" for _, status, _, _ in self.results):
            return
        try:
            self.results.append((name, "ok", *fn()))
        except Exception as exc:
            log.exception("run stopped at %s", name)
            self.results.append((name, "failed", None, f"{type(exc).__name__}: {exc}"))


@dataclass(frozen=True)
class Warehouse:
    """What the daily runs share: the two growing tables, the photos, their detector and the marts' folder.

    ``index`` (of the raw ids) and ``queue`` (of pending media) let a run look only at what is new.
    """

    raw: ParquetTable
    detections: ParquetTable
    images: DataFrame
    labels: DataFrame
    model_factory: Callable[[], Detector]
    marts: str
    detector_cache: ParquetTable | None = None
    photo_base: str | None = None
    index: KeyIndex | None = None
    queue: MediaQueue | None = None

    def enrich(self) -> tuple[int, str]:
        """Scan pending photos. What became of each message, missing photos included, is kept under ``<marts>/enrichment``."""
        raw = self.raw.ensure(self.images.sparkSession).read(self.images.sparkSession)
        out = enrich.enrich_images(raw, self.detections, self.images, self.labels, self.model_factory,
                                   photo_base=self.photo_base, cache=self.detector_cache,
                                   pending=self.queue.update(self.images.sparkSession) if self.queue else None)
        report = f"{self.marts.rstrip('/')}/enrichment/{uuid.uuid4().hex[:12]}"
        missing = _write(out["report"], report).where(F.col("status") == enrich.STATUS_MISSING).count()
        return out["inserted"].count(), f"{missing} messages without a photo, listed in {report}"

    def load(self, files: DataFrame, day: dt.date | str) -> tuple[int, str]:
        """Load one day's landing files."""
        out = load_landing_day(files, self.raw, day, index=self.index)
        return out["inserted"].count(), f"{out['rejected'].count()} files rejected"

    def build_and_check(self, steps: Steps) -> None:
        """Rebuild the marts, then report their checks."""
        spark, built = self.images.sparkSession, {}

        def build():
            built.update(build_star_schema(self.raw.read(spark), self.detections.read(spark), self.marts))
            return int(built["counts"].agg(F.sum("rows")).first()[0] or 0), f"build {built['build_id']}"

        def check():
            quality.assert_passed(built["report"])
            return 24, "all checks passed"

        steps.run("build_star_schema", build)
        steps.run("quality_checks", check)


def run_daily(files: DataFrame, raw_table: ParquetTable, detection_table: ParquetTable, images: DataFrame,
              labels: DataFrame, model_factory: Callable[[], Detector], warehouse: str,
              day: dt.date | str, detector_cache: ParquetTable | None = None,
              photo_base: str | None = None) -> DataFrame:
    """The daily run: enrich pending images, load the day, rebuild the marts, run the 24 checks.

    Steps run in this order and the run stops at the first failure. Enrichment
    comes first so that the detection fact of this run sees this run's
    detections. Returns one row per step attempted: step, status, rows, detail.
    """
    return run_steps(Warehouse(raw_table, detection_table, images, labels, model_factory, warehouse, detector_cache, photo_base), files, day)


def run_steps(store: Warehouse, files: DataFrame, day: dt.date | str) -> DataFrame:
    """The steps of ``run_daily`` in a warehouse, which may keep an index and a queue."""
    steps = Steps()
    steps.run("enrich_images", store.enrich)
    steps.run("load_landing_day", lambda: store.load(files, day))
    store.build_and_check(steps)
    return files.sparkSession.createDataFrame(steps.results, STEPS)


def scrape_and_refresh(exports: DataFrame, channels: DataFrame, landing_root: str, day: str, store: Warehouse,
                       folder: str = "data/raw/telegram_messages") -> DataFrame:
    """The full daily run: scrape, load what landed, scan new photos, rebuild the marts, run the 24 checks.

    Channels taken down in the warehouse are not scraped.
    The load opens the files that the scrape wrote, ``<landing_root>/<folder>/<day>/<channel>.json``.
    Returns one row per step attempted, as ``run_daily`` does.
    """
    spark, steps, landed = exports.sparkSession, Steps(), []

    def scrape_files():
        landed.append(scrape_day(exports, channels, landing_root, day, folder, blocked=registry.block_list(spark, store.raw)))
        return landed[0].count(), None

    def load():
        content = F.col("content").cast("string")
        files = read_files(landed[0], landing_root).select(
            "path", F.current_timestamp().alias("modified_at"), F.octet_length(content).cast("long").alias("length"), content.alias("content"))
        with conf_scope(spark, ARROW_BATCH, FILE_BATCH_ROWS):
            return store.load(files, day)

    steps.run("scrape_day", scrape_files)
    steps.run("load_landing_day", load)
    steps.run("enrich_images", store.enrich)
    store.build_and_check(steps)
    return spark.createDataFrame(steps.results, STEPS)
