"""Ready-made queries over a folder of warehouse tables.

Each function takes a SparkSession and the folder holding the tables as
``<name>.parquet`` (raw_messages, image_detections, landing_files,
image_files, message_exports, channels, class_labels) and returns a
DataFrame. Jobs that write (loads, enrichment, builds) write into a new
folder under the session's checkpoint root and treat the given tables as
read-only starting contents, layering their appends on top.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import schemas, session
from chanlake.functions import calendar as cal
from chanlake.functions import text as txt
from chanlake.operators import adverts, enrich, history, ingest, letter_index, marts, posts, quality, registry, reports, staging, totals, word_index
from chanlake.operators.detector import ByteSignatureDetector
from chanlake.operators.media_queue import MediaQueue
from chanlake.plans import jobs
from chanlake.plans.star import refresh_star_schema as refresh_star
from chanlake.session import materialize_once
from chanlake.sources.images import is_image_path
from chanlake.sources.images import scan_images as _scan_images
from chanlake.sources.tables import ParquetTable, read_parquet

TABLES = {
    "raw_messages": schemas.RAW_MESSAGES,
    "image_detections": schemas.IMAGE_DETECTIONS,
    "landing_files": schemas.LANDING_FILES,
    "image_files": schemas.IMAGE_FILES,
    "message_exports": schemas.MESSAGE_EXPORTS,
    "channels": schemas.CHANNELS,
    "class_labels": schemas.CLASS_LABELS,
}

DEFAULT_CHANNEL = "MegaPharmaDeals"
DEFAULT_LOAD_DAY = "2025-12-15"
SCRAPE_DAY = "2026-01-01"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the folder with its fixed schema."""
    session.prepare(spark)
    return read_parquet(spark, f"{root.rstrip('/')}/{name}.parquet", TABLES[name])


CLUSTER_BY = {"raw_messages": ("channel", "date"), "image_detections": ("message_id",)}


def seeded(spark: SparkSession, root: str, name: str, run: str) -> ParquetTable:
    """A writable table in a new run folder whose starting rows are the folder's table."""
    return ParquetTable(path=f"{session.run_folder(spark, run)}/{name}", schema=TABLES[name],
                        seeds=(f"{root.rstrip('/')}/{name}.parquet",),
                        cluster_by=CLUSTER_BY.get(name, ())).ensure(spark)


def _stg(spark, root):
    return staging.stg_messages(table(spark, root, "raw_messages"))


# --- staging and scalar columns -------------------------------------------------

def build_staging(spark: SparkSession, root: str) -> DataFrame:
    """The staging view over the raw table (registered as ``stg_messages``)."""
    return staging.publish_staging(table(spark, root, "raw_messages"))


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return staging.clean_text(table(spark, root, "raw_messages"))


def text_flags(spark: SparkSession, root: str) -> DataFrame:
    return staging.text_flags(table(spark, root, "raw_messages"))


def drop_empty_messages(spark: SparkSession, root: str) -> DataFrame:
    return staging.drop_empty_messages(table(spark, root, "raw_messages")).select("id")


def keyword_match(spark: SparkSession, root: str, query: str = "cr_me") -> DataFrame:
    raw = table(spark, root, "raw_messages")
    return raw.select("id", txt.keyword_match("message", query).alias("matched"))


def calendar_parts(spark: SparkSession, root: str) -> DataFrame:
    raw = table(spark, root, "raw_messages")
    d = cal.utc_date("date")
    parts = cal.calendar_parts(d)
    return raw.select("id", d.alias("date_id"), *[parts[k].alias(k) for k in
                                                  ("year", "month", "day", "yyyymmdd", "day_of_week")])


def calendar_names(spark: SparkSession, root: str) -> DataFrame:
    raw = table(spark, root, "raw_messages")
    names = cal.calendar_names(cal.utc_date("date"))
    return raw.select("id", names["day_name"].alias("day_name"), names["month_name"].alias("month_name"))


def period_starts(spark: SparkSession, root: str) -> DataFrame:
    raw = table(spark, root, "raw_messages")
    starts = cal.period_starts(cal.utc_date("date"))
    return raw.select("id", *[starts[k].alias(k) for k in ("week_start", "month_start", "quarter_start", "year_start")])


def photo_stamp(spark: SparkSession, root: str) -> DataFrame:
    raw = table(spark, root, "raw_messages")
    return raw.select("id", cal.photo_stamp("date").alias("stamp"))


# --- star schema -----------------------------------------------------------------

def dim_channels(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_channels(_stg(spark, root))


def date_spine(spark: SparkSession, root: str) -> DataFrame:
    return marts.date_spine(_stg(spark, root))


def dim_dates(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_dates(_stg(spark, root))


def fct_messages(spark: SparkSession, root: str) -> DataFrame:
    stg = _stg(spark, root)
    at = ingest.now_utc()
    return marts.fct_messages(stg, marts.dim_channels(stg, at), at)


def fct_image_detections(spark: SparkSession, root: str) -> DataFrame:
    stg = _stg(spark, root)
    at = ingest.now_utc()
    fct = marts.fct_messages(stg, marts.dim_channels(stg, at), at)
    return marts.fct_image_detections(table(spark, root, "image_detections"), fct, at)


def build_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and write the four marts; one row per table with its row count."""
    out = jobs.build_star_schema(table(spark, root, "raw_messages"), table(spark, root, "image_detections"),
                                 session.run_folder(spark, "marts"))
    return out["counts"]


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All checks over staging and the marts, each written once before its several checks read it."""
    stg = session.materialize_once(_stg(spark, root), "staging")
    at = ingest.now_utc()
    dim_ch = session.materialize_once(marts.dim_channels(stg, at), "dim-channels")
    dim_d = session.materialize_once(marts.dim_dates(stg, at), "dim-dates")
    fct = session.materialize_once(marts.fct_messages(stg, dim_ch, at), "fct-messages")
    det = marts.fct_image_detections(table(spark, root, "image_detections"), fct, at)
    return quality.quality_report(stg, dim_ch, dim_d, fct, session.materialize_once(det, "fct-image-detections"))


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_stg(spark, root), ["id", "chat_id", "channel", "date"])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(marts.dim_channels(_stg(spark, root)), "chat_id")


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    stg = _stg(spark, root)
    dets = table(spark, root, "image_detections")
    bad = quality.check_relationship(dets, "message_id", stg.select(F.col("id").alias("message_id")), "message_id")
    return bad.select("message_id", "object_class", "confidence")


def check_text_or_media(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_text_or_media(table(spark, root, "raw_messages")).select("id", "channel")


# --- reports -----------------------------------------------------------------------

def top_products(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    return reports.top_products(table(spark, root, "image_detections"), limit)


def top_products_approx(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_approx(table(spark, root, "image_detections"))


def top_products_per_channel(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_per_channel(table(spark, root, "image_detections"), table(spark, root, "raw_messages"))


def product_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_trend_daily(table(spark, root, "image_detections"), table(spark, root, "raw_messages"))


def channel_activity(spark: SparkSession, root: str, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    return reports.channel_activity(table(spark, root, "raw_messages"), channel)


def channel_activity_by_timestamp(spark: SparkSession, root: str, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    return reports.channel_activity(table(spark, root, "raw_messages"), channel, grain="timestamp")


def channel_activity_all(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_activity_all(table(spark, root, "raw_messages"))


def weekly_channel_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.weekly_channel_activity(table(spark, root, "raw_messages"))


def search_messages(spark: SparkSession, root: str, query: str = "vitamin", limit: int = 20) -> DataFrame:
    return reports.search_messages(table(spark, root, "raw_messages"), query, limit)


def search_messages_literal(spark: SparkSession, root: str, query: str = "% off_", limit: int = 100) -> DataFrame:
    return reports.search_messages(table(spark, root, "raw_messages"), query, limit, literal=True)


def detections_per_message(spark: SparkSession, root: str) -> DataFrame:
    return reports.detections_per_message(table(spark, root, "image_detections"))


def enrichment_coverage(spark: SparkSession, root: str) -> DataFrame:
    return reports.enrichment_coverage(table(spark, root, "raw_messages"), table(spark, root, "image_detections"))


def orphan_detections(spark: SparkSession, root: str) -> DataFrame:
    return reports.orphan_detections(table(spark, root, "image_detections"), table(spark, root, "raw_messages"))


def detection_confidence_by_class(spark: SparkSession, root: str) -> DataFrame:
    return reports.detection_confidence_by_class(table(spark, root, "image_detections"))


def channel_media_mix(spark: SparkSession, root: str) -> DataFrame:
    return reports.channel_media_mix(table(spark, root, "message_exports"))


def shared_images(spark: SparkSession, root: str) -> DataFrame:
    return reports.shared_images(table(spark, root, "raw_messages"))


# --- scrape output -------------------------------------------------------------------


def scrape_to_landing(spark: SparkSession, root: str, day: str = SCRAPE_DAY) -> DataFrame:
    """The day's scrape written as landing files under a new run folder; one row per file."""
    return jobs.scrape_day(table(spark, root, "message_exports"), table(spark, root, "channels"),
                           session.run_folder(spark, "scrape"), day)


def write_landing(spark: SparkSession, root: str, day: str = SCRAPE_DAY) -> DataFrame:
    """Every exported channel's messages written as one landing file each; one row per file."""
    return jobs.export_day(table(spark, root, "message_exports"), session.run_folder(spark, "export"), day)


# --- landing and loading ---------------------------------------------------------------

def _parsed(spark, root):
    return ingest.parse_landing(table(spark, root, "landing_files"))


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    return ingest.file_lineage(table(spark, root, "landing_files"))


def read_landing(spark: SparkSession, root: str, day: str = DEFAULT_LOAD_DAY) -> DataFrame:
    return ingest.read_landing(table(spark, root, "landing_files"), day)


def reject_bad_files(spark: SparkSession, root: str) -> DataFrame:
    return ingest.reject_bad_files(_parsed(spark, root))


def first_per_key(spark: SparkSession, root: str) -> DataFrame:
    winners = ingest.first_per_key(ingest.landing_elements(_parsed(spark, root)))
    return winners.select("id", "channel", "file_path", "pos", "offers")


def load_messages(spark: SparkSession, root: str) -> DataFrame:
    """Merge all valid landing elements into the raw table; the rows inserted."""
    target = seeded(spark, root, "raw_messages", "load")
    return ingest.load_messages(ingest.landing_elements(_parsed(spark, root)), target)


def load_landing_day(spark: SparkSession, root: str, day: str = DEFAULT_LOAD_DAY) -> DataFrame:
    """Load one day's landing files; the whole raw table after the load."""
    target = seeded(spark, root, "raw_messages", "load-day")
    return jobs.load_landing_day(table(spark, root, "landing_files"), target, day)["table"]


def backfill_landing(spark: SparkSession, root: str) -> DataFrame:
    """Load all landing days as one batch; the whole raw table after the load."""
    target = seeded(spark, root, "raw_messages", "backfill")
    return jobs.backfill_landing(table(spark, root, "landing_files"), target)["table"]


def replay_daily_loads(spark: SparkSession, root: str, first: str = "2025-11-10",
                       last: str = "2025-12-31") -> DataFrame:
    """Load each day from ``first`` to ``last`` in order; the final raw table."""
    target = seeded(spark, root, "raw_messages", "replay")
    lo, hi = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]
    return jobs.replay_daily_loads(table(spark, root, "landing_files"), target, days)


def load_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_report(_parsed(spark, root), table(spark, root, "raw_messages"))


def id_collision_report(spark: SparkSession, root: str) -> DataFrame:
    return ingest.id_collision_report(ingest.landing_elements(_parsed(spark, root)),
                                      table(spark, root, "raw_messages"))


def ignored_edits(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ignored_edits(ingest.landing_elements(_parsed(spark, root)), table(spark, root, "raw_messages"))


def missed_load_days(spark: SparkSession, root: str) -> DataFrame:
    return ingest.missed_load_days(table(spark, root, "raw_messages"))


def load_latency(spark: SparkSession, root: str) -> DataFrame:
    return ingest.load_latency(table(spark, root, "raw_messages"))


def registry_drift(spark: SparkSession, root: str) -> DataFrame:
    return reports.registry_drift(table(spark, root, "raw_messages"), table(spark, root, "channels"))


# --- enrichment -------------------------------------------------------------------------

def image_file_health(spark: SparkSession, root: str) -> DataFrame:
    return reports.image_file_health(table(spark, root, "image_files"))


def scan_images(spark: SparkSession, root: str) -> DataFrame:
    return _scan_images(table(spark, root, "image_files"))


def pending_media(spark: SparkSession, root: str) -> DataFrame:
    return enrich.pending_media(table(spark, root, "raw_messages"), table(spark, root, "image_detections"))


def _resolved(spark, root):
    pending = enrich.pending_media(table(spark, root, "raw_messages"), table(spark, root, "image_detections"))
    return enrich.resolve_images(pending, table(spark, root, "image_files"))


def resolve_images(spark: SparkSession, root: str) -> DataFrame:
    return _resolved(spark, root).select("message_id", "image_path", "status")


def missing_images(spark: SparkSession, root: str) -> DataFrame:
    return enrich.missing_images(_resolved(spark, root))


def _outputs(spark, root, resolved):
    photos = enrich.photos_to_scan(resolved, table(spark, root, "image_files"))
    return materialize_once(enrich.detect_objects(photos, ByteSignatureDetector))


def detect_objects(spark: SparkSession, root: str) -> DataFrame:
    """The stand-in detector over every distinct image file; one row per object found."""
    images = table(spark, root, "image_files")
    photos = images.where(is_image_path("path")).select("path", "content")
    outputs = enrich.detect_objects(photos, ByteSignatureDetector)
    return enrich.detected_objects(outputs, table(spark, root, "class_labels"))


def label_detections(spark: SparkSession, root: str) -> DataFrame:
    resolved = materialize_once(_resolved(spark, root))
    return enrich.label_detections(resolved, _outputs(spark, root, resolved), table(spark, root, "class_labels"))


def load_detections(spark: SparkSession, root: str) -> DataFrame:
    resolved = materialize_once(_resolved(spark, root))
    labelled = enrich.label_detections(resolved, _outputs(spark, root, resolved), table(spark, root, "class_labels"))
    return enrich.load_detections(labelled, seeded(spark, root, "image_detections", "detections"))


def enrich_report(spark: SparkSession, root: str) -> DataFrame:
    resolved = materialize_once(_resolved(spark, root))
    return enrich.enrich_report(resolved, _outputs(spark, root, resolved))


def enrich_images(spark: SparkSession, root: str) -> DataFrame:
    """The enrichment job with the stand-in detector; the detection table after the run."""
    out = enrich.enrich_images(table(spark, root, "raw_messages"), seeded(spark, root, "image_detections", "enrich"),
                               table(spark, root, "image_files"), table(spark, root, "class_labels"),
                               ByteSignatureDetector)
    return out["detections"]


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    """Totals of a backfill load report and an enrichment report over the folder, in one row."""
    resolved = materialize_once(_resolved(spark, root))
    enriched = enrich.enrich_report(resolved, _outputs(spark, root, resolved))
    return reports.run_counts(ingest.load_report(_parsed(spark, root), table(spark, root, "raw_messages")), enriched)


def run_daily(spark: SparkSession, root: str, day: str = DEFAULT_LOAD_DAY) -> DataFrame:
    """The daily run over the folder's tables with the stand-in detector; one row per step."""
    return jobs.run_daily(
        table(spark, root, "landing_files"), seeded(spark, root, "raw_messages", "daily"),
        seeded(spark, root, "image_detections", "daily"), table(spark, root, "image_files"),
        table(spark, root, "class_labels"), ByteSignatureDetector, session.run_folder(spark, "daily-marts"), day)


def rescan_images(spark: SparkSession, root: str) -> DataFrame:
    """Scan the photos of all media messages again; the detection table that replaces the given one."""
    return jobs.rescan_images(table(spark, root, "raw_messages"), table(spark, root, "image_detections"),
                              table(spark, root, "image_files"), table(spark, root, "class_labels"),
                              ByteSignatureDetector, session.run_folder(spark, "rescan"))


def scrape_and_refresh(spark: SparkSession, root: str, day: str = SCRAPE_DAY) -> DataFrame:
    """The full daily run, scrape first; the raw table after it, new messages marked.

    Failed quality checks are in the log and leave the messages as they are; any other failure is raised.
    """
    raw = seeded(spark, root, "raw_messages", "refresh")
    store = jobs.Warehouse(raw, seeded(spark, root, "image_detections", "refresh"), table(spark, root, "image_files"),
                           table(spark, root, "class_labels"), ByteSignatureDetector, session.run_folder(spark, "refresh-marts"))
    steps = jobs.scrape_and_refresh(table(spark, root, "message_exports"), table(spark, root, "channels"),
                                    session.run_folder(spark, "refresh-landing"), day, store)
    for step in steps.where("status = 'failed' and step <> 'quality_checks'").collect():
        raise RuntimeError(f"{step['step']}: {step['detail']}")
    columns = ("id", "date", "message", "channel", "file_path")
    return table(spark, root, "raw_messages").select(*columns, F.lit(False).alias("is_new")).unionByName(
        raw.appended(spark).select(*columns, F.lit(True).alias("is_new")))


# --- channels and adverts -----------------------------------------------------------------

def unify_channels(spark: SparkSession, root: str) -> DataFrame:
    return registry.unify_channels(table(spark, root, "channels"), table(spark, root, "raw_messages"))


def erase_channel(spark: SparkSession, root: str, channel: str = "vitacare_shop") -> DataFrame:
    """Write the folder's tables without one channel to a new run folder; rows removed and kept per table."""
    names = ("channels", "message_exports", "landing_files", "raw_messages", "image_files", "image_detections")
    return jobs.erase_channel({name: table(spark, root, name) for name in names}, channel, session.run_folder(spark, "erase"))


def compare_prices(spark: SparkSession, root: str) -> DataFrame:
    return adverts.compare_prices(table(spark, root, "raw_messages"))


def build_product_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return adverts.product_catalogue(table(spark, root, "raw_messages"))


def copied_adverts(spark: SparkSession, root: str) -> DataFrame:
    return adverts.copied_adverts(table(spark, root, "raw_messages"))


def build_search_index(spark: SparkSession, root: str) -> DataFrame:
    """Index the words of all messages in a new run folder; the whole index."""
    path = session.run_folder(spark, "word-index")
    word_index.update_index(table(spark, root, "raw_messages"), path)
    return word_index.read_index(spark, path)


def build_posts(spark: SparkSession, root: str) -> DataFrame:
    return posts.build_posts(table(spark, root, "raw_messages"), table(spark, root, "image_detections"))


def reconcile_with_source(spark: SparkSession, root: str) -> DataFrame:
    return posts.reconcile_with_source(table(spark, root, "raw_messages"), table(spark, root, "message_exports"))


def search_by_words(spark: SparkSession, root: str, query: str = "Syrup, VITAMIN", limit: int = 20) -> DataFrame:
    """The newest messages with all words of a query, through a word index in a new run folder."""
    return word_index.search_by_words(table(spark, root, "raw_messages"), session.run_folder(spark, "word-index"), query, limit)


def search_messages_indexed(spark: SparkSession, root: str, query: str = "vitamin", limit: int = 20) -> DataFrame:
    """The keyword search through an index of three-letter runs in a new run folder; equal to ``search_messages``."""
    index = letter_index.letter_index(seeded(spark, root, "raw_messages", "letters"), session.run_folder(spark, "letter-index"))
    index.update(spark)
    return letter_index.search_messages(spark, index, query, limit)


def activity_from_totals(spark: SparkSession, root: str, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """Messages per day of one channel, from totals in a new run folder; equal to ``channel_activity``."""
    kept = totals.activity_totals(seeded(spark, root, "raw_messages", "totals"), session.run_folder(spark, "activity-totals"))
    return totals.channel_activity(spark, kept, channel)


def products_from_totals(spark: SparkSession, root: str, limit: int = 10) -> DataFrame:
    """The most detected object classes, from totals in a new run folder; equal to ``top_products``."""
    kept = totals.product_totals(seeded(spark, root, "image_detections", "totals"), session.run_folder(spark, "product-totals"))
    return totals.top_products(spark, kept, limit)


def queue_pending_media(spark: SparkSession, root: str, day: str = DEFAULT_LOAD_DAY) -> DataFrame:
    """The kept work list of pending media, after a day's load brought new messages."""
    raw, detections = (seeded(spark, root, name, "queue") for name in ("raw_messages", "image_detections"))
    queue = MediaQueue(raw, detections, session.run_folder(spark, "media-queue"))
    queue.update(spark)
    jobs.load_landing_day(table(spark, root, "landing_files"), raw, day)
    return queue.update(spark)


def refresh_star_schema(spark: SparkSession, root: str, built: str = "2025-01-01") -> DataFrame:
    """The message fact after a first build from rows stored before ``built`` and a refresh with all later ones."""
    raw, detections = table(spark, root, "raw_messages"), table(spark, root, "image_detections")
    warehouse = session.run_folder(spark, "refresh-star")
    before = lambda stamp: F.coalesce(F.col(stamp) < F.lit(built).cast("timestamp"), F.lit(True))
    refresh_star(raw.where(before("loaded_at")), detections.where(before("detected_at")), warehouse)
    star = refresh_star(raw, detections, warehouse)["star"]
    counts = star.read("fct_image_detections").groupBy("message_id").agg(F.count("*").alias("detections"))
    return star.read("fct_messages").select("message_id", "channel_id", "date_id").join(counts, "message_id", "left").withColumn(
        "detections", F.coalesce("detections", F.lit(0)).cast("long"))


def message_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every message's text, written once."""
    elements = ingest.landing_elements(_parsed(spark, root))
    return materialize_once(history.message_history(table(spark, root, "raw_messages"), elements), "history")


def rekey_messages(spark: SparkSession, root: str) -> DataFrame:
    """The raw messages under the key (channel, id), with messages restored from the landing files."""
    rows = jobs.rekey_messages(table(spark, root, "raw_messages"), table(spark, root, "landing_files"),
                               table(spark, root, "image_detections"), session.run_folder(spark, "rekey"))
    return rows.select("channel", "id", "date", "message", "from_id", "chat_id", "media", "file_path", "restored", "detections")


# --- result SQL (DuckDB, over views named like the tables) -------------------------------
# Each constant states in plain SQL what the query of the same name returns;
# the tests compare the Spark result with it.

_UTC = "timezone('UTC', date)"

CLEAN_TEXT_SQL = "SELECT id, message AS message_text, coalesce(message, '') AS message_text_clean FROM raw_messages"

TEXT_FLAGS_SQL = """
SELECT id,
       lower(coalesce(message, '')) LIKE '%http%' AS has_url,
       coalesce(message, '') LIKE '%#%' AS has_hashtag,
       coalesce(message, '') LIKE '%@%' AS has_mention
FROM raw_messages
"""

DROP_EMPTY_MESSAGES_SQL = """
SELECT id FROM raw_messages WHERE coalesce(message, '') <> '' OR coalesce(media, false)
"""

BUILD_STAGING_SQL = """
SELECT id, date, message AS message_text, from_id, chat_id, media, channel, file_path, loaded_at,
       coalesce(message, '') AS message_text_clean,
       lower(coalesce(message, '')) LIKE '%http%' AS has_url,
       coalesce(message, '') LIKE '%#%' AS has_hashtag,
       coalesce(message, '') LIKE '%@%' AS has_mention
FROM raw_messages WHERE coalesce(message, '') <> '' OR coalesce(media, false)
"""

KEYWORD_MATCH_SQL = "SELECT id, coalesce(lower(message) LIKE '%cr_me%', false) AS matched FROM raw_messages"

CALENDAR_PARTS_SQL = f"""
SELECT id, CAST({_UTC} AS DATE) AS date_id,
       CAST(year({_UTC}) AS INTEGER) AS year, CAST(month({_UTC}) AS INTEGER) AS month,
       CAST(day({_UTC}) AS INTEGER) AS day,
       CAST(strftime({_UTC}, '%Y%m%d') AS INTEGER) AS yyyymmdd,
       CAST(dayofweek({_UTC}) AS INTEGER) AS day_of_week
FROM raw_messages
"""

CALENDAR_NAMES_SQL = f"""
SELECT id, rpad(strftime({_UTC}, '%A'), 9, ' ') AS day_name, rpad(strftime({_UTC}, '%B'), 9, ' ') AS month_name
FROM raw_messages
"""

PERIOD_STARTS_SQL = f"""
SELECT id,
       CAST(date_trunc('week', CAST({_UTC} AS DATE)) AS DATE) AS week_start,
       CAST(date_trunc('month', CAST({_UTC} AS DATE)) AS DATE) AS month_start,
       CAST(date_trunc('quarter', CAST({_UTC} AS DATE)) AS DATE) AS quarter_start,
       CAST(date_trunc('year', CAST({_UTC} AS DATE)) AS DATE) AS year_start
FROM raw_messages
"""

PHOTO_STAMP_SQL = f"SELECT id, strftime({_UTC}, '%Y-%m-%d_%H-%M-%S') AS stamp FROM raw_messages"

DATE_SPINE_SQL = f"""
WITH stg AS (SELECT * FROM raw_messages WHERE coalesce(message, '') <> '' OR coalesce(media, false)),
     b AS (SELECT min(CAST({_UTC} AS DATE)) AS lo, max(CAST({_UTC} AS DATE)) AS hi FROM stg)
SELECT CAST(d AS DATE) AS date_id FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) AS t(d)
WHERE b.lo IS NOT NULL
"""

CHECK_NOT_NULL_SQL = """
WITH stg AS (SELECT * FROM raw_messages WHERE coalesce(message, '') <> '' OR coalesce(media, false))
SELECT id, 'id' AS column_name FROM stg WHERE id IS NULL
UNION ALL SELECT id, 'chat_id' FROM stg WHERE chat_id IS NULL
UNION ALL SELECT id, 'channel' FROM stg WHERE channel IS NULL
UNION ALL SELECT id, 'date' FROM stg WHERE date IS NULL
"""

CHECK_UNIQUE_SQL = """
WITH stg AS (SELECT * FROM raw_messages WHERE coalesce(message, '') <> '' OR coalesce(media, false)),
     dim AS (SELECT DISTINCT channel, chat_id FROM stg)
SELECT chat_id, count(*) AS occurrences FROM dim WHERE chat_id IS NOT NULL GROUP BY chat_id HAVING count(*) > 1
"""

CHECK_RELATIONSHIP_SQL = """
WITH stg AS (SELECT id FROM raw_messages WHERE coalesce(message, '') <> '' OR coalesce(media, false))
SELECT message_id, object_class, confidence FROM image_detections d
WHERE message_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg WHERE stg.id = d.message_id)
"""

CHECK_TEXT_OR_MEDIA_SQL = """
SELECT id, channel FROM raw_messages WHERE coalesce(message, '') = '' AND media IS NOT DISTINCT FROM false
"""

TOP_PRODUCTS_SQL = """
SELECT object_class AS product, count(*) AS mentions FROM image_detections
GROUP BY object_class ORDER BY mentions DESC, product LIMIT 10
"""

TOP_PRODUCTS_PER_CHANNEL_SQL = """
WITH c AS (
  SELECT m.channel, d.object_class AS product, count(*) AS mentions
  FROM image_detections d JOIN raw_messages m ON d.message_id = m.id GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY channel ORDER BY mentions DESC, product) AS INTEGER) AS rank FROM c)
SELECT channel, product, mentions, rank FROM r WHERE rank <= 3
"""

PRODUCT_TREND_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', m.date) AS DATE) AS day, d.object_class AS product, count(*) AS mentions
FROM image_detections d JOIN raw_messages m ON d.message_id = m.id
WHERE m.date IS NOT NULL GROUP BY 1, 2
"""

CHANNEL_ACTIVITY_SQL = f"""
SELECT date_trunc('day', {_UTC}) AS date, count(*) AS messages FROM raw_messages
WHERE channel = 'MegaPharmaDeals' GROUP BY 1 ORDER BY 1 NULLS LAST
"""

CHANNEL_ACTIVITY_BY_TIMESTAMP_SQL = f"""
SELECT date_trunc('day', {_UTC}) AS date, count(*) AS messages FROM raw_messages
WHERE channel = 'MegaPharmaDeals' GROUP BY raw_messages.date ORDER BY 1 NULLS LAST
"""

CHANNEL_ACTIVITY_ALL_SQL = f"""
SELECT channel, date_trunc('day', {_UTC}) AS date, count(*) AS messages FROM raw_messages GROUP BY 1, 2
"""

WEEKLY_CHANNEL_ACTIVITY_SQL = f"""
SELECT channel, CAST(date_trunc('week', CAST({_UTC} AS DATE)) AS DATE) AS week_start, count(*) AS messages
FROM raw_messages
WHERE (coalesce(message, '') <> '' OR coalesce(media, false)) AND date IS NOT NULL
GROUP BY 1, 2
"""

SEARCH_MESSAGES_SQL = """
SELECT id AS message_id, channel, message AS text, date FROM raw_messages
WHERE lower(message) LIKE '%vitamin%' ORDER BY date DESC NULLS FIRST, id DESC LIMIT 20
"""

SEARCH_MESSAGES_LITERAL_SQL = """
SELECT id AS message_id, channel, message AS text, date FROM raw_messages
WHERE contains(lower(message), lower('% off_')) ORDER BY date DESC NULLS FIRST, id DESC LIMIT 100
"""

DETECTIONS_PER_MESSAGE_SQL = """
SELECT message_id, count(*) AS detections, count(DISTINCT object_class) AS classes
FROM image_detections GROUP BY message_id
"""

ENRICHMENT_COVERAGE_SQL = """
SELECT channel, count(*) AS media_messages,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM image_detections d WHERE d.message_id = m.id)) AS detected,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM image_detections d WHERE d.message_id = m.id)) AS pending
FROM raw_messages m WHERE media IS TRUE GROUP BY channel
"""

ORPHAN_DETECTIONS_SQL = """
SELECT message_id, object_class, confidence, detected_at FROM image_detections d
WHERE NOT EXISTS (SELECT 1 FROM raw_messages m WHERE m.id = d.message_id)
"""

SHARED_IMAGES_SQL = f"""
SELECT channel, strftime({_UTC}, '%Y-%m-%d_%H-%M-%S') AS stamp, list(id ORDER BY id) AS message_ids
FROM raw_messages WHERE media IS TRUE AND date IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2
"""

PENDING_MEDIA_SQL = f"""
SELECT id AS message_id, channel, strftime({_UTC}, '%Y-%m-%d_%H-%M-%S') AS ts, file_path
FROM raw_messages m
WHERE media IS TRUE AND NOT EXISTS (SELECT 1 FROM image_detections d WHERE d.message_id = m.id)
"""

_RESOLVED_SQL = f"""
WITH p AS ({PENDING_MEDIA_SQL}),
named AS (
  SELECT p.message_id, min(i.path) AS path FROM p JOIN image_files i
    ON ends_with(i.path, '/' || p.channel || '/photo_' || p.ts || '.jpg')
  GROUP BY p.message_id),
r AS (
  SELECT p.message_id, p.channel, coalesce(direct.path, named.path) AS image_path
  FROM p LEFT JOIN image_files direct ON direct.path = p.file_path
         LEFT JOIN named ON named.message_id = p.message_id)
"""

RESOLVE_IMAGES_SQL = _RESOLVED_SQL + """
SELECT message_id, image_path, CASE WHEN image_path IS NULL THEN 'missing' ELSE 'found' END AS status FROM r
"""

MISSING_IMAGES_SQL = _RESOLVED_SQL + """
SELECT channel, count(*) AS missing FROM r WHERE image_path IS NULL GROUP BY channel
"""

SCAN_IMAGES_SQL = """
SELECT path, length FROM image_files
WHERE regexp_matches(lower(path), '\\.(jpg|jpeg|png|webp|bmp|tif|tiff)$')
"""

FILE_LINEAGE_SQL = """
SELECT path,
       CASE WHEN regexp_matches(regexp_extract(path, '([^/]*)/[^/]*$', 1), '^\\d{4}-\\d{2}-\\d{2}$')
            THEN CAST(try_strptime(regexp_extract(path, '([^/]*)/[^/]*$', 1), '%Y-%m-%d') AS DATE) END AS day,
       regexp_extract(path, '([^/]*)\\.json$', 1) AS channel
FROM landing_files WHERE ends_with(path, '.json')
"""

MISSED_LOAD_DAYS_SQL = """
WITH loaded AS (
  SELECT DISTINCT regexp_extract(file_path, '^(.*)/(\\d{4}-\\d{2}-\\d{2})/[^/]+$', 1) AS root,
         CAST(try_strptime(regexp_extract(file_path, '^(.*)/(\\d{4}-\\d{2}-\\d{2})/[^/]+$', 2), '%Y-%m-%d') AS DATE) AS day
  FROM raw_messages WHERE regexp_matches(file_path, '^(.*)/(\\d{4}-\\d{2}-\\d{2})/[^/]+$')),
spans AS (SELECT root, min(day) AS lo, max(day) AS hi FROM loaded WHERE day IS NOT NULL GROUP BY root),
every AS (SELECT root, CAST(d AS DATE) AS day FROM spans, generate_series(lo, hi, INTERVAL 1 DAY) AS t(d))
SELECT root, day FROM every e WHERE NOT EXISTS (SELECT 1 FROM loaded l WHERE l.root = e.root AND l.day = e.day)
"""

LATEST_PER_CHANNEL_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM message_exports),
f AS (SELECT channel, id, date, message, from_id.user_id AS from_id, chat.id AS chat_id, media IS NOT NULL AS media
      FROM e WHERE channel IN (SELECT channel FROM channels WHERE active)),
r AS (SELECT *, row_number() OVER (PARTITION BY channel ORDER BY date DESC NULLS LAST, id DESC) AS rn FROM f)
SELECT channel, id, date, message, from_id, chat_id, media FROM r WHERE rn <= 1500
"""

CHANNEL_TOTALS_SQL = """
WITH e AS (SELECT DISTINCT * FROM message_exports),
t AS (SELECT channel, count(*) AS total FROM e GROUP BY channel),
c AS (SELECT DISTINCT channel FROM channels WHERE active)
SELECT c.channel, coalesce(t.total, 0) AS total, least(coalesce(t.total, 0), 1500) AS kept
FROM c LEFT JOIN t ON t.channel = c.channel
"""

NORMALIZE_MESSAGES_SQL = f"""
SELECT id,
       CASE WHEN date IS NULL THEN NULL ELSE
         strftime({_UTC}, '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN epoch_us(date) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(date) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
         || '+00:00' END AS date,
       message, from_id.user_id AS from_id, chat.id AS chat_id, media IS NOT NULL AS media, channel
FROM message_exports
"""

CHANNEL_MEDIA_MIX_SQL = f"""
SELECT channel, CAST(date_trunc('month', CAST({_UTC} AS DATE)) AS DATE) AS month,
       coalesce(media.kind, 'none') AS kind, count(*) AS messages
FROM (SELECT DISTINCT * FROM message_exports) GROUP BY 1, 2, 3
"""

BUILD_POSTS_SQL = """
WITH o AS (SELECT message_id, list(DISTINCT object_class) AS objects FROM image_detections GROUP BY message_id)
SELECT min(id) AS post_id, channel, date, list(id ORDER BY id) AS message_ids,
       string_agg(message, chr(10) ORDER BY id) FILTER (WHERE message <> '') AS caption,
       coalesce(list_sort(list_distinct(flatten(list(objects) FILTER (WHERE objects IS NOT NULL)))), []) AS objects
FROM raw_messages LEFT JOIN o ON message_id = id
GROUP BY channel, date, CASE WHEN date IS NULL THEN id END
"""

RECONCILE_WITH_SOURCE_SQL = """
WITH e AS (SELECT DISTINCT channel, id, date, message, from_id.user_id AS from_id, chat.id AS chat_id, media IS NOT NULL AS media
           FROM message_exports),
pairs AS (
  SELECT coalesce(r.channel, e.channel) AS channel, coalesce(r.id, e.id) AS id,
         bool_or(r.id IS NOT NULL) AS stored, bool_or(e.id IS NOT NULL) AS exported,
         bool_or(r.date IS NOT DISTINCT FROM e.date) AS date, bool_or(r.message IS NOT DISTINCT FROM e.message) AS message,
         bool_or(r.from_id IS NOT DISTINCT FROM e.from_id) AS from_id, bool_or(r.chat_id IS NOT DISTINCT FROM e.chat_id) AS chat_id,
         bool_or(r.media IS NOT DISTINCT FROM e.media) AS media
  FROM (SELECT * FROM raw_messages WHERE channel IN (SELECT channel FROM e)) r
  FULL JOIN e ON r.channel = e.channel AND r.id = e.id GROUP BY 1, 2),
d AS (SELECT *, list_filter([CASE WHEN NOT date THEN 'date' END, CASE WHEN NOT message THEN 'message' END,
                             CASE WHEN NOT from_id THEN 'from_id' END, CASE WHEN NOT chat_id THEN 'chat_id' END,
                             CASE WHEN NOT media THEN 'media' END], lambda x: x IS NOT NULL) AS changes FROM pairs)
SELECT d.channel, d.id, CASE WHEN NOT stored THEN 'lost' WHEN NOT exported THEN 'deleted' ELSE 'changed' END AS status,
       CASE WHEN stored AND exported THEN changes ELSE [] END AS differences,
       CASE WHEN NOT stored THEN (SELECT min(channel) FROM raw_messages m WHERE m.id = d.id) END AS held_by
FROM d WHERE NOT stored OR NOT exported OR len(changes) > 0
"""
