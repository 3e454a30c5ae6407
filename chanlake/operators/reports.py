"""Analytical reports over the raw and detection tables.

Top products, channel activity and keyword search are the three reports the
warehouse serves; the others break the same data down by channel, day, week
and message. Every report checks its parameters and returns a lazy DataFrame;
"not found" is an empty result. Aggregations are partial before their shuffle,
so a hot channel or class is combined on each map partition first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.calendar import period_starts, photo_stamp, utc_date, utc_day_start
from chanlake.functions.text import keyword_match
from chanlake.operators.sizing import broadcast_if_small
from chanlake.operators.staging import drop_empty_messages

MAX_LIMIT = 100


def check_limit(limit: int) -> None:
    if not isinstance(limit, int) or isinstance(limit, bool) or not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be an integer from 1 to {MAX_LIMIT}, got {limit!r}")


def check_query(query: str) -> None:
    if not isinstance(query, str) or not 2 <= len(query) <= 100:
        raise ValueError("query must be 2 to 100 characters")


def product_counts(detections: DataFrame) -> DataFrame:
    """product and mentions (rows, i.e. objects) per object class, all classes."""
    return detections.groupBy(F.col("object_class").alias("product")).agg(
        F.count(F.lit(1)).alias("mentions"))


def top_products(detections: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` object classes detected most often; ties by product in binary order."""
    check_limit(limit)
    return product_counts(detections).orderBy(F.col("mentions").desc(), F.col("product").asc()).limit(limit)


def top_products_approx(detections: DataFrame, max_items_tracked: int = 10_000) -> DataFrame:
    """Heavy-hitter object classes in one pass with a frequent-items sketch.

    ``approx_top_k`` keeps a bounded sketch per partition and merges them, so
    memory does not grow with the number of classes. With the default sketch
    size the count error is a small fraction of a per mille of all rows; the
    result keeps every class whose estimate reaches 0.4 % of all rows, which
    includes every class of at least 0.5 %.
    """
    sketch = detections.agg(
        F.expr(f"approx_top_k(object_class, 1000, {int(max_items_tracked)})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    items = sketch.select("n", F.explode("top").alias("t"))
    return items.select(F.col("t")["item"].alias("product"), F.col("t")["count"].cast("long").alias("mentions"),
                        "n").where(F.col("mentions") >= F.col("n") * F.lit(0.004)).drop("n")


def _per_message_class(detections: DataFrame) -> DataFrame:
    # Pre-aggregate detections to (message, class) counts before any join.
    return detections.groupBy("message_id", "object_class").agg(F.count(F.lit(1)).alias("n"))


def top_products_per_channel(detections: DataFrame, raw: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most detected classes per channel, ranked by mentions then product."""
    per = _per_message_class(detections).join(
        raw.select(F.col("id").alias("message_id"), "channel"), "message_id")
    counts = per.groupBy("channel", F.col("object_class").alias("product")).agg(F.sum("n").alias("mentions"))
    rank = F.row_number().over(Window.partitionBy("channel").orderBy(F.col("mentions").desc(), F.col("product")))
    ranked = counts.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k)
    return ranked.select("channel", "product", F.col("mentions").cast("long").alias("mentions"), "rank")


def product_trend_daily(detections: DataFrame, raw: DataFrame) -> DataFrame:
    """Detections per (UTC send day, class); orphans and undated messages are left out."""
    per = _per_message_class(detections).join(
        raw.where(F.col("date").isNotNull()).select(F.col("id").alias("message_id"), "date"), "message_id")
    return per.groupBy(utc_date("date").alias("day"), F.col("object_class").alias("product")).agg(
        F.sum("n").cast("long").alias("mentions"))


def channel_activity(raw: DataFrame, channel: str, grain: str = "day") -> DataFrame:
    """Messages per UTC day of one channel (exact name), ascending with NULL last, no zero-filling.

    ``grain="timestamp"`` groups by the exact send time first and labels each
    group with its day, so a day repeats once per distinct timestamp.
    """
    if grain not in ("day", "timestamp"):
        raise ValueError("grain must be 'day' or 'timestamp'")
    mine = raw.where(F.col("channel") == F.lit(channel)).select("date")
    if grain == "day":
        out = mine.groupBy(utc_day_start("date").alias("date")).agg(F.count(F.lit(1)).alias("messages"))
    else:
        out = mine.groupBy("date").agg(F.count(F.lit(1)).alias("messages")).select(
            utc_day_start("date").alias("date"), "messages")
    return out.orderBy(F.col("date").asc_nulls_last())


def channel_activity_all(raw: DataFrame) -> DataFrame:
    """Messages per (channel, UTC day start) for every channel; NULL dates form their own day."""
    return raw.groupBy("channel", utc_day_start("date").alias("date")).agg(F.count(F.lit(1)).alias("messages"))


def weekly_channel_activity(raw: DataFrame) -> DataFrame:
    """Staged messages per channel per Monday-based UTC week; empty weeks are absent."""
    stg = drop_empty_messages(raw).where(F.col("date").isNotNull())
    week = period_starts(utc_date("date"))["week_start"]
    return stg.groupBy("channel", week.alias("week_start")).agg(F.count(F.lit(1)).alias("messages"))


def search_messages(raw: DataFrame, query: str, limit: int = 20, literal: bool = False) -> DataFrame:
    """Newest messages whose text matches the query, case-insensitively.

    By default '%' and '_' in the query are wildcards and a backslash escapes
    the next character; with ``literal`` every character stands for itself.
    Ordered by date descending with NULL dates first, then id descending.
    """
    check_query(query)
    check_limit(limit)
    hits = raw.where(keyword_match("message", query, literal=literal))
    top = hits.orderBy(F.col("date").desc_nulls_first(), F.col("id").desc()).limit(limit)
    return top.select(F.col("id").alias("message_id"), "channel", F.col("message").alias("text"), "date")


def detections_per_message(detections: DataFrame) -> DataFrame:
    """Per detected message, orphans included: rows and distinct classes."""
    per = _per_message_class(detections)
    return per.groupBy("message_id").agg(
        F.sum("n").cast("long").alias("detections"), F.count(F.lit(1)).alias("classes"))


def enrichment_coverage(raw: DataFrame, detections: DataFrame) -> DataFrame:
    """Per channel: media messages, those with detections, and those still pending."""
    detected = detections.select(F.col("message_id").alias("id")).distinct().withColumn("hit", F.lit(1))
    media = raw.where(F.col("media").eqNullSafe(True)).select("id", "channel")
    joined = media.join(detected, "id", "left")
    out = joined.groupBy("channel").agg(
        F.count(F.lit(1)).alias("media_messages"), F.count("hit").alias("detected"))
    return out.withColumn("pending", F.col("media_messages") - F.col("detected"))


def orphan_detections(detections: DataFrame, raw: DataFrame) -> DataFrame:
    """Stored detections whose message id is not in the raw table."""
    return detections.join(raw.select(F.col("id").alias("message_id")), "message_id", "left_anti").select(
        "message_id", "object_class", "confidence", "detected_at")


def shared_images(raw: DataFrame) -> DataFrame:
    """Media messages of one channel sent in the same second (one photo file name), two or more."""
    media = raw.where(F.col("media").eqNullSafe(True) & F.col("date").isNotNull())
    groups = media.groupBy("channel", photo_stamp("date").alias("stamp")).agg(
        F.sort_array(F.collect_list("id")).alias("message_ids"))
    return groups.where(F.size("message_ids") >= 2)


def run_counts(load_report: DataFrame, enrich_report: DataFrame) -> DataFrame:
    """Totals of one load and enrichment run, in one row.

    Files loaded and rejected, elements offered and rows inserted (the loader
    offers more rows than it inserts, since most ids are already stored), and
    pending messages by enrichment status with the objects found.
    """
    load = load_report.agg(
        F.count_if(F.col("status") == "loaded").alias("files_loaded"),
        F.count_if(F.col("status") == "rejected").alias("files_rejected"),
        F.coalesce(F.sum("offered"), F.lit(0)).cast("long").alias("rows_offered"),
        F.coalesce(F.sum("inserted"), F.lit(0)).cast("long").alias("rows_inserted"),
    )
    enr = enrich_report.agg(
        F.count(F.lit(1)).alias("pending_messages"),
        F.count_if(F.col("status") == "missing").alias("images_missing"),
        F.count_if(F.col("status") == "unreadable").alias("images_unreadable"),
        F.count_if(F.col("status") == "no_objects").alias("images_without_objects"),
        F.count_if(F.col("status") == "detected").alias("messages_detected"),
        F.coalesce(F.sum("objects"), F.lit(0)).cast("long").alias("objects_found"),
    )
    # Two single-row aggregates side by side, without a join.
    both = load.unionByName(enr, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in load.columns + enr.columns])


def image_file_health(images: DataFrame) -> DataFrame:
    """Per downloaded media file: its extension and what its bytes are.

    kind is 'empty' (no bytes), 'jpeg' (starts FF D8 FF and ends FF D9),
    'truncated_jpeg' (a JPEG start without the end marker), 'png', 'pdf',
    'html' (a saved error page: the first non-blank byte is '<'), 'mp4' (an
    'ftyp' box at byte 4) or 'other'. Only the first and last bytes are
    inspected, inside the scan.
    """
    c = F.col("content")
    head = F.hex(F.substring(c, 1, 8))
    last2 = F.hex(F.substring(c, -2, 2))
    first_visible = F.regexp_replace(F.substring(c, 1, 64).cast("string"), r"^\s+", "")
    kind = (F.when(F.coalesce(F.length(c), F.lit(0)) == 0, F.lit("empty"))
            .when(head.startswith("FFD8FF") & (last2 == "FFD9"), F.lit("jpeg"))
            .when(head.startswith("FFD8FF"), F.lit("truncated_jpeg"))
            .when(head.startswith("89504E47"), F.lit("png"))
            .when(head.startswith("25504446"), F.lit("pdf"))
            .when(F.hex(F.substring(c, 5, 4)) == "66747970", F.lit("mp4"))
            .when(first_visible.startswith("<"), F.lit("html"))
            .otherwise(F.lit("other")))
    extension = F.lower(F.regexp_extract("path", r"\.([^./]*)$", 1))
    return images.select("path", "length", extension.alias("extension"), kind.alias("kind"))


def registry_drift(raw: DataFrame, channels: DataFrame) -> DataFrame:
    """Channels posting under a handle the registry does not list, and active handles that never posted.

    issue is 'unregistered' (a raw channel with no exactly equal registry
    handle) or 'silent' (an active handle with no raw rows). registered_as is
    the registry handle equal ignoring case, when there is one (a handle
    spelled two ways), else NULL. The raw side is reduced to its distinct
    channels before it meets the registry.
    """
    posted = raw.groupBy("channel").agg(F.count(F.lit(1)).alias("messages"))
    registry = channels.select("channel", "active").distinct()
    reg_small = broadcast_if_small(registry)
    unregistered = posted.join(reg_small, "channel", "left_anti")
    folded = broadcast_if_small(registry.groupBy(F.lower("channel").alias("folded")).agg(
        F.min("channel").alias("registered_as")))
    unregistered = unregistered.join(folded, F.lower(unregistered["channel"]) == folded["folded"], "left").select(
        unregistered["channel"], F.lit("unregistered").alias("issue"), "registered_as", "messages")
    silent = registry.where(F.col("active")).select("channel").join(posted.select("channel"), "channel", "left_anti")
    silent = silent.select("channel", F.lit("silent").alias("issue"), F.lit(None).cast("string").alias("registered_as"),
                           F.lit(0).cast("long").alias("messages"))
    return unregistered.unionByName(silent)


def detection_confidence_by_class(detections: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per object class: detections and their minimum, approximate median and maximum confidence.

    The median is ``percentile_approx`` (a bounded sketch per partition), so a
    class holding most detections never gathers its values in one task; its
    rank error is about 1/``accuracy`` of the class's rows.
    """
    return detections.groupBy(F.col("object_class").alias("product")).agg(
        F.count(F.lit(1)).alias("detections"),
        F.min("confidence").alias("min_confidence"),
        F.percentile_approx("confidence", 0.5, accuracy).alias("median_confidence"),
        F.max("confidence").alias("max_confidence"),
    )


def channel_media_mix(exports: DataFrame) -> DataFrame:
    """Per channel, UTC month and media kind: distinct exported messages ('none' when there is no media)."""
    kind = F.coalesce(F.col("media")["kind"], F.lit("none"))
    month = F.trunc(utc_date("date"), "month")
    return exports.distinct().groupBy("channel", month.alias("month"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("messages"))
