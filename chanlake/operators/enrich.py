"""Image enrichment: pending media messages, their photos, detection, and the detection table.

A media message is pending while no detection row refers to it. Its photo is
its own ``file_path`` when that is a stored image path, otherwise the lowest
path ending in ``/<channel>/photo_<UTC send second>.jpg``. Paths are resolved
without reading any image bytes; then only the distinct photos to scan are
read, the detector runs once per photo inside Spark tasks, and new
(message_id, object_class, confidence) keys are appended.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.resource import ExecutorResourceRequests, ResourceProfile, ResourceProfileBuilder, TaskResourceRequests
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.functions.calendar import photo_stamp
from chanlake.operators.detector import Detector, run_detector
from chanlake.operators.sizing import DEFAULT_BROADCAST_ROWS, anti_join_small, broadcast_if_small, semi_join_small
from chanlake.schemas import DETECTOR_OUTPUT, IMAGE_DETECTIONS
from chanlake.sources.files import read_files
from chanlake.sources.images import is_image_path
from chanlake.session import ARROW_BATCH, FILE_BATCH_ROWS, conf_scope, materialize_once
from chanlake.sources.tables import ParquetTable

log = logging.getLogger(__name__)

DETECTION_KEY = ["message_id", "object_class", "confidence"]

STATUS_FOUND = "found"
STATUS_MISSING = "missing"
STATUS_UNREADABLE = "unreadable"
STATUS_NO_OBJECTS = "no_objects"
STATUS_DETECTED = "detected"


def media_messages(raw: DataFrame) -> DataFrame:
    """Messages with media (media true): message_id, channel, ts, file_path."""
    return raw.where(F.col("media").eqNullSafe(True)).select(
        F.col("id").alias("message_id"), "channel", photo_stamp("date").alias("ts"), "file_path")


def pending_media(raw: DataFrame, detections: DataFrame) -> DataFrame:
    """Media messages with no stored detection."""
    return media_messages(raw).join(detections.select("message_id"), "message_id", "left_anti")


def _named_photos(images: DataFrame) -> DataFrame:
    named = images.select(
        F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("folder"),
        F.regexp_extract("path", r"/([^/]+)$", 1).alias("name"),
        "path",
    )
    return named.where(F.col("name").startswith("photo_") & F.col("name").endswith(".jpg") & (F.col("folder") != ""))


def photo_index(images: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Per (folder, file name) of ``photo_*.jpg`` files, the lowest full path; bytes are not read.

    With ``wanted`` (folder, name) keys, only those names are indexed: the
    image paths are probed against a size-checked broadcast of the keys, so
    the work follows the pending messages, not the size of the media store.
    """
    named = _named_photos(images.select("path"))
    if wanted is not None:
        named = semi_join_small(named, wanted, ["folder", "name"])
    return named.groupBy("folder", "name").agg(F.min("path").alias("path"))


def resolve_images(pending: DataFrame, images: DataFrame) -> DataFrame:
    """Each pending message with image_path (NULL when none) and status found or missing."""
    # Written once: three joins below read it, and it takes an anti join over all detections to find.
    p = materialize_once(pending.withColumn("photo_name", F.concat(F.lit("photo_"), F.col("ts"), F.lit(".jpg"))), "pending")
    paths = images.select("path")
    direct = semi_join_small(paths, p.select(F.col("file_path").alias("path")), ["path"]).select(
        F.col("path").alias("file_path"), F.col("path").alias("direct_path"))
    wanted = p.select(F.col("channel").alias("folder"), F.col("photo_name").alias("name"))
    by_name = photo_index(paths, wanted).select(
        F.col("folder").alias("channel"), F.col("name").alias("photo_name"), F.col("path").alias("named_path"))
    joined = p.join(direct, "file_path", "left").join(by_name, ["channel", "photo_name"], "left")
    image_path = F.coalesce(F.col("direct_path"), F.col("named_path"))
    return joined.select(
        "message_id", "channel", image_path.alias("image_path"),
        F.when(image_path.isNotNull(), F.lit(STATUS_FOUND)).otherwise(F.lit(STATUS_MISSING)).alias("status"),
    )


def photos_to_scan(resolved: DataFrame, images: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """(path, content) of each distinct resolved photo, read once.

    When the distinct path list is small enough it is broadcast into the image
    scan, so image bytes are never shuffled; otherwise the scan is joined on
    path with a shuffle.
    """
    wanted = resolved.where(F.col("image_path").isNotNull()).select(F.col("image_path").alias("path"))
    return semi_join_small(images.select("path", "content"), wanted, ["path"], max_broadcast_rows)


def photos_from_storage(resolved: DataFrame, base: str) -> DataFrame:
    """(path, content) of each distinct resolved photo, opened by path under ``base`` inside the tasks.

    For photos kept as files: no listing of the media store and no scan of
    photos that are not pending. A photo that cannot be opened has NULL
    content and is reported unreadable by the detector.
    """
    wanted = resolved.where(F.col("image_path").isNotNull()).select(F.col("image_path").alias("path")).distinct()
    # Path rows are tiny, so adaptive execution would pack them into a few
    # partitions; a fixed count keeps reading and inference spread over all cores.
    slots = max(1, resolved.sparkSession.sparkContext.defaultParallelism)
    return read_files(wanted.repartition(slots, "path"), base)


def inference_profile(cores: int, memory: str, task_cores: int = 1, gpus: int = 0, gpu_script: str = "") -> ResourceProfile:
    """Executor cores, Python memory and GPUs for the detector's stage alone; pass it to ``enrich_images``.

    ``gpu_script`` finds an executor's GPUs; each task gets one. The cluster must support stage-level scheduling.
    """
    executor = ExecutorResourceRequests().cores(cores).pysparkMemory(memory)
    task = TaskResourceRequests().cpus(task_cores)
    if gpus:
        executor, task = executor.resource("gpu", gpus, gpu_script), task.resource("gpu", 1)
    return ResourceProfileBuilder().require(executor).require(task).build


def detect_objects(photos: DataFrame, model_factory: Callable[[], Detector], profile: ResourceProfile | None = None) -> DataFrame:
    """Detector output per photo: path, class_ids, scores, error (NULL unless the image failed).

    ``profile``: resources for this stage (see ``inference_profile``); by default those of the whole job.
    """
    return photos.select("path", "content").mapInPandas(run_detector(model_factory), DETECTOR_OUTPUT, profile=profile)


def detected_objects(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per object of each readable photo: path, object_index, class_id, object_class, confidence.

    The label map is the model's class list (tens of rows), broadcast after its size is checked.
    """
    ok = outputs.where(F.col("error").isNull())
    objs = ok.select("path", F.posexplode(F.arrays_zip("class_ids", "scores")).alias("object_index", "o"))
    objs = objs.select("path", F.col("object_index").cast("int"), F.col("o")["class_ids"].alias("class_id"),
                       F.col("o")["scores"].alias("confidence"))
    return objs.join(broadcast_if_small(labels.select("class_id", "object_class")), "class_id", "left").select(
        "path", "object_index", "class_id", "object_class", "confidence")


def label_detections(resolved: DataFrame, outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Objects attached to every pending message using each photo, repeats kept.

    message_id, image_path, object_index, object_class, confidence.
    """
    objs = detected_objects(outputs, labels).withColumnRenamed("path", "image_path")
    users = resolved.where(F.col("image_path").isNotNull()).select("message_id", "image_path")
    return users.join(objs, "image_path").select(
        "message_id", "image_path", "object_index", "object_class", "confidence")


def new_detections(labelled: DataFrame, detections: DataFrame) -> DataFrame:
    """Distinct offered keys that are not stored yet; equal class and score collapse to one."""
    offered = labelled.select(*DETECTION_KEY).distinct()
    return anti_join_small(offered, detections, DETECTION_KEY)


def load_detections(labelled: DataFrame, table: ParquetTable, at: dt.datetime | None = None) -> DataFrame:
    """Insert-if-absent of offered detections on the three-column key; returns the rows added."""
    spark = labelled.sparkSession
    at = at or dt.datetime.now(dt.timezone.utc)
    stamp = F.lit(at).cast("timestamp")
    rows = materialize_once(new_detections(labelled, table.read(spark)).withColumn("detected_at", stamp), "inserted")
    table.append(rows)
    return rows.select(*DETECTION_KEY)


def enrich_report(resolved: DataFrame, outputs: DataFrame) -> DataFrame:
    """Per pending message: image_path, status (missing, unreadable, no_objects, detected) and objects."""
    o = outputs.select(F.col("path").alias("image_path"), "error", F.size("class_ids").alias("k"))
    joined = resolved.join(o, "image_path", "left")
    status = (F.when(F.col("image_path").isNull(), F.lit(STATUS_MISSING))
              .when(F.col("error").isNotNull(), F.lit(STATUS_UNREADABLE))
              .when(F.col("k") == 0, F.lit(STATUS_NO_OBJECTS))
              .otherwise(F.lit(STATUS_DETECTED)))
    objects = F.when(status == STATUS_DETECTED, F.col("k")).otherwise(F.lit(0)).cast("int")
    return joined.select("message_id", "image_path", status.alias("status"), objects.alias("objects"))


def missing_images(resolved: DataFrame) -> DataFrame:
    """Per channel, pending media messages without a photo file."""
    return resolved.where(F.col("image_path").isNull()).groupBy("channel").agg(
        F.count(F.lit(1)).alias("missing"))


def rescan_images(raw: DataFrame, detections: DataFrame, images: DataFrame, labels: DataFrame,
                  model_factory: Callable[[], Detector], at: dt.datetime | None = None, photo_base: str | None = None) -> DataFrame:
    """The detection table after scanning the photos of all media messages again.

    A message with a readable photo gets the objects found now, perhaps none, in place of its
    stored ones. All other rows stay: those of messages whose photo is missing or unreadable,
    which are counted in the log, and those without a message.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    resolved = materialize_once(resolve_images(media_messages(raw), images.where(is_image_path("path"))), "resolved")
    with conf_scope(raw.sparkSession, ARROW_BATCH, FILE_BATCH_ROWS):
        photos = photos_to_scan(resolved, images) if photo_base is None else photos_from_storage(resolved, photo_base)
        outputs = materialize_once(detect_objects(photos, model_factory), "detected")
    report = materialize_once(enrich_report(resolved, outputs), "rescan-report")
    for status, messages in report.groupBy("status").count().collect():
        log.info("%d media messages scanned again: %s", messages, status)
    scanned = report.where(F.col("status").isin(STATUS_NO_OBJECTS, STATUS_DETECTED)).select("message_id").distinct()
    found = label_detections(resolved, outputs, labels).select(*DETECTION_KEY).distinct()
    return detections.join(scanned, "message_id", "left_anti").select(*IMAGE_DETECTIONS.fieldNames()).unionByName(
        found.withColumn("detected_at", F.lit(at).cast("timestamp")))


def cached_detection(resolved: DataFrame, images: DataFrame, model_factory: Callable[[], Detector],
                     cache: ParquetTable, photo_base: str | None = None, profile: ResourceProfile | None = None) -> DataFrame:
    """Detector output for every resolved photo, running the model only on photos not seen before.

    ``cache`` holds earlier outputs by path. A photo with no objects keeps its
    messages pending, so without the cache it would be scanned again on every
    run; with it, each photo is inferred once and its output reused.
    """
    spark = resolved.sparkSession
    cache.ensure(spark)
    wanted = resolved.where(F.col("image_path").isNotNull()).select(F.col("image_path").alias("path")).distinct()
    seen = cache.read(spark)
    new_paths = anti_join_small(wanted, seen, ["path"])
    todo = resolved.join(new_paths.withColumnRenamed("path", "image_path"), "image_path", "left_semi")
    photos = photos_to_scan(todo, images) if photo_base is None else photos_from_storage(todo, photo_base)
    with conf_scope(spark, ARROW_BATCH, FILE_BATCH_ROWS):
        cache.append(materialize_once(detect_objects(photos, model_factory, profile), "detected"))
    return semi_join_small(cache.read(spark), wanted, ["path"])


def enrich_images(raw: DataFrame, table: ParquetTable, images: DataFrame, labels: DataFrame,
                  model_factory: Callable[[], Detector], at: dt.datetime | None = None,
                  photo_base: str | None = None, cache: ParquetTable | None = None,
                  pending: DataFrame | None = None, profile: ResourceProfile | None = None) -> dict[str, DataFrame]:
    """The enrichment job: pending media, photos, detector once per photo, new detections appended.

    ``images`` supplies the photo paths (its bytes are only read when
    ``photo_base`` is None); with ``photo_base`` the photos are opened by path
    under that folder inside the tasks. With ``cache`` (a table of detector
    outputs) photos inferred by an earlier run are not inferred again. ``pending``
    is the work list where one is kept (``MediaQueue``); else it is found anew.
    ``profile`` sets the resources of the detector's stage.

    Returns ``report`` (per pending message), ``inserted`` (rows added) and
    ``detections`` (the table after the run). Missing and unreadable photos
    are skipped; the report names them; with nothing pending nothing runs, and a second
    run adds nothing.
    """
    spark = raw.sparkSession
    if pending is None:
        pending = pending_media(raw, table.read(spark))
    resolved = materialize_once(resolve_images(pending, images))
    log.info("%d pending media messages have no photo file", resolved.where(F.col("image_path").isNull()).count())
    found = resolved.where(F.col("image_path").isNotNull())
    if found.isEmpty():
        log.info("no pending media with a photo; nothing to detect")
        empty = spark.createDataFrame([], DETECTOR_OUTPUT)
        return {"report": enrich_report(resolved, empty),
                "inserted": spark.createDataFrame([], IMAGE_DETECTIONS).select(*DETECTION_KEY),
                "detections": table.read(spark)}
    # The detector output is written once, so later steps never run the model again.
    if cache is not None:
        outputs = materialize_once(cached_detection(resolved, images, model_factory, cache, photo_base, profile))
    else:
        photos = photos_to_scan(resolved, images) if photo_base is None else photos_from_storage(resolved, photo_base)
        with conf_scope(spark, ARROW_BATCH, FILE_BATCH_ROWS):
            outputs = materialize_once(detect_objects(photos, model_factory, profile))
    log.info("%d photos could not be read", outputs.where(F.col("error").isNotNull()).count())
    report = enrich_report(resolved, outputs)
    inserted = load_detections(label_detections(resolved, outputs, labels), table, at=at)
    return {"report": report, "inserted": inserted, "detections": table.read(spark)}
