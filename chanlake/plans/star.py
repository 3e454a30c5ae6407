"""The star schema kept up to date: each run adds what was loaded since the last one.

A version of the schema is a list of folders for each table. The facts only gain folders; the two dimensions and
the detections that still lack their message are small and written anew. A version counts once all its folders
are complete, so a stopped run changes nothing and readers never see half of one.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.functions.audit import audit_stamps
from chanlake.operators import ingest, marts, quality, staging
from chanlake.operators.sizing import broadcast_if_small, semi_join_small
from chanlake.session import materialize_once
from chanlake.sources.tables import Versions

log = logging.getLogger(__name__)

ORPHANS = "orphan_detections"
OFFERED = ("message_id", "object_class", "confidence")


class StarVersion:
    """The folders of each table, and up to which load and detection time their rows go."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark, self.warehouse = spark, warehouse.rstrip("/")
        self.versions = Versions(f"{self.warehouse}/current_tables")
        self.folders: dict[str, list[str]] = {}
        self.until: dict[str, dt.datetime | None] = {}
        if current := self.versions.current(spark, "star_schema"):
            for row in spark.read.parquet(current).orderBy("place").collect():
                self.folders.setdefault(row["table_name"], []).append(row["folder"])
                self.until[row["table_name"]] = row["until"]

    def read(self, name: str) -> DataFrame:
        """One of the four tables; detections without a message have no keys."""
        folders = self.folders[name] + (self.folders[ORPHANS] if name == "fct_image_detections" else [])
        return self.spark.read.parquet(*folders)

    def write(self, name: str, rows: DataFrame, replace: bool = False) -> DataFrame:
        """Write rows to a new folder of a table, which holds only them with ``replace``; returns the rows."""
        folder = f"{self.warehouse}/star_schema/{name}-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(folder)
        self.folders[name] = [folder] if replace else [*self.folders.get(name, []), folder]
        return self.spark.read.parquet(folder)

    def publish(self) -> None:
        listed = [(name, i, folder, self.until.get(name)) for name, folders in self.folders.items() for i, folder in enumerate(folders)]
        target = f"{self.warehouse}/star_schema/version-{uuid.uuid4().hex[:12]}"
        self.spark.createDataFrame(listed, "table_name string, place int, folder string, until timestamp").coalesce(1).write.parquet(target)
        self.versions.publish(self.spark, "star_schema", target)


def extend_channels(known: DataFrame | None, stg: DataFrame, at: dt.datetime) -> DataFrame:
    """The channel dimension with the new pairs of ``stg`` numbered after the known ones, which keep their keys."""
    if known is None:
        return marts.dim_channels(stg, at)
    pairs, old = stg.select("channel", "chat_id").distinct(), broadcast_if_small(known.select("channel", "chat_id"))
    new = pairs.join(old, pairs["channel"].eqNullSafe(old["channel"]) & pairs["chat_id"].eqNullSafe(old["chat_id"]), "left_anti")
    last = known.agg(F.coalesce(F.max("channel_id"), F.lit(0))).first()[0]
    return known.unionByName(marts.dim_channels(new, at).withColumn("channel_id", F.col("channel_id") + last))


def refresh_star_schema(raw: DataFrame, detections: DataFrame, warehouse: str, at: dt.datetime | None = None) -> dict:
    """Add the messages and detections stored since the last run to the star schema in ``warehouse``.

    New are rows with a later ``loaded_at`` or ``detected_at`` than any before; the first run takes all. Channels
    keep their keys, the date dimension grows at both ends, and detections that came before their message get
    their keys once it is there. The 24 quality checks run over the added rows; failures are logged and returned,
    and don't hold the rows back, since the next run would not offer them again. Without new rows nothing is
    written. Returns ``star`` (the StarVersion), ``report`` (None when nothing was new) and ``added`` rows by fact.
    """
    spark, at = raw.sparkSession, at or ingest.now_utc()
    star = StarVersion(spark, warehouse)
    new, added = {}, {}
    for name, rows, stamp in (("fct_messages", raw, "loaded_at"), ("fct_image_detections", detections, "detected_at")):
        until = star.until.get(name)
        new[name] = rows if until is None else rows.where(F.col(stamp) > F.lit(until))
        added[name], latest = new[name].agg(F.count("*"), F.max(stamp)).first()
        star.until[name] = latest or until
    if star.folders and not any(added.values()):
        return {"star": star, "report": None, "added": added}

    stg = staging.stg_messages(new["fct_messages"])
    known = star.read("dim_channels") if star.folders else None
    channels = star.write("dim_channels", extend_channels(known, stg, at), replace=True)
    days = stg.select("date")
    if star.folders.get("dim_dates"):
        days = days.unionByName(star.read("dim_dates").select(F.col("date_id").cast("timestamp").alias("date")))
    dates = star.write("dim_dates", marts.dim_dates(days, at), replace=True)
    # Files hold ranges of days, so a report on a few days skips the others.
    facts = materialize_once(marts.fct_messages(stg, channels, at), "new-facts")
    facts = star.write("fct_messages", facts.repartitionByRange("date_id", "message_id").sortWithinPartitions("date_id", "message_id"))

    offered = new["fct_image_detections"].select(*OFFERED)
    if star.folders.get(ORPHANS):
        offered = offered.unionByName(spark.read.parquet(*star.folders[ORPHANS]).select(*OFFERED))
    offered = materialize_once(offered, "offered-detections")
    owners = materialize_once(semi_join_small(star.read("fct_messages"), offered.select("message_id"), ["message_id"]), "owners")
    placed = star.write("fct_image_detections", marts.fct_image_detections(
        offered.join(owners.select("message_id"), "message_id", "left_semi"), owners, at))
    orphans = offered.join(owners.select("message_id"), "message_id", "left_anti")
    orphans = star.write(ORPHANS, orphans.select(
        "message_id", F.lit(None).cast("long").alias("channel_id"), F.lit(None).cast("date").alias("date_id"), "object_class", "confidence",
        *audit_stamps(at=at)), replace=True)
    star.publish()

    touched = facts.unionByName(owners.join(facts.select("message_id"), "message_id", "left_anti"))
    report = materialize_once(quality.quality_report(stg, channels, dates, touched, placed.unionByName(orphans)), "refresh-checks")
    for model, check, column, failures in quality.failed_checks(report):
        log.warning("added rows fail %s.%s(%s): %d", model, check, column, failures)
    return {"star": star, "report": report, "added": added}
