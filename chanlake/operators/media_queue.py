"""The work list of the enrichment, kept between runs.

Finding media messages without a detection takes a join of all of them with all detections. The queue keeps the
result. An update looks only at what was added since: media messages of new raw files join it, unless a detection
is already stored for them, and messages with new detections leave it. Each update writes a new version, which
counts once it is complete.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.operators.enrich import media_messages
from chanlake.operators.sizing import anti_join_small
from chanlake.sources.indexes import key_index, read_files
from chanlake.sources.tables import ParquetTable, Versions


@dataclass(frozen=True)
class MediaQueue:
    """Pending media messages of ``raw``, whose detections are in ``detections``; both only grow."""

    raw: ParquetTable
    detections: ParquetTable
    path: str
    span: int = 1 << 20

    def update(self, spark: SparkSession) -> DataFrame:
        """Bring the queue up to date and return it: message_id, channel, ts, file_path, as ``pending_media`` does."""
        versions = Versions(f"{self.path.rstrip('/')}/current")
        current = versions.current(spark, "queue")
        seen = {r["file"] for r in spark.read.parquet(f"{current}/seen").collect()} if current else set()
        now = {name: set(table.read(spark).inputFiles()) for name, table in (("raw", self.raw), ("detections", self.detections))}
        new = {name: sorted(files - seen) for name, files in now.items()}
        if current and not any(new.values()):
            return spark.read.parquet(f"{current}/pending")
        stored = key_index(self.detections, f"{self.path.rstrip('/')}/detected", "message_id", self.span)
        fresh = media_messages(read_files(spark, self.raw, new["raw"]))
        pending = anti_join_small(fresh, stored.near(fresh, "message_id"), ["message_id"])
        if current:
            scanned = read_files(spark, self.detections, new["detections"]).select("message_id").distinct()
            pending = spark.read.parquet(f"{current}/pending").join(scanned, "message_id", "left_anti").unionByName(pending)
        target = f"{self.path.rstrip('/')}/{uuid.uuid4().hex[:12]}"
        pending.write.parquet(f"{target}/pending")
        spark.createDataFrame([(f,) for f in sorted(now["raw"] | now["detections"])], "file string").write.parquet(f"{target}/seen")
        versions.publish(spark, "queue", target)
        return spark.read.parquet(f"{target}/pending")
