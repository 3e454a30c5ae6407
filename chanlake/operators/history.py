"""Versions of message texts: the stored text and every edit that later landing files offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.calendar import utc_date


def message_history(stored: DataFrame, elements: DataFrame) -> DataFrame:
    """Per (channel, id), a version for the first text and for each text that differs from the one before.

    The stored text comes first, then those of the landing ``elements`` by day, path and position; elements
    without a day are left out. NULL and '' differ. Returns channel, id, version (from 1), message, seen_from
    (the day of its first text) and is_current (true for the last version).
    """
    first = stored.select("channel", "id", "message", utc_date("loaded_at").alias("seen_from"),
                          F.lit("").alias("file_path"), F.lit(-1).alias("pos"), F.lit(0).alias("rank"))
    offered = elements.where(F.col("day").isNotNull()).select(
        "channel", "id", "message", F.col("day").alias("seen_from"), "file_path", "pos", F.lit(1).alias("rank"))
    # The windows share one shuffle and one sort.
    in_order = Window.partitionBy("channel", "id").orderBy("rank", "seen_from", "file_path", "pos")
    texts = first.unionByName(offered).select(
        "*", F.row_number().over(in_order).alias("place"), F.lag("message").over(in_order).alias("before"))
    versions = texts.where((F.col("place") == 1) | ~F.col("message").eqNullSafe(F.col("before")))
    return versions.select("channel", "id", F.row_number().over(in_order).alias("version"), "message", "seen_from",
                           F.lead("place").over(in_order).isNull().alias("is_current"))
