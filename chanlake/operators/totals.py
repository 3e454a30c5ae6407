"""Totals kept beside the growing tables, so that reports needn't read them.

For every table file the totals hold what a report counts in it. Counts of files add up, so an update counts only
the files added since the last one, and a report sums a few small rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.functions.calendar import utc_day_start
from chanlake.operators.reports import check_limit
from chanlake.sources.indexes import TableIndex
from chanlake.sources.tables import ParquetTable

PARTS = 16
ACTIVITY = T.StructType([T.StructField("channel", T.StringType()), T.StructField("date", T.TimestampType()), T.StructField("messages", T.LongType())])
PRODUCTS = T.StructType([T.StructField("product", T.StringType()), T.StructField("mentions", T.LongType())])


def _channel_part(channel):
    return F.pmod(F.xxhash64(channel), F.lit(PARTS)).cast("int")


def activity_totals(raw: ParquetTable, path: str) -> TableIndex:
    """Messages per channel and UTC day of a raw message table."""
    return TableIndex(raw, path, ACTIVITY, lambda rows: rows.groupBy("channel", utc_day_start("date").alias("date")).agg(
        F.count("*").alias("messages")).withColumn("part", _channel_part(F.col("channel"))))


def channel_activity(spark: SparkSession, totals: TableIndex, channel: str) -> DataFrame:
    """What ``reports.channel_activity`` gives for the table, from its totals, which are brought up to date first."""
    totals.update(spark)
    part = spark.range(1).select(_channel_part(F.lit(channel))).first()[0]
    return totals.parts(spark, [part]).where(F.col("channel") == channel).groupBy("date").agg(
        F.sum("messages").alias("messages")).orderBy(F.col("date").asc_nulls_last())


def product_totals(detections: ParquetTable, path: str) -> TableIndex:
    """Detections per object class of a detection table."""
    return TableIndex(detections, path, PRODUCTS, lambda rows: rows.groupBy(F.col("object_class").alias("product")).agg(
        F.count("*").alias("mentions")).withColumn("part", F.lit(0)))


def top_products(spark: SparkSession, totals: TableIndex, limit: int = 10) -> DataFrame:
    """What ``reports.top_products`` gives for the table, from its totals, which are brought up to date first."""
    check_limit(limit)
    totals.update(spark)
    return totals.parts(spark, [0]).groupBy("product").agg(F.sum("mentions").alias("mentions")).orderBy(
        F.col("mentions").desc(), F.col("product")).limit(limit)
