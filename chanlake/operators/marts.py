"""Star schema: channel and date dimensions, message and detection facts.

Dimensions are small: one row per (channel, chat id) pair and one per day in
the staged range. They are built after a distributed distinct or min/max, so
only their few rows are numbered or expanded in one task. Facts keep the
grain of their input: a message fact row per staged message, a detection fact
row per stored detection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chanlake.functions.audit import audit_stamps
from chanlake.functions.calendar import calendar_names, calendar_parts, period_starts, utc_date
from chanlake.operators.sizing import broadcast_if_small


def _audit(at: dt.datetime | None):
    return audit_stamps(("created_at", "updated_at"), at)


def surrogate_key(dim: DataFrame, order_by: list, name: str) -> DataFrame:
    """Number the rows of a small, already distinct dimension from 1 in the given order.

    A global ``row_number`` runs in one task, so it is only applied after the
    distributed ``distinct`` has reduced the input to one row per member.
    """
    return dim.select(F.row_number().over(Window.orderBy(*order_by)).cast("long").alias(name), "*")


def dim_channels(stg: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One row per distinct (channel, chat_id) of staging, NULL chat_id included.

    channel_id numbers the pairs from 1 by channel in binary order, then
    chat_id ascending with NULL last. Names differing in case are distinct.
    """
    pairs = stg.select("channel", "chat_id").distinct()
    keyed = surrogate_key(pairs, [F.col("channel").asc_nulls_last(), F.col("chat_id").asc_nulls_last()], "channel_id")
    return keyed.select("channel_id", "channel", "chat_id", *_audit(at))


def date_spine(stg: DataFrame) -> DataFrame:
    """Every UTC day from the first to the last staged date, inclusive; no rows without dates."""
    bounds = stg.select(utc_date("date").alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_id"))


def dim_dates(stg: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """The spine with calendar parts, padded English names and period starts."""
    d = F.col("date_id")
    parts = calendar_parts(d)
    names = calendar_names(d)
    starts = period_starts(d)
    return date_spine(stg).select(
        "date_id", parts["year"].alias("year"), parts["month"].alias("month"), parts["day"].alias("day"),
        parts["yyyymmdd"].alias("yyyymmdd"), names["day_name"].alias("day_name"),
        parts["day_of_week"].alias("day_of_week"), names["month_name"].alias("month_name"),
        starts["week_start"].alias("week_start"), starts["month_start"].alias("month_start"),
        starts["quarter_start"].alias("quarter_start"), starts["year_start"].alias("year_start"),
        *_audit(at))


def fct_messages(stg: DataFrame, channels: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One row per staged message with its channel and date keys and text flags.

    channel_id comes from the pair equal in channel and chat_id (a NULL chat_id
    never matches). date_id is the UTC date itself: the date dimension spans
    every staged day, so the key needs no join. The channel dimension is
    broadcast after its size is checked, so the large side is never shuffled
    and a hot channel cannot pin one task.
    """
    dims = broadcast_if_small(channels.select("channel", "chat_id", "channel_id"))
    joined = stg.join(dims, (stg["channel"] == dims["channel"]) & (stg["chat_id"] == dims["chat_id"]), "left")
    day = utc_date(stg["date"])
    return joined.select(
        stg["id"].alias("message_id"), dims["channel_id"], day.alias("date_id"),
        stg["message_text"], stg["media"], stg["has_url"], stg["has_hashtag"], stg["has_mention"],
        day.alias("message_date"), *_audit(at))


def fct_image_detections(detections: DataFrame, messages: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """One row per stored detection with the channel and date keys of its message; orphans keep NULLs.

    Both sides are large, so this is a shuffle join on message_id; the message
    fact is unique on it, and adaptive execution splits a hot detection key.
    """
    keys = messages.select("message_id", "channel_id", "date_id")
    joined = detections.join(keys, "message_id", "left")
    return joined.select("message_id", "channel_id", "date_id", "object_class", "confidence", *_audit(at))
