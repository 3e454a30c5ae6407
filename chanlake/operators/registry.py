"""The channel registry: handles that are one real channel, and channels taken down on request."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.functions.text import ascii_lower
from chanlake.operators.components import connected_components
from chanlake.operators.sizing import broadcast_if_small
from chanlake.session import materialize_once
from chanlake.sources.tables import ParquetTable


def unify_channels(channels: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per real channel: its lowest handle, all handles, all chat ids and the number of its messages.

    A handle and a chat id belong together when a registry row or a message has both. Messages of a
    handle that is not registered link nothing.
    """
    handles = channels.select("channel").where("channel is not null").distinct()
    # One row per pair is all that either the links or the totals need of the messages.
    seen = materialize_once(messages.groupBy("channel", "chat_id").agg(F.count("*").alias("messages")), "channel-pairs")
    registered = seen.join(broadcast_if_small(handles), "channel", "left_semi")
    pairs = channels.select("channel", "chat_id").unionByName(registered.select("channel", "chat_id")).dropna().distinct()
    # Handles sort before chat ids, so a group's smallest node is its lowest handle.
    handle, chat = (lambda c: F.concat(F.lit("h"), c)), (lambda c: F.concat(F.lit("i"), c.cast("string")))
    groups = connected_components(pairs.select(handle(F.col("channel")).alias("a"), chat(F.col("chat_id")).alias("b")))
    groups = groups.select("node", F.expr("substring(component, 2)").alias("master"))
    names = handles.withColumn("node", handle(F.col("channel"))).join(groups, "node", "left").select(
        "channel", F.coalesce("master", "channel").alias("master"))
    ids = groups.where(F.col("node").startswith("i")).select(F.expr("cast(substring(node, 2) as bigint)").alias("chat_id"), "master")
    totals = seen.join(ids, "chat_id").select("master", "messages").unionByName(
        seen.where("chat_id is null").join(names, "channel").select("master", "messages"))
    rows = names.groupBy("master").agg(F.sort_array(F.collect_list("channel")).alias("handles"))
    rows = rows.join(ids.groupBy("master").agg(F.sort_array(F.collect_list("chat_id")).alias("chat_ids")), "master", "left")
    rows = rows.join(totals.groupBy("master").agg(F.sum("messages").alias("messages")), "master", "left")
    return rows.select(F.col("master").alias("channel"), "handles",
                       F.coalesce("chat_ids", F.array().cast("array<bigint>")).alias("chat_ids"),
                       F.coalesce("messages", F.lit(0)).cast("long").alias("messages"))


# Taken-down channels: rows with a name (A-Z in lower case) or with a chat id.
BLOCKED = T.StructType([T.StructField("name", T.StringType()), T.StructField("chat_id", T.LongType())])


def block_list(spark: SparkSession, table: ParquetTable) -> DataFrame | None:
    """The taken-down channels of the warehouse that ``table`` is in, kept beside it; None when there are none."""
    listed = ParquetTable(f"{table.path.rstrip('/').rsplit('/', 1)[0]}/blocked_channels", BLOCKED)
    return listed.appended(spark) if listed.exists(spark) else None


def blocked_entries(channels: DataFrame, name: str) -> DataFrame:
    """What to block to take down channel ``name``: the name and every chat id the registry has for it."""
    wanted = ascii_lower(F.lit(name))
    ids = channels.where((ascii_lower("channel") == wanted) & F.col("chat_id").isNotNull()).select(
        F.lit(None).cast("string").alias("name"), "chat_id").distinct()
    return channels.sparkSession.range(1).select(wanted.alias("name"), F.lit(None).cast("long").alias("chat_id")).unionByName(ids)


def mark_blocked(rows: DataFrame, blocked: DataFrame, channel: Column | None = None, chat_id: Column | None = None) -> DataFrame:
    """``rows`` with a column _blocked: whether their channel (ignoring ASCII case) or chat id is blocked."""
    marks = []
    for key, of_row, of_list in (("_name", None if channel is None else ascii_lower(channel), "name"), ("_chat", chat_id, "chat_id")):
        if of_row is None:
            continue
        listed = blocked.select(F.col(of_list).alias(key)).dropna().distinct().withColumn(f"{key}_hit", F.lit(True))
        rows = rows.withColumn(key, of_row).join(broadcast_if_small(listed), key, "left").drop(key)
        marks.append(F.col(f"{key}_hit").isNotNull())
    hit = marks[0] if len(marks) == 1 else marks[0] | marks[1]
    return rows.withColumn("_blocked", hit).drop("_name_hit", "_chat_hit")


def without_blocked(rows: DataFrame, blocked: DataFrame | None, channel: Column | None = None, chat_id: Column | None = None) -> DataFrame:
    """``rows`` whose channel and chat id are not blocked; all rows when ``blocked`` is None."""
    if blocked is None:
        return rows
    return mark_blocked(rows, blocked, channel, chat_id).where("not _blocked").select(*rows.columns)
