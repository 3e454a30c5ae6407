"""Albums as posts, and stored messages against the channels' own history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chanlake.operators.scrape import flatten_messages
from chanlake.operators.sizing import broadcast_if_small, semi_join_small

COMPARED = ("date", "message", "from_id", "chat_id", "media")


def build_posts(raw: DataFrame, detections: DataFrame) -> DataFrame:
    """One row per post: the messages that a channel sent in the same instant, as an album's photos are.

    post_id is the lowest message id. caption joins the texts in order of id with line feeds, NULL without any;
    objects are the classes detected in any of the photos. A message without a date is a post by itself.
    """
    objects = detections.groupBy(F.col("message_id").alias("id")).agg(F.collect_set("object_class").alias("objects"))
    message = F.struct("id", "message", F.coalesce("objects", F.array().cast("array<string>")).alias("objects"))
    posts = raw.select("id", "channel", "date", "message").join(objects, "id", "left").groupBy(
        "channel", "date", F.when(F.col("date").isNull(), F.col("id")).alias("_alone")).agg(
        F.array_sort(F.collect_list(message)).alias("messages"))
    texts = F.filter(F.transform("messages", lambda m: m["message"]), lambda t: t != "")
    return posts.select(
        F.col("messages")[0]["id"].alias("post_id"), "channel", "date", F.transform("messages", lambda m: m["id"]).alias("message_ids"),
        F.when(F.size(texts) > 0, F.array_join(texts, "\n")).alias("caption"),
        F.array_sort(F.array_distinct(F.flatten(F.transform("messages", lambda m: m["objects"])))).alias("objects"))


def reconcile_with_source(raw: DataFrame, exports: DataFrame) -> DataFrame:
    """Messages in which the raw table and a full export of the channels differ.

    status: lost (only exported), deleted (only stored) or changed; differences: what changed, of the columns
    COMPARED, where no exported row of the message has the stored value; held_by: the channel whose message took a
    lost one's id. Stored messages of channels that the export lacks are left out. Both sides meet in one
    aggregation by channel and id, so repeated export rows are reduced before the shuffle.
    """
    values = F.struct(*COMPARED)
    exported = flatten_messages(exports)
    covered = raw.join(broadcast_if_small(exported.select("channel").distinct()), "channel", "left_semi")
    both = covered.select("channel", "id", values.alias("stored"), F.lit(None).cast(covered.select(values.alias("v")).schema["v"].dataType).alias("source"))
    both = both.unionByName(exported.select("channel", "id", F.lit(None).cast(both.schema["stored"].dataType).alias("stored"), values.alias("source")))
    merged = both.groupBy("channel", "id").agg(F.max("stored").alias("stored"), F.collect_set("source").alias("source"))
    same = lambda c: F.exists("source", lambda s: s[c].eqNullSafe(F.col("stored")[c]))
    changed = F.array_compact(F.array(*(F.when(~same(c), F.lit(c)) for c in COMPARED)))
    status = F.when(F.col("stored").isNull(), "lost").when(F.size("source") == 0, "deleted").when(F.size(changed) > 0, "changed")
    found = merged.select("channel", "id", status.alias("status"), changed.alias("differences")).where("status is not null")
    found = found.withColumn("differences", F.when(F.col("status") == "changed", F.col("differences")).otherwise(F.array().cast("array<string>")))
    lost = found.where("status = 'lost'").select("id")
    holders = semi_join_small(raw.select("id", "channel"), lost, ["id"]).groupBy("id").agg(F.min("channel").alias("holder"))
    return found.join(holders, "id", "left").select(
        "channel", "id", "status", "differences", F.when(F.col("status") == "lost", F.col("holder")).alias("held_by"))
