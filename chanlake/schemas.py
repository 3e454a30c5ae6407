"""Fixed schemas of the tables chanlake reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw message table, key `id`: one row per loaded message.
RAW_MESSAGES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("message", T.StringType()),
    T.StructField("from_id", T.LongType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("media", T.BooleanType()),
    T.StructField("channel", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# Raw messages under the key (channel, id), and the detections that go with them.
KEYED_MESSAGES = T.StructType([*RAW_MESSAGES.fields, T.StructField("restored", T.BooleanType())])

# Stored detections, key (message_id, object_class, confidence).
IMAGE_DETECTIONS = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("object_class", T.StringType()),
    T.StructField("confidence", T.DoubleType()),
    T.StructField("detected_at", T.TimestampType()),
])

KEYED_DETECTIONS = T.StructType([T.StructField("channel", T.StringType()), *IMAGE_DETECTIONS.fields])

# Landing files as rows: one row per file under the landing root.
LANDING_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.StringType()),
])

# Downloaded media as rows.
IMAGE_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

# Nested messages as the messaging service returns them.
MESSAGE_EXPORTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("message", T.StringType()),
    T.StructField("from_id", T.StructType([T.StructField("user_id", T.LongType())])),
    T.StructField("chat", T.StructType([T.StructField("id", T.LongType())])),
    T.StructField("media", T.StructType([T.StructField("kind", T.StringType())])),
    T.StructField("channel", T.StringType()),
])

# Scrape registry: one row per channel handle.
CHANNELS = T.StructType([
    T.StructField("channel", T.StringType()),
    T.StructField("chat_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("added_at", T.TimestampType()),
])

# Detector label map.
CLASS_LABELS = T.StructType([
    T.StructField("class_id", T.IntegerType()),
    T.StructField("object_class", T.StringType()),
])

# One element of a landing JSON array, as loaded (before lineage columns).
LANDING_ELEMENT_FIELDS = ("id", "date", "message", "from_id", "chat_id", "media")

# Detector output per image.
DETECTOR_OUTPUT = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("class_ids", T.ArrayType(T.IntegerType())),
    T.StructField("scores", T.ArrayType(T.DoubleType())),
    T.StructField("error", T.StringType()),
])

# Quarantined landing files: one row per rejected file and load.
QUARANTINE = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("quarantined_at", T.TimestampType()),
])
