"""An index from words to messages, kept as an append-only Parquet folder.

The folder is partitioned by a hash of the word and its files are sorted by word, so a lookup lists one
partition and reads the row groups that can hold the word. Partition ``INDEXED`` has one row per indexed
message. Words and these rows are written by one append: a message is indexed wholly or not at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.functions.text import composed
from chanlake.operators.reports import check_limit, check_query
from chanlake.operators.sizing import semi_join_small
from chanlake.session import materialize_once
from chanlake.sources.indexes import append_parts
from chanlake.sources.tables import ParquetTable

# Letters, combining marks and decimal digits; everything else separates words.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
PARTS = 64
INDEXED = -1
SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("message_id", T.LongType()),
    T.StructField("occurrences", T.LongType()),
    T.StructField("part", T.IntegerType()),
])


def _part(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(PARTS)).cast("int")


def message_words(messages: DataFrame) -> DataFrame:
    """(word, message_id, occurrences) of every message, in lower case and normal form C."""
    words = F.regexp_extract_all(F.lower(composed("message")), F.lit(WORD), F.lit(0))
    return messages.select(F.explode(words).alias("word"), F.col("id").alias("message_id")).groupBy(
        "word", "message_id").agg(F.count("*").alias("occurrences"))


def update_index(messages: DataFrame, path: str) -> None:
    """Add the words of all messages that the index at ``path`` does not hold yet; creates the index if missing."""
    fresh = messages.select("id", "message").where("id is not null")
    table = ParquetTable(path, SCHEMA)
    if table.exists(messages.sparkSession):
        held = table.appended(messages.sparkSession).where(F.col("part") == INDEXED)
        fresh = fresh.join(held.select(F.col("message_id").alias("id")), "id", "left_anti")
    fresh = materialize_once(fresh, "unindexed")  # both halves below must see the same messages
    marks = fresh.select(F.lit(None).cast("string").alias("word"), F.col("id").alias("message_id"),
                         F.lit(None).cast("long").alias("occurrences"), F.lit(INDEXED).alias("part")).distinct()
    rows = message_words(fresh).withColumn("part", _part(F.col("word"))).unionByName(marks)
    append_parts(rows, path, "word", "message_id")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All (word, message_id, occurrences) of the index."""
    rows = ParquetTable(path, SCHEMA).appended(spark)
    return rows.where(F.col("part") != INDEXED).select("word", "message_id", "occurrences")


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """(message_id, occurrences) of the messages with one word, given in lower case and normal form C."""
    rows = ParquetTable(path, SCHEMA).appended(spark)
    return rows.where((F.col("part") == _part(F.lit(word))) & (F.col("word") == word)).select("message_id", "occurrences")


def search_by_words(messages: DataFrame, path: str, query: str, limit: int = 20) -> DataFrame:
    """The newest messages that contain all words of ``query``, found through the index at ``path``.

    Messages that the index lacks are added first. Case, order, repeats and the normal form of letters don't
    matter; parts of words don't match, and a query without words matches nothing. Ordered by date descending
    with NULL dates first, then id descending. The texts read are those of the rows returned.
    """
    check_query(query)
    check_limit(limit)
    spark = messages.sparkSession
    update_index(messages, path)
    asked = message_words(spark.createDataFrame([(0, query)], "id long, message string"))
    words = {r["word"]: r["part"] for r in asked.select("word", _part(F.col("word")).alias("part")).collect()}
    rows = ParquetTable(path, SCHEMA).appended(spark).where(F.col("part").isin([*words.values()]) & F.col("word").isin([*words]))
    hits = rows.groupBy("message_id").agg(F.count_distinct("word").alias("n")).where(F.col("n") == len(words))
    newest = (F.col("date").desc_nulls_first(), F.col("id").desc())
    dated = semi_join_small(messages.select("id", "date"), hits.select(F.col("message_id").alias("id")), ["id"])
    ids = [r["id"] for r in dated.orderBy(*newest).limit(limit).collect()]
    found = messages.where(F.col("id").isin(ids)).orderBy(*newest).limit(limit)
    return found.select(F.col("id").alias("message_id"), "channel", F.col("message").alias("text"), "date")
