"""Substring search through an index of three-letter runs.

The index lists, for every run of three characters, the messages that contain it and the table file that holds
them. A search looks up the runs of its literal parts; only files with a message that has them all are read, and
those messages are then compared with the whole pattern. Files that are not indexed yet are read as before, so the
result is always that of a search through all texts.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.functions.text import like_pattern
from chanlake.operators import reports
from chanlake.operators.sizing import semi_join_small
from chanlake.session import materialize_once
from chanlake.sources.indexes import TableIndex, read_files
from chanlake.sources.tables import ParquetTable

RUN = 3
PARTS = 64
SCHEMA = T.StructType([
    T.StructField("letters", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("message_id", T.LongType()),
])


def _runs(messages: DataFrame) -> DataFrame:
    # The look-ahead matches nothing itself, so the runs overlap.
    runs = F.regexp_extract_all(F.lower("message"), F.lit(f"(?s)(?=(.{{{RUN}}}))"), F.lit(1))
    found = messages.select(F.explode(F.array_distinct(runs)).alias("letters"), "file", F.col("id").alias("message_id"))
    return found.withColumn("part", F.pmod(F.xxhash64("letters"), F.lit(PARTS)).cast("int"))


def letter_index(table: ParquetTable, path: str) -> TableIndex:
    """The index at ``path`` of a raw message table; ``update`` adds the files that it lacks."""
    return TableIndex(table, path, SCHEMA, _runs)


def literal_parts(pattern: str) -> list[str]:
    """The runs of characters in a LIKE pattern that stand for themselves, without wildcards between them."""
    parts = [""]
    for escaped, wildcard, plain in re.findall(r"(?s)\\(.)|([%_])|(.)", pattern):
        if wildcard:
            parts.append("")
        else:
            parts[-1] += escaped or plain
    return [p for p in parts if p]


def candidates(spark: SparkSession, index: TableIndex, query: str, literal: bool = False) -> DataFrame:
    """Messages that may match a query: all that do, and some more. Few files are read for a rare query."""
    # Spark lowers query and texts alike.
    pattern = spark.range(1).select(F.lower(F.lit(query if literal else like_pattern(query)))).first()[0]
    letters = {p[i:i + RUN] for p in ([pattern] if literal else literal_parts(pattern)) for i in range(len(p) - RUN + 1)}
    if not letters:
        return index.table.read(spark)
    wanted = spark.createDataFrame([(x,) for x in sorted(letters)], "letters string")
    parts = [r[0] for r in wanted.select(F.pmod(F.xxhash64("letters"), F.lit(PARTS))).distinct().collect()]
    hits = index.parts(spark, parts).where(F.col("letters").isin(sorted(letters))).groupBy("file", "message_id").agg(
        F.count_distinct("letters").alias("n")).where(F.col("n") == len(letters))
    hits = materialize_once(hits.select("file", F.col("message_id").alias("id")), "letter-hits")
    files = [r["file"] for r in hits.select("file").distinct().collect()]
    found = semi_join_small(read_files(spark, index.table, files), hits, ["file", "id"])
    return found.unionByName(read_files(spark, index.table, index.new_files(spark))).drop("file")


def search_messages(spark: SparkSession, index: TableIndex, query: str, limit: int = 20, literal: bool = False) -> DataFrame:
    """What ``reports.search_messages`` finds in the index's table, without reading every text."""
    reports.check_query(query)
    reports.check_limit(limit)
    return reports.search_messages(candidates(spark, index, query, literal), query, limit, literal)
