"""Indexes beside append-only tables, brought up to date from the files that were added since.

An index is a Parquet folder with a partition for each part of its values. Partition ``MARKS`` names the table's
files that are indexed. Index rows and the marks of their files are written by one append, so after a stopped
update a file is indexed wholly or not at all, and the next update goes on from there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.sources.tables import ParquetTable

MARKS = -1
SPREAD = 16  # tasks that share one part of an index, so that a frequent value is not left to one of them


def append_parts(rows: DataFrame, path: str, value: str, key: str) -> None:
    """Append index rows to the folder of their ``part``, each file sorted by ``value``.

    Rows are dealt out by hash, so they are computed once; ranges would first compute all of them to find their bounds.
    """
    share = F.pmod(F.xxhash64(key), F.lit(SPREAD))
    rows.repartition("part", share).sortWithinPartitions("part", value).write.partitionBy("part").mode("append").parquet(path)


def read_files(spark: SparkSession, table: ParquetTable, files: Iterable[str]) -> DataFrame:
    """The rows of some of a table's files, as ``inputFiles`` names them, with the column ``file``."""
    paths = [unquote(f) for f in files]
    if not paths:
        return spark.createDataFrame([], T.StructType([*table.schema.fields, T.StructField("file", T.StringType())]))
    return spark.read.schema(table.schema).parquet(*paths).select(*table.schema.fieldNames(), F.col("_metadata.file_path").alias("file"))


@dataclass(frozen=True)
class TableIndex:
    """An index of ``table`` at ``path``; ``entries`` turns table rows (with ``file``) into index rows.

    Index rows have the columns of ``schema``, then ``part``, a number from 0 on that look-ups restrict.
    """

    table: ParquetTable
    path: str
    schema: T.StructType
    entries: Callable[[DataFrame], DataFrame]

    def _stored(self) -> ParquetTable:
        fields = [f for f in self.schema.fields if f.name != "file"]
        return ParquetTable(self.path, T.StructType([*fields, T.StructField("file", T.StringType()), T.StructField("part", T.IntegerType())]))

    def new_files(self, spark: SparkSession) -> list[str]:
        """Files of the table that are not indexed yet."""
        stored = self._stored()
        held = {r["file"] for r in stored.appended(spark).where(F.col("part") == MARKS).select("file").collect()} if stored.exists(spark) else set()
        return sorted(set(self.table.read(spark).inputFiles()) - held)

    def update(self, spark: SparkSession) -> int:
        """Index the files added since the last update; returns their number."""
        files = self.new_files(spark)
        if not files:
            return 0
        columns = self._stored().schema.fieldNames()
        rows = self.entries(read_files(spark, self.table, files))
        marks = spark.createDataFrame([(f, MARKS) for f in files], "file string, part int")
        rows = rows.unionByName(marks, allowMissingColumns=True).select(*columns)
        append_parts(rows, self.path, columns[0], columns[-3])
        return len(files)

    def parts(self, spark: SparkSession, parts: Iterable[int]) -> DataFrame:
        """The index rows of some parts; the folders of the others are not read."""
        stored = self._stored()
        return stored.ensure(spark).appended(spark).where(F.col("part").isin(sorted(set(parts) - {MARKS})))


def key_index(table: ParquetTable, path: str, column: str = "id", span: int = 1 << 20) -> "KeyIndex":
    """An index of the values of a whole-number column, in parts of ``span`` values each."""
    schema = T.StructType([T.StructField(column, T.LongType())])

    def entries(rows: DataFrame) -> DataFrame:
        return rows.where(F.col(column).isNotNull()).select(column, _part(column, span)).distinct()

    return KeyIndex(table, path, schema, entries, column, span)


def _part(column: str, span: int):
    # Negative keys share part 0.
    return F.greatest(F.floor(F.col(column) / span), F.lit(0)).cast("int").alias("part")


@dataclass(frozen=True)
class KeyIndex(TableIndex):
    """Which keys a table holds, so that a load of few keys need not read all of them."""

    column: str = "id"
    span: int = 1 << 20

    def near(self, keys: DataFrame, name: str | None = None) -> DataFrame:
        """All stored keys in the parts that ``keys`` touch, after an update; ``name``: the column in ``keys`` and the result."""
        spark, name = keys.sparkSession, name or self.column
        self.update(spark)
        touched = [r["part"] for r in keys.where(F.col(name).isNotNull()).select(_part(name, self.span)).distinct().collect()]
        return self.parts(spark, touched).select(F.col(self.column).alias(name))
