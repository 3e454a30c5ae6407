"""Append-only Parquet tables with fixed schemas.

A table is a folder of Parquet files written only by appends, optionally
layered over read-only seed locations holding earlier contents (for example a
table exported by another system). Nothing here deletes or rewrites files:
the loaders enforce keys with anti joins before they append, so a table only
grows, and a failed append leaves the committed files as they were.

Appends are idempotent for one writer at a time; two concurrent loaders could
both insert the same new key.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet location with a fixed schema, keeping only its columns."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table at ``path``, over optional read-only ``seeds``."""

    path: str
    schema: T.StructType
    seeds: tuple[str, ...] = field(default=())
    cluster_by: tuple[str, ...] = field(default=())

    def exists(self, spark: SparkSession) -> bool:
        """Whether the table folder exists (resolving a read lists it; nothing is read)."""
        try:
            spark.read.schema(self.schema).parquet(self.path)
            return True
        except AnalysisException:
            return False

    def ensure(self, spark: SparkSession) -> "ParquetTable":
        """Create the table folder, with no rows, when it is missing."""
        if not self.exists(spark):
            spark.createDataFrame([], self.schema).write.mode("append").parquet(self.path)
        return self

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows: the seeds, then everything appended at ``path``."""
        self.ensure(spark)
        df = read_parquet(spark, self.path, self.schema)
        for seed in self.seeds:
            df = read_parquet(spark, seed, self.schema).unionByName(df)
        return df

    def appended(self, spark: SparkSession) -> DataFrame:
        """Only the rows appended at ``path`` (no seeds)."""
        self.ensure(spark)
        return read_parquet(spark, self.path, self.schema)

    def append(self, df: DataFrame) -> int:
        """Append rows, cast to the table schema; returns the rows written.

        With ``cluster_by`` each new file holds one range of those columns, in
        order, so that file statistics let filters on them skip most files; a
        small append becomes one file. Finding the ranges reads ``df`` twice:
        write costly rows once before (``materialize_once``). The row count is
        observed during the write, not by another job.
        """
        cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields]
        rows = df.select(*cols)
        if self.cluster_by:
            rows = rows.repartitionByRange(*self.cluster_by).sortWithinPartitions(*self.cluster_by)
        seen = Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(self.path)
        return int(seen.get.get("rows", 0))

    def compact(self, spark: SparkSession, path: str) -> "ParquetTable":
        """This table, seeds included, rewritten to the new folder ``path`` in few, clustered files.

        Daily and streamed appends add small files whose ranges overlap. The old folder stays as it
        is; later runs use the returned table.
        """
        new = replace(self, path=path, seeds=())
        new.append(self.read(spark))
        return new


VERSIONS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("folder", T.StringType()),
    T.StructField("at", T.TimestampType()),
])


@dataclass(frozen=True)
class Versions:
    """Which folder holds the current version of something that is replaced as a whole.

    A new version is written to a folder of its own and named here once it is complete, so
    readers never see half of one, and a failed run leaves the old version current.
    """

    path: str

    def publish(self, spark: SparkSession, name: str, folder: str) -> None:
        """Make ``folder`` the current version of ``name``."""
        row = spark.createDataFrame([(name, folder)], "name string, folder string").withColumn("at", F.current_timestamp())
        ParquetTable(self.path, VERSIONS).append(row)

    def all_current(self, spark: SparkSession) -> dict[str, str]:
        """The folder published last for each name. Reading creates nothing."""
        table = ParquetTable(self.path, VERSIONS)
        if not table.exists(spark):
            return {}
        last = table.appended(spark).groupBy("name").agg(F.max(F.struct("at", "folder"))["folder"].alias("folder"))
        return {r["name"]: r["folder"] for r in last.collect()}

    def current(self, spark: SparkSession, name: str) -> str | None:
        """The folder published last for ``name``; None when there is none."""
        return self.all_current(spark).get(name)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a model: as a temporary view (``kind="view"``) or as a table written to a new ``path``.

    A table is written once to a folder that must not exist yet, so a
    published table is never overwritten in place; readers switch to a new
    build by its path. Returns the published DataFrame.
    """
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df
    if kind != "table" or not path:
        raise ValueError("kind must be 'view', or 'table' with a path")
    df.write.mode("errorifexists").parquet(path)
    published = df.sparkSession.read.parquet(path)
    published.createOrReplaceTempView(name)
    return published
