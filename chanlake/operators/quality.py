"""Data-quality checks: each returns the violating rows; no rows means pass.

``quality_report`` runs the warehouse's 24 checks over staging and the four
marts and counts the failing rows of each. Counts are aggregates, so nothing
but the 24 totals reaches the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.operators.sizing import broadcast_if_small


REPORT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
])


class QualityCheckFailed(RuntimeError):
    """Raised when a quality report has failing checks."""


def check_not_null(df: DataFrame, columns: list[str], key: str = "id") -> DataFrame:
    """One row (key, column_name) per row and listed column that is NULL."""
    parts = [df.where(F.col(c).isNull()).select(F.col(key), F.lit(c).alias("column_name")) for c in columns]
    return reduce(DataFrame.unionByName, parts)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur twice or more, with their occurrences."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.where(F.col("occurrences") > 1)


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    keys = parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct()
    return child.where(F.col(column).isNotNull()).join(keys, column, "left_anti")


def check_text_or_media(raw: DataFrame) -> DataFrame:
    """Rows whose text is NULL or '' and whose media is false; NULL media passes."""
    empty = F.coalesce(F.col("message"), F.lit("")) == ""
    return raw.where(empty & F.col("media").eqNullSafe(False))


def _count(df: DataFrame, model: str, check: str, column: str | None) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(model).alias("model"), F.lit(check).alias("check_name"),
        F.lit(column).cast("string").alias("column_name"), F.col("failures").cast("long"))


def _unique_count(df: DataFrame, model: str, column: str) -> DataFrame:
    return _count(check_unique(df, column), model, "unique", column)


def model_checks(df: DataFrame, model: str, not_null: list[str],
                 relationships: list[tuple[str, DataFrame, str, bool]] = (),
                 measured: dict | None = None) -> DataFrame:
    """Not-null and relationship failure counts of one model, from a single pass over it.

    Each parent's distinct keys are left-joined to the model, and one aggregate
    counts NULL columns and non-NULL keys without a parent. A relationship
    marked as a dimension has its keys measured and broadcast when small; a
    fact parent is joined with a shuffle and never held in memory.
    ``measured`` shares measured dimension keys between the models of a report.
    """
    measured = {} if measured is None else measured
    joined = df
    found = []
    for i, (column, parent, field, dimension) in enumerate(relationships):
        flag = f"_parent_{i}"
        if dimension and (id(parent), field) in measured:
            base = measured[(id(parent), field)]
        else:
            base = parent.select(F.col(field).alias("_key")).where(F.col("_key").isNotNull()).distinct()
            if dimension:
                base = broadcast_if_small(base)
                measured[(id(parent), field)] = base
        # A broadcast hint on the measured keys carries through this projection.
        keys = base.select(F.col("_key").alias(f"_key_{i}"), F.lit(True).alias(flag))
        joined = joined.join(keys, joined[column] == keys[f"_key_{i}"], "left")
        found.append((column, flag))
    counts = [F.count_if(F.col(c).isNull()).alias(f"not_null:{c}") for c in not_null]
    counts += [F.count_if(F.col(c).isNotNull() & F.col(flag).isNull()).alias(f"relationships:{c}")
               for c, flag in found]
    names = [f"not_null:{c}" for c in not_null] + [f"relationships:{c}" for c, _ in found]
    agg = joined.agg(*counts)
    long = agg.unpivot([], names, "check", "failures")
    parts = F.split(F.col("check"), ":")
    return long.select(F.lit(model).alias("model"), parts[0].alias("check_name"), parts[1].alias("column_name"),
                       F.col("failures").cast("long"))


def quality_report(stg: DataFrame, dim_channels: DataFrame, dim_dates: DataFrame,
                   fct_messages: DataFrame, fct_detections: DataFrame) -> DataFrame:
    """All 24 checks as (model, check_name, column_name, failures).

    Every model is read once for its not-null and relationship checks and once
    more per uniqueness check.
    """
    text_or_media = check_text_or_media(stg.withColumnRenamed("message_text", "message"))
    measured: dict = {}
    parts = [
        model_checks(stg, "stg_messages", ["id", "chat_id", "channel", "date"]),
        model_checks(dim_channels, "dim_channels", ["channel_id", "channel", "chat_id"]),
        _unique_count(dim_channels, "dim_channels", "channel_id"),
        _unique_count(dim_channels, "dim_channels", "chat_id"),
        model_checks(dim_dates, "dim_dates", ["date_id"]),
        _unique_count(dim_dates, "dim_dates", "date_id"),
        model_checks(fct_messages, "fct_messages", ["message_id"],
                     [("channel_id", dim_channels, "channel_id", True), ("date_id", dim_dates, "date_id", True)],
                     measured),
        _unique_count(fct_messages, "fct_messages", "message_id"),
        model_checks(fct_detections, "fct_image_detections",
                     ["message_id", "channel_id", "date_id", "object_class", "confidence"],
                     [("message_id", fct_messages, "message_id", False),
                      ("channel_id", dim_channels, "channel_id", True), ("date_id", dim_dates, "date_id", True)],
                     measured),
        _count(text_or_media, "stg_messages", "text_or_media", None),
    ]
    return reduce(DataFrame.unionByName, parts)


def failed_checks(report: DataFrame) -> list[tuple[str, str, str | None, int]]:
    """The checks with failures, collected (a report has 24 rows)."""
    rows = report.where(F.col("failures") > 0).collect()
    return [(r["model"], r["check_name"], r["column_name"], r["failures"]) for r in rows]


def assert_passed(report: DataFrame) -> None:
    """Raise QualityCheckFailed when any check has failures."""
    failed = failed_checks(report)
    if failed:
        listed = ", ".join(f"{m}.{c}({col})={n}" for m, c, col, n in failed)
        raise QualityCheckFailed(f"{len(failed)} quality checks failed: {listed}")
