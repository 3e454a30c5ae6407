"""Audit columns: load, detection and build times stamped on rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def audit_stamps(names: tuple[str, ...] = ("created_at", "updated_at"), at: dt.datetime | None = None) -> list:
    """Timestamp columns ``names``, all set to ``at`` (default: now, taken once on the driver)."""
    at = at or dt.datetime.now(dt.timezone.utc)
    stamp = F.lit(at).cast("timestamp")
    return [stamp.alias(n) for n in names]


def audit_columns(df: DataFrame, names: tuple[str, ...] = ("created_at", "updated_at"),
                  at: dt.datetime | None = None) -> DataFrame:
    """Add timestamp columns ``names`` set to ``at`` (default: now, taken once on the driver).

    One literal for the whole write keeps the stamp identical on every row and
    every retried task, which ``current_timestamp()`` per query also gives but
    a fixed ``at`` makes repeatable.
    """
    return df.select("*", *audit_stamps(names, at))
