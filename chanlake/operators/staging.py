"""The staging model: raw messages renamed, cleaned, flagged, empty rows dropped.

Staging is a projection and a filter over the raw table; it never shuffles and
is published as a view.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.functions.text import clean_text as _clean
from chanlake.functions.text import text_flags as _flags
from chanlake.sources.tables import materialize

STAGING_COLUMNS = ("id", "date", "message_text", "from_id", "chat_id", "media", "channel", "file_path",
                   "loaded_at", "message_text_clean", "has_url", "has_hashtag", "has_mention")


def has_content() -> Column:
    """Text that is not NULL or '' (whitespace counts), or media that is true."""
    return (_clean("message") != "") | F.coalesce(F.col("media"), F.lit(False))


def clean_text(raw: DataFrame) -> DataFrame:
    """id, message_text (the message unchanged) and message_text_clean (NULL as '')."""
    return raw.select("id", F.col("message").alias("message_text"), _clean("message").alias("message_text_clean"))


def text_flags(raw: DataFrame) -> DataFrame:
    """id with has_url, has_hashtag and has_mention, by substring tests on the text."""
    return raw.select("id", *[c.alias(name) for name, c in _flags("message").items()])


def drop_empty_messages(raw: DataFrame) -> DataFrame:
    """Raw rows with text or media; (NULL, NULL) and ('', false) go, ('', true) and (' ', false) stay."""
    return raw.where(has_content())


def stg_messages(raw: DataFrame) -> DataFrame:
    """The staging view over the raw table, 13 columns."""
    kept = drop_empty_messages(raw)
    return kept.select(
        "id", "date", F.col("message").alias("message_text"), "from_id", "chat_id", "media", "channel",
        "file_path", "loaded_at", _clean("message").alias("message_text_clean"),
        *[c.alias(name) for name, c in _flags("message").items()],
    )


def publish_staging(raw: DataFrame, name: str = "stg_messages") -> DataFrame:
    """Register staging as a temporary view and return it."""
    return materialize(stg_messages(raw), name, "view")
