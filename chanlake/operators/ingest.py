"""Landing files to raw messages: lineage, validation, first-write-wins merge.

A landing file is a row (path, modified_at, length, content) whose path ends in
``.json`` (case-sensitive). Its folder is the scrape day and its file name
without ``.json`` the channel. A file loads only as a whole: its content must be
one JSON array of objects, each with keys ``id`` (a JSON integer) and ``date``
(null, or ISO 8601 text with an offset naming a real instant); ``message`` must
be a string and ``from_id``/``chat_id`` integers and ``media`` a boolean, each
null or missing. Other keys are ignored; of a key that an object repeats, the last value counts.

Validation runs per file with higher-order functions over the parsed array, so
it needs no shuffle; a file holds at most one scrape of one channel. The merge
into the raw table is an aggregation on ``id`` (with map-side partial
aggregation, so a hot id is combined before the shuffle) and an anti join
against the stored ids; when a load offers few ids, the stored ids are probed
against a broadcast of them instead of being shuffled.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chanlake.functions.calendar import utc_date
from chanlake.operators.registry import block_list, without_blocked
from chanlake.operators.sizing import anti_join_small, semi_join_small
from chanlake.schemas import QUARANTINE, RAW_MESSAGES
from chanlake.session import materialize_once
from chanlake.sources.indexes import KeyIndex
from chanlake.sources.tables import ParquetTable

log = logging.getLogger(__name__)

RAW_COLUMNS = RAW_MESSAGES.fieldNames()
PAYLOAD = ("id", "date", "message", "from_id", "chat_id", "media", "channel")

# ISO 8601 date-time with an offset (or Z), as the scraper writes it.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

REASON_NOT_ARRAY = "not_json_array"
REASON_MISSING_KEY = "missing_key"
REASON_BAD_VALUE = "bad_value"


def now_utc() -> dt.datetime:
    """The current time, for audit columns."""
    return dt.datetime.now(dt.timezone.utc)


def landing_only(files: DataFrame) -> DataFrame:
    """Rows whose path ends in '.json' exactly; '.JSON', '.json.tmp' and '.txt' are not landing files."""
    return files.where(F.col("path").endswith(".json"))


def day_of(path) -> Column:
    """The parent folder of a path read as a yyyy-MM-dd date; NULL when it is not one."""
    p = F.col(path) if isinstance(path, str) else path
    folder = F.regexp_extract(p, r"([^/]*)/[^/]*$", 1)
    return F.when(folder.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(folder, "yyyy-MM-dd"))


def channel_of(path) -> Column:
    """The file name without its final '.json', kept exactly (spaces, dots, case, any script)."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)\.json$", 1)


def file_lineage(files: DataFrame) -> DataFrame:
    """path, day and channel of every landing file; content is not looked at."""
    return landing_only(files).select("path", day_of("path").alias("day"), channel_of("path").alias("channel"))


_ELEMENT_SQL = f"""
transform(
  _array,
  v -> named_struct(
    'well_formed',
      coalesce(startswith(schema_of_variant(v), 'OBJECT'), false)
      AND try_variant_get(v, '$.id') IS NOT NULL
      AND try_variant_get(v, '$.date') IS NOT NULL,
    'values_ok',
      coalesce(schema_of_variant(try_variant_get(v, '$.id')) = 'BIGINT', false)
      AND (coalesce(schema_of_variant(try_variant_get(v, '$.date')) = 'VOID', false)
           OR (coalesce(schema_of_variant(try_variant_get(v, '$.date')) = 'STRING', false)
               AND coalesce(try_variant_get(v, '$.date', 'string') rlike '{ISO_WITH_OFFSET.replace("\\", "\\\\")}', false)
               AND try_cast(try_variant_get(v, '$.date', 'string') AS TIMESTAMP) IS NOT NULL))
      AND coalesce(schema_of_variant(try_variant_get(v, '$.message')) IN ('VOID', 'STRING'), true)
      AND coalesce(schema_of_variant(try_variant_get(v, '$.from_id')) IN ('VOID', 'BIGINT'), true)
      AND coalesce(schema_of_variant(try_variant_get(v, '$.chat_id')) IN ('VOID', 'BIGINT'), true)
      AND coalesce(schema_of_variant(try_variant_get(v, '$.media')) IN ('VOID', 'BOOLEAN'), true),
    'id', try_variant_get(v, '$.id', 'bigint'),
    'date', try_cast(try_variant_get(v, '$.date', 'string') AS TIMESTAMP),
    'message', try_variant_get(v, '$.message', 'string'),
    'from_id', try_variant_get(v, '$.from_id', 'bigint'),
    'chat_id', try_variant_get(v, '$.chat_id', 'bigint'),
    'media', try_variant_get(v, '$.media', 'boolean')
  )
)
"""


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_landing(files: DataFrame) -> DataFrame:
    """One row per landing file with its parsed elements and verdict.

    Columns: file_path, day, channel, modified_at, offered (elements, NULL when
    the content is not one JSON array), reason (NULL when valid), elements.

    The content is parsed once per file: each step reads the previous step's
    columns, and the expensive parse is referenced, never repeated (filters on
    the verdict would be pushed below the parse and copy it, so the consumers
    below select valid files with a generator instead).
    """
    content = F.col("content")
    # In an object of its own, the array must be all there is: text after it breaks the parse, and
    # content that closes the object itself adds a key.
    wrapped = F.concat(F.lit('{"a":'), content, F.lit("}"))
    arrays = landing_only(files).select(
        F.col("path").alias("file_path"), day_of("path").alias("day"), channel_of("path").alias("channel"),
        F.col("modified_at"), content, F.from_json(wrapped, "a array<variant>", _STRICT_JSON)["a"].alias("_array"),
        F.size(F.json_object_keys(wrapped)).alias("_keys"),
    )
    is_array = (
        F.col("_array").isNotNull()
        & ~content.startswith("\ufeff")
        & (F.col("_keys") == 1)
    )
    df = arrays.select(
        "file_path", "day", "channel", "modified_at", is_array.alias("is_array"),
        F.when(is_array, F.expr(_ELEMENT_SQL)).alias("elements"),
    )
    elements = F.col("elements")
    reason = (
        F.when(~F.col("is_array"), F.lit(REASON_NOT_ARRAY))
        .when(F.exists(elements, lambda x: ~x["well_formed"]), F.lit(REASON_MISSING_KEY))
        .when(F.exists(elements, lambda x: ~x["values_ok"]), F.lit(REASON_BAD_VALUE))
    )
    return df.select(
        "file_path", "day", "channel", "modified_at",
        F.when(F.col("is_array"), F.size(elements).cast("long")).alias("offered"),
        reason.alias("reason"),
        elements,
    )


def reject_bad_files(parsed: DataFrame) -> DataFrame:
    """Files that cannot be loaded, with the reason: not_json_array, missing_key or bad_value."""
    reason = F.col("reason")
    return parsed.select("file_path", F.explode(F.when(reason.isNotNull(), F.array(reason))).alias("reason"))


def landing_elements(parsed: DataFrame) -> DataFrame:
    """One row per element of every valid file, with lineage and 0-based position."""
    valid_elements = F.when(F.col("reason").isNull(), F.col("elements"))
    exploded = parsed.select(
        "file_path", "day", "channel", "modified_at",
        F.posexplode(valid_elements).alias("pos", "e"),
    )
    return exploded.select(
        "file_path", F.col("pos").cast("int").alias("pos"),
        *[F.col("e")[c].alias(c) for c in PAYLOAD if c != "channel"],
        "channel", "day", "modified_at",
    )


def read_landing(files: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """Typed message rows of the valid landing files of one scrape day (all days when None).

    The day is taken from the folder name before any content is parsed, so
    other days' files are never parsed.
    """
    landing = landing_only(files)
    if day is not None:
        landing = landing.where(day_of("path") == F.lit(str(day)).cast("date"))
    cols = ["file_path", "pos", "id", "date", "message", "from_id", "chat_id", "media", "channel"]
    return landing_elements(parse_landing(landing)).select(*cols)


def first_per_key(elements: DataFrame, key: str | tuple[str, ...] = "id",
                  order: tuple[str, ...] = ("file_path", "pos"),
                  keep: tuple[str, ...] = PAYLOAD + ("file_path", "pos")) -> DataFrame:
    """Per key, the element that sorts first by ``order`` (binary order), and ``offers``.

    A grouped ``min`` over a struct led by the order columns: the aggregation is
    partial on each map partition, so a key offered many times is reduced before
    the shuffle. Unlike ``dropDuplicates`` the winner is deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in keep if c not in order and c not in keys]
    agg = elements.groupBy(*keys).agg(
        F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("w"),
        F.count(F.lit(1)).alias("offers"),
    )
    return agg.select(*keys, *[F.col("w")[c].alias(c) for c in list(order) + rest], "offers")


# The raw table's key. Message ids are per channel, so with this default a
# message of another channel that reuses an id is dropped (see
# id_collision_report); MESSAGE_KEY_PER_CHANNEL keeps both.
MESSAGE_KEY = ("id",)
MESSAGE_KEY_PER_CHANNEL = ("channel", "id")


def _winners(elements: DataFrame, order: tuple[str, ...], key: tuple[str, ...] = MESSAGE_KEY) -> DataFrame:
    return first_per_key(elements, key=key, order=order, keep=PAYLOAD + ("file_path", "pos") + tuple(order))


def _fresh(winners: DataFrame, stored: DataFrame, key: tuple[str, ...] = MESSAGE_KEY) -> DataFrame:
    fresh = anti_join_small(winners, stored, list(key))
    return fresh.select(*[c for c in RAW_COLUMNS if c != "loaded_at"])


def new_messages(elements: DataFrame, stored: DataFrame, order: tuple[str, ...] = ("file_path", "pos"),
                 key: tuple[str, ...] = MESSAGE_KEY) -> DataFrame:
    """Winning elements whose key is not stored yet, as raw columns without loaded_at."""
    return _fresh(_winners(elements, order, key), stored, key)


def allowed(elements: DataFrame, table: ParquetTable) -> DataFrame:
    """Elements of channels that are not taken down in the table's warehouse; every load goes through this."""
    return without_blocked(elements, block_list(elements.sparkSession, table), F.col("channel"), F.col("chat_id"))


def load_messages(elements: DataFrame, table: ParquetTable, at: dt.datetime | None = None,
                  order: tuple[str, ...] = ("file_path", "pos"), key: tuple[str, ...] = MESSAGE_KEY,
                  index: KeyIndex | None = None) -> DataFrame:
    """Insert-if-absent merge of elements into the raw table; returns the rows inserted.

    Stored rows never change, even when offered again with new text. A new key
    takes the element that sorts first by ``order``. All rows of one load share
    ``loaded_at``; a rerun inserts nothing. Messages of channels taken down are left out. ``key``
    is ``("id",)`` by default; a table loaded with ``("channel", "id")`` must
    keep that key in every load. With ``index``, an index of the table's ids, only
    the stored ids near the offered ones are read, not those of the whole table.
    """
    spark = elements.sparkSession
    at = at or now_utc()
    winners = _winners(allowed(elements, table), order, key)
    if index is None:
        stored = table.read(spark)
    elif key == (index.column,):
        winners = materialize_once(winners, "offered")
        stored = index.near(winners)
    else:
        raise ValueError(f"the index is on {index.column}, the table's key is {key}")
    rows = _fresh(winners, stored, key).withColumn("loaded_at", F.lit(at).cast("timestamp"))
    rows = materialize_once(rows, "inserted")
    written = table.append(rows)
    log.info("load at %s: %d new messages", at.isoformat(), written)
    return rows


def load_report(parsed: DataFrame, stored: DataFrame | None = None, inserted_rows: DataFrame | None = None) -> DataFrame:
    """Per landing file: status, elements offered and elements that became new raw rows.

    Give either ``stored``, the raw table before the load (the inserts are
    then derived), or ``inserted_rows``, the rows a load actually inserted.
    """
    fresh = inserted_rows if inserted_rows is not None else new_messages(landing_elements(parsed), stored)
    inserted = fresh.groupBy("file_path").agg(F.count(F.lit(1)).alias("inserted"))
    files = parsed.select("file_path", "offered", "reason")
    report = files.join(inserted, "file_path", "left")
    return report.select(
        "file_path",
        F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        F.col("offered"),
        F.when(F.col("reason").isNull(), F.coalesce(F.col("inserted"), F.lit(0))).otherwise(F.lit(0))
        .cast("long").alias("inserted"),
    )


def id_collision_report(elements: DataFrame, stored: DataFrame) -> DataFrame:
    """Ids used by two or more channels, with the sorted channels and the channel that keeps the id.

    The stored row's channel wins; otherwise the first offered element's. One
    aggregation on id: each side contributes (id, channel, rank), with stored
    rows ranked before any element. Stored ids are unique, so only ids that
    were offered can collide; the stored table is first cut to those ids.
    """
    stored = semi_join_small(stored.select("id", "channel"), elements, ["id"])
    ranked = stored.select(
        "id", "channel",
        F.struct(F.lit(0).alias("src"), F.lit("").alias("file_path"), F.lit(0).alias("pos"),
                 F.col("channel").alias("channel")).alias("rank"),
    ).unionByName(elements.select(
        "id", "channel",
        F.struct(F.lit(1).alias("src"), F.col("file_path"), F.col("pos"), F.col("channel")).alias("rank"),
    ))
    pairs = ranked.groupBy("id", "channel").agg(F.min("rank").alias("rank"))
    per_id = pairs.groupBy("id").agg(
        F.sort_array(F.collect_list("channel")).alias("channels"),
        F.min("rank").alias("first"),
    )
    return per_id.where(F.size("channels") >= 2).select("id", "channels", F.col("first")["channel"].alias("winner"))


def ignored_edits(elements: DataFrame, stored: DataFrame) -> DataFrame:
    """Re-offered elements of a stored id and channel whose text differs (NULL-safe, no normalization)."""
    s = semi_join_small(stored.select("id", "channel", F.col("message").alias("stored_text")), elements, ["id"])
    joined = elements.select("file_path", "pos", "id", "channel", F.col("message").alias("offered_text")).join(
        s, ["id", "channel"])
    return joined.where(~F.col("stored_text").eqNullSafe(F.col("offered_text"))).select(
        "file_path", "pos", "id", "stored_text", "offered_text")


def missed_load_days(stored: DataFrame) -> DataFrame:
    """Per landing root, the days between its first and last load day with no row loaded.

    A raw row's file_path is ``<root>/<day>/<file>``; rows of other forms are ignored.
    """
    pattern = r"^(.*)/(\d{4}-\d{2}-\d{2})/[^/]+$"
    loaded = stored.select(
        F.regexp_extract("file_path", pattern, 1).alias("root"),
        F.try_to_date(F.regexp_extract("file_path", pattern, 2), "yyyy-MM-dd").alias("day"),
    ).where(F.col("file_path").rlike(pattern) & F.col("day").isNotNull()).distinct()
    spans = loaded.groupBy("root").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    every = spans.select("root", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    return every.join(loaded, ["root", "day"], "left_anti")


def load_latency(stored: DataFrame) -> DataFrame:
    """Per landing root and scrape day: rows loaded from that day's files and how late they were loaded.

    The day is the ``<root>/<day>/<file>`` folder of each raw row's file_path;
    lag_days is the whole UTC days from the scrape day to the first and to the
    last load of its rows. Rows whose path does not fit are left out.
    """
    pattern = r"^(.*)/(\d{4}-\d{2}-\d{2})/[^/]+$"
    rows = stored.where(F.col("file_path").rlike(pattern)).select(
        F.regexp_extract("file_path", pattern, 1).alias("root"),
        F.try_to_date(F.regexp_extract("file_path", pattern, 2), "yyyy-MM-dd").alias("day"),
        "loaded_at",
    ).where(F.col("day").isNotNull())
    per_day = rows.groupBy("root", "day").agg(
        F.count(F.lit(1)).alias("rows"), F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"))
    return per_day.select(
        "root", "day", "rows", "first_loaded_at", "last_loaded_at",
        F.datediff(utc_date("first_loaded_at"), F.col("day")).alias("min_lag_days"),
        F.datediff(utc_date("last_loaded_at"), F.col("day")).alias("max_lag_days"),
    )


def quarantine_table(table: ParquetTable) -> ParquetTable:
    """The quarantine table kept next to a raw table: ``<raw path>_quarantine``."""
    return ParquetTable(path=f"{table.path.rstrip('/')}_quarantine", schema=QUARANTINE)


def quarantine_files(parsed: DataFrame, quarantine: ParquetTable, load_id: str,
                     at: dt.datetime | None = None) -> DataFrame:
    """Append the rejected files of a load that are not quarantined yet; returns all that it rejects.

    A retried load finds its files already quarantined and adds nothing.
    """
    spark = parsed.sparkSession
    quarantine.ensure(spark)
    at = at or now_utc()
    rejected = reject_bad_files(parsed)
    fresh = rejected.join(quarantine.read(spark).select("file_path", "reason"), ["file_path", "reason"], "left_anti")
    fresh = fresh.select("file_path", "reason", F.lit(load_id).alias("load_id"),
                         F.lit(at).cast("timestamp").alias("quarantined_at"))
    quarantine.append(fresh)
    return quarantine.read(spark).join(rejected, ["file_path", "reason"], "left_semi")
