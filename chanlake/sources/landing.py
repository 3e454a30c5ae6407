"""Landing zone sources: JSON array files as rows of (path, modified_at, length, content).

The daily scrape writes ``<root>/<day>/<channel>.json``. These readers turn a
landing folder into the same rows the loaders take, whether read once as a
batch or as a stream of arriving files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chanlake.schemas import LANDING_FILES
from chanlake.sources.tables import Versions


# The fixed schema of Spark's binaryFile source (streams must state it).
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _strip_scheme(path: str) -> str:
    m = re.match(_SCHEME, path)
    return path[m.end():] if m else path


def _relative(path_col, base: str | None):
    """Strip the URI scheme and an optional base folder from a file path.

    Spark reports file paths as percent-encoded URIs; they are decoded with
    '+' protected, since it is a literal plus sign in a file name.
    """
    decoded = F.url_decode(F.regexp_replace(path_col, r"\+", "%2B"))
    local = F.regexp_replace(decoded, _SCHEME, "")
    if base is None:
        return local
    prefix = _strip_scheme(base).rstrip("/") + "/"
    return F.when(local.startswith(prefix), F.substring(local, len(prefix) + 1, 1 << 30)).otherwise(local)


def _binary_rows(df: DataFrame, base: str | None) -> DataFrame:
    return df.select(
        _relative(F.col("path"), base).alias("path"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length"),
        F.col("content").cast("string").alias("content"),
    )


def export_versions(root: str) -> Versions:
    """Which folder under ``<root>/exports`` holds each day's last complete export."""
    return Versions(f"{root.rstrip('/')}/current_exports")


def read_landing_files(spark: SparkSession, root: str, base: str | None = None, day: str | None = None,
                       depth: int | None = None) -> DataFrame:
    """Files under a landing root as landing rows: all of them, or only one scrape day's.

    With ``day`` only files in folders of that name are read, at any depth; the other files are listed but not
    opened. Where the day's folders all lie ``depth`` folders below the root (0: directly), giving it saves
    listing the rest; a day that isn't there is an error then. Exports that a later one replaced, or that were
    never completed, are left out. ``base`` is stripped from the paths, so that ``file_path`` keeps a stable
    relative form such as ``landing/w000/telegram_messages/2025-12-15/shop.json``. Which files are landing files
    is decided by the loaders, not here.
    """
    reader = spark.read.format("binaryFile")
    if day is None or depth is None:
        df = reader.option("recursiveFileLookup", "true").load(root)
    else:
        df = reader.load(f"{root.rstrip('/')}/{'*/' * depth}{day}/*")
    # Conditions on the file's metadata alone pick the files before any is opened.
    place = _relative(F.col("_metadata.file_path"), root)
    if day is not None:
        df = df.where(F.concat(F.lit("/"), place).contains(f"/{day}/"))
    current = [folder.rstrip("/").rsplit("/", 1)[1] for folder in export_versions(root).all_current(spark).values()]
    export = F.regexp_extract(place, "^exports/([^/]+)/", 1)
    df = df.where((export == "") | export.isin(current))
    return _binary_rows(df, base).select(*LANDING_FILES.fieldNames())


def stream_landing_files(spark: SparkSession, root: str, base: str | None = None,
                         max_files_per_trigger: int = 1000) -> DataFrame:
    """Landing files under ``root`` as a stream, oldest modification time first."""
    df = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
          .option("recursiveFileLookup", "true")
          .option("maxFilesPerTrigger", max_files_per_trigger)
          .load(root))
    return _binary_rows(df, base).select(*LANDING_FILES.fieldNames())
