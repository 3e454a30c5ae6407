"""Whole files as rows: write each row's ``content`` to ``<base>/<path>``, or read files by path.

Tasks read and write their own rows straight from and to the file system
through pyarrow, so no file body passes through the Spark driver and no
folder is listed. Writing a path that exists replaces that file.
"""

from __future__ import annotations

import re
import sys
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.session import ARROW_BATCH, FILE_BATCH_ROWS, conf_scope, materialize_once

# Task code in this module is shipped by value, so executors need not have
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _filesystem(base: str):
    from pyarrow import fs

    if base.startswith("file:"):
        return fs.LocalFileSystem(), re.sub(r"^file:(//)?", "", base)
    if "://" in base:
        return fs.FileSystem.from_uri(base)
    return fs.LocalFileSystem(), base


def write_files(docs: DataFrame, base: str) -> int:
    """Write every row's ``content`` (UTF-8) to ``<base>/<path>``; returns the files written."""

    def write(batches):
        import pandas as pd

        filesystem, root = _filesystem(base)
        for pdf in batches:
            sizes = []
            for path, content in zip(pdf["path"], pdf["content"]):
                target = f"{root.rstrip('/')}/{path.lstrip('/')}"
                filesystem.create_dir(target.rsplit("/", 1)[0], recursive=True)
                data = (content or "").encode("utf-8")
                with filesystem.open_output_stream(target) as out:
                    out.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"path": pdf["path"], "bytes": pd.Series(sizes, dtype="int64")})

    written = docs.select("path", "content").mapInPandas(write, "path string, bytes long")
    with conf_scope(docs.sparkSession, ARROW_BATCH, FILE_BATCH_ROWS):
        return written.agg(F.count(F.lit(1))).first()[0]


def read_files(paths: DataFrame, base: str) -> DataFrame:
    """(path, content) for each row's ``path`` under ``base``; a missing or unreadable file gives NULL content.

    Only the named files are opened, by the tasks that hold their paths, so a
    job that needs a few photos out of a large media store reads just those.
    """

    def read(batches):
        import pandas as pd

        filesystem, root = _filesystem(base)
        for pdf in batches:
            contents = []
            for path in pdf["path"]:
                try:
                    with filesystem.open_input_stream(f"{root.rstrip('/')}/{path.lstrip('/')}") as src:
                        contents.append(src.read())
                except OSError:
                    contents.append(None)
            yield pd.DataFrame({"path": pdf["path"], "content": contents})

    # Callers materialize this inside conf_scope(ARROW_BATCH, FILE_BATCH_ROWS), as the detector job does.
    return paths.select("path").mapInPandas(read, "path string, content binary")


LISTED = "path string, folder boolean, length long, modification_time timestamp"


def list_files(spark: SparkSession, base: str, root: str) -> DataFrame:
    """(path, length, modification_time) of all files under ``<base>/<root>``, at any depth; paths start with ``root``.

    Folders are listed by the tasks, one level after the other, so Spark's driver holds no paths. Names that begin
    with an underscore or a full stop are skipped, as Spark's own readers do.
    """

    def list_folders(batches):
        import pandas as pd
        from pyarrow import fs

        filesystem, top = _filesystem(base)
        for pdf in batches:
            for folder in pdf["path"]:
                found = [x for x in filesystem.get_file_info(fs.FileSelector(f"{top.rstrip('/')}/{folder}")) if x.base_name[:1] not in "_."]
                yield pd.DataFrame({
                    "path": pd.Series([f"{folder}/{x.base_name}" for x in found], dtype="object"),
                    "folder": pd.Series([x.type == fs.FileType.Directory for x in found], dtype="bool"),
                    "length": pd.Series([x.size or 0 for x in found], dtype="int64"),
                    "modification_time": pd.to_datetime(pd.Series([x.mtime for x in found], dtype="object"), utc=True)})

    levels = []
    folders = spark.createDataFrame([(root.strip("/"),)], "path string")
    while not levels or not folders.isEmpty():
        slots = max(1, spark.sparkContext.defaultParallelism)
        level = materialize_once(folders.repartition(slots, "path").mapInPandas(list_folders, LISTED), "file-list")
        levels.append(level.where("not folder").drop("folder"))
        folders = level.where("folder").select("path")
    return reduce(DataFrame.unionByName, levels)
