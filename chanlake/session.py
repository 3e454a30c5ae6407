"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs for correct results or a sound plan.
#  - UTC session zone: day boundaries and stamps are defined in UTC.
#  - Repeated keys of a JSON object: the last value counts, as in most JSON readers.
#  - AQE with skew-join splitting: hot channels or message ids must not pin one task.
#  - windowGroupLimitThreshold: lets "newest n per channel" (n up to 1,500) be
#    cut per map partition before the shuffle, so a hot channel ships at most
#    n rows per partition instead of its whole history.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}
MIN_WINDOW_GROUP_LIMIT = 5000


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    current = int(spark.conf.get(key, "1000"))
    if current < MIN_WINDOW_GROUP_LIMIT:
        spark.conf.set(key, str(MIN_WINDOW_GROUP_LIMIT))
    checkpoint_root(spark)
    return spark


@contextmanager
def conf_scope(spark: SparkSession, key: str, value: str):
    """Set a session setting for the actions run inside the block, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


# Rows per Arrow batch for steps that carry whole files (photos, landing documents):
# the default of 10,000 rows would put gigabytes of bytes in one Python worker.
FILE_BATCH_ROWS = "64"
ARROW_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir``, or the SparkContext's
    checkpoint dir). Only when neither is set and the session is local, a fresh
    temporary folder is created and registered; on a cluster each machine would
    write to its own disk, so that is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="chanlake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/chanlake/{name}-{uuid.uuid4().hex[:12]}"


# Folders that materialize_once has written inside the innermost scratch_scope.
_WRITTEN: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def scratch_scope(spark: SparkSession):
    """Delete what ``materialize_once`` writes inside the block when the block ends, also after a failure.

    For whole jobs whose results are in tables: a DataFrame made inside the block can't be read after it.
    """
    written: list[str] = []
    token = _WRITTEN.set(written)
    try:
        yield
    finally:
        _WRITTEN.reset(token)
        for folder in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize_once(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once into Parquet under the checkpoint root and return a DataFrame over those files.

    This cuts the lineage like ``checkpoint()``, but in one job: an unpersisted
    ``checkpoint()`` computes its plan twice, once to count and once to save.
    The files sit on the shared checkpoint folder, so losing an executor
    loses nothing that was written.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    if (written := _WRITTEN.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
