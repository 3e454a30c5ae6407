"""Downloaded media as rows of (path, modification_time, length, content)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.sources.landing import _relative

# File extensions the detector accepts, compared in lower case.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png", ".webp", ".bmp", ".tif", ".tiff")


def read_image_files(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """All files under a media root, at any depth, with their bytes."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return df.select(
        _relative(F.col("path"), base).alias("path"),
        F.col("modificationTime").alias("modification_time"),
        F.col("length"),
        F.col("content"),
    )


def is_image_path(path) -> "F.Column":
    """True when the path ends in an image extension, in any case."""
    p = F.lower(F.col(path) if isinstance(path, str) else path)
    cond = None
    for ext in IMAGE_EXTENSIONS:
        c = p.endswith(ext)
        cond = c if cond is None else (cond | c)
    return cond


def scan_images(images: DataFrame) -> DataFrame:
    """The image files among downloaded media: path and length, empty files included.

    Only the path and length are read; the bytes stay in storage.
    """
    return images.select("path", "length").where(is_image_path("path"))
