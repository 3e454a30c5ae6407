"""From raw documents to token ids for language-model training, in five stages.

Each stage is a function of (spark, docs, folder): it takes all documents that the
stage before it kept and returns a DataFrame, which is written as Parquet and read
again for the next one. The folder holds the tables labels and benchmark; stages
return the columns of documents, and the last one adds the encoded text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake import session
from chanlake.llm.decontamination import drop_leaks
from chanlake.llm.line_dedup import drop_repeated_lines
from chanlake.llm.near_duplicates import near_duplicates
from chanlake.llm.piece_encoding import encode_documents
from chanlake.llm.quality_classifier import score_quality
from chanlake.llm.queries import piece_model, table

LEAST_QUALITY = 0.5


def with_true_length(docs: DataFrame) -> DataFrame:
    """Set n_chars, where the documents have it, to the length of the present text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the learned quality classifier scores under LEAST_QUALITY."""
    scored = score_quality(docs, table(spark, folder, "labels"), into="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that repeat one of an earlier document or line; documents left without a word go."""
    cut = drop_repeated_lines(docs)
    return with_true_length(cut.where(F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near-duplicate documents keep the one with the smallest id."""
    gone = near_duplicates(docs).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_leaks(docs, table(spark, folder, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text; the result has doc_id, lang, source, n_chars, n_tokens, ids and the decoded text."""
    return encode_documents(docs, piece_model()).withColumnRenamed("decoded", "text")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_lines_seen_before),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table documents; each result is kept in the session's checkpoint folder."""
    session.prepare(spark)
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = session.materialize_once(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
