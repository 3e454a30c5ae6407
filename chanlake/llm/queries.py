"""The operators of this package over a folder of tables stored as ``<name>.parquet``.

Tables: documents (doc_id, text, ...), labels (doc_id, quality), benchmark (item_id, text), pages (page_id, url),
conversations (conv_id, turn, role, text).
Each function takes (spark, folder) and returns one row per input row unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chanlake.llm import (chunk_encoding, conversation_trie, decontamination, importance_resampling, language_model, line_dedup,
                          near_duplicates, personal_data, piece_encoding, quality_classifier, quality_rules, token_counts, url_filter)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def piece_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a language model and a baseline; fold 2 of 7 is held out."""
    scores = language_model.score_documents(table(spark, folder, "documents"), fold(7) != 2)
    return scores.select("doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it stays: hard limits first, then the rules' joint verdict."""
    judged = quality_rules.judge_quality(table(spark, folder, "documents"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's address."""
    return url_filter.judge_addresses(table(spark, folder, "pages")).select("page_id", "host", "path", "rule", "verdict", "score")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document; labels of fold 2 of 4 are held out."""
    scores = quality_classifier.score_quality(table(spark, folder, "documents").select("doc_id", "text"),
                                              table(spark, folder, "labels"), learn=fold(4) != 2)
    return scores.select("doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each line that an earlier one, in any document, equals or, if it is long, nearly equals."""
    return line_dedup.repeated_lines(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the certain spans, and all spans."""
    found = personal_data.find_personal_data(table(spark, folder, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    kinds = F.transform(strict, lambda s: s["kind"])
    count = lambda kind: F.size(kinds) - F.size(F.array_remove(kinds, kind))
    return found.select(
        "doc_id", *(count(kind).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS),
        F.sha2(personal_data.written_out(strict), 256).alias("base_sha256"), personal_data.written_out(F.col("spans")).alias("spans"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document under a unigram vocabulary."""
    return token_counts.count_tokens(table(spark, folder, "documents"), piece_model())


def piece_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest of the text decoded from them."""
    coded = piece_encoding.encode_documents(table(spark, folder, "documents").select("doc_id", "text"), piece_model())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that it contains."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def conversation_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each beginning that conversations share or have: its members, children and the text that sharing saves."""
    return conversation_trie.build_trie(conversation_trie.share_beginnings(table(spark, folder, "conversations")))


def word_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's ids under a BPE vocabulary of whole words, and a digest of the decoded text."""
    coded = chunk_encoding.encode_documents(table(spark, folder, "documents").select("doc_id", "text"),
                                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and its rank among the tenth drawn by it."""
    drawn = importance_resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), longest=1)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
