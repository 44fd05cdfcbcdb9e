"""Run each corpus operator with production settings on a directory with ``documents.parquet`` and ``labels.parquet``.

Vocabulary files are read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from yardline.llm.byte_pairs import BytePairEncoder
from yardline.llm.exact_dedup import find_exact_duplicates
from yardline.llm.language_id import LanguageIdentifier
from yardline.llm.packing import pack_into_bins
from yardline.llm.pseudo_likelihood import score_corpus
from yardline.llm.quality import evaluate_quality
from yardline.llm.repeated_spans import RepeatedSpanFinder
from yardline.llm.sentence_pieces import SentencePieceCodec
from yardline.llm.simhash import find_near_duplicates, with_clusters
from yardline.llm.staging import StagingArea
from yardline.llm.toxicity import ToxicityModel
from yardline.llm.training_order import write_shards

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining bytes."""
    return (
        RepeatedSpanFinder()
        .spans(read_documents(spark, data_dir))
        .selectExpr(
            "doc_id",
            "n_bytes",
            "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
            "bigint(size(spans)) AS n_spans",
            "sha2(kept, 256) AS kept_sha256",
        )
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the document files through a digest index and identify which copy of each text to keep."""
    docs = read_documents(spark, data_dir)
    # A glob pattern lets the streaming source read a single file as well as a directory.
    pattern = re.sub(r"[][{}*?\\]", r"\\\g<0>", data_dir) + "/{documents.parquet}"
    results_df = find_exact_duplicates(
        docs, spark.readStream.schema(docs.schema).parquet(pattern)
    )
    return results_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a window network trained on the whole corpus."""
    return score_corpus(
        read_documents(spark, data_dir), BytePairEncoder(_tokenizer_path(RANK_FILE))
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, its filter result, and the learned rule that rejects it, if any."""
    results_df = evaluate_quality(
        read_documents(spark, data_dir), _read_labels(spark, data_dir)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results_df.select("doc_id", *count_columns, "base_failed", "kept", "rule")


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled token shards, retained until the application exits, and return their index."""
    encoder = BytePairEncoder(_tokenizer_path(RANK_FILE))
    return write_shards(
        read_documents(spark, data_dir), encoder, StagingArea(spark).new_path()
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(read_documents(spark, data_dir))
    return clusters_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the decoded text."""
    codec = SentencePieceCodec(_tokenizer_path(SENTENCEPIECE_FILE))
    return codec.encode(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bin and offset assigned to each document chunk."""
    return pack_documents(read_documents(spark, data_dir))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity, holding out a quarter of the labels from training."""
    docs = read_documents(spark, data_dir)
    predictions = fit_toxicity(docs, data_dir).predict(docs)
    return predictions.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fit_toxicity(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on the labels in ``data_dir``, holding out a quarter for evaluation."""
    return ToxicityModel.fit(
        docs, _read_labels(docs.sparkSession, data_dir).filter(~_in_fold(2, 4))
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Bin-pack documents by BPE token count, using SimHash near-duplicate groups as the duplicate clusters."""
    n_tokens = BytePairEncoder(_tokenizer_path(RANK_FILE)).count().alias("n_tokens")
    return pack_into_bins(with_clusters(docs, "source", n_tokens))


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
