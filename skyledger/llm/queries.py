"""Queries that run each operator on a directory's ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import find_benchmark_items
from skyledger.llm.language_id import identify_language, train_language_model
from skyledger.llm.licenses import scan_licenses
from skyledger.llm.mixing import build_mix_report, plan_mix, weight_round_robin
from skyledger.llm.near_duplicates import SimilarityOptions, find_near_duplicate_groups
from skyledger.llm.quality import score_quality, train_quality_model
from skyledger.llm.repeated_spans import remove_byte_spans, find_repeated_spans
from skyledger.llm.token_counts import (
    Vocabulary,
    count_tokens,
    read_sentencepiece_model,
)
from skyledger.llm.toxicity import score_toxicity, train_toxicity_model
from skyledger.llm.vector_search import top_inner_products

# Minimum score at which a classifier predicts label 1.
DECISION_THRESHOLD = 0.3
# Weights assigned to sources in round-robin order.
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of three folds is excluded from training and marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates into connected components, using Jaccard similarity >= 0.85 on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"),
        SimilarityOptions(shingle_words=3, threshold=0.85),
    )


def repeated_span_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's spans that repeat at least 100 bytes of earlier text, and hash the remaining bytes."""
    text_bytes = F.col("text").cast("binary")
    spans = F.col("repeated_spans")
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return find_repeated_spans(
        read_table(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        F.coalesce(F.length(text_bytes), F.lit(0)).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(remove_byte_spans(text_bytes, spans), 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, return the top five others by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter("vec_id % 50 = 0"), k=5, scale=256
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels in one of five folds, marked ``held_out``, are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_quality(docs, model), F.col("quality_score"), held_out
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels in one of four folds, marked ``held_out``, are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(
        score_toxicity(docs, model), F.col("toxicity_score"), held_out
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per licence notice found in the documents, with its coverage and span."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.inline("licenses")
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Count each document's tokens with a SentencePiece vocabulary, loaded from ``$TOKENIZER_DIR`` by default."""
    pieces = read_sentencepiece_model(
        model_path or str(Path(os.environ["TOKENIZER_DIR"]) / VOCABULARY_FILE)
    )
    token_counts = count_tokens(
        read_table(spark, data_dir, "documents"), Vocabulary(pieces)
    )
    return token_counts.select(
        "doc_id", "n_pretokens", "n_tokens", "best_log_prob", "log_likelihood"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and matched benchmark item, with the edit distance and span."""
    matches = find_benchmark_items(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return matches.select("doc_id", F.inline("benchmark_items"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized data mix, capped at three epochs."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"),
        weight_round_robin(SOURCE_WEIGHTS),
        max_epochs=3,
    )
    return build_mix_report(plan).selectExpr(
        "id AS doc_id", "size", "source_size", "target", "taken", "source", "n_uses"
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _select_predictions(
    scored_docs: DataFrame, score: Column, held_out: Column
) -> DataFrame:
    predicted = (score >= DECISION_THRESHOLD).cast("int")
    return scored_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )
