"""Build a training mix from raw documents in five stages, each reading the previous stage's output.

Documents have ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars`` columns. Extra columns pass through every
stage, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.decontamination import drop_contaminated
from skyledger.llm.language_id import identify_language, train_language_model
from skyledger.llm.mixing import mix_sources, weight_round_robin
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.queries import SOURCE_WEIGHTS, read_table
from skyledger.llm.repeated_spans import remove_repeated_spans
from skyledger.workspace import stage

# Low enough to keep a document in which half the text is quoted from another language.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified by a model trained on the rows with a ``lang`` label.

    Null texts and texts without letters are dropped, as are all rows if there are no labels to train on. Otherwise,
    a null ``lang`` does not exclude a row. Duplicate rows are kept or dropped together.
    """
    scored_df = identify_language(
        docs.select(F.struct("*").alias("doc")),
        train_language_model(docs),
        text_col="doc.text",
    )
    return scored_df.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each cluster of near-duplicates.

    Clusters are connected components of documents that share 80% of their five-word shingles. Duplicate rows collapse
    to one. Rows without words or without an id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 100 bytes or more that repeat earlier text, and update ``n_chars``.

    Documents whose remaining text is null or blank are dropped. Rows without an id are not modified, and duplicate
    rows have the same spans removed.
    """
    passthrough_cols = F.struct("*").dropFields("text").alias("others")
    deduped_df = remove_repeated_spans(docs.select("doc_id", "text", passthrough_cols))
    n_chars = F.when(F.size("repeated_spans") > 0, F.length("text")).otherwise(
        F.col("others.n_chars")
    )
    updated_cols = {"text": F.col("text"), "n_chars": n_chars}
    columns = [
        updated_cols.get(name, F.col("others")[name]).alias(name)
        for name in docs.columns
    ]
    return deduped_df.filter(F.col("text").rlike(r"\S")).select(columns)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, allowing an edit distance of up to 10% of the item's length.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build a weighted mix the size of the input, with one row per document use and its ``epoch`` and ``position``.

    Texts without words are excluded, a null source is treated as a separate source, and duplicate rows count as one
    document. Existing ``epoch`` and ``position`` columns are overwritten.
    """
    return mix_sources(docs, weight_round_robin(SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_spans", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, staging each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
