"""Source mixing to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in random order, once per epoch. A document's virtual finish time is its source's
cumulative word count, including that document, divided by the source's weight. The queues are merged by finish time
and truncated at the budget, so sources stay in proportion throughout the mix and an exhausted source's share is
redistributed. Planning does not shuffle the text: only a small metadata row per document is sorted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.texts import TextBatch, with_text_features
from skyledger.operators.ranking import number_rows, top_per_group
from skyledger.operators.skew import lookup_join
from skyledger.workspace import stage

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


class MixPlan(NamedTuple):
    """``documents`` has one row per ``doc`` (``id``, ``source`` and text hash) with its ``size``. ``sources`` has one
    row per ``source`` with ``source_size``, ``weight`` and ``target``. ``schedule`` has one row per occurrence of a
    ``doc``, with its ``size``, zero-based ``epoch`` and ``position`` (its word offset in the mix).
    """

    documents: DataFrame
    sources: DataFrame
    schedule: DataFrame


def weight_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign source weights by name. The ``None`` key applies to documents with a null source."""

    def add_weights(sources: DataFrame) -> DataFrame:
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            rows, "name string, weight double"
        )
        return (
            sources.join(weights_df, F.expr("source <=> name"), "left")
            .drop("name")
            .fillna({"weight": default})
        )

    return add_weights


def weight_round_robin(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sources.withColumn("is_null", F.isnull("source")),
            ["is_null", "source"],
            "number",
        )
        weight = F.lit([float(weight) for weight in weights])[
            ((F.col("number") - 1) % len(weights)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return add_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Schedule whole documents up to ``budget`` words, which defaults to the corpus word count.

    Words are delimited by ASCII whitespace. No document is used more than ``max_epochs`` times, so each target is
    capped at that multiple of its source's size; the excess is redistributed to other sources by weight. The order
    depends only on the seed and the input rows, and ties in finish time are broken by document key.

    Null and blank texts have size 0 and are never scheduled, nor are sources with weight 0. Null sources and null
    ids are treated as ordinary values. Rows are deduplicated on id, source and text. Empty input gives an empty
    plan. Other input columns are not read.
    """
    if max_epochs < 1 or budget is not None and budget < 0:
        raise ValueError(
            "max_epochs must be positive, and the budget must not be negative"
        )
    texts = docs.select(
        _document_key(id_col, text_col, source_col), F.col(text_col).alias("text")
    )
    documents = stage(
        with_text_features(texts, "text", "size long", _count_words)
        .drop("text")
        .distinct()
    )
    doc_sizes = documents.withColumn("source", F.col("doc.source"))
    sources = stage(
        weighting(
            stage(doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
        )
    )
    budget = (
        (sources.agg(F.sum("source_size")).first()[0] or 0)
        if budget is None
        else budget
    )

    randomized = doc_sizes.filter("size > 0").withColumn(
        "draw", F.xxhash64(F.lit(seed), "doc")
    )
    offsets = _with_word_offset(randomized, ["source", "draw", "doc"], "before")
    source_offsets = offsets.groupBy("source").agg(
        F.min("before").alias("before_source")
    )
    active = _join_sources(source_offsets, sources.filter("weight > 0"))
    queues = _join_sources(offsets, active).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    )
    finish_times = queues.selectExpr(
        "(epoch * source_size + before - before_source + size) / weight AS finish",
        "doc",
        "epoch",
        "size",
    )
    schedule = _with_word_offset(
        finish_times, ["finish", "doc", "epoch"], "position"
    ).filter(f"position + size <= {budget}")
    return MixPlan(
        documents,
        _with_target_sizes(sources, budget, max_epochs),
        schedule.drop("finish"),
    )


def build_mix_report(plan: MixPlan) -> DataFrame:
    """Report ``id``, ``source``, ``size``, ``source_size``, ``target``, words ``taken`` and ``n_uses`` per document."""
    counts = plan.schedule.groupBy("doc").agg(F.count("*").alias("n_uses"))
    usage = (
        plan.documents.join(counts, "doc", "left")
        .select("doc.id", "doc.source", "size", "n_uses")
        .fillna(0, "n_uses")
    )
    return _join_sources(usage, plan.sources).selectExpr(
        "id",
        "source",
        "size",
        "source_size",
        "target",
        "n_uses * size AS taken",
        "n_uses",
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    **options,
) -> DataFrame:
    """Return the full input row, plus ``epoch`` and ``position``, for each occurrence scheduled by :func:`plan_mix`.

    Sorting by ``position`` interleaves the sources. Existing ``epoch`` and ``position`` columns are overwritten.
    """
    plan = plan_mix(
        docs,
        weighting,
        id_col=id_col,
        text_col=text_col,
        source_col=source_col,
        **options,
    )
    keyed = docs.drop("epoch", "position").select(
        _document_key(id_col, text_col, source_col), F.struct("*").alias("row")
    )
    deduplicated = top_per_group(
        keyed, ["doc"], [F.xxhash64(F.col("row").cast("string"))], 1
    )
    return deduplicated.join(plan.schedule, "doc").select("row.*", "epoch", "position")


def _document_key(id_col: str, text_col: str, source_col: str) -> Column:
    source = F.col(source_col).cast("string").alias("source")
    return F.struct(
        F.col(id_col).alias("id"), source, F.xxhash64(text_col).alias("text_hash")
    ).alias("doc")


def _count_words(texts: TextBatch) -> list[np.ndarray]:
    return [np.diff(texts.words().offsets)]


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Join ``sources`` to ``df`` on ``source``, handling null and skewed join keys."""
    key = F.struct("source")
    return lookup_join(
        df.withColumn("key", key),
        sources.withColumn("key", key).drop("source"),
        ["key"],
    ).drop("key")


def _with_word_offset(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of ``size`` in sort order. Only one total per range partition is collected."""
    staged = stage(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    totals = dict(staged.groupBy("range").sum("size").collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[range]"
    )
    return staged.withColumn(
        output_col, partition_offset + F.sum("size").over(window) - F.col("size")
    ).drop("range")


def _with_target_sizes(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add ``target`` sizes, raising the words per unit weight until non-exhausted sources fill the remaining budget."""
    capacity = F.col("source_size") * max_epochs
    weight = F.greatest("weight", F.lit(0.0))
    fair_share = 0.0
    while True:
        is_exhausted = (weight > 0) & (capacity <= weight * fair_share)
        totals = sources.agg(
            F.sum(F.when(is_exhausted, capacity)), F.sum(F.when(~is_exhausted, weight))
        )
        allocated, remaining_weight = totals.first()
        next_share = (
            (budget - (allocated or 0)) / remaining_weight
            if remaining_weight
            else fair_share
        )
        if next_share <= fair_share:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * fair_share)
            )
        fair_share = next_share
