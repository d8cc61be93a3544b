"""Joint estimation of volunteer confusion matrices and subjects' true labels (Dawid and Skene, 1979).

Each subject has one true label, and each volunteer has a probability of giving each label for each true label.
Expectation-maximization (EM) alternates between updating the subjects' posteriors and the confusion matrices.
Each volunteer's matrix is smoothed towards the pooled matrix, whose influence shrinks as their vote count grows.

Any label a subject received is a candidate true label. Labels are indexed by descending frequency and split into
fixed-size blocks. A row of posteriors or counts covers one block of true labels (the ``shelf`` column), with a column
per slot that is null where the label does not apply. A vote therefore expands to one row per block of its subject's
labels instead of one per label, and there is no limit on label cardinality or rarity.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.ranking import number_rows
from skyledger.operators.skew import (
    LookupTable,
    lookup_join,
    repeated_lookups,
    get_shuffle_partitions,
)
from skyledger.plans.voting.tallies import get_latest_votes
from skyledger.sources.delivery import Delivery
from skyledger.workspace import stage, stage_with_metrics

log = logging.getLogger(__name__)

# Weight of the pooled confusion matrix, in pseudo-votes per volunteer and true label.
PRIOR_VOTES = 5.0
# Number of true labels packed into one row. Affects row width only, not the model's results.
LABELS_PER_BLOCK = 8

_CONFUSION_KEY = ["shelf", "given_no"]
_USER_CONFUSION_KEY = ["user_name", *_CONFUSION_KEY]


class ConfusionModel(NamedTuple):
    """A fitted Dawid-Skene model.

    Attributes:
        subjects: ``ddid``, its most probable ``true_label``, that label's posterior ``confidence``, and ``n_votes``.
        volunteers: ``user_name``, a candidate ``true_label`` of a subject they voted on, a ``given_label`` that anyone
            gave a subject with that candidate, the ``probability`` of giving it, and the volunteer's ``n_votes``.
        has_converged: Whether the fit converged within the iteration limit.
    """

    subjects: DataFrame
    volunteers: DataFrame
    has_converged: bool


def fit_confusion_model(
    votes: DataFrame, max_passes: int = 20, tolerance: float = 0.001
) -> ConfusionModel:
    """Run EM until the log-likelihood per vote changes by less than ``tolerance``, or warn after ``max_passes``."""
    if max_passes < 1:
        raise ValueError("the fit needs a pass at least")
    votes = stage(votes.selectExpr("ddid", "user_name", "classified_as AS given_label"))
    labels = _index_labels(votes)
    indexed_votes = labels.join(votes, ["given_label"]).drop("given_label")
    posteriors = stage(_initialize_posteriors(indexed_votes))
    posterior_sum = _slot_sum_sql("belief_#")
    mean_log_likelihood = F.expr(
        f"nvl(sum({posterior_sum} * log_likelihood) / sum({posterior_sum} * n_votes), 0)"
    )
    prev_log_likelihood = float("-inf")
    with (
        repeated_lookups(indexed_votes, ["ddid"]) as join_by_subject,
        repeated_lookups(
            join_by_subject(posteriors.select("ddid", "shelf", "received")),
            _USER_CONFUSION_KEY,
        ) as join_by_user,
    ):
        for _ in range(max_passes):
            counts = stage(
                join_by_subject(posteriors)
                .groupBy(_USER_CONFUSION_KEY)
                .agg(*_expand_slots("sum(belief_#) AS n_#"))
            )
            pooled = LookupTable(_estimate_pooled_confusion(counts))
            with_totals = counts.select(
                "*",
                *_expand_slots(
                    "sum(n_#) OVER (PARTITION BY user_name, shelf) AS seen_#"
                ),
            )
            confusion = _with_confusion_probabilities(
                pooled.join(with_totals, _CONFUSION_KEY)
            )
            vote_log_probs = join_by_user(
                confusion.select(
                    *_USER_CONFUSION_KEY,
                    *_expand_slots("ln(probability_#) AS log_chance_#"),
                )
            )
            posteriors, metrics = stage_with_metrics(
                _compute_posteriors(vote_log_probs, pooled.rows),
                fit=mean_log_likelihood,
            )
            has_converged, prev_log_likelihood = (
                abs(metrics["fit"] - prev_log_likelihood) < tolerance,
                metrics["fit"],
            )
            if has_converged:
                break
        else:
            log.warning(
                "the volunteers' model has not converged in %d passes", max_passes
            )

    true_labels = LookupTable(
        labels.rows.selectExpr("given_no AS true_no", "given_label AS true_label")
    )
    subjects = (
        true_labels.join(
            _unpivot_slots(posteriors, "belief", "ddid", "n_votes"), ["true_no"]
        )
        .groupBy("ddid")
        .agg(
            F.expr("min_by(true_label, struct(-belief, true_label)) AS true_label"),
            F.max("belief").alias("confidence"),
            F.max("n_votes").alias("n_votes"),
        )
    )
    confusion = labels.join(
        _with_confusion_probabilities(_densify_user_counts(votes, counts, pooled)),
        ["given_no"],
    )
    confusion_long = _unpivot_slots(
        confusion, "probability", "user_name", "given_label", "n_votes"
    )
    volunteers = true_labels.join(confusion_long, ["true_no"])
    return ConfusionModel(
        subjects,
        volunteers.select(
            "user_name", "true_label", "given_label", "probability", "n_votes"
        ),
        has_converged,
    )


def _expand_slots(template: str) -> list[Column]:
    """Expand a SQL template into one column per slot, replacing ``#`` with the slot index."""
    return [
        F.expr(template.replace("#", str(slot))) for slot in range(LABELS_PER_BLOCK)
    ]


def _slot_sum_sql(template: str) -> str:
    """Build SQL that sums a template expression over all slots, treating nulls as zero."""
    return f"({' + '.join(f'nvl({template}, 0)'.replace('#', str(slot)) for slot in range(LABELS_PER_BLOCK))})"


def _unpivot_slots(blocks: DataFrame, value_col: str, *id_cols: str) -> DataFrame:
    """Unpivot the ``value_col`` slots to one row per non-null slot, with the label index in ``true_no``."""
    slots = blocks.select(
        *id_cols,
        "shelf",
        F.posexplode(F.array(*_expand_slots(f"{value_col}_#"))).alias(
            "slot", value_col
        ),
    )
    return slots.filter(f"{value_col} IS NOT NULL").selectExpr(
        *id_cols, f"shelf * {LABELS_PER_BLOCK} + slot AS true_no", value_col
    )


def _index_labels(votes: DataFrame) -> LookupTable:
    """Map each ``given_label`` to a zero-based index, ``given_no``, in descending order of frequency."""
    label_counts = votes.groupBy("given_label").agg(F.expr("-count(*) AS rarity"))
    ranked = number_rows(label_counts, ["rarity", "given_label"], "rank")
    return LookupTable(ranked.selectExpr("given_label", "rank - 1 AS given_no"))


def _initialize_posteriors(votes: DataFrame) -> DataFrame:
    """Initialize ``belief`` to each label's vote share, per subject and block, with a bitmask of slots ``received``."""
    vote_counts = votes.groupBy(
        "ddid", F.expr(f"given_no div {LABELS_PER_BLOCK} AS shelf")
    ).agg(
        F.count("*").alias("n_votes"),
        F.expr(f"bit_or(shiftleft(1, int(given_no % {LABELS_PER_BLOCK}))) AS received"),
        *_expand_slots(f"sum(IF(given_no % {LABELS_PER_BLOCK} = #, 1, NULL)) AS n_#"),
    )
    return vote_counts.selectExpr(
        "*", "sum(n_votes) OVER (PARTITION BY ddid) AS total"
    ).select("ddid", "shelf", "received", *_expand_slots("n_# / total AS belief_#"))


def _estimate_pooled_confusion(counts: DataFrame) -> DataFrame:
    """Estimate the pooled confusion matrix (``habit``) and an unnormalized ``prior`` for each true label."""
    totals = counts.groupBy(_CONFUSION_KEY).agg(
        *_expand_slots("sum(n_#) + 0.5 AS total_#")
    )
    return totals.select(
        "*", *_expand_slots("sum(total_#) OVER (PARTITION BY shelf) AS prior_#")
    ).select(
        *_CONFUSION_KEY,
        *_expand_slots("total_# / prior_# AS habit_#"),
        *_expand_slots("prior_#"),
    )


def _densify_user_counts(
    votes: DataFrame, counts: DataFrame, pooled: LookupTable
) -> DataFrame:
    """Join each volunteer's counts and ``n_votes`` to the pooled confusion matrix, including labels they never gave."""
    # Rows fan out by given label here and by true label later, so Spark must not coalesce partitions that look small.
    n_partitions = get_shuffle_partitions(counts)
    repartitioned = counts.repartition(n_partitions, "user_name")
    user_totals = repartitioned.groupBy("user_name", "shelf").agg(
        *_expand_slots("sum(n_#) AS seen_#")
    )
    vote_counts = votes.groupBy("user_name").agg(F.count("*").alias("n_votes"))
    dense_grid = pooled.join(user_totals.join(vote_counts, "user_name"), ["shelf"])
    return dense_grid.repartition(n_partitions, *_USER_CONFUSION_KEY).join(
        counts, _USER_CONFUSION_KEY, "left"
    )


def _with_confusion_probabilities(counts: DataFrame) -> DataFrame:
    """Add each volunteer's smoothed ``probability`` of the given label, conditional on the true label."""
    probability = f"(nvl(n_#, 0) + {PRIOR_VOTES} * habit_#) / (seen_# + {PRIOR_VOTES}) AS probability_#"
    return counts.select("*", *_expand_slots(probability))


def _compute_posteriors(vote_log_probs: DataFrame, pooled: DataFrame) -> DataFrame:
    """Compute the posterior (``belief``) of each label a subject received, and its votes' log-likelihood (E-step)."""
    log_likelihoods = vote_log_probs.groupBy("ddid", "shelf").agg(
        F.count("*").alias("n_votes"),
        *_expand_slots(
            "sum(IF(getbit(received, #) = 1, log_chance_#, NULL)) AS evidence_#"
        ),
    )
    log_priors = pooled.groupBy("shelf").agg(
        *_expand_slots("ln(max(prior_#)) AS log_prior_#")
    )
    scores = lookup_join(log_likelihoods, log_priors, ["shelf"]).select(
        "ddid",
        "shelf",
        "n_votes",
        *_expand_slots("evidence_# + log_prior_# AS score_#"),
    )
    sum_exp = f"sum({_slot_sum_sql('exp(score_# - best)')}) OVER (PARTITION BY ddid)"
    return (
        scores.withColumn(
            "best",
            F.max(F.greatest(*_expand_slots("score_#"))).over(
                Window.partitionBy("ddid")
            ),
        )
        .selectExpr("*", f"best + ln({sum_exp}) AS log_likelihood")
        .select(
            "ddid",
            "shelf",
            "n_votes",
            *_expand_slots("exp(score_# - log_likelihood) AS belief_#"),
            "log_likelihood",
        )
    )


def volunteer_confusion_model(
    spark: SparkSession, data_dir: str, *, max_passes: int = 20
) -> DataFrame:
    """Estimate each subject's most probable true label and each volunteer's confusion matrix.

    Rows of ``kind`` subject give a ``ddid``'s ``true_label`` and its ``probability``. Rows of ``kind`` volunteer give
    the ``probability`` that ``user_name`` assigns ``given_label`` when the correct label is ``true_label``.
    """
    model = fit_confusion_model(
        get_latest_votes(Delivery(spark, data_dir).lines("classification_lines")),
        max_passes,
    )
    subjects = model.subjects.selectExpr(
        "'subject' AS kind",
        "ddid",
        "true_label",
        "confidence AS probability",
        "n_votes",
    )
    combined = subjects.unionByName(
        model.volunteers.selectExpr("'volunteer' AS kind", "*"),
        allowMissingColumns=True,
    )
    return combined.select(
        "kind",
        "ddid",
        "user_name",
        "true_label",
        "given_label",
        "probability",
        "n_votes",
    )
