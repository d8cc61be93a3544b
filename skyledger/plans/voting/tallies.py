"""Vote aggregations shared by the voting jobs.

Votes are always pre-aggregated by subject and label before any join, so a hot key, such as a practice subject
with a third of all votes, is reduced to a few rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.ranking import last_per_group
from skyledger.operators.skew import salted_join
from skyledger.sources import exports

GOOD_LABEL = "good"
# Votes required to give a source a consensus label and to retire a subject, respectively.
MIN_CONSENSUS_VOTES = 5
VOTES_TO_RETIRE = 10


def filter_valid_votes(classifications: DataFrame) -> DataFrame:
    """Keep rows with a non-null subject ID and label."""
    return classifications.filter("ddid IS NOT NULL AND classified_as IS NOT NULL")


def count_subject_votes(classifications: DataFrame) -> DataFrame:
    """Count valid votes as ``n_votes`` per ``ddid`` and ``classified_as``."""
    return (
        filter_valid_votes(classifications)
        .groupBy("ddid", "classified_as")
        .agg(F.count("*").alias("n_votes"))
    )


def with_source_names(
    per_subject: DataFrame, subjects: DataFrame, keep_all: bool = False
) -> DataFrame:
    """Join ``per_subject`` (a few rows per ``ddid``) to each distinct ``designation`` that the subject shows.

    With ``keep_all``, also keep subjects missing from ``per_subject``, and add each one's load count as ``n_loaded``.
    """
    links = subjects.filter("wise_id IS NOT NULL").selectExpr(
        "wise_id AS designation", "ddid"
    )
    if keep_all:
        link_counts = links.groupBy(links.columns).agg(F.count("*").alias("n_loaded"))
        return salted_join(link_counts, per_subject, ["ddid"], "left", keyed_like=links)
    return salted_join(links.distinct(), per_subject, ["ddid"], keyed_like=links)


def count_source_votes(subjects: DataFrame, classifications: DataFrame) -> DataFrame:
    """Sum ``n_votes`` per ``designation`` and ``classified_as`` across all subjects that show the source."""
    joined = with_source_names(count_subject_votes(classifications), subjects)
    return joined.groupBy("designation", "classified_as").agg(
        F.sum("n_votes").alias("n_votes")
    )


def classify_by_majority(
    subjects: DataFrame, classifications: DataFrame, min_votes: int
) -> DataFrame:
    """Return ``n_votes``, ``n_good`` and majority-vote ``is_good`` per ``designation`` with at least ``min_votes``."""
    per_subject = (
        filter_valid_votes(classifications)
        .groupBy("ddid")
        .agg(
            F.count("*").alias("n_votes"),
            F.count_if(F.col("classified_as") == GOOD_LABEL).alias("n_good"),
        )
    )
    totals = (
        with_source_names(per_subject, subjects)
        .groupBy("designation")
        .agg(F.sum("n_votes").alias("n_votes"), F.sum("n_good").alias("n_good"))
    )
    return totals.filter(f"n_votes >= {min_votes}").withColumn(
        "is_good", F.expr("2 * n_good > n_votes")
    )


def sum_good_votes() -> Column:
    """Return an aggregate expression that sums ``n_votes`` for the good label."""
    return F.expr(f"sum(IF(classified_as = '{GOOD_LABEL}', n_votes, 0))")


def top_label() -> Column:
    """Return an aggregate expression for the label with the highest ``n_votes``, breaking ties by lowest label."""
    return F.expr("min_by(classified_as, struct(-n_votes, classified_as))")


def get_latest_votes(classification_lines: DataFrame) -> DataFrame:
    """Return each volunteer's latest vote per subject, as ``ddid``, ``user_name`` and ``classified_as``."""
    votes = exports.select_user_votes(
        exports.parse_classifications(classification_lines)
    )
    return last_per_group(votes, ["ddid", "user_name"], ["line_no"]).drop("line_no")
