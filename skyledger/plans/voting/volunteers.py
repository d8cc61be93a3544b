"""Volunteer agreement scores and an agreement-weighted consensus.

Votes are joined to per-subject and per-volunteer tables. Either key may be skewed, so all joins use ``lookup_join``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.operators.skew import lookup_join
from skyledger.plans.voting.tallies import get_latest_votes, count_subject_votes
from skyledger.sources.delivery import Delivery
from skyledger.workspace import checkpoint, stage


def compute_agreement_scores(votes: DataFrame) -> DataFrame:
    """Compute, for each volunteer, the mean fraction of other voters on a subject who gave the same label."""
    votes = checkpoint(votes)
    n_other_votes = F.sum("n_votes").over(Window.partitionBy("ddid")) - 1
    label_agreement = count_subject_votes(votes).select(
        "ddid",
        "classified_as",
        F.try_divide(F.col("n_votes") - 1, n_other_votes).alias("support"),
    )
    return (
        lookup_join(votes, label_agreement, ["ddid", "classified_as"])
        .groupBy("user_name")
        .agg(
            F.count("*").alias("n_votes"),
            F.count("support").alias("n_compared"),
            F.avg("support").alias("agreement"),
        )
    )


def compute_weighted_shares(votes: DataFrame, n_passes: int) -> DataFrame:
    """Iteratively compute label shares per subject, weighting volunteers by the mean share of the labels they gave."""
    votes = stage(votes)

    def compute_shares(weighted_votes: DataFrame) -> DataFrame:
        label_totals = weighted_votes.groupBy("ddid", "classified_as").agg(
            F.count("*").alias("n_votes"), F.sum("weight").alias("weight")
        )
        return label_totals.selectExpr(
            "ddid",
            "classified_as",
            "n_votes",
            "weight / sum(weight) OVER (PARTITION BY ddid) AS weighted_share",
        )

    shares = compute_shares(votes.withColumn("weight", F.lit(1.0)))
    for _ in range(n_passes):
        votes_with_shares = lookup_join(
            votes, shares.drop("n_votes"), ["ddid", "classified_as"]
        )
        weights = votes_with_shares.groupBy("user_name").agg(
            F.avg("weighted_share").alias("weight")
        )
        shares = compute_shares(lookup_join(votes, weights, ["user_name"]))
    return shares


def volunteer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each volunteer by how often other voters on the same subjects gave the same label."""
    return compute_agreement_scores(
        get_latest_votes(Delivery(spark, data_dir).lines("classification_lines"))
    )


def weighted_consensus(
    spark: SparkSession, data_dir: str, *, n_passes: int = 10
) -> DataFrame:
    """Iteratively reweight volunteers by their agreement with the consensus, and return each subject's label shares."""
    return compute_weighted_shares(
        get_latest_votes(Delivery(spark, data_dir).lines("classification_lines")),
        n_passes,
    )
