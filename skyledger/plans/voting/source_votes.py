"""Source-level vote aggregations: consensus, label rates and candidate shortlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.numbers import band_low, is_finite, nan_to_null
from skyledger.functions.photometry import EXCESS_ERROR
from skyledger.operators.ranking import top_per_group
from skyledger.plans.reporting.report import earliest_matches
from skyledger.plans.voting.tallies import (
    MIN_CONSENSUS_VOTES,
    sum_good_votes,
    classify_by_majority,
    count_source_votes,
    top_label,
)
from skyledger.sources.database import read_tables
from skyledger.sources.delivery import Delivery
from skyledger.sources.name_lists import exclude_listed_sources


def compute_vote_consensus(
    sed: DataFrame, subjects: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Compute the top label, share of good votes and label entropy for each stored source with votes."""
    entropy = "log2(sum(n_votes)) - sum(n_votes * log2(n_votes)) / sum(n_votes)"
    consensus = (
        count_source_votes(subjects, classifications)
        .groupBy("designation")
        .agg(
            F.sum("n_votes").alias("n_votes"),
            F.count("*").alias("n_labels"),
            top_label().alias("top_label"),
            F.max("n_votes").alias("top_votes"),
            (sum_good_votes() / F.sum("n_votes")).alias("good_share"),
            F.expr(f"IF(count(*) = 1, 0, {entropy}) AS entropy_bits"),
        )
    )
    return sed.select("designation").join(consensus, "designation")


def compute_label_rates(
    sed: DataFrame, subjects: DataFrame, classifications: DataFrame, band_degrees: int
) -> DataFrame:
    """Compute the vote count, source count and mean per-source vote share for each latitude band and label."""
    bands = sed.filter("glat BETWEEN -90 AND 90").select(
        "designation", band_low("glat", band_degrees).alias("band_low")
    )
    share = F.col("n_votes") / F.sum("n_votes").over(Window.partitionBy("designation"))
    by_label = (
        count_source_votes(subjects, classifications)
        .withColumn("share", share)
        .join(bands, "designation")
        .groupBy("band_low", "classified_as")
        .agg(
            F.sum("n_votes").alias("n_votes"),
            F.count("*").alias("n_sources"),
            F.sum("share").alias("shares"),
        )
    )
    # Each source's shares sum to 1, so a band's total equals its number of sources with votes.
    band_counts = by_label.groupBy("band_low").agg(
        F.rint(F.sum("shares")).alias("n_voted")
    )
    return by_label.join(F.broadcast(band_counts), "band_low").selectExpr(
        "band_low",
        "classified_as",
        "n_votes",
        "n_sources",
        "shares / n_voted AS mean_share",
    )


def shortlist_candidates(
    sed: DataFrame,
    consensus: DataFrame,
    urat: DataFrame,
    min_significance: float,
    per_band: int,
    band_degrees: int = 10,
) -> DataFrame:
    """Return the top sources voted good in each latitude band, ranked by excess significance, with V magnitudes."""
    required_cols = ("w1mpro", "w4mpro", "w1sigmpro", "w4sigmpro")
    significance = F.try_divide(F.expr("w1mpro - w4mpro"), F.expr(EXCESS_ERROR))
    candidates = (
        sed.filter("glat BETWEEN -90 AND 90")
        .filter(F.forall(F.array(*required_cols), is_finite))
        .select(
            "id",
            "designation",
            band_low("glat", band_degrees).alias("band_low"),
            nan_to_null(significance).alias("significance"),
        )
        .filter(f"significance > {min_significance}")
        .join(consensus.filter("is_good"), "designation")
    )
    shortlist = top_per_group(
        candidates,
        ["band_low"],
        [F.desc("significance"), "designation"],
        per_band,
        "band_rank",
    )
    return shortlist.join(earliest_matches(urat, "vmag"), "id", "left").select(
        "band_low",
        "band_rank",
        "designation",
        "significance",
        "n_votes",
        "n_good",
        "vmag",
    )


def source_vote_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the votes for each source and measure their disagreement."""
    return compute_vote_consensus(
        *read_tables(spark, data_dir, "sed", "subjects", "classifications")
    )


def label_rates_by_latitude(
    spark: SparkSession, data_dir: str, *, band_degrees: int = 5
) -> DataFrame:
    """Report label frequencies by galactic latitude, to locate contamination from blends and galaxies."""
    return compute_label_rates(
        *read_tables(spark, data_dir, "sed", "subjects", "classifications"),
        band_degrees,
    )


def vetted_candidate_shortlist(
    spark: SparkSession,
    data_dir: str,
    *,
    per_band: int = 20,
    min_votes: int = MIN_CONSENSUS_VOTES,
    min_significance: float = 5.0,
) -> DataFrame:
    """Build a follow-up shortlist of the most significant excess sources that are voted good and on no removal list."""
    sed, subjects, classifications, urat = read_tables(
        spark, data_dir, "sed", "subjects", "classifications", "urat"
    )
    eligible = exclude_listed_sources(sed, Delivery(spark, data_dir).removal_lines())
    return shortlist_candidates(
        eligible,
        classify_by_majority(subjects, classifications, min_votes),
        urat,
        min_significance,
        per_band,
    )
