"""Subject-level and label-level vote aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.many_to_many import ManyToManyJoin
from skyledger.operators.ranking import last_per_group
from skyledger.operators.skew import lookup_join
from skyledger.plans.voting.tallies import (
    VOTES_TO_RETIRE,
    count_subject_votes,
    top_label,
    filter_valid_votes,
    with_source_names,
)
from skyledger.sources.database import read_table, read_tables
from skyledger.workspace import checkpoint


def count_label_pairs(classifications: DataFrame) -> DataFrame:
    """Compute the shared subject count, Jaccard index and vote pair count for each pair of co-occurring labels.

    The self-join uses only each subject's distinct labels; vote pairs are counted by multiplication, not enumerated.
    """
    vote_counts = checkpoint(count_subject_votes(classifications))
    subject_counts = vote_counts.groupBy("classified_as").agg(
        F.count("*").alias("n_subjects")
    )
    label = F.struct("classified_as", "n_votes", "n_subjects")
    labels = lookup_join(vote_counts, subject_counts, ["classified_as"]).select(
        "ddid", label
    )
    pairs = ManyToManyJoin(
        labels.toDF("ddid", "a"), labels.toDF("ddid", "b"), "ddid"
    ).all_pairs()
    pairs = pairs.selectExpr(
        "*", "a.classified_as AS label_a", "b.classified_as AS label_b"
    ).filter("label_a < label_b")
    return pairs.groupBy("label_a", "label_b").agg(
        F.count("*").alias("n_both"),
        F.expr("count(*) / (max(a.n_subjects + b.n_subjects) - count(*)) AS jaccard"),
        F.expr("sum(a.n_votes * b.n_votes) AS n_vote_pairs"),
    )


def compute_subject_pair_agreement(
    subjects: DataFrame, classifications: DataFrame
) -> DataFrame:
    """Compute the overlap of label distributions for each pair of voted subjects that show the same source."""
    distributions = (
        count_subject_votes(classifications)
        .groupBy("ddid")
        .agg(
            F.sum("n_votes").alias("total"),
            top_label().alias("top"),
            F.expr("sort_array(collect_list(struct(classified_as, n_votes))) AS votes"),
        )
    )
    voted = with_source_names(distributions, subjects.filter("wise_id != ''"))
    voted = checkpoint(
        voted.select("designation", F.struct("ddid", "total", "top", "votes"))
    )
    pairs = ManyToManyJoin(
        voted.toDF("wise_id", "a"), voted.toDF("wise_id", "b"), "wise_id"
    ).all_pairs()
    min_share_lambda = (
        "(label, x, y) -> least(nvl(x, 0) / a.total, nvl(y, 0) / b.total)"
    )
    min_shares = f"map_zip_with(map_from_entries(a.votes), map_from_entries(b.votes), {min_share_lambda})"
    return pairs.filter("a.ddid < b.ddid").selectExpr(
        "wise_id",
        "a.ddid AS ddid_a",
        "b.ddid AS ddid_b",
        "a.total AS n_votes_a",
        "b.total AS n_votes_b",
        f"aggregate(map_values({min_shares}), 0D, (sum, share) -> sum + share) AS overlap",
        "a.top = b.top AS same_top",
    )


def compute_labelling_progress(
    subjects: DataFrame, classifications: DataFrame, votes_wanted: int
) -> DataFrame:
    """Summarize votes received and votes still needed, grouped by each subject's latest state."""
    latest = last_per_group(
        subjects.filter("ddid IS NOT NULL").select("ddid", "id", "state"),
        ["ddid"],
        ["id"],
    )
    vote_counts = latest.join(
        filter_valid_votes(classifications).groupBy("ddid").count(), "ddid", "left"
    ).fillna({"count": 0})
    return vote_counts.groupBy("state").agg(
        F.count("*").alias("n_subjects"),
        F.expr("count_if(count = 0) AS n_unvoted"),
        F.sum("count").alias("n_votes"),
        # The exact median keeps one counter per distinct value, and N votes yield at most sqrt(2N) distinct counts.
        F.median("count").alias("median_votes"),
        F.max("count").alias("max_votes"),
        F.expr(f"sum(greatest({votes_wanted} - count, 0)) AS votes_needed"),
    )


def estimate_subjects_per_label(
    classifications: DataFrame, log2_buckets: int = 14
) -> DataFrame:
    """Count votes and estimate distinct subjects per label, with a grand total row under a null label.

    Builds one HyperLogLog sketch per label, with a standard error of 0.8%, and merges them for the total.
    """
    sketches = (
        filter_valid_votes(classifications)
        .groupBy("classified_as")
        .agg(
            F.count("*").alias("n_votes"),
            F.hll_sketch_agg(F.xxhash64("ddid"), log2_buckets).alias("sketch"),
        )
    )
    grand_total = sketches.selectExpr(
        "string(NULL)", "coalesce(sum(n_votes), 0)", "hll_union_agg(sketch)"
    )
    return sketches.union(grand_total).select(
        "classified_as",
        "n_votes",
        F.hll_sketch_estimate("sketch").alias("approx_subjects"),
    )


def find_frequent_subjects(classifications: DataFrame, min_share: float) -> DataFrame:
    """Find, in one scan, all subjects with at least ``min_share`` of the rows and none below ``0.8 * min_share``.

    A frequent-items sketch that tracks m items has an error of at most 3.5 / m of the rows, here 7% of ``min_share``.
    """
    sketch = f"approx_top_k(ddid, {int(2 / min_share)}, {int(50 / min_share)})"
    top_k = classifications.filter("ddid IS NOT NULL").selectExpr(
        f"{sketch} AS top", "count(*) AS total_rows"
    )
    candidates = top_k.selectExpr("inline(top) AS (ddid, approx_rows)", "total_rows")
    return candidates.filter(f"approx_rows >= {0.9 * min_share}D * total_rows")


def label_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label co-occurrence on subjects, to find the labels that volunteers confuse."""
    return count_label_pairs(read_table(spark, data_dir, "classifications"))


def twin_subject_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure voting repeatability by comparing subjects that show the same source."""
    return compute_subject_pair_agreement(
        *read_tables(spark, data_dir, "subjects", "classifications")
    )


def subject_progress_by_state(
    spark: SparkSession, data_dir: str, *, votes_wanted: int = VOTES_TO_RETIRE
) -> DataFrame:
    """Report labelling progress and the number of votes still needed for each subject state."""
    return compute_labelling_progress(
        *read_tables(spark, data_dir, "subjects", "classifications"), votes_wanted
    )


def approx_label_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct subjects per label and across all labels."""
    return estimate_subjects_per_label(read_table(spark, data_dir, "classifications"))


def approx_busiest_subjects(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Find heavy-hitter subjects by share of classifications, such as practice subjects, in bounded memory."""
    return find_frequent_subjects(
        read_table(spark, data_dir, "classifications"), min_share
    )
