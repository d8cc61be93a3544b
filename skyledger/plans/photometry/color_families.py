"""K-means clustering of sources by colour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.formulas import offsets, sum_of_squares
from skyledger.plans.photometry.color_space import COLORS, compute_source_colors
from skyledger.sources.database import read_table
from skyledger.workspace import cached

# Clustering has converged when an iteration would reassign at most this fraction of the rows.
CONVERGENCE_FRACTION = 0.01

Centroids = list[Sequence[float]]


def assign_clusters(colors: DataFrame, k: int, seed: int) -> DataFrame:
    """Assign each source to a cluster and compute its distance from the cluster mean.

    All ``k`` clusters are non-empty unless there are fewer than ``k`` distinct colour vectors.
    """
    n_rows = colors.count()
    if not n_rows:
        return colors.selectExpr(
            "designation", "0 AS cluster_no", "0D AS center_distance"
        )
    centroids, means = _refine_centroids(
        colors, _fit_centroids(colors, k, seed), k, CONVERGENCE_FRACTION * n_rows
    )
    distance = f"sqrt({_squared_distances_sql(means)}[cluster_no]) AS center_distance"
    return colors.withColumn(
        "cluster_no", F.expr(_nearest_centroid_sql(centroids))
    ).selectExpr("designation", "cluster_no", distance)


def _fit_centroids(colors: DataFrame, k: int, seed: int) -> Centroids:
    with cached(
        colors.select(array_to_vector(F.array(*COLORS)).alias("features"))
    ) as vectors:
        return (
            KMeans(k=k, seed=seed, maxIter=50, tol=0.01).fit(vectors).clusterCenters()
        )


def _refine_centroids(
    colors: DataFrame, centroids: Centroids, k: int, max_reassigned: float
) -> tuple[Centroids, Centroids]:
    """Run Lloyd's algorithm on all rows; return the centroids defining the final clusters and the cluster means."""
    # Set only when the current centroids are exactly the means of the previous centroids' clusters.
    previous_centroids = None
    while True:
        means, n_reassigned = _update_centroids(colors, centroids, previous_centroids)
        if previous_centroids and n_reassigned <= max_reassigned:
            return previous_centroids, centroids
        reseeded = _find_farthest_point(colors, means) if len(means) < k else []
        previous_centroids = (
            centroids if len(means) == len(centroids) and not reseeded else None
        )
        centroids = means + reseeded


def _update_centroids(
    colors: DataFrame, centroids: Centroids, previous_centroids: Centroids | None
) -> tuple[Centroids, int]:
    """Return the means of the non-empty clusters and the number of rows reassigned since ``previous_centroids``."""
    is_reassigned = (
        f"cluster_no != {_nearest_centroid_sql(previous_centroids)}"
        if previous_centroids
        else "false"
    )
    cluster_stats = sorted(
        colors.withColumn("cluster_no", F.expr(_nearest_centroid_sql(centroids)))
        .groupBy("cluster_no")
        .agg(
            F.array(*map(F.avg, COLORS)).alias("mean"),
            F.expr(f"count_if({is_reassigned}) AS n_moved"),
        )
        .collect()
    )
    return [row.mean for row in cluster_stats], sum(
        row.n_moved for row in cluster_stats
    )


def _find_farthest_point(colors: DataFrame, centroids: Centroids) -> Centroids:
    """Find the point farthest from its nearest centroid to reseed an empty cluster, or ``[]`` if all lie on one."""
    candidates = colors.selectExpr(
        f"array_min({_squared_distances_sql(centroids)}) AS squared", *COLORS
    ).filter("squared > 1e-20")
    return [row[1:] for row in candidates.orderBy(F.desc("squared"), *COLORS).head(1)]


def _squared_distances_sql(centroids: Centroids) -> str:
    return f"array({', '.join(sum_of_squares(offsets(COLORS, centroid)) for centroid in centroids)})"


def _nearest_centroid_sql(centroids: Centroids) -> str:
    distances = _squared_distances_sql(centroids)
    return f"int(array_position({distances}, array_min({distances}))) - 1"


def cluster_source_colors(
    spark: SparkSession, data_dir: str, *, k: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster sources by colour to separate dust-free stars, dusty stars and galaxies without labels."""
    return assign_clusters(
        compute_source_colors(read_table(spark, data_dir, "survey")), k, seed
    )
