"""Source density in galactic coordinates, and stratified sampling by galactic latitude."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.numbers import band_low
from skyledger.functions.photometry import IS_EXTENDED
from skyledger.functions.sky import is_valid_position
from skyledger.operators.ranking import top_per_group
from skyledger.sources.database import read_table


def compute_cell_density(survey: DataFrame, cell_degrees: Sequence[int]) -> DataFrame:
    """Compute counts and density per non-empty cell of each size, rolled up from one-degree cells in a single scan."""
    base_cells = (
        survey.filter(is_valid_position("glon", "glat"))
        .groupBy(
            F.expr("int(floor(double(glon))) % 360 AS lon"),
            F.expr("least(int(floor(double(glat))), 89) AS lat"),
        )
        .agg(
            F.count("*").alias("n_sources"),
            F.expr(f"count_if({IS_EXTENDED}) AS n_extended"),
        )
    )
    cells = (
        base_cells.withColumn("cell_deg", F.explode(F.lit(list(cell_degrees))))
        .groupBy(
            "cell_deg",
            F.expr("lon - pmod(lon, cell_deg) AS lon_low"),
            F.expr("lat - pmod(lat, cell_deg) AS lat_low"),
        )
        .agg(
            F.sum("n_sources").alias("n_sources"),
            F.sum("n_extended").alias("n_extended"),
        )
    )
    area = "cell_deg * degrees(sin(radians(least(lat_low + cell_deg, 90))) - sin(radians(greatest(lat_low, -90))))"
    return cells.withColumn("per_square_degree", F.expr(f"n_sources / ({area})"))


def sample_by_latitude(sed: DataFrame, per_band: int, band_degrees: int) -> DataFrame:
    """Take the first sources in each latitude band, ordered by SHA-256 of the designation, and add sampling weights.

    Sources with a missing or out-of-range latitude form a separate band with a null ``band_low``.
    """
    band = F.when(F.col("glat").between(-90, 90), band_low("glat", band_degrees))
    sources = sed.select("id", "designation", band.alias("band_low"))
    sample = top_per_group(
        sources, ["band_low"], [F.sha2("designation", 256), "id"], per_band, "draw_no"
    )
    band_counts = sources.groupBy(F.col("band_low").alias("band")).count()
    return sample.join(
        F.broadcast(band_counts), F.expr("band_low <=> band")
    ).selectExpr(*sample.columns, f"count / least(count, {per_band}) AS weight")


def sky_density_map(
    spark: SparkSession, data_dir: str, *, cell_degrees: Sequence[int] = (1, 5, 30)
) -> DataFrame:
    """Map source density and extended-source counts in galactic coordinates at several resolutions."""
    return compute_cell_density(read_table(spark, data_dir, "survey"), cell_degrees)


def stratified_review_sample(
    spark: SparkSession, data_dir: str, *, per_band: int = 25, band_degrees: int = 10
) -> DataFrame:
    """Draw a deterministic sample of sources for expert review, with the same quota for every latitude band."""
    return sample_by_latitude(
        read_table(spark, data_dir, "sed"), per_band, band_degrees
    )
