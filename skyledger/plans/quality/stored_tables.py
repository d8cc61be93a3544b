"""Data quality checks for the stored tables and archive releases."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import sky
from skyledger.operators.integrity import orphans, repeated_keys
from skyledger.sources.database import read_table

# Columns expected to be unique, and foreign keys mapped from child column to parent column.
EXPECTED_KEYS = ("sed.designation", "subjects.ddid", "subjects.wise_id", "urat.file_id")
FOREIGN_KEYS = {
    "urat.file_id": "sed.id",
    "subjects.wise_id": "sed.designation",
    "classifications.ddid": "subjects.ddid",
}


def find_coordinate_problems(
    sed: DataFrame, name_arcsec: float, galactic_arcsec: float
) -> DataFrame:
    """Return one row per source and failed check: an invalid position or name, or a mismatch beyond tolerance."""
    equatorial = F.when(
        sky.is_valid_position("ra", "dec"), sky.to_unit_vector("ra", "dec")
    )
    galactic = F.when(
        sky.is_valid_position("glon", "glat"), sky.to_unit_vector("glon", "glat")
    )
    vectors = sed.select(
        "id",
        equatorial.alias("equatorial"),
        galactic.alias("galactic"),
        sky.parse_name_position("designation").alias("spelt"),
    ).withColumns(
        {
            "named": sky.to_unit_vector("spelt.ra", "spelt.dec"),
            "converted": sky.to_galactic("equatorial"),
        }
    )
    separations = vectors.withColumns(
        {
            "name_off": sky.separation_arcsec("equatorial", "named"),
            "galactic_off": sky.separation_arcsec("galactic", "converted"),
        }
    )
    checks = {
        "bad_equatorial": ("equatorial IS NULL", "NULL"),
        "bad_galactic": ("galactic IS NULL", "NULL"),
        "bad_name": ("spelt IS NULL", "NULL"),
        "name_mismatch": (
            f"equatorial IS NOT NULL AND spelt IS NOT NULL AND name_off > {name_arcsec}",
            "name_off",
        ),
        "galactic_mismatch": (
            f"equatorial IS NOT NULL AND galactic IS NOT NULL AND galactic_off > {galactic_arcsec}",
            "galactic_off",
        ),
    }
    checks_sql = ", ".join(
        f"IF({condition}, struct('{problem}' AS problem, double({offset}) AS off_arcsec), NULL)"
        for problem, (condition, offset) in checks.items()
    )
    return separations.selectExpr("id", f"inline(array({checks_sql}))").filter(
        "problem IS NOT NULL"
    )


def profile_doubles(df: DataFrame) -> DataFrame:
    """Profile all double columns in one scan: null, NaN, infinite and finite counts, and finite value statistics."""
    values = df.unpivot(
        [],
        [name for name, dtype in df.dtypes if dtype == "double"],
        "column_name",
        "value",
    )
    profile = (
        values.selectExpr("*", "IF(abs(value) < double('inf'), value, NULL) AS finite")
        .groupBy("column_name")
        .agg(
            F.expr("count_if(value IS NULL) AS n_null"),
            F.expr("count_if(isnan(value)) AS n_nan"),
            F.expr("count_if(abs(value) = double('inf')) AS n_infinite"),
            F.count("finite").alias("n_finite"),
            F.min("finite").alias("min_value"),
            F.max("finite").alias("max_value"),
            F.avg("finite").alias("mean_value"),
            F.stddev_samp("finite").alias("stddev_value"),
        )
    )
    column_names = df.sparkSession.tvf.explode(
        F.lit([name for name, dtype in df.dtypes if dtype == "double"])
    )
    count_columns = [name for name in profile.columns if name.startswith("n_")]
    return (
        column_names.toDF("column_name")
        .join(profile, "column_name", "left")
        .fillna(0, count_columns)
    )


def check_repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the stored tables, distinguishing exact duplicates from conflicting rows."""

    def find_duplicates(key_name: str) -> DataFrame:
        table, key = key_name.split(".")
        return repeated_keys(read_table(spark, data_dir, table), key).select(
            F.lit(key_name).alias("key_name"), "*"
        )

    return reduce(DataFrame.union, map(find_duplicates, EXPECTED_KEYS))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find matches, subjects and labels whose foreign key references a missing source or subject."""

    def find_violations(child_key: str) -> DataFrame:
        (child, key), (parent, parent_key) = child_key.split("."), FOREIGN_KEYS[
            child_key
        ].split(".")
        violations = orphans(
            read_table(spark, data_dir, child),
            key,
            read_table(spark, data_dir, parent),
            parent_key,
        )
        return violations.select(F.lit(child_key).alias("child_key"), "*")

    return reduce(DataFrame.union, map(find_violations, FOREIGN_KEYS))


def check_coordinates(
    spark: SparkSession,
    data_dir: str,
    *,
    name_arcsec: float = 2.0,
    galactic_arcsec: float = 1.0,
) -> DataFrame:
    """Find sources whose name, equatorial position and galactic position are inconsistent or invalid."""
    return find_coordinate_problems(
        read_table(spark, data_dir, "sed"), name_arcsec, galactic_arcsec
    )


def profile_survey_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a release's measurements before loading: count null and non-finite values and summarise the rest."""
    return profile_doubles(read_table(spark, data_dir, "survey"))
