"""Test that skew-aware operators match their standard equivalents and spread hot keys across partitions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import medians, skew
from skyledger.operators.many_to_many import ManyToManyJoin
from skyledger.operators.ranking import (
    first_per_group,
    last_per_group,
    number_rows,
    number_within,
    top_per_group,
)
from tests.support import collect_sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame of 3,000 rows, a third of which have key 0."""
    return spark.range(3000).selectExpr(
        "id", "IF(id % 3 = 0, 0, id % 500) AS key", "xxhash64(id) % 1000 / 7 AS value"
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_size(df):
    return max(
        count for _, count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how, either_scale):
    lookup_df = spark.range(600).selectExpr("nullif(id % 300, 7) AS key", "id AS found")
    df = skewed.withColumn("key", F.expr("nullif(key, 8)"))
    assert collect_sorted_tuples(
        skew.lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 10_000)
    assert skew.LookupTable(
        spark.range(10).selectExpr("id", "'short' AS text")
    ).is_small
    assert not skew.LookupTable(
        spark.range(10).selectExpr(
            "id", "struct(array(repeat('long', 1000))) AS nested"
        )
    ).is_small


def test_salting_spreads_hot_key_across_partitions(spark, skewed, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lookup_df = spark.range(500).toDF("key")
    assert get_max_partition_size(skewed.join(lookup_df, "key")) > 1000
    assert get_max_partition_size(skew.lookup_join(skewed, lookup_df, ["key"])) < 500


def test_repeated_lookups_match_standard_joins_and_spread_hot_key(spark, skewed):
    df = skewed.withColumn("key", F.expr("nullif(key, 8)"))
    with skew.repeated_lookups(df, ["key"]) as join:
        for lookup_size in (300, 600):
            lookup_df = spark.range(lookup_size).selectExpr(
                "nullif(id % 300, 7) AS key", "id AS found"
            )
            expected = collect_sorted_tuples(df.join(lookup_df, "key"))
            assert collect_sorted_tuples(join(lookup_df)) == expected
            assert get_max_partition_size(join(lookup_df)) < len(expected) / 4


def test_many_to_many_join_spreads_hot_key_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    df = spark.range(4000).selectExpr("id", "0 AS key")
    pairs_df = ManyToManyJoin(df, df.toDF("other", "key"), "key").all_pairs()
    assert pairs_df.count() == 4000**2
    assert get_max_partition_size(pairs_df) < 4000**2 / 2


def test_first_and_last_per_group_return_full_rows_and_sort_nulls_first(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, 2, None), (1, 1, "c"), (None, 5, "d")],
        "key int, place int, text string",
    )
    assert collect_sorted_tuples(first_per_group(df, ["key"], ["place"])) == [
        (None, 5, "d"),
        (1, None, "a"),
    ]
    assert collect_sorted_tuples(
        last_per_group(df, ["key"], ["place"], F.count("*").alias("n"))
    ) == [(None, 5, "d", 1), (1, 2, None, 3)]


def test_top_per_group_applies_limit_before_shuffle(skewed):
    top_df = top_per_group(skewed, ["key"], ["id"], 2)
    assert collect_sorted_tuples(top_df.filter("key = 0"), "id", "rank") == [
        (0, 1),
        (3, 2),
    ]
    assert "Partial" in next(
        line
        for line in reversed(get_executed_plan(top_df).splitlines())
        if "WindowGroupLimit" in line
    )


def test_number_rows_follows_sort_order_and_avoids_single_partition(
    skewed, either_scale
):
    numbered_df = number_rows(skewed, ["value", "id"], "number")
    assert [
        row[-1] for row in collect_sorted_tuples(numbered_df, "value", "id", "number")
    ] == list(range(1, 3001))
    assert "SinglePartition" not in get_executed_plan(numbered_df)


def test_number_within_matches_row_number_window(skewed, either_scale):
    expected_df = skewed.selectExpr(
        "*", "row_number() OVER (PARTITION BY key ORDER BY value, id)"
    )
    assert collect_sorted_tuples(
        number_within(skewed, ["key"], ["value", "id"], "number")
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("values_per_task", [10**6, 1000, 10])
def test_group_medians_are_exact_for_any_task_size(spark, monkeypatch, values_per_task):
    monkeypatch.setattr(medians, "VALUES_PER_TASK", values_per_task)
    rng = np.random.default_rng(0)
    groups = {
        None: rng.normal(size=20_000),
        1: rng.lognormal(0, 5, size=5001),
        2: np.repeat([1.0, 3.0], 2000),
        3: np.r_[np.zeros(3000), rng.uniform(size=2000)],
        4: np.array([7.0]),
        5: np.array([1.0, 2.0]),
    }
    rows = [
        (key, float(value), -float(value))
        for key, values in groups.items()
        for value in values
    ]
    df = spark.createDataFrame(
        [*rows, (4, None, None), (6, None, None)], "key int, x double, y double"
    ).cache()
    expected = [
        (key, np.median(values), -np.median(values)) for key, values in groups.items()
    ]
    actual = collect_sorted_tuples(
        medians.compute_group_medians(df, ["key"], {"median_x": "x", "median_y": "y"})
    )
    assert actual == [*expected, (6, None, None)]
