"""Test cone searches against brute force: poles, RA 0/360 wraparound, dense clusters and coincident points."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.operators import cones, many_to_many
from skyledger.operators.sky_grid import as_probes, as_targets, is_within
from tests.support import (
    generate_edge_case_positions,
    pairwise_separations,
    force_large_data_paths,
    collect_sorted_tuples,
    spy_on_shuffles,
)

PROBES = generate_edge_case_positions(seed=1, per_spot=25)
TARGETS = generate_edge_case_positions(seed=2, per_spot=70)
SEPARATIONS = pairwise_separations(PROBES, TARGETS)
TARGET_KINDS = np.arange(len(TARGETS)) % 2


@pytest.fixture(scope="module")
def probes(spark):
    invalid_rows = [
        (-1, None, 0.0),
        (-2, float("nan"), 0.0),
        (-3, 361.0, 0.0),
        (-4, 0.0, -90.1),
    ]
    rows = [(n, *map(float, position)) for n, position in enumerate(PROBES)]
    return as_probes(
        spark.createDataFrame(
            rows + invalid_rows, "id long, ra double, dec double"
        ).cache(),
        "id",
        "ra",
        "dec",
    )


@pytest.fixture(scope="module")
def targets(spark):
    rows = [
        (n, *map(float, position), int(TARGET_KINDS[n]))
        for n, position in enumerate(TARGETS)
    ]
    return as_targets(
        spark.createDataFrame(rows, "id long, ra double, dec double, kind int").cache(),
        "id",
        "ra",
        "dec",
        "kind",
    )


def make_points(spark, positions):
    rows = [(n, *map(float, position)) for n, position in enumerate(positions)]
    return (
        spark.createDataFrame(rows, "id long, ra double, dec double"),
        "id",
        "ra",
        "dec",
    )


def generate_uniform_positions(seed, n):
    rng = np.random.default_rng(seed)
    return np.c_[rng.uniform(0, 360, n), np.degrees(np.arcsin(rng.uniform(-1, 1, n)))]


def sort_targets_by_distance(probe, mask):
    return sorted(
        np.flatnonzero(mask),
        key=lambda target: (round(SEPARATIONS[probe, target], 7), target),
    )


@pytest.mark.parametrize("radius", [0, 1, 40])
def test_pairs_within_matches_brute_force(probes, targets, radius, either_scale):
    actual = collect_sorted_tuples(
        cones.pairs_within(probes, targets, radius),
        "probe_id",
        "target_id",
        "sep_arcsec",
    )
    assert [pair[:2] for pair in actual] == [
        tuple(pair) for pair in np.argwhere(SEPARATIONS <= radius + 1e-9)
    ]
    assert [pair[2] for pair in actual] == pytest.approx(
        [SEPARATIONS[pair[:2]] for pair in actual], abs=1e-8
    )


def test_count_within_returns_nearest_target_and_count_per_group(
    probes, targets, either_scale
):
    result_df = cones.count_within(probes, targets, 2.0, per=["kind"])
    expected = [
        (probe, kind, matches[0], len(matches))
        for probe in range(len(PROBES))
        for kind in (0, 1)
        if (
            matches := sort_targets_by_distance(
                probe, (SEPARATIONS[probe] <= 2) & (TARGET_KINDS == kind)
            )
        )
    ]
    assert (
        collect_sorted_tuples(result_df, "probe_id", "kind", "target_id", "n_within")
        == expected
    )


def test_count_within_supports_per_probe_radius_and_join_key(
    probes, targets, either_scale
):
    radii = [0.0, 0.5, 3.0, 100.0, 40000.0, 400000.0, 1e7]
    probes_with_radius_df = probes.withColumns(
        {
            "radius": F.get(F.lit(radii), F.expr("int(probe_id % 7)")),
            "kind": F.expr("int(probe_id % 2)"),
        }
    )
    expected = [
        (probe, matches[0], len(matches))
        for probe in range(len(PROBES))
        if (
            matches := sort_targets_by_distance(
                probe,
                (SEPARATIONS[probe] <= radii[probe % 7] + 1e-9)
                & (TARGET_KINDS == probe % 2),
            )
        )
    ]
    assert (
        collect_sorted_tuples(
            cones.count_within(probes_with_radius_df, targets, "radius", on=["kind"]),
            "probe_id",
            "target_id",
            "n_within",
        )
        == expected
    )


def test_search_cones_computes_totals_per_ring(probes, targets, either_scale):
    weighted_df = targets.selectExpr("*", "target_id + 1 AS weight")
    result_df = cones.search_cones(
        probes, weighted_df, 3.0, nearest=0, totals=["weight"], rings=[1.0]
    )
    totals_df = result_df.groupBy("probe_id").agg(
        F.sum(F.when(is_within("sep_arcsec", 1.0), F.col("weight")).otherwise(0)),
        F.sum("weight"),
    )
    inner, outer = (
        (SEPARATIONS <= radius) @ np.arange(1, len(TARGETS) + 1) for radius in (1, 3)
    )
    assert collect_sorted_tuples(totals_df) == [
        (probe, inner[probe], outer[probe]) for probe in np.flatnonzero(outer)
    ]


def test_k_nearest_has_no_distance_limit(probes, targets, either_scale):
    expected = [
        (probe, rank, target)
        for probe in range(len(PROBES))
        for rank, target in enumerate(
            sort_targets_by_distance(probe, TARGET_KINDS >= 0)[:4], 1
        )
    ]
    assert (
        collect_sorted_tuples(
            cones.k_nearest(probes, targets, 4), "probe_id", "rank", "target_id"
        )
        == expected
    )


def test_k_nearest_does_not_shuffle_on_constant_join_key(
    probes, targets, settings, saved_plans
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cones.k_nearest(probes, targets, 3)
    assert "SortMergeJoin [cell" in "".join(
        saved_plans
    ) and " 0 AS cell" not in "".join(saved_plans)


def test_k_nearest_returns_all_targets_when_fewer_than_k(probes, targets):
    assert cones.k_nearest(
        probes, targets.filter("target_id < 2"), 3
    ).count() == 2 * len(PROBES)


def test_k_nearest_skips_box_tree_for_uniform_positions(spark, monkeypatch):
    monkeypatch.setattr(many_to_many, "PAIR_BUDGET", 0)
    monkeypatch.setattr(
        cones,
        "BoxTree",
        lambda *_: pytest.fail("an even sky was taken for a crowded one"),
    )
    sources = generate_uniform_positions(seed=3, n=1000)
    stars = generate_uniform_positions(seed=4, n=3000)
    result_df = cones.k_nearest(
        as_probes(*make_points(spark, sources)),
        as_targets(*make_points(spark, stars)),
        3,
    )
    nearest = pairwise_separations(sources, stars).argsort()[:, :3]
    expected = [
        (probe, index + 1, target) for (probe, index), target in np.ndenumerate(nearest)
    ]
    assert collect_sorted_tuples(result_df, "probe_id", "rank", "target_id") == expected


def test_k_nearest_handles_distant_targets_duplicates_and_empty_inputs(spark):
    schema = "id long, ra double, dec double"
    sources_df = spark.createDataFrame(
        [(1, 10.0, 0.0), (1, 10.0, 0.0), (2, 190.0, 0.0), (3, None, 0.0)], schema
    )
    stars_df = spark.createDataFrame(
        [(n, 10 + n / 100, 0.0) for n in [*range(200), 199]] + [(200, 10.0, None)],
        schema,
    )
    probes_df = as_probes(sources_df, "id", "ra", "dec")
    targets_df = as_targets(stars_df, "id", "ra", "dec")
    expected = [(1, 1, 0), (1, 2, 0), (1, 3, 1), (2, 1, 199), (2, 2, 199), (2, 3, 198)]
    assert (
        collect_sorted_tuples(
            cones.k_nearest(probes_df, targets_df, 3), "probe_id", "rank", "target_id"
        )
        == expected
    )
    assert (
        cones.k_nearest(probes_df, targets_df.filter("target_id < 0"), 3).count() == 0
    )
    assert cones.k_nearest(probes_df.filter("probe_id < 0"), targets_df, 3).count() == 0


def test_search_cones_does_not_shuffle_results_for_distinct_probes_in_dense_cluster(
    spark, settings, monkeypatch
):
    settings(force_large_data_paths(monkeypatch))
    cluster = make_points(
        spark, np.random.default_rng(5).normal([120, 45], 0.001, (300, 2))
    )
    result_df = cones.search_cones(
        as_probes(*cluster), as_targets(*cluster), 60.0, nearest=3
    )
    shuffle_row_counts = []
    spy_on_shuffles(monkeypatch, shuffle_row_counts.append)
    result_df.write.format("noop").mode("append").save()
    max_shuffle_rows = 8 * 300
    assert max(shuffle_row_counts) <= max_shuffle_rows < result_df.count()


def test_pairs_within_radius_is_inclusive(spark):
    points_df = spark.createDataFrame(
        [(n, 37.0 * n, 7.0 * n, 7.0 * n + 0.01) for n in range(9)],
        "id long, ra double, low double, high double",
    )
    assert (
        cones.pairs_within(
            as_probes(points_df, "id", "ra", "low"),
            as_targets(points_df, "id", "ra", "high"),
            36,
        ).count()
        == 9
    )


def test_search_cones_avoids_pairwise_comparison_of_coincident_points(spark):
    coincident_df = spark.range(20_000).selectExpr("id", "10D AS ra", "20D AS dec")
    probes_df = as_probes(coincident_df, "id", "ra", "dec")
    targets_df = as_targets(coincident_df, "id", "ra", "dec", F.expr("1L AS n"))
    result_df = cones.search_cones(probes_df, targets_df, 1.0, totals=["n"])
    assert collect_sorted_tuples(
        result_df.agg(F.count("*"), F.sum("n"), F.max("target_id"))
    ) == [(2 * 20_000, 20_000**2, 0)]


@pytest.mark.parametrize("radius", [-1, float("nan"), float("inf")])
def test_pairs_within_rejects_invalid_radius(probes, targets, radius):
    with pytest.raises(ValueError, match="radius"):
        cones.pairs_within(probes, targets, radius)
