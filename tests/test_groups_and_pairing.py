"""Test connected components, clustering and one-to-one matching against sequential reference implementations."""

from collections import Counter

import numpy as np
import pytest

from skyledger.operators import many_to_many, pairing
from skyledger.operators.components import connected_components
from skyledger.plans.matching.variants import match_one_to_one
from skyledger.plans.structure.groups import find_blends, find_dense_clusters
from skyledger.plans.structure.neighbours import compute_crowding, find_comoving_pairs
from skyledger.plans.structure.pair_counts import estimate_pairs
from tests.support import (
    assert_same_rows,
    generate_edge_case_positions,
    make_df,
    collect_rows,
    pairwise_separations,
    collect_sorted_tuples,
)


def name(number):
    return f"J{number:06}"


def make_survey_df(spark, positions, **columns):
    rows = (
        {"designation": name(n), "ra": ra, "dec": dec, **columns}
        for n, (ra, dec) in enumerate(positions)
    )
    return make_df(spark, "survey", rows)


def find_connected_components(adjacency):
    """Return the lowest node ID in each node's component, given a symmetric adjacency matrix with self-loops."""
    labels = np.arange(len(adjacency))
    while (
        new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ).sum() < labels.sum():
        labels = new_labels
    return labels


def test_connected_components_handles_long_paths_and_star_graph(spark, either_scale):
    nodes = np.random.default_rng(0).permutation(3000).tolist()
    groups = nodes[:1500], nodes[1500:2000], nodes[2000:]
    edges = [
        *zip(groups[0], groups[0][1:]),
        *zip(groups[1], groups[1][1:]),
        *((groups[2][0], node) for node in groups[2]),
    ]
    components = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "a long, b long")
    ).collect():
        components.setdefault(component, []).append(node)
    assert sorted(map(sorted, components.values())) == sorted(map(sorted, groups))


def test_find_blends_groups_sources_transitively(spark, either_scale):
    chain = np.c_[(np.arange(-150, 150) * 5.9 / 3600).round(7) % 360, np.full(300, 0.5)]
    positions = np.vstack(
        [generate_edge_case_positions(3, 30, spread_arcsec=15), chain]
    )
    labels = find_connected_components(pairwise_separations(positions, positions) <= 6)
    sizes = Counter(labels)
    assert collect_sorted_tuples(
        find_blends(make_survey_df(spark, positions), 6.0)
    ) == [(name(n), name(label), sizes[label]) for n, label in enumerate(labels)]


def test_find_dense_clusters_labels_core_border_and_field_points(spark, either_scale):
    positions = generate_edge_case_positions(4, 40, spread_arcsec=70)
    separations = pairwise_separations(positions, positions)
    is_core = (separations <= 30).sum(axis=1) >= 5
    core_ids = np.flatnonzero(is_core)
    core_labels = core_ids[
        find_connected_components(separations[np.ix_(core_ids, core_ids)] <= 30)
    ]
    labels = [
        core_labels[row.round(7).argmin()] if row.min() <= 30 else None
        for row in separations[:, core_ids]
    ]
    sizes = Counter(labels)
    expected = [
        (
            (name(n), "field", None, None)
            if label is None
            else (
                name(n),
                "core" if is_core[n] else "border",
                name(label),
                sizes[label],
            )
        )
        for n, label in enumerate(labels)
    ]
    assert {row[1] for row in expected} == {"core", "border", "field"}
    assert (
        collect_sorted_tuples(
            find_dense_clusters(make_survey_df(spark, positions), 30.0, 5)
        )
        == expected
    )


def brute_force_greedy_pairs(sources, entries, catalogs):
    separations = pairwise_separations(sources, entries).round(7)
    matched_endpoints = set()
    matches = []
    for _, source, entry in sorted(
        (separations[pair], *pair) for pair in map(tuple, np.argwhere(separations <= 5))
    ):
        endpoints = {(catalogs[entry], source), entry}
        if not endpoints & matched_endpoints:
            matched_endpoints |= endpoints
            matches.append((catalogs[entry], source, entry))
    return sorted(matches)


@pytest.mark.parametrize(
    ("sources", "entries"),
    [
        pytest.param(
            generate_edge_case_positions(5, 8, 5),
            generate_edge_case_positions(6, 12, 5),
            id="scattered",
        ),
        pytest.param(
            np.tile([5.0, 5.0], (90, 1)),
            np.array([(5, 5), (5, 5), (5, 5.0003)] * 40),
            id="copies",
        ),
        pytest.param(
            np.zeros((34, 2)),
            np.array([(0, 0.0001), (0, 0.0001), (0, -0.0001)] * 8),
            id="ties",
        ),
    ],
)
@pytest.mark.parametrize("way", ["listed", "full tiles", "crowded"])
def test_match_one_to_one_equals_greedy_matching(
    spark, monkeypatch, sources, entries, way
):
    if way == "full tiles":
        monkeypatch.setattr(pairing, "TILE_POINTS", 25)
    if way == "crowded":
        for setting, value in {
            "PAIR_BUDGET": 700,
            "PAIRS_PER_LEFT_ROW": 8,
            "SAMPLE_SHARE": 1.0,
        }.items():
            monkeypatch.setattr(many_to_many, setting, value)
    catalogs = ["hip", "urat"] * len(entries)
    sed_df = make_df(
        spark,
        "sed",
        ({"id": n, "ra": ra, "dec": dec} for n, (ra, dec) in enumerate(sources)),
    )
    rows = (
        {"cat_id": n, "cat_name": catalogs[n], "raj2000": ra, "dej2000": dec}
        for n, (ra, dec) in enumerate(entries)
    )
    matches_df = match_one_to_one(sed_df, make_df(spark, "catalog_entries", rows), 5.0)
    assert collect_sorted_tuples(
        matches_df, "cat_name", "file_id", "cat_id"
    ) == brute_force_greedy_pairs(sources, entries, catalogs)


def collect_matched_ids(spark, sources, entries):
    sed_df = make_df(
        spark,
        "sed",
        ({"id": n, "ra": ra, "dec": dec} for n, (ra, dec) in enumerate(sources)),
    )
    rows = (
        {"cat_id": n, "cat_name": "hip", "raj2000": ra, "dej2000": dec}
        for n, (ra, dec) in enumerate(entries)
    )
    matches_df = match_one_to_one(sed_df, make_df(spark, "catalog_entries", rows), 5.0)
    return np.array(collect_sorted_tuples(matches_df, "file_id", "cat_id")).T


def test_match_one_to_one_resolves_dependency_chains_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(pairing, "TILE_RADII", 4)
    ra_offsets = np.cumsum(np.linspace(4.9, 3, 40)) / 3600
    chain = np.c_[10 + ra_offsets, np.zeros(40)]
    background = 20 + np.random.default_rng(0).uniform(0, 100, (1200, 2)) / 3600
    sources, entries = (
        np.vstack([chain[side::2], background[side::2]]).round(7) for side in (0, 1)
    )
    expected = [
        pair[1:]
        for pair in brute_force_greedy_pairs(sources, entries, ["hip"] * len(entries))
    ]
    assert list(zip(*collect_matched_ids(spark, sources, entries))) == expected


def test_match_one_to_one_pairs_two_dense_clusters_within_radius(spark):
    offsets_arcsec = np.random.default_rng(0).uniform(0, 1, (2, 6000, 2)) + [
        [[0, 0]],
        [[3, 0]],
    ]
    sources, entries = (30 + offsets_arcsec / 3600).round(7)
    source_ids, entry_ids = collect_matched_ids(spark, sources, entries)
    assert sorted(source_ids) == sorted(entry_ids) == list(range(6000))
    # Only the greedy matching is stable: no source and entry are closer to each other than to their own matches.
    separations = pairwise_separations(sources, entries[entry_ids])
    assert (
        separations
        > np.minimum.outer(separations.diagonal(), separations.diagonal()) - 1e-8
    ).all()


def test_compute_crowding_preserves_neighbour_flux_when_own_survey_row_is_very_bright(
    spark,
):
    rows = [
        {
            "designation": name(n),
            "ra": n % 50 * 1e-6,
            "dec": n // 50 * 1e-6,
            "w4mpro": 15.0,
        }
        for n in range(3000)
    ]
    survey_df = make_df(spark, "survey", [rows[0] | {"w4mpro": -30.0}, *rows[1:]])
    result = (
        compute_crowding(
            make_df(spark, "sed", (row | {"id": n} for n, row in enumerate(rows))),
            survey_df,
        )
        .filter("id = 0")
        .first()
    )
    assert (result.n_within_12, result.w4_contamination) == (2999, pytest.approx(2999))


def test_compute_crowding_excludes_self_matches(spark, either_scale):
    survey_positions = generate_edge_case_positions(7, 40, spread_arcsec=12)
    sources = np.vstack(
        [survey_positions[:60], generate_edge_case_positions(8, 8, spread_arcsec=12)]
    )
    rows = (
        {"id": n, "designation": name(n), "ra": ra, "dec": dec, "w4mpro": 5.0}
        for n, (ra, dec) in enumerate(sources)
    )
    separations = pairwise_separations(sources, survey_positions)
    np.fill_diagonal(separations, np.inf)
    expected = [
        {
            "id": n,
            "n_within_12": int((row <= 12).sum()),
            "n_within_30": int((row <= 30).sum()),
            "nearest_designation": (
                name(row.round(7).argmin()) if row.min() <= 30 else None
            ),
            "nearest_arcsec": float(row.min()) if row.min() <= 30 else None,
            "w4_contamination": float((row <= 12).sum() / 10),
        }
        for n, row in enumerate(separations)
    ]
    assert_same_rows(
        collect_rows(
            compute_crowding(
                make_df(spark, "sed", rows),
                make_survey_df(spark, survey_positions, w4mpro=7.5),
            )
        ),
        expected,
    )


def test_find_comoving_pairs_matches_brute_force(spark, either_scale):
    positions = generate_edge_case_positions(9, 20, spread_arcsec=30)
    proper_motions = np.random.default_rng(0).uniform(25, 45, len(positions))
    rows = (
        {
            "cat_id": n,
            "raj2000": ra,
            "dej2000": dec,
            "pmra": proper_motions[n],
            "pmde": 0.0,
            "e_pm": 1.0,
        }
        for n, (ra, dec) in enumerate(positions)
    )
    separations = pairwise_separations(positions, positions)
    is_comoving = (np.subtract.outer(proper_motions, proper_motions) ** 2 <= 18) & (
        np.minimum.outer(proper_motions, proper_motions) >= 30
    )
    expected = np.argwhere(
        np.triu((separations > 2) & (separations <= 60) & is_comoving)
    )
    assert collect_sorted_tuples(
        find_comoving_pairs(make_df(spark, "catalog_entries", rows)),
        "cat_id_a",
        "cat_id_b",
    ) == list(map(tuple, expected))


@pytest.mark.parametrize("spread_arcsec", [30, 3000])
def test_estimate_pairs_is_within_tolerance_regardless_of_clustering(
    spark, spread_arcsec
):
    positions = generate_edge_case_positions(10, 400, spread_arcsec)
    separations = pairwise_separations(positions, positions)
    n = len(positions)
    for row in collect_rows(
        estimate_pairs(make_survey_df(spark, positions), [36, 360, 3600, 36000], 0.015)
    ):
        assert row["n_sources"] == n
        assert row["approx_pairs"] == pytest.approx(
            ((separations <= row["radius_arcsec"]).sum() - n) / 2, rel=0.06
        )
        assert row["uniform_pairs"] == pytest.approx(
            n * (n - 1) / 4 * (1 - np.cos(np.radians(row["radius_arcsec"] / 3600)))
        )


def test_estimate_pairs_is_exact_for_small_counts(spark):
    counts_df = estimate_pairs(
        make_survey_df(
            spark, [(0, 0), (360, 0), (0.05, 0), (5, 0), (180, 0), (None, 0)]
        ),
        [36, 360, 36000],
        0.015,
    )
    assert collect_sorted_tuples(
        counts_df, "radius_arcsec", "n_sources", "approx_pairs"
    ) == [(36, 5, 1), (360, 5, 3), (36000, 5, 6)]
