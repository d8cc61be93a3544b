"""Small synthetic cases with hand-calculated results that validate both the jobs and their plain SQL equivalents."""

import math

import pytest

from skyledger.jobs import get_all_jobs
from tests.odd_tables import make_classification_line
from tests.support import (
    make_export_line_rows,
    get_executed_plan,
    collect_sorted_tuples,
    write_tables,
)

JOBS = get_all_jobs()
VOTES = [
    ("s", "ann", "empty"),
    ("s", "ann", "good"),
    ("s", "bob", "good"),
    ("s", "cy", "empty"),
    ("t", "di", "good"),
]
HIGH_PROPER_MOTION_STAR = {
    "cat_id": 5,
    "cat_name": "hip",
    "raj2000": 10.0,
    "dej2000": -10 / 3600,
    "pmra": 0.0,
    "pmde": 1000.0,
}
PASSING_SOURCE = {
    "w1mpro": 9.0,
    "w4mpro": 7.0,
    "w1sigmpro": 0.03,
    "w4sigmpro": 0.04,
    "w1snr": 10.0,
    "w4snr": 10.0,
    "w4rchi2": 1.0,
    "w4nm": 6,
    "na": 0,
    "nb": 1,
    "n_2mass": 1,
    "cc_flags": "0DD0",
    "ext_flg": 1,
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    subjects = [("s", "J1"), ("s", "J1"), ("t", "J2"), ("u", "J3"), ("v", "Jgone")]
    labels = [
        *[("s", "good")] * 2,
        ("s", "empty"),
        ("s", "multiple"),
        ("t", None),
        ("w", "good"),
    ]
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        sed=[
            {"id": n, "designation": f"J{n}", "ra": 10 * n, "dec": 0}
            for n in (1, 2, 3, 4)
        ],
        subjects=[
            {"id": n, "ddid": ddid, "wise_id": name}
            for n, (ddid, name) in enumerate(subjects)
        ],
        classifications=[
            {"id": n, "ddid": ddid, "classified_as": label}
            for n, (ddid, label) in enumerate(labels)
        ],
        urat=[{"id": 0, "file_id": 9, "pmra": 1.0}, {"id": 1, "file_id": 9}],
        classification_lines=make_export_line_rows(
            make_classification_line("c", ddid, label, user=user)
            for ddid, user, label in VOTES
        ),
        catalog_entries=[HIGH_PROPER_MOTION_STAR],
        survey=[
            PASSING_SOURCE,
            PASSING_SOURCE | {"w4rchi2": 1.3},
            PASSING_SOURCE | {"w1snr": math.nan, "ext_flg": 0},
        ],
    )
    return lambda job_name: collect_sorted_tuples(JOBS[job_name](spark, data_dir))


def test_duplicate_subject_does_not_double_count_votes(result):
    assert result("source_vote_consensus") == [
        ("J1", 4, 3, "good", 2, 0.5, pytest.approx(1.5))
    ]


def test_reports_duplicate_keys_and_orphaned_foreign_keys(result):
    assert result("check_repeated_keys") == [
        ("subjects.ddid", "s", 2, 1, 0, 1),
        ("subjects.wise_id", "J1", 2, 1, 0, 1),
        ("urat.file_id", "9", 2, 2, 0, 1),
    ]
    assert result("check_foreign_keys") == [
        ("classifications.ddid", "w", 1, 5),
        ("subjects.wise_id", "Jgone", 1, 4),
        ("urat.file_id", "9", 2, 0),
    ]


def test_volunteer_agreement_uses_latest_vote(result):
    assert result("volunteer_agreement") == [
        ("ann", 1, 1, 0.5),
        ("bob", 1, 1, 0.5),
        ("cy", 1, 1, 0),
        ("di", 1, 0, None),
    ]


def test_minority_label_odds_halve_with_each_reweighting(result):
    assert result("weighted_consensus") == [
        ("s", "empty", 1, pytest.approx(1 / 2049)),
        ("s", "good", 2, pytest.approx(2048 / 2049)),
        ("t", "good", 1, 1),
    ]


def test_crossmatch_recovers_high_proper_motion_star(result):
    assert result("proper_motion_crossmatch") == [
        (1, "hip", 5, pytest.approx(0.5), pytest.approx(10), True)
    ]


def test_selection_cut_flow_counts(result):
    _, n_pass, n_remaining, n_only_failure = zip(*result("selection_cut_flow"))
    assert n_pass == (3, 3, 3, 2, 3, 2, 3, 3, 3, 3, 3, 3, 2)
    assert n_remaining == (3, 3, 3, 2, 2, 1, 1, 1, 1, 1, 1, 1, 1)
    assert n_only_failure == (0, 0, 0, 0, 0, 1, 0, 0, 0, 0, 0, 0, 0)


def test_report_is_sorted_by_designation(spark, small_data_dir):
    designations = [
        row.designation for row in JOBS["order_report"](spark, small_data_dir).collect()
    ]
    assert len(designations) > 50 and designations == sorted(designations)


def test_latitude_band_filter_is_pushed_down(spark, small_data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "5000"})
    assert "GreaterThan(glat,15." in get_executed_plan(
        JOBS["filter_latitude_band"](spark, small_data_dir)
    )
