"""Tests for the CLI, the shared workspace folder, and Parquet predicate pushdown and column pruning."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from skyledger import cli, workspace
from skyledger.jobs import get_all_jobs
from skyledger.plans.photometry.selection import (
    Thresholds,
    select_excess_sources,
    select_excess_candidates,
)
from skyledger.sources.database import read_table


def test_parse_options_handles_literals_strings_and_nested_fields():
    args = [
        "output_dir=2021",
        "thresholds.min_excess=0.5",
        "thresholds.artifact_letters=DH",
    ]
    assert cli.parse_options(select_excess_candidates, args) == {
        "output_dir": "2021",
        "thresholds": Thresholds(min_excess=0.5, artifact_letters="DH"),
    }
    with pytest.raises(ValueError, match="thresholds.min_excess"):
        cli.parse_options(select_excess_candidates, ["excess=1"])


def test_cli_runs_job_and_writes_result(spark, small_data_dir, tmp_path):
    cli.main(
        [
            "run",
            "cone_pairs",
            small_data_dir,
            "radius_arcsec=3",
            "--result",
            str(tmp_path / "pairs"),
        ]
    )
    assert (
        1
        < spark.read.parquet(str(tmp_path / "pairs"))
        .selectExpr("max(sep_arcsec)")
        .first()[0]
        <= 3
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_table_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with workspace.temporary_table(spark.range(5), spark) as table:
        path = Path(urlparse(table.inputFiles()[0]).path)
        assert (
            path.is_relative_to(urlparse(workspace.get_shared_folder(spark)).path)
            and table.count() == 5
        )
    assert not path.parent.exists()


def capture_explain_output(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_selection_pushes_down_filters_and_prunes_columns(
    spark, small_data_dir, capsys
):
    plan = capture_explain_output(
        select_excess_sources(read_table(spark, small_data_dir, "survey")).select(
            "designation"
        ),
        capsys,
    )
    assert all(
        predicate in plan
        for predicate in [
            "GreaterThan(w1mpro,3.5)",
            "LessThan(w4rchi2,1.3)",
            "EqualTo(nb,1)",
        ]
    )
    assert "w2mpro" not in plan


def test_crossmatch_pushes_down_catalog_filter_and_prunes_columns(
    spark, small_data_dir, capsys
):
    plan = capture_explain_output(
        get_all_jobs()["enrich_ais"](spark, small_data_dir), capsys
    )
    assert (
        "EqualTo(cat_name,ais)" in plan and "pmra" not in plan and "w1mpro" not in plan
    )
