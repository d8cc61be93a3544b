import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from skyledger.sources.text_files import read_lines
from tests.support import collect_sorted_tuples

LINES = [f"line {line_no}" + "." * (line_no % 17) for line_no in range(1, 501)]


@pytest.fixture
def folder(tmp_path, settings):
    """Return a directory containing a multi-split text file, a non-splittable gzip file and an empty file."""
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    (tmp_path / "a.txt").write_text("\n".join(LINES))
    (tmp_path / "b.txt.gz").write_bytes(gzip.compress(b"one\r\n\nthree\n"))
    (tmp_path / "c.txt").write_text("")
    return str(tmp_path)


def test_line_numbers_are_stable_when_parallelism_changes_between_passes(
    spark, folder, either_scale
):
    lines = read_lines(spark, folder, "*.txt*", number_through=True)
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "37")
    try:
        assert collect_sorted_tuples(lines, "line_no", "line") == list(
            enumerate([*LINES, "one\r", "", "three"], 1)
        )
        assert collect_sorted_tuples(lines.filter("line = 'three'")) == [
            ("b.txt.gz", 503, "three")
        ]
        assert lines.union(lines).distinct().count() == 503
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")


def test_reads_directly_from_source_files(spark, folder):
    files = read_lines(spark, folder, "a.txt", "b.txt.gz").inputFiles()
    assert sorted(path.rsplit("/", 1)[-1] for path in files) == ["a.txt", "b.txt.gz"]


def test_raises_when_input_splits_change_between_passes(spark, folder, settings):
    lines = read_lines(spark, folder, "a.txt")
    settings({"spark.sql.files.maxPartitionBytes": "70"})
    with pytest.raises(SparkRuntimeException, match="since its lines were counted"):
        lines.collect()
