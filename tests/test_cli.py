"""Test the command-line interface."""

from pathlib import Path

import pytest

from parcelclock.cli import main
from tests import brute_force
from tests.support import current_release_dir


@pytest.fixture
def inbox(spark, small_dir, tmp_path):
    """Write the smallest sample's export files to disk and return the input directory."""
    for path, content in brute_force.read_job_files(small_dir).items():
        target = tmp_path / "in" / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content)
    return f"{tmp_path}/in"


def test_generates_reports_from_input_directory(inbox, tmp_path, capsys):
    path_args = ["--input", inbox, "--output", f"{tmp_path}/out"]
    assert main(["reports", *path_args, "--report", "daily", "--format", "xlsx"]) == 0
    assert capsys.readouterr().out == "daily: 2 done\n"
    workbooks = sorted((tmp_path / "out").rglob("日-GPT报表.xlsx"))
    assert [workbook.parts[-3:-1] for workbook in workbooks] == [
        ("day", "from-csv"),
        ("day", "from-xlsx"),
    ]


def test_empty_input_file_is_reported_as_problem(spark, inbox, tmp_path):
    (next(Path(inbox).glob("*/day")) / "延误量 +%.csv").touch()
    options = ["--report", "daily", "--convert", "no"]
    assert main(["reports", "--input", inbox, "--output", str(tmp_path), *options]) == 0
    problems_df = spark.read.parquet(
        f"{current_release_dir(spark, tmp_path, 'daily')}/problems"
    )
    [problem] = problems_df.filter(
        problems_df.file_path.endswith("/延误量 +%.csv")
    ).collect()
    assert problem.reason == "no header record"
