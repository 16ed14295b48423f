import re
from pathlib import Path

import pytest

from barlytics.catalog import get_all_jobs
from barlytics.cli import main
from barlytics.streaming.consumer import VOLUME_BY_MONTH
from tests.compare import collect_tuples


def test_list_describes_every_job(capsys):
    main(["list"])
    lines = [
        line.split()
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [words[0] for words in lines] == list(get_all_jobs())
    assert all(len(words) > 5 for words in lines)


def test_readme_lists_every_job():
    readme = (
        Path(__file__)
        .parents[1]
        .joinpath("README.md")
        .read_text()
        .partition("## Jobs")[2]
    )
    assert re.findall(r"^\| `(\w+)`", readme, re.MULTILINE) == list(get_all_jobs())


def test_run_passes_parameters_and_saves_result(spark, small_dir, tmp_path):
    options = ["--set", "tag=nightly", "--save", f"{tmp_path}/r"]
    main(["run", "tag_bars", "--data", small_dir, *options])
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/r").select("test").distinct()
    ) == [("nightly",)]


def test_unknown_parameter_error_lists_valid_parameters(small_dir):
    with pytest.raises(SystemExit, match="takes strict, not colour"):
        main(["run", "normalize_bars", "--data", small_dir, "--set", "colour=red"])
