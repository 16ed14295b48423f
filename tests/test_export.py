import pyarrow.parquet as pq
import pytest

from barlytics.files import FileSystem
from barlytics.plans.results import export_results
from barlytics.sinks.export import PartitionedExport
from tests.build import day, create_df, create_message_df
from tests.compare import collect_tuples


def get_parquet_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


@pytest.mark.parametrize("failing_move", [1, 2, 4])
def test_failed_export_preserves_previous_data(
    spark, tmp_path, monkeypatch, failing_move
):
    old_df, new_df = (
        create_df(spark, "n int, period string", [(n, "01"), (n, "02")]) for n in (1, 2)
    )
    export = PartitionedExport(spark, str(tmp_path), old_df.schema)
    export.update(old_df)
    original_move, move_calls = FileSystem.move, []

    def flaky_move(*args):
        move_calls.append(args)
        if len(move_calls) == failing_move:
            raise OSError("made-up failure")
        original_move(*args)

    monkeypatch.setattr(FileSystem, "move", flaky_move)
    with pytest.raises(OSError, match="made-up failure"):
        export.update(new_df)
    assert collect_tuples(export.read()) == collect_tuples(old_df)
    export.update(new_df)
    assert collect_tuples(export.read()) == collect_tuples(new_df)
