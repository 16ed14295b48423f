from pathlib import Path
from types import SimpleNamespace

import pytest

from barlytics.files import FileSystem
from barlytics.plans import volume, volume_sql
from barlytics.session import fallback_settings
from barlytics.workspace import materialize
from tests.compare import assert_matches_sql


def make_fake_session(master: str, **settings: str) -> SimpleNamespace:
    """Return a SparkSession stub with the given master URL and settings."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    [materialized_file] = materialize(spark.range(3, numPartitions=1)).inputFiles()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(materialized_file.removeprefix("file://")).is_relative_to(
        checkpoint_dir
    )


def test_results_are_independent_of_initial_session_time_zone(spark, odd_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    monthly_df = volume.volume_by_year_month(spark, odd_dir)
    assert_matches_sql(monthly_df, volume_sql.VOLUME_BY_YEAR_MONTH, odd_dir)


def test_fallback_settings_preserve_user_config_and_are_unset_on_exit(spark):
    with fallback_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.barlytics.x": "y"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.barlytics.x") == "y"
    assert spark.conf.get("spark.barlytics.x", None) is None


def test_new_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        FileSystem(spark, str(tmp_path)).new_folder(str(tmp_path))
