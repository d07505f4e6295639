"""Test the storage location and cleanup of materialized intermediate results."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from parcelclock import runtime
from parcelclock.errors import SettingsError
from tests.support import override_spark_conf


def list_files_recursively(folder: Path) -> list[str]:
    return [path.name for path in folder.rglob("*") if path.is_file()]


@pytest.fixture
def shared(spark, tmp_path):
    runtime.get_shared_dir(spark)
    (tmp_path / "other.txt").write_text("belongs to someone else")
    with override_spark_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with override_spark_conf(spark, {runtime.CHECKPOINT_DIR_CONF: str(tmp_path)}):
            yield tmp_path


def test_materializes_to_configured_dir_and_cleanup_keeps_unrelated_files(
    spark, shared
):
    df = runtime.materialize(spark.range(3))
    assert df.inputFiles() and all(str(shared) in path for path in df.inputFiles())
    runtime.cleanup_scratch_dir(spark)
    assert list_files_recursively(shared) == ["other.txt"]


def test_temporary_materialization_is_cleaned_up_on_error(spark, shared):
    with pytest.raises(InterruptedError), runtime.materialize_temporarily(
        spark.range(3)
    ) as df:
        assert df.count() == 3
        raise InterruptedError
    assert list_files_recursively(shared) == ["other.txt"]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match=runtime.CHECKPOINT_DIR_CONF):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
