from pathlib import Path
from types import SimpleNamespace

import pytest

from clicktide.session import (
    materialize,
    settings,
    get_checkpoint_dir,
    temporary_folder,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    written_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in written_df.inputFiles()
    )


def test_checkpoint_dir_has_no_local_fallback_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_temporary_folder_cleanup_preserves_other_data(spark):
    unrelated_df = materialize(spark.range(3))
    with temporary_folder(spark) as temp_dir:
        materialize(spark.range(3), f"{temp_dir}/rows")
    assert not Path(temp_dir).exists()
    assert unrelated_df.count() == 3


def test_settings_are_restored(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": 3, "spark.clicktide.example": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("spark.clicktide.example", None) is None
