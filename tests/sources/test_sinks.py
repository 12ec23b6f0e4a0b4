import shutil

import pytest

from clicktide.sources import sinks
from tests.support import collect_sorted_rows

SCHEMA = "key int, value string, part int"


@pytest.fixture
def table(spark, tmp_path):
    def upsert(rows, version):
        changes_df = spark.createDataFrame(rows, SCHEMA)
        sinks.upsert(
            changes_df,
            f"{tmp_path}/table",
            ["key"],
            "part",
            f"{tmp_path}/journal",
            version,
        )
        return collect_sorted_rows(
            spark.read.schema(SCHEMA).parquet(f"{tmp_path}/table")
        )

    upsert([(1, "a", 0), (2, "b", 0), (3, "c", 1)], 0)
    return upsert


def test_upsert_rewrites_only_affected_partitions_and_is_idempotent(table, tmp_path):
    original_files = set((tmp_path / "table" / "part=1").iterdir())
    expected = [(1, "a", 0), (2, "B", 0), (3, "c", 1), (4, "d", 2)]
    assert table([(2, "B", 0), (4, "d", 2)], 1) == expected
    assert table([(2, "B", 0), (4, "d", 2)], 1) == expected
    assert table([], 2) == expected
    assert set((tmp_path / "table" / "part=1").iterdir()) == original_files


def test_upsert_recovers_from_failure_between_delete_and_rename(
    table, tmp_path, monkeypatch
):
    def fail_after_delete(*_):
        shutil.rmtree(tmp_path / "table" / "part=0")
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sinks, "replace_partitions", fail_after_delete)
        table([(2, "B", 0)], 1)
    assert table([(2, "B", 0)], 1) == [(1, "a", 0), (2, "B", 0), (3, "c", 1)]


def test_overwrite_table_replaces_only_outputs_it_created(spark, tmp_path):
    for row_count in (5, 2):
        assert (
            sinks.overwrite_table(spark.range(row_count), f"{tmp_path}/own").count()
            == row_count
        )

    spark.range(9).write.parquet(f"{tmp_path}/foreign")
    (tmp_path / "file").write_text("kept")
    for name in ("foreign", "file"):
        with pytest.raises(FileExistsError):
            sinks.overwrite_table(spark.range(1), f"{tmp_path}/{name}")
    assert spark.read.parquet(f"{tmp_path}/foreign").count() == 9
    assert (tmp_path / "file").read_text() == "kept"
