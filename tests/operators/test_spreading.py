from clicktide.operators.spreading import BYTES_PER_TASK_SETTING
from clicktide.operators.windows import Windows, count_per_window
from clicktide.session import settings
from clicktide.sources.tables import BEHAVIOR_EVENTS
from tests.support import collect_sorted_rows, write_table


def assert_tasks_scale_with_input(spark, tables_dir, capsys, job) -> None:
    """Assert that ``job`` uses ceil(file size / bytes per task) partitions with unchanged output."""
    views = [(n % 89, n * n % 211, n % 3, "pv", 61 * n) for n in range(2000)]
    tables = write_table(tables_dir, BEHAVIOR_EVENTS, views)
    file_size = (tables_dir / "behavior_events.parquet").stat().st_size
    bytes_per_task = file_size // (3 * spark.sparkContext.defaultParallelism)
    expected = collect_sorted_rows(job(spark, tables))
    with settings(spark, {BYTES_PER_TASK_SETTING: bytes_per_task}):
        result_df = job(spark, tables)
    result_df.explain()
    assert (
        f", {-(-file_size // bytes_per_task)}), REPARTITION_BY_NUM"
        in capsys.readouterr().out
    )
    assert expected and collect_sorted_rows(result_df) == expected


def test_window_aggregation_tasks_scale_with_input_size(spark, tmp_path, capsys):
    def count_item_events(spark, tables):
        events_df = BEHAVIOR_EVENTS.read(spark, tables)
        return count_per_window(events_df, Windows(3600, 300), ["item_id"])

    assert_tasks_scale_with_input(spark, tmp_path, capsys, count_item_events)
