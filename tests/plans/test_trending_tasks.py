from clicktide.plans import trending
from tests.operators.test_spreading import assert_tasks_scale_with_input


def test_default_sql_task_count_scales_with_input(spark, tmp_path, capsys):
    assert_tasks_scale_with_input(spark, tmp_path, capsys, trending.hot_items_sql)


def test_category_ranking_task_count_scales_with_input(spark, tmp_path, capsys):
    assert_tasks_scale_with_input(
        spark, tmp_path, capsys, trending.hot_items_by_category
    )
