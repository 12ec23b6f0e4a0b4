from clicktide.plans.recommendations import item_recommendations
from tests.operators.test_spreading import assert_tasks_scale_with_input


def test_candidate_scoring_task_count_scales_with_input(spark, tmp_path, capsys):
    assert_tasks_scale_with_input(spark, tmp_path, capsys, item_recommendations)
