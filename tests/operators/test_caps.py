import pytest

from clicktide.operators.caps import first_n_per_day
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("n", [3, 1500])
def test_small_and_large_caps_keep_earliest_events_per_day(spark, n):
    events_df = spark.range(4000).selectExpr(
        "'bot' AS key", "88399 - id AS epoch_s", "id AS seq"
    )
    assert collect_sorted_rows(
        first_n_per_day(events_df, ["key"], n), "reset_s", "nth", "epoch_s"
    ) == [
        (reset_s, nth, first_s + nth - 1)
        for reset_s, first_s in ((86_400, 84_400), (172_800, 86_400))
        for nth in range(1, n + 1)
    ]
