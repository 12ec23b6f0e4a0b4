"""Per-slide SQL aggregation shares one state row across all windows that overlap the slide."""

from clicktide.sources.tables import BEHAVIOR_EVENTS
from clicktide.streaming.jobs import trending
from tests.streaming.harness import Rig


def test_count_is_stored_once_and_windows_close_without_new_views(spark, tmp_path):
    items = range(100)
    window_ends = range(300, 3601, 300)
    rig = Rig(
        spark, tmp_path, trending.hot_items_sql, BEHAVIOR_EVENTS, top=1, delay_s=0
    )
    [query] = rig.land(
        [(1, item, 1, "pv", 5) for item in [*items, 7]]
    ).run_side_by_side()
    num_state_rows = sum(
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    )
    assert num_state_rows == len(items) + len(window_ends)

    rig.feed([(1, 1, 1, "buy", 900)])
    assert rig.written(trending.RANKINGS) == [(end, 1, 7, 2) for end in window_ends[:3]]
    rig.job().finish()
    assert rig.written(trending.RANKINGS) == [(end, 1, 7, 2) for end in window_ends]
