"""Events are buffered until the watermark passes without bloating the state store."""

from clicktide.sources.tables import BEHAVIOR_EVENTS
from clicktide.streaming.carry import BatchState
from clicktide.streaming.jobs import journeys
from tests.streaming.harness import Rig
from tests.streaming.test_recovery import crash_after


def test_state_size_scales_with_pending_seconds_not_event_count(
    spark, tmp_path, monkeypatch
):
    users = range(200)
    steps = list(enumerate(["pv", "pv", "cart"], 100))
    rig = Rig(spark, tmp_path, journeys.custom_pattern, BEHAVIOR_EVENTS)
    rig.land(
        [
            (user, 1, 1, behavior, epoch_s)
            for user in users
            for epoch_s, behavior in steps
        ]
    )
    [query] = rig.run_side_by_side()
    [state_operator] = query.lastProgress.stateOperators
    assert state_operator.numRowsTotal == 2 * len(steps)

    rig.land([(user, 1, 1, "buy", 103) for user in users])
    crash_after(BatchState, "leave", rig, monkeypatch)
    rig.job().finish()
    matches_table, _ = journeys.build_pattern_tables()
    assert rig.written(matches_table, "user_id", "last_s") == [
        (user, 103) for user in users
    ]
