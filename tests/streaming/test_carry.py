from clicktide.streaming.carry import RollingBatchState
from clicktide.streaming.event_time import BEGINNING_S
from tests.support import collect_sorted_rows


def test_rolling_state_is_written_once_survives_retries_and_expires(spark, tmp_path):
    state = RollingBatchState(str(tmp_path), "id bigint", keep_s=30)
    batch_df = spark.range(0)
    saved_times = []
    for batch_id, event_time_s in enumerate([None, -10, 0, None, 10, 20, 30, 500, 510]):
        previous_s = max(saved_times, default=BEGINNING_S)
        for _attempt in range(2):
            restored_s, restored_df = state.into(batch_df, batch_id)
            assert restored_s == previous_s
            assert collect_sorted_rows(restored_df) == [
                (ts,) for ts in saved_times if previous_s - ts < 30
            ]
            if event_time_s is None:
                state.pass_on(spark, batch_id)
            else:
                state.leave(
                    batch_id, event_time_s, spark.range(event_time_s, event_time_s + 1)
                )
        saved_times += [] if event_time_s is None else [event_time_s]
    assert len(list(tmp_path.glob("rows-*"))) == 4
