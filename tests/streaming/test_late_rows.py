"""Test that late or out-of-order rows are never silently dropped."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from clicktide.sources.tables import (
    BEHAVIOR_EVENTS,
    LOGIN_EVENTS,
    ORDER_EVENTS,
    PAY_RECEIPTS,
)
from clicktide.streaming.jobs import logins, payments, traffic
from tests.streaming.harness import Rig
from tests.support import to_arrow_table, query_duckdb, sample_tables


@pytest.mark.parametrize("running", [False, True], ids=["drained", "started"])
def test_counted_and_late_views_sum_to_input_count(spark, tmp_path, running):
    tables_dir = sample_tables("sf0.001")
    events = pq.read_table(BEHAVIOR_EVENTS.path(tables_dir)).sort_by("seq")
    rig = Rig(spark, tmp_path, traffic.page_views, BEHAVIOR_EVENTS)
    rig.keep_late = True
    for start in range(0, len(events), 1000):
        rig.land_table(BEHAVIOR_EVENTS, events[start : start + 1000])
        if running:
            rig.run_side_by_side()
    job = rig.job(files_per_trigger=1)
    job.finish()

    [late_rows] = (rig.written(table) for table in job.late_tables)
    on_time_count = sum(cnt for _, cnt in rig.written(traffic.PAGE_VIEWS))
    views = query_duckdb(
        tables_dir, "FROM behavior_events WHERE behavior = 'pv' AND epoch_s NOTNULL"
    )
    assert late_rows and on_time_count + len(late_rows) == len(views)


def test_each_input_has_its_own_late_table_and_watermark_delay_is_inclusive(
    spark, tmp_path
):
    rig = Rig(
        spark, tmp_path, payments.match_payments, ORDER_EVENTS, PAY_RECEIPTS, delay_s=10
    )
    rig.keep_late = True
    rig.feed([(1, "pay", "a", 100)], [("z", "card", 100)])
    rig.land(
        [(2, "pay", "b", 90), (3, "pay", "c", 89)],
        [("b", "card", 90), ("d", "card", 5)],
    )
    job = rig.job()
    job.finish()
    assert rig.written(payments.PAIRS, "tx_id") == [("b",)]
    assert {table.name: rig.written(table, "tx_id") for table in job.late_tables} == {
        "late_events": [("c",)],
        "late_events_2": [("d",)],
    }


def test_out_of_order_file_fails_job_that_requires_arrival_order(spark, tmp_path):
    rig = Rig(spark, tmp_path, logins.login_fail_pattern, LOGIN_EVENTS)
    rig.land_table(
        LOGIN_EVENTS, to_arrow_table(LOGIN_EVENTS, [(9, 1, "ip", "fail", 100)])
    )
    rig.job().drain()
    with pytest.raises(StreamingQueryException, match="seq 1 landed after seq 9"):
        rig.feed([(1, "ip", "fail", 101)])
