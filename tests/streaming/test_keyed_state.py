"""Tests for the storage cost and retention of long-lived keyed state."""

from pathlib import Path

import pytest

from clicktide.sources.tables import AD_CLICKS, ORDER_EVENTS, PAY_RECEIPTS
from clicktide.streaming.jobs import ads, orders, payments
from tests.streaming.harness import Rig
from tests.support import collect_sorted_rows


def get_state_changelog_sizes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_size for path in folder.glob("checkpoint/**/*.changelog")
    }


def test_small_batch_changelog_size_is_independent_of_existing_key_count(
    spark, tmp_path
):
    def measure_changelog_bytes(num_keys: int) -> int:
        rig = Rig(
            spark,
            tmp_path / str(num_keys),
            orders.order_status,
            ORDER_EVENTS,
            delay_s=0,
        )
        rig.feed(
            [
                *((order_id, "pay", "t", 100) for order_id in range(num_keys)),
                (-1, "pay", "t", 200),
            ]
        )
        existing_files = get_state_changelog_sizes(rig.folder)
        rig.feed(
            [
                *((order_id, "create", "", 300) for order_id in range(20)),
                (-1, "pay", "t", 400),
            ]
        )
        assert len(rig.written(orders.PAID_STATUSES)) == 20
        return sum(
            size
            for path, size in get_state_changelog_sizes(rig.folder).items()
            if path not in existing_files
        )

    assert (
        0
        < measure_changelog_bytes(100_000)
        == pytest.approx(measure_changelog_bytes(1000), rel=0.2)
    )


def test_transaction_state_persists_across_retention_window_boundary(spark, tmp_path):
    options = {"retention_s": 990, "delay_s": 0}
    rig = Rig(
        spark,
        tmp_path,
        payments.reconcile_payments,
        ORDER_EVENTS,
        PAY_RECEIPTS,
        **options,
    )
    rig.feed([(1, "pay", "a", 998), (2, "pay", "b", 999)], [("a", "card", 1003)])
    rig.feed([(1, "refund", "a", 1980)], [("a", "card", 1985)])
    rig.land([(2, "refund", "b", 9000)], []).job().finish()
    assert collect_sorted_rows(
        payments.read_reconciliation_results(rig.job()), "tx_id", "status", "pay_s"
    ) == [
        ("a", "matched", 998),
        ("b", "unmatched_pay", 999),
        ("b", "unmatched_pay", 9000),
    ]


def test_bot_clicks_are_capped_and_compacted_to_a_count_in_state(spark, tmp_path):
    rig = Rig(spark, tmp_path, ads.ad_blacklist, AD_CLICKS, delay_s=0)
    rig.land([(1, 9, "p", "c", 100 + n // 50) for n in range(30_000)])
    count_query = rig.run_side_by_side()[1]
    assert sum(progress.numInputRows for progress in count_query.recentProgress) == 101
    rig.feed([(1, 9, "p", "c", 800)])
    rig.feed([(1, 9, "p", "c", 900)])
    [state_operator] = (
        rig.land([(1, 9, "p", "c", 1000)])
        .run_side_by_side()[1]
        .lastProgress.stateOperators
    )
    # State holds the count plus the two clicks the second query's watermark has not passed yet.
    assert state_operator.numRowsTotal == 1 + 2
    assert rig.written(ads.BLACKLIST, "warned_s") == [(102,)]
