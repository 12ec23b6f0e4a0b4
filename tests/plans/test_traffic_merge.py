import pytest

from clicktide.plans import loading, traffic_merge
from clicktide.sources.tables import BEHAVIOR_EVENTS
from tests.support import collect_sorted_rows, write_table

VIEWS = [
    (1, 1, 5, "pv", 10),
    (2, 1, None, "pv", 3700),
    (1, 1, 5, "pv", 20),
    (None, 1, 5, "pv", 7300),
    (3, 1, 5, "pv", 30),
]


def test_repeated_overlapping_and_interrupted_loads_are_counted_once(
    spark, tmp_path, monkeypatch
):
    events_df = BEHAVIOR_EVENTS.read(
        spark, write_table(tmp_path, BEHAVIOR_EVENTS, VIEWS)
    )
    output = tmp_path / "out"

    def merge_seq_range(first, last):
        traffic_merge.merge_increment(
            events_df.where(f"seq BETWEEN {first} AND {last}"), str(output)
        )

    def raise_os_error(*_):
        raise OSError("lost")

    merge_seq_range(1, 2)
    second_hour_partition = output / "hourly_traffic" / "window_end=7200"
    original_files = set(second_hour_partition.iterdir())
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(traffic_merge, "replace_partitions", raise_os_error)
        merge_seq_range(3, 4)
    for first, last in [(3, 4), (3, 4), (4, 5), (8, 9)]:
        merge_seq_range(first, last)

    assert collect_sorted_rows(
        traffic_merge.read_hourly_traffic(spark, str(output))
    ) == [
        (3600, 5, 3, 2),
        (7200, None, 1, 1),
        (10800, 5, 1, 0),
    ]
    assert set(second_hour_partition.iterdir()) == original_files


def test_text_loads_are_all_counted_when_seq_restarts_at_zero(spark, tmp_path):
    def load_and_merge(name, start_s, **options):
        source = tmp_path / f"{name}.csv"
        source.write_text(
            "".join(f"{user},1,5,pv,{start_s + user}\n" for user in range(100, 200))
        )
        loading.load_feed(
            spark, "behavior", str(source), str(tmp_path / name), **options
        )
        load_path = BEHAVIOR_EVENTS.path(str(tmp_path / name))
        return collect_sorted_rows(
            traffic_merge.merge_traffic_load(spark, load_path, str(tmp_path / "out"))
        )

    load_and_merge("first", 172_800)
    assert load_and_merge("second", 259_200) == [
        (176_400, 5, 100, 100),
        (262_800, 5, 100, 100),
    ]
    # Identical lines with new sequence numbers are resent records, so they are counted again.
    after_resend = load_and_merge("third", 259_200, continues=str(tmp_path / "second"))
    assert after_resend == [(176_400, 5, 100, 100), (262_800, 5, 200, 100)]
