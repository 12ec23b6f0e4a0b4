"""Tests for jobs that ingest text files. All input lines, including malformed ones, are synthetic."""

import pytest

from clicktide.plans import loading, logins, payments, trending, urls
from tests.support import collect_sorted_rows


def write_text_folder(folder, lines) -> str:
    folder.mkdir()
    (folder / "part.txt").write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(folder)


def read_quarantined_lines(spark, output, feed) -> list[str]:
    return [
        line
        for (line,) in collect_sorted_rows(
            spark.read.text(f"{output}/quarantine/{feed}")
        )
    ]


def test_every_line_is_loaded_or_quarantined_and_reruns_are_idempotent(spark, tmp_path):
    valid = [" 1 ,\t2, 3 , pv ,+04", "1,2,3,,5,extra", '1,2,3,"pv",6']
    invalid = [
        "",
        "user_id,item_id,category_id,behavior,epoch_s",
        "1,2,3,pv",
        " 1,2,2147483648,pv,7 ",
    ]
    source = write_text_folder(tmp_path / "in", valid + invalid)
    output = str(tmp_path / "out")
    for _ in range(2):
        loaded_df = loading.load_feed(spark, "behavior", source, output)
        assert [row[1:] for row in collect_sorted_rows(loaded_df)] == [
            (1, 2, 3, "pv", 4),
            (1, 2, 3, None, 5),
            (1, 2, 3, '"pv"', 6),
        ]
        assert read_quarantined_lines(spark, output, "behavior") == sorted(invalid)


def test_order_lines_are_not_trimmed(spark, tmp_path):
    source = write_text_folder(tmp_path / "in", ["1, pay ,,5", " 2,pay,t,5"])
    loaded_df = loading.load_feed(spark, "order", source, str(tmp_path / "out"))
    assert collect_sorted_rows(loaded_df.drop("seq")) == [(1, " pay ", None, 5)]


def test_strict_load_fails_before_writing_output(spark, tmp_path):
    source = write_text_folder(tmp_path / "in", ["t,card,5", "t,card,soon"])
    with pytest.raises(loading.InvalidLineError, match="epoch_s.*t,card,soon"):
        loading.load_feed(spark, "receipt", source, str(tmp_path / "out"), strict=True)
    assert not (tmp_path / "out").exists()


def test_load_preserves_line_order_for_login_failure_detection(spark, tmp_path):
    lines = [
        "1,a,fail,5",
        "1,a,success,5",
        "1,a,fail,5",
        "2,a,success,5",
        "2,a,fail,5",
        "2,a,fail,5",
    ]
    tables_dir = str(tmp_path / "out")
    loading.load_feed(
        spark,
        "login",
        write_text_folder(tmp_path / "in", lines),
        tables_dir,
        strict=True,
    )
    assert collect_sorted_rows(
        logins.login_fail_pairs(spark, tables_dir), "user_id"
    ) == [(2,)]


def test_log_timestamps_are_parsed_in_given_time_zone(spark, tmp_path):
    valid = [
        "a - - 01/01/1970:09:00:00 +0000 GET /x y",
        "b  - 01/01/1970:08:00:05 +0000 GET /é\t",
    ]
    invalid = [
        "",
        "a  - - 01/01/1970:08:00:00 +0000 GET /x",
        "a - - 01/01/1970:08:00:00 +0000 GET ",
    ]
    source = write_text_folder(tmp_path / "in", valid + invalid)
    output = str(tmp_path / "out")
    loaded_df = loading.load_access_log(spark, source, output, zone="Asia/Shanghai")
    assert collect_sorted_rows(loaded_df.drop("seq")) == [
        ("a", "-", 3600, "GET", "/x"),
        ("b", None, 5, "GET", "/é"),
    ]
    assert read_quarantined_lines(spark, output, "access_log") == sorted(invalid)

    loading.store_access_log(spark, source, output)
    assert collect_sorted_rows(
        urls.late_requests(spark, output), "url", "behind_s"
    ) == [("/é", 3595)]


def test_leaderboards_from_files(spark, tmp_path):
    lines = [
        "1,9,1,pv,0",
        "1,9,1,pv,1",
        "1,8,1,pv,2",
        "1,7,1,pv,59",
        "1,6,1,buy,3",
        "broken",
    ]
    output = str(tmp_path / "out")
    leaderboards_df = trending.hot_items_from_files(
        spark,
        write_text_folder(tmp_path / "in", lines),
        output,
        window_s=60,
        slide_s=60,
        top=2,
    )
    expected_lines = [
        "时间：1970-01-01 00:01:00.0",
        "NO:1:商品ID：9点击次数：2",
        "NO:2:商品ID：7点击次数：1",
        "=" * 30,
    ]
    assert collect_sorted_rows(leaderboards_df) == [(60, "\n".join(expected_lines))]
    assert read_quarantined_lines(spark, output, "behavior") == ["broken"]


def test_extreme_timestamps_are_counted_in_every_window_within_int64_range(
    spark, tmp_path
):
    timestamps = [17 * 10**14, 2**63 - 1000, 2**63 - 1, -(2**63)]
    source = write_text_folder(tmp_path / "in", [f"1,1,1,pv,{ts}" for ts in timestamps])
    leaderboards_df = trending.hot_items_from_files(
        spark, source, str(tmp_path / "out")
    )
    window_ends = [
        (ts // 300 + step) * 300 for ts in timestamps for step in range(1, 13)
    ]
    assert collect_sorted_rows(leaderboards_df, "window_end") == [
        (end,) for end in sorted(window_ends) if end < 2**63
    ]
    assert read_quarantined_lines(spark, tmp_path / "out", "behavior") == []


def test_ad_click_fields_are_cast_to_schema_types(spark, tmp_path):
    lines = [
        " 9007199254740993 ,-2, Nord ,,+7,extra",
        "1,2,Süd,Ost, 8 ",
        "1,2.0,a,b,9",
        "1,2,a,9",
    ]
    source = write_text_folder(tmp_path / "in", lines)
    output = str(tmp_path / "out")
    loaded_df = loading.load_feed(spark, "ad_click", source, output).drop("seq")
    assert collect_sorted_rows(loaded_df) == [
        (1, 2, "Süd", "Ost", 8),
        (2**53 + 1, -2, "Nord", None, 7),
    ]
    assert read_quarantined_lines(spark, output, "ad_click") == sorted(lines[2:])


def test_reconciliation_from_files_writes_a_partition_for_every_status(spark, tmp_path):
    orders_dir = write_text_folder(
        tmp_path / "orders",
        ["2,pay,a,10", "1,pay,a,10", "3,pay,b,10", "4,create,,1", "x"],
    )
    receipts_dir = write_text_folder(tmp_path / "receipts", ["a,card,15", "a,,15"])
    result_df = payments.reconcile_from_files(
        spark, orders_dir, receipts_dir, str(tmp_path / "out")
    )
    assert collect_sorted_rows(result_df) == [
        ("a", "matched", 1, 10, None, 15),
        ("b", "unmatched_pay", 3, 10, None, None),
    ]
    assert len(list((tmp_path / "out" / "reconciled").glob("status=*"))) == 3
    assert read_quarantined_lines(spark, tmp_path / "out", "order") == ["x"]
