"""Tests for jobs that stream raw text files, restarting between loads. All data is synthetic."""

from datetime import date
from pathlib import Path

from clicktide.sources.tables import Table
from clicktide.streaming.job import StreamJob
from clicktide.streaming.jobs import landing_pages, payments, urls
from clicktide.streaming.text_input import TextStreamJob
from tests.streaming.harness import SMALL_STATE_SETTINGS
from tests.support import collect_sorted_rows


def land(source_dir: Path, *lines: str) -> str:
    source_dir.mkdir(exist_ok=True)
    (source_dir / f"{len(list(source_dir.iterdir()))}.txt").write_text("\n".join(lines))
    return str(source_dir)


def new_job(spark, base_dir: Path, job_class: type[StreamJob] = StreamJob) -> StreamJob:
    return job_class(
        spark,
        f"{base_dir}/out",
        f"{base_dir}/checkpoint",
        spark_settings=dict(SMALL_STATE_SETTINGS),
    )


def make_log_line(ip: str, timestamp: str, url: str) -> str:
    return f"{ip} - - {timestamp} +0000 GET {url}"


def test_two_text_feeds_are_reconciled_across_a_restart(spark, tmp_path):
    orders_dir = land(
        tmp_path / "orders", "9,pay,a,100", "2,pay,b,100", "3,create,,101", "x,pay,c,1"
    )
    receipts_dir = land(tmp_path / "receipts", "b,card,106", "c,card,90")
    job = new_job(spark, tmp_path)
    payments.reconcile_from_files(job, orders_dir, receipts_dir)
    job.drain()
    land(tmp_path / "orders", "1,pay,a,100", f"4,pay,far,{2**63 - 1}")
    land(tmp_path / "receipts", "a,card,105", "a,,105", "a,card")
    job = new_job(spark, tmp_path)
    payments.reconcile_from_files(job, orders_dir, receipts_dir)
    job.finish()

    assert collect_sorted_rows(payments.read_reconciliation_results(job)) == [
        ("a", "matched", 1, 100, None, 105),
        ("b", "unmatched_pay", 2, 100, None, None),
        ("b", "unmatched_receipt", None, None, "card", 106),
        ("c", "unmatched_receipt", None, None, "card", 90),
        ("far", "unmatched_pay", 4, 2**63 - 1, None, None),
    ]
    for feed, line in (("order", "x,pay,c,1"), ("receipt", "a,card")):
        assert collect_sorted_rows(
            job.result(Table(f"rejected_{feed}", "line string"))
        ) == [(line,)]


def test_landing_report_includes_only_closed_sessions(spark, tmp_path):
    logs_dir = land(
        tmp_path / "logs",
        make_log_line("a", "28/02/2024:23:50:00", "/b?from=mail"),
        make_log_line("a", "28/02/2024:23:50:00", "/a.css"),
        make_log_line("b", "28/02/2024:20:00:00", "/b"),
        make_log_line("b", "28/02/2024:20:00:01", "/b?again"),
        make_log_line("", "28/02/2024:20:00:01", "/b"),
    )
    job = new_job(spark, tmp_path)
    landing_pages.landing_pages(job, logs_dir)
    job.drain()
    assert collect_sorted_rows(landing_pages.read_landing_report(job)) == [
        (date(2024, 2, 28), "/b", 1, 1, 2)
    ]

    new_lines = make_log_line("a", "29/02/2024:00:20:00", "/a"), make_log_line(
        "a", "29/02/2024:00:50:01", "/c"
    )
    job = new_job(spark, tmp_path)
    landing_pages.landing_pages(job, land(tmp_path / "logs", *new_lines))
    job.finish()
    assert collect_sorted_rows(landing_pages.read_landing_report(job)) == [
        (date(2024, 2, 28), "/b", 2, 1, 4),
        (date(2024, 2, 29), "/c", 1, 1, 1),
    ]
    assert job.result(landing_pages.REJECTED_LINES).count() == 1


def test_access_log_is_processed_in_line_order(spark, tmp_path):
    times = ("00:00:01", "00:30:00", "00:00:02")
    logs_dir = land(
        tmp_path / "logs",
        *(make_log_line("a", f"01/01/1970:{time}", f"/{time}") for time in times),
    )
    job = new_job(spark, tmp_path, TextStreamJob)
    urls.hot_urls(job, logs_dir, window_s=600, slide_s=600)
    job.finish()
    assert collect_sorted_rows(job.result(urls.LATE_REQUESTS), "url") == [
        ("/00:00:02",)
    ]
