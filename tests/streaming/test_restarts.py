"""A replay's restart cost scales with the current state size, not the full changelog history."""

from pathlib import Path
from urllib.parse import urlparse

from clicktide.sources.tables import BEHAVIOR_EVENTS
from clicktide.streaming.job import StreamJob
from clicktide.streaming.jobs import traffic
from tests.support import collect_sorted_rows, write_table


def test_replay_resumes_from_snapshot(spark, tmp_path, monkeypatch):
    original_finish = StreamJob.finish
    suffixes = set()

    def inspect_checkpoint_and_finish(job):
        suffixes.update(
            path.suffix for path in Path(urlparse(job.checkpoint).path).rglob("*")
        )
        original_finish(job)

    monkeypatch.setattr(StreamJob, "finish", inspect_checkpoint_and_finish)
    tables_dir = write_table(
        tmp_path, BEHAVIOR_EVENTS, [(1, 1, 1, "pv", s) for s in range(10)]
    )
    assert collect_sorted_rows(traffic.replay_page_views(spark, tables_dir)) == [
        (3600, 10)
    ]
    assert ".zip" in suffixes and ".changelog" not in suffixes
