import pytest

from clicktide import catalog, cli
from clicktide.expected import load_expected_sql
from clicktide.session import settings
from clicktide.streaming.jobs.logins import PAIR_ALERTS
from tests.streaming.harness import SMALL_STATE_SETTINGS
from tests.support import assert_matches_sql, collect_sorted_rows, sample_tables


def run(*args, **options) -> None:
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    cli.main([*args, *flags])


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    modes = {
        "batch": catalog.BATCH_JOBS,
        "stream": catalog.STREAM_JOBS,
        "replay": catalog.REPLAYS,
    }
    for mode, jobs in modes.items():
        for job in jobs:
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args(
                    [mode, job.__name__.removeprefix("replay_"), "--help"]
                )
            assert "--output" in capsys.readouterr().out


def test_batch_job_rerun_overwrites_output(spark, tmp_path):
    tables_dir = sample_tables("sf0.001")
    for top_n in (2, 5):
        run("batch", "hot_items", tables=tables_dir, output=tmp_path, top=top_n)
    written_df = spark.read.parquet(f"{tmp_path}/hot_items")
    assert_matches_sql(written_df, tables_dir, load_expected_sql("top_five_items"))


def test_streaming_job_processes_text_files_in_line_order(spark, tmp_path):
    # Synthetic login records, including one intentionally malformed line.
    file_contents = [
        "1,a,fail,5\n1,a,success,5\n1,a,fail,5\nbroken\n2,a,fail,6\n",
        "2,a,fail,6\n",
    ]
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    source.mkdir()
    for index, until in enumerate(["drained", "finished"]):
        (source / f"{index}.csv").write_text(file_contents[index])
        with settings(spark, SMALL_STATE_SETTINGS):
            paths = {
                "source": source,
                "output": output,
                "checkpoint": tmp_path / "checkpoint",
            }
            run("stream", "login_fail_pairs", format="text", until=until, **paths)
    assert collect_sorted_rows(
        PAIR_ALERTS.read(spark, output), "user_id", "last_fail_s"
    ) == [(2, 6)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{output}/rejected_login.parquet"), "line"
    ) == [("broken",)]


def test_streaming_job_without_output_prints_to_stdout(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "views.csv").write_text("1,424242,1,pv,10\n")
    with settings(spark, SMALL_STATE_SETTINGS):
        paths = {"source": tmp_path / "in", "checkpoint": tmp_path / "checkpoint"}
        run(
            "stream", "hot_items", "--as-text", format="text", until="finished", **paths
        )
    assert capsys.readouterr().out.count("NO:1:商品ID：424242点击次数：1") == 12
