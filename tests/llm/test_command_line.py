import pytest

from clicktide.llm.__main__ import JOBS, main
from tests.llm.corpora import write_corpus
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(capsys, job):
    with pytest.raises(SystemExit, match="0"):
        main([job.__name__, "--help"])
    assert "--tables" in capsys.readouterr().out


def test_writes_sequences_to_output_directory(spark, tmp_path):
    tables_dir = write_corpus(tmp_path, ["one two three four five"])
    main(
        [
            "packed_sequences",
            f"--tables={tables_dir}",
            "--sequence-length=4",
            f"--output={tmp_path}",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/packed_sequences")
    assert collect_sorted_rows(output_df.drop("ids")) == [(0, [0], 4), (1, [0], 2)]
