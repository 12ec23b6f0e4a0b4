from clicktide.session import settings
from clicktide.sources.text_files import read_numbered_lines
from tests.support import collect_sorted_rows


def test_sequence_numbers_follow_file_name_and_line_order_across_splits(
    spark, tmp_path
):
    files = {
        "b two.txt": ["", "x", ""],
        "a.txt": [f"line {number}" for number in range(3000)],
        "c.txt": ["é" * 9000, "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 4096,
            "spark.sql.files.openCostInBytes": 1,
        },
    ):
        seq_numbers, lines = zip(
            *collect_sorted_rows(read_numbered_lines(spark, str(tmp_path)))
        )
    assert list(lines) == [line for name in sorted(files) for line in files[name]]
    assert len(set(seq_numbers)) == len(seq_numbers)
