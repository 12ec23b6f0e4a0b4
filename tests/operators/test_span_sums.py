from clicktide.operators.windows import Windows, sum_spans
from tests.support import collect_sorted_rows


def test_sum_spans_avoids_sort_for_short_spans(spark, capsys):
    spans = [
        (None, -300, 300, 2),
        (None, 300, 600, 1),
        (7, 3300, 3600, 4),
        (8, 0, 0, 0),
    ]
    schema = "item bigint, first_end bigint, last_end bigint, cnt bigint"
    sums_df = sum_spans(
        spark.createDataFrame(spans, schema), Windows(3600, 300), ["item"]
    )
    sums_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert collect_sorted_rows(sums_df) == [
        (-300, None, 2),
        (0, None, 2),
        (300, None, 3),
        (600, None, 1),
        (3300, 7, 4),
        (3600, 7, 4),
    ]
