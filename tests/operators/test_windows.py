import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clicktide.operators.ranking import (
    filter_candidate_spans,
    rank_spans,
    diff_rankings,
)
from clicktide.operators.window_functions import MergeableFunction, WholeWindowFunction
from clicktide.operators.windows import (
    Windows,
    count_per_window,
    count_spans,
    distinct_per_window,
)
from tests.support import collect_sorted_rows

WINDOW_SPECS = [Windows(10, 10), Windows(21, 7), Windows(51, 3), Windows(40, 1)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    skewed_rows = [
        (int(rng.paretovariate(0.7)), rng.randrange(-150, 150)) for _ in range(1500)
    ]
    return [*skewed_rows, (1, 9000)]


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, "item bigint, epoch_s bigint").cache()


def items_by_window(rows, windows):
    counts_by_window = defaultdict(Counter)
    for item, epoch_s in rows:
        for end in range(epoch_s + 1, epoch_s + windows.size_s + 1):
            if end % windows.slide_s == 0:
                counts_by_window[end][item] += 1
    return counts_by_window


@pytest.mark.parametrize("windows", WINDOW_SPECS, ids=str)
def test_counts_distinct_counts_and_rankings_match_brute_force(events, rows, windows):
    counts_by_window = items_by_window(rows, windows)
    assert collect_sorted_rows(count_per_window(events, windows, ["item"])) == sorted(
        (end, item, cnt)
        for end, counts in counts_by_window.items()
        for item, cnt in counts.items()
    )
    assert collect_sorted_rows(distinct_per_window(events, windows, "item")) == sorted(
        (end, len(counts)) for end, counts in counts_by_window.items()
    )
    ranked_df = rank_spans(count_spans(events, windows, ["item"]), windows, "item", 4)
    assert collect_sorted_rows(ranked_df) == sorted(
        (end, rank, *entry)
        for end, counts in counts_by_window.items()
        for rank, entry in enumerate(
            sorted(counts.items(), key=lambda e: (-e[1], e[0]))[:4], 1
        )
    )


def test_long_tail_is_pruned_before_window_expansion(events):
    windows = Windows(40, 1)
    candidates_df = filter_candidate_spans(
        count_spans(events, windows, ["item"]), windows, "item", 2
    )
    dense_blocks_df = candidates_df.where(col("block").between(-100, 100))
    assert (
        len(set(collect_sorted_rows(dense_blocks_df, "item")))
        < len(set(collect_sorted_rows(events, "item"))) / 5
    )


def test_mergeable_function_splits_large_window_into_partial_aggregates(spark, sliced):
    events_df = spark.range(2000).selectExpr("id % 1000 AS item", "5L AS epoch_s")
    window_function = MergeableFunction(
        columns=["item"],
        summarize=lambda part: {
            "items": len(part),
            "rows": sum(part["cnt"].to_pylist()),
        },
        summary_schema="items bigint, rows bigint",
        merge={
            "items": F.sum("items"),
            "rows": F.sum("rows"),
            "largest": F.max("items"),
        },
    )
    [(end, item_count, row_count, max_part_size)] = collect_sorted_rows(
        window_function.apply(events_df, Windows(10, 10), [])
    )
    assert (end, item_count, row_count) == (10, 1000, 2000)
    assert max_part_size < 100


@pytest.mark.parametrize("values", [3000, 10_000])
def test_whole_window_function_receives_all_raw_rows_in_one_call(spark, sliced, values):
    events_df = spark.range(2 * values).selectExpr(
        f"id % {values} AS item", "5L AS epoch_s"
    )

    def compute_median(rows):
        return {"median": rows["item"][len(rows) // 2].as_py(), "rows": len(rows)}

    window_function = WholeWindowFunction(
        ["item"], compute_median, "median bigint, rows bigint"
    )
    assert collect_sorted_rows(
        window_function.apply(events_df, Windows(20, 10), [])
    ) == [(end, values // 2, 2 * values) for end in (10, 20)]


def test_diff_rankings_retracts_and_inserts_only_changed_rows(spark):
    before_df = spark.createDataFrame([(1, "a"), (2, "b")], "rnk int, item string")
    after_df = spark.createDataFrame([(1, "a"), (2, "c")], "rnk int, item string")
    assert collect_sorted_rows(diff_rankings(before_df, after_df)) == [
        (False, 2, "b"),
        (True, 2, "c"),
    ]


@pytest.mark.parametrize("size_s, slide_s", [(10, 3), (0, 5), (10, 0), (5, 10)])
def test_window_size_must_be_positive_multiple_of_slide(size_s, slide_s):
    with pytest.raises(ValueError):
        Windows(size_s, slide_s)
