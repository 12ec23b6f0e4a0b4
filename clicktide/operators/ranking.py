"""Top-N rankings, leaderboard formatting and ranking diffs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    format_string,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
)

from clicktide.functions.columns import ColumnLike, join_null_safe
from clicktide.functions.times import format_instant
from clicktide.operators.joins import enable_skew_join
from clicktide.operators.spreading import spread
from clicktide.operators.windows import (
    ARRAY_OVERLAP,
    Windows,
    split_into_blocks,
    sum_blocks,
    sum_into_arrays,
)


def top_n(
    df: DataFrame, group_keys: Sequence[str], order: Sequence[ColumnLike], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group, with the rank ``rnk`` right after the group columns.

    Spark limits each group to ``n`` rows before the shuffle, so large groups do not cause skew.
    """
    other_columns = [name for name in df.columns if name not in group_keys]
    return (
        df.withColumn(
            "rnk", row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
        )
        .where(col("rnk") <= n)
        .select(*group_keys, col("rnk").cast("bigint"), *other_columns)
    )


def rank_counts(
    counts: DataFrame, item: str, n: int, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``n`` items by ``cnt`` per window and group; ties go to the smaller item."""
    window_counts = counts.select("window_end", *group_keys, item, "cnt")
    return top_n(window_counts, ["window_end", *group_keys], [desc("cnt"), item], n)


def rank_spans(
    spans: DataFrame,
    windows: Windows,
    item: str,
    n: int,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Return the exact top ``n`` per sliding window as ``window_end, group_keys, rnk, item, cnt``.

    Adjacent windows are grouped into blocks. A count that ``n`` items each reach in every window
    of a block is its pruning threshold (``bar``): an item that stays below it cannot rank in that
    block. This prunes the long tail before it is expanded to one row per window.
    """
    if windows.overlap <= ARRAY_OVERLAP:
        counts = _candidate_counts(spans, windows, item, n, group_keys)
    else:
        candidate_spans = filter_candidate_spans(spans, windows, item, n, group_keys)
        counts = sum_blocks(candidate_spans, windows, [*group_keys, item])
    return rank_counts(counts, item, n, group_keys)


def _candidate_counts(
    spans: DataFrame, windows: Windows, item: str, n: int, group_keys: Sequence[str]
) -> DataFrame:
    """Return exact window counts that meet the threshold, using one array per item and block."""
    block_keys = ["block", *group_keys]
    count_arrays = sum_into_arrays(spans, windows, [*group_keys, item])
    lower_bounds = count_arrays.select(*block_keys, array_min("_counts").alias("bar"))
    candidates = _with_pruning_threshold(
        count_arrays, lower_bounds, block_keys, n
    ).where("array_max(_counts) >= bar")
    return (
        spread(candidates, *block_keys, item)
        .select("*", posexplode("_counts").alias("step", "cnt"))
        .where(col("cnt") >= col("bar"))
        .withColumn("window_end", col("block") + col("step") * windows.slide_s)
    )


def filter_candidate_spans(
    spans: DataFrame,
    windows: Windows,
    item: str,
    n: int,
    group_keys: Sequence[str] = (),
    assured: Column | None = None,
) -> DataFrame:
    """Split spans into blocks and keep only items that may reach their block's pruning threshold.

    An item's count in any window of a block is bounded below by its spans that cover the whole
    block, and above by all of its spans in the block. Only spans that satisfy ``assured`` count
    toward the lower bound.
    """
    block_s = max(1, windows.overlap // 2) * windows.slide_s
    block_keys = ["block", *group_keys]
    block_spans = split_into_blocks(spans, windows, block_s)
    covers_block = col("last_end") - col("first_end") == block_s - windows.slide_s
    if assured is not None:
        covers_block &= assured
    lower_bounds = (
        block_spans.where(covers_block)
        .groupBy(*block_keys, item)
        .agg(F.sum("cnt").alias("bar"))
    )
    # Spans are aggregated per slide, so each item has a bounded number of them in a block.
    upper_bound = F.sum("cnt").over(Window.partitionBy(*block_keys, item))
    return (
        _with_pruning_threshold(block_spans, lower_bounds.drop(item), block_keys, n)
        .withColumn("contends", upper_bound >= col("bar"))
        .where("contends")
        .select(*block_spans.columns)
    )


def _with_pruning_threshold(
    df: DataFrame, lower_bounds: DataFrame, block_keys: Sequence[str], n: int
) -> DataFrame:
    """Add ``bar``, the ``n``-th largest lower bound in the row's block, with a minimum of 1."""
    thresholds = top_n(
        lower_bounds.where("bar > 1"), block_keys, [desc("bar")], n
    ).where(col("rnk") == n)
    return join_null_safe(
        df, enable_skew_join(thresholds.drop("rnk")), block_keys, "left"
    ).fillna(1, ["bar"])


def diff_rankings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the inserts and retractions (``is_insert`` false) from ``before`` to ``after``."""
    signed = before.withColumn("_sign", lit(-1)).unionByName(
        after.withColumn("_sign", lit(1))
    )
    return (
        signed.groupBy(*after.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .withColumn("_copy", explode(array_repeat("_sign", F.abs("_sign").cast("int"))))
        .select((col("_sign") > 0).alias("is_insert"), *after.columns)
    )


@dataclass(frozen=True)
class LeaderboardStyle:
    """Leaderboard text formatting. ``line`` is a format string for rank, item and count."""

    heading: str
    line: str
    rule: str


def collect_ranking(
    ranked: DataFrame, item: str, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Collect the top-N entries of each window and group into the sorted array ``ranking``."""
    entries = sort_array(collect_list(struct("rnk", item, "cnt")))
    return ranked.groupBy("window_end", *group_keys).agg(entries.alias("ranking"))


def format_leaderboard(style: LeaderboardStyle, item: str) -> Column:
    """Format a ``collect_ranking`` row as text: the window end, its entries and a separator."""
    lines = transform(
        "ranking",
        lambda entry: format_string(style.line, entry.rnk, entry[item], entry.cnt),
    )
    heading = concat(lit(style.heading), format_instant("window_end"))
    return concat_ws("\n", heading, lines, lit(style.rule))
