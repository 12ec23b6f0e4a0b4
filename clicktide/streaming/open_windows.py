"""Incrementally updated results for windows that are still open.

In update mode, Spark emits only the changed groups and does not support chained aggregations.
These helpers implement the second aggregation. Their ``retention_s`` is the window size plus the
watermark delay: any window ending that long before the latest one is behind the watermark, so its
state is evicted.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.types import StructType

from clicktide.functions.columns import join_null_safe
from clicktide.functions.times import CALENDAR_LIMIT_S
from clicktide.operators.ranking import diff_rankings
from clicktide.session import cached
from clicktide.sources.tables import Table
from clicktide.streaming.carry import BatchState
from clicktide.streaming.job import StreamJob, with_cached_batch


def summarize_open_windows(
    job: StreamJob,
    aggregate: DataFrame,
    schema: StructType | str,
    retention_s: int,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    publish: Callable[[DataFrame, int], None],
) -> None:
    """Maintain a summary of each open window using ``merge(previous_summary, updates)``."""
    state = BatchState(job.state_folder("open_windows"), schema)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        previous_end, previous_summary = state.into(updates, batch_id)
        with cached(merge(previous_summary, updates)) as summary:
            latest_end = summary.agg(
                greatest(F.max("window_end"), lit(previous_end))
            ).first()[0]
            publish(summary, batch_id)
            is_open = _is_window_open("window_end", previous_end, retention_s)
            state.leave(batch_id, latest_end, summary.where(is_open))

    job.each_batch("open_windows", aggregate, process_batch, mode="update")


def build_changelog_table(ranking: Table) -> Table:
    """Return the changelog table for ``ranking``. Apply rows by ``revision``, retractions first."""
    return Table(
        f"{ranking.name}_changes",
        f"revision bigint, is_insert boolean, {ranking.schema}",
    )


def write_ranking_changelog(
    job: StreamJob,
    counts: DataFrame,
    keys: Sequence[str],
    window_column: str,
    retention_s: int,
    rank_counts: Callable[[DataFrame], DataFrame],
    ranking: Table,
) -> None:
    """Rank the running ``counts`` on each update and write to ``build_changelog_table(ranking)``.

    A count is keyed by ``keys`` and ``window_column``, the end of the last window it contributes
    to. ``rank_counts`` receives the current counts and must return rows with their window end in
    that column.
    """
    count_state = BatchState(job.state_folder("open_counts"), counts.schema)
    ranking_state = BatchState(job.state_folder("open_rankings"), ranking.schema)

    @with_cached_batch
    def process_batch(updates: DataFrame, batch_id: int) -> None:
        previous_end, previous_counts = count_state.into(updates, batch_id)
        latest_end = updates.agg(
            greatest(F.max(window_column), lit(previous_end))
        ).first()[0]
        is_open = _is_window_open(window_column, previous_end, retention_s)
        unchanged = join_null_safe(
            previous_counts.where(is_open), updates, [window_column, *keys], "left_anti"
        )
        count_state.leave(batch_id, latest_end, unchanged.union(updates))
        ranked = rank_counts(count_state.into(updates, batch_id + 1)[1]).where(is_open)
        ranking_state.leave(batch_id, latest_end, ranked.select(*ranking.columns))
        old, new = (
            ranking_state.into(updates, version)[1]
            for version in (batch_id, batch_id + 1)
        )
        changes = diff_rankings(old.where(is_open), new)
        revision = lit(batch_id).cast("bigint")
        job.publish(
            build_changelog_table(ranking),
            changes.withColumn("revision", revision),
            batch_id,
        )

    job.each_batch("open_windows", counts, process_batch, mode="update")


def apply_changelog(changelog: DataFrame) -> DataFrame:
    """Return the rows that remain after applying all inserts and retractions."""
    rows = changelog.drop("revision")
    inserted, retracted = (
        rows.where(col("is_insert") == flag) for flag in (True, False)
    )
    return inserted.drop("is_insert").exceptAll(retracted.drop("is_insert"))


def _is_window_open(window_column: str, latest_end: int, retention_s: int) -> Column:
    """Check whether a window is still open, clamping times to the same range as the watermark."""
    return (
        greatest(window_column, lit(1))
        > min(latest_end, CALENDAR_LIMIT_S) - retention_s
    )
