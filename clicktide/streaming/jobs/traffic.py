"""Streaming jobs for page view and unique visitor counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, count, hll_sketch_estimate, lit

from clicktide.functions.columns import null_to_zero, all_not_null
from clicktide.functions.hashing import BITMAP_BITS
from clicktide.functions.times import DAY, HOUR, period_end
from clicktide.operators.joins import broadcast_if_small
from clicktide.operators.lateness import find_window_closing_events
from clicktide.operators.sketches import (
    count_set_bits,
    distinct_sketch,
    with_bitmap_word,
)
from clicktide.operators.windows import Windows
from clicktide.plans.behavior import filter_views
from clicktide.sources.tables import BEHAVIOR_EVENTS, Table
from clicktide.streaming.event_time import (
    DUE_COLUMN,
    count_per_window,
    group_by_tumbling_window,
    group_by_window,
)
from clicktide.streaming.job import DEFAULT_DELAY_S, StreamJob
from clicktide.streaming.open_windows import summarize_open_windows
from clicktide.streaming.ordered import MicroBatch, process_in_arrival_order
from clicktide.streaming.replay import replay

PAGE_VIEWS = Table("page_views", "window_end bigint, cnt bigint")
LATE_VIEWS = Table("late_views", f"window_end bigint, {BEHAVIOR_EVENTS.schema}")
VISITORS = Table("visitors", "window_end bigint, uv bigint")
VISITOR_ESTIMATES = Table(
    "visitor_estimates", "window_end bigint, views bigint, uv_estimate bigint"
)


def page_views(
    job: StreamJob, source: str, *, window_s: int = HOUR, delay_s: int = DEFAULT_DELAY_S
) -> None:
    """Publish each tumbling window's page view count once, when the window closes."""
    views = job.watermarked(filter_views(job.read(source, BEHAVIOR_EVENTS)), delay_s)
    job.append(PAGE_VIEWS, count_per_window(views, Windows.tumbling(window_s)))


def page_views_on_time(
    job: StreamJob, source: str, *, window_s: int = HOUR, delay_s: int = 0
) -> None:
    """Count on-time page views per window and write late views to a separate table.

    A window closes as soon as any event arrives with a timestamp at least ``delay_s`` past its end.
    """
    window_end = col("window_end")

    def process_batch(batch: MicroBatch) -> DataFrame:
        closing_events = broadcast_if_small(
            batch.reuse(find_window_closing_events(batch.rows, window_s, delay_s))
        )
        views = filter_views(batch.rows).withColumn("window_end", period_end(window_s))
        views = views.join(closing_events, "window_end")
        arrived_after_close = (col("seq") > col("closing_seq")).eqNullSafe(True)
        is_late = arrived_after_close | (window_end <= batch.previous_clock_s - delay_s)
        job.publish(LATE_VIEWS, views.where(is_late), batch.batch_id)

        on_time = batch.carried.union(
            views.where(~is_late).select("window_end", lit(1))
        )
        counts = batch.reuse(
            on_time.groupBy("window_end").agg(F.sum("cnt").alias("cnt"))
        )
        is_closed = window_end <= batch.clock_s - delay_s
        job.publish(PAGE_VIEWS, counts.where(is_closed), batch.batch_id)
        return counts.where(~is_closed)

    events = job.read(source, BEHAVIOR_EVENTS).where(all_not_null("epoch_s"))
    process_in_arrival_order(job, events, process_batch, PAGE_VIEWS.schema)


def unique_visitors(
    job: StreamJob, source: str, *, window_s: int = HOUR, delay_s: int = DEFAULT_DELAY_S
) -> None:
    """Publish each tumbling window's exact distinct visitor count once, when the window closes."""
    visitors = group_by_tumbling_window(
        _read_watermarked_views(job, source, delay_s), window_s, ["user_id"]
    ).count()
    job.append(VISITORS, group_by_window(visitors).agg(count("*").alias("uv")))


def unique_visitors_bitmap(
    job: StreamJob,
    source: str,
    *,
    window_s: int = HOUR,
    bits: int = BITMAP_BITS,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Upsert unique visitors per window, counted as the set bits in a fixed-size bitmap."""
    hashed_views = with_bitmap_word(
        _read_watermarked_views(job, source, delay_s), "user_id", bits
    )
    merged_mask = bit_or("mask").alias("mask")
    bitmap_words = (
        group_by_tumbling_window(hashed_views, window_s, ["word"])
        .agg(merged_mask)
        .drop(DUE_COLUMN)
    )

    def merge_bitmaps(state: DataFrame, updates: DataFrame) -> DataFrame:
        return state.union(updates).groupBy("window_end", "word").agg(merged_mask)

    def upsert_counts(bitmaps: DataFrame, batch_id: int) -> None:
        counts = bitmaps.groupBy("window_end").agg(count_set_bits().alias("uv"))
        job.upsert_windows(VISITORS, counts, batch_id, DAY)

    summarize_open_windows(
        job,
        bitmap_words,
        bitmap_words.schema,
        window_s + delay_s,
        merge_bitmaps,
        upsert_counts,
    )


def unique_visitors_approx(
    job: StreamJob, source: str, *, window_s: int = HOUR, delay_s: int = DEFAULT_DELAY_S
) -> None:
    """Upsert view counts and estimated unique visitors, using one HyperLogLog sketch per window."""
    estimates = group_by_tumbling_window(
        _read_watermarked_views(job, source, delay_s), window_s
    ).agg(
        count("*").alias("views"),
        hll_sketch_estimate(distinct_sketch("user_id")).alias("uv_estimate"),
    )

    def upsert_estimates(updates: DataFrame, batch_id: int) -> None:
        job.upsert_windows(VISITOR_ESTIMATES, updates, batch_id, DAY)

    job.each_batch("estimates", estimates, upsert_estimates, mode="update")


def _read_watermarked_views(job: StreamJob, source: str, delay_s: int) -> DataFrame:
    return job.watermarked(
        filter_views(job.read(source, BEHAVIOR_EVENTS), "user_id"), delay_s
    )


def replay_page_views(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``page_views`` and return the counts."""
    return replay(spark, tables, page_views, BEHAVIOR_EVENTS).result(PAGE_VIEWS)


def replay_page_views_on_time(spark: SparkSession, tables: str) -> DataFrame:
    """Replay ``page_views_on_time`` in arrival order; return hourly on-time and late counts."""
    job = replay(spark, tables, page_views_on_time, BEHAVIOR_EVENTS, order="seq")
    return (
        job.result(PAGE_VIEWS)
        .unionByName(job.result(LATE_VIEWS), allowMissingColumns=True)
        .groupBy("window_end")
        .agg(null_to_zero(F.sum("cnt")).alias("cnt"), count("seq").alias("late_cnt"))
    )


def replay_unique_visitors(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``unique_visitors`` and return the counts."""
    return replay(spark, tables, unique_visitors, BEHAVIOR_EVENTS).result(VISITORS)


def replay_unique_visitors_bitmap(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``unique_visitors_bitmap`` and return the final counts."""
    return replay(spark, tables, unique_visitors_bitmap, BEHAVIOR_EVENTS).result(
        VISITORS
    )


def replay_unique_visitors_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``unique_visitors_approx`` and return the final estimates."""
    return replay(spark, tables, unique_visitors_approx, BEHAVIOR_EVENTS).result(
        VISITOR_ESTIMATES
    )
