"""Streaming jobs that rank trending items."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from clicktide.functions.columns import all_not_null
from clicktide.functions.times import HOUR
from clicktide.operators.ranking import rank_spans
from clicktide.operators.windows import Windows, clip_spans, sum_spans
from clicktide.plans.behavior import filter_views
from clicktide.plans.trending import (
    FEED_VIEW,
    SLIDE_S,
    format_item_leaderboards,
    rank_via_temp_view,
)
from clicktide.sources.tables import BEHAVIOR_EVENTS, Table
from clicktide.streaming.carry import RollingBatchState
from clicktide.streaming.event_time import (
    DUE_COLUMN,
    with_due_time,
    group_by_tumbling_window,
    group_by_window,
)
from clicktide.streaming.job import (
    DEFAULT_DELAY_S,
    BatchHandler,
    StreamJob,
    with_cached_batch,
)
from clicktide.streaming.open_windows import (
    apply_changelog,
    build_changelog_table,
    write_ranking_changelog,
)
from clicktide.streaming.ordered import MicroBatch, process_in_event_time_order
from clicktide.streaming.replay import replay

RANKINGS = Table(
    "item_rankings", "window_end bigint, rnk bigint, item_id bigint, cnt bigint"
)
LEADERBOARDS = Table("item_leaderboards", "window_end bigint, board string")
CHANGELOG = build_changelog_table(RANKINGS)
BEST_SELLERS = Table(
    "rankings",
    "window_end bigint, category_id int, buys bigint, carts bigint, place bigint",
)

SPANS_SCHEMA = "item_id bigint, first_end bigint, last_end bigint, cnt bigint"

SLIDES_VIEW = "behavior_slides"
WINDOWS_VIEW = "behavior_windows"
WINDOW_COUNTS_VIEW = "window_counts"

STREAMING_VIEW_COUNTS_SQL = f"""
    SELECT slide_end, item_id, count(*) AS cnt
    FROM {SLIDES_VIEW}
    WHERE behavior = 'pv' AND item_id IS NOT NULL
    GROUP BY {DUE_COLUMN}, slide_end, item_id
"""

STREAMING_SALES_COUNTS_SQL = f"""
    SELECT window_end, category_id,
           count_if(behavior = 'buy') AS buys, count_if(behavior = 'cart') AS carts
    FROM {WINDOWS_VIEW}
    WHERE behavior IN ('buy', 'cart') AND category_id IS NOT NULL
    GROUP BY {DUE_COLUMN}, window_end, category_id
"""

RANK_SALES_SQL = f"""
    SELECT window_end, category_id, buys, carts, CAST(place AS BIGINT) AS place
    FROM (
        SELECT *, rank() OVER (PARTITION BY window_end ORDER BY buys DESC, carts DESC) AS place
        FROM {WINDOW_COUNTS_VIEW}
        WHERE buys > 0
    )
    WHERE place <= 5
"""


def hot_items(
    job: StreamJob,
    source: str,
    *,
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
    top: int = 3,
    delay_s: int = DEFAULT_DELAY_S,
    as_text: bool = False,
) -> None:
    """Publish the most viewed items of each sliding window once, when the window closes.

    The output has one row per rank, or one formatted leaderboard per window with ``as_text``. The
    state store holds one count per item and open slide rather than per item and window. Closed
    slides are stored once, retained for the window length, and summed when a window closes.
    """
    windows = Windows(window_s, slide_s)

    def process_batch(batch: MicroBatch) -> DataFrame:
        slides = batch.rows.select(
            "item_id", windows.first_end(), windows.last_end(), "cnt"
        )
        spans = batch.carried.union(slides)
        closing_spans = clip_spans(
            spans, windows, batch.previous_clock_s, batch.clock_s
        )
        ranked = rank_spans(closing_spans, windows, "item_id", top)
        if as_text:
            job.publish(LEADERBOARDS, format_item_leaderboards(ranked), batch.batch_id)
        else:
            job.publish(RANKINGS, ranked, batch.batch_id)
        return slides.toDF(*spans.columns).where(col("last_end") > batch.clock_s)

    views = filter_views(job.read(source, BEHAVIOR_EVENTS), "item_id").select(
        "item_id", "epoch_s"
    )
    timer_offsets_s = range(2 * slide_s, window_s + 1, slide_s)
    process_in_event_time_order(
        job,
        [views],
        delay_s,
        process_batch,
        SPANS_SCHEMA,
        timer_offsets_s,
        grain_s=slide_s,
        keep_s=window_s,
    )


def hot_items_sql(
    job: StreamJob,
    source: str,
    *,
    statement: str = STREAMING_VIEW_COUNTS_SQL,
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
    top: int = 5,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Rank items by a user-supplied SQL aggregation over the behaviour event stream.

    The behavior_slides view has one row per event, with slide_end and the watermarked column due.
    ``statement`` must group by both and return slide_end, item_id and cnt. A window's count is the
    sum over its slides. For a measure that is non-additive or can be negative, use
    behavior_windows and window_end instead. That view has one row per event and window, so it needs
    proportionally more state. Each window is ranked once, when it closes.
    """
    windows = Windows(window_s, slide_s)
    _register_behavior_views(job, source, windows, delay_s)
    counts = job.spark.sql(statement)

    def publish_rankings(window_counts: DataFrame, batch_id: int) -> None:
        job.publish(RANKINGS, rank_via_temp_view(window_counts, top), batch_id)

    @with_cached_batch
    def publish_if_not_empty(window_counts: DataFrame, batch_id: int) -> None:
        # The state store emits all counts for a window in the same micro-batch.
        if window_counts.count() > 0:
            publish_rankings(window_counts, batch_id)

    if "window_end" in counts.columns:
        job.each_batch("rankings", counts, publish_if_not_empty)
    else:
        _sum_closed_slides(job, counts, windows, publish_rankings)


def _sum_closed_slides(
    job: StreamJob, counts: DataFrame, windows: Windows, publish: BatchHandler
) -> None:
    """Sum ``slide_end, item_id, cnt`` rows per window and publish each window when it closes."""
    state = RollingBatchState(
        job.state_folder("closed_slides"), SPANS_SCHEMA, windows.size_s
    )
    # A window must close even if its last slide has no counts.
    window_ends = (
        group_by_window(job.spark.table(WINDOWS_VIEW)).count().select("window_end")
    )

    @with_cached_batch
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        clock_s = batch_df.agg(F.max("window_end")).first()[0]
        if clock_s is None:
            state.pass_on(batch_df.sparkSession, batch_id)
            return
        previous_clock_s, stored_spans = state.into(batch_df, batch_id)
        slides = batch_df.where(all_not_null("slide_end")).select(
            col("item_id").cast("bigint"),
            col("slide_end").alias("first_end"),
            (col("slide_end") + (windows.size_s - windows.slide_s)).alias("last_end"),
            col("cnt").cast("bigint"),
        )
        closing_spans = clip_spans(
            stored_spans.union(slides), windows, previous_clock_s, clock_s
        )
        publish(sum_spans(closing_spans, windows, ["item_id"]), batch_id)
        state.leave(batch_id, clock_s, slides.where(col("last_end") > clock_s))

    job.each_batch(
        "rankings",
        counts.unionByName(window_ends, allowMissingColumns=True),
        process_batch,
    )


def hot_items_changelog(
    job: StreamJob,
    source: str,
    *,
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
    top: int = 5,
    delay_s: int = DEFAULT_DELAY_S,
) -> None:
    """Publish the top items of every open window as a changelog of inserts and retractions.

    Consumers apply the rows in revision order, retractions first. The state store holds one count
    per item and open slide. The per-window sums are exposed as the item_window_counts view and
    ranked in SQL whenever they change.
    """
    windows = Windows(window_s, slide_s)
    views = job.watermarked(
        filter_views(job.read(source, BEHAVIOR_EVENTS), "item_id"), delay_s
    )
    slides = group_by_tumbling_window(views, slide_s, ["item_id"]).agg(
        count("*").alias("cnt")
    )
    first_end = col("window_end")
    spans = slides.drop(DUE_COLUMN).withColumns(
        {"first_end": first_end, "window_end": first_end + (window_s - slide_s)}
    )

    def rank_counts(current_counts: DataFrame) -> DataFrame:
        current_spans = current_counts.withColumnRenamed("window_end", "last_end")
        return rank_via_temp_view(sum_spans(current_spans, windows, ["item_id"]), top)

    write_ranking_changelog(
        job, spans, ["item_id"], "window_end", window_s + delay_s, rank_counts, RANKINGS
    )


def custom_ranking_sql(
    job: StreamJob,
    source: str,
    *,
    counting: str = STREAMING_SALES_COUNTS_SQL,
    ranking: str = RANK_SALES_SQL,
    key: str = "category_id",
    window_column: str = "window_end",
    window_s: int = HOUR,
    slide_s: int = SLIDE_S,
    delay_s: int = DEFAULT_DELAY_S,
) -> Table:
    """Run user-supplied aggregation and ranking SQL and write the rankings_changes changelog.

    The ``counting`` query reads behavior_windows, which has one row per event and window, and
    groups by due, window_end and any other keys. The ``ranking`` query reads the current counts
    from window_counts and may use any Spark SQL feature. Column names are configurable: ``key`` is
    a comma-separated list of grouping keys, and ``window_column`` names the window end in both.
    """
    _register_behavior_views(job, source, Windows(window_s, slide_s), delay_s)
    counts = job.spark.sql(counting).drop(DUE_COLUMN)

    def rank_counts(current_counts: DataFrame) -> DataFrame:
        current_counts.createOrReplaceTempView(WINDOW_COUNTS_VIEW)
        return current_counts.sparkSession.sql(ranking)

    table = Table.like(BEST_SELLERS.name, rank_counts(counts).schema)
    keys = key.split(",") if key else []
    write_ranking_changelog(
        job, counts, keys, window_column, window_s + delay_s, rank_counts, table
    )
    return build_changelog_table(table)


def _register_behavior_views(
    job: StreamJob, source: str, windows: Windows, delay_s: int
) -> None:
    """Register the stream as the behavior_feed, behavior_slides and behavior_windows temp views.

    ``epoch_s`` is always the original event time. Only ``due`` is clamped to the watermark range.
    """
    events = job.watermarked(job.read(source, BEHAVIOR_EVENTS), delay_s)
    events.createOrReplaceTempView(FEED_VIEW)
    slides = events.withColumn("slide_end", windows.first_end())
    with_due_time(slides, "slide_end").createOrReplaceTempView(SLIDES_VIEW)
    windowed_events = events.select(
        "*", windows.each_end(windows.first_end(), windows.last_end())
    )
    with_due_time(windowed_events, "window_end").createOrReplaceTempView(WINDOWS_VIEW)


def replay_hot_items(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``hot_items`` and return the rankings."""
    return replay(spark, tables, hot_items, BEHAVIOR_EVENTS).result(RANKINGS)


def replay_hot_items_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``hot_items_sql`` and return the rankings."""
    return replay(spark, tables, hot_items_sql, BEHAVIOR_EVENTS).result(RANKINGS)


def replay_hot_items_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events through ``hot_items_changelog`` and return the materialized rankings."""
    job = replay(spark, tables, hot_items_changelog, BEHAVIOR_EVENTS)
    return apply_changelog(job.result(CHANGELOG))


def replay_custom_ranking_sql(spark: SparkSession, tables: str) -> DataFrame:
    """Replay ``custom_ranking_sql`` with its defaults and return the best-selling categories."""
    job = replay(spark, tables, custom_ranking_sql, BEHAVIOR_EVENTS)
    return apply_changelog(job.result(build_changelog_table(BEST_SELLERS)))
