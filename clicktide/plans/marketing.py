"""App marketing analytics: per-channel metrics and install attribution."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, when

from clicktide.functions.columns import all_not_null
from clicktide.functions.times import DAY, HOUR, floor_div
from clicktide.operators.sequences import compute_funnel
from clicktide.operators.timeline import Timeline
from clicktide.operators.window_functions import WholeWindowFunction
from clicktide.operators.windows import Windows, count_spans, sum_spans
from clicktide.sources.tables import MARKETING_EVENTS

SLIDE_S = 10
ORDER_COLUMNS = ("epoch_ms", "seq")

# Values of the behavior column, and the labels for totals across all channels and behaviours.
CLICK = "CLICK"
DOWNLOAD = "DOWNLOAD"
INSTALL = "INSTALL"
UNINSTALL = "UNINSTALL"
TOTAL_LABELS = {"channel": "app marketing", "behavior": "total"}

# Placeholder ID shared by all devices that opted out of tracking.
OPTED_OUT_USER_ID = "00000000-0000-0000-0000-000000000000"


def with_epoch_seconds(events: DataFrame) -> DataFrame:
    """Drop events with a null timestamp and derive ``epoch_s`` from ``epoch_ms``."""
    return events.where(all_not_null("epoch_ms")).withColumn(
        "epoch_s", floor_div("epoch_ms", 1000)
    )


def filter_promotion_events(events: DataFrame) -> DataFrame:
    """Drop uninstalls and events with a null timestamp, and add ``epoch_s``."""
    return with_epoch_seconds(events.where(~col("behavior").eqNullSafe(UNINSTALL)))


def total_labels() -> list[Column]:
    """Return the literal ``channel`` and ``behavior`` columns for a total row."""
    return [lit(label).alias(name) for name, label in TOTAL_LABELS.items()]


def marketing_counts(
    spark: SparkSession, tables: str, *, window_s: int = HOUR, slide_s: int = SLIDE_S
) -> DataFrame:
    """Count promotion events per sliding window, by channel and behaviour and in total."""
    windows = Windows(window_s, slide_s)
    events = filter_promotion_events(MARKETING_EVENTS.read(spark, tables))
    rollup_levels = array(
        struct(lit(False).alias("is_total"), "channel", "behavior"),
        struct(lit(True).alias("is_total"), *total_labels()),
    )
    spans = count_spans(events, windows, ["channel", "behavior"]).select(
        "first_end", "last_end", "cnt", inline(rollup_levels)
    )
    counts = sum_spans(spans, windows, ["is_total", "channel", "behavior"])
    return counts.select((col("window_end") - window_s).alias("window_start"), "*")


def _compute_gap_stats(events: pa.Table) -> dict[str, object]:
    gaps = np.diff(events["epoch_ms"].to_numpy())
    stats = (
        {"median_gap_ms": np.median(gaps), "max_gap_ms": gaps.max()}
        if len(gaps)
        else {}
    )
    return {"cnt": len(events), **stats}


GAP_STATS = WholeWindowFunction(
    ["epoch_ms"],
    _compute_gap_stats,
    "cnt bigint, median_gap_ms double, max_gap_ms bigint",
)


def marketing_pauses(
    spark: SparkSession, tables: str, *, window_s: int = HOUR, slide_s: int = HOUR
) -> DataFrame:
    """Compute the median and maximum gap between events per window, channel and behaviour.

    This job also serves as an example of a custom function that needs all rows in a window.
    """
    events = filter_promotion_events(MARKETING_EVENTS.read(spark, tables))
    return GAP_STATS.apply(events, Windows(window_s, slide_s), ["channel", "behavior"])


def marketing_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the device funnel (click, download, install, uninstall) by first-touch channel."""
    stages = {
        "clicked": CLICK,
        "downloaded": DOWNLOAD,
        "installed": INSTALL,
        "uninstalled": UNINSTALL,
    }
    events = _read_tracked_events(spark, tables, *stages.values())
    conditions = {
        name: col("behavior") == behavior for name, behavior in stages.items()
    }
    return compute_funnel(
        events, ["user_id"], conditions, by=["channel"], order=ORDER_COLUMNS
    )


def install_attribution(
    spark: SparkSession, tables: str, *, lookback_s: int = DAY
) -> DataFrame:
    """Attribute each install to the channel of the device's last click in the lookback window."""
    click = struct("epoch_ms", "channel")
    installs = (
        Timeline.of(
            _read_tracked_events(spark, tables, CLICK, INSTALL),
            ["user_id"],
            ORDER_COLUMNS,
        )
        .previous(click=when(col("behavior") == CLICK, click), previous_seq=col("seq"))
        .rows.where(col("behavior") == INSTALL)
    )
    is_redelivery = col("seq").eqNullSafe(col("previous_seq"))
    is_within_lookback = col("epoch_ms") - col("click.epoch_ms") <= lookback_s * 1000
    return installs.where(~is_redelivery).select(
        "seq",
        "user_id",
        col("epoch_ms").alias("install_ms"),
        is_within_lookback.eqNullSafe(True).alias("attributed"),
        when(is_within_lookback, col("click.epoch_ms")).alias("click_ms"),
        when(is_within_lookback, col("click.channel")).alias("click_channel"),
    )


def _read_tracked_events(
    spark: SparkSession, tables: str, *behaviors: str
) -> DataFrame:
    return MARKETING_EVENTS.read(spark, tables).where(
        all_not_null("epoch_ms")
        & (col("user_id") != OPTED_OUT_USER_ID)
        & col("behavior").isin(*behaviors)
    )
