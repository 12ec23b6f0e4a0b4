"""Streaming sessionization using Spark's session windows."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import session_window

from clicktide.functions.times import DAY, DAYS_PER_ERA
from clicktide.streaming.event_time import DUE_COLUMN
from clicktide.streaming.job import StreamJob

# Session windows use the watermarked column directly, and a watermark cannot precede 1970.
# Shifting all times forward by 10,000 Gregorian years preserves the gaps between pre-1970 events.
SESSION_SHIFT_S = 25 * DAYS_PER_ERA * DAY

# Merging sessions within each partition reduces a crawler's events to a few rows before shuffling.
MERGE_BEFORE_SHUFFLE_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


def group_by_session(
    job: StreamJob, events: DataFrame, key: str, gap_s: int, delay_s: int
) -> GroupedData:
    """Group each key's events into sessions that end after more than ``gap_s`` of inactivity."""
    job.spark_settings[MERGE_BEFORE_SHUFFLE_SETTING] = "true"
    watermarked = job.watermarked(events, delay_s, SESSION_SHIFT_S)
    return watermarked.groupBy(key, session_window(DUE_COLUMN, f"{gap_s} seconds"))
