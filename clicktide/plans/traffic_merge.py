"""Incrementally maintain a table of hourly views and unique visitors per category.

Distinct counts are not additive across loads, so each load is first staged as view counts per
hour, category and user, under a content-derived load id. The affected hours are then recomputed
from the staged data. Both steps are idempotent, so replayed, overlapping or interrupted loads
are safe.
"""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    count_distinct,
    xxhash64,
)

from clicktide.functions.times import HOUR, period_end
from clicktide.plans.behavior import filter_views
from clicktide.session import new_scratch_path
from clicktide.sources import folders
from clicktide.sources.sinks import replace_partitions, write_intermediate_data
from clicktide.sources.tables import BEHAVIOR_EVENTS

VISITS_SCHEMA = "window_end bigint, category_id int, user_id bigint, views bigint"
HOURLY_SCHEMA = "window_end bigint, category_id int, views bigint, visitors bigint"
EVENT_DEDUP_KEYS = ["window_end", "seq", "digest"]


def merge_increment(increment: DataFrame, output: str) -> None:
    """Merge an incremental load of behaviour events into <output>/hourly_traffic.

    An event is dropped as a duplicate only if it matches an event from an earlier load on ``seq``
    and every other column. Loads that each restart ``seq`` at zero are therefore all counted.
    """
    spark = increment.sparkSession
    views = filter_views(increment).withColumns(
        {"window_end": period_end(HOUR), "digest": xxhash64(*BEHAVIOR_EVENTS.columns)}
    )
    min_seq, max_seq, digest, affected_hours = views.agg(
        F.min("seq"), F.max("seq"), bit_xor("digest"), collect_set("window_end")
    ).first()
    if not affected_hours:
        return

    load_paths = _list_committed_loads(spark, output)
    load_id = (min_seq, max_seq, digest)
    if load_id not in load_paths:
        overlapping_paths = [
            f"{folder}/events"
            for (other_min_seq, other_max_seq, _), folder in load_paths.items()
            if other_min_seq <= max_seq and min_seq <= other_max_seq
        ]
        if overlapping_paths:
            existing_keys = spark.read.parquet(*overlapping_paths).where(
                col("window_end").isin(affected_hours)
            )
            views = views.join(existing_keys, EVENT_DEDUP_KEYS, "left_anti")
        visits = views.groupBy("window_end", "category_id", "user_id").agg(
            count("*").alias("views")
        )
        load_paths[load_id] = f"{output}/loads/{min_seq}_{max_seq}_{digest}"
        write_intermediate_data(
            views.select(*EVENT_DEDUP_KEYS), f"{load_paths[load_id]}/events"
        )
        write_intermediate_data(
            visits.sortWithinPartitions("window_end"), f"{load_paths[load_id]}/visits"
        )

    hourly_counts = (
        spark.read.schema(VISITS_SCHEMA)
        .parquet(*(f"{folder}/visits" for folder in load_paths.values()))
        .where(col("window_end").isin(affected_hours))
        .groupBy("window_end", "category_id")
        .agg(F.sum("views").alias("views"), count_distinct("user_id").alias("visitors"))
    )
    replace_partitions(hourly_counts, f"{output}/hourly_traffic", "window_end")


def read_hourly_traffic(spark: SparkSession, output: str) -> DataFrame:
    """Read the hourly traffic table as ``window_end, category_id, views, visitors``."""
    path = f"{output}/hourly_traffic"
    folders.make_folder(spark, path)
    traffic = spark.read.schema(HOURLY_SCHEMA).parquet(path)
    return traffic.select("window_end", "category_id", "views", "visitors")


def merge_traffic_load(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Merge one Parquet load of behaviour events, including late events, into the hourly table."""
    merge_increment(spark.read.schema(BEHAVIOR_EVENTS.schema).parquet(source), output)
    return read_hourly_traffic(spark, output)


def traffic_incremental_merge(
    spark: SparkSession, tables: str, *, output: str | None = None, increments: int = 3
) -> DataFrame:
    """Backfill the hourly traffic table from historical events, one ``seq`` range at a time."""
    output = output or new_scratch_path(spark, "traffic")
    events = BEHAVIOR_EVENTS.read(spark, tables)
    seq = col("seq")
    min_seq, max_seq = events.agg(F.min(seq), F.max(seq)).first()
    if min_seq is not None:
        bounds = [
            min_seq + (max_seq + 1 - min_seq) * i // increments
            for i in range(increments + 1)
        ]
        for start, stop in pairwise(bounds):
            merge_increment(events.where(seq.between(start, stop - 1)), output)
    return read_hourly_traffic(spark, output)


def _list_committed_loads(
    spark: SparkSession, output: str
) -> dict[tuple[int, ...], str]:
    """Return the path of each committed load, keyed by ``(min_seq, max_seq, digest)``."""
    return {
        tuple(map(int, name.split("_"))): f"{output}/loads/{name}"
        for name in folders.list_folder(spark, f"{output}/loads")
        if folders.is_write_complete(spark, f"{output}/loads/{name}/visits")
    }
