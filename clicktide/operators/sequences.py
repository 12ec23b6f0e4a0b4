"""Sessionization, transitions and funnel analysis over each key's ordered events."""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from clicktide.operators.ranking import top_n
from clicktide.operators.timeline import EVENT_ORDER, Timeline
from clicktide.session import materialize


def with_session_start(events: DataFrame, keys: Sequence[str], gap_s: int) -> DataFrame:
    """Add the session start time ``start_s``. Inactivity longer than ``gap_s`` ends a session."""
    epoch_s = col("epoch_s")
    is_new_session = col("_previous_s").isNull() | (
        epoch_s - col("_previous_s") > gap_s
    )
    return (
        Timeline.of(events, keys)
        .max_before(_previous_s=epoch_s)
        .max_before(start_s=when(is_new_session, epoch_s))
        .rows.withColumn(
            "start_s", when(is_new_session, epoch_s).otherwise(col("start_s"))
        )
        .drop("_previous_s")
    )


def find_transitions(
    events: DataFrame, keys: Sequence[str], column: str, max_gap_s: int
) -> DataFrame:
    """Return consecutive events at most ``max_gap_s`` apart as ``keys, source, target, gap_s``.

    ``source`` and ``target`` are their values of ``column``; events where it is null are skipped.
    """
    non_null_events = events.select(*keys, *EVENT_ORDER, column).where(
        col(column).isNotNull()
    )
    return (
        Timeline.of(non_null_events, keys)
        .previous(source=col(column), _previous_s=col("epoch_s"))
        .rows.select(
            *keys,
            "source",
            col(column).alias("target"),
            (col("epoch_s") - col("_previous_s")).alias("gap_s"),
        )
        .where(col("gap_s") <= max_gap_s)
    )


def compute_funnel(
    events: DataFrame,
    keys: Sequence[str],
    stages: Mapping[str, Column],
    by: Sequence[str],
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Count the keys that completed each stage in order, as ``by`` plus one column per stage.

    A key completes a stage when a matching event follows one that completed the previous stage.
    Each key is attributed to the ``by`` values of its funnel entry event.
    """
    (first_stage, entry_condition), *later_stages = stages.items()
    columns = list(dict.fromkeys([*keys, *by, *order]))
    # Entries are usually most of the events, and only each key's first one is needed.
    entries = top_n(
        events.where(entry_condition).select(*columns), keys, order, 1
    ).drop("rnk")
    stage_events = events.select(
        *columns, *(condition.alias(name) for name, condition in later_stages)
    )
    stage_events = stage_events.where(
        reduce(operator.or_, (col(name) for name, _ in later_stages), lit(False))
    )
    funnel_events = entries.withColumn(first_stage, lit(True)).unionByName(
        stage_events.withColumn(first_stage, lit(False)), allowMissingColumns=True
    )

    # If an entry also matches a later stage, its entry row sorts last so it cannot follow itself.
    timeline = Timeline.of(materialize(funnel_events), keys, [*order, first_stage])
    cohort = struct(*by)
    first_completions = {}
    for name in stages:
        prior_completion = col(f"_{name}")
        timeline = timeline.earliest(**{f"_{name}": when(col(name), cohort)})
        first_completions[name] = when(col(name) & prior_completion.isNull(), cohort)
        cohort = prior_completion

    entry_cohort = coalesce(*first_completions.values())
    return (
        timeline.rows.where(entry_cohort.isNotNull())
        .groupBy(*(entry_cohort[name].alias(name) for name in by))
        .agg(
            *(
                count(completion).alias(name)
                for name, completion in first_completions.items()
            )
        )
    )
