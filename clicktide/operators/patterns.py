"""Sequence pattern matching over each key's events, such as "view, then cart, then buy".

Every event that satisfies the first step starts a match *attempt*. A strict step must match the
key's next event, or the attempt is dropped. A relaxed step matches the first later event that
satisfies it. Attempts may overlap and share events. Each step is a single lookahead on a
``Timeline``, so a whole pattern costs one shuffle and one sort.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from clicktide.operators.timeline import EVENT_ORDER, Timeline


@dataclass(frozen=True)
class Step:
    """A pattern step that matches ``times`` events satisfying ``condition``.

    ``strict`` requires the first event to immediately follow the previous step. ``consecutive``
    requires the step's own events to be contiguous.
    """

    name: str
    condition: Column
    strict: bool = False
    times: int = 1
    consecutive: bool = False

    def events(self) -> Column:
        """Return the array of events matched by this step in a ``match_pattern`` row."""
        return col(self.name) if self.times > 1 else array_compact(array(self.name))


@dataclass(frozen=True)
class Pattern:
    """An ordered sequence of steps, with an optional time limit measured from the first event."""

    steps: tuple[Step, ...]
    within_s: int | None = None

    def __post_init__(self) -> None:
        if not self.steps or any(step.times < 1 for step in self.steps):
            raise ValueError(
                "a pattern needs a step, and every step at least one event"
            )
        if len({step.name for step in self.steps}) < len(self.steps):
            raise ValueError("the steps of a pattern need different names")
        if self.within_s is not None and self.within_s < 1:
            raise ValueError("a pattern's time limit is at least one second")

    @classmethod
    def begin(
        cls, name: str, condition: Column, times: int = 1, consecutive: bool = False
    ) -> Pattern:
        """Create a pattern with a single step."""
        return cls((Step(name, condition, False, times, consecutive),))

    @classmethod
    def from_json(cls, steps_json: str, within_s: int) -> Pattern:
        """Parse a pattern from a JSON list of ``Step`` fields, with each condition in "where"."""
        parsed_steps = [
            (expr(step.pop("where")), step) for step in json.loads(steps_json)
        ]
        return cls(
            tuple(Step(condition=where, **step) for where, step in parsed_steps),
            within_s,
        )

    def next(
        self, name: str, condition: Column, times: int = 1, consecutive: bool = False
    ) -> Pattern:
        """Add a step with strict contiguity."""
        return replace(
            self, steps=(*self.steps, Step(name, condition, True, times, consecutive))
        )

    def followed_by(
        self, name: str, condition: Column, times: int = 1, consecutive: bool = False
    ) -> Pattern:
        """Add a step with relaxed contiguity."""
        return replace(
            self, steps=(*self.steps, Step(name, condition, False, times, consecutive))
        )

    def within(self, seconds: int) -> Pattern:
        """Match only events less than ``seconds`` after the attempt's first event."""
        return replace(self, within_s=seconds)


def match_pattern(
    events: DataFrame, keys: Sequence[str], pattern: Pattern, fields: Sequence[str] = ()
) -> DataFrame:
    """Return one row per attempt that completed, timed out or reached the end of the input.

    Besides ``keys`` there is a column per step: a struct of the event's ``epoch_s``, ``seq`` and
    ``fields`` (null if unmatched), or an array of those for a repeated step. ``complete`` separates
    matches from timeouts. ``decided_s`` is the last second whose events affect the outcome.
    """
    steps_by_flag = {f"_step{index}": step for index, step in enumerate(pattern.steps)}
    flagged_events = events.select(
        *dict.fromkeys([*keys, *EVENT_ORDER, *fields]),
        *(
            step.condition.eqNullSafe(True).alias(flag)
            for flag, step in steps_by_flag.items()
        ),
    )
    expanded_steps = [
        (col(flag), step.consecutive if repetition else step.strict)
        for flag, step in steps_by_flag.items()
        for repetition in range(step.times)
    ]
    event = struct(*EVENT_ORDER, *fields)

    # Process steps in reverse. "_rest" is a nested struct of the events an attempt would consume
    # after this row. If a strict step consumes a non-matching event, the attempt is dropped.
    timeline = Timeline.of(flagged_events, keys)
    rest_fields = []
    for condition, strict in reversed(expanded_steps[1:]):
        candidate = struct(
            event.alias("event"), condition.alias("accepted"), *rest_fields
        )
        timeline = timeline.following(
            _rest=candidate if strict else when(condition, candidate)
        )
        rest_fields = [col("_rest")]

    deadline_s = None if pattern.within_s is None else col("epoch_s") + pattern.within_s
    matched_events = [event]
    is_valid = expanded_steps[0][0]
    lookahead = col("_rest")
    for _ in expanded_steps[1:]:
        within_limit = (
            lookahead.isNotNull()
            if deadline_s is None
            else lookahead.event.epoch_s < deadline_s
        )
        matched_events.append(when(within_limit, lookahead.event))
        is_valid &= when(within_limit, lookahead.accepted).otherwise(True)
        lookahead = lookahead["_rest"]

    last_event = matched_events[-1]
    decided_s = (
        last_event.epoch_s
        if deadline_s is None
        else coalesce(last_event.epoch_s, deadline_s - 1)
    )
    return timeline.rows.where(is_valid).select(
        *keys,
        *_step_columns(pattern, matched_events),
        last_event.isNotNull().alias("complete"),
        decided_s.alias("decided_s"),
    )


def explode_matched_events(attempts: DataFrame, pattern: Pattern) -> DataFrame:
    """Explode complete matches to one row per event: ``first_seq, nth, step`` and its fields."""
    step_names = lit([step.name for step in pattern.steps for _ in range(step.times)])
    matched_events = concat(*(step.events() for step in pattern.steps))
    events = attempts.where("complete").select(
        matched_events[0].seq.alias("first_seq"),
        posexplode(matched_events).alias("position", "event"),
    )
    nth = (col("position") + 1).cast("bigint").alias("nth")
    return events.select(
        "first_seq", nth, step_names[col("position")].alias("step"), "event.*"
    )


def _step_columns(pattern: Pattern, matched_events: list[Column]) -> list[Column]:
    remaining = iter(matched_events)
    columns = []
    for step in pattern.steps:
        step_events = [next(remaining) for _ in range(step.times)]
        value = (
            step_events[0] if step.times == 1 else array_compact(array(*step_events))
        )
        columns.append(value.alias(step.name))
    return columns
