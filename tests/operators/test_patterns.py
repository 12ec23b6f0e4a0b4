import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from clicktide.operators.bursts import find_bursts
from clicktide.operators.patterns import Pattern, Step, match_pattern
from clicktide.plans.logins import is_failed_login
from clicktide.sources.tables import LOGIN_EVENTS
from tests.support import collect_sorted_rows, write_table

SCHEMA = "key int, epoch_s bigint, seq bigint, kind string"

# Each step is (accepted event kinds, strict contiguity, repeat count, consecutive repeats).
PATTERNS = {
    "single": [("a", False, 1, False)],
    "three_in_a_row": [("a", False, 3, True)],
    "strict_then_relaxed": [
        ("a", False, 1, False),
        ("ab", True, 1, False),
        ("c", False, 1, False),
    ],
    "mixed_repeats": [
        ("b", False, 1, False),
        ("a", True, 2, False),
        ("bc", False, 2, True),
    ],
}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    kinds = ["a", "a", "a", "b", "b", "c", None]
    return sorted(
        (rng.choice([1, 1, 1, 2, 3]), rng.randrange(200), seq, rng.choice(kinds))
        for seq in range(500)
    )


@pytest.fixture(scope="module")
def events(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).cache()


def try_match_pattern(first_event, later_events, expanded_steps):
    """Return the events of a full or partial match, or None if a strict step fails."""
    matched_events = [first_event]
    for event in later_events:
        if len(matched_events) == len(expanded_steps):
            break
        kinds, strict = expanded_steps[len(matched_events)]
        if event[3] in kinds:
            matched_events.append(event)
        elif strict:
            return None
    return matched_events


@pytest.mark.parametrize(
    "name, within_s", [*((name, 6) for name in PATTERNS), ("strict_then_relaxed", None)]
)
def test_matches_and_timeouts_equal_brute_force(sliced, events, rows, name, within_s):
    step_specs = PATTERNS[name]
    steps = [
        Step(f"step{index}", col("kind").isin(*kinds), *options)
        for index, (kinds, *options) in enumerate(step_specs)
    ]
    expanded_steps = [
        (set(kinds), consecutive if repeat else strict)
        for kinds, strict, times, consecutive in step_specs
        for repeat in range(times)
    ]
    expected = Counter()
    for index, first_event in enumerate(rows):
        deadline_s = first_event[1] + (within_s or 10**6)
        later_events = [
            event
            for event in rows[index + 1 :]
            if event[0] == first_event[0] and event[1] < deadline_s
        ]
        if first_event[3] in expanded_steps[0][0] and (
            matched_events := try_match_pattern(
                first_event, later_events, expanded_steps
            )
        ):
            expected[
                tuple(event[2] for event in matched_events),
                len(matched_events) == len(expanded_steps),
            ] += 1

    actual = Counter()
    for row in match_pattern(
        events, ["key"], Pattern(tuple(steps), within_s)
    ).collect():
        matched_events = [
            event
            for step in steps
            for event in (row[step.name] if step.times > 1 else [row[step.name]])
        ]
        actual[tuple(event.seq for event in matched_events if event), row.complete] += 1
    assert actual == expected


def test_matched_steps_include_requested_fields(spark):
    events_df = spark.createDataFrame(
        [(1, 0, 1, "a"), (1, 1, 2, "x"), (1, 9, 3, "y")], SCHEMA
    )
    pattern = (
        Pattern.begin("start", col("kind") == "a").next("then", lit(True)).within(5)
    )
    matches_df = match_pattern(events_df, ["key"], pattern, ["kind"])
    assert collect_sorted_rows(matches_df, "then.kind", "decided_s") == [("x", 1)]


def test_invalid_patterns_raise_value_error(spark):
    base_pattern = Pattern.begin("a", lit(True))
    for build_pattern in (
        lambda: base_pattern.next("a", lit(True)),
        lambda: base_pattern.within(0),
        lambda: Pattern(()),
    ):
        with pytest.raises(ValueError):
            build_pattern()


@pytest.mark.parametrize("horizon_s", [0, 3])
def test_bursts_match_reference_implementation(sliced, events, rows, horizon_s):
    expected = []
    open_burst = None
    for key, epoch_s, _, kind in rows:
        if open_burst and (open_burst[0] != key or epoch_s > open_burst[1] + horizon_s):
            open_burst = None
        if kind is None and open_burst:
            expected.pop()
            open_burst = None
        elif kind is not None:
            if not open_burst:
                expected.append(open_burst := [key, epoch_s, epoch_s, 0])
            open_burst[2:] = epoch_s, open_burst[3] + 1
    bursts_df = find_bursts(events, ["key"], col("kind") != "", horizon_s)
    assert collect_sorted_rows(bursts_df) == sorted(map(tuple, expected))


@pytest.mark.parametrize("horizon_s, share", [(2, 1.0), (2, 0.8), (600, 0.05)])
def test_multi_day_failure_run_is_partitioned_by_time_block(
    spark, tmp_path, capsys, horizon_s, share
):
    rng = random.Random(horizon_s)
    timestamps = [
        epoch_s for epoch_s in range(-50_000, 150_000) if rng.random() < share
    ]
    expected = []
    for epoch_s in timestamps:
        if not expected or epoch_s > expected[-1][1] + horizon_s:
            expected.append([1, epoch_s, epoch_s, 0])
        expected[-1][2:] = epoch_s, expected[-1][3] + 1
    tables = write_table(
        tmp_path, LOGIN_EVENTS, [(1, "ip", "fail", epoch_s) for epoch_s in timestamps]
    )
    bursts_df = find_bursts(
        LOGIN_EVENTS.read(spark, tables), ["user_id"], is_failed_login(), horizon_s
    )
    assert collect_sorted_rows(bursts_df) == list(map(tuple, expected))
    bursts_df.explain()
    assert re.search(
        r"hashpartitioning\([^)]*(block|_groupingexpression)", capsys.readouterr().out
    )
