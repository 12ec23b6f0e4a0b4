import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from clicktide.operators.timeline import LAZY_SCANS, Timeline, split_heavy_keys
from tests.support import collect_sorted_rows

SCHEMA = "key string, epoch_s bigint, seq bigint, value bigint"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 10 + [None] * 5 + ["", "é", "z"]
    return [
        (
            rng.choice(keys),
            rng.randrange(-5, 5),
            seq,
            rng.choice([None] * 30 + [-4, 0, 3, 9]),
        )
        for seq in rng.sample(range(-500, 500), 600)
    ]


@pytest.mark.parametrize("keys", [["key"], []], ids=["keyed", "one_sequence"])
def test_scans_match_reference_implementation_across_slices(spark, sliced, rows, keys):
    value_col = col("value")
    timeline = (
        Timeline.of(spark.createDataFrame(rows, SCHEMA).cache(), keys)
        .previous(previous=value_col)
        .following(following=value_col)
        .earliest(earliest=value_col)
        .max_before(highest=value_col)
        .sum_before(total=value_col)
        .numbered("nth")
    )

    expected = []
    for row in rows:
        partition_rows = sorted(
            other[1:] for other in rows if not keys or other[0] == row[0]
        )
        index = partition_rows.index(row[1:])
        preceding = [value for *_, value in partition_rows[:index] if value is not None]
        following = [
            value for *_, value in partition_rows[index + 1 :] if value is not None
        ]
        first_values = [
            next(iter(values), None)
            for values in (preceding[::-1], following, preceding)
        ]
        expected.append(
            (
                *row,
                *first_values,
                max(preceding, default=None),
                sum(preceding),
                index + 1,
            )
        )
    assert Counter(collect_sorted_rows(timeline.rows)) == Counter(expected)


@pytest.mark.parametrize("scans", [1, LAZY_SCANS, LAZY_SCANS + 3])
def test_hot_key_does_not_trigger_extra_source_reads(spark, scans):
    num_rows = 60_000
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    events_df = spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, -1, id) key", "id epoch_s", "id seq"
    )
    timeline = Timeline.of(
        events_df.mapInArrow(count_rows_read, events_df.schema), ["key"]
    ).numbered("nth")
    for _ in range(scans - 1):
        timeline = timeline.previous(nth=col("nth"))
    assert timeline.rows.agg(F.max("nth")).collect()[0][0] == num_rows // 3 - (
        scans - 1
    )
    assert rows_read.value == 2 * num_rows


@pytest.mark.parametrize("partitions", [1, 8, 100])
def test_hot_key_with_identical_timestamps_is_split(spark, partitions):
    key_col = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    ids_df = spark.range(120_000, numPartitions=partitions)
    events_df = ids_df.select(key_col.alias("key"), lit(0).alias("epoch_s"), "id")
    split_df = split_heavy_keys(events_df, ["key"], ["epoch_s", "id"], "part")
    max_part_size = (
        split_df.groupBy("key", "part").count().agg(F.max("count")).first()[0]
    )
    assert max_part_size < 120_000 / 16


def test_plan_has_one_shuffle_and_no_join_without_hot_keys(spark, capsys):
    events_df = spark.range(50_000).selectExpr(
        "id % 5000 AS key", "id AS epoch_s", "id AS seq"
    )
    Timeline.of(events_df, ["key"]).numbered("nth").max_before(
        last=col("nth")
    ).rows.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1
    assert "Join" not in plan
