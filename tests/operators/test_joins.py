import random

import pytest

from clicktide.operators.joins import first_per_key, interval_join, enable_skew_join
from clicktide.session import settings
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("before_s, after_s", [(3, 5), (0, 0), (-2, 7)])
def test_interval_join_matches_brute_force(spark, before_s, after_s):
    rng = random.Random(1)
    left_rows, right_rows = (
        [
            (rng.choice(["hot", "hot", "cold", None]), rng.randrange(-60, 60))
            for _ in range(150)
        ]
        for _ in range(2)
    )
    input_dfs = (
        spark.createDataFrame(left_rows, "key string, left_s bigint"),
        spark.createDataFrame(right_rows, "key string, right_s bigint"),
    )
    joined_df = interval_join(
        *input_dfs, "key", ("left_s", "right_s"), before_s, after_s
    )
    assert collect_sorted_rows(joined_df) == sorted(
        (left_key, left_s, right_s)
        for left_key, left_s in left_rows
        for right_key, right_s in right_rows
        if left_key
        and left_key == right_key
        and -before_s <= right_s - left_s <= after_s
    )


def test_first_per_key_keeps_earliest_row_intact(spark):
    rows = [
        ("a", 5, 1, "late"),
        ("a", 4, 3, "second"),
        ("a", 4, 2, None),
        (None, 0, 4, "x"),
    ]
    df = spark.createDataFrame(
        rows, "key string, epoch_s bigint, seq bigint, note string"
    )
    assert collect_sorted_rows(first_per_key(df, ["key"])) == [
        (None, 0, 4, "x"),
        ("a", 4, 2, None),
    ]


def test_enable_skew_join_lets_aqe_split_hot_key_joined_to_aggregate(spark, capsys):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = skewed_df.join(
            enable_skew_join(skewed_df.groupBy("key").count()), "key"
        )
        assert len(joined_df.collect()) == 60_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
