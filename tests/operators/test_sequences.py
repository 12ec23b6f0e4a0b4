from pyspark.sql.functions import lit

from clicktide.operators.sequences import compute_funnel
from tests.support import collect_sorted_rows


def test_each_event_advances_at_most_one_funnel_stage(spark):
    visits = {1: ["a"], 2: ["a", "b"], 3: [None, "a", "a", "a"]}
    rows = [(key, 0, seq, via) for key in visits for seq, via in enumerate(visits[key])]
    events_df = spark.createDataFrame(
        rows, "key int, epoch_s bigint, seq bigint, via string"
    )
    stages = dict.fromkeys(["once", "twice", "thrice"], lit(True))
    assert collect_sorted_rows(
        compute_funnel(events_df, ["key"], stages, by=["via"])
    ) == [(None, 1, 1, 1), ("a", 2, 1, 0)]
