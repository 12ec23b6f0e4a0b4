"""Apply user-defined Python functions to the rows of each key and window.

A ``WholeWindowFunction`` receives all raw rows at once, so its window must fit in one task. A
``MergeableFunction`` defines how to merge partial aggregates, so it scales to any window size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktide.operators.timeline import split_heavy_keys
from clicktide.operators.windows import Windows, count_per_window
from clicktide.session import materialize, get_shuffle_partitions

TableFunction = Callable[[pa.Table], Mapping[str, object]]


@dataclass(frozen=True)
class WholeWindowFunction:
    """A function that is called exactly once per key and window, regardless of row count.

    ``function`` receives an Arrow table of ``columns``, sorted by those columns, and returns
    the fields declared in ``schema``.
    """

    columns: Sequence[str]
    function: TableFunction
    schema: str

    def apply(
        self, events: DataFrame, windows: Windows, keys: Sequence[str]
    ) -> DataFrame:
        """Return one row per window and key: ``window_end, keys`` and the function's fields."""
        return self.apply_to_spans(self.spans(events, windows, keys), windows, keys)

    def spans(
        self, events: DataFrame, windows: Windows, keys: Sequence[str]
    ) -> DataFrame:
        """Select each event's keys, input columns and window range (``first_end, last_end``)."""
        bounds = windows.first_end().alias("first_end"), windows.last_end().alias(
            "last_end"
        )
        return events.select(*keys, struct(*self.columns).alias("_row"), *bounds)

    def apply_to_spans(
        self, spans: DataFrame, windows: Windows, keys: Sequence[str]
    ) -> DataFrame:
        """Apply the function per window and key to rows already prepared by ``spans``."""
        function = self.function
        sort_keys = [(name, "ascending") for name in self.columns]

        def apply_sorted(table: pa.Table) -> Mapping[str, object]:
            return function(
                pa.Table.from_struct_array(table["_row"]).sort_by(sort_keys)
            )

        exploded = spans.select(windows.each_end(), *keys, "_row")
        return _apply_per_group(
            exploded, ["window_end", *keys], apply_sorted, self.schema
        )


@dataclass(frozen=True)
class MergeableFunction:
    """A function whose partial aggregates can be merged into the result for a whole window.

    ``summarize`` receives an Arrow table of distinct values of ``columns``, with their row counts
    in ``cnt``, and returns the fields declared in ``summary_schema``. A window may be split into
    any number of slices with disjoint values. The aggregates in ``merge`` must produce the same
    result regardless of how the window was split.
    """

    columns: Sequence[str]
    summarize: TableFunction
    summary_schema: str
    merge: Mapping[str, Column]

    def apply(
        self, events: DataFrame, windows: Windows, keys: Sequence[str]
    ) -> DataFrame:
        """Return one row per window and key: ``window_end, keys`` and the merged columns."""
        group_cols = ["window_end", *keys]
        value_counts = materialize(
            count_per_window(events, windows, [*keys, *self.columns])
        )
        sliced = split_heavy_keys(value_counts, group_cols, self.columns, "_part")
        summaries = _apply_per_group(
            sliced, [*group_cols, "_part"], self.summarize, self.summary_schema
        )
        merge_exprs = (expr.alias(name) for name, expr in self.merge.items())
        return summaries.groupBy(*group_cols).agg(*merge_exprs)


def _apply_per_group(
    df: DataFrame, group_cols: Sequence[str], function: TableFunction, result_ddl: str
) -> DataFrame:
    """Apply ``function`` to each group's non-key columns; return ``group_cols`` and its result."""
    schema = StructType(
        [*df.select(*group_cols).schema, *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def apply_to_group(table: pa.Table) -> pa.Table:
        group_key = {name: table[name][0].as_py() for name in group_cols}
        return pa.Table.from_pylist(
            [group_key | function(table.drop_columns(group_cols))], arrow_schema
        )

    # Set the partition count explicitly, as Spark would size tasks by bytes, not by Python calls.
    repartitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *group_cols)
    return repartitioned.groupBy(*group_cols).applyInArrow(apply_to_group, schema)
