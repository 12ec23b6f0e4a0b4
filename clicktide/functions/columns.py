"""General helpers for building columns and join conditions."""

import operator
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    transform,
    when,
)

ColumnLike = Column | str


def as_column(col: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this is pushed down to Parquet."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in col_names))


def null_to_zero(col: ColumnLike) -> Column:
    """Replace nulls with 0."""
    return coalesce(col, lit(0))


def row_index_in_partition() -> Column:
    """Return the zero-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def with_pushdown_barrier(**columns: Column) -> Column:
    """Project expensive columns so that a downstream filter does not recompute them.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    parse a line once per filtered field. It cannot push such a filter below a generator.
    """
    return inline(array(struct(*(col.alias(name) for name, col in columns.items()))))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a nested lambda uses it."""
    return transform(array(value), lambda x: body(x))[0]


def search_sorted(sorted_array: Column, target: Column) -> Column:
    """Count the elements of a sorted array that are at most ``target``, using binary search."""

    def search_step(acc: Column, bit: Column) -> Column:
        candidate = acc + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) <= target, candidate).otherwise(
            acc
        )

    highest_bit = log2(size(sorted_array) + 1).cast("int")
    return aggregate(sequence(highest_bit, lit(0)), lit(0), search_step)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )
