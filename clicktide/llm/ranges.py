"""Range partitioning with explicit boundaries that are stable across task retries.

``repartitionByRange`` does not expose its boundaries and resamples them for each job, so
per-range totals from one job cannot be used as row offsets in another.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_percentile, col, lit, split

from clicktide.functions.columns import search_sorted


def compute_range_boundaries(df: DataFrame, key: str, num_ranges: int) -> list[int]:
    """Return up to ``num_ranges`` lower bounds that split ``df`` roughly evenly by ``key``."""
    fractions = array_literal([i / num_ranges for i in range(num_ranges)], "double")
    min_key, quantiles = df.agg(
        F.min(key), approx_percentile(col(key), fractions, max(1000, 10 * num_ranges))
    ).first()
    return sorted({min_key, *quantiles[1:]}) if quantiles else [0]


def array_literal(values: Sequence[float], sql_type: str = "bigint") -> Column:
    """Build an array literal, sending all values to the JVM in a single call."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{sql_type}>")


def range_index(key: Column, lower_bounds: Sequence[int]) -> Column:
    """Return the index of the last lower bound that is less than or equal to ``key``."""
    return search_sorted(array_literal(lower_bounds), key) - 1
