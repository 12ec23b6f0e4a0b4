"""Hash function that maps an id to a bit offset in a visitor bitmap."""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, length, lit, pmod, when

from clicktide.functions.columns import ColumnLike, as_column
from clicktide.functions.times import truncated_div

# Bitmaps can be compared or merged only if they share this size and hash base.
BITMAP_BITS = 1 << 29
HASH_BASE = 61

MAX_ID_LENGTH = len(str(-(2**63)))


def bitmap_offset(id_col: ColumnLike, num_bits: int = BITMAP_BITS) -> Column:
    """Compute the base-61 polynomial hash of a 64-bit id's decimal string, modulo ``num_bits``.

    Digits are extracted by division and positional weights are precomputed modulo ``num_bits``,
    giving a single flat sum that supports codegen and cannot overflow.
    """
    if not 0 < num_bits <= 1 << 52:
        raise ValueError("a bitmap has from 1 to 2**52 bits")
    value = as_column(id_col).cast("bigint")
    weights = [pow(HASH_BASE, position, num_bits) for position in range(MAX_ID_LENGTH)]
    digit_sum = sum(
        F.abs(truncated_div(value, lit(10**position)) % 10) * weight
        for position, weight in enumerate(weights[:-1])
    )

    def lookup_by_length(values: Iterable[int]) -> Column:
        return element_at(
            lit(list(values)).cast("array<bigint>"), length(value.cast("string"))
        )

    sign_term = when(
        value < 0, (ord("-") - ord("0")) * lookup_by_length(weights)
    ).otherwise(0)
    return pmod(
        digit_sum + ord("0") * lookup_by_length(accumulate(weights)) + sign_term,
        lit(num_bits),
    )
