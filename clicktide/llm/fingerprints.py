"""Order MinHash document fingerprints, computed with built-in expressions and no shuffle.

MinHash ignores k-mer order. Order MinHash (Marcais et al., "Locality-sensitive hashing for the
edit distance", 2019) tags each k-mer with its occurrence number, selects the few with the smallest
hashes, and hashes them in text order. Two fingerprints therefore match only where the texts have
the same k-mers with the same frequency and relative order.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lpad,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_subtract,
    when,
    xxhash64,
)

from clicktide.functions.columns import search_sorted, with_pushdown_barrier, let
from clicktide.llm.corpus import unique_column_name

# A token is a word (split every 24 characters) or a single Thai, Chinese or Japanese character.
UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0e7f\u3040-\u9fff"
TOKEN_PATTERN = (
    rf"[^\x20\x09-\x0D{UNSPACED_SCRIPT_RANGES}]{{1,24}}+|[{UNSPACED_SCRIPT_RANGES}]"
)
# Fast path for text without those scripts: the same tokens with fewer checks per character.
MAYBE_UNSPACED = r"[\u0e00-\u9fff]"
SPACED_TOKEN = r"\S{1,24}+"
# A k-mer is packed into one long: its hash in the high 32 bits, its position in the low 32.
POSITION_MASK = (1 << 32) - 1
# A fingerprint concatenates hex entries, each made of a tuple's slot index and its hash.
SLOT_DIGITS, HASH_DIGITS = 2, 6


@dataclass(frozen=True)
class OrderMinHash:
    """Build fingerprints of ``orders * bins`` tuples, each with up to ``tuple_size`` k-mers.

    A k-mer is ``k`` consecutive words. Each of ``orders`` independent hash functions splits the
    k-mers into ``bins`` bins and selects the smallest hashes per bin. One bin gives the standard
    algorithm; more bins produce more tuples from a single sort.
    """

    k: int = 3
    tuple_size: int = 2
    orders: int = 4
    bins: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.orders, self.bins) < 1:
            raise ValueError("k, tuple_size, orders and bins must be positive")
        if self.orders * self.bins > 16**SLOT_DIGITS:
            raise ValueError(f"a fingerprint holds at most {16**SLOT_DIGITS} tuples")

    def apply(
        self, df: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
    ) -> DataFrame:
        """Fingerprint the full text in ``text_col``, adding or replacing ``output_col``.

        No rows are dropped. Null, empty and blank texts all have the same fingerprint.
        """
        # Run each sort in its own column: inside a lambda, Spark would sort boxed numbers.
        kmers_col = unique_column_name(df, "kmers")
        numbered_col = unique_column_name(df, "numbered")
        rankings = {
            unique_column_name(df, f"ranking{order}"): _rank_kmers(
                F.col(numbered_col), order
            )
            for order in range(self.orders)
        }
        entries = (
            self._entries(F.col(name), order) for order, name in enumerate(rankings)
        )
        return (
            df.withColumn(kmers_col, sort_array(self._kmers(F.col(text_col))))
            .withColumn(numbered_col, _hash_with_occurrence(F.col(kmers_col)))
            .withColumns(rankings)
            .drop(output_col)
            .select(
                "*",
                with_pushdown_barrier(**{output_col: array_join(concat(*entries), "")}),
            )
            .drop(kmers_col, numbered_col, *rankings)
        )

    def _kmers(self, text: Column) -> Column:
        """Return packed k-mers. Windows extend past both ends, so every text has at least one."""

        def build_kmers(words: Column) -> Column:
            def kmer_ending_at(position: Column) -> Column:
                window = (get(words, position - lag) for lag in reversed(range(self.k)))
                return _pack_kmer(xxhash64(lit(self.seed), *window), position)

            last_position = greatest(size(words) + (self.k - 2), lit(0))
            return transform(sequence(lit(0), last_position), kmer_ending_at)

        text = coalesce(text, lit(""))
        general, spaced = (
            regexp_extract_all(text, lit(p), 0) for p in (TOKEN_PATTERN, SPACED_TOKEN)
        )
        return let(
            when(text.rlike(MAYBE_UNSPACED), general).otherwise(spaced), build_kmers
        )

    def _entries(self, ranked: Column, order: int) -> Column:
        """Return the fingerprint entries for one hash function, with null for empty bins."""
        bins, offsets = self.bins, range(self.tuple_size)
        upper_bounds = lit(
            [(-(-(n << 32) // bins) << 32) - 2**63 - 1 for n in range(1, bins + 1)]
        )

        def build_entry(upper_bound: Column, bin_idx: Column) -> Column:
            bin_start = search_sorted(ranked, get(upper_bounds, bin_idx - 1))
            candidates = let(
                bin_start, lambda i: array(*(get(ranked, i + n) for n in offsets))
            )
            selected = F.filter(candidates, lambda kmer: kmer <= upper_bound)
            return let(
                selected,
                lambda kmers: _build_fingerprint_entry(order * bins + bin_idx, kmers),
            )

        return transform(upper_bounds, build_entry)


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples in two fingerprints, from 0 to 1 (equal texts)."""
    entry_pattern = lit(f".{{{SLOT_DIGITS + HASH_DIGITS}}}")
    slot_pattern = lit(f"(.{{{SLOT_DIGITS}}}).{{{HASH_DIGITS}}}")
    matches = array_intersect(
        *(regexp_extract_all(col, entry_pattern, 0) for col in (left, right))
    )
    filled_slots = array_distinct(
        regexp_extract_all(concat(left, right), slot_pattern, 1)
    )
    return array_size(matches) / array_size(filled_slots)


def _unpack_hash(kmer: Column) -> Column:
    return shiftright(kmer, 32)


def _pack_kmer(kmer_hash: Column, position: Column) -> Column:
    return kmer_hash.bitwiseAND(~POSITION_MASK).bitwiseOR(position)


def _rehash_kmer(kmer: Column, salt: Column) -> Column:
    return _pack_kmer(
        xxhash64(_unpack_hash(kmer), salt), kmer.bitwiseAND(POSITION_MASK)
    )


def _hash_with_occurrence(kmers: Column) -> Column:
    """Hash each k-mer in a sorted array together with its 1-based occurrence number."""

    def hash_occurrence(kmer: Column, idx: Column) -> Column:
        is_repeat = _unpack_hash(get(kmers, idx - 1)) == _unpack_hash(kmer)
        first_idx = search_sorted(
            kmers, try_subtract(kmer.bitwiseAND(~POSITION_MASK), lit(1))
        )
        return _rehash_kmer(kmer, when(is_repeat, idx - first_idx + 1).otherwise(1))

    return transform(kmers, hash_occurrence)


def _rank_kmers(kmers: Column, order: int) -> Column:
    return sort_array(transform(kmers, lambda kmer: _rehash_kmer(kmer, lit(order))))


def _build_fingerprint_entry(slot: Column, kmers: Column) -> Column:
    """Hex-encode the slot and the hash of ``kmers`` in text order; null if ``kmers`` is empty."""
    positioned_kmers = transform(
        kmers,
        lambda kmer: struct(
            kmer.bitwiseAND(POSITION_MASK), _unpack_hash(kmer).alias("kmer")
        ),
    )
    tuple_hash = xxhash64(sort_array(positioned_kmers)["kmer"]).bitwiseAND(
        16**HASH_DIGITS - 1
    )
    entry_hex = F.hex(slot.cast("long") * 16**HASH_DIGITS + tuple_hash)
    return when(size(kmers) > 0, lpad(entry_hex, SLOT_DIGITS + HASH_DIGITS, "0"))
