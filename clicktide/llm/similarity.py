"""Cluster texts by Jaccard similarity, using MinHash LSH keys to find candidates.

A *unit* is a document or a paragraph. Two units that share an LSH table key end up in one group if
their full shingle sets are similar, but a bucket is never expanded into all of its pairs:

1. Deduplicate units with identical sets, keeping one representative.
2. Compare each unit with a few high-degree neighbours (units that share a bucket with it). This
   connects nearly every near-duplicate cluster, regardless of its size.
3. If a unit still has a few neighbours in other groups, compare it with each of them.
4. If it has many, as when unrelated texts quote the same passage, re-bucket it by its rarest
   shingles (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008) and
   prune candidates with bitmaps (Sandes et al., "Bitmap Filter", 2020). Neither filter drops a
   similar pair. A few representatives per bucket merge the cluster fragments left by step 2. Only
   units still outside a cluster are then paired with its other members, subject to a size filter.

One edge is enough to merge two groups, so their remaining pairs are compared only if the
top-ranked candidates fail.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from clicktide.llm.batches import Ragged, map_batches
from clicktide.llm.words import GOLDEN_GAMMA, mix64, shingle_sets, split_words
from clicktide.operators.graphs import find_component_roots
from clicktide.operators.joins import broadcast_if_small
from clicktide.operators.ranking import top_n
from clicktide.session import materialize, materialize_narrow, temporary_folder

SKETCH_SCHEMA = "n_shingles bigint, digest binary, bands array<bigint>"
CENTRES_PER_UNIT = 3
# Units with more cross-group neighbours than this use step 4 instead of step 3. Both are exact.
FEW_STRANGERS = 16
REPRESENTATIVES = 8
# Sets in the same size bucket differ in size by less than this factor.
SIZE_BUCKET_RATIO = 1.05
INITIAL_ATTEMPTS = 8
BITMAP_WORDS = 32
# Enough for most trees to reach their root and confirm convergence in a single materialization.
POINTER_JUMPS_PER_PASS = 3
LINKS_PER_TASK = 500_000


@dataclass(frozen=True)
class Similarity:
    """A Jaccard threshold of ``percent`` over shingles of ``shingle_words`` words."""

    shingle_words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> Ragged:
        """Return the shingle set of each text."""
        return shingle_sets(split_words(texts).hashes, self.shingle_words)

    def reached(self, overlap: Column | np.ndarray, total_size: Column | np.ndarray):
        """Check whether two sets meet the threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def bands_needed(self, hashes_per_band: int, miss_rate: float) -> int:
        """Return the fewest bands with a false negative rate <= ``miss_rate`` at the threshold."""
        if miss_rate <= 0:
            raise ValueError("miss_rate must be above 0")
        band_miss_rate = 1 - (self.percent / 100) ** hashes_per_band
        return next(
            n_bands for n_bands in count(1) if band_miss_rate**n_bands <= miss_rate
        )


def compute_sketches(
    sets: Ragged, n_bands: int, hashes_per_band: int, seed: int
) -> list:
    """Compute the ``SKETCH_SCHEMA`` columns per set: size, 128-bit digest and one key per band."""
    n_rows = len(sets.offsets) - 1
    multipliers = np.random.RandomState(seed).randint(
        0, 1 << 32, (n_bands, hashes_per_band), np.uint32
    )
    # Shingles are already hashed, so an odd multiplier is enough for a new random permutation.
    hashes32 = (sets.values >> 32).astype(np.uint32)
    keys = np.empty((n_rows, n_bands), np.uint64)
    for band in range(n_bands):
        key = np.full(n_rows, band + 1, np.uint64) * GOLDEN_GAMMA
        for multiplier in multipliers[band] | 1:
            key = mix64(
                key + Ragged(hashes32 * multiplier, sets.offsets).reduce(np.minimum)
            )
        keys[:, band] = key
    digest_halves = [
        sets.reduce(np.add),
        Ragged(mix64(sets.values), sets.offsets).reduce(np.add),
    ]
    return [
        sets.sizes,
        Ragged(
            np.column_stack(digest_halves).ravel(), 2 * np.arange(n_rows + 1)
        ).to_binary(),
        Ragged(keys.view(np.int64).ravel(), n_bands * np.arange(n_rows + 1)).to_lists(),
    ]


def find_similar_groups(
    sketches: DataFrame,
    build_lsh_keys: Callable[[DataFrame], DataFrame],
    with_texts: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
) -> DataFrame:
    """Add a ``group`` column that identifies each cluster by one of its units.

    ``sketches`` holds materialized rows of ``unit`` and the ``SKETCH_SCHEMA`` columns.
    ``build_lsh_keys`` maps ``unit, n_shingles, bands`` rows to ``unit, n_shingles, key`` rows.
    ``with_texts`` adds ``text`` to materialized rows that have a ``unit``. A unit without
    shingles forms a singleton group.
    """
    # Empty sets do not count as duplicates, so give each one a unique digest.
    unique_digest = col("unit").cast("string").cast("binary")
    sketches = sketches.withColumn(
        "digest", when(col("n_shingles") > 0, col("digest")).otherwise(unique_digest)
    )
    with temporary_folder(sketches.sparkSession) as temp_dir:
        search = _Search(temp_dir, with_texts, similarity)
        digest_counts = sketches.groupBy("digest").agg(
            F.min("unit").alias("first"), F.count("*").alias("n")
        )
        duplicate_digests = search.lookup(digest_counts.where("n > 1").drop("n"))
        duplicates = materialize_narrow(
            sketches.join(duplicate_digests, "digest")
            .where("unit != first")
            .groupBy("unit")
            .agg(F.min("first").alias("first"))
        )
        duplicates = broadcast_if_small(duplicates)
        deduplicated = sketches.where("n_shingles > 0").join(
            duplicates, "unit", "left_anti"
        )
        members = search.members(
            build_lsh_keys(deduplicated.select("unit", "n_shingles", "bands"))
        )
        groups = materialize(search.groups(members).toDF("first", "group"))
    canonical_unit = coalesce("first", "unit")
    grouped = sketches.join(duplicates, "unit", "left").withColumn(
        "first", canonical_unit
    )
    grouped = grouped.join(broadcast_if_small(groups), "first", "left")
    return grouped.withColumn("group", coalesce("group", "first")).drop("first")


def _size_bucket(size: Column) -> Column:
    return floor(log(SIZE_BUCKET_RATIO, size))


def _relabel_with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each ``label`` in ``rows`` with its ``root``, if it has one."""
    joined = rows.join(broadcast_if_small(roots), "label", "left")
    return joined.withColumn("label", coalesce("root", "label")).select(*rows.columns)


def _contract_local_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each non-root ``label`` to the smallest label in its partition-local component."""
    edge_batches = [
        np.column_stack([column.to_numpy() for column in batch.columns])
        for batch in batches
    ]
    if not edge_batches:
        return
    labels, edges = np.unique(np.concatenate(edge_batches), return_inverse=True)
    edges = edges.reshape(-1, 2)
    root = np.arange(len(labels))
    while len(edges):
        np.minimum.at(root, edges.max(axis=1), edges.min(axis=1))
        while (root != root[root]).any():
            root = root[root]
        edges = root[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    is_non_root = labels != labels[root]
    yield pa.record_batch(
        [labels[is_non_root], labels[root][is_non_root]], ["label", "root"]
    )


class _Search:
    """Runs steps 2 to 4, materializing intermediate tables in ``temp_dir``."""

    def __init__(
        self,
        temp_dir: str,
        with_texts: Callable[[DataFrame], DataFrame],
        similarity: Similarity,
    ) -> None:
        self.paths = (f"{temp_dir}/{index}" for index in count())
        self.with_texts = with_texts
        self.similarity = similarity

    def store(self, rows: DataFrame) -> DataFrame:
        return materialize_narrow(rows, next(self.paths))

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Materialize a narrow lookup table, broadcasting it if small to avoid a shuffle."""
        return broadcast_if_small(self.store(rows))

    def _shared(self, keys: DataFrame) -> DataFrame:
        """Keep ``unit, key`` rows with a shared key, adding the key's ``size`` and ``bucket``.

        Keys with the same set of units map to the same bucket. The result is partitioned by unit.
        """
        buckets = keys.groupBy("key").agg(
            F.count("*").alias("size"), bit_xor(xxhash64("unit")).alias("bucket")
        )
        return keys.join(self.store(buckets.where("size > 1")), "key").repartition(
            "unit"
        )

    def members(self, keys: DataFrame) -> DataFrame:
        """Return ``bucket, unit, n_shingles, tables, mates`` for buckets of two or more units.

        Near-duplicates collide in most LSH tables, so ``tables`` counts the tables a bucket
        represents. ``mates`` is the unit's neighbour count summed over all tables.
        """
        memberships = (
            self._shared(keys)
            .groupBy("unit", "n_shingles", "bucket")
            .agg(F.count("*").alias("tables"), F.sum(col("size") - 1).alias("mates"))
        )
        return self.store(
            memberships.withColumn(
                "mates", F.sum("mates").over(Window.partitionBy("unit"))
            )
        )

    def groups(self, members: DataFrame) -> DataFrame:
        """Return (unit, group) pairs. Units that are their own group's root may be omitted."""
        trees = self._trees(members)
        entries = members.join(broadcast_if_small(trees), "unit", "left").select(
            "bucket",
            "unit",
            "n_shingles",
            coalesce("tried", array()).alias("tried"),
            coalesce("label", "unit").alias("label"),
            col("n_shingles").alias("reach"),
        )
        is_high_degree = (
            F.sum("strangers").over(Window.partitionBy("unit")) > FEW_STRANGERS
        )
        mixed_entries = self.store(
            self._mixed(entries).withColumn("crowded", is_high_degree)
        )
        high_degree_entries = mixed_entries.where("crowded")
        edge_dfs = []
        pair_dfs = []
        if not high_degree_entries.isEmpty():
            prefix_entries = self._by_rare_shingle(high_degree_entries)
            merged_roots = self._roots(self._links_to_representatives(prefix_entries))
            mixed_entries = _relabel_with_roots(mixed_entries, merged_roots)
            prefix_entries = self._mixed(
                _relabel_with_roots(prefix_entries, merged_roots)
            )
            edge_dfs.append(merged_roots)
            pair_dfs.append(
                self._pairs(prefix_entries.where("label != main"), prefix_entries)
            )
        pair_dfs.append(self._pairs(mixed_entries.where("not crowded"), mixed_entries))
        edge_dfs.append(self._links(self.store(reduce(DataFrame.union, pair_dfs))))
        roots = self._roots(reduce(DataFrame.union, edge_dfs))
        return _relabel_with_roots(
            trees.where("label != unit").select("unit", "label"), roots
        ).union(roots)

    def _links_to_representatives(self, entries: DataFrame) -> DataFrame:
        """Find ``left_label, right_label`` edges by comparing each unit with a few representatives.

        A bucket's representatives are the entries with the smallest ``n_shingles - reach``.
        """
        representative_order = [
            col("n_shingles") - col("reach"),
            xxhash64("bucket", "unit"),
        ]
        representatives = top_n(
            entries, ["bucket"], representative_order, REPRESENTATIVES
        )
        pairs = (
            self._pairs(representatives, entries, col("b.unit"))
            .repartition("unit")
            .distinct()
        )
        top_pairs = top_n(pairs, ["unit"], ["apart", "left", "right"], CENTRES_PER_UNIT)
        compared = self._compare(top_pairs.drop("unit", "rnk", "apart"))
        return compared.where("similar").select("left_label", "right_label")

    def _roots(self, edges: DataFrame) -> DataFrame:
        """Map each non-root ``label`` to its ``root``, the smallest in its connected component.

        Each task contracts a bounded share of the edges. Joins then merge the partial results.
        """
        edges = self.store(edges)
        n_partitions = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
        local_roots = edges.repartition(n_partitions).mapInArrow(
            _contract_local_edges, "label bigint, root bigint"
        )
        return (
            self.store(local_roots)
            if n_partitions == 1
            else find_component_roots(local_roots).toDF("label", "root")
        )

    def _trees(self, members: DataFrame) -> DataFrame:
        """Return each ``unit`` with its dissimilar centres (``tried``) and tree root (``label``).

        A bucket's centre is its unit with the most neighbours. Each unit is compared with the
        centres it collides with in the most tables, and takes the highest-ranked similar one as
        its parent. Centres outrank the other units in their bucket, so no cycle can form.
        """
        centres = members.groupBy("bucket").agg(
            F.max("mates").alias("rank"),
            F.max(struct("mates", "unit"))["unit"].alias("right"),
        )
        candidates = (
            members.join(self.lookup(centres), "bucket")
            .withColumnRenamed("unit", "left")
            .where(col("left") != col("right"))
            .repartition("left")
            .groupBy("left", "right", "rank")
            .agg(F.sum("tables").alias("tables"))
        )
        top_pairs = top_n(
            candidates, ["left"], [desc("tables"), "right"], CENTRES_PER_UNIT
        )
        is_similar = col("similar")
        parent = F.max(when(is_similar, struct("rank", "right")))["right"]
        trees = self.store(
            self._compare(top_pairs.select("left", "right", "rank"))
            .groupBy(col("left").alias("unit"))
            .agg(
                collect_list(when(~is_similar, col("right"))).alias("tried"),
                coalesce(parent, col("left")).alias("label"),
            )
        )
        while True:
            parents = (
                trees.where("label != unit")
                .select("unit", "label")
                .toDF("label", "above")
            )
            parents = broadcast_if_small(parents)
            for _ in range(POINTER_JUMPS_PER_PASS):
                trees = trees.drop("above").join(parents, "label", "left")
                trees = trees.withColumn("label", coalesce("above", "label"))
            trees = materialize(trees, next(self.paths))
            if trees.where("above is not null").isEmpty():
                return trees

    def _mixed(self, entries: DataFrame) -> DataFrame:
        """Return viable entries of multi-label buckets, with the most frequent label as ``main``.

        ``reach`` is an upper bound on an entry's shingle overlap with a neighbour in the bucket.
        ``strangers`` is an upper bound on the number of its neighbours with a different label.
        """
        label_stats = entries.groupBy("bucket", "label").agg(
            F.count("*").alias("size"), F.min("n_shingles").alias("smallest")
        )
        bucket_stats = label_stats.groupBy("bucket").agg(
            F.max(struct("size", "label"))["label"].alias("main"),
            F.sum("size").alias("size"),
            F.max("size").alias("main_size"),
            F.min("smallest").alias("smallest"),
        )
        can_match = self.similarity.reached(
            col("reach"), col("n_shingles") + col("smallest")
        )
        min_same_label = when(col("label") == col("main"), col("main_size")).otherwise(
            1
        )
        mixed_entries = entries.join(
            self.lookup(bucket_stats.where("size > main_size")), "bucket"
        )
        max_other_label = (col("size") - min_same_label).alias("strangers")
        return mixed_entries.where(can_match).select(
            *entries.columns, "main", max_other_label
        )

    def _pairs(
        self, probes: DataFrame, neighbours: DataFrame, *also: Column
    ) -> DataFrame:
        """Pair each probe ``a`` with same-bucket entries of other labels that could be similar.

        ``apart`` is a lower bound on the size of the symmetric difference. A probe joins only the
        size buckets that its ``reach`` allows, so it never scans clusters outside that range.
        """
        percent = self.similarity.percent
        size = col("n_shingles")
        min_size = ceil(size * percent / 100)
        max_size = greatest(
            floor(col("reach") * (100 + percent) / percent) - size, min_size
        )
        size_buckets = sequence(_size_bucket(min_size), _size_bucket(max_size))

        def get_column_pair(name: str) -> tuple[Column, Column]:
            return col(f"a.{name}"), col(f"b.{name}")

        (a, b), (a_label, b_label) = get_column_pair("unit"), get_column_pair("label")
        total_size = col("a.n_shingles") + col("b.n_shingles")
        min_distance = lit(0)
        if "bitmap" in neighbours.columns:
            xor_bit_counts = zip_with(
                *get_column_pair("bitmap"), lambda x, y: bit_count(x.bitwiseXOR(y))
            )
            min_distance = aggregate(
                xor_bit_counts, min_distance, lambda acc, x: acc + x
            )
        is_candidate = (
            (a_label != b_label)
            & self.similarity.reached(least(*get_column_pair("reach")), total_size)
            & ~(array_contains("a.tried", b) | array_contains("b.tried", a))
            & ((100 + percent) * min_distance <= (100 - percent) * total_size)
        )
        probes = probes.withColumn("size_class", explode(size_buckets)).alias("a")
        neighbours = neighbours.withColumn("size_class", _size_bucket(size)).alias("b")
        return (
            probes.join(neighbours, ["bucket", "size_class"])
            .where(is_candidate)
            .select(
                least(a, b).alias("left"),
                greatest(a, b).alias("right"),
                when(a < b, a_label).otherwise(b_label).alias("left_label"),
                when(a < b, b_label).otherwise(a_label).alias("right_label"),
                min_distance.alias("apart"),
                *also,
            )
        )

    def _by_rare_shingle(self, entries: DataFrame) -> DataFrame:
        """Re-bucket units by their rarest shingles (prefix filtering) and add a ``bitmap``.

        Under a global shingle order, the overlap of two sets is bounded by the number of shingles
        from their first shared one onwards. Shingles unique to a unit sort first and can be
        dropped. Each shingle flips one bit of the bitmap, so the Hamming distance between two
        bitmaps is a lower bound on the size of the sets' symmetric difference.
        """
        similarity = self.similarity
        n_bits = 64 * BITMAP_WORDS
        unit_cols = ["unit", "n_shingles", "tried", "label"]

        def compute_shingles_and_bitmaps(batch: pa.RecordBatch) -> list:
            sets = similarity.sets(batch["text"])
            bitmaps = np.zeros((len(batch), n_bits), bool)
            np.logical_xor.at(bitmaps, (sets.owners, sets.values % n_bits), True)
            offsets = BITMAP_WORDS * np.arange(len(batch) + 1)
            return [
                *(batch[name] for name in unit_cols),
                Ragged(sets.values.view(np.int64), sets.offsets).to_lists(),
                Ragged(np.packbits(bitmaps).view(np.int64), offsets).to_lists(),
            ]

        units = self.store(entries.select(*unit_cols).distinct())
        schema = f"{units.schema.toDDL()}, shingles array<bigint>, bitmap array<bigint>"
        sets = materialize(
            map_batches(self.with_texts(units), compute_shingles_and_bitmaps, schema),
            next(self.paths),
        )
        frequency_window = Window.partitionBy("unit").orderBy(desc("size"), "bucket")
        return self.store(
            self._shared(sets.select("unit", explode("shingles").alias("key")))
            .select(
                "bucket", "unit", F.count("*").over(frequency_window).alias("reach")
            )
            .distinct()
            .join(sets.drop("shingles"), "unit")
            .where(100 * col("reach") >= similarity.percent * col("n_shingles"))
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Return ``left_label, right_label`` edges for labels with at least one similar pair."""
        label_cols = ["left_label", "right_label"]
        pair_rank = col("turn")
        distance_window = Window.partitionBy(*label_cols).orderBy(
            "apart", "left", "right"
        )
        ranked = pairs.withColumn("turn", dense_rank().over(distance_window)).drop(
            "apart"
        )
        compared = self.store(
            self._compare(ranked.where(pair_rank <= INITIAL_ATTEMPTS).distinct())
        )
        outcomes = compared.groupBy(*label_cols).agg(
            F.max(struct("similar", pair_rank)).alias("best")
        )
        unresolved = outcomes.where(
            ~col("best.similar") & (col("best.turn") == INITIAL_ATTEMPTS)
        )
        unresolved = self.store(unresolved.select(*label_cols))
        if unresolved.count():
            unresolved_pairs = pairs.drop("apart").join(
                broadcast_if_small(unresolved), label_cols, "semi"
            )
            compared = compared.drop("turn").unionByName(
                self._compare(unresolved_pairs.distinct())
            )
        return compared.where("similar").select(*label_cols)

    def _compare(self, pairs: DataFrame) -> DataFrame:
        """Add a ``similar`` flag by comparing the full shingle sets of ``left`` and ``right``."""
        similarity = self.similarity
        pair_cols = pairs.columns

        def verify_pairs(batch: pa.RecordBatch) -> list:
            left = similarity.sets(batch["left_text"])
            right = similarity.sets(batch["right_text"])
            set_pairs = zip(left.rows(), right.rows(), strict=True)
            overlap = np.array(
                [len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs]
            )
            is_similar = similarity.reached(overlap, left.sizes + right.sizes)
            return [*(batch[name] for name in pair_cols), is_similar]

        endpoints = self.store(
            pairs.withColumn("unit", explode(array("left", "right")))
        )
        text_aggs = (
            F.max(when(col("unit") == col(side), col("text"))).alias(f"{side}_text")
            for side in ("left", "right")
        )
        texts = (
            self.with_texts(endpoints)
            .repartition(*pair_cols)
            .groupBy(*pair_cols)
            .agg(*text_aggs)
        )
        schema = "".join(f"`{name}` bigint, " for name in pair_cols) + "similar boolean"
        return map_batches(texts, verify_pairs, schema)
