"""Near-duplicate document detection using MinHash LSH with tensored bands.

Standard banding computes separate minhashes for every hash table. Here each document gets two
collections of ``m`` short bands, and each (left, right) band pair is a table key, giving ``m * m``
tables from ``2 * m`` bands (Christiani, "Fast Locality-Sensitive Hashing Frameworks for Approximate
Near Neighbor Search", 2019). The defaults build 225 tables of four minhashes each from 60
minhashes instead of 900.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    posexplode,
    when,
    xxhash64,
)

from clicktide.llm.batches import map_batches
from clicktide.llm.corpus import filter_kept_documents, select_valid_texts
from clicktide.llm.similarity import (
    SKETCH_SCHEMA,
    Similarity,
    find_similar_groups,
    compute_sketches,
)
from clicktide.operators.joins import broadcast_if_small, enable_skew_join
from clicktide.session import materialize, materialize_narrow


def find_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    hashes_per_band: int = 2,
    miss_rate: float = 1e-5,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` per document.

    Text is split on ASCII whitespace and A-Z is lowercased. Similar documents form the edges of a
    graph. ``component_id`` is the smallest ``doc_id`` in the connected component, and that document
    is flagged as ``kept``. Every edge is verified against the full shingle sets. A pair exactly at
    the threshold is missed with probability at most ``miss_rate``; more similar pairs are missed
    far less often.

    A text shorter than a shingle counts as one shingle. Null and blank texts never match.
    Duplicate input rows produce identical output rows.
    """
    texts = select_valid_texts(docs).toDF("unit", "text")
    per_collection = similarity.bands_needed(hashes_per_band, miss_rate / 2)

    def sketch_batch(batch: pa.RecordBatch) -> list:
        shingles = similarity.sets(batch["text"])
        return [
            batch["unit"],
            *compute_sketches(shingles, 2 * per_collection, hashes_per_band, seed),
        ]

    sketches = materialize(
        map_batches(texts, sketch_batch, f"unit bigint, {SKETCH_SCHEMA}")
    )
    grouped = find_similar_groups(
        sketches,
        partial(tensored_keys, per_collection=per_collection),
        lambda df: texts.join(broadcast_if_small(df), "unit"),
        similarity,
    ).select("unit", "n_shingles", "group")
    min_ids = (
        grouped.where("unit < group")
        .groupBy("group")
        .agg(F.min("unit").alias("smallest"))
    )
    grouped = grouped.join(
        broadcast_if_small(materialize_narrow(min_ids)), "group", "left"
    )
    return grouped.withColumn("component_id", coalesce("smallest", "group")).select(
        col("unit").alias("doc_id"),
        "n_shingles",
        "component_id",
        (col("unit") == col("component_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, without duplicate rows."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))


def tensored_keys(sketches: DataFrame, per_collection: int) -> DataFrame:
    """Build an LSH ``key`` for each (left, right) band pair that could match another unit.

    A band unique to one unit cannot be part of a shared key. Filtering those out first leaves
    most documents with no keys to shuffle.
    """
    bands = sketches.select(
        "unit", "n_shingles", posexplode("bands").alias("position", "band")
    )
    shared_bands = bands.groupBy("band").count().where("count > 1").select("band")
    is_left = col("position") < per_collection
    band_sets = materialize_narrow(
        bands.join(enable_skew_join(shared_bands), "band")
        .groupBy("unit", "n_shingles")
        .agg(
            collect_set(when(is_left, col("band"))).alias("left"),
            collect_set(when(~is_left, col("band"))).alias("right"),
        )
    )
    pairs = band_sets.withColumn("left", explode("left"))
    pairs = pairs.withColumn("right", explode("right"))
    return pairs.select("unit", "n_shingles", xxhash64("left", "right").alias("key"))
