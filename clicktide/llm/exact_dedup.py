"""Exact deduplication using an extendible hash index stored as Parquet on shared storage.

The index (Fagin et al., "Extendible Hashing", 1979) has two tables. ``directory`` maps each key
prefix of ``global_depth`` bits to a bucket. ``buckets`` is partitioned by bucket and holds one
entry per distinct text, sorted by key. Each bucket covers a key range and is built by a single
task, which compares texts byte for byte. Only built-in expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    conv,
    count,
    explode,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    shiftright,
    spark_partition_id,
    substring,
    when,
)

from clicktide.functions.columns import with_pushdown_barrier
from clicktide.llm.corpus import filter_kept_documents, select_valid_texts
from clicktide.operators.joins import broadcast_if_small, enable_skew_join
from clicktide.session import materialize, new_scratch_path

# Limits the directory to about a million slots so that it can always be broadcast.
MAX_DEPTH = 20
# Matches any run of ASCII whitespace other than a single space.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"
INDEX_ENTRY_SCHEMA = (
    "key bigint, link int, keep_id bigint, group_size bigint, text string, bucket int"
)


@dataclass(frozen=True)
class HashIndex:
    """An index in a new folder at ``path``, keyed by ``key_bits`` bits of each text's SHA-256.

    A bucket is split while it has more than ``capacity`` keys. Its id is its keys' common
    prefix with a leading 1 bit, so bucket ``b`` splits into ``2b`` and ``2b + 1``.
    """

    spark: SparkSession
    path: str
    capacity: int = 50_000
    key_bits: int = 60

    def __post_init__(self) -> None:
        if self.capacity < 1 or not 1 <= self.key_bits <= 60:
            raise ValueError("capacity must be positive, and key_bits from 1 to 60")

    def directory(self) -> DataFrame:
        """Read the directory table: ``slot, bucket, local_depth, global_depth``."""
        return self.spark.read.parquet(f"{self.path}/directory")

    def entries(self) -> DataFrame:
        """Read the index entries: ``key, link, keep_id, group_size, text, bucket``.

        Distinct texts with the same key form a collision chain, where ``link`` is the zero-based
        position. Only these entries store their ``text``, which is needed to distinguish them.
        """
        return self.spark.read.schema(INDEX_ENTRY_SCHEMA).parquet(
            f"{self.path}/buckets"
        )

    def keyed(self, texts: DataFrame) -> DataFrame:
        """Normalise and hash each text, returning ``doc_id, text, text_sha256, key``."""
        df = texts.select(
            "doc_id", with_pushdown_barrier(text=normalize_whitespace(col("text")))
        )
        df = df.select("*", with_pushdown_barrier(text_sha256=sha2("text", 256)))
        hash_prefix = conv(substring("text_sha256", 1, 15), 16, 10).cast("long")
        return df.withColumn("key", shiftright(hash_prefix, 60 - self.key_bits))

    def build(self, groups: DataFrame) -> None:
        """Write the index from materialised ``key, text_sha256, keep_id, group_size, text`` rows.

        The directory is built from the hashes alone. Each bucket's task then merges rows with
        byte-identical text. ``text`` may be null for rows with a unique key.
        """
        hashes = groups.select("key", "text_sha256").distinct()
        self._doubled(hashes).write.parquet(f"{self.path}/directory")
        key_window = Window.partitionBy("bucket", "key")
        (
            self.with_bucket(groups)
            .repartition("bucket")
            .groupBy("bucket", "key", "text")
            .agg(
                F.min("keep_id").alias("keep_id"),
                F.sum("group_size").alias("group_size"),
            )
            .select(
                "key",
                (row_number().over(key_window.orderBy("keep_id", "text")) - 1).alias(
                    "link"
                ),
                "keep_id",
                "group_size",
                when(count("*").over(key_window) > 1, col("text")).alias("text"),
                "bucket",
            )
            .sortWithinPartitions("bucket", "key", "link")
            .write.partitionBy("bucket")
            .parquet(f"{self.path}/buckets")
        )

    def look_up(self, new_docs: DataFrame, indexed_docs: DataFrame) -> DataFrame:
        """Return ``doc_id, keep_id`` for documents in ``new_docs`` whose text is already indexed.

        Only the bucket partitions for their keys are read. ``indexed_docs`` are the documents the
        index was built from, and are used to verify matches byte for byte.
        """
        new_texts = select_valid_texts(new_docs)
        probes = self.with_bucket(
            materialize(self.keyed(new_texts).select("doc_id", "key"))
        )
        bucket_ids = probes.agg(collect_set("bucket")).first()[0]
        entries = self.entries().where(col("bucket").isin(bucket_ids))
        hits = materialize(
            probes.join(entries, ["bucket", "key"]).select("doc_id", "keep_id")
        )
        indexed_texts = select_valid_texts(indexed_docs).toDF("keep_id", "stored")
        pairs = indexed_texts.join(broadcast_if_small(hits), "keep_id").join(
            new_texts, "doc_id"
        )
        texts_match = normalize_whitespace(col("text")) == normalize_whitespace(
            col("stored")
        )
        return pairs.where(texts_match).select("doc_id", "keep_id").distinct()

    def with_bucket(self, df: DataFrame) -> DataFrame:
        """Add ``slot`` and ``bucket`` columns by looking up each ``key`` in the directory."""
        directory = self.directory()
        slot = shiftright("key", self.key_bits - directory.first()["global_depth"])
        bucket_lookup = broadcast(directory.select("slot", "bucket"))
        return df.withColumn("slot", slot).join(bucket_lookup, "slot")

    def _doubled(self, hashes: DataFrame) -> DataFrame:
        """Build the directory, doubling it and splitting buckets until none exceeds capacity.

        A single pass counts the keys under every prefix, so all splits are determined at once.
        """
        max_depth = min(MAX_DEPTH, self.key_bits)
        leaf_id = (
            shiftright("key", self.key_bits - max_depth) + (1 << max_depth)
        ).cast("int")
        ancestors = array(
            *(shiftright("cell", shift) for shift in range(1, max_depth + 1))
        )
        overfull = (
            hashes.groupBy(leaf_id.alias("cell"))
            .count()
            .select(explode(ancestors).alias("bucket"), "count")
            .groupBy("bucket")
            .agg(F.sum("count").alias("load"))
            .where(col("load") > self.capacity)
        )
        children = overfull.select(
            explode(array(2 * col("bucket"), 2 * col("bucket") + 1))
        )
        root = self.spark.range(1).select(lit(1).alias("bucket"))
        buckets = materialize(
            root.union(children)
            .join(broadcast(overfull), "bucket", "left_anti")
            .withColumn("local_depth", length(F.bin("bucket")) - 1)
        )
        global_depth = buckets.agg(F.max("local_depth")).first()[0]
        num_slots = F.pow(2, global_depth - col("local_depth")).cast("long")
        first_slot = col("bucket") * num_slots - (1 << global_depth)
        return buckets.select(
            explode(sequence(first_slot, first_slot + num_slots - 1)).alias("slot"),
            "bucket",
            "local_depth",
            lit(global_depth).alias("global_depth"),
        )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace into a single space."""
    return regexp_replace(text, IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(docs: DataFrame, index: HashIndex | None = None) -> DataFrame:
    """Return one row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are duplicates if they are byte-identical after ``normalize_whitespace``; a hash match
    alone is not sufficient. Null text is treated as empty. The smallest ``doc_id`` in each group
    is kept. Every copy of a repeated row counts toward ``group_size`` and appears in the output.
    ``index`` sets where the index is built, defaulting to a scratch path on shared storage.

    Only texts with a non-unique key are reread, and each task emits one copy of each such text.
    """
    spark = docs.sparkSession
    texts = select_valid_texts(docs)
    index = index or HashIndex(spark, new_scratch_path(spark, "hash-index"))
    doc_keys = materialize(index.keyed(texts).drop("text"))

    def split_by_keys(target_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the documents matching ``target_keys`` (with text) and the rest (without)."""
        doc_ids = materialize(
            doc_keys.join(target_keys, "key", "left_semi").select("doc_id")
        )
        doc_ids = broadcast_if_small(doc_ids)
        matched = index.keyed(texts.join(doc_ids, "doc_id", "left_semi"))
        return matched, doc_keys.join(doc_ids, "doc_id", "left_anti")

    candidates, unique_docs = split_by_keys(
        enable_skew_join(doc_keys.groupBy("key").count().where("count > 1"))
    )
    partial_agg = (
        candidates.withColumn("task", spark_partition_id())
        .groupBy("task", "key", "text_sha256", "text")
        .agg(F.min("doc_id").alias("keep_id"), count("*").alias("group_size"))
    )
    singletons = unique_docs.withColumnRenamed("doc_id", "keep_id").withColumn(
        "group_size", lit(1)
    )
    index.build(
        materialize(
            partial_agg.drop("task").unionByName(singletons, allowMissingColumns=True)
        )
    )

    entries = index.entries()
    join_keys = ["bucket", "key"]
    collision_entries = entries.where("text is not null")
    if collision_entries.isEmpty():
        joined = index.with_bucket(doc_keys).join(entries, join_keys)
    else:
        colliding, non_colliding = map(
            index.with_bucket, split_by_keys(collision_entries)
        )
        joined = non_colliding.join(entries, join_keys).unionByName(
            colliding.join(entries.withColumnRenamed("text", "stored"), join_keys)
            .where("stored is null or stored = text")
            .drop("stored")
        )
    is_kept = col("doc_id") == col("keep_id")
    return joined.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` kept by ``find_exact_duplicates``, without repeated rows."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))
