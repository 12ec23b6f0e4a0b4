"""Jobs that run each operator on a directory with ``documents`` and ``labels`` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, size

from clicktide.llm.corpus import DOCUMENTS, LABELS, select_valid_texts
from clicktide.llm.exact_dedup import find_exact_duplicates
from clicktide.llm.fingerprints import OrderMinHash
from clicktide.llm.learning import is_held_out
from clicktide.llm.near_dedup import find_near_duplicates
from clicktide.llm.packing import assemble_sequences, pack_documents
from clicktide.llm.passage_dedup import remove_repeated_passages
from clicktide.llm.pii import replace_personal_data
from clicktide.llm.quality import KEEP_THRESHOLD, QualityModel
from clicktide.llm.sentence_pieces import decode_pieces, encode_pieces
from clicktide.llm.sharding import write_shards
from clicktide.llm.toxicity import ToxicityChain
from clicktide.session import new_scratch_path

SECRET_SETTING = "spark.clicktide.surrogateSecret"
# For trial runs only: anyone with the secret can run a dictionary attack on the original values.
PUBLIC_SECRET = "clicktide-trial"
TOXIC_THRESHOLD = 0.5


def read_training_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return LABELS.read(spark, tables).where(~is_held_out(col("doc_id")))


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the surrogate secret from the session config, falling back to the public default."""
    return spark.conf.get(SECRET_SETTING, PUBLIC_SECRET)


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum to packed pieces and move ``ids`` to the last column."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return find_near_duplicates(DOCUMENTS.read(spark, tables))


def exact_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each document to an exact-duplicate group and flag the one to keep."""
    return find_exact_duplicates(DOCUMENTS.read(spark, tables))


def without_repeated_passages(
    spark: SparkSession, tables: str, min_words: int = 50
) -> DataFrame:
    """Remove passages of at least ``min_words`` words that appear in an earlier document."""
    return remove_repeated_passages(DOCUMENTS.read(spark, tables), min_words)


def shard_manifest(
    spark: SparkSession,
    tables: str,
    shard_folder: str | None = None,
    shards: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Shuffle the documents, write shards with equal row counts, and return the manifest.

    ``size`` is the text length in bytes plus one separator. Changing the shard count
    redistributes all rows, so ``grown_shard`` is not known in advance and is always null.
    """
    output_dir = shard_folder or new_scratch_path(spark, "shards")
    text_bytes = coalesce("text", lit("")).cast("binary")
    return write_shards(DOCUMENTS.read(spark, tables), output_dir, shards, seed).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the quality model on the training labels and score every document."""
    docs = DOCUMENTS.read(spark, tables)
    score = QualityModel.fit(docs, read_training_labels(spark, tables)).score(
        col("text")
    )
    scored = select_valid_texts(docs).select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= KEEP_THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Fit the toxicity model on the training labels and score every document.

    ``score`` is the overall toxicity probability; ``categories`` holds per-category probabilities.
    """
    docs = DOCUMENTS.read(spark, tables)
    model = ToxicityChain.fit_from_flag(docs, read_training_labels(spark, tables))
    score = col("categories.toxic")
    return (
        select_valid_texts(docs)
        .withColumn("categories", model.score(col("text")))
        .select(
            "doc_id",
            score.alias("score"),
            (score > TOXIC_THRESHOLD).alias("toxic"),
            col("categories").dropFields("toxic").alias("categories"),
        )
    )


def pseudonymized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Replace PII in every document with surrogate values and count the replacements."""
    docs = DOCUMENTS.read(spark, tables).select("doc_id", "text")
    return replace_personal_data(
        docs, get_surrogate_secret(spark), count_as="n_replaced"
    )


def packed_pieces(
    spark: SparkSession,
    tables: str,
    tokenizer_path: str | None = None,
    sequence_length: int = 1024,
) -> DataFrame:
    """Pack the documents into sequences and return each piece's location and checksum."""
    pieces = pack_documents(
        DOCUMENTS.read(spark, tables), tokenizer_path, sequence_length
    )
    return with_checksums(pieces).drop("ids")


def packed_sequences(
    spark: SparkSession,
    tables: str,
    tokenizer_path: str | None = None,
    sequence_length: int = 1024,
) -> DataFrame:
    """Pack the documents into sequences and return each sequence with its token ids."""
    pieces = pack_documents(
        DOCUMENTS.read(spark, tables), tokenizer_path, sequence_length
    )
    return assemble_sequences(pieces, sequence_length)


def sentence_piece_ids(
    spark: SparkSession, tables: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document with SentencePiece and flag whether the text round-trips."""
    texts = select_valid_texts(DOCUMENTS.read(spark, tables)).withColumn(
        "digest", sha2("text", 256)
    )
    return decode_pieces(encode_pieces(texts, model_path), model_path).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids",
        (sha2("text", 256) == col("digest")).alias("round_trip"),
    )


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each document's fingerprint, a locality-sensitive hash for edit distance."""
    return (
        OrderMinHash()
        .apply(select_valid_texts(DOCUMENTS.read(spark, tables)))
        .drop("text")
    )
