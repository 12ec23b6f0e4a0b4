"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages except the last preserve their input
columns, regardless of name. Empty input produces empty output, and rows with a null ``doc_id``
are dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clicktide.llm.corpus import DOCUMENTS
from clicktide.llm.exact_dedup import drop_exact_duplicates
from clicktide.llm.jobs import (
    get_surrogate_secret,
    read_training_labels,
    with_checksums,
)
from clicktide.llm.near_dedup import drop_near_duplicates
from clicktide.llm.packing import pack_documents
from clicktide.llm.pii import replace_personal_data
from clicktide.llm.quality import drop_low_quality
from clicktide.session import materialize, new_scratch_path


def quality_filter(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on ``labels``. Null text counts as empty."""
    return drop_low_quality(docs, read_training_labels(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest ID. Null text counts as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, and one row per document that has no words."""
    return drop_near_duplicates(docs)


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    pseudonymized_df = replace_personal_data(docs, get_surrogate_secret(spark))
    return pseudonymized_df.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the pieces with their token IDs.

    Null text is encoded as a single end-of-text token.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_filter", quality_filter),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("pseudonymize", pseudonymize),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in shared scratch storage."""
    docs = DOCUMENTS.read(spark, sf_dir)
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
