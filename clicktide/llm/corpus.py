"""Corpus table definitions and helpers for selecting documents without shuffling all the text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, substring

from clicktide.operators.joins import broadcast_if_small
from clicktide.session import materialize
from clicktide.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")


def select_valid_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, text``, dropping null ids and replacing null text with an empty string."""
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_kept_documents(docs: DataFrame, flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked as ``kept`` in ``flags``, preserving all columns.

    ``flags`` must have a ``doc_id, kept`` row for every input row. The result is deduplicated
    on ``doc_id`` and ``text``.
    """
    stats = flags.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_ids = materialize(
        stats.where("not kept or rows > 1").select("doc_id", "kept")
    )
    unaffected_docs = docs.where(col("doc_id").isNotNull()).join(
        broadcast_if_small(affected_ids),
        docs["doc_id"] == affected_ids["doc_id"],
        "left_anti",
    )
    duplicate_ids = affected_ids.where("kept")
    if duplicate_ids.isEmpty():
        return unaffected_docs
    deduped = docs.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "text"]
    )
    return unaffected_docs.unionByName(deduped)


def extract_span_text(spans: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace ``doc_id, start, end`` in materialised ``spans`` with the ``text`` of each span.

    ``start`` and ``end`` are UTF-8 byte offsets.
    """
    start, end = col("start"), col("end")
    span_text = substring(col("text").cast("binary"), start + 1, end - start).cast(
        "string"
    )
    joined = texts.join(broadcast_if_small(spans), "doc_id")
    return joined.withColumn("text", span_text).drop("doc_id", "start", "end")
