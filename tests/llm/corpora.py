"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clicktide.llm.corpus import DOCUMENTS, LABELS
from tests.support import to_arrow_table

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wä zé".split()

EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ONE",
    "two  words\n",
    "Ärger ÄRGER ärger",
    "no break here  and  there",
    "zero\0byte \0",
    "日本語のテキストです。 \U0001f600\U0001f600 \ufeff é",
    "  leading and trailing   ",
    "x" * 5000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket count edit_new group key kept kmers label position range rows score task unit version"
).split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic text that shares no five-word shingle with text from other seeds."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], suffix: object = "") -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"edit{position}x{suffix}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from ``doc_id, text`` rows.

    Adds a row with a null ID and a column for each name in ``CONFLICTING_COLUMN_NAMES``.
    """
    table = to_arrow_table(
        DOCUMENTS, [(*row, None, "web", None) for row in [*rows, (None, "no id")]]
    )
    df = spark.createDataFrame(table).repartition(partitions)
    return df.withColumns({name: lit("own") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(
    output_dir: Path, texts: Sequence[str | None], labels: Sequence[tuple] = ()
) -> str:
    """Write documents with IDs starting at 0, and ``doc_id, quality, toxic`` labels, as Parquet."""
    rows = [
        (doc_id, text, None, "web", text and len(text) or 0)
        for doc_id, text in enumerate(texts)
    ]
    pq.write_table(to_arrow_table(DOCUMENTS, rows), DOCUMENTS.path(str(output_dir)))
    pq.write_table(to_arrow_table(LABELS, labels), LABELS.path(str(output_dir)))
    return str(output_dir)
