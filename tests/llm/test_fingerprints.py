import random
import re
import struct
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col
from xxhash import xxh64_intdigest

from clicktide.llm.fingerprints import (
    TOKEN_PATTERN,
    OrderMinHash,
    fingerprint_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import collect_sorted_rows


def spark_hash(*values: bytes | None) -> int:
    """Reproduce Spark's ``xxhash64``, which seeds each value's hash with the previous hash."""
    digest = 42
    for value in values:
        digest = digest if value is None else xxh64_intdigest(value, digest)
    return digest - (digest >> 63 << 64)


def reference_fingerprint(text: str | None, method: OrderMinHash) -> str:
    int32 = struct.Struct("<i").pack
    int64 = struct.Struct("<q").pack
    padding = [None] * (method.k - 1)
    words = [
        *padding,
        *(word.encode() for word in re.findall(TOKEN_PATTERN, text or "")),
        *padding,
    ]
    kmer_counts, occurrence_hashes = Counter(), []
    for i in range(max(len(words) - method.k + 1, 1)):
        kmer = spark_hash(int32(method.seed), *words[i : i + method.k]) >> 32
        kmer_counts[kmer] += 1
        occurrence_hashes.append(
            spark_hash(int64(kmer), int32(kmer_counts[kmer])) >> 32
        )
    entries = []
    for order in range(method.orders):
        ranks = [
            spark_hash(int64(kmer), int32(order)) >> 32 for kmer in occurrence_hashes
        ]
        bins = [(rank + 2**31) * method.bins >> 32 for rank in ranks]
        for bin_id in sorted(set(bins)):
            members = [
                i for i, assigned_bin in enumerate(bins) if assigned_bin == bin_id
            ]
            selected = sorted(
                sorted(members, key=ranks.__getitem__)[: method.tuple_size]
            )
            tuple_hash = spark_hash(*(int64(ranks[i]) for i in selected)) & 0xFFFFFF
            entries.append(f"{order * method.bins + bin_id:02X}{tuple_hash:06X}")
    return "".join(entries)


@pytest.mark.parametrize(
    "method", [OrderMinHash(), OrderMinHash(1, 3, 6, 1, seed=9)], ids=repr
)
def test_fingerprints_match_reference(spark, method):
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 500,
        *(generate_text(n, 2**n) for n in range(16)),
    ]
    rows = [*enumerate(texts), (4, "one")]
    fingerprints_df = method.apply(
        make_documents_df(spark, rows).where("doc_id is not null")
    )
    assert collect_sorted_rows(
        fingerprints_df, "doc_id", "fingerprint", "key"
    ) == sorted(
        (doc_id, reference_fingerprint(text, method), "own") for doc_id, text in rows
    )
    assert method.apply(fingerprints_df.limit(0)).count() == 0


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    def make_variants(text):
        blocks = [" ".join(text.split()[i : i + 100]) for i in range(0, 1000, 100)]
        return {
            "equal": text,
            "few edits": replace_words(
                text, random.Random(text).sample(range(1000), 10)
            ),
            "many edits": replace_words(
                text, random.Random(text).sample(range(1000), 100)
            ),
            "reversed blocks": " ".join(reversed(blocks)),
            "three times": " ".join([text] * 3),
            "unrelated": generate_text(text, 1000),
        }

    texts = [generate_text(n, 1000) for n in range(10)]
    rows = [
        (name, text, variant)
        for text in texts
        for name, variant in make_variants(text).items()
    ]
    pairs_df = spark.createDataFrame(rows, "name string, a string, b string")
    fingerprints_df = OrderMinHash().apply(
        OrderMinHash().apply(pairs_df, "a", "a"), "b", "b"
    )
    mean_similarity = dict(
        fingerprints_df.groupBy("name")
        .agg(avg(fingerprint_similarity(col("a"), col("b"))))
        .collect()
    )
    assert (mean_similarity["equal"], mean_similarity["unrelated"]) == (1, 0)
    assert mean_similarity["few edits"] > 0.8 and np.isclose(
        mean_similarity["many edits"], 0.33, atol=0.1
    )
    assert (
        mean_similarity["reversed blocks"] < 0.2
        and mean_similarity["three times"] < 0.2
    )
