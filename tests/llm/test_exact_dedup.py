import hashlib
import re
from collections import Counter, defaultdict

import pytest

from clicktide.llm import jobs
from clicktide.llm.exact_dedup import (
    HashIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from clicktide.llm.expected import EXACT_DUPLICATE_GROUPS
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_matches_sql, collect_sorted_rows, sample_tables

TEXTS = [
    *EDGE_CASE_TEXTS,
    *("a b", "a \t\n b", "a\vb", " a b", "a b ", "a b", "A b"),
    *["hot"] * 80,
    *(generate_text(n % 90, 12) for n in range(120)),
    *[generate_text("long", 200_000)] * 2,
]
ROWS = [
    *enumerate(TEXTS, -20),
    (7, "hot"),
    (7, "hot"),
    (8, "another text under a used id"),
]


@pytest.mark.parametrize("key_bits", [60, 6], ids=["wide_keys", "colliding_keys"])
def test_finds_exact_duplicate_groups_and_builds_consistent_index(
    spark, tmp_path, key_bits
):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    index = HashIndex(spark, str(tmp_path / "index"), capacity=7, key_bits=key_bits)
    assert collect_sorted_rows(
        find_exact_duplicates(make_documents_df(spark, ROWS), index)
    ) == sorted(
        (
            doc_id,
            min(ids),
            len(ids),
            doc_id == min(ids),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )

    directory = collect_sorted_rows(index.directory())
    entries = collect_sorted_rows(index.entries(), "key", "bucket", "link")
    global_depth = directory[0][3]
    assert [slot for slot, *_ in directory] == list(range(1 << global_depth))
    assert len(entries) == len(groups)
    assert all(
        directory[key >> (key_bits - global_depth)][1] == bucket
        for key, bucket, _ in entries
    )
    bucket_sizes = Counter(bucket for _, bucket, _ in entries)
    assert all(size <= 7 or bucket >> key_bits for bucket, size in bucket_sizes.items())
    assert any(chain_position for *_, chain_position in entries) == (key_bits == 6)

    new_rows = [
        (900, "a\n\nb"),
        (901, None),
        *((n, generate_text(n, 3)) for n in range(902, 990)),
    ]
    matched_df = index.look_up(
        make_documents_df(spark, new_rows), make_documents_df(spark, ROWS)
    )
    assert collect_sorted_rows(matched_df) == [(900, min(groups["a b"])), (901, -20)]


def test_index_build_merges_partial_groups_by_text_bytes(spark, tmp_path):
    # The hashes are fake, to force a full hash collision between two different texts.
    partial_groups = [
        (5, "x", 9, 2, "a"),
        (5, "x", 3, 4, "a"),
        (5, "x", 7, 1, "b"),
        (6, "y", 1, 1, None),
    ]
    schema = (
        "key bigint, text_sha256 string, keep_id bigint, group_size bigint, text string"
    )
    index = HashIndex(spark, str(tmp_path / "index"), capacity=2, key_bits=3)
    index.build(spark.createDataFrame(partial_groups, schema))
    assert collect_sorted_rows(
        index.entries(), "key", "link", "keep_id", "group_size", "text"
    ) == [
        (5, 0, 3, 6, "a"),
        (5, 1, 7, 1, "b"),
        (6, 0, 1, 1, None),
    ]
    assert collect_sorted_rows(index.directory()) == [(0, 1, 0, 0)]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, ""), (5, "b")]
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "kept") == [
        (1, "a", "own"),
        (3, None, "own"),
        (5, "b", "own"),
    ]


def test_sample_corpus_matches_reference_sql(spark):
    tables_dir = sample_tables("sf0.01")
    assert_matches_sql(
        jobs.exact_duplicate_groups(spark, tables_dir),
        tables_dir,
        EXACT_DUPLICATE_GROUPS,
    )
