import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from clicktide.llm import jobs
from clicktide.llm.sharding import write_shards
from clicktide.session import settings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows

ROWS = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *["copy"] * 300, *(generate_text(n, 5) for n in range(690))]
    ),
    (4, "one"),
]


def test_shards_are_balanced_and_deterministically_shuffled(spark, tmp_path):
    def write_and_collect(dir_name, num_partitions, seed):
        docs_df = make_documents_df(spark, ROWS, num_partitions).withColumnRenamed(
            "score", "slot"
        )
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            shards_df = write_shards(
                docs_df, str(tmp_path / dir_name), 7, seed, bucket_bytes=20_000
            )
        return collect_sorted_rows(
            shards_df, "shard", "slot", "doc_id", "text", "bucket"
        )

    sharded_rows = write_and_collect("first", 3, seed=1)
    assert Counter(row[2:] for row in sharded_rows) == Counter(
        (*row, "own") for row in ROWS
    )
    shard_sizes = Counter(row[0] for row in sharded_rows)
    assert (
        len(shard_sizes) == 7
        and max(shard_sizes.values()) - min(shard_sizes.values()) == 1
    )
    assert [row[:2] for row in sharded_rows] == [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]
    doc_ids = np.array([row[2] for row in sharded_rows])
    assert abs(np.corrcoef(doc_ids, np.arange(len(doc_ids)))[0, 1]) < 0.1
    assert abs(np.mean(np.diff(doc_ids) > 0) - 0.5) < 0.05

    files = sorted((tmp_path / "first" / "shard=2").glob("*.parquet"))
    stored_slots = [
        slot for path in files for slot in pq.read_table(path)["slot"].to_pylist()
    ]
    assert stored_slots == list(range(shard_sizes[2]))
    assert write_and_collect("again", 5, seed=1) == sharded_rows
    assert write_and_collect("other", 3, seed=2) != sharded_rows
    with pytest.raises(AnalysisException):
        write_and_collect("first", 3, seed=1)


@pytest.mark.parametrize(
    "texts", [[], [None, "", "é", "long " * 500_000]], ids=["empty", "few"]
)
def test_manifest_matches_written_documents(spark, tmp_path, texts):
    manifest_df = jobs.shard_manifest(spark, write_corpus(tmp_path, texts))
    encoded_texts = [(text or "").encode() for text in texts]
    assert collect_sorted_rows(manifest_df.drop("shard")) == [
        (doc_id, len(text_bytes) + 1, zlib.crc32(text_bytes), "rows", 0, None)
        for doc_id, text_bytes in enumerate(encoded_texts)
    ]
