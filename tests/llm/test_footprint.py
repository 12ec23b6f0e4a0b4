"""Tests for the driver overhead of the corpus operators: task counts and memory usage."""

import random
import tracemalloc

import pytest

from clicktide.llm import byte_bpe, similarity
from clicktide.llm.near_dedup import find_near_duplicates
from clicktide.llm.packing import DEFAULT_TOKENIZER, pack_documents
from clicktide.llm.quality import train_word_vectors
from clicktide.llm.tokens import read_vocabulary
from clicktide.session import settings
from tests.llm.corpora import make_documents_df, replace_words, generate_text
from tests.support import collect_sorted_rows


def test_small_tables_avoid_one_file_per_shuffle_partition(spark):
    cores = spark.sparkContext.defaultParallelism
    texts = [text for n in range(10 * cores) for text in [generate_text(n, 90)] * 2]
    texts.append(replace_words(texts[0], [40]))
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 3 * cores,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, shuffle_conf):
        groups_df = find_near_duplicates(
            make_documents_df(spark, list(enumerate(texts)), partitions=1)
        )
    parent_dirs = [path.rpartition("/")[0] for path in groups_df.inputFiles()]
    assert max(map(parent_dirs.count, parent_dirs)) <= 2 * cores
    assert collect_sorted_rows(groups_df.where("kept"), "doc_id") == [
        (2 * n,) for n in range(10 * cores)
    ]


@pytest.mark.parametrize("links_per_task", [1000, 25])
def test_connected_components_are_independent_of_task_count(
    spark, tmp_path, monkeypatch, links_per_task
):
    monkeypatch.setattr(similarity, "LINKS_PER_TASK", links_per_task)
    labels = random.Random(2).sample(range(-30, 30), 60)
    chains = [labels[i : i + 12] for i in range(0, 60, 12)]
    edges = [(chain[i], chain[max(i - 1, 0)]) for chain in chains for i in range(12)]
    search = similarity._Search(str(tmp_path), None, similarity.Similarity())
    assert collect_sorted_rows(search._roots(spark.createDataFrame(edges))) == sorted(
        (label, min(chain))
        for chain in chains
        for label in chain
        if label != min(chain)
    )


def test_word_vector_training_has_bounded_driver_memory(spark):
    docs = make_documents_df(spark, [(n, generate_text(n, 20_000)) for n in range(20)])
    tracemalloc.start()
    try:
        vectors = train_word_vectors(docs)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert vectors.any(axis=1).mean() > 0.75
    assert peak_bytes < 5 * vectors.nbytes


def test_tokenizer_is_built_only_on_executors(spark, monkeypatch):
    definition = read_vocabulary(None, DEFAULT_TOKENIZER)
    assert byte_bpe.get_vocab_size(definition) == len(
        byte_bpe.ByteBpe(definition).token_bytes
    )
    docs = make_documents_df(spark, [(7, "two words")])
    driver_calls = []

    def spy_byte_bpe(source):
        driver_calls.append(len(source))
        return byte_bpe.ByteBpe(source)

    monkeypatch.setattr("clicktide.llm.packing.ByteBpe", spy_byte_bpe)
    assert collect_sorted_rows(pack_documents(docs), "doc_id") == [(7,)]
    assert driver_calls == []
