"""Large near-duplicate clusters must not cause quadratic pair counts or excessive disk usage."""

import time
from pathlib import Path

from clicktide.llm import passage_dedup
from clicktide.llm.similarity import Similarity, _Search
from clicktide.session import materialize
from tests.llm.corpora import make_documents_df, replace_words, generate_text
from tests.support import collect_sorted_rows


def test_avoids_all_pairs_when_cluster_does_not_match_bucket_centre(
    spark, tmp_path, monkeypatch
):
    base_text = generate_text("family", 100)
    cluster_size = 400
    texts = [
        (n, replace_words(base_text, [4 + n % 90], n)) for n in range(cluster_size)
    ]
    # The last unit is the bucket centre, but is not similar to any other unit.
    texts = spark.createDataFrame(
        [*texts, (cluster_size, generate_text("stranger", 100))], ["unit", "text"]
    )
    columns = (
        "0L AS bucket",
        "unit",
        "96L AS n_shingles",
        "1L AS tables",
        "unit AS mates",
    )
    pair_counts, original_pairs = [], _Search._pairs

    def spy_pairs(search, *args):
        pairs_df = search.store(original_pairs(search, *args))
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(_Search, "_pairs", spy_pairs)
    search = _Search(str(tmp_path), lambda df: df.join(texts, "unit"), Similarity())
    groups_df = search.groups(search.store(texts.selectExpr(*columns)))
    assert collect_sorted_rows(groups_df) == [
        (unit, 0) for unit in range(1, cluster_size)
    ]
    assert sum(pair_counts) < cluster_size * (cluster_size - 1) // 2


def test_shuffle_files_are_cleaned_up_after_each_step(spark, monkeypatch):
    block_manager = spark.sparkContext._jsc.sc().env().blockManager()
    local_dirs = [
        Path(local_dir.getPath())
        for local_dir in block_manager.diskBlockManager().localDirs()
    ]
    leaked_files = []

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def run_shuffle_step(docs, *_):
        initial_files = list_shuffle_files()
        deadline = time.monotonic() + 3
        materialize(docs.repartition("doc_id"))
        while list_shuffle_files() - initial_files and time.monotonic() < deadline:
            time.sleep(0.1)
        leaked_files.append(list_shuffle_files() - initial_files)
        return spark.createDataFrame(
            [], "doc_id bigint, start int, `end` int, source_id bigint"
        )

    monkeypatch.setattr(passage_dedup, "repeated_paragraphs", run_shuffle_step)
    passage_dedup.remove_repeated_passages(
        make_documents_df(spark, [(1, generate_text(1, 60))])
    )
    assert leaked_files == [set()]
