import random

from clicktide.llm import jobs
from clicktide.llm.expected import NEAR_DUPLICATE_GROUPS
from clicktide.llm.near_dedup import find_near_duplicates
from clicktide.llm.similarity import Similarity, _Search
from tests.llm.brute_force import find_connected_components, shingles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_matches_sql, collect_sorted_rows, sample_tables


def make_adversarial_texts() -> list[str | None]:
    rng = random.Random(5)
    base_text = generate_text("b", 150)
    shared_prefix = generate_text("q", 70)
    window_source = generate_text("s", 700)
    long_text = generate_text("l", 60_000)
    at_threshold = generate_text("edge", 109)
    below_threshold = generate_text("beyond", 108)
    return [
        *EDGE_CASE_TEXTS,
        *[base_text] * 60,
        *(
            replace_words(base_text, rng.sample(range(150), rng.randint(1, 7)), n)
            for n in range(150)
        ),
        *(
            f"{shared_prefix} {generate_text(n, rng.randint(8, 40))}"
            for n in range(150)
        ),
        *(" ".join(window_source.split()[i : i + 100]) for i in range(0, 600, 12)),
        *(long_text, replace_words(long_text, range(0, 60_000, 100))),
        # One pair exactly at the similarity threshold, and one just below it.
        *(
            at_threshold,
            replace_words(at_threshold, (20, 50, 80)),
            below_threshold,
            replace_words(below_threshold, (20, 50, 80)),
        ),
    ]


def test_groups_match_brute_force_with_bounded_comparisons(spark, monkeypatch):
    texts = make_adversarial_texts()
    rows = list(
        zip(random.Random(1).sample(range(-500, 500), len(texts)), texts, strict=True)
    )
    rows += rows[:1] + rows[20:22] + rows[-3:]
    comparison_counts = []
    original_compare = _Search._compare

    def spy_compare(search, pairs):
        pairs = search.store(pairs)
        comparison_counts.append(pairs.count())
        return original_compare(search, pairs)

    monkeypatch.setattr(_Search, "_compare", spy_compare)
    component_ids = find_connected_components(dict(rows))
    assert collect_sorted_rows(
        find_near_duplicates(make_documents_df(spark, rows))
    ) == sorted(
        (
            doc_id,
            len(shingles(text)),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id, text in rows
    )
    assert sum(comparison_counts) < 4 * len(rows)


def test_links_groups_even_if_top_candidate_pairs_do_not_match(spark, tmp_path):
    texts_df = spark.createDataFrame(
        [(n, generate_text(n % 20, 30)) for n in range(21)], ["unit", "text"]
    )
    search = _Search(str(tmp_path), lambda df: df.join(texts_df, "unit"), Similarity())
    columns = (
        "0L AS left",
        "id AS right",
        "0L AS left_label",
        "1L AS right_label",
        "id AS apart",
    )
    assert collect_sorted_rows(
        search._links(spark.range(1, 21).selectExpr(*columns))
    ) == [(0, 1)]


def test_sample_corpus_matches_reference_sql(spark):
    tables_dir = sample_tables("sf0.01")
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, tables_dir), tables_dir, NEAR_DUPLICATE_GROUPS
    )
