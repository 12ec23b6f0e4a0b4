import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from clicktide.llm import jobs
from clicktide.llm.batches import Ragged
from clicktide.llm.corpus import LABELS
from clicktide.llm.learning import TrainingSample, sigmoid
from clicktide.llm.quality import Network, fit_temperature
from clicktide.llm.toxicity import ToxicityChain, fit_classifier_chain
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows, sample_tables


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_quality_classifier_is_accurate_and_calibrated_on_holdout(spark):
    tables_dir = sample_tables("sf0.1")
    scored_df = jobs.quality_scores(spark, tables_dir).join(
        LABELS.read(spark, tables_dir), "doc_id"
    )
    rows = collect_sorted_rows(
        scored_df.where("held_out"), "score", "predicted", "quality"
    )
    y_score, y_pred, y_true = np.array(rows).T
    assert np.mean(y_pred == y_true) > 0.98
    assert np.mean((y_score - y_true) ** 2) < 0.015


def test_detects_toxicity_in_holdout_rows(spark):
    tables_dir = sample_tables("sf0.1")
    predictions = dict(
        collect_sorted_rows(jobs.toxicity_scores(spark, tables_dir), "doc_id", "toxic")
    )
    # Some low-quality documents are labelled toxic even though no offensive words remain in them.
    reliable_labels_df = LABELS.read(spark, tables_dir).where(
        "quality = 1 or toxic = 0"
    )
    labels = collect_sorted_rows(reliable_labels_df, "doc_id", "toxic")
    outcomes = [
        (toxic, predictions[doc_id]) for doc_id, toxic in labels if held_out(doc_id)
    ]
    assert np.mean([predicted for toxic, predicted in outcomes if toxic]) > 0.93
    assert np.mean([predicted for toxic, predicted in outcomes if not toxic]) < 0.005


def test_ignores_holdout_labels_and_scores_edge_case_texts(spark, tmp_path_factory):
    texts = [
        generate_text(n, 60) if n % 3 else "BUY!! NOW!! " * n for n in range(1, 90)
    ]
    texts += [*EDGE_CASE_TEXTS, generate_text("long", 200_000)]

    def compute_scores(flip_holdout):
        labels = [
            (n, int(((n + 1) % 3 > 0) != (flip_holdout and held_out(n))), 0)
            for n in range(89)
        ]
        labels += [(89, None, None), (9999, 1, 0)]
        tables_dir = write_corpus(tmp_path_factory.mktemp("corpus"), texts, labels)
        return collect_sorted_rows(jobs.quality_scores(spark, tables_dir))

    baseline = compute_scores(False)
    assert baseline == compute_scores(True)
    assert [row[:2] for row in baseline] == [
        (n, held_out(n)) for n in range(len(texts))
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3)
        for *_, score, predicted in baseline
    )
    assert [row[3] for row in baseline[:89]] == [int(n % 3 > 0) for n in range(1, 90)]


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.toxicity_scores])
@pytest.mark.parametrize(
    "texts", [[], EDGE_CASE_TEXTS], ids=["no_documents", "no_labels"]
)
def test_scores_default_to_one_half_without_labels(spark, tmp_path, job, texts):
    scores = collect_sorted_rows(job(spark, write_corpus(tmp_path, texts)), "score")
    assert scores == [(pytest.approx(0.5),)] * len(texts)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.RandomState(0).normal(size=(1500, 2))
    y_true = (features[:, 0] * features[:, 1] > 0).astype(int)
    y_pred = (
        Network.fit(features[:1000], y_true[:1000]).probabilities(features[1000:]) > 0.5
    )
    assert np.mean(y_pred == y_true[1000:]) > 0.93


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.RandomState(0)
    logits = rng.normal(0, 2, 20_000)
    y_true = (rng.random_sample(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, y_true) == pytest.approx(3, rel=0.1)


def test_chain_gives_low_weight_to_overfitted_upstream_classifier():
    # Each term identifies a group of four rows that share a fold and a random label.
    group_ids = np.arange(2000) // 4
    terms = Ragged(group_ids, np.arange(2001))
    labels = (np.random.RandomState(0).random_sample(500) < 0.5)[group_ids]
    classifiers = fit_classifier_chain(
        terms, np.column_stack([labels, labels]), group_ids % 5
    )
    in_sample_probs = classifiers[0].probabilities(terms, np.zeros((2000, 0)))
    assert in_sample_probs[labels].min() > in_sample_probs[~labels].max()
    assert classifiers[1].weights[-2] < 0.5


def test_rare_category_uses_upstream_classifier_prediction(spark):
    # The offensive words are synthetic. Each co-occurs with "severe" too rarely to be learned
    # from that label alone.
    rng = random.Random(0)
    offensive_words = [
        f"{letter}qq{letter}xz" for letter in "abcdefghijklmnopqrstuvwxyz"
    ]
    texts = [
        f"{generate_text(n, 3)} {rng.choice(offensive_words) if n % 2 else 'kind'}"
        for n in range(1200)
    ]
    label_rows = [(n, n % 2, int(n % 60 == 1)) for n in range(1200)] + [(1200, None, 1)]
    texts += [*EDGE_CASE_TEXTS, generate_text("long", 200_000)]
    docs = make_documents_df(spark, [*enumerate(texts), (0, texts[0])])
    labels_df = spark.createDataFrame(label_rows, "doc_id long, rude int, severe int")
    chain = ToxicityChain.fit(docs, labels_df, ["rude", "severe"])
    assert chain.links[1].weights[-2] > 1
    scored_df = docs.select("doc_id", chain.score(col("text")).alias("p")).select(
        "doc_id", "p.*"
    )
    rows = collect_sorted_rows(scored_df.where("doc_id is not null"))
    assert all(
        (p_rude > 0.5) == doc_id % 2 for doc_id, p_rude, _ in rows if doc_id < 1200
    )
    assert all(0 <= p <= 1 for row in rows for p in row[1:])


def test_training_sample_respects_row_and_byte_limits(spark):
    docs = make_documents_df(spark, [(n, f"{n:010}") for n in range(100)])
    labels_df = spark.range(50, 500).select(
        col("id").alias("doc_id"), lit(1).alias("label")
    )
    assert TrainingSample(max_rows=30).draw(docs, labels_df).count() == 30
    assert TrainingSample(max_bytes=125).draw(docs, labels_df).count() == 12
