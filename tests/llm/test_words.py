import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktide.llm.similarity import Similarity, compute_sketches
from clicktide.llm.words import split_words
from tests.llm.brute_force import shingles
from tests.llm.corpora import replace_words, generate_text

TEXTS = st.lists(st.none() | st.text("aAbé\0 \n\t", max_size=40), max_size=8)


@given(TEXTS)
@settings(deadline=None, database=None)
def test_hashed_shingle_overlap_matches_brute_force(texts):
    hash_sets = list(
        Similarity().sets(pa.array(["skipped", *texts], pa.string())[1:]).rows()
    )
    for text, hashes in zip(texts, hash_sets, strict=True):
        for other_text, other_hashes in zip(texts, hash_sets, strict=True):
            common_shingles = shingles(text) & shingles(other_text)
            assert len(np.intersect1d(hashes, other_hashes)) == len(common_shingles)


def test_word_hash_depends_on_every_byte():
    words = ["a" * offset + "b" + "a" * (40 - offset) for offset in range(41)] + [
        "a\0",
        "a",
        "a\0\0",
    ]
    assert len(set(split_words(pa.array([" ".join(words)])).hashes.values)) == len(
        words
    )


def test_lsh_band_collisions_match_theoretical_mean_and_variance():
    originals = [generate_text(seed, 109) for seed in range(400)]
    near_duplicates = [replace_words(text, (20, 50, 80)) for text in originals]
    original_bands, duplicate_bands = (
        np.array(
            compute_sketches(Similarity().sets(pa.array(texts)), 30, 2, 0)[
                2
            ].to_pylist()
        )
        for texts in (originals, near_duplicates)
    )
    collision_counts = (original_bands == duplicate_bands).sum(axis=1)
    collision_prob = 0.75**2
    assert abs(collision_counts.mean() - 30 * collision_prob) < 0.5
    assert collision_counts.var() < 1.25 * 30 * collision_prob * (1 - collision_prob)
