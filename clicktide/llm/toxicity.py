"""Multi-label toxicity scoring with a chain of linear classifiers.

Each model in the chain (Read et al., "Classifier Chains for Multi-label Classification", 2011)
uses a text's words and the probabilities of all preceding categories as features. Training uses
out-of-fold probabilities, so label leakage does not cause later models to overweight them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrow_udf,
    col,
    lit,
    lower,
    split,
)

from clicktide.llm.batches import Ragged, map_batches
from clicktide.llm.learning import TrainingSample, log_loss, minimize, sigmoid
from clicktide.llm.words import ALNUM_SYMBOL_BYTE_CLASSES, hash_spans, split_words

# English seed words used to assign categories to texts already labelled as toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("beat", "hurt", "kill", "murder", "shoot", "stab"),
}
# Word prefixes of these byte lengths are added as stems, so inflected forms share features.
STEM_BYTES = (4, 6)
TERMS_PER_CATEGORY, MIN_EXAMPLES = 1000, 3
WEIGHT_DECAY = 0.01


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression for one category, with weights for terms, earlier categories and bias."""

    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        terms: Ragged,
        previous_probs: np.ndarray,
        targets: np.ndarray,
        train_mask: np.ndarray,
    ):
        """Select terms and fit the weights, using only the rows in ``train_mask`` for both."""
        selected_terms, correlations = _select_correlated_terms(
            terms, train_mask & targets, train_mask
        )
        row, column = _find_term_occurrences(terms, selected_terms)
        row, column = (np.cumsum(train_mask) - 1)[row[train_mask[row]]], column[
            train_mask[row]
        ]
        dense = np.column_stack([previous_probs, np.ones(len(train_mask))])[train_mask]
        y_train = targets[train_mask]
        # Scaling by correlation regularizes weakly correlated terms more heavily.
        scale = np.append(correlations, np.ones(dense.shape[1]))

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = scale * params
            logits = (
                np.bincount(row, weights[column], len(dense))
                + dense @ weights[len(selected_terms) :]
            )
            errors = sigmoid(logits) - y_train
            gradient = np.append(
                np.bincount(column, errors[row], len(selected_terms)), errors @ dense
            )
            loss = log_loss(logits, y_train) + WEIGHT_DECAY / 2 * params @ params
            return loss, scale * gradient + WEIGHT_DECAY * params

        return cls(selected_terms, scale * minimize(objective, np.zeros(len(scale))))

    def probabilities(self, terms: Ragged, previous_probs: np.ndarray) -> np.ndarray:
        """Predict the probability of the category for each row."""
        row, column = _find_term_occurrences(terms, self.terms)
        term_logits = np.bincount(row, self.weights[column], len(previous_probs))
        chain_logits = (previous_probs * self.weights[len(self.terms) : -1]).sum(axis=1)
        return sigmoid(term_logits + chain_logits + self.weights[-1])


@dataclass(frozen=True)
class ToxicityChain:
    """A chain with one classifier per category in ``links``. Their terms index ``vocabulary``."""

    categories: tuple[str, ...]
    vocabulary: np.ndarray
    links: tuple[CategoryClassifier, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        sample: TrainingSample = TrainingSample(),
        folds: int = 5,
    ) -> "ToxicityChain":
        """Fit the ``categories`` in order, from the 0/1 columns of the same names in ``labels``.

        Rows with a null label or no matching document are ignored. With no training rows, every
        predicted probability is 0.5.
        """
        targets = array(*(col(name).cast("int") == 1 for name in categories)).alias(
            "label"
        )
        valid_labels = labels.dropna(subset=list(categories)).select("doc_id", targets)
        return cls._from_examples(sample.draw(docs, valid_labels), categories, folds)

    @classmethod
    def fit_from_flag(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS,
        sample: TrainingSample = TrainingSample(),
        folds: int = 5,
    ) -> "ToxicityChain":
        """Like ``fit``, but from a single ``toxic`` flag, which becomes the last category.

        A toxic text is a positive example of a category if it contains any of its seed words.
        """
        valid_labels = labels.select(
            "doc_id", (col("toxic") == 1).alias("label")
        ).dropna()
        is_toxic = col("label")
        words = split(lower("text"), r"\P{L}+")
        category_flags = [
            is_toxic & arrays_overlap(words, lit(list(terms)))
            for terms in seeds.values()
        ]
        examples = sample.draw(docs, valid_labels).withColumn(
            "label", array(*category_flags, is_toxic)
        )
        return cls._from_examples(examples, [*seeds, "toxic"], folds)

    @classmethod
    def _from_examples(
        cls, examples: DataFrame, categories: Sequence[str], folds: int
    ) -> "ToxicityChain":
        def hash_batch(batch: pa.RecordBatch) -> list:
            terms = hash_terms(batch["text"]).distinct()
            return [batch["draw"], batch["label"], terms.to_lists()]

        schema = "draw bigint, label array<boolean>, terms array<int>"
        rows = map_batches(examples, hash_batch, schema).toArrow().sort_by("draw")
        hashes = Ragged.of_lists(rows["terms"].combine_chunks())
        encoded_terms = pa.array(hashes.values).dictionary_encode()
        targets = (
            rows["label"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        classifiers = fit_classifier_chain(
            Ragged(encoded_terms.indices.to_numpy(), hashes.offsets),
            targets.reshape(-1, len(categories)),
            rows["draw"].to_numpy() % folds,
        )
        selected_terms = np.unique(np.concatenate([clf.terms for clf in classifiers]))
        classifiers = tuple(
            CategoryClassifier(np.searchsorted(selected_terms, clf.terms), clf.weights)
            for clf in classifiers
        )
        return cls(
            tuple(categories),
            encoded_terms.dictionary.to_numpy()[selected_terms],
            classifiers,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict a probability matrix with one row per text and one column per category."""
        hashes = hash_terms(texts)
        term_ids = (
            pc.index_in(hashes.values, pa.array(self.vocabulary))
            .fill_null(-1)
            .to_numpy()
        )
        terms = Ragged(term_ids, hashes.offsets).where(term_ids >= 0).distinct()
        probs = np.zeros((len(texts), 0))
        for clf in self.links:
            probs = np.column_stack([probs, clf.probabilities(terms, probs)])
        return probs

    def score(self, text: Column) -> Column:
        """Return a struct of category probabilities for the whole text, treating null as empty."""

        @arrow_udf(", ".join(f"`{name}` double" for name in self.categories))
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                list(self.probabilities(texts).T), self.categories
            )

        return toxicity(text)


def fit_classifier_chain(
    terms: Ragged, targets: np.ndarray, fold_ids: np.ndarray
) -> list[CategoryClassifier]:
    """Fit a model per ``targets`` column, using the preceding models' out-of-fold probabilities."""
    classifiers = []
    previous_probs = np.zeros((len(fold_ids), 0))
    for target in targets.T:
        classifiers.append(
            CategoryClassifier.fit(
                terms, previous_probs, target, np.ones(len(fold_ids), bool)
            )
        )
        if len(classifiers) < targets.shape[1]:
            oof_probs = np.zeros(len(fold_ids))
            for holdout_mask in (
                fold_ids == fold_id for fold_id in np.unique(fold_ids)
            ):
                clf = CategoryClassifier.fit(
                    terms, previous_probs, target, ~holdout_mask
                )
                oof_probs[holdout_mask] = clf.probabilities(terms, previous_probs)[
                    holdout_mask
                ]
            previous_probs = np.column_stack([previous_probs, oof_probs])
    return classifiers


def hash_terms(texts: pa.Array) -> Ragged:
    """Return 32-bit hashes of each text's lower-cased words and their stems."""
    words = split_words(texts, ALNUM_SYMBOL_BYTE_CLASSES)
    stems = (
        ~hash_spans(
            words.texts.values,
            words.starts,
            np.minimum(words.ends - words.starts, size),
        )
        for size in STEM_BYTES
    )
    hashes = np.column_stack(
        [values.astype(np.int32) for values in (words.hashes.values, *stems)]
    )
    return Ragged(hashes.ravel(), hashes.shape[1] * words.hashes.offsets)


def _select_correlated_terms(
    terms: Ragged, positive_mask: np.ndarray, train_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms most correlated with the positive class, and their correlations."""
    vocab_size = terms.values.max(initial=0) + 1
    positive_counts = np.bincount(
        terms.values[np.repeat(positive_mask, terms.sizes)], minlength=vocab_size
    )
    candidates = np.flatnonzero(positive_counts >= MIN_EXAMPLES)
    doc_freq = np.bincount(
        terms.values[np.repeat(train_mask, terms.sizes)], minlength=vocab_size
    )[candidates]
    n_rows = float(train_mask.sum())
    n_positive = float(positive_mask.sum())
    denominator = np.sqrt(
        doc_freq * (n_rows - doc_freq) * n_positive * (n_rows - n_positive)
    )
    correlations = (
        n_rows * positive_counts[candidates] - doc_freq * n_positive
    ) / np.maximum(denominator, 1)
    top_indices = np.argsort(-correlations, kind="stable")[:TERMS_PER_CATEGORY]
    top_indices = top_indices[correlations[top_indices] > 0]
    return candidates[top_indices], correlations[top_indices]


def _find_term_occurrences(
    terms: Ragged, selected_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and ``selected_terms`` index of each occurrence of a selected term."""
    term_to_column = np.full(
        max(terms.values.max(initial=0), selected_terms.max(initial=0)) + 1,
        -1,
        np.int32,
    )
    term_to_column[selected_terms] = np.arange(len(selected_terms))
    columns = term_to_column[terms.values]
    matches = Ragged(columns, terms.offsets).where(columns >= 0)
    return matches.owners, matches.values
