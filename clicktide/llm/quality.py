"""Text quality classifier using pooled random-indexing word vectors and a small calibrated MLP.

In random indexing (Sahlgren, "An Introduction to Random Indexing", 2005) every word has a fixed,
sparse random *index vector*. Its *word vector* is the sum of the index vectors of its neighbors
across the corpus, so words that appear in similar contexts get similar vectors.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from clicktide.llm.batches import Ragged, limit_batch_size, map_batches
from clicktide.llm.corpus import select_valid_texts
from clicktide.llm.learning import TrainingSample, log_loss, minimize, sigmoid
from clicktide.llm.words import ALNUM_SYMBOL_BYTE_CLASSES, split_words

# Words are hashed to embedding table rows, so the table is 8 MB regardless of corpus size.
ROW_BITS, DIMENSIONS = 15, 64
INDEX_SIGNS = (1, -1, 1, -1)
POOLED_FEATURES, HIDDEN_UNITS = DIMENSIONS + 3, 16
WEIGHT_DECAY = 0.5
WORDS_PER_BLOCK, ROWS_PER_BLOCK = 4096, 512
KEEP_THRESHOLD = 0.3


@dataclass(frozen=True)
class Network:
    """MLP with standardized inputs, one ``tanh`` hidden layer and temperature-scaled logits."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray, seed: int = 0) -> "Network":
        """Train on the first 80% of the rows and calibrate the temperature on the rest."""
        split = len(targets) - len(targets) // 5
        num_rows = max(len(targets), 1)
        mean = features.sum(axis=0) / num_rows
        std = np.sqrt(((features - mean) ** 2).sum(axis=0) / num_rows) + 1e-6
        inputs = _with_bias((features - mean) / std)

        def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
            hidden, logits = _forward(inputs[:split], weights)
            errors = sigmoid(logits) - targets[:split]
            hidden_grad = np.outer(errors, weights[-HIDDEN_UNITS - 1 : -1]) * (
                1 - hidden[:, :-1] ** 2
            )
            gradient = np.append(inputs[:split].T @ hidden_grad, errors @ hidden)
            loss = (
                log_loss(logits, targets[:split]) + WEIGHT_DECAY / 2 * weights @ weights
            )
            return loss, gradient + WEIGHT_DECAY * weights

        num_weights = (inputs.shape[1] + 1) * HIDDEN_UNITS + 1
        weights = minimize(
            objective, np.random.RandomState(seed).normal(0, 0.1, num_weights)
        )
        logits = _forward(inputs[split:], weights)[1]
        return cls(mean, std, weights, fit_temperature(logits, targets[split:]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        inputs = _with_bias((features - self.centre) / self.spread)
        return sigmoid(_forward(inputs, self.weights)[1] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """Broadcast word vectors and the network that classifies their pooled features."""

    vectors: Broadcast
    network: Network

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample: TrainingSample = TrainingSample(),
    ) -> "QualityModel":
        """Train word vectors on all ``docs`` and the network on a sample of ``labels``.

        ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Null labels and labels
        with no matching document are ignored. With no labels, every text scores 0.5.
        """
        vectors = docs.sparkSession.sparkContext.broadcast(
            train_word_vectors(docs, sample.seed)
        )

        def pool_batch(batch: pa.RecordBatch) -> list:
            offsets = POOLED_FEATURES * np.arange(len(batch) + 1)
            features = Ragged(
                pool_features(batch["text"], vectors.value).ravel(), offsets
            )
            return [batch["draw"], batch["label"], features.to_lists()]

        valid_labels = labels.select(
            "doc_id", (col("quality") == 1).cast("int").alias("label")
        ).dropna()
        schema = "draw bigint, label int, features array<double>"
        examples = map_batches(sample.draw(docs, valid_labels), pool_batch, schema)
        return cls(
            vectors, Network.fit(*_collect_in_sample_order(examples), sample.seed)
        )

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null is scored as empty."""
        vectors, network = self.vectors, self.network

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            # Round because floating-point error in the matrix product varies with batch size.
            return pa.array(
                network.probabilities(pool_features(texts, vectors.value)).round(9)
            )

        return predict_quality(text)


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Fit a model on ``docs`` and keep rows scoring at least ``threshold``, duplicates included."""
    meets_threshold = QualityModel.fit(docs, labels).score(col("text")) >= threshold
    return docs.where(col("doc_id").isNotNull() & meets_threshold)


def train_word_vectors(docs: DataFrame, seed: int = 0) -> np.ndarray:
    """Train an embedding table of mean-centered, L2-normalized random-indexing vectors."""

    def accumulate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (len(INDEX_SIGNS), 1 << ROW_BITS)
        index_vectors = np.random.RandomState(seed).randint(
            DIMENSIONS, size=shape, dtype=np.uint8
        )
        sums = np.zeros((1 << ROW_BITS, DIMENSIONS), np.int64)
        neighbor_counts = np.zeros(1 << ROW_BITS, np.int64)
        for batch in batches:
            words = _embedding_indices(batch["text"])
            adjacent = np.flatnonzero(np.diff(words.owners) == 0)
            left = words.values[adjacent]
            right = words.values[adjacent + 1]
            for word, neighbor in ((left, right), (right, left)):
                neighbor_counts += np.bincount(word, minlength=len(neighbor_counts))
                for dimension, sign in zip(index_vectors, INDEX_SIGNS, strict=True):
                    np.add.at(
                        sums.ravel(), word * DIMENSIONS + dimension[neighbor], sign
                    )
        seen = np.flatnonzero(neighbor_counts)
        yield pa.record_batch(
            [seen, neighbor_counts[seen], *sums[seen].T], ["row", *sum_cols]
        )

    limit_batch_size(docs.sparkSession)
    sum_cols = ["neighbours", *(f"d{dimension}" for dimension in range(DIMENSIONS))]
    schema = ", ".join(f"`{name}` bigint" for name in ["row", *sum_cols])
    partial_sums = (
        select_valid_texts(docs).select("text").mapInArrow(accumulate, schema)
    )
    return _normalize_vectors(partial_sums.groupBy("row").sum(*sum_cols).toArrow())


def _normalize_vectors(totals: pa.Table) -> np.ndarray:
    """Mean-center and L2-normalize the summed context vectors, in blocks to limit copying."""
    blocks = totals.to_batches(ROWS_PER_BLOCK)
    global_sums = np.zeros(DIMENSIONS + 1, np.int64)
    for block in blocks:
        global_sums += [column.to_numpy().sum() for column in block.columns[1:]]
    vectors = np.zeros((1 << ROW_BITS, DIMENSIONS), np.float32)
    for block in blocks:
        indices, counts, *sums = (column.to_numpy() for column in block.columns)
        centered = np.column_stack(sums) - np.outer(
            counts, global_sums[1:] / max(global_sums[0], 1)
        )
        vectors[indices] = centered / (
            np.linalg.norm(centered, axis=1, keepdims=True) + 1e-9
        )
    return vectors


def _collect_in_sample_order(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect features and labels sorted by ``draw, label``, avoiding an extra feature copy."""
    table = sample.toArrow()
    labels = table["label"].to_numpy()
    order = np.lexsort((labels, table["draw"].to_numpy()))
    features = np.empty((len(table), POOLED_FEATURES))
    positions = np.argsort(order)
    for chunk in table["features"].chunks:
        chunk_positions, positions = np.split(positions, [len(chunk)])
        features[chunk_positions] = (
            chunk.flatten().to_numpy().reshape(-1, POOLED_FEATURES)
        )
    return features, labels[order]


def pool_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean vector, its norm, mean neighbor similarity and log word count."""
    words = _embedding_indices(texts)
    sums = np.zeros((len(texts), DIMENSIONS))
    similarity = np.zeros(len(texts))
    for text_idx, word_ids in enumerate(words.rows()):
        for start in range(0, len(word_ids), WORDS_PER_BLOCK):
            block = vectors.take(word_ids[start : start + WORDS_PER_BLOCK + 1], axis=0)
            sums[text_idx] += block[:WORDS_PER_BLOCK].sum(axis=0)
            similarity[text_idx] += np.vdot(block[:-1], block[1:])
    word_counts = np.maximum(words.sizes, 1)
    means = sums / word_counts[:, None]
    return np.column_stack(
        [
            means,
            np.linalg.norm(means, axis=1),
            similarity / word_counts,
            np.log1p(words.sizes),
        ]
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Find the temperature that minimizes cross-entropy on held-out logits.

    Targets are smoothed as in Platt scaling, so a small, perfectly classified sample does not
    push every probability to 0 or 1. Returns 1.0 (no scaling) unless both classes are present.
    """
    num_pos = np.sum(targets == 1)
    num_neg = np.sum(targets == 0)
    if not num_pos or not num_neg:
        return 1.0
    smoothed = np.where(targets == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    return float(
        min(np.geomspace(0.1, 10, 201), key=lambda t: log_loss(logits / t, smoothed))
    )


def _embedding_indices(texts: pa.Array) -> Ragged:
    """Hash words to embedding rows, keeping case and symbol runs because both signal quality."""
    hashes = split_words(texts, ALNUM_SYMBOL_BYTE_CLASSES, lower=False).hashes
    return Ragged((hashes.values >> (64 - ROW_BITS)).view(np.int64), hashes.offsets)


def _with_bias(values: np.ndarray) -> np.ndarray:
    return np.column_stack([values, np.ones(len(values))])


def _forward(inputs: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden_weights = weights[: -HIDDEN_UNITS - 1]
    output_weights = weights[-HIDDEN_UNITS - 1 :]
    hidden = _with_bias(np.tanh(inputs @ hidden_weights.reshape(-1, HIDDEN_UNITS)))
    return hidden, hidden @ output_weights
