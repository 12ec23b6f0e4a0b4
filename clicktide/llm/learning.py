"""Shared classifier utilities: bounded training samples, a holdout split and an optimiser."""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, crc32, lit, octet_length, xxhash64

from clicktide.llm.corpus import select_valid_texts
from clicktide.session import materialize


@dataclass(frozen=True)
class TrainingSample:
    """Sampler that caps labelled rows and text bytes, since models are fitted on one machine."""

    max_rows: int = 20_000
    max_bytes: int = 128 << 20
    seed: int = 0

    def draw(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Return a random sample of the labelled documents as ``draw, text, label``.

        ``labels`` has columns ``doc_id, label``. ``draw`` is a hash of the text, so duplicates
        can be kept on the same side of any split.
        """
        texts = select_valid_texts(docs)
        sort_key = xxhash64(lit(self.seed), "doc_id")
        sampled_labels = (
            labels.join(texts, "doc_id", "left_semi")
            .orderBy(sort_key, "label")
            .limit(self.max_rows)
        )
        sample = texts.join(broadcast(sampled_labels), "doc_id").select(
            xxhash64(lit(self.seed), "text").alias("draw"), "text", "label"
        )
        sample = materialize(sample.distinct())
        sizes_df = (
            sample.select("draw", octet_length("text"))
            .orderBy("draw")
            .limit(self.max_rows)
        )
        hashes, sizes = np.array(sizes_df.collect(), np.int64).reshape(-1, 2).T
        in_budget = hashes[np.cumsum(sizes) <= self.max_bytes]
        return (
            sample.where(col("draw") <= int(in_budget[-1]))
            if len(in_budget)
            else sample.limit(0)
        )


def is_held_out(doc_id: Column) -> Column:
    """Return true for the 20% of documents held out for model evaluation."""
    return crc32(doc_id.cast("string")) % 5 == 0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def log_loss(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the summed cross-entropy, whose logit gradient is ``sigmoid(logits) - targets``."""
    return float(np.sum(np.logaddexp(0, logits) - targets * logits))


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    max_iter: int = 200,
) -> np.ndarray:
    """Find a local minimum with L-BFGS. ``objective`` must return its value and gradient."""
    x, history = x0, deque(maxlen=10)
    value, grad = objective(x)
    for _ in range(max_iter):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(1.0, np.linalg.norm(grad))
        for step, grad_diff in history:
            direction = (
                direction
                + (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
            )
        for step_size in 0.5 ** np.arange(30):
            new_value, new_grad = objective(x + step_size * direction)
            if new_value <= value + 1e-4 * step_size * (grad @ direction):
                break
        if not value - new_value > 1e-7 * max(1.0, abs(value)):
            break
        if direction @ (new_grad - grad) > 0:
            history.append((step_size * direction, new_grad - grad))
        x = x + step_size * direction
        value = new_value
        grad = new_grad
    return x
