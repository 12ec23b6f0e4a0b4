"""Shared tokenizer utilities: vocabulary loading and caching of word encodings."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from clicktide.llm.batches import Ragged

Source = TypeVar("Source")
Built = TypeVar("Built")

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Once the cache is full, uncached words are encoded once per batch. Frequent ones are cached early.
REMEMBERED_BYTES = 8 << 20


def read_vocabulary(path: str | None, default_name: str) -> bytes:
    """Read ``path`` on the submitting host, defaulting to ``$TOKENIZER_DIR/<default_name>``."""
    return Path(
        path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], default_name)
    ).read_bytes()


def cache_per_worker(
    spark: SparkSession, source: Source, build: Callable[[Source], Built]
) -> Callable[[], Built]:
    """Broadcast ``source`` and return a getter that caches ``build(source)`` per worker process."""
    broadcast = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Built:
        if "built" not in broadcast.value:
            broadcast.value["built"] = build(broadcast.value["source"])
        return broadcast.value["built"]

    return get_or_build


class CachedWordEncoder:
    """Encodes texts word by word, calling ``encode_words`` only on cache misses."""

    def __init__(self, encode_words: Callable[[pa.Array], Ragged]) -> None:
        self.encode_words = encode_words
        self.words = pa.array([], pa.large_binary())
        self.ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: Ragged, is_word_start: np.ndarray) -> Ragged:
        """Return token ids per text. No token may cross a byte boundary in ``is_word_start``."""
        is_boundary = np.append(is_word_start, True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        batch_words = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        # Build the hash table on the batch, which has far fewer words than the cache.
        batch_indices = (
            pc.index_in(self.words, batch_words.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(batch_words.dictionary), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached_words = batch_words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(
            len(uncached_words)
        )
        token_ids = self.ids
        if len(uncached_words):
            token_ids = pa.concat_arrays(
                [token_ids, self.encode_words(uncached_words).to_lists()]
            )
            if self.words.nbytes + self.ids.nbytes < REMEMBERED_BYTES:
                self.words, self.ids = (
                    pa.concat_arrays([self.words, uncached_words]),
                    token_ids,
                )
        ids_by_word = Ragged.of_lists(
            token_ids.take(cache_indices[batch_words.indices.to_numpy()])
        )
        return Ragged(
            ids_by_word.values,
            ids_by_word.offsets[np.searchsorted(boundaries, texts.offsets)],
        )
