"""Detect passages copied verbatim into the middle of a paragraph or across several paragraphs.

Paragraph signatures miss these because the enclosing paragraphs differ. Winnowing (Schleimer,
Wilkerson and Aiken, 2003) selects the shingle with the smallest hash from every *window* of
``min_words`` words, so two texts that share a window select the same *anchor* from it.
Consecutive windows with the same anchor form a *chunk*, which is stored as a single row.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from clicktide.llm.batches import Ragged, map_batches, concat_ranges
from clicktide.llm.corpus import select_valid_texts
from clicktide.llm.words import GOLDEN_GAMMA, hash_windows, mix64, split_words
from clicktide.operators.joins import broadcast_if_small
from clicktide.session import materialize, materialize_narrow, temporary_folder


class _Chunks(NamedTuple):
    """``windows`` holds window hashes per chunk; ``starts`` and ``ends`` are their byte offsets."""

    row: np.ndarray
    anchor: np.ndarray
    windows: Ragged
    starts: np.ndarray
    ends: np.ndarray


def find_copied_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Find all runs of ``min_words`` or more words that also occur in a document with a smaller id.

    Returns ``doc_id, start, end, source_id``, with UTF-8 byte offsets; spans may overlap.
    ``source_id`` is the earliest document containing any window of the span.

    A chunk that appears in full in an earlier document is a duplicate without further checks. When
    distinct chunks share an anchor, each is expanded into windows in its earliest document, and
    each window is matched to its own earliest document. No pairs are generated, however many texts
    share a passage. Chunks and windows are compared by their anchor and their own 64-bit hash.
    """
    texts = select_valid_texts(docs)
    chunk_key = ["anchor", "digest"]
    with temporary_folder(docs.sparkSession) as temp_dir:
        chunks = map_batches(
            texts,
            lambda batch: _build_chunk_rows(batch, min_words),
            "anchor bigint, digest bigint, doc_id bigint, start int, `end` int",
        )
        chunks = materialize(chunks, f"{temp_dir}/stretches")
        digests_differ = (F.min("digest") < F.max("digest")).alias("varied")
        shared_chunks = _filter_shared_keys(
            chunks, ["anchor"], digests_differ, f"{temp_dir}/anchors"
        )
        shared_chunks = materialize_narrow(shared_chunks)
    first_seen = shared_chunks.groupBy(*chunk_key, "varied").agg(
        F.min("doc_id").alias("doc_id")
    )
    first_seen = materialize_narrow(first_seen)
    partial_matches = _find_repeated_spans(first_seen.where("varied"), texts, min_words)
    sources = materialize_narrow(
        first_seen.withColumn("source_id", col("doc_id"))
        .unionByName(partial_matches, allowMissingColumns=True)
        .groupBy(*chunk_key)
        .agg(F.min("doc_id").alias("first_id"), F.min("source_id").alias("source_id"))
    )
    full_matches = shared_chunks.join(sources, chunk_key).where("doc_id > first_id")
    span_cols = ["doc_id", "start", "end", "source_id"]
    return full_matches.select(*span_cols).union(partial_matches.select(*span_cols))


def _filter_shared_keys(
    df: DataFrame, key_cols: list[str], agg_expr: Column, path: str
) -> DataFrame:
    """Keep rows whose key occurs in multiple documents, adding ``agg_expr`` computed per key.

    ``df`` should already be materialized. The keys are materialized at ``path`` so that the two
    shuffles of ``df`` need not be on disk at the same time.
    """
    keys = df.groupBy(*key_cols).agg(
        agg_expr, (F.min("doc_id") < F.max("doc_id")).alias("several")
    )
    return df.join(
        materialize_narrow(keys.where("several").drop("several"), path), key_cols
    )


def _find_repeated_spans(
    chunks: DataFrame, texts: DataFrame, min_words: int
) -> DataFrame:
    """Return the span of duplicate windows in each occurrence of a ``doc_id, digest`` chunk."""
    doc_digests = chunks.groupBy("doc_id").agg(collect_list("digest").alias("digests"))
    doc_digests = materialize_narrow(doc_digests)
    candidates = texts.join(
        broadcast_if_small(doc_digests.select("doc_id")), "doc_id", "left_semi"
    )
    windows = map_batches(
        candidates.join(doc_digests, "doc_id"),
        lambda batch: _build_window_rows(batch, min_words),
        "anchor bigint, hash bigint, doc_id bigint, digest bigint, "
        "origin int, start int, `end` int",
    )
    with temporary_folder(texts.sparkSession) as temp_dir:
        windows = materialize(windows, f"{temp_dir}/windows")
        source_id = F.min("doc_id").alias("source_id")
        return materialize_narrow(
            _filter_shared_keys(
                windows, ["anchor", "hash"], source_id, f"{temp_dir}/sources"
            )
            .where("doc_id > source_id")
            .groupBy("doc_id", "anchor", "digest", "origin")
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                F.min("source_id").alias("source_id"),
            )
        )


def _split_chunks(texts: pa.Array, min_words: int) -> _Chunks:
    """Group the texts' sliding windows into chunks, with each window in exactly one chunk."""
    shingle_size = (min_words + 1) // 2
    max_offset = min_words - shingle_size
    words = split_words(texts)
    n_windows = np.maximum(words.hashes.sizes - min_words + 1, 0)
    word_idx = concat_ranges(words.hashes.offsets[:-1], n_windows)
    row = np.repeat(np.arange(len(n_windows)), n_windows)
    shingles = hash_windows(words.hashes.values, shingle_size)
    window_shingles = sliding_window_view(
        np.pad(shingles, (0, max_offset + 1)), len(shingles)
    ).T
    anchor = window_shingles[:, : max_offset + 1].min(axis=1)[word_idx]
    is_boundary = np.ones(len(word_idx) + 1, bool)
    is_boundary[1:-1] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    run_sizes = np.diff(np.flatnonzero(is_boundary))
    # A repeating phrase has the same anchor throughout. Split long runs into several chunks so
    # that all windows in a chunk overlap and any subset of them forms one contiguous span.
    chunk_starts = np.flatnonzero(
        concat_ranges(np.zeros_like(run_sizes), run_sizes) % min_words == 0
    )
    window_hashes = mix64(
        shingles[word_idx] * GOLDEN_GAMMA + shingles[word_idx + max_offset]
    )
    text_offset = words.texts.offsets[row]
    return _Chunks(
        row[chunk_starts],
        anchor[chunk_starts].view(np.int64),
        Ragged(window_hashes.view(np.int64), np.append(chunk_starts, len(word_idx))),
        words.starts[word_idx] - text_offset,
        words.ends[word_idx + min_words - 1] - text_offset,
    )


def _build_chunk_rows(batch: pa.RecordBatch, min_words: int) -> list:
    """Build one row per chunk with its anchor, window digest, document id and byte offsets."""
    row, anchor, windows, starts, ends = _split_chunks(batch["text"], min_words)
    return [
        anchor,
        windows.reduce(np.add),
        batch["doc_id"].take(row),
        starts[windows.offsets[:-1]],
        ends[windows.offsets[1:] - 1],
    ]


def _build_window_rows(batch: pa.RecordBatch, min_words: int) -> list:
    """Build one row per window of the chunks in each text's ``digests``, with the chunk's start."""
    row, anchor, windows, starts, ends = _split_chunks(batch["text"], min_words)
    digest = windows.reduce(np.add)
    target_digests = Ragged.of_lists(batch["digests"])
    # Salt digests with the row index so they do not match across texts in the batch.
    is_selected = np.isin(digest + row, target_digests.values + target_digests.owners)
    window_idx = np.flatnonzero(np.repeat(is_selected, windows.sizes))
    chunk_idx = windows.owners[window_idx]
    return [
        anchor[chunk_idx],
        windows.values[window_idx],
        batch["doc_id"].take(row[chunk_idx]),
        digest[chunk_idx],
        starts[windows.offsets[chunk_idx]],
        starts[window_idx],
        ends[window_idx],
    ]
