"""Deduplicate passages across documents using paragraph-level MinHash."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from clicktide.functions.columns import let
from clicktide.llm.batches import Ragged, map_batches, sizes_to_offsets, concat_ranges
from clicktide.llm.corpus import select_valid_texts, extract_span_text
from clicktide.llm.pasted import find_copied_passages
from clicktide.llm.similarity import (
    SKETCH_SCHEMA,
    Similarity,
    find_similar_groups,
    compute_sketches,
)
from clicktide.llm.words import Words, hash_windows, mix64, shingle_sets, split_words
from clicktide.operators.joins import broadcast_if_small
from clicktide.session import materialize, materialize_narrow, eager_shuffle_cleanup


class _Paragraphs(NamedTuple):
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    joined: np.ndarray
    words: Ragged


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, similarity: Similarity = Similarity()
) -> DataFrame:
    """Remove duplicate passages and return ``doc_id, text, removed_bytes, removed`` per document.

    Removes the spans found by ``repeated_paragraphs`` and by ``find_copied_passages``, which
    catches copies not delimited by line breaks. ``removed`` lists the spans in order, each with
    UTF-8 byte offsets ``start, end`` into the original text and ``source_id``, the earliest
    document containing the passage.

    Repeats within a single document and passages shorter than ``min_words`` are kept. A null text
    becomes an empty string. Duplicate input rows are each cleaned and do not match one another.
    """
    texts = select_valid_texts(docs)
    sorted_spans = sort_array(collect_list(struct("start", "end", "source_id")))
    with eager_shuffle_cleanup(docs.sparkSession):
        paragraphs = repeated_paragraphs(docs, min_words, similarity)
        merged = _merge_overlaps(
            paragraphs.union(find_copied_passages(docs, min_words))
        )
        removals = materialize_narrow(
            merged.groupBy("doc_id").agg(sorted_spans.alias("removed"))
        )
    spans = removals.select(explode("removed"))
    texts_with_spans = texts.join(broadcast_if_small(removals, spans), "doc_id", "left")
    removed = coalesce("removed", array())
    return texts_with_spans.select(
        "doc_id",
        coalesce(_remove_spans(col("text"), col("removed")), "text").alias("text"),
        aggregate(removed, lit(0), lambda acc, span: acc + span.end - span.start)
        .cast("long")
        .alias("removed_bytes"),
        removed.alias("removed"),
    )


def repeated_paragraphs(
    docs: DataFrame,
    min_words: int = 50,
    similarity: Similarity = Similarity(),
    hashes_per_band: int = 3,
    miss_rate: float = 1e-3,
    seed: int = 0,
) -> DataFrame:
    """Return duplicate paragraphs as ``doc_id, start, end, source_id``, with UTF-8 byte offsets.

    A paragraph has at least ``min_words`` words, on one line or on consecutive shorter lines.

    The band count is chosen so that a pair exactly at the threshold is missed with probability at
    most ``miss_rate``. Candidate pairs are verified by exact Jaccard similarity. Each connected
    component is kept in the document with the smallest id, ``source_id``, and marked for removal
    from all others. Multi-line paragraphs are trimmed to exclude leading and trailing lines that
    share no shingle with the retained copy. Spans may overlap.
    """
    texts = select_valid_texts(docs)
    n_bands = similarity.bands_needed(hashes_per_band, miss_rate)

    def sketch_batch(batch: pa.RecordBatch) -> list:
        row, *span_fields, words = _split_paragraphs(batch["text"], min_words)
        shingles = shingle_sets(words, similarity.shingle_words)
        return [
            batch["doc_id"].take(row),
            *span_fields,
            *compute_sketches(shingles, n_bands, hashes_per_band, seed),
        ]

    schema = f"doc_id bigint, start int, `end` int, joined boolean, {SKETCH_SCHEMA}"
    sketches = materialize(
        map_batches(texts, sketch_batch, schema).withColumn(
            "unit", monotonically_increasing_id()
        )
    )
    spans = sketches.select("unit", "doc_id", "start", "end")

    def with_texts(df: DataFrame) -> DataFrame:
        return extract_span_text(
            materialize(spans.join(broadcast_if_small(df), "unit")), texts
        )

    def explode_band_keys(df: DataFrame) -> DataFrame:
        return df.select("unit", "n_shingles", explode("bands").alias("key"))

    grouped = find_similar_groups(sketches, explode_band_keys, with_texts, similarity)
    span = struct("doc_id", "start", "end")
    canonical = F.min(struct("doc_id", -col("n_shingles"), span.alias("place")))
    clusters = grouped.groupBy("group").agg(
        canonical["place"].alias("source"), F.max("doc_id").alias("last_id")
    )
    clusters = materialize_narrow(
        clusters.where("source.doc_id < last_id").drop("last_id")
    )
    duplicates = materialize(
        grouped.join(broadcast_if_small(clusters), "group")
        .where("doc_id > source.doc_id")
        .select(
            span.alias("copy"),
            "source",
            col("source.doc_id").alias("source_id"),
            "joined",
        )
    )
    single_lines = duplicates.where("not joined").select("copy.*", "source_id")
    return single_lines.union(
        _trim_to_matching_lines(duplicates.where("joined"), texts, similarity)
    )


def _trim_to_matching_lines(
    duplicates: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Trim leading and trailing lines of each ``copy`` that share no shingle with ``source``."""
    shingle_size = similarity.shingle_words

    def trim_batch(batch: pa.RecordBatch) -> list:
        words = split_words(batch["ours"])
        source_shingles = similarity.sets(batch["theirs"])
        offsets = words.hashes.offsets
        shingles = Ragged(hash_windows(words.hashes.values, shingle_size), offsets)
        word_start = offsets[:-1].copy()
        word_end = offsets[1:].copy()
        for row, (copy, source) in enumerate(
            zip(shingles.rows(), source_shingles.rows(), strict=True)
        ):
            is_shared = np.isin(copy[: max(len(copy) - shingle_size + 1, 1)], source)
            word_start[row] += is_shared.argmax()
            word_end[row] -= is_shared[::-1].argmax()
        line_starts = np.union1d(_line_start_indices(words), offsets)
        word_start = line_starts[np.searchsorted(line_starts, word_start, "right") - 1]
        word_end = line_starts[np.searchsorted(line_starts, word_end)]
        byte_shift = batch["start"].to_numpy() - words.texts.offsets[:-1]
        start = words.starts[word_start] + byte_shift
        end = words.ends[word_end - 1] + byte_shift
        return [batch["doc_id"], start, end, batch["source_id"]]

    exploded = posexplode(array("copy", "source")).alias("is_source", "side")
    spans = duplicates.select("*", exploded).select(
        "copy", "source_id", "is_source", "side.*"
    )
    pairs = (
        extract_span_text(materialize(spans), texts)
        .repartition("copy")
        .groupBy("copy", "source_id")
        .agg(
            F.max(when(col("is_source") == 0, col("text"))).alias("ours"),
            F.max(when(col("is_source") == 1, col("text"))).alias("theirs"),
        )
        .select("copy.*", "source_id", "ours", "theirs")
    )
    return map_batches(
        pairs, trim_batch, "doc_id bigint, start int, `end` int, source_id bigint"
    )


def _line_start_indices(words: Words) -> np.ndarray:
    """Return the index of the first word after each line break."""
    return np.searchsorted(
        words.starts, np.flatnonzero(words.texts.values == ord("\n"))
    )


def _split_paragraphs(texts: pa.Array, min_words: int) -> _Paragraphs:
    """Split texts into whitespace-trimmed paragraphs of at least ``min_words`` words.

    A line of that length is its own paragraph. Shorter lines are merged up to the next blank line,
    and adjacent segments that are still too short are merged again. Merged lines are emitted both
    whole and as content-defined blocks, since a duplicate may start at any line without a marker.
    """
    words = split_words(texts)
    line_starts = _line_start_indices(words)
    paragraph_starts = line_starts[1:][np.diff(line_starts) == 0]
    boundaries = _add_long_segment_boundaries(
        words.hashes.offsets, line_starts, min_words
    )
    boundaries = _add_long_segment_boundaries(boundaries, paragraph_starts, min_words)
    block_boundaries = _add_content_defined_boundaries(
        boundaries, line_starts, words.hashes.values, min_words
    )
    spans = [
        np.column_stack([edges[:-1], edges[1:]])
        for edges in (boundaries, block_boundaries)
    ]
    word_start, word_end = np.unique(np.concatenate(spans), axis=0).T
    long_enough = word_end - word_start >= min_words
    word_start = word_start[long_enough]
    word_end = word_end[long_enough]
    sizes = word_end - word_start
    row = np.searchsorted(words.hashes.offsets, word_start, "right") - 1
    text_offset = words.texts.offsets[row]
    return _Paragraphs(
        row,
        words.starts[word_start] - text_offset,
        words.ends[word_end - 1] - text_offset,
        np.searchsorted(line_starts, word_start, "right")
        < np.searchsorted(line_starts, word_end),
        Ragged(
            words.hashes.values[concat_ranges(word_start, sizes)],
            sizes_to_offsets(sizes),
        ),
    )


def _add_long_segment_boundaries(
    boundaries: np.ndarray, breaks: np.ndarray, min_words: int
) -> np.ndarray:
    """Return ``boundaries`` plus the ``breaks`` that bound a segment of at least ``min_words``."""
    edges = np.union1d(boundaries, breaks)
    long_enough = np.diff(edges) >= min_words
    return np.unique(
        np.concatenate([boundaries, edges[:-1][long_enough], edges[1:][long_enough]])
    )


def _add_content_defined_boundaries(
    boundaries: np.ndarray, breaks: np.ndarray, word_hashes: np.ndarray, min_words: int
) -> np.ndarray:
    """Return ``boundaries`` plus the ``breaks`` selected by content-defined chunking.

    A break is selected if no boundary or lower-ranked break is closer than ``min_words``. Its rank
    is a hash of the two adjacent words, so duplicates split the same way regardless of position.
    """
    breaks = np.setdiff1d(breaks, boundaries)
    rank = mix64(mix64(word_hashes[breaks - 1]) + word_hashes[breaks])
    next_idx = np.searchsorted(boundaries, breaks)
    is_selected = (
        np.minimum(breaks - boundaries[next_idx - 1], boundaries[next_idx] - breaks)
        >= min_words
    )
    for lag in range(1, min(min_words, len(breaks))):
        far_enough = breaks[lag:] - breaks[:-lag] >= min_words
        rank_decreases = rank[lag:] < rank[:-lag]
        is_selected[lag:] &= far_enough | rank_decreases
        is_selected[:-lag] &= far_enough | ~rank_decreases
    return np.union1d(boundaries, breaks[is_selected])


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans per document, keeping the smallest ``source_id``."""
    window = Window.partitionBy("doc_id").orderBy("start", "end", "source_id")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn("opens", col("start") > prev_max_end)
        .withColumn("stretch", count_if("opens").over(window))
        .groupBy("doc_id", "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("source_id").alias("source_id"),
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the sorted byte ranges in ``spans`` from ``text``; null if ``spans`` is null."""

    def concat_remaining(text_bytes: Column) -> Column:
        parts = zip_with(
            array_prepend(spans.end, 0),
            array_append(spans.start, length(text_bytes)),
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )
        return array_join(parts, "")

    return when(spans.isNotNull(), let(text.cast("binary"), concat_remaining))
