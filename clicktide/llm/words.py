"""Split batches of texts into words and shingles, represented as 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clicktide.llm.batches import Ragged, sizes_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"

# A word is a run of bytes with the same non-zero class.
WHITE_SPACE_BYTE_CLASSES = bytes(byte not in WHITE_SPACE for byte in range(256))
ALNUM_SYMBOL_BYTE_CLASSES = bytes(
    0 if byte in WHITE_SPACE else 1 if byte > 127 or chr(byte).isalnum() else 2
    for byte in range(256)
)

# The increment and the multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """Word hashes and spans. ``starts`` and ``ends`` are byte offsets into ``texts.values``."""

    texts: Ragged
    hashes: Ragged
    starts: np.ndarray
    ends: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def split_words(
    texts: pa.Array, byte_classes: bytes = WHITE_SPACE_BYTE_CLASSES, lower: bool = True
) -> Words:
    """Split each text into words and hash them. ``lower`` affects only ASCII letters."""
    data, offsets = Ragged.of_texts(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    class_ids = np.frombuffer(raw.translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(raw) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(class_ids[boundaries[:-1]] > 0)
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]
    data = np.frombuffer(raw, np.uint8)
    hashes = Ragged(
        hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)
    )
    return Words(Ragged(data, offsets), hashes, starts, ends)


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte spans in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,))
    hashes = mix64(
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.astype(np.uint64)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra_chunks = (sizes[long_spans] - 1) // 8
    chunk_offsets = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    span_indices = np.repeat(long_spans, n_extra_chunks)
    chunks = (
        uint64_view[starts[span_indices] + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(sizes[span_indices] - chunk_offsets, 8)]
    )
    chunks = mix64(mix64(chunks) + chunk_offsets.astype(np.uint64))
    hashes[long_spans] += Ragged(chunks, sizes_to_offsets(n_extra_chunks)).reduce(
        np.add
    )
    return mix64(hashes)


def hash_windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words starting at each word. Windows may cross row boundaries."""
    windows = words.copy()
    for step in range(1, min(width, len(words))):
        windows[:-step] *= GOLDEN_GAMMA
        windows[:-step] += words[step:]
    return mix64(windows)


def shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return each row's distinct ``width``-word shingles. A shorter non-empty row yields one."""
    sizes = words.sizes
    counts = np.maximum(sizes - width + 1, sizes > 0)
    offsets = sizes_to_offsets(counts)
    shingles = hash_windows(words.values, width)[
        concat_ranges(words.offsets[:-1], counts)
    ]
    for size in range(1, width):
        short_rows = np.flatnonzero(sizes == size)
        short_row_words = words.values[
            concat_ranges(words.offsets[short_rows], sizes[short_rows])
        ]
        shingles[offsets[short_rows]] = hash_windows(short_row_words, size)[::size]
    return Ragged(shingles, offsets).distinct()
