"""SentencePiece encoding and decoding for DataFrames, using suffix-array matching.

The uncached words in each batch are concatenated and indexed with a suffix array. Two binary
searches per piece find all its occurrences, which form the edges of a lattice. The edges are
sorted by position and relaxed from left to right, vectorized across all words.

A BPE segmentation is not the highest-scoring path. It is the unique path on which every adjacent
pair of pieces, encoded in isolation, yields that same pair (Berglund and van der Merwe,
"Formalizing BPE Tokenization", 2023). Relaxing by that rule gives exactly the same ids as the
``sentencepiece`` library.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    make_valid_utf8,
    regexp_replace,
    replace,
    when,
)
from sentencepiece import SentencePieceProcessor

from clicktide.llm.batches import (
    Ragged,
    limit_batch_size,
    sizes_to_offsets,
    concat_ranges,
)
from clicktide.llm.tokens import CachedWordEncoder, cache_per_worker, read_vocabulary

DEFAULT_MODEL = "piece_bpe_32k.model"
# SentencePiece's whitespace marker and its decoded form of the unknown piece.
SPACE_MARK, UNKNOWN_MARK = "▁", " ⁇ "
PROBE_TEXTS = [
    "Plain words,  wide   gaps\tand\nlines ",
    " ﬁ Ａ unbelievably \U0010fffd",
]


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode ``text`` into an ``ids array<int>`` column, replacing any existing ``ids``.

    Null and empty texts produce no ids. All rows and all other columns are preserved. The model
    must be a BPE model with byte fallback and no text normalization.
    """
    get_lattice = _broadcast_lattice(docs, model_path)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return get_lattice().encode(texts).to_lists()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each column reference.
    return docs.withColumn(
        "ids", encode.asNondeterministic()(_normalize_for_model(col("text")))
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``text`` column, replacing any existing ``text``.

    This is the inverse of ``encode_pieces``, except that a literal U+2581 decodes to a space. Null
    ``ids`` decode to an empty string. Control pieces are dropped, out-of-vocabulary ids decode to
    ``UNKNOWN_MARK``, and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    get_lattice = _broadcast_lattice(encoded, model_path)

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return get_lattice().decode(ids).to_binary().cast(pa.binary())

    decoded = make_valid_utf8(decode.asNondeterministic()("ids").cast("string"))
    return encoded.withColumn("text", regexp_replace(decoded, r"\A ", ""))


def _normalize_for_model(text: Column) -> Column:
    """Replace whitespace markers with spaces and prepend a space, as SentencePiece does."""
    prefixed = concat(lit(" "), replace(text, lit(SPACE_MARK), lit(" ")))
    return when(text != "", prefixed)


def _broadcast_lattice(df: DataFrame, model_path: str | None):
    model = read_vocabulary(model_path, DEFAULT_MODEL)
    ids = PieceLattice(model).encode(pa.array([f" {probe}" for probe in PROBE_TEXTS]))
    if ids.to_lists().to_pylist() != SentencePieceProcessor(model_proto=model).encode(
        PROBE_TEXTS
    ):
        raise ValueError("expected a BPE model that does not normalise text")
    limit_batch_size(df.sparkSession)
    return cache_per_worker(df.sparkSession, model, PieceLattice)


class PieceLattice:
    """Vectorized batch encoder and decoder for a SentencePiece BPE model."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        surfaces, scores, vocab, byte_ids = [], {}, {}, []
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id).replace(SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                byte_ids.append(piece_id)
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_unknown(piece_id) or processor.is_control(piece_id):
                surfaces.append(UNKNOWN_MARK.encode() * processor.is_unknown(piece_id))
            else:
                scores[piece], vocab[piece] = processor.get_score(piece_id), piece_id
                surfaces.append(piece.encode())
        if len(byte_ids) != 256:
            raise ValueError("expected a model with byte fallback")
        self.byte_ids = np.array(byte_ids, np.int32)
        self.unknown_id = processor.unk_id()
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.sizes = Ragged.of_texts(self.surfaces).sizes
        self.merges = _MergeOrder(scores, vocab, len(surfaces))
        self.pieces = np.array(
            sorted(self.merges.reachable, key=surfaces.__getitem__), np.int32
        )
        self.width = max(8, self.sizes.max())
        self.lowest, self.highest = (
            np.array(
                [surfaces[piece].ljust(self.width, pad_byte) for piece in self.pieces]
            )
            for pad_byte in (b"\x00", b"\xff")
        )
        self.memory = CachedWordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text to ids, assuming no piece has a space after a non-space character."""
        data = Ragged.of_texts(texts)
        is_space = data.values == ord(" ")
        return self.memory.encode(data, is_space & ~np.roll(is_space, 1))

    def decode(self, ids: pa.Array) -> Ragged:
        """Decode each list of ids to bytes."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        flat = np.where((flat >= 0) & (flat < len(self.sizes)), flat, self.unknown_id)
        piece_bytes = Ragged.of_texts(self.surfaces.take(flat))
        row_offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return Ragged(piece_bytes.values, piece_bytes.offsets[row_offsets])

    def _encode_words(self, words: pa.Array) -> Ragged:
        text = Ragged.of_texts(words)
        size = len(text.values)
        start, end, piece = self._edges(text)
        # Positions that no edge spans split the lattice into independent segments.
        num_started = np.cumsum(np.bincount(start, minlength=size + 1))
        num_ended = np.cumsum(np.bincount(end, minlength=size + 1))
        boundaries = np.flatnonzero(np.append(0, num_started[:-1]) == num_ended)
        segment_start = np.repeat(boundaries[:-1], np.diff(boundaries))[start]
        last_piece = self._relax(start, end, piece, segment_start, size)
        unmatched = np.flatnonzero((num_started == num_ended)[:-1])
        last_piece[unmatched + 1] = self.byte_ids[text.values[unmatched]]

        is_piece_end = np.zeros(size + 1, bool)
        pos, stop = boundaries[1:], boundaries[:-1]
        while len(pos):
            is_piece_end[pos] = True
            pos = pos - self.sizes[last_piece[pos]]
            pos, stop = pos[pos > stop], stop[pos > stop]
        return Ragged(last_piece[1:], text.offsets).where(is_piece_end[1:])

    def _edges(self, text: Ragged) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and id of every occurrence of a piece within a word."""
        size = len(text.values)
        padded = np.pad(text.values, (0, self.width))
        # Suffixes only need sorting up to the maximum piece length. Presorting on the first eight
        # bytes as integers leaves little work for the string sort.
        suffixes = np.ndarray(size, f"S{self.width}", padded, strides=(1,))
        order = (
            np.ndarray(size, ">u8", padded, strides=(1,)).astype(np.uint64).argsort()
        )
        order = order[suffixes[order].argsort(kind="stable")]
        sorted_suffixes = suffixes[order]
        first_match = np.searchsorted(sorted_suffixes, self.lowest)
        match_counts = (
            np.searchsorted(sorted_suffixes, self.highest, "right") - first_match
        )
        start = order[concat_ranges(first_match, match_counts)]
        end = start + np.repeat(self.sizes[self.pieces], match_counts)
        in_word = end <= np.repeat(text.offsets[1:], text.sizes)[start]
        return (
            start[in_word],
            end[in_word],
            np.repeat(self.pieces, match_counts)[in_word],
        )

    def _relax(
        self,
        start: np.ndarray,
        end: np.ndarray,
        piece: np.ndarray,
        segment_start: np.ndarray,
        size: int,
    ) -> np.ndarray:
        """Return the last piece id in the encoding of each segment prefix, by end position."""
        last_piece = np.full(size + 1, self.unknown_id, np.int32)
        starts_segment = start == segment_start
        last_piece[end[starts_segment]] = piece[starts_segment]
        depth = np.where(starts_segment, 0, end - segment_start)
        order = depth.astype(np.min_scalar_type(depth.max(initial=0))).argsort(
            kind="stable"
        )
        start = start[order]
        end = end[order]
        piece = piece[order]
        for low, high in pairwise(np.cumsum(np.bincount(depth)).tolist()):
            is_compatible = self.merges.stay_apart(
                last_piece[start[low:high]], piece[low:high]
            )
            last_piece[end[low:high][is_compatible]] = piece[low:high][is_compatible]
        return last_piece


class _MergeOrder:
    """BPE merge sequence per piece: the next merge score and first and last symbols per step."""

    REMEMBERED_PAIRS = 2_097_143

    def __init__(
        self, scores: dict[str, float], vocab: dict[str, int], size: int
    ) -> None:
        self.size = size
        self.reachable = []
        merges = {-1: -np.inf}
        self.next_score = np.full((size, max(map(len, scores))), -np.inf, np.float32)
        self.first, self.last = np.zeros((2, *self.next_score.shape), np.int32)
        for piece, piece_id in vocab.items():
            for left, right in (
                (piece[:split], piece[split:]) for split in range(1, len(piece))
            ):
                if left in vocab and right in vocab:
                    merges[vocab[left] * size + vocab[right]] = scores[piece]
            symbols = list(piece)
            for step in range(len(piece)):
                self.first[piece_id, step] = vocab[symbols[0]]
                self.last[piece_id, step] = vocab[symbols[-1]]
                pair_scores = [
                    scores.get(left + right, -np.inf)
                    for left, right in pairwise(symbols)
                ]
                best_score = self.next_score[piece_id, step] = max(
                    pair_scores, default=-np.inf
                )
                if best_score == -np.inf:
                    break
                pos = pair_scores.index(best_score)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if symbols == [piece]:
                self.reachable.append(piece_id)
        self.join_keys = np.array(sorted(merges))
        self.join_scores = np.array(
            [merges[key] for key in self.join_keys.tolist()], np.float32
        )
        self.verdicts = np.full(self.REMEMBERED_PAIRS, -1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE encodes each pair's concatenated text as the same two pieces."""
        pair_key = left.astype(np.int64) * self.size + right
        slot = pair_key % self.REMEMBERED_PAIRS
        entries = self.verdicts[slot]
        misses = np.flatnonzero(entries >> 1 != pair_key)
        if len(misses):
            entries[misses] = pair_key[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self.verdicts[slot[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's merges and check that none crosses the boundary between the pieces.

        Merges are applied in descending score order, with ties going to the leftmost.
        """
        is_compatible = np.ones(len(left), bool)
        active, left_step, right_step = np.arange(len(left)), *np.zeros(
            (2, len(left)), np.int64
        )
        while len(active):
            left_idx = (left[active], left_step)
            right_idx = (right[active], right_step)
            key = (
                self.last[left_idx].astype(np.int64) * self.size + self.first[right_idx]
            )
            entry = np.searchsorted(self.join_keys, key, "right") - 1
            cross_score = np.where(
                self.join_keys[entry] == key, self.join_scores[entry], -np.inf
            )
            left_score = self.next_score[left_idx]
            right_score = self.next_score[right_idx]
            is_merged = (cross_score > left_score) & (cross_score >= right_score)
            is_compatible[active[is_merged]] = False
            still_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            left_step = (left_step + (left_score >= right_score))[still_active]
            right_step = (right_step + (left_score < right_score))[still_active]
            active = active[still_active]
        return is_compatible
