"""Pack tokenised documents into training sequences, keeping similar documents adjacent.

Each document's token set is reduced to a few dimensions by random projection. Documents are sorted
along a Hilbert curve through that space, concatenated, and split into sequences.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
)

from clicktide.llm.batches import Ragged, map_batches, sizes_to_offsets, concat_ranges
from clicktide.llm.byte_bpe import ByteBpe, get_vocab_size
from clicktide.llm.corpus import select_valid_texts
from clicktide.llm.ranges import array_literal, range_index, compute_range_boundaries
from clicktide.llm.tokens import cache_per_worker, read_vocabulary
from clicktide.llm.words import mix64
from clicktide.session import new_scratch_path, get_shuffle_partitions

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DIMENSIONS, BITS_PER_DIMENSION = 5, 8
# Duplicates share a Hilbert key. Tie-break bits allow them to be split across ranges.
TIEBREAK_BITS = 63 - DIMENSIONS * BITS_PER_DIMENSION
# Use several ranges per task to reduce skew.
RANGES_PER_TASK = 8


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_length: int = 1024,
    end_id: int = 0,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents and pack them into sequences, splitting them into pieces as needed.

    Returns one row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.
    ``doc_tokens`` is the document's token count, including the trailing ``end_id``. A piece covers
    ``length`` tokens from ``start`` and begins at ``offset`` in its sequence. ``ids`` holds the
    tokens as little-endian uint32 values. Sequences are numbered from 0 in Hilbert order, and all
    but the last are full. The result does not depend on how the input is partitioned.

    A null or empty text produces only ``end_id``. Duplicate input rows are each packed.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError("sequence_length must be positive and end_id not negative")
    spark = docs.sparkSession
    tokenizer_spec = read_vocabulary(tokenizer_path, DEFAULT_TOKENIZER)
    vocab_size = max(get_vocab_size(tokenizer_spec), end_id + 1)
    id_dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
    projection_matrix = np.random.RandomState(seed).standard_normal(
        (DIMENSIONS, vocab_size)
    )
    get_worker_state = cache_per_worker(
        spark,
        (tokenizer_spec, projection_matrix),
        lambda args: (ByteBpe(args[0]), args[1]),
    )

    def tokenize(batch: pa.RecordBatch) -> list:
        tokenizer, projection = get_worker_state()
        tokens = tokenizer.encode(batch["text"])
        tie_break = mix64(batch["doc_id"].to_numpy().view(np.uint64)) >> (
            64 - TIEBREAK_BITS
        )
        sort_key = hilbert_keys(
            _project_to_grid(tokens, projection)
        ) << TIEBREAK_BITS | tie_break.view("i8")
        ids = np.insert(tokens.values.astype(id_dtype), tokens.offsets[1:], end_id)
        tokens_with_eos = Ragged(ids, sizes_to_offsets(tokens.sizes + 1))
        return [
            batch["doc_id"],
            sort_key,
            tokens_with_eos.sizes,
            tokens_with_eos.to_binary(),
        ]

    def split_into_pieces(batch: pa.RecordBatch) -> list:
        doc_start = batch["position"].to_numpy()
        doc_tokens = batch["doc_tokens"].to_numpy()
        n_pieces = (
            (doc_start + doc_tokens - 1) // sequence_length
            - doc_start // sequence_length
            + 1
        )
        row = np.repeat(np.arange(len(batch)), n_pieces)
        sequence_id = concat_ranges(doc_start // sequence_length, n_pieces)
        piece_start = np.maximum(sequence_id * sequence_length, doc_start[row])
        length = (
            np.minimum(
                (sequence_id + 1) * sequence_length, (doc_start + doc_tokens)[row]
            )
            - piece_start
        )
        ids = Ragged.of_texts(batch["ids"]).values.view(id_dtype).astype("<u4")
        return [
            batch["doc_id"].take(row),
            piece_start - doc_start[row],
            length,
            Ragged(ids, sizes_to_offsets(length)).to_binary(),
            doc_tokens[row],
            sequence_id,
            piece_start % sequence_length,
        ]

    path = new_scratch_path(spark, "tokens")
    schema = "doc_id bigint, place bigint, doc_tokens bigint, ids binary"
    map_batches(select_valid_texts(docs), tokenize, schema).write.parquet(
        path, compression="zstd"
    )
    return map_batches(
        _with_token_position(spark.read.schema(schema).parquet(path)),
        split_into_pieces,
        "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
        "sequence_id bigint, `offset` bigint",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces from ``pack_documents`` into ``sequence_id, doc_ids, n_tokens, ids``.

    ``ids`` is padded to ``sequence_length`` with ``pad_id``. ``n_tokens`` excludes the padding.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, lit(4 * sequence_length), lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        col("pieces.doc_id").alias("doc_ids"),
        "n_tokens",
        padded.alias("ids"),
    )


def hilbert_keys(points: np.ndarray, bits: int = BITS_PER_DIMENSION) -> np.ndarray:
    """Return the Hilbert index of each column of integer coordinates below ``2 ** bits``.

    Uses the algorithm from Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = points.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            in_upper_half = (axis >> level & 1) == 1
            swap_mask = np.where(in_upper_half, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(in_upper_half, low_mask, swap_mask)
            axis ^= swap_mask
    # Interleaved level by level, the bits now form the Gray code of the Hilbert index.
    keys = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys


def _project_to_grid(tokens: Ragged, projection: np.ndarray) -> np.ndarray:
    """Project each document's normalised token-presence vector to grid coordinates.

    The projections are Gaussian, so ``tanh`` is used to spread them across the grid.
    """
    unique_ids = tokens.distinct()
    sums = [
        Ragged(axis[unique_ids.values], unique_ids.offsets).reduce(np.add)
        for axis in projection
    ]
    projected = np.array(sums) / np.sqrt(np.maximum(unique_ids.sizes, 1))
    grid_size = 1 << BITS_PER_DIMENSION
    return np.minimum(grid_size * (1 + np.tanh(projected)) / 2, grid_size - 1)


def _with_token_position(tokenized: DataFrame) -> DataFrame:
    """Add ``position``, the cumulative token count of all preceding documents in Hilbert order."""
    n_ranges = RANGES_PER_TASK * get_shuffle_partitions(tokenized.sparkSession)
    boundaries = compute_range_boundaries(tokenized, "place", n_ranges)
    bucketed = tokenized.withColumn("range", range_index(col("place"), boundaries))
    range_totals = dict(bucketed.groupBy("range").sum("doc_tokens").collect())
    range_offsets = sizes_to_offsets(
        [range_totals.get(i, 0) for i in range(len(boundaries))]
    )
    window = Window.partitionBy("range").orderBy("place", "doc_id", "ids")
    running_total = F.sum("doc_tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (
        array_literal(range_offsets)[col("range")] + running_total - col("doc_tokens")
    )
    return bucketed.select("doc_id", "doc_tokens", "ids", position.alias("position"))
