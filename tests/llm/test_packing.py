import random
import zlib
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from clicktide.llm import jobs, tokens
from clicktide.llm.byte_bpe import ByteBpe
from clicktide.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    hilbert_keys,
    pack_documents,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [*" \n\t  \u3000\x85\x1c'sé1.日\0", "  ", " the", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(tokens.read_vocabulary(None, DEFAULT_TOKENIZER))


@pytest.fixture(scope="module")
def word_by_word():
    return ByteBpe(tokens.read_vocabulary(None, DEFAULT_TOKENIZER))


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=6)
)
@settings(deadline=None, database=None, max_examples=300)
def test_byte_bpe_matches_reference_tokenizer(library, word_by_word, texts):
    encoded = word_by_word.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert encoded == [encode_token_ids(library, text) for text in texts]


def test_token_ids_are_unchanged_when_word_cache_is_full(
    library, word_by_word, monkeypatch
):
    monkeypatch.setattr(tokens, "REMEMBERED_BYTES", 0)
    text = generate_text("unseen", 2000)
    assert word_by_word.encode(pa.array([text])).values.tolist() == encode_token_ids(
        library, text
    )


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(1 << bits), repeat=dimensions))).T
    keys = hilbert_keys(points, bits)
    assert sorted(keys) == list(range(points.shape[1]))
    assert (np.abs(np.diff(points[:, keys.argsort()])).sum(axis=0) == 1).all()


def test_packs_each_token_once_and_groups_documents_by_topic(spark, library):
    rng = random.Random(2)
    topics = [[f" {word}" for word in rng.sample(range(1000), 25)] for _ in range(4)]
    texts = ["".join(rng.choices(topics[n % 4], k=70)) for n in range(200)]
    rows = [
        *enumerate(
            [*texts, *EDGE_CASE_TEXTS, *["copy"] * 100, generate_text("long", 50_000)]
        )
    ]
    pieces_df = pack_documents(make_documents_df(spark, rows), sequence_length=128)
    sequences = collect_sorted_rows(assemble_sequences(pieces_df, 128, pad_id=7))

    assert [row[0] for row in sequences] == list(range(len(sequences)))
    assert {row[2] for row in sequences[:-1]} == {128}
    doc_order = list(dict.fromkeys(doc_id for row in sequences for doc_id in row[1]))
    assert sorted(doc_order) == list(range(len(rows)))
    expected_ids = [
        token
        for doc_id in doc_order
        for token in [*encode_token_ids(library, rows[doc_id][1]), 0]
    ]
    packed_ids = np.frombuffer(b"".join(row[3] for row in sequences), "<u4").tolist()
    assert packed_ids == expected_ids + [7] * (-len(expected_ids) % 128)
    topic_ids = [doc_id % 4 for doc_id in doc_order if doc_id < 200]
    assert np.mean([a == b for a, b in pairwise(topic_ids)]) > 0.8

    duplicate_pieces_df = pack_documents(
        make_documents_df(spark, rows[:1] * 2, partitions=2), sequence_length=1000
    )
    assert collect_sorted_rows(duplicate_pieces_df, "start", "length", "offset") == [
        (0, num_tokens := len(encode_token_ids(library, texts[0])) + 1, 0),
        (0, num_tokens, num_tokens),
    ]


def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    spark, tmp_path, library
):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 3000)]
    pieces = jobs.packed_pieces(spark, write_corpus(tmp_path, texts)).collect()
    global_offset = 0
    doc_offsets = dict.fromkeys(range(len(texts)), 0)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        ids = np.array([*encode_token_ids(library, texts[piece.doc_id]), 0], "<u4")
        assert (piece.sequence_id, piece.offset) == divmod(global_offset, 1024)
        assert (piece.start, piece.doc_tokens) == (doc_offsets[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        global_offset += piece.length
        doc_offsets[piece.doc_id] += piece.length
    assert doc_offsets == {piece.doc_id: piece.doc_tokens for piece in pieces}
