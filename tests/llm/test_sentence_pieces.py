import inspect

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from clicktide.llm import jobs
from clicktide.llm.corpus import DOCUMENTS
from clicktide.llm.sentence_pieces import (
    DEFAULT_MODEL,
    PieceLattice,
    decode_pieces,
    encode_pieces,
)
from clicktide.llm.tokens import read_vocabulary
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_sorted_rows, sample_tables


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_vocabulary(None, DEFAULT_MODEL))


@pytest.fixture(scope="module")
def lattice():
    return PieceLattice(read_vocabulary(None, DEFAULT_MODEL))


@given(
    st.lists(
        st.text("aeinrst  -=*.\n\0é日\U0001fae8", min_size=1) | st.text(min_size=1)
    )
)
@settings(deadline=None, database=None, max_examples=60)
def test_lattice_token_ids_match_sentencepiece(library, lattice, texts):
    encoded = lattice.encode(pa.array([f" {text}" for text in texts], pa.string()))
    assert encoded.to_lists().to_pylist() == [library.encode(text) for text in texts]


def test_dataframe_encoding_matches_sentencepiece_and_round_trips(spark, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 70,
        "-" * 333,
        "a▁b",
        inspect.getsource(inspect),
        generate_text(0, 300_000),
    ]
    rows = [*enumerate(texts), (4, "one")]
    encoded_df = encode_pieces(
        make_documents_df(spark, rows).where("doc_id is not null")
    )
    assert collect_sorted_rows(
        decode_pieces(encoded_df), "doc_id", "ids", "text", "key"
    ) == sorted(
        (doc_id, library.encode(text or ""), (text or "").replace("▁", " "), "own")
        for doc_id, text in rows
    )
    assert decode_pieces(encoded_df.limit(0)).count() == 0


def test_decode_handles_null_control_and_invalid_token_ids(spark):
    rows = [(0, None), (1, [1, 264, 2]), (2, [264, None, 99_999]), (3, [264, 200])]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "doc_id int, ids array<int>")
    )
    assert collect_sorted_rows(decoded_df.drop("ids")) == [
        (0, ""),
        (1, "a"),
        (2, "a ⁇  ⁇ "),
        (3, "a\ufffd"),
    ]


def test_sample_corpus_encoding_matches_sentencepiece(spark, library):
    tables = sample_tables("sf0.01")
    texts = pq.read_table(DOCUMENTS.path(tables)).sort_by("doc_id")["text"].to_pylist()
    encoded = jobs.sentence_piece_ids(spark, tables).toArrow().sort_by("doc_id")
    assert encoded["ids"].to_pylist() == library.encode(texts)
    assert all(encoded["round_trip"].to_pylist())
