import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from clicktide.llm.packing import DEFAULT_TOKENIZER
from clicktide.llm.tokens import read_vocabulary
from clicktide.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_text(n, 120) for n in range(60)]
    spam_texts = ["BUY!! NOW!! " * n for n in range(20, 50)]
    # The email address is synthetic.
    injected_texts = [
        clean_texts[0].replace(" ", "  "),
        replace_words(clean_texts[1], [60]),
        f"{generate_text('p', 99)} a@example.org",
    ]
    texts = [*clean_texts, *spam_texts, *injected_texts, *EDGE_CASE_TEXTS]
    labels = [(n, int(not 60 <= n < 90), 0) for n in range(len(texts))]
    tables_dir = write_corpus(tmp_path, texts, labels)
    docs = input_df = make_documents_df(spark, [*enumerate(texts), (5, clean_texts[5])])

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir))
        assert docs.columns == input_df.columns
        ids_by_stage[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(docs.where("doc_id < 93"), "doc_id")
        ]
    assert ids_by_stage["quality_filter"] == sorted([*range(60), 5, 90, 91, 92])
    assert ids_by_stage["exact_dedup"] == [*range(60), 91, 92]
    assert (
        ids_by_stage["near_dedup"] == ids_by_stage["pseudonymize"] == [*range(60), 92]
    )

    final_texts = {
        doc_id: text or ""
        for doc_id, text in collect_sorted_rows(docs, "doc_id", "text")
    }
    assert (
        final_texts[7] == clean_texts[7]
        and "@" in final_texts[92]
        and "a@example.org" not in final_texts[92]
    )
    packed_ids = dict.fromkeys(final_texts, b"")
    pieces_df = corpus_pipeline.pack(spark, docs, tables_dir)
    for doc_id, _, ids in collect_sorted_rows(pieces_df, "doc_id", "start", "ids"):
        packed_ids[doc_id] += ids
    tokenizer = Tokenizer.from_buffer(read_vocabulary(None, DEFAULT_TOKENIZER))
    for doc_id, ids in packed_ids.items():
        assert (
            tokenizer.decode(np.frombuffer(ids, "<u4")[:-1].tolist())
            == final_texts[doc_id]
        )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert pieces_df.count() == 0 and "sequence_id" in pieces_df.columns
