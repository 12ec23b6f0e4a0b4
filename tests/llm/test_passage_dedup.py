import random

import pytest

from clicktide.llm.passage_dedup import remove_repeated_passages, repeated_paragraphs
from clicktide.llm.pasted import find_copied_passages
from tests.llm.brute_force import find_connected_components, find_repeated_windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import collect_sorted_rows


def test_paragraph_clusters_match_brute_force(spark):
    rng = random.Random(3)
    base_paragraphs = [
        generate_text(f"stock{n}", rng.randint(45, 160)) for n in range(12)
    ]

    def make_paragraph(suffix):
        return replace_words(
            rng.choice(base_paragraphs),
            rng.sample(range(45), rng.randint(0, 4)),
            suffix,
        )

    texts = [
        "\n".join(make_paragraph((n, k)[k % 2]) for k in range(rng.randint(1, 4)))
        for n in range(80)
    ]
    paragraphs = {}
    for doc_id, text in enumerate(texts):
        start = 0
        for line in text.encode().split(b"\n"):
            if len(line.split()) >= 50:
                paragraphs[doc_id, start, start + len(line)] = line.decode()
            start += len(line) + 1
    expected = [
        (*key, root[0])
        for key, root in find_connected_components(paragraphs).items()
        if root[0] < key[0]
    ]
    docs = make_documents_df(spark, list(enumerate([*texts, *EDGE_CASE_TEXTS])))
    assert collect_sorted_rows(repeated_paragraphs(docs)) == sorted(expected)


def test_finds_exact_word_boundaries_of_copied_passages(spark):
    rng = random.Random(4)
    source_words = generate_text("source", 30_000).split()
    texts, expected = [" ".join(source_words)], {}
    for doc_id, num_words in enumerate([49, 49, *[50] * 20, 51, 75, 200, 20_000], 1):
        offset = rng.randrange(len(source_words) - num_words)
        prefix = f"{generate_text(doc_id, rng.randint(0, 40))} « "
        passage = " ".join(source_words[offset : offset + num_words])
        texts.append(
            f"{prefix}{passage.replace(' ', chr(10), 2)} » {generate_text(-doc_id, doc_id % 3)}"
        )
        if num_words >= 50:
            start = len(prefix.encode())
            expected[doc_id] = set(range(start, start + len(passage.encode())))
    # Documents 7 and 14 sample the same passage, so the match includes the surrounding delimiters.
    delimiter_bytes = len("« ".encode())
    expected[14] = set(
        range(
            min(expected[14]) - delimiter_bytes, max(expected[14]) + 1 + delimiter_bytes
        )
    )
    expected_bytes = {
        (doc_id, byte)
        for doc_id, byte_offsets in expected.items()
        for byte in byte_offsets
    }
    assert expected_bytes == covered_bytes(find_repeated_windows(texts, 50))
    actual = {}
    for doc_id, start, end, _ in collect_sorted_rows(
        find_copied_passages(make_documents_df(spark, list(enumerate(texts))))
    ):
        actual.setdefault(doc_id, set()).update(range(start, end))
    assert actual == expected


def covered_bytes(spans):
    return {
        (doc_id, byte) for doc_id, start, end, _ in spans for byte in range(start, end)
    }


def test_finds_copied_passage_despite_earlier_partial_quote(spark):
    texts = []
    for n in range(22):
        passage = generate_text(f"passage{n}", 55)
        quote = " ".join(passage.split()[n % 11 :][:45])
        for k, body in enumerate([quote, passage, passage]):
            texts.append(
                f"{generate_text((n, k), 30)} <{k} {body} {k}> {generate_text((k, n, 0), 30)}"
            )
    expected = find_repeated_windows(texts, 50)
    assert {span[0] for span in expected} == set(range(2, len(texts), 3))
    actual = collect_sorted_rows(
        find_copied_passages(make_documents_df(spark, list(enumerate(texts))))
    )
    assert covered_bytes(actual) == covered_bytes(expected)
    assert all(source_id == doc_id - 1 for doc_id, _, _, source_id in actual)


@pytest.mark.parametrize("min_words", [50, 7])
def test_overlapping_and_periodic_passages_match_brute_force(spark, min_words):
    rng = random.Random(5)
    word_sequences = [
        generate_text("stock", 200).split(),
        ["la"] * 200,
        ["tra", "la", "li"] * 70,
    ]

    def sample_passage():
        return " ".join(
            rng.choice(word_sequences)[rng.randrange(150) :][: rng.randint(1, 140)]
        )

    texts = [
        f" mark{n % 9} ".join(sample_passage() for _ in range(3)) for n in range(60)
    ]
    repeated_text = (
        f"{generate_text('before', 60)} {' '.join(word_sequences[0][70:125])} {generate_text('after', 60)} "
        * 2
    )
    texts += [
        " ".join(word_sequences[0]),
        repeated_text,
        repeated_text,
        *texts[:10],
        *EDGE_CASE_TEXTS,
    ]
    expected = find_repeated_windows(texts, min_words)
    actual = collect_sorted_rows(
        find_copied_passages(
            make_documents_df(spark, list(enumerate(texts))), min_words
        )
    )
    assert covered_bytes(actual) == covered_bytes(expected)
    for doc_id, start, end, source_id in actual:
        contained_windows = (
            w for w in expected if w[0] == doc_id and start <= w[1] and w[2] <= end
        )
        assert source_id == min(window[3] for window in contained_windows)


def test_removes_only_repeated_passages_from_later_documents(spark):
    passage = generate_text("passage", 120)
    notice = generate_text("notice", 20)
    near_duplicate = replace_words(passage, (20, 60, 100))
    rows = [
        (1, f"{notice}\n{passage}\n{passage}"),
        (2, f"{notice}\n{near_duplicate}\nend"),
        (2, f"{notice}\n{near_duplicate}\nend"),
        (3, f"é {generate_text(3, 200)} < {passage} > {generate_text(4, 9)}"),
        (4, passage),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    cleaned = collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, rows))
    )
    assert [row[:2] for row in cleaned] == [
        rows[0],
        (2, f"{notice}\n\nend"),
        (2, f"{notice}\n\nend"),
        (3, f"é {generate_text(3, 200)} <  > {generate_text(4, 9)}"),
        (4, ""),
        *((doc_id, text or "") for doc_id, text in rows[5:]),
    ]
    passage_bytes = len(passage.encode())
    assert cleaned[4][2:] == (passage_bytes, [(0, passage_bytes, 1)])
    assert cleaned[0][2:] == (0, [])


def wrap_text(text, width, line_break="\n"):
    words = text.split()
    return line_break.join(
        " ".join(words[i : i + width]) for i in range(0, len(words), width)
    )


def test_removes_near_duplicates_wrapped_across_short_lines(spark):
    passage = generate_text("passage", 200)
    listing = generate_text("listing", 1200)
    layouts = [(12, "\n"), (9, "\r\n"), (1, "\n"), (25, "\n\n")]
    texts = [wrap_text(passage, 10), wrap_text(listing, 10)]
    expected = []
    for n, layout in enumerate(layouts):
        near_duplicate = wrap_text(
            replace_words(passage, range(22, 200, 45), n), *layout
        )
        prefix = wrap_text(generate_text((n, "before"), 70), 12)
        suffix = generate_text((n, "after"), 60)
        texts.append(f"{prefix}\n \n{near_duplicate}\n\n{suffix}")
        expected.append(f"{prefix}\n \n\n\n{suffix}")
    prefix = wrap_text(generate_text("before", 503), 10)
    suffix = wrap_text(generate_text("after", 500), 10)
    near_duplicate = wrap_text(replace_words(listing, range(22, 1200, 45)), 10)
    texts.append(f"{prefix}\n{near_duplicate}\n{suffix}")

    cleaned = collect_sorted_rows(
        remove_repeated_passages(make_documents_df(spark, list(enumerate(texts))))
    )
    assert [row[1] for row in cleaned[:-1]] == [*texts[:2], *expected]
    _, text, removed_bytes, _ = cleaned[-1]
    assert text.startswith(prefix) and text.endswith(suffix)
    assert removed_bytes > len(near_duplicate.encode()) / 2


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(remove_repeated_passages(make_documents_df(spark, [])))
        == []
    )
