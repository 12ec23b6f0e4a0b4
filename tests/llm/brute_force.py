"""Brute-force reference implementations of text similarity search."""

import re
from collections.abc import Hashable, Mapping, Sequence
from itertools import combinations


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(texts: Mapping[Hashable, str | None]) -> dict:
    """Map each key to the smallest key in its connected component.

    Two texts share an edge if the Jaccard similarity of their shingles is at least 75%.
    """
    shingle_sets = {key: shingles(text) for key, text in texts.items()}
    parent = {key: key for key in texts}

    def find_root(key):
        while parent[key] != key:
            key = parent[key]
        return key

    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 75 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((find_root(a), find_root(b)))
            parent[high] = low
    return {key: find_root(key) for key in texts}


def find_repeated_windows(texts: Sequence[str | None], width: int) -> list[tuple]:
    """Return ``doc_id, start, end, source_id`` for ``width``-word windows seen in earlier texts."""
    first_doc_by_window, spans = {}, []
    for doc_id, text in enumerate(texts):
        matches = list(re.finditer(rb"\S+", (text or "").encode().lower()))
        words = [match.group() for match in matches]
        for i in range(len(words) - width + 1):
            source_id = first_doc_by_window.setdefault(
                b" ".join(words[i : i + width]), doc_id
            )
            if source_id < doc_id:
                spans.append(
                    (
                        doc_id,
                        matches[i].start(),
                        matches[i + width - 1].end(),
                        source_id,
                    )
                )
    return spans
