"""Batch text encoding with a byte-level BPE definition from the ``tokenizers`` library."""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from clicktide.llm.batches import Ragged, sizes_to_offsets
from clicktide.llm.tokens import CachedWordEncoder

# Bytes that cannot begin a Unicode whitespace character in UTF-8.
NON_SPACE_BYTE_MASK = bytes(
    byte > 0x20 and byte not in (0xC2, 0xE1, 0xE2, 0xE3) for byte in range(256)
)
WORDS_PER_CALL = 128


class ByteBpe:
    """Cached BPE encoder matching the library's full-text output, without adding special tokens.

    Tokenising a word is much slower than a cache lookup. A space before a non-whitespace
    character always starts a new token, so texts can be encoded word by word.
    """

    def __init__(self, tokenizer_json: bytes) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        added_tokens = _parse_tokenizer_definition(tokenizer_json)["added_tokens"]
        sizes = {
            token_id: len(token)
            for token, token_id in self.tokenizer.get_vocab().items()
        }
        sizes |= {token["id"]: len(token["content"].encode()) for token in added_tokens}
        self.token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )
        self.memory = CachedWordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids for each text."""
        text_bytes = Ragged.of_texts(texts)
        return self.memory.encode(text_bytes, _word_start_mask(text_bytes))

    def _encode_words(self, words: pa.Array) -> Ragged:
        """Encode words in chunks, then split the token ids back into words by byte length."""
        word_bytes = Ragged.of_texts(words)
        is_boundary = np.append(
            ~_word_start_mask(word_bytes)[word_bytes.offsets[:-1]], True
        )
        is_boundary[::WORDS_PER_CALL] = True
        chunks = (
            Ragged(word_bytes.values, word_bytes.offsets[is_boundary])
            .to_binary()
            .cast(pa.string())
        )
        encodings = self.tokenizer.encode_batch_fast(
            chunks.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return Ragged(
            ids,
            np.searchsorted(
                sizes_to_offsets(self.token_bytes[ids]), word_bytes.offsets
            ),
        )


def get_vocab_size(tokenizer_json: bytes) -> int:
    """Return the highest token id plus one, without the memory cost of building a tokenizer."""
    config = _parse_tokenizer_definition(tokenizer_json)
    vocabulary = config["model"]["vocab"]
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    return max(chain(ids, (token["id"] for token in config["added_tokens"]))) + 1


def _parse_tokenizer_definition(tokenizer_json: bytes) -> dict:
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError("expected a byte-level BPE that leaves the text as it is")
    return config


def _word_start_mask(texts: Ragged) -> np.ndarray:
    is_non_space = np.frombuffer(
        texts.values.tobytes().translate(NON_SPACE_BYTE_MASK) + b"\0", bool
    ).copy()
    is_non_space[texts.offsets] = False
    return (texts.values == ord(" ")) & is_non_space[1:]
