"""Tokenization with public vocabularies, encoding each distinct word once instead of every text."""

import json
import os
from collections.abc import Callable, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tripyard.llm.arrays import (
    NEWLINE,
    lengths_to_offsets,
    splitmix64,
    slices,
    hash_spans,
    unpack_binary_array,
)
from tripyard.llm.tasks import release_memory, arrow_to_list

TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 48 << 20
_CACHE_SLOTS = 1 << 22
_MAX_CACHED_WORD_LENGTH = 48
_WORDS_PER_TEXT, _TEXTS_PER_CALL = 256, 32


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file on the driver, resolving bare filenames against ``$TOKENIZER_DIR``."""
    directory = "" if os.path.dirname(path) else os.environ.get("TOKENIZER_DIR", "")
    return Path(directory, path).read_bytes()


def sanitize_utf8(texts: Sequence[bytes]) -> list[bytes]:
    """Replace invalid UTF-8 sequences with U+FFFD; Spark accepts them but tokenizers do not."""
    return [text.decode(errors="replace").encode() for text in texts]


class WordCache:
    """A size-bounded cache of packed token ids per word. Cache state never affects results.

    Each word hashes to one slot. Entries are never evicted, so slots mostly hold frequent words,
    which tend to appear first. Every hit is checked against the word to rule out hash collisions.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._words = self._packed = pa.array([b""], pa.large_binary())
        self._entries = np.zeros(_CACHE_SLOTS, np.int32)

    def ids(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words in order, and the word boundary offsets."""
        release_memory()
        distinct = words.dictionary
        data, offsets = unpack_binary_array(distinct, np.uint8)
        slots = splitmix64(hash_spans(data, offsets[:-1], offsets[1:])) & (
            _CACHE_SLOTS - 1
        )
        entries = self._entries[slots]
        misses = np.flatnonzero(pc.not_equal(self._words.take(entries), distinct))
        encoded = self._encode(distinct.take(misses))

        if self._words.nbytes + self._packed.nbytes < _CACHE_BYTES:
            cacheable = (
                (entries == 0) & (np.diff(offsets) <= _MAX_CACHED_WORD_LENGTH)
            )[misses]
            self._entries[slots[misses[cacheable]]] = len(self._words) + np.arange(
                cacheable.sum()
            )
            self._words = pa.concat_arrays(
                [self._words, distinct.take(misses[cacheable])]
            )
            self._packed = pa.concat_arrays([self._packed, encoded.filter(cacheable)])

        positions = np.arange(len(distinct))
        positions[misses] = len(distinct) + np.arange(len(misses))
        packed = pa.concat_arrays([self._packed.take(entries), encoded])
        return unpack_binary_array(
            packed.take(positions[words.indices.to_numpy()]), TOKEN_ID_DTYPE
        )


class BytePairTokenizer:
    """A byte-level BPE tokenizer loaded from the JSON format of the ``tokenizers`` library."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self.size = self._tokenizer.get_vocab_size()
        self._lengths = np.array(
            [
                len(self._tokenizer.id_to_token(token_id))
                for token_id in range(self.size)
            ]
        )

    @staticmethod
    def check(definition: bytes) -> bytes:
        """Reject tokenizers that may encode a word differently depending on its context."""
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        required = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if config["normalizer"] or not required.items() <= pre_tokenizer.items():
            raise ValueError(
                "the tokenizer must be byte-level, without normalizer or prefix space"
            )
        return definition

    def spellings(self) -> list[str]:
        """Return the decoded text of each token id."""
        return [self._tokenizer.decode([token_id]) for token_id in range(self.size)]

    def encode(self, words: pa.Array) -> pa.Array:
        """Return packed token ids per word, concatenating inputs across safe token boundaries."""
        data, offsets = unpack_binary_array(words, np.uint8)
        is_text_boundary = ~_find_safe_token_boundaries(data)[offsets]
        is_text_boundary[::_WORDS_PER_TEXT] = True
        texts = arrow_to_list(
            slices(data, offsets[is_text_boundary]).cast(pa.large_string())
        )
        ids: list[int] = []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            [encoding] = self._tokenizer.encode_batch_fast(
                [texts[start : start + _TEXTS_PER_CALL]],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids += encoding.ids
        flat_ids = np.array(ids, TOKEN_ID_DTYPE)
        return slices(
            flat_ids,
            np.searchsorted(lengths_to_offsets(self._lengths[flat_ids]), offsets),
        )


class SentencePieceTokenizer:
    """A SentencePiece tokenizer with byte fallback for out-of-vocabulary characters."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array(
            self._processor.is_byte(list(range(len(self._processor))))
        )

    def encode(self, words: pa.Array, first_id: int = 0) -> pa.Array:
        """Return packed token ids per word, offset by ``first_id``."""
        ids = self._processor.encode(
            arrow_to_list(words.cast(pa.large_string())), num_threads=1
        )
        flat_ids = np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE) + first_id
        return slices(flat_ids, lengths_to_offsets(list(map(len, ids))))


def encode_texts(
    texts: Sequence[bytes], cache: WordCache
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``BytePairTokenizer`` token ids of whole texts, and the text boundary offsets."""
    texts = sanitize_utf8(texts)
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = lengths_to_offsets(list(map(len, texts)))
    is_boundary = _find_safe_token_boundaries(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    ids, offsets = cache.ids(slices(data, boundaries).dictionary_encode())
    return ids, offsets[np.searchsorted(boundaries, text_offsets)]


def _find_safe_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a byte-level tokenizer splits regardless of context.

    These are a space or line feed after a visible character, and a full stop or comma after a-z.
    Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
    """
    current, previous = data[3:], data[2:-1]
    after_visible = (
        (previous > 0x20) & (data[1:-2] != 0xC2) & (data[:-3] - np.uint8(0xE1) > 2)
    )
    after_letter = (previous >= ord("a")) & (previous <= ord("z"))
    is_whitespace = (current == ord(" ")) | (current == NEWLINE)
    is_punctuation = (current == ord(".")) | (current == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[3:-1] = (after_visible & is_whitespace) | (
        after_letter & is_punctuation
    )
    return is_boundary
