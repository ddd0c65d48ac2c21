"""Vectorized text operations on flat numpy arrays, avoiding Python loops over words and characters."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import regex
from numpy.typing import DTypeLike

NEWLINE = ord("\n")

# No letter or digit lies above this code point.
_NUM_CODE_POINTS = 0x34000
_HASH_BASE = 0x9E3779B1


def flatten_to_bytes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, appending a line feed to each, and return the bytes and text offsets."""
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    return data, lengths_to_offsets([len(text) + 1 for text in texts])


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def build_character_table(class_values: Mapping[str, int]) -> np.ndarray:
    """Map each code point to the value of its last matching regex character class, or 0 if none.

    Look up values with ``take(code_points, mode="clip")``.
    """
    characters = "".join(map(chr, range(_NUM_CODE_POINTS)))
    table = np.zeros(_NUM_CODE_POINTS, np.uint8)
    for character_class, value in class_values.items():
        for match in regex.finditer(f"{character_class}+", characters):
            table[match.start() : match.end()] = value
    return table


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return each element's segment index, where consecutive offsets delimit a segment."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment delimited by ``offsets``."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return word start and end offsets in ``flatten_to_bytes`` data, split on ASCII whitespace."""
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    return boundaries[0::2], boundaries[1::2]


def slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow array holding the bytes of each segment delimited by ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(
    values: pa.Array, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets of an unsliced ``large_binary`` array (inverse of ``slices``)."""
    _, offsets, data = values.buffers()
    offsets = (
        np.frombuffer(offsets, np.int64, len(values) + 1) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(data, dtype, offsets[-1]), offsets


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 32-bit polynomial hash of each span that depends only on the span's contents."""
    powers = np.cumprod(
        np.full(len(values) + 1, _HASH_BASE, np.uint32), dtype=np.uint32
    )
    prefix = np.zeros(len(values) + 1, np.uint32)
    np.cumsum(powers[:-1] * values + powers[:-1], dtype=np.uint32, out=prefix[1:])
    inverse_power = np.uint32(pow(_HASH_BASE, -len(values), 1 << 32))
    return (
        (prefix[ends] - prefix[starts]) * powers[len(values) - starts] * inverse_power
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return (mixed ^ (mixed >> 31)).view(np.int64)
