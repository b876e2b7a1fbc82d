"""Vectorized word shingling for batches of texts, with each shingle stored as a 64-bit hash."""

import itertools
import string
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tallyworks.llm.arrays import (
    flatten,
    mix64,
    lengths_to_offsets,
    is_run_start,
    concat_ranges,
)

SHINGLE_WORDS = 5

_SPACE_BYTE = ord(" ")
_LOWER_AND_SPLIT = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t\n\v\f\r",
    string.ascii_lowercase.encode() + b" " * 5,
)
_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maximum word length for vectorized hashing. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32


class ShingleSets(NamedTuple):
    """Shingle sets stored as a flat ``hashes`` array, sorted within each set and delimited by ``offsets``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> np.ndarray:
        """Return the shingle hashes of the text at index ``row``."""
        return self.hashes[self.offsets[row] : self.offsets[row + 1]]

    def sizes(self) -> np.ndarray:
        """Return the number of shingles in each set."""
        return np.diff(self.offsets)

    def digests(self, seed: int = 0) -> np.ndarray:
        """Return a signed 64-bit hash of each set."""
        prefix_sums = np.append(
            np.uint64(0),
            np.cumsum(mix64(self.hashes + np.uint64(seed)) if seed else self.hashes),
        )
        return np.diff(prefix_sums[self.offsets]).view(np.int64)


def build_shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> ShingleSets:
    """Build the set of distinct ``width``-word shingles for each UTF-8 text.

    A text with fewer words yields one shingle, or none if it has no words.
    Words are split on ASCII whitespace, and ASCII letters are lowercased.
    """
    word_hashes, word_offsets = _hash_words(texts)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    offsets = lengths_to_offsets(n_shingles)
    window_hashes = word_hashes.copy()
    for length in range(1, width):
        short_text_starts = word_offsets[:-1][(n_words > 0) & (n_words <= length)]
        short_text_hashes = window_hashes[short_text_starts]
        window_hashes *= _MULTIPLIER
        window_hashes[:-length] += word_hashes[length:]
        window_hashes[short_text_starts] = short_text_hashes
    hashes = mix64(window_hashes[concat_ranges(word_offsets[:-1], n_shingles)])
    for start, end in itertools.pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = is_run_start(hashes)
    is_first[offsets[:-1][n_shingles > 0]] = True
    return ShingleSets(
        hashes[is_first], offsets - np.searchsorted(np.flatnonzero(~is_first), offsets)
    )


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so shingle counts can be compared without rounding error."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10**6)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten(texts)
    # Surround each text with spaces, and pad the buffer so that 8-byte reads stay in bounds.
    parts = [
        b"",
        *(data[start:end] for start, end in itertools.pairwise(offsets.tolist())),
        b" " * 8,
    ]
    buffer = b" ".join(parts).translate(_LOWER_AND_SPLIT)
    in_word = np.frombuffer(buffer, np.uint8) != _SPACE_BYTE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]

    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
    hashes = mix64(lengths.astype(np.uint64))
    pending = slice(None)
    for byte_offset in range(0, _SHORT_WORD_BYTES, 8):
        chunk = (
            uint64_view[starts[pending] + byte_offset]
            & _BYTE_MASKS[np.minimum(lengths[pending] - byte_offset, 8)]
        )
        hashes[pending] = mix64(hashes[pending] + chunk)
        pending = np.flatnonzero(lengths > byte_offset + 8)
    for word_idx in pending:
        hashes[word_idx] = xxhash.xxh3_64_intdigest(
            buffer[starts[word_idx] : starts[word_idx] + lengths[word_idx]]
        )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
