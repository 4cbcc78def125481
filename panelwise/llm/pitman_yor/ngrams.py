"""Tokenization and n-gram hashing for a block of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from panelwise.llm.arrays import (
    get_binary_buffers,
    lengths_to_offsets,
    argsort_hashes,
    concat_ranges,
    run_offsets,
)

# Unigrams use the full 64-bit hash. Longer n-grams keep this many bits beyond the shard bits, so
# the collision rate is about one in ten million lookups regardless of corpus size.
FINGERPRINT_BITS = 42
# Words up to this length use a vectorized hash that reads eight bytes at a time.
SHORT_WORD_BYTES = 16

_IS_WORD_BYTE = bytes(not bytes([byte]).isspace() for byte in range(256))


def hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte range given by `starts` and `lengths`."""
    padded = data + bytes(SHORT_WORD_BYTES)
    uint64_windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    masks = np.array([256**n - 1 for n in range(9)], np.uint64)
    keys = _mix_bits((lengths + 1).astype(np.uint64))
    for offset in range(0, SHORT_WORD_BYTES, 8):
        keys += uint64_windows[offset:][starts] & masks.take(
            lengths - offset, mode="clip"
        )
        keys = _mix_bits(keys)
    long_indices = np.flatnonzero(lengths > SHORT_WORD_BYTES)
    spans = zip(starts[long_indices].tolist(), lengths[long_indices].tolist())
    keys[long_indices] = [
        xxhash.xxh3_64_intdigest(data[start : start + n]) for start, n in spans
    ]
    return keys


def combine_keys(
    prefixes: np.ndarray, suffixes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Compute each n-gram's key from the keys of its (n-1)-token prefix and suffix."""
    keys = _mix_bits(prefixes * np.uint64(0x9E3779B97F4A7C15) + suffixes)
    keys &= 2**64 - 2 ** max(0, 64 - FINGERPRINT_BITS - n_shards.bit_length())
    return keys


def _mix_bits(keys: np.ndarray) -> np.ndarray:
    """Mix the bits of each key in place. The mapping is bijective, so it adds no collisions."""
    for _ in range(2):
        keys ^= keys >> 32
        keys *= np.uint64(0xD6E8FEB86659FD93)
    return keys


@dataclass(frozen=True)
class NgramLevel:
    """The n-grams of one length, indexed by the position of their last token.

    `exists` is false where the n-gram would begin before the start of the text. `is_longest` is
    true where it is the longest n-gram the model uses for that token.
    """

    length: int
    keys: np.ndarray
    prefixes: np.ndarray
    suffixes: np.ndarray
    exists: np.ndarray
    is_longest: np.ndarray

    def distinct_keys(self) -> np.ndarray:
        """Return the distinct n-gram keys in ascending order."""
        keys = np.sort(self.keys[self.exists])
        return keys[run_offsets(keys)[:-1]]

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return `distinct_keys`, the token index of one occurrence of each, and their counts."""
        token_indices, offsets = self._sorted_tokens()
        first_indices = token_indices[offsets[:-1]]
        return self.keys[first_indices], first_indices, np.diff(offsets)

    def places(self) -> np.ndarray:
        """Return each token's index into `distinct_keys`, or 0 if its n-gram does not exist."""
        token_indices, offsets = self._sorted_tokens()
        key_indices = np.zeros(len(self.keys), np.int64)
        key_indices[token_indices] = np.repeat(
            np.arange(len(offsets) - 1), np.diff(offsets)
        )
        return key_indices

    def _sorted_tokens(self) -> tuple[np.ndarray, np.ndarray]:
        token_indices = argsort_hashes(self.keys)
        token_indices = token_indices[self.exists[token_indices]]
        return token_indices, run_offsets(self.keys[token_indices])


class TokenBlock:
    """A batch of tokenized texts: each text's ASCII-lowercased words, then an end-of-text token.

    Words are split on ASCII whitespace. The end-of-text token is an empty word that also serves as
    the start token of the next text, wrapping around from the last text to the first.
    """

    def __init__(self, texts: pa.Array):
        data = b" ".join([*texts.to_pylist(), b""]).lower()
        is_in_word = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
        starts, ends = (
            np.flatnonzero(np.diff(is_in_word, prepend=False)).reshape(-1, 2).T
        )
        end_offsets = np.searchsorted(
            starts, np.cumsum(np.diff(get_binary_buffers(texts)[1]) + 1)
        )
        self.n_tokens = np.diff(end_offsets, prepend=0) + 1
        starts, lengths = (
            np.insert(array, end_offsets, 0) for array in (starts, ends - starts)
        )
        self._keys = hash_words(data, starts, lengths)

    def levels(self, order: int, n_shards: int) -> Iterator[NgramLevel]:
        """Yield one level per n-gram length, from 0 (the empty n-gram, key 0) up to `order`."""
        depths = concat_ranges(np.full_like(self.n_tokens, 2), self.n_tokens).clip(
            max=order
        )
        depths = depths.astype(np.int8)
        keys = prefixes = suffixes = np.zeros(len(self._keys), np.uint64)
        for length in range(depths.max() + 1):
            if length == 1:
                keys = self._keys
            elif length > 1:
                prefixes, suffixes = np.roll(keys, 1), keys
                keys = combine_keys(prefixes, suffixes, n_shards)
            yield NgramLevel(
                length, keys, prefixes, suffixes, depths >= length, depths == length
            )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values within each text."""
        return np.add.reduceat(values, lengths_to_offsets(self.n_tokens)[:-1])
