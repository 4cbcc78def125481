"""Task-local helpers for ragged arrays, stored as a flat array of values plus row offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return each row's start offset, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for all `(start, length)` pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows with equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort 64-bit hashes, several times faster than `np.argsort`.

    Sorting with row indices packed into the low bits leaves the final argsort nearly sorted input.
    """
    index_bits = len(hashes).bit_length()
    packed = hashes >> index_bits << index_bits
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    indices = packed.view(np.int64)
    return indices[np.argsort(hashes[indices], kind="stable")]


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct hash's first index, in ascending hash order, and the inverse indices."""
    order = argsort_hashes(hashes)
    offsets = run_offsets(hashes[order])
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return order[offsets[:-1]], inverse


def bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split rows into slices of at most `max_size` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = max(max_stop, start + 1)
        yield slice(start, stop)
        start = stop


def get_binary_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a binary array, without copying the bytes."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array. The inverse of `get_binary_buffers`."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class DistinctWords:
    """Dictionary-encoded words of a text batch, so each distinct word is tokenized only once.

    `is_word_start` marks the first byte of each word. The start of a text always starts a word.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, is_word_start: np.ndarray
    ):
        is_word_start = np.append(is_word_start, True)
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        encoded = to_binary_array(data, word_offsets).dictionary_encode()
        self.words: pa.Array = encoded.dictionary
        self._codes = encoded.indices.to_numpy()
        self._first_words = np.searchsorted(word_offsets, offsets)

    def expand(
        self, ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand the distinct words' token ids and token counts into per-text ids and offsets."""
        starts, lengths = lengths_to_offsets(lengths)[self._codes], lengths[self._codes]
        offsets = lengths_to_offsets(lengths)
        parts = [
            ids[concat_ranges(starts[chunk], lengths[chunk])]
            for chunk in bounded_slices(offsets, 1 << 16)
        ]
        return np.concatenate([ids[:0], *parts]), offsets[self._first_words]
