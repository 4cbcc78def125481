"""Suffix array construction for one shard of text, using SA-IS (Nong, Zhang and Chan 2009).

Textbook induced sorting visits one slot at a time. This vectorised version processes all slots up
to the first unfilled one in each step, doing the same work in a few thousand NumPy calls. It falls
back to a scalar loop only when few slots are ready, as in long runs or in sorted text.
"""

import numpy as np

from panelwise.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

_UNFILLED = -1
# Below this many slots, a vectorised step is not worth the NumPy overhead.
_MIN_SCAN_STEP = 64


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order. Symbols are small non-negative integers."""
    terminated = np.zeros(len(text) + 1, np.int32)
    terminated[:-1] = text.astype(np.int32) + 1
    return _sort_suffixes(terminated)[1:]


def permuted_lcp(
    text: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's lexicographic predecessor and their longest common prefix (LCP) length.

    Both arrays are in text order. The smallest suffix follows the empty one, which starts at
    `len(text)`. Symbols are compared only for irreducible LCP values, where the two suffixes are
    preceded by different symbols. Otherwise the common prefix ends at the same offset as that of
    the previous position (Kärkkäinen, Manzini and Puglisi 2009).
    """
    positions = np.arange(len(text))
    predecessors = np.empty_like(positions)
    predecessors[suffixes] = np.append(len(text), suffixes)[:-1]
    padded = np.append(text.astype(np.int32), np.int32(-1))
    ends = np.zeros_like(positions)
    starts = np.flatnonzero(padded[positions - 1] != padded[predecessors - 1])
    n_matched = 0
    while len(starts):
        offsets = np.arange(n_matched, 2 * n_matched + 8)
        symbols = padded.take(starts[:, None] + offsets, mode="clip")
        is_equal = symbols == padded.take(
            predecessors[starts, None] + offsets, mode="clip"
        )
        ends[starts] = starts + n_matched + is_equal.argmin(axis=1)
        starts = starts[is_equal.all(axis=1)]
        n_matched = n_matched + len(offsets)
    return predecessors, np.maximum.accumulate(ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Sort the suffixes of a text that ends with a unique sentinel 0."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)
    # Induction sorts the leftmost S-type (LMS) substrings for any seed order within a bucket.
    seeds = buckets.induce(lms_positions[np.argsort(text[lms_positions])])
    seeds = seeds[is_lms[seeds]]
    ranks = _name_substrings(text, lms_positions, (np.cumsum(is_lms) - 1)[seeds])
    if ranks.max() + 1 < len(ranks):
        seeds = lms_positions[_sort_suffixes(ranks)]
    return buckets.induce(seeds)


def _classify(text: np.ndarray) -> np.ndarray:
    """Mark S-type suffixes (smaller than the next suffix). A run of equal symbols shares a type."""
    offsets = run_offsets(text)
    symbols = text[offsets[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(offsets))


def _name_substrings(
    text: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, so that equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = np.append(np.diff(lms_positions) + 1, 1)[order]
    differs = lengths[1:] != lengths[:-1]
    same_length = np.flatnonzero(~differs)
    sizes = lengths[same_length]
    is_mismatch = (
        text[concat_ranges(starts[same_length], sizes)]
        != text[concat_ranges(starts[same_length + 1], sizes)]
    )
    differs[
        same_length[
            np.searchsorted(
                lengths_to_offsets(sizes), np.flatnonzero(is_mismatch), "right"
            )
            - 1
        ]
    ] = True
    ranks = np.zeros(len(order), np.int32)
    ranks[order[1:]] = np.cumsum(differs)
    return ranks


class _Buckets:
    """Suffix array buckets, one per first symbol, with L-type (larger) suffixes before S-type."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray):
        n_symbols = int(text.max()) + 1
        sizes = np.bincount(2 * text + is_s_type, minlength=2 * n_symbols)
        self._text = text
        self._offsets = lengths_to_offsets(sizes)[::2]
        self._holds_smaller = np.repeat(np.tile([False, True], n_symbols), sizes)
        # The preceding symbol if it starts an L-type or S-type suffix respectively, otherwise -1.
        self._larger_before = np.append(
            np.int32(-1), np.where(is_s_type, -1, text)[:-1]
        )
        self._smaller_before = np.append(
            np.int32(-1), np.where(is_s_type, text, -1)[:-1]
        )

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """Place sorted seeds at their bucket tails, then induce all L-type and S-type suffixes."""
        starts = self._offsets[:-1]
        ends = self._offsets[1:]
        # Position 0 induces nothing, so it is a safe placeholder for slots the first scan skips.
        slots = np.where(self._holds_smaller, 0, _UNFILLED)
        symbols = self._text[seeds]
        shifts = ends - np.cumsum(np.bincount(symbols, minlength=len(ends)))
        slots[shifts[symbols] + np.arange(len(seeds))] = seeds
        _induce_sort(slots, self._larger_before, starts.copy())
        slots[1:][self._holds_smaller[1:]] = _UNFILLED
        _induce_sort(slots[::-1], self._smaller_before, len(slots) - ends)
        return slots


def _induce_sort(
    slots: np.ndarray, preceding_symbols: np.ndarray, heads: np.ndarray
) -> None:
    """Scan the slots and, for each suffix i, insert suffix i - 1 at the head of its bucket."""
    indices = np.arange(min(len(slots), 1 << 15))
    cursor, batch_size = 0, 256
    while cursor < len(slots):
        ready = slots[cursor : cursor + batch_size]
        if ready[first_unfilled := ready.argmin()] == _UNFILLED:
            ready = ready[:first_unfilled]
        if len(ready) < _MIN_SCAN_STEP:
            cursor = _induce_sort_scalar(
                slots, preceding_symbols, heads, cursor, 4 * _MIN_SCAN_STEP
            )
            batch_size = 256
            continue
        cursor = cursor + len(ready)
        batch_size = min(2 * len(ready) + 256, len(indices))
        # Pack each suffix's scan index into the low bits to make the sort by symbol stable.
        packed = preceding_symbols[ready].astype(np.int64) << 32 | indices[: len(ready)]
        packed = packed[packed >= 0]
        if len(packed):
            packed.sort()
            symbols = packed >> 32
            ranks = indices[: len(packed)]
            run_starts = ranks.copy()
            run_starts[1:] *= symbols[1:] != symbols[:-1]
            target_slots = heads[symbols] + ranks - np.maximum.accumulate(run_starts)
            slots[target_slots] = ready[packed & 0xFFFFFFFF] - 1
            heads[symbols] = target_slots + 1


def _induce_sort_scalar(
    slots: np.ndarray,
    preceding_symbols: np.ndarray,
    heads: np.ndarray,
    start: int,
    n_slots: int,
) -> int:
    """Run the `_induce_sort` scan over `n_slots` slots one at a time and return the next index."""
    slots, preceding_symbols, heads = map(memoryview, (slots, preceding_symbols, heads))
    for suffix in slots[start : start + n_slots]:
        if (symbol := preceding_symbols[suffix]) >= 0:
            slots[heads[symbol]] = suffix - 1
            heads[symbol] += 1
    return start + n_slots
