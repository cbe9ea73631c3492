"""Suffix array construction and exact-match search over one shard of word codes."""

from __future__ import annotations

import numpy as np

from rollbook.llm.arrays import expand_ranges, is_run_start


class SuffixArray:
    """A suffix array over a text of non-negative integer codes.

    The text must end with a unique sentinel code that appears in no query. The first few codes of
    each suffix are bit-packed into one integer, its "head", so that sorting and searching can
    compare that prefix in a single operation.
    """

    def __init__(self, text: np.ndarray) -> None:
        self.text = text
        self._unused_code = int(text.max(initial=0)) + 1
        self._code_bits = self._unused_code.bit_length()
        self._head_codes = 63 // self._code_bits
        heads = self._heads(text)
        self.suffixes = _sort_suffixes(heads, self._head_codes)
        self._sorted_heads = heads[self.suffixes]

    def maximal_matches(
        self, query: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all maximal exact matches as (query position, text position, length).

        Searches the suffixes of ``query`` at ``starts``; ``widths`` gives each one's minimum match
        length. Negative codes never match, and each query item must end with one.
        """
        low, high = self.search(query, starts, widths)
        starts, widths, low, high = (
            values[low < high] for values in (starts, widths, low, high)
        )
        first, text_start = self._ends(
            query, starts, low, high, np.full(len(starts), -1)
        )
        last, _ = self._ends(query, starts, low, high, widths)
        return starts[first], text_start, starts[last] + widths[last] - starts[first]

    def search(
        self, query: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes matching the first ``widths`` codes of each query suffix."""
        low, high = self._search_heads(query, starts, widths)
        active = np.flatnonzero(low < high)
        for depth in range(self._head_codes, widths.max(initial=0)):
            active = active[(low[active] < high[active]) & (depth < widths[active])]
            targets = query[starts[active] + depth]
            low[active] = self._bisect(low[active], high[active], depth, targets)
            high[active] = self._bisect(low[active], high[active], depth, targets + 1)
        return low, high

    def _heads(self, codes: np.ndarray) -> np.ndarray:
        """Return the bit-packed prefix of every suffix, zero-padding short suffixes."""
        heads = np.zeros(len(codes), np.int64)
        for shift in range(self._head_codes):
            shifted = codes[shift:]
            heads <<= self._code_bits
            heads[: len(shifted)] |= shifted
        return heads

    def _search_heads(
        self, query: np.ndarray, starts: np.ndarray, widths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate ranges for ``search`` from packed prefixes alone. Nearly all are empty."""
        ignored_bits = (
            1 << self._code_bits * np.maximum(self._head_codes - widths, 0)
        ) - 1
        query_heads = self._heads(np.where(query < 0, self._unused_code, query))[starts]
        min_head = query_heads & ~ignored_bits
        max_head = query_heads | ignored_bits
        low = np.searchsorted(self._sorted_heads, min_head)
        high = low.copy()
        matched = np.flatnonzero(self._sorted_heads.take(low, mode="clip") <= max_head)
        high[matched] = np.searchsorted(
            self._sorted_heads, max_head[matched], side="right"
        )
        return low, high

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, targets: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix whose code at ``depth`` is >= target."""
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.text[self.suffixes[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low

    def _ends(
        self,
        query: np.ndarray,
        starts: np.ndarray,
        low: np.ndarray,
        high: np.ndarray,
        offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find match boundaries: occurrences where the text and query differ at ``offsets``.

        Returns (query suffix index, text position), sorted by alignment and then position, so the
        n-th start and the n-th end belong to the same match. Equivalent query suffixes are
        deduplicated before comparison to avoid quadratic cost on repetitive text.
        """
        groups, inverse = np.unique(
            np.stack([low, high, offsets, query[starts + offsets]]),
            axis=1,
            return_inverse=True,
        )
        group_low, group_high, group_offset, group_code = groups
        group_idx, rank = expand_ranges(group_low, group_high)
        positions = self.suffixes[rank]
        is_mismatch = (
            self.text[positions + group_offset[group_idx]] != group_code[group_idx]
        )
        bounds = np.searchsorted(group_idx[is_mismatch], np.arange(len(group_low) + 1))
        inverse = inverse.ravel()
        suffix_idx, occurrence_idx = expand_ranges(bounds[inverse], bounds[inverse + 1])
        positions = positions[is_mismatch][occurrence_idx]
        order = np.lexsort([positions, positions - starts[suffix_idx]])
        return suffix_idx[order], positions[order]


def _sort_suffixes(keys: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffixes by prefix doubling, starting from keys for the first ``depth`` codes.

    Later passes re-sort only the tied suffixes.
    """
    size = len(keys)
    suffixes, tied = np.arange(size), np.arange(size)
    rank = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys)
        suffixes[tied] = tied_suffixes = suffixes[tied][order]
        is_first = is_run_start(keys[order])
        rank[tied_suffixes] = np.maximum.accumulate(np.where(is_first, tied, 0))
        is_tied = ~(is_first & np.append(is_first[1:], True))
        tied = tied[is_tied]
        tied_suffixes = tied_suffixes[is_tied]
        keys = rank[tied_suffixes] * size + rank[tied_suffixes + depth]
        depth *= 2
    return suffixes
