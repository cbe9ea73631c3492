"""Word shingle multisets and exact Jaccard similarity within a block of texts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import (
    expand_ranges,
    lengths_to_offsets,
    is_run_start,
    hash_windows,
)
from rollbook.llm.words import WHITE_SPACE, hash_texts, split_words

FLOAT_TOLERANCE = 1e-9
_MAX_MATRIX_CELLS = 4 << 20


class Bags(NamedTuple):
    """Multisets in CSR layout. Bag i's ``elements`` and ``weights`` start at ``offsets[i]``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-element values within each bag. Assumes no bag is empty."""
        return np.add.reduceat(values, self.offsets[:-1])

    def as_sets(self) -> pa.BinaryArray:
        """Encode each bag as a set of 64-bit items, one per occurrence of each element.

        The intersection size of two sets then equals the sum of the bags' minimum weights.
        """
        element_idx, occurrence = expand_ranges(
            np.zeros_like(self.weights), self.weights
        )
        items = self.elements[element_idx] + occurrence.astype(np.uint64)
        offsets = lengths_to_offsets(self.totals(self.weights)) * items.itemsize
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(items)]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


def decode_set_items(encoded: bytes) -> np.ndarray:
    """Decode the items of one set produced by ``Bags.as_sets``."""
    return np.frombuffer(encoded, np.int64)


def build_shingle_bags(texts: pa.Array, width: int) -> Bags:
    """Count each text's lowercased shingles of ``width`` words, keyed by 64-bit hash.

    Shorter texts, including empty ones, are padded to a single shingle.
    """
    words = split_words(texts, WHITE_SPACE)
    word_hashes = hash_texts(pc.utf8_lower(words.vocabulary.view(pa.large_string())))
    padding = np.maximum(width - words.counts, 0)
    text_ends = lengths_to_offsets(words.counts)[1:]
    padded = np.insert(word_hashes[words.codes], np.repeat(text_ends, padding), 0)
    windows = hash_windows(padded, width)
    bounds = lengths_to_offsets(words.counts + padding)
    shingles = np.concatenate(
        [np.sort(windows[start : end - width + 1]) for start, end in pairwise(bounds)]
    )
    text_starts = lengths_to_offsets(words.counts + padding - width + 1)
    is_first = is_run_start(shingles)
    is_first[text_starts[:-1]] = True
    run_starts = np.flatnonzero(is_first)
    weights = np.diff(run_starts, append=len(shingles))
    return Bags(shingles[run_starts], weights, np.searchsorted(run_starts, text_starts))


def find_spanning_links(
    sets: Sequence[np.ndarray], components: np.ndarray, threshold: float
) -> Iterator[tuple[int, int, float, int]]:
    """Yield the edges of a spanning forest of the similarity graph.

    Each edge is (added set index, parent set index, similarity, minimum component id in the tree).
    Sets with the same component id are already connected. Any other pair is a candidate edge if
    its Jaccard similarity is at least ``threshold``.
    """
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    set_ids, item_ids = _find_shared_items(np.concatenate(sets), sizes, components)
    is_candidate = (
        np.bincount(set_ids, minlength=len(sizes))
        >= threshold * sizes - FLOAT_TOLERANCE
    )
    if len(candidates := np.flatnonzero(is_candidate)) < 2:
        return
    row_ids = (np.cumsum(is_candidate) - 1)[set_ids[is_candidate[set_ids]]]
    item_ids = item_ids[is_candidate[set_ids]]
    overlaps = _count_overlaps(row_ids, item_ids, len(candidates))
    similarity = overlaps / (
        np.add.outer(sizes[candidates], sizes[candidates]) - overlaps
    )
    similarity[np.equal.outer(components[candidates], components[candidates])] = np.inf

    # Prim's algorithm, which also links each set to its nearest neighbour.
    unvisited = np.ones(len(candidates), bool)
    best_similarity = np.zeros(len(candidates))
    parent = np.zeros(len(candidates), np.int64)
    root_order = iter(np.argsort(components[candidates], kind="stable"))
    for _ in candidates:
        if (
            best_similarity[node := best_similarity.argmax()]
            < threshold - FLOAT_TOLERANCE
        ):
            node = next(root for root in root_order if unvisited[root])
            min_component = int(components[candidates[node]])
        elif best_similarity[node] < np.inf:
            yield candidates[node], candidates[parent[node]], float(
                best_similarity[node]
            ), min_component
        unvisited[node], best_similarity[node] = False, -1
        is_closer = unvisited & (similarity[node] > best_similarity)
        best_similarity[is_closer], parent[is_closer] = (
            similarity[node, is_closer],
            node,
        )


def _find_shared_items(
    items: np.ndarray, sizes: np.ndarray, components: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return set ids and dense item ids, sorted by item, for items in multiple components."""
    order = np.argsort(items)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    is_first = is_run_start(items[order])
    item_ids = np.cumsum(is_first) - 1
    is_shared = np.zeros(item_ids[-1] + 1, bool)
    is_shared[item_ids[is_run_start(components[set_ids]) & ~is_first]] = True
    return (
        set_ids[is_shared[item_ids]],
        (np.cumsum(is_shared) - 1)[item_ids[is_shared[item_ids]]],
    )


def _count_overlaps(
    row_ids: np.ndarray, item_ids: np.ndarray, n_rows: int
) -> np.ndarray:
    """Compute pairwise intersection sizes, using blocked matrix products to bound memory."""
    overlaps = np.zeros((n_rows, n_rows), np.int32)
    block_size = max(_MAX_MATRIX_CELLS // max(n_rows, 1), 1)
    for start in range(0, item_ids.max(initial=-1) + 1, block_size):
        block = slice(*np.searchsorted(item_ids, [start, start + block_size]))
        incidence = np.zeros(
            (n_rows, min(block_size, item_ids[-1] + 1 - start)), np.float32
        )
        incidence[row_ids[block], item_ids[block] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps
