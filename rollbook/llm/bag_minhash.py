"""BagMinHash signatures for unbiased estimation of weighted Jaccard similarity.

Implements Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (2018). Weights are
discretised into levels, and each (element, level) pair has a Poisson process whose points are
assigned to random signature components. Each component keeps the earliest point among the levels
covered by the bag's weights. Two bags then match in a component with probability
sum(min(a, b)) / sum(max(a, b)).

Levels are not enumerated individually. A range of levels is modelled as one process with their
combined rate, and is split in half only if its next point is early enough to affect the signature.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import GOLDEN_GAMMA, expand_ranges, mix64
from rollbook.llm.bags import Bags

_HALF_BITS = np.uint64(32)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)
_NO_POINT = np.iinfo(np.uint64).max


def compute_signatures(bags: Bags, size: int) -> np.ndarray:
    """Compute ``size`` components per bag, each holding the 32-bit hash of its earliest point.

    Points are sampled up to a time horizon by which most bags have filled every component. The
    remaining bags are resampled with a later horizon, so the horizon does not affect the result.
    """
    min_points = np.full((len(bags.offsets) - 1, size), _NO_POINT)
    horizons = size * (math.log(size) + 2) / bags.totals(bags.weights)
    pending_ids = np.arange(len(horizons))
    while len(pending_ids):
        for bag_ids, time, hashes in _generate_points(
            _init_root_processes(bags, pending_ids), horizons
        ):
            components = ((hashes >> _HALF_BITS) * np.uint64(size) >> _HALF_BITS).view(
                np.int64
            )
            # Positive floats sort like their bit patterns, so time and hash pack into one integer.
            time_bits = (
                time.astype(np.float32).view(np.uint32).astype(np.uint64) << _HALF_BITS
            )
            np.minimum.at(
                min_points.ravel(),
                bag_ids * size + components,
                time_bits | hashes & _LOW_32_MASK,
            )
        pending_ids = np.flatnonzero((min_points == _NO_POINT).any(axis=1))
        horizons = horizons * 1.5
    return (min_points & _LOW_32_MASK).astype(np.uint32)


class _PoissonProcesses(NamedTuple):
    """Poisson processes over ``width`` levels each. The weight covers the lowest ``reached``.

    ``time`` is the arrival time of the next point. ``state`` is the RNG state. It depends only on
    the element and levels, never on the bag or its weight, so all bags sample the same points.
    """

    bag: np.ndarray
    width: np.ndarray
    reached: np.ndarray
    state: np.ndarray
    time: np.ndarray

    def where(self, mask: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(mask)
        return _PoissonProcesses(*(values[indices] for values in self))


def _sample_exponential(state: np.ndarray) -> np.ndarray:
    return -np.log(((state >> np.uint64(11)).view(np.int64) + 0.5) * 2.0**-53)


def _init_root_processes(
    bags: Bags, selected_ids: np.ndarray
) -> Iterator[_PoissonProcesses]:
    """Yield a root process for each level range that a weight reaches: 1, 2, 3-4, 5-8, ...

    Weights are integer counts, so unit-width levels discretise them exactly.
    """
    range_ids, positions = expand_ranges(
        bags.offsets[selected_ids], bags.offsets[selected_ids + 1]
    )
    bag_ids = selected_ids[range_ids]
    elements = bags.elements[positions]
    weights = bags.weights[positions]
    level_offset = 0
    while len(bag_ids):
        width = max(level_offset, 1)
        state = mix64(elements + np.uint64(level_offset))
        widths = np.full(len(bag_ids), width)
        yield _PoissonProcesses(
            bag_ids,
            widths,
            weights - level_offset,
            state,
            _sample_exponential(state) / width,
        )
        level_offset += width
        active = np.flatnonzero(weights > level_offset)
        bag_ids = bag_ids[active]
        elements = elements[active]
        weights = weights[active]


def _split_processes(parent: _PoissonProcesses) -> Iterator[_PoissonProcesses]:
    """Split each process's level range in half.

    One half inherits the next point. The process is memoryless, so the other restarts at that time.
    """
    width = parent.width // 2
    inheriting_half = mix64(parent.state + GOLDEN_GAMMA) & np.uint64(1)
    for half in (0, 1):
        state = mix64(parent.state + np.uint64(half + 1))
        time = (
            parent.time + (inheriting_half != half) * _sample_exponential(state) / width
        )
        yield _PoissonProcesses(
            parent.bag, width, parent.reached - half * width, state, time
        )


def _generate_points(
    roots: Iterator[_PoissonProcesses], horizons: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the bag ids, arrival times and hashes of all points before their bag's horizon."""

    def concat_active(groups: Iterator[_PoissonProcesses]) -> _PoissonProcesses:
        filtered = (
            g.where((g.time < horizons[g.bag]) & (g.reached > 0)) for g in groups
        )
        return _PoissonProcesses(*map(np.concatenate, zip(*filtered, strict=True)))

    processes, leaves = concat_active(roots), []
    while True:
        leaves.append(processes.where(processes.width == 1))
        if not len(processes.bag):
            break
        processes = concat_active(
            _split_processes(processes.where(processes.width > 1))
        )

    bag_ids, _, _, state, time = concat_active(iter(leaves))
    n_sampled = 0
    while len(bag_ids):
        # A short text needs hundreds of points per process, so grow the batch size as we go.
        steps = np.arange(
            n_sampled + 1, n_sampled + n_sampled // 3 + 2, dtype=np.uint64
        )
        hashes = mix64(state + (steps * GOLDEN_GAMMA)[:, None])
        times = np.cumsum(np.vstack([time, _sample_exponential(mix64(hashes))]), axis=0)
        before_horizon = times < horizons[bag_ids]
        emit_mask = before_horizon[:-1]
        yield np.broadcast_to(bag_ids, emit_mask.shape)[emit_mask], times[:-1][
            emit_mask
        ], hashes[emit_mask]
        active = np.flatnonzero(before_horizon[-1])
        bag_ids = bag_ids[active]
        state = state[active]
        time = times[-1][active]
        n_sampled += len(steps)
