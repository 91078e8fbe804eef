"""A grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A packing is an array that maps each item to a bin ID, with IDs consecutive from 0. Its genes are
whole bins, which are inherited intact during crossover.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 6
_DISSOLVED_BINS = 6
_ORDER_NOISE = 0.1


@dataclass(frozen=True)
class Island:
    """Genetic search for one population, given item lengths, a bin capacity and its own RNG."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and slightly perturbed orders."""
        empty = np.full(len(self.lengths), _UNPLACED, np.int32)
        return [
            self._best_fit(empty, _ORDER_NOISE if i else 0)
            for i in range(population_size)
        ]

    def evolve(
        self, packings: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Breed one child per generation and return up to ``population_size`` packings, best first.

        Stops early once the bin count reaches the lower bound implied by the total length.
        """
        min_bins = -(-self.lengths.sum() // self.capacity)
        ranked = sorted(
            ((self.cost(p), p) for p in packings), key=lambda entry: entry[0]
        )[:population_size]
        for _ in range(generations):
            (n_bins, _), _ = ranked[0]
            if n_bins == min_bins:
                break
            receiver_idx, donor_idx = sorted(
                self.random.choice(len(ranked), 2, replace=len(ranked) < 2)
            )
            child = self.crossover(ranked[receiver_idx][1], ranked[donor_idx][1])
            if (cost := self.cost(child)) not in (
                existing_cost for existing_cost, _ in ranked
            ):
                insort(ranked, (cost, child), key=lambda entry: entry[0])
                del ranked[population_size:]
        return [packing for _, packing in ranked]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the bin count and the negated sum of squared loads. Lower is better.

        Ties favor uneven loads because a nearly empty bin is the easiest to eliminate.
        """
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins and repack the receiver bins that held their items.

        As a mutation, a few receiver bins with free space are also emptied and repacked.
        """
        loads = self._fills(donor)
        well_filled_bins = np.flatnonzero(loads >= loads.mean())
        n_injected = self.random.integers(1, _MAX_INJECTED_BINS, endpoint=True)
        is_injected = np.isin(donor, self.random.choice(well_filled_bins, n_injected))

        free_space = self.capacity - self._fills(receiver)
        mutated_bins = np.argsort(-free_space * self.random.random(len(free_space)))[
            :_DISSOLVED_BINS
        ]
        needs_repack = np.isin(
            receiver, np.concatenate([receiver[is_injected], mutated_bins])
        )
        child = np.where(needs_repack, _UNPLACED, receiver)
        child[is_injected] = len(free_space) + donor[is_injected]
        return self._best_fit(child, _ORDER_NOISE)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def _best_fit(self, partial: np.ndarray, noise: float) -> np.ndarray:
        """Assign each unplaced item, roughly longest first, to the fullest bin it fits in."""
        loads = self._fills(partial)
        packing = np.append(np.cumsum(loads > 0) - 1, _UNPLACED).astype(np.int32)[
            partial
        ]
        free_space = self.capacity - loads[loads > 0]
        items = np.flatnonzero(packing == _UNPLACED)
        jitter = self.random.lognormal(0, noise, len(items))
        items = items[np.argsort(-self.lengths[items] * jitter, kind="stable")]

        # Encode each open bin as one sortable integer: free space * stride + bin ID.
        n_bins, stride = len(free_space), len(packing)
        open_bins = np.sort(
            (free_space * stride + np.arange(n_bins))[free_space > 0]
        ).tolist()
        assignments = []
        for length in self.lengths[items].tolist():
            idx = bisect_left(open_bins, length * stride)
            if idx < len(open_bins):
                entry = open_bins.pop(idx)
            else:
                entry = self.capacity * stride + n_bins
                n_bins += 1
            assignments.append(entry % stride)
            if (entry := entry - length * stride) >= stride:
                insort(open_bins, entry)
        packing[items] = assignments
        return packing
