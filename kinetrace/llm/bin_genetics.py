"""A grouping genetic algorithm for a single bounded bin-packing problem.

Based on Falkenauer (1996), "A Hybrid Grouping Genetic Algorithm for Bin Packing". A packing is an array
mapping each item to its bin, and each gene is a whole bin.
"""

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

UNPLACED = -1
_INJECTED_BINS = 12
_MUTATED_BINS = 24


class _SizeIndex:
    """Index of items by size, with a bitset of available sizes to find a fit without scanning."""

    def __init__(self, capacity: int, items: list[int], sizes: list[int]):
        self.capacity = capacity
        self.items = defaultdict(list)
        self.sizes = 0
        self.mirrored = 0
        for item, size in zip(items, sizes):
            self.add(item, size)

    def add(self, item: int, size: int) -> None:
        if not self.items[size]:
            self._toggle(size)
        self.items[size].append(item)

    def take(self, size: int) -> int:
        if len(self.items[size]) == 1:
            self._toggle(size)
        return self.items[size].pop()

    def smallest_from(self, size: int) -> int:
        """Return the smallest available size that is at least ``size``, or 0 if there is none."""
        candidates = self.sizes >> size
        return candidates and size + (candidates & -candidates).bit_length() - 1

    def filler_for(self, slack: int) -> int:
        """Return a size that fills ``slack`` alone, else one that does so in a pair, else the largest fit, else 0."""
        candidates = self.sizes & (2 << slack) - 1
        pairs = candidates & self.mirrored >> self.capacity - slack
        if slack % 2 == 0 and len(self.items[slack // 2]) == 1:
            pairs &= ~(1 << slack // 2)
        if pairs and not candidates >> slack:
            return (pairs & (2 << slack // 2) - 1).bit_length() - 1
        return max(0, candidates.bit_length() - 1)

    def _toggle(self, size: int) -> None:
        self.sizes ^= 1 << size
        self.mirrored ^= 1 << self.capacity - size


@dataclass(frozen=True)
class BinPackingProblem:
    """A bin-packing instance with positive item ``lengths`` and a fixed bin ``capacity``."""

    lengths: np.ndarray
    capacity: int

    @property
    def fewest_bins(self) -> int:
        """Lower bound on the bin count: items of size k or more can't share a bin with items over ``capacity - k``."""
        counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        n_ge, sum_ge = (
            np.cumsum(np.append(v, 0)[::-1])[::-1]
            for v in (counts, counts * np.arange(len(counts)))
        )
        small = np.arange(1, self.capacity // 2 + 1)
        large = self.capacity - small + 1
        volume_bounds = n_ge[large] - (sum_ge[large] - sum_ge[small]) // self.capacity
        return int(volume_bounds.max(initial=n_ge[self.capacity // 2 + 1]))

    def loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, since nearly empty bins are easier to eliminate."""
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray, open_bins: bool) -> np.ndarray:
        """Assign unplaced items using best-fit decreasing, opening new bins only if ``open_bins`` is set."""
        packing, slack = packing.copy(), self.capacity - self.loads(packing)
        unplaced = np.flatnonzero(packing == UNPLACED)
        unplaced = unplaced[np.argsort(-self.lengths[unplaced], kind="stable")]
        usable = np.flatnonzero(
            (slack < self.capacity)
            & (slack >= self.lengths[unplaced].min(initial=self.capacity))
        )
        bins = _SizeIndex(self.capacity, usable.tolist(), slack[usable].tolist())
        n_bins = len(slack)
        for item, length in zip(unplaced.tolist(), self.lengths[unplaced].tolist()):
            if bin_slack := bins.smallest_from(length):
                bin_id = bins.take(bin_slack)
            elif open_bins:
                bin_id = n_bins
                bin_slack = self.capacity
                n_bins = n_bins + 1
            else:
                continue
            packing[item] = bin_id
            bins.add(bin_id, bin_slack - length)
        return packing

    def completed(self, packing: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Repair a partial packing: best-fit unplaced items into existing bins, then fill new bins one at a time."""
        packing = self.best_fit(packing, open_bins=False)
        unplaced = rng.permutation(np.flatnonzero(packing == UNPLACED))
        items = _SizeIndex(
            self.capacity, unplaced.tolist(), self.lengths[unplaced].tolist()
        )
        bin_id = int(packing.max())
        while items.sizes:
            bin_id = bin_id + 1
            slack = self.capacity
            length = items.sizes.bit_length() - 1
            while length:
                packing[items.take(length)] = bin_id
                slack -= length
                length = items.filler_for(slack)
        return (np.cumsum(np.bincount(packing) > 0) - 1)[packing]

    def crossover(
        self, receiver: np.ndarray, donor: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Inject well-filled donor bins, remove the receiver bins that held their items, and reinsert the rest."""
        gain = self.loads(donor)[donor] - self.loads(receiver)[receiver]
        improved_items = np.flatnonzero(gain > 0)
        if not len(improved_items):
            return receiver
        injected = _shared_bin_mask(
            donor, rng.choice(improved_items, rng.integers(1, _INJECTED_BINS + 1))
        )
        child = np.where(_shared_bin_mask(receiver, injected), UNPLACED, receiver)
        child[injected] = donor[injected] + receiver.max() + 1
        return self.completed(child, rng)

    def mutated(self, packing: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Remove random bins, half of them sampled in proportion to unused capacity, and reinsert their items."""
        cumulative_slack = np.cumsum(self.capacity - self.loads(packing))
        count = rng.integers(1, _MUTATED_BINS // 2 + 1)
        is_removed = np.zeros(len(cumulative_slack), bool)
        is_removed[
            np.searchsorted(cumulative_slack, rng.random(count) * cumulative_slack[-1])
        ] = True
        is_removed[packing[rng.integers(len(packing), size=count)]] = True
        return self.completed(np.where(is_removed[packing], UNPLACED, packing), rng)

    def founders(self, count: int, rng: np.random.Generator) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus variants keeping a random subset of its full bins."""
        greedy = self.best_fit(np.full(len(self.lengths), UNPLACED), open_bins=True)
        is_full = self.loads(greedy) == self.capacity
        keep_masks = [
            is_full & (rng.random(len(is_full)) < fraction)
            for fraction in np.linspace(0, 1, count - 1)
        ]
        return [
            greedy,
            *(
                self.completed(np.where(mask[greedy], greedy, UNPLACED), rng)
                for mask in keep_masks
            ),
        ]

    def evolve(
        self, population: list[np.ndarray], n_children: int, rng: np.random.Generator
    ) -> list[np.ndarray]:
        """Evolve the population using tournament selection and worst-member replacement; return it best first."""
        by_cost = {self.cost(packing): packing for packing in population}
        lower_bound = self.fewest_bins
        for _ in range(n_children):
            costs = sorted(by_cost)
            if costs[0][0] <= lower_bound:
                break
            receiver, donor = (
                by_cost[costs[rank]]
                for rank in rng.integers(len(costs), size=(2, 2)).min(axis=1)
            )
            child = self.crossover(receiver, donor, rng)
            child = min(child, self.mutated(child, rng), key=self.cost)
            by_cost[self.cost(child)] = child
            if len(by_cost) > len(population):
                del by_cost[max(by_cost)]
        return [by_cost[cost] for cost in sorted(by_cost)]


def _shared_bin_mask(packing: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Return a mask of all items in the bins that contain any of ``items``."""
    bin_mask = np.zeros(packing.max() + 1, bool)
    bin_mask[packing[items]] = True
    return bin_mask[packing]
