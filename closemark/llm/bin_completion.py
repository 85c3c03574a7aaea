"""Bin packing: start from best-fit decreasing, then improve on it with a branch-and-bound search.

The search is bin completion, from Korf, "An Improved Algorithm for Optimal Bin Packing" (2003). It fills one bin
at a time starting with the largest remaining item, tries only undominated completions, and prunes a branch once
its accumulated waste plus a lower bound on future waste exceeds what a packing with one fewer bin allows.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np


def pack_sizes(
    sizes: Sequence[int], capacity: int, steps: int | None = None
) -> list[Sequence[int]]:
    """Pack the items and return the sizes in each bin. Every size must be from 1 to ``capacity``.

    All items are always packed, in no more bins than best-fit decreasing needs. The result is optimal unless the
    search runs out of ``steps``, each of which tries one item placement; without a limit it is always optimal.
    """
    return _BinCompletionSearch(sizes, capacity, steps).improve(
        pack_best_fit_decreasing(sizes, capacity)
    )


def pack_best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for size in sorted(sizes, reverse=True):
        if feasible_mask := residual_mask >> size:
            residual = size + _lowest_set_bit(feasible_mask)
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(size)
        bins_by_residual[residual - size].append(target_bin)
        residual_mask |= 1 << (residual - size)
    return bins


class _BinCompletionSearch:
    """Search state for the unpacked items: ``counts`` per size, and ``stock``, a bitset of the available sizes.

    The generators remove a completion's items from this state before yielding it, and restore them when resumed.
    """

    def __init__(self, sizes: Sequence[int], capacity: int, steps: int | None):
        self.capacity, self.total = capacity, sum(sizes)
        self.steps = float("inf") if steps is None else steps
        self.counts = np.bincount(np.array(sizes, np.int64), minlength=capacity + 1)
        self.stock = 0
        for size in set(sizes):
            self.stock |= 1 << size
        self._small = np.arange(capacity // 2 + 1)

    def improve(self, best_bins: list[Sequence[int]]) -> list[Sequence[int]]:
        current_bins, branches = [], []
        waste_budget = (len(best_bins) - 1) * self.capacity - self.total
        while self.steps > 0:
            if waste_budget >= 0 and not self.stock:
                waste_budget -= (len(best_bins) - len(current_bins)) * self.capacity
                best_bins = list(current_bins)
            elif self.stock and self._unavoidable_waste() <= waste_budget:
                branches.append(self._fillings(waste_budget))
            while branches:
                if len(current_bins) == len(branches):
                    waste_budget += self.capacity - sum(current_bins.pop())
                if completion := next(branches[-1], None):
                    current_bins.append(completion)
                    waste_budget -= self.capacity - sum(completion)
                    break
                branches.pop()
            else:
                break
        return best_bins

    def _unavoidable_waste(self) -> int:
        """Return a lower bound on the waste from packing the remaining items.

        Items above half the capacity need a bin each. Residual capacity that smaller items cannot fill is wasted.
        """
        small_sizes = self._small
        residual_counts = self.counts[self.capacity - small_sizes] * (
            2 * small_sizes < self.capacity
        )
        return int(
            np.cumsum(small_sizes * (residual_counts - self.counts[small_sizes])).max()
        )

    def _fillings(self, waste_budget: int) -> Iterator[tuple[int, ...]]:
        """Yield the largest item's undominated completions within ``waste_budget``, by waste, then item count."""
        largest = self.stock.bit_length() - 1
        residual = self.capacity - largest
        self._take(largest)
        if residual and self.counts[residual]:
            # A single item that fits exactly dominates every other completion.
            yield from (
                (largest, *subset) for subset in self._subsets(residual, 1, residual)
            )
        else:
            smallest = _lowest_set_bit(self.stock) if self.stock else residual + 1
            for total in self._totals(residual, max(residual - waste_budget, 0)):
                for num_items in range(total > 0, total // smallest + 1):
                    for subset in self._subsets(total, num_items, total):
                        if not self._is_dominated(subset, residual - total):
                            yield largest, *subset
        self._put_back(largest)

    def _totals(self, max_total: int, min_total: int) -> Iterator[int]:
        """Yield ``max_total``, then the unpacked items' smaller subset sums, descending to ``min_total``."""
        yield max_total
        reachable_sums = 1
        range_mask = (1 << max_total) - 1
        for size in (
            np.flatnonzero(self.counts[:max_total]).tolist()
            if min_total < max_total and self.steps > 0
            else ()
        ):
            for _ in range(min(self.counts[size], max_total // size)):
                reachable_sums |= (reachable_sums << size) & range_mask
        reachable_sums &= range_mask
        while (
            self.steps > 0 and (total := reachable_sums.bit_length() - 1) >= min_total
        ):
            yield total
            reachable_sums ^= 1 << total

    def _subsets(
        self, total: int, num_items: int, size_limit: int
    ) -> Iterator[tuple[int, ...]]:
        """Yield subsets of ``num_items`` items that sum to ``total``, balanced ones first to conserve small items."""
        if not num_items:
            yield ()
            return
        min_size = -(-total // num_items)
        max_size = min(
            size_limit, total - (num_items - 1) * _lowest_set_bit(self.stock)
        )
        candidate_mask = (
            (self.stock & ((2 << max(max_size, 0)) - 1)) >> min_size << min_size
        )
        while candidate_mask and self.steps > 0:
            self.steps -= 1
            size = _lowest_set_bit(candidate_mask)
            candidate_mask ^= 1 << size
            self._take(size)
            for rest in self._subsets(total - size, num_items - 1, size):
                yield size, *rest
            self._put_back(size)

    def _is_dominated(self, subset: Sequence[int], waste: int) -> bool:
        """Return whether an unpacked item could replace one smaller item or several items, or be added to the bin."""
        empty_or_multi_sums, single_sums = 1, 0
        for size in subset:
            empty_or_multi_sums |= ((empty_or_multi_sums ^ 1) | single_sums) << size
            single_sums |= 1 << size
        replacements = _dilate_bits(empty_or_multi_sums, waste) | (
            _dilate_bits(single_sums << 1, waste - 1) if waste else 0
        )
        return bool(replacements & self.stock)

    def _take(self, size: int) -> None:
        self.counts[size] -= 1
        if not self.counts[size]:
            self.stock ^= 1 << size

    def _put_back(self, size: int) -> None:
        self.counts[size] += 1
        self.stock |= 1 << size


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _dilate_bits(bits: int, width: int) -> int:
    """Return ``bits`` with the ``width`` bits above each set bit also set."""
    dilated_width = 0
    while dilated_width < width:
        shift = min(dilated_width + 1, width - dilated_width)
        bits |= bits << shift
        dilated_width += shift
    return bits
