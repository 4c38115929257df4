"""Bin packing within a single task: best-fit decreasing followed by local search."""

import heapq
from collections import defaultdict
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Bin = list[int]
Bundle = tuple[int, ...]


def pack_bins(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Return bins of indices into ``sizes``, heuristically minimizing their count. Sizes must be 1 to ``capacity``."""
    return SwapSearch(best_fit_decreasing(sizes, capacity), sizes, capacity).run()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    bins: list[Bin] = []
    bins_by_free_space: dict[int, list[Bin]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has a remaining capacity of exactly r
    )
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        if fit_mask := free_space_mask >> sizes[item]:
            free_space = sizes[item] + (fit_mask & -fit_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(item)
        bins_by_free_space[free_space - sizes[item]].append(best_bin)
        free_space_mask |= 1 << (free_space - sizes[item])
    return bins


class SwapSearch:
    """Local search that moves and swaps items between underfull bins while the sum of squared loads increases.

    This objective favors shifting load from emptier bins to fuller ones, which concentrates free space in
    a few bins until they are empty. In each move, a target bin receives one or two items from a source bin
    and returns up to two. These bundles of items are indexed by total size for every underfull bin, so the
    best source is found by lookup rather than by comparing bins pairwise.
    """

    def __init__(self, bins: list[Bin], sizes: Sequence[int], capacity: int):
        self._bins = bins
        self._sizes = sizes
        self._capacity = capacity
        self._fills = [sum(sizes[item] for item in items) for items in bins]
        self._bundles: dict[int, dict[int, Bundle]] = {}
        # Per bundle size: a min-heap of (load, bin id) that may have stale entries, and a lower bound on the load.
        self._offers: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self._least_fill = np.full(capacity + 1, capacity)

    def run(self) -> list[Bin]:
        min_bins = -(-sum(self._fills) // self._capacity)
        for bin_id in range(len(self._bins)):
            self._offer(bin_id)
        improved = True
        while improved and np.count_nonzero(self._fills) > min_bins:
            improved = False
            for target in sorted(
                self._bundles, key=lambda bin_id: -self._fills[bin_id]
            ):
                while target in self._bundles and self._improve(target):
                    improved = True
        return [items for items in self._bins if items]

    def _offer(self, bin_id: int) -> None:
        load = self._fills[bin_id]
        self._bundles.pop(bin_id, None)
        if not 0 < load < self._capacity:
            return
        items_by_size: dict[int, list[int]] = defaultdict(list)
        for item in self._bins[bin_id]:
            items_by_size[self._sizes[item]].append(item)
        bundles = {
            a + b: (items_by_size[a][0], items_by_size[b][0])
            for a, b in combinations(items_by_size, 2)
        }
        bundles |= {
            2 * size: tuple(items[:2])
            for size, items in items_by_size.items()
            if len(items) > 1
        }
        bundles |= {size: (items[0],) for size, items in items_by_size.items()}
        for size in bundles:
            heapq.heappush(self._offers[size], (load, bin_id))
            self._least_fill[size] = self._offers[size][0][0]
        self._bundles[bin_id] = {0: (), **bundles}

    def _improve(self, target: int) -> bool:
        """Apply the swap that adds load to ``target`` and most improves the objective. Return whether one exists."""
        load = self._fills[target]
        bundle_sizes = np.fromiter(self._bundles[target], np.int64)
        load_gains = np.arange(1, self._capacity - load + 1)
        scores = load_gains * (
            load + load_gains - self._least_fill[bundle_sizes[:, None] + load_gains]
        )
        while True:
            best_idx = divmod(int(scores.argmax()), len(load_gains))
            if scores[best_idx] <= 0:
                return False
            sent_size = int(bundle_sizes[best_idx[0]])
            load_gain = best_idx[1] + 1
            source_load, source = self._emptiest_with(
                sent_size + load_gain, other_than=target
            )
            score = load_gain * (load + load_gain - source_load)
            if score == scores[best_idx]:
                self._exchange(target, sent_size, source, sent_size + load_gain)
                return True
            scores[best_idx] = score

    def _emptiest_with(self, size: int, other_than: int) -> tuple[int, int]:
        """Return (load, bin id) of the least-loaded other bin with a bundle of ``size``, or (capacity, -1) if none."""
        heap, excluded_entry = self._offers[size], None
        while heap:
            load, bin_id = heap[0]
            if load == self._fills[bin_id] and size in self._bundles[bin_id]:
                if bin_id != other_than:
                    break
                excluded_entry = heap[0]
            heapq.heappop(heap)
        best_entry = heap[0] if heap else (self._capacity, -1)
        if excluded_entry:
            heapq.heappush(heap, excluded_entry)
        self._least_fill[size] = (excluded_entry or best_entry)[0]
        return best_entry

    def _exchange(
        self, target: int, sent_size: int, source: int, received_size: int
    ) -> None:
        sent = self._bundles[target][sent_size]
        received = self._bundles[source][received_size]
        for bin_id, outgoing, incoming in (
            (target, sent, received),
            (source, received, sent),
        ):
            self._bins[bin_id] = [
                item for item in self._bins[bin_id] if item not in outgoing
            ] + list(incoming)
            self._fills[bin_id] = sum(self._sizes[item] for item in self._bins[bin_id])
            self._offer(bin_id)
