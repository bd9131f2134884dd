"""Best-fit decreasing bin packing for one partition, and lower bounds on the optimal bin count."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

from eventmart.llm.arrays import lengths_to_offsets

# Maximum number of steps in the staircase dual-feasible functions.
_STAIRS = 32


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin.

    Items are placed longest first, with ties in input order, into the fullest bin that fits them.
    """
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    free_sizes: list[int] = []
    bins_by_free_size = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item_idx, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_idx = bisect_left(free_sizes, length)
        if best_fit_idx == len(free_sizes):
            free_size, bin_id = capacity, item_idx
        else:
            free_size = free_sizes[best_fit_idx]
            bin_id = bins_by_free_size[free_size].pop()
            if not bins_by_free_size[free_size]:
                del free_sizes[best_fit_idx]
        bin_ids[item_idx], offsets[item_idx] = bin_id, capacity - free_size
        if remaining := free_size - length:
            if not bins_by_free_size[remaining]:
                insort(free_sizes, remaining)
            bins_by_free_size[remaining].append(bin_id)
    return bin_ids, offsets


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bins needed to pack `counts[n]` items of each length `n`.

    Bin capacity is `len(counts) - 1`. A dual-feasible function maps lengths so that any items that
    fit in a bin still fit, so summing the mapped lengths gives a bound. This returns the best bound
    over both families in Fekete and Schepers, "New classes of fast lower bounds for bin packing
    problems".
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)

    # Items below a cutoff count as zero; items above capacity minus the cutoff count as a full bin.
    cutoffs = np.arange(capacity // 2 + 1)
    items_below = lengths_to_offsets(counts)
    volume_below = lengths_to_offsets(counts * lengths)
    large_cutoffs = capacity - cutoffs + 1
    full_bins = items_below[-1] - items_below[large_cutoffs]
    cutoff_bounds = (
        full_bins - (volume_below[cutoffs] - volume_below[large_cutoffs]) // capacity
    )

    # Round lengths down to multiples of 1 / (k + 1) of a bin, then count each step as 1 / k.
    k = np.arange(1, _STAIRS + 1)[:, None]
    steps, remainders = np.divmod((k + 1) * lengths, capacity)
    mapped_lengths = np.where(remainders == 0, k * lengths, steps * capacity)
    staircase_bounds = -(
        -(mapped_lengths * counts).sum(axis=1, keepdims=True) // (k * capacity)
    )
    return int(max(cutoff_bounds.max(), staircase_bounds.max()))
