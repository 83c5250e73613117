"""Bin packing on a histogram of item sizes: Martello-Toth reduction followed by best-fit decreasing.

Bins with identical contents are processed as a group, so runtime and plan size depend on the bin capacity rather
than the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import islice, repeat
from typing import NamedTuple


class BinGroup(NamedTuple):
    """A group of ``count`` identical bins, each holding ``content`` as ``(item size, item count)`` pairs."""

    content: tuple[tuple[int, int], ...]
    count: int


class _UnpackedItems:
    """The multiset of items not yet assigned to a bin."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = +Counter(histogram)
        self.sizes = sorted(self.counts)

    def _each(self, indices: Iterable[int], excluded: tuple[int, ...]) -> Iterator[int]:
        for size in map(self.sizes.__getitem__, indices):
            yield from repeat(size, self.counts[size] - excluded.count(size))

    def smallest(self, n: int, above: int, excluded: tuple[int, ...]) -> list[int]:
        return list(
            islice(
                self._each(
                    range(bisect_right(self.sizes, above), len(self.sizes)), excluded
                ),
                n,
            )
        )

    def largest(self, max_size: int, excluded: tuple[int, ...]) -> int:
        """Return the largest item size up to ``max_size``, skipping ``excluded`` items, or 0 if there is none."""
        return next(
            self._each(reversed(range(bisect_right(self.sizes, max_size))), excluded), 0
        )

    def fix(self, items: tuple[int, ...]) -> BinGroup:
        """Fill as many bins as possible with this combination of items, and remove the items used."""
        content = Counter(items)
        count = min(self.counts[size] // n for size, n in content.items())
        for size, n in content.items():
            self.counts[size] -= n * count
            if not self.counts[size]:
                self.sizes.remove(size)
        return BinGroup(tuple(content.items()), count)


def _find_dominating_set(
    unpacked: _UnpackedItems, item: int, capacity: int
) -> tuple[int, ...] | None:
    """Find up to three items, including ``item``, that share a bin in some optimal packing, or return ``None``.

    Set A dominates set B if B can be partitioned into groups that each fit in place of a distinct item of A. A set
    that dominates every feasible set containing ``item`` can be swapped into any optimal packing.
    """
    residual = capacity - item
    best_single = unpacked.largest(residual, (item,))
    if not best_single:
        return (item,)
    if best_single == residual:
        return item, best_single
    smallest = unpacked.smallest(3, 0, (item,))
    if len(smallest) == 3 and sum(smallest) <= residual:
        return None

    # At most two more items fit. Pick the pair with the largest total, breaking ties by the largest item.
    candidates = (
        size
        for size in unpacked.sizes[: bisect_left(unpacked.sizes, residual)]
        if unpacked.counts[size] > (size == item)
    )
    pairs = (
        (first, unpacked.largest(min(first, residual - first), (item, first)))
        for first in candidates
    )
    total, first, second = max(
        ((a + b, a, b) for a, b in pairs if b), default=(0, 0, 0)
    )
    if best_single >= total:
        return item, best_single
    alternative_pair = unpacked.smallest(2, second, (item,))
    if first == best_single and (
        len(alternative_pair) < 2 or sum(alternative_pair) > residual
    ):
        return item, first, second
    return None


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], Counter]:
    """Return the bins that can be fixed without losing optimality, and the histogram of the remaining items.

    Removing items only removes alternatives, so a set stays dominant until its items run out. Fixing it can make
    other sets dominant, so the reduction repeats until it reaches a fixed point.
    """
    unpacked = _UnpackedItems(histogram)
    fixed_bins = []
    prev_count = -1
    while len(fixed_bins) > prev_count:
        prev_count = len(fixed_bins)
        for size in unpacked.sizes[::-1]:
            while unpacked.counts[size] and (
                items := _find_dominating_set(unpacked, size, capacity)
            ):
                fixed_bins.append(unpacked.fix(items))
    return fixed_bins, +unpacked.counts


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    by_residual: list[tuple[int, BinGroup]] = []
    for size, n_remaining in sorted(histogram.items(), reverse=True):
        while n_remaining:
            index = bisect_left(by_residual, (size,))
            residual, bins = (
                by_residual.pop(index)
                if index < len(by_residual)
                else (capacity, BinGroup((), n_remaining))
            )
            # The chosen bin remains the best fit as long as another item of this size fits.
            per_bin = min(residual // size, n_remaining)
            n_filled = min(bins.count, n_remaining // per_bin)
            insort(
                by_residual,
                (
                    residual - per_bin * size,
                    BinGroup((*bins.content, (size, per_bin)), n_filled),
                ),
            )
            if bins.content and n_filled < bins.count:
                insort(
                    by_residual,
                    (residual, BinGroup(bins.content, bins.count - n_filled)),
                )
            n_remaining -= per_bin * n_filled
    return [bins for _, bins in by_residual]
