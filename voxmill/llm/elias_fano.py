"""Compressed integer sequences that support vectorized lookups without decompression, and a trie built on them.

The layout follows Pibiri and Venturini, "Efficient data structures for massive n-gram datasets". Every structure
is a single array of 64-bit words, so it can be used directly from a memory-mapped file.
"""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np

from voxmill.llm.batches import sizes_to_offsets

NOT_FOUND = -1

_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SET_BITS_OF_BYTE = np.argsort(1 - _BYTE_BITS, axis=1, kind="stable")


def _pack_bits_to_words(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded so that a full word can be read at any byte offset."""
    packed = np.packbits(bits, bitorder="little")
    return np.append(packed, np.zeros(16 - len(packed) % 8, np.uint8)).view(np.int64)


class PackedIntegers:
    """Bit-packed integers stored at the minimum width for their range, at most 56 bits."""

    def __init__(self, words: np.ndarray):
        self._least, self._width = words[:2].tolist()
        self._from_each_byte = np.ndarray(
            words[2:].nbytes - 7, np.int64, words[2:], strides=1
        )

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        min_value = int(values.min(initial=0))
        width = (int(values.max(initial=0)) - min_value).bit_length()
        if width > 56:
            raise ValueError("the values span more than 56 bits")
        bits = np.unpackbits(
            (values - min_value).view(np.uint8).reshape(-1, 8),
            axis=1,
            count=width,
            bitorder="little",
        )
        return np.append([min_value, width], _pack_bits_to_words(bits))

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return (
            (self._from_each_byte[bit_offsets >> 3] >> (bit_offsets & 7))
            & ((1 << self._width) - 1)
        ) + self._least


class _SelectIndex:
    """Select index over a bit vector: returns the position of the n-th set bit."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self._n_before = sizes_to_offsets(np.bitwise_count(words.view(np.uint64)))

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        index = np.searchsorted(self._n_before, ranks, "right") - 1
        word = self._words[index]
        ranks = ranks - self._n_before[index]
        position = index * 64
        for width in (32, 16, 8):
            n_low = np.bitwise_count(word & ((1 << width) - 1))
            in_upper_half = ranks >= n_low
            ranks -= n_low * in_upper_half
            shift = in_upper_half * width
            word >>= shift
            position += shift
        return position + _SET_BITS_OF_BYTE.take((word & 255) * 8 + ranks)


class EliasFano:
    """A non-decreasing sequence stored in about ``2 + log2(mean gap)`` bits per value: low bits packed, high bits in unary."""

    def __init__(self, words: np.ndarray):
        self._last, self._low_width, n_low_words = words[:3].tolist()
        self._lows = PackedIntegers(words[3 : 3 + n_low_words])
        highs = words[3 + n_low_words :]
        self._ones = _SelectIndex(highs)
        self._zeros = _SelectIndex(~highs)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        last = int(values[-1])
        low_width = max((last // len(values)).bit_length() - 1, 0)
        lows = PackedIntegers.encode(values & ((1 << low_width) - 1))
        # Each bucket of values with the same high bits is encoded as a 0 bit followed by a 1 bit per value.
        highs = np.zeros(len(values) + (last >> low_width) + 3, bool)
        highs[(values >> low_width) + np.arange(1, len(values) + 1)] = True
        return np.concatenate(
            [[last, low_width, len(lows)], lows, _pack_bits_to_words(highs)]
        )

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return ((self._ones[indices] - indices - 1) << self._low_width) | self._lows[
            indices
        ]

    def successor(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value greater than or equal to each query, and whether it is an exact match."""
        queries = np.minimum(queries, self._last + 1)
        high = queries >> self._low_width
        low = queries & ((1 << self._low_width) - 1)
        indices = self._zeros[high] - high
        bucket_end = self._zeros[high + 1] - high - 1
        pending = np.flatnonzero(indices < bucket_end)
        start = indices[pending]
        stop = bucket_end[pending]
        target = low[pending]
        while len(pending):
            mid = (start + stop) >> 1
            is_below_target = self._lows[mid] < target
            start += is_below_target * (mid + 1 - start)
            stop = mid + is_below_target * (stop - mid)
            indices[pending] = start
            active = np.flatnonzero(start < stop)
            pending = pending[active]
            start = start[active]
            stop = stop[active]
            target = target[active]
        return indices, (indices < bucket_end) & (self._lows[indices] == low)


class LevelNodes(NamedTuple):
    """The nodes of one tree level, sorted by parent and then label. ``of_path`` maps each input path to its node."""

    parents: np.ndarray
    labels: np.ndarray
    of_path: np.ndarray


def build_tree_levels(columns: Iterable[np.ndarray]) -> Iterator[LevelNodes]:
    """Yield the levels of the prefix tree formed by paths of non-negative labels."""
    node_ids = 0
    for labels in columns:
        width = int(labels.max(initial=0)).bit_length()
        keys, node_ids = np.unique((node_ids << width) | labels, return_inverse=True)
        yield LevelNodes(keys >> width, keys & ((1 << width) - 1), node_ids)


class TrieLevel:
    """One trie level: the children of all nodes in the previous level, each with a label and an integer value.

    Monotone pointers delimit each parent's children. A child's label is offset by the last entry before its sibling
    group, which makes the whole level a single increasing sequence.
    """

    def __init__(self, arrays: Mapping[str, np.ndarray], name: str):
        self._pointers = EliasFano(arrays[f"{name}.pointers"])
        self._entries = EliasFano(arrays[f"{name}.entries"])
        self.values = PackedIntegers(arrays[f"{name}.values"])

    @staticmethod
    def encode(
        name: str, n_parents: int, nodes: LevelNodes, values: np.ndarray
    ) -> dict[str, np.ndarray]:
        is_first_child = np.diff(nodes.parents, prepend=-1) > 0
        gaps = np.where(
            is_first_child, nodes.labels + 1, np.diff(nodes.labels, prepend=0)
        )
        return {
            f"{name}.pointers": EliasFano.encode(
                sizes_to_offsets(np.bincount(nodes.parents, minlength=n_parents))
            ),
            f"{name}.entries": EliasFano.encode(sizes_to_offsets(gaps)),
            f"{name}.values": PackedIntegers.encode(values),
        }

    def children(self, contexts: np.ndarray, queries: LevelNodes) -> np.ndarray:
        """For each query node, return the child of ``contexts[parent]`` with the same label.

        Both the context and the result may be ``NOT_FOUND``.
        """
        start = self._pointers[np.maximum(contexts, 0)]
        stop = self._pointers[contexts + 1]
        base = self._entries[start]
        candidates = np.flatnonzero((start < stop)[queries.parents])
        parents = queries.parents[candidates]
        indices, is_equal = self._entries.successor(
            base[parents] + queries.labels[candidates] + 1
        )
        child_ids = np.full(len(queries.labels), NOT_FOUND)
        child_ids[candidates] = np.where(
            is_equal & (indices <= stop[parents]), indices - 1, NOT_FOUND
        )
        return child_ids


class Trie:
    """A trie of labeled nodes with integer values, stored level by level in named arrays."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._levels = [
            TrieLevel(arrays, str(depth)) for depth in range(len(arrays) // 3)
        ]

    @staticmethod
    def encode(
        levels: Iterable[tuple[LevelNodes, np.ndarray]],
    ) -> dict[str, np.ndarray]:
        arrays, n_parents = {}, 1
        for depth, (nodes, values) in enumerate(levels):
            arrays |= TrieLevel.encode(str(depth), n_parents, nodes, values)
            n_parents = len(values)
        return arrays

    def path_sums(self, columns: Iterable[np.ndarray]) -> np.ndarray:
        """Sum the node values along the longest matching prefix of each label path. Shared prefixes are looked up once."""
        node_ids = np.zeros(1, np.int64)
        sums = np.zeros(1, np.int64)
        for level, queries in zip(
            self._levels, build_tree_levels(columns), strict=True
        ):
            node_ids = level.children(node_ids, queries)
            sums = sums[queries.parents]
            matched = np.flatnonzero(node_ids != NOT_FOUND)
            sums[matched] += level.values[node_ids[matched]]
        return sums[queries.of_path]
