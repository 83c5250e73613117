"""A SentencePiece vocabulary and the segmentation lattice it defines over words."""

from collections import deque
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from voxmill.llm.batches import sizes_to_offsets, concat_ranges
from voxmill.llm.tokenizer_files import read_tokenizer_file

DEFAULT_VOCABULARY = "piece_bpe_32k.model"
# A lattice uses up to 1 KB of memory per input byte, so longer words are processed in blocks of this size.
BLOCK_BYTES = 4096

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_PIECE = -1
_DEAD, _ROOT = 0, 1


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class PieceVocabulary:
    """The vocabulary of a SentencePiece model with byte fallback and no text normalisation."""

    def __init__(self, model: bytes):
        self._model = model
        processor = SentencePieceProcessor(model_proto=model)
        surfaces = [b""] * len(processor)
        normal_pieces = {}
        self.byte_ids = np.full(256, _NO_PIECE)
        for piece in range(len(processor)):
            if processor.is_byte(piece):
                surfaces[piece] = bytes.fromhex(processor.id_to_piece(piece)[3:5])
                self.byte_ids[ord(surfaces[piece])] = piece
            elif not (
                processor.is_control(piece)
                or processor.is_unknown(piece)
                or processor.is_unused(piece)
            ):
                surfaces[piece] = (
                    processor.id_to_piece(piece).replace(_SPACE_MARKER, " ").encode()
                )
                normal_pieces[surfaces[piece]] = piece
        if _NO_PIECE in self.byte_ids or any(
            b" " in surface.lstrip(b" ") for surface in normal_pieces
        ):
            raise ValueError(
                "the model needs byte fallback, and no piece may span two words"
            )
        self.surfaces = pa.array(surfaces, pa.large_binary())
        self.lengths = np.array(list(map(len, surfaces)))
        self.ordinary_ids = np.array(list(normal_pieces.values()))
        self._is_in_no_piece = np.ones(1 << 16, bool)
        self._is_in_no_piece[
            [a << 8 | b for surface in normal_pieces for a, b in pairwise(surface)]
        ] = False

        # Build a trie over the reversed pieces. Only non-leaf states get a row in the transition table.
        internal = dict.fromkeys(
            [
                b"",
                *(
                    surface[i:]
                    for surface in normal_pieces
                    for i in range(1, len(surface))
                ),
            ]
        )
        states = {
            suffix: state
            for state, suffix in enumerate(internal | normal_pieces, _ROOT)
        }
        self.transitions = np.full(
            (_ROOT + len(internal), 256), _DEAD, np.min_scalar_type(_ROOT + len(states))
        )
        self.piece_at = np.array(
            [_NO_PIECE, *(normal_pieces.get(suffix, _NO_PIECE) for suffix in states)]
        )
        for suffix in filter(None, states):
            self.transitions[states[suffix[1:]], suffix[0]] = states[suffix]

    @staticmethod
    def load(path: str | None = None) -> "PieceVocabulary":
        """Load the model file at ``path``, which defaults to ``piece_bpe_32k.model`` in ``$TOKENIZER_DIR``."""
        return _parse_vocabulary_cached(read_tokenizer_file(path, DEFAULT_VOCABULARY))

    def cut_points(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the text offsets plus every position between two bytes that are not adjacent in any piece.

        Every segmentation splits at these positions, so each span between them has an independent lattice. The spans
        are short even in text without spaces, such as Chinese or encoded data.
        """
        is_cut = np.ones(len(data) + 1, bool)
        is_cut[1:-1] = self._is_in_no_piece[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_cut[offsets] = True
        return np.flatnonzero(is_cut)

    def __len__(self) -> int:
        return len(self.surfaces)

    def __reduce__(self):
        return _parse_vocabulary_cached, (self._model,)


@lru_cache(maxsize=2)
def _parse_vocabulary_cached(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


def _common_prefix_lengths(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length in bytes of each word's longest common prefix with the previous word."""
    sizes, starts = np.diff(offsets), offsets[:-1]
    prev_sizes = np.append(0, sizes)[:-1]
    is_mismatch = data != data[np.arange(len(data)) - np.repeat(prev_sizes, sizes)]
    mismatches = np.append(np.flatnonzero(is_mismatch), len(data))
    return np.minimum(
        mismatches[np.searchsorted(mismatches, starts)] - starts,
        np.minimum(sizes, prev_sizes),
    )


class Lattice:
    """The segmentation lattice of a batch of words. Nodes are the words' distinct prefixes, ordered by length.

    Node 0 is the empty prefix and ``ends[i]`` is the final node of word ``i``. Each edge links a ``source`` to a
    ``target`` with a ``piece``. The incoming edges of node ``n`` are ``edge_bounds[n]`` to ``edge_bounds[n + 1]``,
    longest first. A node where no piece ends gets a byte fallback edge, so every word has a segmentation.
    """

    def __init__(self, vocabulary: PieceVocabulary, words: pa.Array):
        order = pc.sort_indices(words).to_numpy()
        data, offsets = to_raw_bytes(words.take(order))
        sizes = np.diff(offsets)
        lcp = _common_prefix_lengths(data, offsets)
        stride = len(words) + 1

        # Key each prefix by its length and the index of the first word, in sorted order, that starts with it.
        node_keys = concat_ranges(lcp + 1, sizes - lcp) * stride + np.repeat(
            np.arange(len(words)), sizes - lcp
        )
        node_keys = np.sort(np.append(0, node_keys))
        length, word_index = np.divmod(node_keys, stride)
        self.ends = np.empty(len(words), np.int64)
        self.ends[order] = (
            np.searchsorted(node_keys, sizes * stride + np.arange(len(words)), "right")
            - 1
        )
        self._levels = np.searchsorted(length, np.arange(1, length[-1] + 2)).tolist()
        parents = np.searchsorted(node_keys, node_keys - stride, "right") - 1
        self._add_edges(
            vocabulary,
            parents,
            np.append(0, data[(offsets[word_index] + length - 1)[1:]]),
        )

    def _add_edges(
        self, vocabulary: PieceVocabulary, parents: np.ndarray, last_byte: np.ndarray
    ) -> None:
        target = source = np.arange(1, len(parents))
        state = np.full(len(target), _ROOT)
        edge_groups = []
        in_degree = np.zeros(len(parents), np.int64)
        while len(target):
            state = vocabulary.transitions.take(state * 256 + last_byte[source]).astype(
                np.int64
            )
            source = parents[source]
            piece = vocabulary.piece_at[state]
            matched = np.flatnonzero(piece != _NO_PIECE)
            edge_groups.append((target[matched], source[matched], piece[matched]))
            in_degree[target[matched]] += 1
            active = np.flatnonzero(
                (state != _DEAD) & (state < len(vocabulary.transitions)) & (source > 0)
            )
            target = target[active]
            source = source[active]
            state = state[active]
        unmatched = np.flatnonzero(in_degree == 0)[1:]
        edge_groups.append(
            (unmatched, parents[unmatched], vocabulary.byte_ids[last_byte[unmatched]])
        )
        in_degree[unmatched] = 1

        self.edge_bounds = sizes_to_offsets(in_degree)
        self.target = np.repeat(np.arange(len(in_degree)), in_degree)
        self.source, self.piece = np.empty_like(self.target), np.empty_like(self.target)
        next_slot = self.edge_bounds[:-1].copy()
        for target, source, piece in reversed(edge_groups):
            edges = next_slot[target]
            self.source[edges], self.piece[edges], next_slot[target] = (
                source,
                piece,
                edges + 1,
            )

    def forward(
        self, log_weights: np.ndarray, initial_log_alpha: np.ndarray = np.zeros(1)
    ) -> np.ndarray:
        """Run the forward algorithm and return the log of the total weight of each node's segmentations.

        ``log_weights`` has one row per piece and optionally one column per model. If the lattice is a block of a
        longer word, ``initial_log_alpha`` holds the previous block's results for the leading nodes.
        """
        log_alpha = np.zeros((len(self.edge_bounds) - 1, *log_weights.shape[1:]))
        log_alpha[: len(initial_log_alpha)] = initial_log_alpha
        for start, stop in pairwise(self._levels[len(initial_log_alpha) - 1 :]):
            edges = slice(self.edge_bounds[start], self.edge_bounds[stop])
            edge_scores = log_alpha.take(self.source[edges], 0) + log_weights.take(
                self.piece[edges], 0
            )
            log_alpha[start:stop] = np.logaddexp.reduceat(
                edge_scores, self.edge_bounds[start:stop] - edges.start
            )
        return log_alpha

    def edge_log_probs(
        self, log_weights: np.ndarray, log_alpha: np.ndarray | None = None
    ) -> np.ndarray:
        """Return, for each edge, the log probability that a segmentation of its target ends with that edge."""
        log_alpha = self.forward(log_weights) if log_alpha is None else log_alpha
        return log_alpha[self.source] + log_weights[self.piece] - log_alpha[self.target]

    def thresholds(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the CDF over each node's incoming edges for sampling, with the last edge set to infinity."""
        cumulative = np.exp(log_probs)
        cumulative[self.edge_bounds[2:] - 1] = np.inf
        edges = self.edge_bounds[1:-1]
        while len(edges := edges[cumulative[edges] < np.inf] + 1):
            cumulative[edges] += cumulative[edges - 1]
        return cumulative

    def draw(
        self, nodes: np.ndarray, uniforms: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        """Sample one incoming edge per node by inverse transform sampling, given a uniform variate for each."""
        edges = self.edge_bounds[nodes]
        pending = np.flatnonzero(uniforms >= thresholds[edges])
        while len(pending):
            edges[pending] = next_edges = edges[pending] + 1
            pending = pending.compress(uniforms[pending] >= thresholds[next_edges])
        return edges

    def pass_back(
        self, log_probs: np.ndarray, node_counts: np.ndarray, n_initial: int = 1
    ) -> np.ndarray:
        """Propagate ``node_counts`` backward in place, skipping the first ``n_initial`` nodes. Return edge counts."""
        edge_counts = np.exp(log_probs)
        edge_counts[: self.edge_bounds[n_initial]] = 0
        for stop, start in pairwise(reversed(self._levels[n_initial - 1 :])):
            edges = slice(self.edge_bounds[start], self.edge_bounds[stop])
            edge_counts[edges] *= node_counts[self.target[edges]]
            np.add.at(node_counts, self.source[edges], edge_counts[edges])
        return edge_counts

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighted by ``word_counts``."""
        node_counts = np.bincount(self.ends, word_counts, len(self.edge_bounds))
        return np.bincount(
            self.piece,
            self.pass_back(self.edge_log_probs(log_weights), node_counts),
            len(log_weights),
        )


class LongWordLattice:
    """The weighted lattice of one very long word, such as a line of dashes. Node ``i`` is its first ``i`` bytes.

    The lattice is built one block at a time, and consecutive blocks overlap enough to cover the longest piece.
    ``total`` uses constant memory; sampling and expected counts store two additional numbers per byte.
    """

    def __init__(
        self, vocabulary: PieceVocabulary, word: bytes, log_weights: np.ndarray
    ):
        self._vocabulary = vocabulary
        self._word = word
        self._log_weights = log_weights
        self._reach = int(vocabulary.lengths.max())

    def _block(self, start: int, stop: int) -> tuple[int, Lattice]:
        """Build a lattice with all edges into the nodes in ``(start, stop]``. Return its offset and the lattice."""
        offset = max(start + 1 - self._reach, 0)
        return offset, Lattice(self._vocabulary, pa.array([self._word[offset:stop]]))

    def _sweep(self) -> Iterator[np.ndarray]:
        yield (log_alpha := np.zeros((1, *self._log_weights.shape[1:])))
        for start in range(0, len(self._word), BLOCK_BYTES):
            offset, lattice = self._block(start, start + BLOCK_BYTES)
            log_alpha = lattice.forward(
                self._log_weights, log_alpha[offset - start - 1 :]
            )
            yield log_alpha[start - offset + 1 :]

    def total(self) -> np.ndarray:
        """Return the log of the total weight of all segmentations."""
        return deque(self._sweep(), maxlen=1)[0][-1]

    @cached_property
    def _totals(self) -> np.ndarray:
        return np.concatenate(list(self._sweep()))

    def _weighted_block(self, start: int, stop: int) -> tuple[int, Lattice, np.ndarray]:
        offset, lattice = self._block(start, stop)
        return (
            offset,
            lattice,
            lattice.edge_log_probs(self._log_weights, self._totals[offset:]),
        )

    def expected_counts(self) -> np.ndarray:
        counts = np.zeros(len(self._log_weights))
        node_counts = np.zeros(len(self._word) + 1)
        node_counts[-1] = 1
        for start in reversed(range(0, len(self._word), BLOCK_BYTES)):
            offset, lattice, log_probs = self._weighted_block(
                start, start + BLOCK_BYTES
            )
            np.add.at(
                counts,
                lattice.piece,
                lattice.pass_back(log_probs, node_counts[offset:], start - offset + 1),
            )
        return counts

    def edges_into(self, node: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the targets, pieces and log probabilities of a node's incoming edges."""
        _, lattice, log_probs = self._weighted_block(node - 1, node)
        edges = np.arange(*lattice.edge_bounds[-2:])
        return np.full(len(edges), node), lattice.piece[edges], log_probs[edges]

    def draw(
        self, uniforms: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Sample a path backward from node ``len(uniforms)``. Yield targets, pieces and log probabilities per block."""
        node = len(uniforms)
        while node:
            start = max(node - BLOCK_BYTES, 0)
            offset, lattice, log_probs = self._weighted_block(start, node)
            nodes = np.arange(start, node) + 1 - offset
            sampled_edges = lattice.draw(
                nodes, uniforms[start:node], lattice.thresholds(log_probs)
            )
            sources = (lattice.source[sampled_edges] + offset).tolist()
            visited = []
            while node > start:
                visited.append(node - start - 1)
                node = sources[visited[-1]]
            edges = sampled_edges[visited]
            yield lattice.target[edges] + offset, lattice.piece[edges], log_probs[edges]


def extract_long_words(words: pa.Array) -> tuple[pa.Array, dict[int, bytes]]:
    """Return the words with those that need a ``LongWordLattice`` emptied, and the extracted words by index."""
    is_long = pc.greater(pc.binary_length(words), BLOCK_BYTES)
    long_words = {
        index: words[index].as_py() for index in pc.indices_nonzero(is_long).to_pylist()
    }
    return (
        pc.if_else(is_long, pa.scalar(b"", words.type), words) if long_words else words
    ), long_words
