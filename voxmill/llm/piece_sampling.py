"""SentencePiece encoding by sampling distinct segmentations without replacement, and the matching decoder.

The Gumbel-top-k trick samples without replacement by adding Gumbel noise to the log probability of every
segmentation and keeping the k highest. There are too many segmentations to enumerate, so A* search finds the top k.
Its agenda (a priority queue) holds disjoint sets of segmentations, each keyed by its maximum perturbed score, which
is sampled from the set's total probability and truncated at its parent's score. The lattice's forward sums give
those totals exactly, so the search never backtracks. The next score on the agenda is the threshold used to compute
each sample's inclusion probability (Kool, van Hoof and Welling, "Stochastic beams and where to find them").
"""

import heapq
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxmill.llm.batches import (
    sizes_to_offsets,
    map_text_batches,
    concat_ranges,
    slice_texts_by_bytes,
    valid_utf8_text,
)
from voxmill.llm.documents import document_id
from voxmill.llm.lattice import (
    Lattice,
    LongWordLattice,
    PieceVocabulary,
    from_raw_bytes,
    to_raw_bytes,
    extract_long_words,
)
from voxmill.tasks import Batches, ship_package

_SPACE = ord(" ")
_SLICE_BYTES = 1 << 20
_STEPS_AT_ONCE = 256
# Upper bound on Gumbel noise generated from a double-precision uniform value.
_MAX_GUMBEL_NOISE = 37.0
_ZIPF_SHIFT = 10
_SAMPLE_SCHEMA = (
    "doc_id long, sample int, ids array<int>, log_prob double, perturbed_score double, log_inclusion double, "
    "round_trip boolean"
)


def zipf_log_probs(vocabulary: PieceVocabulary) -> np.ndarray:
    """Return Zipf's law log probabilities for a BPE model, which only ranks its pieces. Byte pieces rank last."""
    ranks = np.full(len(vocabulary), len(vocabulary))
    ranks[vocabulary.ordinary_ids] = np.arange(len(vocabulary.ordinary_ids))
    weights = 1 / (ranks + _ZIPF_SHIFT)
    return np.log(weights / weights.sum())


def _decode(vocabulary: PieceVocabulary, ids: pa.ListArray) -> pa.Array:
    piece_ids = ids.flatten()
    is_in_range = pc.and_(
        pc.greater_equal(piece_ids, 0), pc.less(piece_ids, len(vocabulary))
    )
    content, offsets = to_raw_bytes(
        vocabulary.surfaces.take(pc.if_else(is_in_range, piece_ids, None))
    )
    raw_texts = from_raw_bytes(
        content,
        offsets[sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())],
    )
    texts = pc.if_else(
        pc.starts_with(raw_texts, " "),
        pc.binary_replace_slice(raw_texts, 0, 1, b""),
        raw_texts,
    )
    return pc.if_else(ids.is_valid(), texts, None).cast(pa.binary())


class _TextLattice:
    """Segmentation lattice for a batch of texts.

    A word is the span between two cut points, and all occurrences of a word share one lattice. ``pieces``,
    ``lengths`` and ``log_probs`` are indexed by edge. Edges of long words (runs) are appended on demand.
    """

    def __init__(
        self, vocabulary: PieceVocabulary, log_weights: np.ndarray, texts: pa.Array
    ):
        content, offsets = to_raw_bytes(texts)
        is_non_empty = np.diff(offsets) > 0
        content = np.insert(content, offsets[:-1][is_non_empty], _SPACE)
        self.bounds = offsets + sizes_to_offsets(is_non_empty)
        self._word_bounds = vocabulary.cut_points(content, self.bounds)
        self._first_words = np.searchsorted(self._word_bounds, self.bounds[:-1])

        words = from_raw_bytes(content, self._word_bounds).dictionary_encode()
        short_words, long_words = extract_long_words(words.dictionary)
        self._lattice = lattice = Lattice(vocabulary, short_words)
        codes = words.indices.to_numpy()
        self._piece_lengths = vocabulary.lengths.astype(np.int32)
        self._word_ends = lattice.ends[codes]
        self.pieces = lattice.piece.astype(np.int32)
        self.lengths = self._piece_lengths[self.pieces]
        self.log_probs = lattice.edge_log_probs(log_weights)
        self._thresholds = lattice.thresholds(self.log_probs)

        long_words = {
            code: LongWordLattice(vocabulary, long_word, log_weights)
            for code, long_word in long_words.items()
        }
        self._runs = {
            word_index: long_words[codes[word_index]]
            for word_index in np.flatnonzero(self._word_ends == 0).tolist()
        }
        self._run_edge_ends = np.zeros(0, np.int64)

    def _add_run_edges(
        self, edges: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    ) -> np.ndarray:
        """Append long-word edges, given as ``(end offsets, pieces, log probabilities)``, and return their indices."""
        n_existing, (ends, pieces, log_probs) = len(self.pieces), zip(*edges)
        self._run_edge_ends = np.concatenate([self._run_edge_ends, *ends])
        self.pieces = np.concatenate([self.pieces, *pieces], dtype=np.int32)
        self.lengths, self.log_probs = self._piece_lengths[self.pieces], np.concatenate(
            [self.log_probs, *log_probs]
        )
        return np.arange(n_existing, len(self.pieces))

    def alternatives(self, excluded: tuple[int, ...]) -> list[int]:
        """Return the other edges that end at the same node as the ``excluded`` edges."""
        lattice = self._lattice
        excluded_pieces = self.pieces[list(excluded)].tolist()
        if excluded[0] < len(lattice.target):
            node = lattice.target[excluded[0]]
            edges = range(*lattice.edge_bounds[node : node + 2])
        else:
            end = self._run_edge_ends[excluded[0] - len(lattice.target)]
            word_index = np.searchsorted(self._word_bounds, end) - 1
            nodes, *edge_attrs = self._runs[word_index].edges_into(
                end - self._word_bounds[word_index]
            )
            edges = self._add_run_edges(
                [(nodes + self._word_bounds[word_index], *edge_attrs)]
            ).tolist()
        return [edge for edge in edges if self.pieces[edge] not in excluded_pieces]

    def complete(
        self, paths: dict[int, np.ndarray], uniforms: np.ndarray
    ) -> dict[int, np.ndarray]:
        """Extend partial paths, which run backward from the end of their text, to the start of the text.

        ``uniforms`` holds one uniform random number per byte.
        """
        word_nodes = self._word_ends.copy()
        word_positions = self._word_bounds[1:] - 1
        resume_offsets = self.bounds[:-1].copy()
        for text_index, path in paths.items():
            resume_offsets[text_index] = (
                self.bounds[text_index + 1] - self.lengths[path].sum()
            )
        word_stops = np.searchsorted(self._word_bounds, resume_offsets)
        for text_index in np.flatnonzero(
            self._word_bounds[word_stops] != resume_offsets
        ):
            word_index = word_stops[text_index] - 1
            word_nodes[word_index] = (
                0
                if word_index in self._runs
                else self._lattice.source[paths[text_index][-1]]
            )
            word_positions[word_index] = resume_offsets[text_index] - 1

        word_indices, sampled_edges = concat_ranges(
            self._first_words, word_stops - self._first_words
        ), np.full(len(uniforms), -1)
        if self._runs:
            self._walk_runs(
                {
                    word_index: word_positions[word_index]
                    for word_index in word_indices[word_nodes[word_indices] == 0]
                },
                uniforms,
                sampled_edges,
            )
            word_indices = word_indices[word_nodes[word_indices] > 0]
        self._walk(
            word_nodes[word_indices],
            word_positions[word_indices],
            uniforms,
            sampled_edges,
        )
        positions = np.flatnonzero(sampled_edges >= 0)
        edges = sampled_edges[positions]
        edge_offsets = np.searchsorted(positions, self.bounds)
        return {
            text_index: np.concatenate(
                [
                    path,
                    edges[edge_offsets[text_index] : edge_offsets[text_index + 1]][
                        ::-1
                    ],
                ]
            )
            for text_index, path in paths.items()
        }

    def _walk(
        self,
        nodes: np.ndarray,
        positions: np.ndarray,
        uniforms: np.ndarray,
        sampled_edges: np.ndarray,
    ) -> None:
        """Sample pieces for all words at once, recording each edge in ``sampled_edges`` at its last byte."""
        while len(nodes):
            sampled_edges[positions] = edges = self._lattice.draw(
                nodes, uniforms[positions], self._thresholds
            )
            nodes = self._lattice.source[edges]
            active = np.flatnonzero(nodes > 0)
            nodes = nodes[active]
            positions = positions[active] - self.lengths[edges[active]]

    def _walk_runs(
        self,
        last_positions: dict[int, int],
        uniforms: np.ndarray,
        sampled_edges: np.ndarray,
    ) -> None:
        new_edges = [
            (nodes + self._word_bounds[word_index], *edge_attrs)
            for word_index, last_position in last_positions.items()
            for nodes, *edge_attrs in self._runs[word_index].draw(
                uniforms[self._word_bounds[word_index] : last_position + 1]
            )
        ]
        if new_edges:
            edges = self._add_run_edges(new_edges)
            sampled_edges[self._run_edge_ends[-len(edges) :] - 1] = edges


class _Branch(NamedTuple):
    """The set of segmentations with prefix ``path`` whose next edge is not in ``excluded``."""

    negated_score: float
    serial: int
    path: np.ndarray
    excluded: tuple[int, ...]


class _Sample(NamedTuple):
    path: np.ndarray
    log_prob: float
    perturbed_score: float


class _AStarSearch:
    """A* search for one text. The caller advances it stepwise so that path completion can be batched across texts."""

    def __init__(self, lattice: _TextLattice, seed: int, k: int):
        self._texts = lattice
        self._k = k
        self._serials = count()
        self.random = np.random.default_rng(seed)
        self.agenda = [
            _Branch(
                -self.random.gumbel(), next(self._serials), np.zeros(0, np.int64), ()
            )
        ]
        self.samples: list[_Sample] = []

    def enter_best_branch(self) -> np.ndarray:
        """Return the prefix of the best segmentation on the agenda, which is an ordinary sample from its branch."""
        branch = self.agenda[0]
        if not branch.excluded:
            return branch.path
        edges = self._texts.alternatives(branch.excluded)
        perturbed_scores = self._texts.log_probs[edges] + self.random.gumbel(
            size=len(edges)
        )
        return np.append(branch.path, edges[perturbed_scores.argmax()])

    def emit(self, path: np.ndarray) -> None:
        """Pop the best branch, record the completed ``path`` as a sample, and push the remaining sub-branches."""
        branch = heapq.heappop(self.agenda)
        log_probs = self._texts.log_probs[path]
        self.samples.append(_Sample(path, log_probs.sum(), -branch.negated_score))
        for score, step in self._best_departures(branch, path, log_probs):
            excluded = (
                *(branch.excluded if step == len(branch.path) else ()),
                int(path[step]),
            )
            negated_truncated_score = np.logaddexp(branch.negated_score, -score)
            heapq.heappush(
                self.agenda,
                _Branch(
                    negated_truncated_score, next(self._serials), path[:step], excluded
                ),
            )

    def _best_departures(
        self, branch: _Branch, path: np.ndarray, log_probs: np.ndarray
    ) -> list[tuple[float, int]]:
        """Return ``(score, step)`` for the top-scoring deviations from ``path``, as many as may still be needed."""
        first_step = len(branch.path)
        n_needed = self._k + 1 - len(self.samples)
        best, prefix_log_prob = [(-np.inf, 0)] * n_needed, log_probs[:first_step].sum()
        for start in range(first_step, len(path), _STEPS_AT_ONCE):
            if prefix_log_prob + _MAX_GUMBEL_NOISE < best[-1][0]:
                break
            step_log_probs = log_probs[start : start + _STEPS_AT_ONCE]
            deviation_probs = -np.expm1(step_log_probs)
            if start == first_step and branch.excluded:
                other_edges = self._texts.alternatives(
                    (*branch.excluded, path[first_step])
                )
                deviation_probs[0] = np.exp(self._texts.log_probs[other_edges]).sum()
            cumulative_log_probs = prefix_log_prob + step_log_probs.cumsum()
            scores = (
                cumulative_log_probs
                - step_log_probs
                + np.log(deviation_probs)
                + self.random.gumbel(size=len(step_log_probs))
            )
            top_indices = scores.argsort()[-n_needed:]
            best = sorted(
                [
                    *best,
                    *zip(scores[top_indices].tolist(), (start + top_indices).tolist()),
                ],
                reverse=True,
            )[:n_needed]
            prefix_log_prob = cumulative_log_probs[-1]
        return [(score, step) for score, step in best if score > -np.inf]

    def log_inclusions(self) -> np.ndarray:
        """Return the log probability that each sample's perturbed score exceeds the best remaining score."""
        threshold = -self.agenda[0].negated_score if self.agenda else -np.inf
        margins = np.array([sample.log_prob for sample in self.samples]) - threshold
        return np.where(
            margins < -_MAX_GUMBEL_NOISE, margins, np.log(-np.expm1(-np.exp(margins)))
        )


def _run_searches(
    lattice: _TextLattice, seeds: list[int], k: int
) -> list[_AStarSearch]:
    searches = [_AStarSearch(lattice, seed, k) for seed in seeds]
    uniforms = np.empty(lattice.bounds[-1])
    for _ in range(k):
        prefixes = {
            text_index: search.enter_best_branch()
            for text_index, search in enumerate(searches)
            if search.agenda
        }
        for text_index in prefixes:
            searches[text_index].random.random(
                out=uniforms[
                    lattice.bounds[text_index] : lattice.bounds[text_index + 1]
                ]
            )
        for text_index, path in lattice.complete(prefixes, uniforms).items():
            searches[text_index].emit(path)
    return searches


@np.errstate(divide="ignore", over="ignore")
def _sample_slice(
    rows: pa.RecordBatch, vocabulary: PieceVocabulary, log_weights: np.ndarray, k: int
) -> pa.RecordBatch:
    lattice = _TextLattice(vocabulary, log_weights, rows["text"])
    searches = _run_searches(
        lattice, rows["seed"].to_numpy().view(np.uint64).tolist(), k
    )
    n_samples = np.array([len(search.samples) for search in searches])
    paths, log_probs, perturbed_scores = zip(
        *(sample for search in searches for sample in search.samples)
    )
    piece_ids = lattice.pieces[np.concatenate([path[::-1] for path in paths])]
    ids = pa.ListArray.from_arrays(sizes_to_offsets(list(map(len, paths))), piece_ids)
    rows = rows.take(np.repeat(np.arange(len(rows)), n_samples))
    return pa.record_batch(
        {
            "doc_id": rows["doc_id"],
            "sample": concat_ranges(1, n_samples).astype(np.int32),
            "ids": ids,
            "log_prob": log_probs,
            "perturbed_score": perturbed_scores,
            "log_inclusion": np.concatenate(
                [search.log_inclusions() for search in searches]
            ),
            "round_trip": pc.equal(
                _decode(vocabulary, ids), rows["text"].cast(pa.binary())
            ),
        }
    )


def sample_segmentations(
    docs_df: DataFrame,
    vocabulary: PieceVocabulary,
    k: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    log_probs: np.ndarray | None = None,
) -> DataFrame:
    """Sample ``k`` distinct encodings of each full text, or all of them if it has fewer. Requires no shuffle.

    A segmentation's weight is the product of its piece probabilities (``log_probs``, Zipf's law by default) raised to
    the power ``alpha``. Each row has ``doc_id``, a 1-based ``sample`` index, ``ids``, ``log_prob`` (normalized over
    all segmentations of the text), ``perturbed_score``, ``log_inclusion``, and ``round_trip``, which is true if the
    IDs decode to the original text. Weighting samples by ``exp(log_prob - log_inclusion)`` gives unbiased estimates.

    The noise depends only on ``doc_id`` and ``seed``, so retries and duplicate rows produce the same samples. A null
    or empty text yields one sample with no IDs. Each text is processed in a single task, and three samples need up to
    about 100 times its size in memory. A long word with no cut points needs no additional memory, but takes about ten
    seconds per megabyte.
    """
    if k < 1:
        raise ValueError("k must be positive")
    log_weights = alpha * np.asarray(
        zipf_log_probs(vocabulary) if log_probs is None else log_probs, np.float64
    )

    def sample_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_texts_by_bytes(
                batch["text"], _SLICE_BYTES // (k // 4 + 1)
            ):
                yield _sample_slice(batch[row_slice], vocabulary, log_weights, k)

    row_seed = F.xxhash64(document_id(), F.lit(seed).cast("long")).alias("seed")
    return map_text_batches(
        docs_df.select(document_id(), valid_utf8_text(), row_seed),
        sample_batches,
        _SAMPLE_SCHEMA,
    )


def decode_pieces(
    rows: DataFrame,
    vocabulary: PieceVocabulary,
    ids_col: str = "ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode the piece IDs in ``ids_col`` into ``text_col``. A null array decodes to null.

    Control, unknown, null and out-of-range IDs are skipped. Invalid UTF-8 bytes become Unicode replacement
    characters.
    """
    ship_package(rows.sparkSession)
    decode_udf = F.arrow_udf(lambda id_lists: _decode(vocabulary, id_lists), "binary")
    return rows.withColumn(
        text_col, F.make_valid_utf8(decode_udf(ids_col).cast("string"))
    )
