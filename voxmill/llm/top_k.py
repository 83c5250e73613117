"""Exact top-k search over integer vectors, with coarse-to-fine pruning by segment statistics.

When two vectors are split into segments of ``n`` components, their squared distance is at least the sum over segments
of ``n * ((mean - mean')^2 + (std - std')^2)``, and the bound tightens as the segments shrink (Hwang, Han
and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding"). Since the norms are known, this also gives
an upper bound on the inner product. A candidate is pruned at the first resolution at which it cannot beat a query's
k-th best score, and only the remaining candidates are scored exactly.

Queries and candidates are cogrouped into tiles of bounded size, so neither side is broadcast or has to fit in a task.
The first candidate block is searched on its own, and its scores seed the pruning thresholds for all other blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from voxmill.llm.documents import is_complete
from voxmill.scratch import materialize
from voxmill.tasks import ship_package

INNER_PRODUCT = "inner_product"
EUCLIDEAN = "euclidean"

# Below this squared norm, int64 arithmetic is exact. Vectors with larger norms use arbitrary-precision Python ints.
_MAX_SAFE_SQUARED_NORM = 2.0**60
_ROUNDING_TOLERANCE = 1e-9
# Scores that overflow a long are clamped to plus or minus this value for ranking.
_OVERFLOW_SENTINEL = 2**63 - 1
_NO_SCORE = -(2**63)
_CANDIDATES_PER_BATCH = 128
_COMPONENTS_PER_BATCH = 1 << 18
_HIT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Compute ``floor(scale * x)`` for each component. The results are doubles to avoid integer overflow."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    return F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x),
    )


def segment_statistics(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Yield segment means and standard deviations from coarse to fine, scaled so their distance is the lower bound."""
    width = segment_length = vectors.shape[1]
    while segment_length:
        starts = np.arange(0, width, segment_length)
        sizes = np.diff(starts, append=width)
        means = np.add.reduceat(vectors, starts, axis=1, dtype=np.float64) / sizes
        squared_deviations = np.add.reduceat(
            (vectors - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
        )
        yield np.hstack([means * np.sqrt(sizes), np.sqrt(squared_deviations)])
        segment_length = max(segment_length // 4, 2) if segment_length > 2 else 0


class _VectorGroup:
    """The vectors in a table that have dimension ``width``, sorted by ascending id."""

    def __init__(self, table: pa.Table, width: int):
        table = table.filter(
            pc.equal(pc.list_value_length(table["vector"]), width)
        ).sort_by("vec_id")
        self.ids = table["vec_id"].to_numpy()
        self.values = (
            pc.list_flatten(table["vector"]).to_numpy().reshape(len(table), width)
        )
        self.to_beat = table["to_beat"].to_numpy()
        self.squared_norms = np.einsum(
            "ij,ij->i", self.values, self.values, dtype=np.float64
        )
        self.is_small = self.squared_norms < _MAX_SAFE_SQUARED_NORM
        self.longs = np.where(self.is_small[:, None], self.values, 0).astype(np.int64)
        self.statistics = list(segment_statistics(self.values))


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_size: int
) -> tuple[DataFrame, int]:
    """Materialize the valid, deduplicated vectors and hash them into blocks. Return them with the block count."""
    is_integer = isinstance(vectors.schema["vector"].dataType.elementType, IntegralType)
    vector = F.col("vector").cast("array<long>" if is_integer else "array<double>")
    valid_df = vectors.select(F.col("vec_id").cast("long"), vector).filter(
        F.isnotnull("vec_id") & is_complete("vector")
    )
    deduplicated_df = materialize(
        valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")), "vectors"
    )
    n_blocks = deduplicated_df.count() // block_size + 1
    block_id = F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
    return (
        deduplicated_df.withColumns({block_col: block_id, "to_beat": F.lit(_NO_SCORE)}),
        n_blocks,
    )


@dataclass(frozen=True)
class TopKSearch:
    """Finds the top ``k`` candidates for each query, scored by inner product or negated squared Euclidean distance."""

    k: int = 5
    metric: str = INNER_PRODUCT
    queries_per_tile: int = 8192
    candidates_per_tile: int = 8192

    def __post_init__(self):
        if self.k < 1 or self.metric not in (INNER_PRODUCT, EUCLIDEAN):
            raise ValueError(
                f"k must be positive, and the metric {INNER_PRODUCT} or {EUCLIDEAN}"
            )

    def _survivors(
        self,
        queries: _VectorGroup,
        candidates: _VectorGroup,
        columns: np.ndarray,
        thresholds: np.ndarray,
    ):
        """Return the query and candidate indices of the pairs that are not pruned at any resolution."""
        rows = np.arange(len(queries.ids))
        norms = np.add.outer(queries.squared_norms, candidates.squared_norms[columns])
        # At or beyond this squared distance, a pair cannot beat the query's k-th best score.
        max_distance = (
            -1.0 * thresholds[:, None]
            if self.metric == EUCLIDEAN
            else norms - 2.0 * thresholds[:, None]
        )
        max_distance = max_distance + _ROUNDING_TOLERANCE * norms
        is_active = queries.ids[:, None] != candidates.ids[columns]
        for query_stats, candidate_stats in zip(
            queries.statistics, candidates.statistics
        ):
            is_active &= ~(
                norms - 2 * (query_stats[rows] @ candidate_stats[columns].T)
                > max_distance
            )
            active_rows, active_columns = is_active.any(1), is_active.any(0)
            if not (active_rows.all() and active_columns.all()):
                rows = rows[active_rows]
                columns = columns[active_columns]
                is_active, norms, max_distance = (
                    matrix[active_rows][:, active_columns]
                    for matrix in (is_active, norms, max_distance)
                )
        row_idx, column_idx = np.nonzero(is_active)
        return rows[row_idx], columns[column_idx]

    def _scores(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        if self.metric == EUCLIDEAN:
            queries, candidates = queries - candidates, candidates - queries
        return np.einsum("ij,ij->i", queries, candidates)

    def _exact_scores(
        self,
        queries: _VectorGroup,
        candidates: _VectorGroup,
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
    ):
        scores = np.empty(len(query_idx), np.int64)
        to_bigint = np.frompyfunc(int, 1, 1)
        batch_size = _COMPONENTS_PER_BATCH // (queries.values.shape[1] + 1) + 1
        for start in range(0, len(query_idx), batch_size):
            rows, columns, batch_scores = (
                array[start : start + batch_size]
                for array in (query_idx, candidate_idx, scores)
            )
            batch_scores[:] = self._scores(
                queries.longs[rows], candidates.longs[columns]
            )
            if len(
                large_idx := np.flatnonzero(
                    ~(queries.is_small[rows] & candidates.is_small[columns])
                )
            ):
                exact_scores = self._scores(
                    to_bigint(queries.values[rows[large_idx]]),
                    to_bigint(candidates.values[columns[large_idx]]),
                )
                batch_scores[large_idx] = exact_scores.clip(
                    -_OVERFLOW_SENTINEL, _OVERFLOW_SENTINEL
                )
        return scores

    def _search_block(
        self, queries: _VectorGroup, candidates: _VectorGroup
    ) -> pa.Table:
        scores = np.full((len(queries.ids), self.k), _NO_SCORE)
        ids = np.zeros_like(scores)
        for start in range(0, len(candidates.ids), _CANDIDATES_PER_BATCH):
            columns = np.arange(
                start, min(start + _CANDIDATES_PER_BATCH, len(candidates.ids))
            )
            thresholds = np.maximum(scores[:, -1], queries.to_beat)
            query_idx, candidate_idx = self._survivors(
                queries,
                candidates,
                columns,
                np.where(thresholds > _NO_SCORE, thresholds, -np.inf),
            )
            exact_scores = self._exact_scores(
                queries, candidates, query_idx, candidate_idx
            )
            # Ids are ascending and the sort is stable, so ties go to the smaller id.
            is_better = exact_scores > thresholds[query_idx]
            updated_rows = np.unique(query_idx[is_better])
            merged_rows = np.concatenate(
                [np.repeat(updated_rows, self.k), query_idx[is_better]]
            )
            merged_scores = np.concatenate(
                [scores[updated_rows].ravel(), exact_scores[is_better]]
            )
            merged_ids = np.concatenate(
                [ids[updated_rows].ravel(), candidates.ids[candidate_idx[is_better]]]
            )
            order = np.lexsort((~merged_scores, merged_rows))
            top_idx = order[
                np.searchsorted(merged_rows[order], updated_rows)[:, None]
                + np.arange(self.k)
            ]
            scores[updated_rows], ids[updated_rows] = (
                merged_scores[top_idx],
                merged_ids[top_idx],
            )
        is_hit = scores != _NO_SCORE
        return pa.table(
            [np.repeat(queries.ids, is_hit.sum(1)), ids[is_hit], scores[is_hit]],
            _HIT_SCHEMA,
        )

    def _best(self, hits: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            F.col("rank") <= self.k
        )

    def _search_tiles(
        self,
        queries: DataFrame,
        candidates: DataFrame,
        n_query_blocks: int,
        candidate_blocks: range,
    ) -> DataFrame:
        """Search every query block against each of ``candidate_blocks`` and return the hits per tile."""

        def group_by_tile(df: DataFrame, other_block_col: str, block_ids: range):
            other_block_id = F.explode(
                F.sequence(F.lit(block_ids[0]), F.lit(block_ids[-1]))
            )
            return df.withColumn(other_block_col, other_block_id).groupBy(
                "query_block", "candidate_block"
            )

        def search_tile(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
            widths = pc.unique(pc.list_value_length(query_table["vector"])).to_pylist()
            with np.errstate(over="ignore", invalid="ignore"):
                hits = [
                    self._search_block(
                        _VectorGroup(query_table, width),
                        _VectorGroup(candidate_table, width),
                    )
                    for width in widths
                ]
            return pa.concat_tables([_HIT_SCHEMA.empty_table(), *hits])

        grouped_queries = group_by_tile(queries, "candidate_block", candidate_blocks)
        selected_candidates = candidates.filter(
            F.col("candidate_block").between(candidate_blocks[0], candidate_blocks[-1])
        )
        tiles = grouped_queries.cogroup(
            group_by_tile(selected_candidates, "query_block", range(n_query_blocks))
        )
        return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for two DataFrames of ``vec_id`` and an integer-valued ``vector``.

        Ties go to the smaller id. Each query is compared with all candidates of the same dimension except the one
        with its own id, and has fewer than ``k`` rows if there are too few. Duplicate ids keep their greatest vector.
        Rows are otherwise excluded only for a null id or vector, or a null or non-finite component. Scores are exact
        at any magnitude, but an error is raised if a returned score overflows a long.
        """
        ship_package(queries.sparkSession)
        queries, n_query_blocks = _assign_blocks(
            queries, "query_block", self.queries_per_tile
        )
        candidates, n_candidate_blocks = _assign_blocks(
            candidates, "candidate_block", self.candidates_per_tile
        )
        top_hits = self._best(
            self._search_tiles(queries, candidates, n_query_blocks, range(1))
        )
        if n_candidate_blocks > 1:
            top_hits = materialize(top_hits, "first-hits")
            # Subtract 1 because an equal score can still win the tie-break on id.
            thresholds = top_hits.filter(F.col("rank") == self.k).selectExpr(
                "query_id AS vec_id", "score - 1 AS bar"
            )
            seeded_queries = queries.join(thresholds, "vec_id", "left").withColumn(
                "to_beat", F.coalesce("bar", "to_beat")
            )
            remaining_hits = self._search_tiles(
                seeded_queries, candidates, n_query_blocks, range(1, n_candidate_blocks)
            )
            top_hits = self._best(top_hits.drop("rank").union(remaining_hits))
        error = F.raise_error(
            F.format_string(
                "the score of %d for query %d does not fit a long", "vec_id", "query_id"
            )
        )
        return top_hits.withColumn(
            "score",
            F.when(F.abs("score") == _OVERFLOW_SENTINEL, error).otherwise(
                F.col("score")
            ),
        )
