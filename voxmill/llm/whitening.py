"""PCA whitening: centre embeddings and scale their principal components to unit variance.

Fitting takes two Spark passes. The first sums the vectors, and the second sums the outer products of the centred
vectors into one matrix per task. Only the covariance matrix, whose size depends solely on the dimensionality, is
collected to the driver, where ``eigen_refinement`` decomposes it. Applying the transform requires no shuffle.

Vectors are numeric arrays or packed values from ``vectors.with_quantized``. Incomplete vectors (null, or with a null
or non-finite element) are ignored. Shorter vectors are zero-padded.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxmill.llm.eigen_refinement import compute_eigenpairs, rounding_tolerance
from voxmill.llm.vectors import VectorBlock, to_list_array, blocks_of
from voxmill.tasks import Batches, map_batches, ship_package

# At this limit the covariance matrix takes 512 MB in each task and on the driver.
MAX_DIMENSIONS = 8192

# Converts a column to blocks with at least the given number of dimensions.
BlockReader = Callable[[pa.Array, int], Iterator[VectorBlock]]

# Sentinel dimension index of the row that holds the vector count alongside the per-dimension sums.
_COUNT_ROW_INDEX = -1


def _sum_by_dimension(batches: Batches) -> Batches:
    totals = defaultdict(float)
    for batch in batches:
        matrix = batch["products"].flatten().to_numpy().reshape(len(batch), -1)
        for dimension, products in zip(batch["dimension"].to_pylist(), matrix):
            totals[dimension] = totals[dimension] + products
    if totals:
        yield pa.record_batch(
            {
                "dimension": list(totals),
                "products": to_list_array(np.stack(list(totals.values()))),
            }
        )


def _column_sums(matrix: np.ndarray) -> np.ndarray:
    """Return column sums as Python numbers. Integers are summed as high and low 32-bit halves to avoid overflow."""
    if matrix.dtype.kind == "f":
        return matrix.sum(axis=0).astype(object)
    return ((matrix >> 32).sum(axis=0).astype(object) << 32) + (
        matrix & 0xFFFFFFFF
    ).sum(axis=0).astype(object)


@dataclass(frozen=True)
class Centre:
    """Vector count and per-dimension sums used for mean centring. The sums are exact for integer vectors."""

    n: int
    sums: list[Fraction]

    @classmethod
    def of(
        cls, df: DataFrame, input_col: str, read_blocks: BlockReader = blocks_of
    ) -> "Centre":
        def sum_partition(batches: Batches) -> Batches:
            totals = np.zeros(1, object)
            for block in (
                block for batch in batches for block in read_blocks(batch[0], 0)
            ):
                width = block.lengths[block.is_complete].max(initial=0)
                totals = np.append(
                    totals, np.zeros(max(1 + width - len(totals), 0), object)
                )
                totals[0] += int(block.is_complete.sum())
                totals[1 : 1 + width] += _column_sums(block.matrix[:, :width])
            exact = pa.array(
                [Decimal(total if isinstance(total, int) else 0) for total in totals],
                pa.decimal128(38),
            )
            rounded = [total if isinstance(total, float) else 0.0 for total in totals]
            yield pa.record_batch(
                {
                    "dimension": np.arange(len(totals)) + _COUNT_ROW_INDEX,
                    "exact": exact,
                    "rounded": rounded,
                }
            )

        partial_df = map_batches(
            df.select(input_col),
            sum_partition,
            "dimension long, exact decimal(38, 0), rounded double",
        )
        sum_rows = (
            partial_df.groupBy("dimension")
            .sum("exact", "rounded")
            .orderBy("dimension")
            .take(MAX_DIMENSIONS + 2)
        )
        n, *sums = [
            Fraction(exact) + Fraction(rounded) for _, exact, rounded in sum_rows
        ] or [0]
        if len(sums) > MAX_DIMENSIONS:
            raise ValueError(f"the vectors have more than {MAX_DIMENSIONS} dimensions")
        return cls(int(n), sums)

    @cached_property
    def _mean(self) -> tuple[np.ndarray, np.ndarray]:
        """The rounded mean and its residual, which preserves precision when the mean is far larger than the spread."""
        means = [total / self.n for total in self.sums]
        return np.array(means, float), np.array(
            [mean - Fraction(float(mean)) for mean in means], float
        )

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Subtract the mean from each vector, dropping any dimensions beyond those of the mean."""
        rounded_mean, residual = self._mean
        return matrix[:, : len(self.sums)] - rounded_mean - residual

    def covariance(
        self, df: DataFrame, input_col: str, read_blocks: BlockReader = blocks_of
    ) -> np.ndarray:
        """Compute the population covariance matrix. The per-task matrices are summed row by row in Spark."""
        width = len(self.sums)
        schema = "dimension long, products array<double>"

        def sum_outer_products(batches: Batches) -> Batches:
            matrices = (
                self.centred(block.matrix[block.is_complete])
                for batch in batches
                for block in read_blocks(batch[0], width)
            )
            products = sum(matrix.T @ matrix for matrix in matrices)
            if np.any(products):
                yield pa.record_batch(
                    {"dimension": np.arange(width), "products": to_list_array(products)}
                )

        partial_df = map_batches(df.select(input_col), sum_outer_products, schema)
        totals = (
            map_batches(partial_df.repartition("dimension"), _sum_by_dimension, schema)
            .toArrow()
            .sort_by("dimension")
        )
        if not len(totals):
            return np.zeros((width, width))
        return (
            pc.list_flatten(totals["products"]).to_numpy().reshape(width, width)
            / self.n
        )

    def exact_deviation(self, vector_col: Column | str) -> Column:
        """Return the sum of ``(n * x - sums)^2`` for each quantized vector ``x``, or null if it overflows int64."""
        wrapped_sums = np.array(
            [int(total) % 2**64 for total in self.sums], np.uint64
        ).view(np.int64)

        def compute_block_deviations(block: VectorBlock) -> pa.Array:
            # int64 arithmetic gives the sum modulo 2^64; a float64 estimate detects overflow.
            wrapped = np.square(
                self.n * block.matrix[:, : len(self.sums)] - wrapped_sums
            ).sum(axis=1)
            estimate = (
                np.square(self.centred(block.matrix)).sum(axis=1) * float(self.n) ** 2
            )
            return pa.array(
                wrapped,
                mask=~block.is_complete | (wrapped < 0) | (estimate > 1.5 * 2.0**63),
            )

        def compute_deviations(vectors: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    compute_block_deviations(block)
                    for block in blocks_of(vectors, len(self.sums))
                ]
            )

        return F.arrow_udf(compute_deviations, "long")(vector_col)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the top unit-norm ``components`` as columns, their ``variances`` and the total variance.

    A component whose variance is zero within double precision gets a variance of exactly 0 and maps every vector
    to 0. Components with equal variance form an arbitrary orthogonal basis of their eigenspace.
    """

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, df: DataFrame, input_col: str = "vector", n_components: int | None = None
    ) -> "Whitening":
        """Fit on all rows, including duplicates, using the population covariance. Empty input gives no components.

        The input is scanned twice, so it should be materialized first.
        """
        centre = Centre.of(df, input_col)
        covariance = centre.covariance(df, input_col)
        variances, components = compute_eigenpairs(covariance)
        variances[variances <= rounding_tolerance(covariance)] = 0.0
        return cls(
            centre,
            components[:, :n_components],
            variances[:n_components],
            covariance.trace(),
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / (self.total_variance or 1.0)

    def _whitened(self, vectors: pa.Array, width: int = 0) -> Iterator[VectorBlock]:
        weights = self.components / np.sqrt(
            np.where(self.variances > 0, self.variances, np.inf)
        )
        for block in blocks_of(vectors, max(width, len(weights))):
            matrix = (
                self.centre.centred(block.matrix) @ weights * block.is_complete[:, None]
            )
            yield VectorBlock(
                matrix, np.full(len(matrix), len(self.variances)), block.is_complete
            )

    def transform(
        self, df: DataFrame, input_col: str = "vector", output_col: str = "whitened"
    ) -> DataFrame:
        """Add ``output_col`` with one whitened value per component, or null for an incomplete vector."""

        def project(vectors: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    to_list_array(block.matrix, block.is_complete)
                    for block in self._whitened(vectors)
                ]
            )

        ship_package(df.sparkSession)
        return df.withColumn(
            output_col, F.arrow_udf(project, "array<double>")(input_col)
        )

    def identity_error(self, df: DataFrame, input_col: str = "vector") -> float:
        """Return the maximum absolute difference between the covariance of all whitened rows and the identity matrix.

        Zero-variance components are excluded.
        """
        centre = Centre.of(df, input_col, self._whitened)
        expected = np.diag(self.variances > 0)
        actual = centre.covariance(df, input_col, self._whitened) if centre.n else 0.0
        return float(np.abs(actual - expected).max(initial=0.0))
