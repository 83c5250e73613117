import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import to_multiset, read_parquet_rows
from voxmill.llm import queries
from voxmill.llm.eigen_refinement import (
    compute_eigenpairs,
    single_precision_eigenvectors,
)
from voxmill.llm.vectors import blocks_of, pack_quantized
from voxmill.llm.whitening import Whitening


def make_matrix_with_eigenvalues(eigenvalues, seed=0) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2


def assert_valid_eigendecomposition(matrix):
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    tolerance = 1e-14 * (len(matrix) + 16)
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(matrix))).max() <= tolerance
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= tolerance * np.abs(eigenvalues).max()
    )
    assert (
        np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1]).max()
        <= tolerance * np.abs(eigenvalues).max()
    )


def test_refinement_reaches_double_precision_from_single_precision_estimate():
    matrix = make_matrix_with_eigenvalues(np.linspace(1, 2, 300))
    initial = single_precision_eigenvectors(matrix)
    assert (
        initial.dtype == np.float32
        and np.abs(initial.astype(float).T @ initial - np.eye(300)).max() > 1e-9
    )
    assert_valid_eigendecomposition(matrix)


def test_resolves_eigenvectors_of_eigenvalues_indistinguishable_in_single_precision():
    matrix = make_matrix_with_eigenvalues([3 + 2e-9, 3 + 1e-9, 3, 1, 0.5])
    expected = np.linalg.eigh(matrix).eigenvectors[:, ::-1]
    assert (
        np.abs(
            np.abs(expected.T @ single_precision_eigenvectors(matrix)[:, ::-1])
            - np.eye(5)
        ).max()
        > 0.01
    )
    assert (
        np.abs(np.abs(expected.T @ compute_eigenpairs(matrix)[1]) - np.eye(5)).max()
        < 1e-5
    )


EIGENVALUES = st.builds(
    lambda base, step, digits: base + step * 10.0**-digits,
    st.sampled_from([0, 1e-12, 1e-6, 1, 2]),
    st.integers(0, 3),
    st.integers(1, 18),
)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(EIGENVALUES, min_size=1, max_size=40),
    st.integers(-60, 60),
    st.integers(0, 1000),
)
def test_decomposes_matrices_with_nested_eigenvalue_clusters(spectrum, exponent, seed):
    assert_valid_eigendecomposition(
        make_matrix_with_eigenvalues(spectrum, seed) * 10.0**exponent
    )


INT_BOUNDARY_VALUES = [
    (sign * 2**bits + step) / 256
    for sign in (1, -1)
    for bits in (7, 15, 31, 63)
    for step in (-1, 0)
]
ENTRIES = (
    st.sampled_from(INT_BOUNDARY_VALUES) | st.floats(-1, 1) | st.floats() | st.none()
)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.none() | st.lists(ENTRIES, max_size=4), min_size=1, max_size=8))
def test_packed_vectors_round_trip_independently_of_batching(vectors):
    def quantize(vector):
        if vector is None or not all(
            x is not None and math.isfinite(x) for x in vector
        ):
            return None
        return [math.floor(min(max(256 * x, -(2**63)), 2**63 - 1)) for x in vector]

    column = pa.array([[1.0], *vectors], pa.list_(pa.float64()))
    packed = pack_quantized(column, 256)[1:]
    [block] = blocks_of(packed)
    assert [
        row[:n].tolist() if is_valid else None for row, n, is_valid in zip(*block)
    ] == list(map(quantize, vectors))
    assert list(packed) == [
        pack_quantized(column[i : i + 1], 256)[0] for i in range(1, len(column))
    ]


def run_whitening(spark, tmp_path, rows) -> list:
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    conflicting_columns_df = df.selectExpr(
        "*", "'x' AS vector", "'x' AS whitened", "'x' AS n", "'x' AS place"
    )
    conflicting_columns_df.repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    return queries.whitened_embeddings(spark, str(tmp_path)).collect()


def assert_matches_brute_force(result, rows):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    distinct = np.array(sorted(set(map(tuple, quantized.values()))), object)
    n, sums = len(distinct), distinct.sum(axis=0)
    centred = ((n * distinct - sums) / n).astype(float)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    assert to_multiset([row[:2] for row in result]) == to_multiset(
        [(vec_id, component) for vec_id, _ in rows for component in range(1, 5)]
    )
    for component in range(1, 5):
        component_rows = [row for row in result if row.component == component]
        scaled = np.array(
            [
                n * np.array(quantized[row.vec_id], object) - sums
                for row in component_rows
            ]
        )
        expected = (
            (scaled / n).astype(float)
            @ eigenvectors[:, -component]
            / math.sqrt(eigenvalues[-component])
        )
        whitened = np.array([row.whitened for row in component_rows])
        assert whitened * np.sign(whitened @ expected) == pytest.approx(
            expected, abs=1e-9
        )
        assert [row.deviation for row in component_rows] == (scaled**2).sum(
            axis=1
        ).tolist()
        assert [row.explained for row in component_rows] == pytest.approx(
            [eigenvalues[-component] / eigenvalues.sum()] * len(component_rows)
        )
    assert {row.n for row in result} == {n}
    assert (
        len({row.identity_error for row in result}) == 1
        and result[0].identity_error < 1e-12
    )


def test_query_matches_direct_eigendecomposition(spark, tables):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(tables, "embeddings")
        if row["embedding"]
    ]
    assert_matches_brute_force(
        queries.whitened_embeddings(spark, tables).collect(), rows
    )


def test_fit_deduplicates_drops_invalid_vectors_and_is_stable_with_large_mean(
    spark, tmp_path, as_if_large
):
    vectors = (
        np.random.default_rng(1).normal(size=(30, 6)) * [1, 2, 3, 4, 5, 6] + 1e13
    ).tolist()
    valid_rows = [
        *enumerate(vectors),
        *((100 + i, vectors[0]) for i in range(20)),
        (3, vectors[3]),
    ]
    invalid_rows = [
        (200, None),
        *((201, [1.0] * 5 + [x]) for x in (None, math.nan, math.inf, -math.inf)),
    ]
    assert_matches_brute_force(
        run_whitening(spark, tmp_path, valid_rows + invalid_rows), valid_rows
    )


def test_zero_variance_components_whiten_to_zero_and_short_vectors_are_zero_padded(
    spark, tmp_path
):
    result = run_whitening(spark, tmp_path, [(None, [0.0, 1.0]), (2, [])])
    assert {
        (row.vec_id, row.component, row.whitened, row.explained, row.deviation)
        for row in result
    } == {
        (None, 1, 1.0, 1.0, 65536),
        (None, 2, 0.0, 0.0, 65536),
        (2, 1, -1.0, 1.0, 65536),
        (2, 2, 0.0, 0.0, 65536),
    }
    assert {row.identity_error for row in result} == {0.0}


@pytest.mark.parametrize(
    "rows, expected",
    [([], []), ([(1, None), (2, [])], []), ([(1, [0.5])], [(1, 1, 1, 0, 0, 0, 0)])],
)
def test_handles_empty_and_degenerate_inputs(spark, tmp_path, rows, expected):
    assert list(map(tuple, run_whitening(spark, tmp_path, rows))) == expected


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    result = run_whitening(spark, tmp_path, [(1, [3e38]), (2, [-3e38])])
    assert {(row.vec_id, row.deviation, row.whitened) for row in result} == {
        (1, None, 1.0),
        (2, None, -1.0),
    }


def test_deviation_is_exact_up_to_max_long(spark, tmp_path):
    sqrt_max_long = math.isqrt(2**63 - 1)
    quantized = [sqrt_max_long // 7 + offset for offset in (0, 1, sqrt_max_long // 12)]
    rows = [
        (value, [value / 256])
        for value in (0, *quantized, *(-value for value in quantized))
    ]
    expected = {
        (value, (7 * value) ** 2 if abs(7 * value) <= sqrt_max_long else None)
        for value, _ in rows
    }
    assert {
        (row.vec_id, row.deviation) for row in run_whitening(spark, tmp_path, rows)
    } == expected


def test_transform_whitens_float_vectors_with_tied_eigenvalues_and_preserves_other_columns(
    spark,
):
    corners = [
        (f"{a}{b}{c}", [float(a), float(b), float(c)])
        for a in (0, 1)
        for b in (0, 1)
        for c in (0, 1)
    ]
    df = spark.createDataFrame(
        [*corners, ("broken", [None, 1.0, 1.0])], "name string, vector array<float>"
    )
    whitened = {
        row.name: row.whitened for row in Whitening.fit(df).transform(df).collect()
    }
    assert whitened.pop("broken") is None
    assert np.cov(np.array(list(whitened.values())).T, bias=True) == pytest.approx(
        np.eye(3), abs=1e-12
    )
