"""Iterative refinement of a symmetric matrix's eigenvectors from single to double precision.

Each iteration uses only matrix products to measure the orthogonality and diagonalization errors, then applies a
first-order correction to both. This doubles the number of correct digits. Eigenvalues that are closer together than
the error cannot be resolved this way. Each such cluster is shifted by its midpoint, which widens the relative gaps,
and solved recursively as a smaller problem (Ogita and Aishima, "Iterative refinement for symmetric eigenvalue
decomposition", parts I and II).
"""

import numpy as np

_MAX_ITERATIONS = 30
# Adjacent eigenvalues belong to the same cluster unless their gap exceeds this multiple of the error.
_SEPARATION_FACTOR = 16
# Below this relative gap, rounding error alone would produce corrections whose square is not negligible.
_MIN_GAP = np.sqrt(np.finfo(np.float64).eps)


def _spectral_norm_bound(matrix: np.ndarray) -> float:
    """Return an upper bound on the largest absolute eigenvalue of a symmetric matrix."""
    return np.abs(matrix).sum(axis=1).max(initial=0.0)


def _project_matrix(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    product = vectors.T @ (matrix @ vectors)
    return (product + product.T) / 2


def rounding_tolerance(matrix: np.ndarray) -> float:
    """Return the magnitude below which an eigenvalue or residual of this matrix is numerically zero in double precision."""
    return (len(matrix) + 16) * np.finfo(np.float64).eps * _spectral_norm_bound(matrix)


def single_precision_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    return np.linalg.eigh(
        (matrix / (_spectral_norm_bound(matrix) or 1.0)).astype(np.float32)
    ).eigenvectors


def _refine_eigenpairs(
    matrix: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    vectors = single_precision_eigenvectors(matrix).astype(np.float64)
    identity = np.eye(len(matrix))
    norm = _spectral_norm_bound(matrix)
    for _ in range(_MAX_ITERATIONS):
        gram_residual = identity - vectors.T @ vectors
        projected = _project_matrix(matrix, vectors)
        values = projected.diagonal() / (1 - gram_residual.diagonal())
        residual = _spectral_norm_bound(projected - np.diag(values))
        ortho_error = norm * _spectral_norm_bound(gram_residual)
        if residual <= tolerance and ortho_error <= rounding_tolerance(matrix):
            return values, vectors

        order, cluster_ids = np.argsort(values), np.zeros(len(values), int)
        cluster_ids[order[1:]] = np.cumsum(
            np.diff(values[order])
            > _SEPARATION_FACTOR * (residual + ortho_error + _MIN_GAP * norm)
        )
        correction = gram_residual / 2
        np.divide(
            projected + values * gram_residual,
            values - values[:, None],
            out=correction,
            where=cluster_ids != cluster_ids[:, None],
        )
        vectors = vectors + vectors @ correction

        for in_cluster in (
            cluster_ids == cluster_id
            for cluster_id in np.flatnonzero(np.bincount(cluster_ids) > 1)
        ):
            midpoint = (values[in_cluster].min() + values[in_cluster].max()) / 2
            block = _project_matrix(
                matrix - midpoint * identity, vectors[:, in_cluster]
            )
            if (
                _spectral_norm_bound(block - np.diag(block.diagonal())) > tolerance / 2
                and _spectral_norm_bound(block) < norm * 3 / 4
            ):
                vectors[:, in_cluster] = (
                    vectors[:, in_cluster] @ _refine_eigenpairs(block, tolerance / 2)[1]
                )
    raise ArithmeticError(
        f"the eigenvectors did not settle in {_MAX_ITERATIONS} iterations"
    )


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    Each eigenvector's sign is chosen so that its largest-magnitude entry is positive.
    """
    if not matrix.any():
        return np.zeros(len(matrix)), np.eye(len(matrix))
    values, vectors = _refine_eigenpairs(matrix, rounding_tolerance(matrix))
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(values))])
    descending_order = np.argsort(-values, kind="stable")
    return values[descending_order], (vectors * signs)[:, descending_order]
