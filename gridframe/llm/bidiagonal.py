"""Matrix-free Golub-Kahan-Lanczos bidiagonalisation of a tall matrix X, using only matrix-vector products.

Each iteration computes a left vector u from X v, and the next right vector v from X^T u. This gives X V = U B with a
small upper bidiagonal B, whose singular values converge to the largest ones of X. Both new vectors are
reorthogonalised against all previous ones.

U has as many rows as the data, so it is never materialised. Each u is represented by the weights w such that u = X w,
and by its image X^T u. A single pass over the rows therefore computes both products of an iteration, and a failed task
has no state to restore. To keep the weights small when X is rank-deficient, a multiple of the identity is stacked under
X. This ridge term leaves the right singular vectors unchanged and adds a constant to each squared singular value.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Convergence threshold for the residual of a singular vector, relative to the largest singular value.
TOLERANCE = 1e-14
# Components with less than this fraction of the total sum of squares are indistinguishable from rounding error.
NEGLIGIBLE_ENERGY_RATIO = 1e-10

# Maps weights w to the image X^T p and the squared norm of p, where p = X w.
MatVecFunction = Callable[[np.ndarray], tuple[np.ndarray, float]]


class _LanczosBasis(NamedTuple):
    """Right Lanczos vectors, with the weights and images of the corresponding left vectors. Each vector is a row."""

    rights: np.ndarray
    weights: np.ndarray
    images: np.ndarray

    def joined(self, *rows: np.ndarray) -> _LanczosBasis:
        return _LanczosBasis(*map(np.vstack, zip(self, rows)))

    def picked(self, indices: np.ndarray | slice) -> _LanczosBasis:
        return _LanczosBasis(*(matrix[indices] for matrix in self))

    def orthogonalised(self, vector: np.ndarray) -> np.ndarray:
        """Orthogonalise ``vector`` against the right vectors. The second Gram-Schmidt pass corrects rounding error."""
        for _ in range(2):
            vector = vector - (self.rights @ vector) @ self.rights
        return vector


def truncated_svd(
    matvec: MatVecFunction, num_cols: int, energy: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` squared singular values in descending order, and their right singular vectors as rows.

    X has ``num_cols`` columns, and ``energy`` is its squared Frobenius norm. Fewer values are returned if its rank is
    below ``k``. A Lanczos run finds only one vector per repeated singular value, so the algorithm restarts in the
    orthogonal complement of the converged vectors until a run adds nothing to the top ``k``.
    """
    values = np.zeros(0)
    converged = _LanczosBasis(*np.zeros((3, 0, num_cols)))
    if not energy > 0:
        return values, converged.rights
    ridge = energy / num_cols
    rng = np.random.default_rng(0)
    noise_floor = np.sqrt(ridge + NEGLIGIBLE_ENERGY_RATIO * energy)

    def ridge_matvec(weights: np.ndarray) -> tuple[np.ndarray, float]:
        image, squared_norm = matvec(weights)
        return image + ridge * weights, squared_norm + ridge * weights @ weights

    while True:
        new_values, new_basis = _run(
            ridge_matvec, values, converged, rng.standard_normal(num_cols), k
        )
        threshold = (
            values[-1] * (1 + 100 * TOLERANCE) if len(values) == k else noise_floor
        )
        is_final = (
            len(values) + len(new_values) == num_cols or new_values[0] <= threshold
        )
        values = np.append(values, new_values)
        top_indices = np.argsort(-values, kind="stable")[
            : min(k, np.count_nonzero(values > noise_floor))
        ]
        values = values[top_indices]
        converged = converged.joined(*new_basis).picked(top_indices)
        if is_final:
            return values**2 - ridge, converged.rights


def _run(
    matvec: MatVecFunction,
    converged_values: np.ndarray,
    converged: _LanczosBasis,
    start_vector: np.ndarray,
    k: int,
) -> tuple[np.ndarray, _LanczosBasis]:
    """Bidiagonalise X in the orthogonal complement of ``converged``, and return the Ritz values and vectors from B.

    The run stops when its largest value and all of its values in the overall top ``k`` have converged. Once the basis
    spans half of the space, the run continues to completion, which is cheaper than the restart that would follow.
    """
    basis, alphas, betas = converged, [], []
    right = basis.orthogonalised(start_vector)
    while True:
        right = right / np.linalg.norm(right)
        weights = right - betas[-1] * basis.weights[-1] if betas else right
        image, squared_norm = matvec(weights)
        projections = basis.weights @ image
        alpha = np.sqrt(squared_norm - projections @ projections)
        weights = (weights - projections @ basis.weights) / alpha
        image = (image - projections @ basis.images) / alpha
        basis = basis.joined(right, weights, image)
        right = basis.orthogonalised(image - alpha * right)
        alphas.append(alpha)
        betas.append(np.linalg.norm(right))

        u, values, vt = np.linalg.svd(np.diag(alphas) + np.diag(betas[:-1], 1))
        top_values = np.sort(np.append(converged_values, values))[-k:]
        residual = (
            betas[-1] * np.abs(u[-1, values >= min(top_values[0], values[0])]).max()
        )
        abs_tolerance = TOLERANCE * top_values[-1]
        remaining_dims = len(start_vector) - len(basis.rights)
        can_stop_early = values[0] < top_values[0] or 2 * remaining_dims > len(
            start_vector
        )
        if (
            not remaining_dims
            or betas[-1] <= abs_tolerance
            or can_stop_early
            and residual <= abs_tolerance
        ):
            new_basis = basis.picked(slice(len(converged_values), None))
            return values, _LanczosBasis(
                vt @ new_basis.rights, u.T @ new_basis.weights, u.T @ new_basis.images
            )
