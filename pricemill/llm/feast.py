"""Top eigenpairs of a covariance matrix by contour integration (Polizzi, "FEAST", 2009).

Integrating the resolvent around an interval projects onto the eigenvectors inside it. Quadrature
reduces this to a few complex-shifted linear solves, and Rayleigh-Ritz extracts the eigenpairs. By
Sylvester's law of inertia, the pivot signs of a factorisation count the eigenvalues above any
point. These counts determine the intervals and subspace sizes, and verify that no pair is missing.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# A variance below this fraction of the matrix norm is indistinguishable from rounding noise.
NOISE_FLOOR = 1e-12

_QUADRATURE_NODES = 8
# An eigenvalue this many radii from an interval's centre is damped by over 1000x per pass.
_CONTOUR_PASSBAND = 1.5
_MAX_PASSES = 30
# An interval below this relative width is treated as a single cluster and is not split.
_CLUSTER_WIDTH = 1e-5


class Interval(NamedTuple):
    """A search interval with `count` eigenvalues and `subspace` eigenvectors in its passband."""

    low: float
    high: float
    count: int
    subspace: int


class EigenvalueCounter:
    """Counts the eigenvalues of a symmetric matrix, in linear time after tridiagonalisation."""

    def __init__(self, matrix: np.ndarray) -> None:
        self._diagonal = []
        self._couplings = [0.0]
        submatrix = matrix.astype(float)
        while len(submatrix):
            self._diagonal.append(submatrix[0, 0])
            reflector = submatrix[1:, 0].copy()
            submatrix = submatrix[1:, 1:]
            self._couplings.append(squared_norm := reflector @ reflector)
            if squared_norm > np.finfo(float).tiny:
                # A Householder reflection reduces the column below the diagonal to one entry.
                reflector[0] += np.copysign(np.sqrt(squared_norm), reflector[0])
                reflector /= np.linalg.norm(reflector)
                update = submatrix @ reflector
                update -= (reflector @ update) * reflector
                submatrix -= (
                    2
                    * np.column_stack([reflector, update])
                    @ np.vstack([update, reflector])
                )

    def above(self, *points: float) -> np.ndarray:
        """Count the eigenvalues above each point, using the shifted matrix's positive pivots."""
        shifts = np.array(points)
        pivots = np.ones(len(points))
        counts = np.zeros(len(points), int)
        with np.errstate(over="ignore"):
            for diagonal, off_diagonal_sq in zip(self._diagonal, self._couplings):
                pivots = diagonal - shifts - off_diagonal_sq / pivots
                pivots[pivots == 0] = -np.finfo(float).tiny
                counts += pivots > 0
        return counts

    def clear_point(self, low: float, high: float) -> float:
        """Find a point between `low` and `high` that is well separated from all eigenvalues.

        The range is split into more bins than it has eigenvalues, so at least one bin is empty.
        The midpoint of the most central empty bin is returned.
        """
        num_above_low, num_above_high = self.above(low, high)
        edges = np.linspace(low, high, num_above_low - num_above_high + 2)
        centres = (edges[:-1] + edges[1:])[np.diff(self.above(*edges)) == 0] / 2
        return float(centres[np.argmin(np.abs(centres - (low + high) / 2))])

    def interval(self, low: float, high: float) -> Interval:
        """Build an `Interval` with its eigenvalue count and subspace size."""
        margin = (_CONTOUR_PASSBAND - 1) * (high - low) / 2
        counts = self.above(low, high, low - margin, high + margin).tolist()
        return Interval(low, high, counts[0] - counts[1], counts[2] - counts[3])


def top_intervals(
    matrix: np.ndarray, num_eigenvalues: int, max_subspace: int = 24
) -> Iterator[Interval]:
    """Yield intervals covering the `num_eigenvalues` largest eigenvalues, in descending order.

    Eigenvalues below the noise floor are excluded. An interval is split while its contour's
    passband contains more than `max_subspace` eigenvectors.
    """
    norm = float(np.linalg.norm(matrix))
    if not norm:
        return
    counter = EigenvalueCounter(matrix)
    noise_floor = NOISE_FLOOR * norm
    pending = [
        counter.interval(counter.clear_point(noise_floor, 2 * noise_floor), 1.25 * norm)
    ]
    while pending and num_eigenvalues > 0:
        low, high, count, subspace = interval = pending.pop()
        if not count:
            continue
        if subspace <= max_subspace or high - low < max(
            _CLUSTER_WIDTH * high, noise_floor
        ):
            num_eigenvalues -= count
            yield interval
        else:
            split_point = counter.clear_point(
                (3 * low + high) / 4, (low + 3 * high) / 4
            )
            pending += [
                counter.interval(low, split_point),
                counter.interval(split_point, high),
            ]


def project(matrix: np.ndarray, interval: Interval, vectors: np.ndarray) -> np.ndarray:
    """Project `vectors` onto the interval's eigenspace using Gauss-Legendre quadrature.

    The matrix is real, so by conjugate symmetry only the upper half of the contour is needed.
    """
    centre = (interval.high + interval.low) / 2
    radius = (interval.high - interval.low) / 2
    projection = np.zeros(vectors.shape)
    for node, weight in zip(
        *np.polynomial.legendre.leggauss(_QUADRATURE_NODES), strict=True
    ):
        offset = radius * np.exp(0.5j * np.pi * (1 - node))
        shifted = (centre + offset) * np.eye(len(matrix)) - matrix
        projection += weight / 2 * (offset * np.linalg.solve(shifted, vectors)).real
    return projection


def compute_eigenpairs(
    matrix: np.ndarray, interval: Interval
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in an interval, and their unit eigenvectors as rows.

    Iterates until `interval.count` eigenpairs have converged to within rounding error. Raises
    `ArithmeticError` if they do not converge within `_MAX_PASSES` passes.
    """
    tolerance = 16 * np.finfo(float).eps * np.sqrt(len(matrix)) * np.linalg.norm(matrix)
    vectors = np.random.default_rng(0).standard_normal((len(matrix), interval.subspace))
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(project(matrix, interval, vectors)).Q
        vectors = basis @ np.linalg.eigh(basis.T @ matrix @ basis).eigenvectors
        # Renormalise so that rounding error in the vector norms does not scale the eigenvalues.
        vectors /= np.linalg.norm(vectors, axis=0)
        products = matrix @ vectors
        values = (vectors * products).sum(axis=0)
        residuals = np.linalg.norm(products - vectors * values, axis=0)
        converged = (
            (interval.low < values)
            & (values < interval.high)
            & (residuals <= tolerance)
        )
        if converged.sum() == interval.count:
            return values[converged], vectors[:, converged].T
    raise ArithmeticError(f"only {converged.sum()} eigenpairs converged in {interval}")


def merge_eigenpairs(
    values: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge eigenpairs from several intervals into one orthonormal basis.

    Vectors are reorthogonalised because rounding causes loss of orthogonality across narrow
    eigenvalue gaps. Signs are chosen so that each vector's largest-magnitude entry is positive.
    """
    if not len(values):
        return values, vectors
    order = np.argsort(-values)
    basis = np.linalg.qr(vectors[order].T).Q.T
    largest_entries = np.take_along_axis(
        basis, np.abs(basis).argmax(axis=1)[:, None], axis=1
    )
    return values[order], basis * np.sign(largest_entries)
