"""Compute the leading eigenpairs of a model-sized symmetric matrix (Golub and Van Loan, chapter 8).

Householder reflections reduce the matrix to tridiagonal form, bisection on Sturm counts finds only the requested
eigenvalues, and inverse iteration finds their eigenvectors.
"""

from dataclasses import dataclass

import numpy as np

from tidewell.operators.convergence import warn_not_converged

EPSILON = np.finfo(float).eps
# Eigenvalues closer than this fraction of the norm form a cluster, whose eigenvectors need reorthogonalisation.
CLUSTER_GAP = 1e-3
# Enough steps to shrink the initial interval, twice the norm, to well below rounding error.
BISECTION_STEPS = 64
MAX_INVERSE_ITERATIONS = 12


@dataclass(frozen=True)
class Tridiagonal:
    """A symmetric tridiagonal matrix, stored as its ``diagonal`` and its off-diagonal (``beside``)."""

    diagonal: np.ndarray
    beside: np.ndarray

    @property
    def norm(self) -> float:
        """The infinity norm (largest absolute row sum), an upper bound on the magnitude of every eigenvalue."""
        abs_off_diagonal = np.abs(np.r_[0, self.beside, 0])
        return float(
            (np.abs(self.diagonal) + abs_off_diagonal[:-1] + abs_off_diagonal[1:]).max()
        )

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return (
            self.diagonal * vector
            + np.r_[self.beside * vector[1:], 0]
            + np.r_[0, self.beside * vector[:-1]]
        )

    def count_below(self, shifts: np.ndarray) -> np.ndarray:
        """Count the eigenvalues below each shift by counting the negative pivots of the shifted matrix."""
        counts = np.zeros(len(shifts), int)
        pivots = np.ones(len(shifts))
        for entry, off_diagonal_sq in zip(self.diagonal, np.r_[0, self.beside] ** 2):
            pivots = entry - shifts - off_diagonal_sq / pivots
            pivots[np.abs(pivots) < EPSILON**2] = -(EPSILON**2)
            counts += pivots < 0
        return counts

    def largest_eigenvalues(self, k: int) -> np.ndarray:
        """Return the ``k`` largest eigenvalues in descending order, using vectorised bisection."""
        n_smaller = len(self.diagonal) - 1 - np.arange(k)
        low = np.full(k, -self.norm)
        high = np.full(k, self.norm)
        for _ in range(BISECTION_STEPS):
            middle = (low + high) / 2
            is_below = self.count_below(middle) > n_smaller
            low = np.where(is_below, low, middle)
            high = np.where(is_below, middle, high)
        return (low + high) / 2

    def solve_shifted(self, shift: float, rhs: np.ndarray) -> np.ndarray:
        """Solve the nearly singular shifted system by Gaussian elimination with partial pivoting.

        Near-zero pivots are replaced with a small positive value.
        """
        n, min_pivot = len(rhs), EPSILON * self.norm
        rows = np.c_[
            np.r_[0, self.beside], self.diagonal - shift, np.r_[self.beside, 0], rhs
        ].tolist()
        row, upper = [*rows[0][1:3], 0.0, rows[0][3]], []
        for next_row in [*rows[1:], [0.0] * 4]:
            if abs(next_row[0]) > abs(row[0]):
                row, next_row = next_row, row
            pivot = row[0] if abs(row[0]) >= min_pivot else min_pivot
            upper.append((pivot, *row[1:]))
            first, second, value = (
                b - next_row[0] / pivot * a for a, b in zip(row[1:], next_row[1:])
            )
            row = [first, second, 0.0, value]
        solution = [0.0] * (n + 2)
        for i, (pivot, first, second, value) in reversed(list(enumerate(upper))):
            solution[i] = (
                value - first * solution[i + 1] - second * solution[i + 2]
            ) / pivot
        return np.array(solution[:n])

    def eigenvectors(self, values: np.ndarray) -> np.ndarray:
        """Return unit eigenvectors as rows, reorthogonalised within each cluster; ``values`` must be descending."""
        n, norm = len(self.diagonal), self.norm
        vectors = np.random.default_rng(0).normal(size=(len(values), n))
        cluster_start = 0
        shift = np.inf
        for i, value in enumerate(values):
            if i and values[i - 1] - value > CLUSTER_GAP * norm:
                cluster_start = i
            # Keep the shifts distinct, since equal shifts would repeatedly amplify the same direction.
            shift = min(value, shift - 10 * EPSILON * norm)
            vector = vectors[i]
            cluster_basis = vectors[cluster_start:i]
            was_converged = False
            for _ in range(MAX_INVERSE_ITERATIONS):
                vector = self.solve_shifted(shift, vector)
                for _ in range(2):
                    vector -= cluster_basis.T @ (cluster_basis @ vector)
                    vector /= np.linalg.norm(vector)
                is_converged = (
                    np.linalg.norm(self.times(vector) - value * vector)
                    <= 100 * n * EPSILON * norm
                )
                if is_converged and was_converged:
                    break
                was_converged = is_converged
            else:
                warn_not_converged(
                    "Inverse iteration", MAX_INVERSE_STEPS=MAX_INVERSE_ITERATIONS
                )
            vectors[i] = vector
        return vectors


def tridiagonalise(matrix: np.ndarray) -> tuple[Tridiagonal, list[np.ndarray]]:
    """Return a similar tridiagonal matrix and the unit Householder vectors, each acting on the trailing coordinates."""
    work, reflectors = matrix.astype(float), []
    for i in range(1, len(work) - 1):
        column, submatrix = work[i:, i - 1], work[i:, i:]
        if np.linalg.norm(column[1:]) <= EPSILON**2:
            continue
        subdiagonal = -np.copysign(np.linalg.norm(column), column[0])
        reflector = np.r_[column[0] - subdiagonal, column[1:]]
        reflector /= np.linalg.norm(reflector)
        update = 2 * submatrix @ reflector
        update -= (reflector @ update) * reflector
        submatrix -= np.c_[reflector, update] @ np.c_[update, reflector].T
        column[0] = subdiagonal
        reflectors.append(reflector)
    return Tridiagonal(np.diag(work).copy(), np.diag(work, -1).copy()), reflectors


def leading_eigenpairs(
    matrix: np.ndarray, k: int, threshold: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``k`` largest eigenvalues above ``threshold``, descending, and their unit eigenvectors as rows.

    Signs are chosen so that the largest-magnitude entry of each eigenvector is positive.
    """
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.empty(0), np.empty((0, len(matrix)))
    tridiagonal, reflectors = tridiagonalise(matrix / scale)
    values = tridiagonal.largest_eigenvalues(min(k, len(matrix)))
    values = values[values * scale > threshold]
    vectors = tridiagonal.eigenvectors(values)
    for reflector in reversed(reflectors):
        trailing = vectors[:, -len(reflector) :]
        trailing -= 2 * np.outer(trailing @ reflector, reflector)
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=1)[:, None], 1)
    return values * scale, vectors * np.sign(largest)
