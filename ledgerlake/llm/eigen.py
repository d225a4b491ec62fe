"""Leading eigenvectors of a symmetric matrix that is small enough for one machine."""

from __future__ import annotations

import numpy as np

EPSILON = float(np.finfo(float).eps)


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The diagonal and off-diagonal of ``H A H``, and the unit vectors of the reflections that make up ``H``."""
    a, reflections = np.array(matrix, float), []
    for k in range(len(a) - 2):
        u = np.zeros(len(a))
        u[k + 1:] = a[k + 1:, k]
        u[k + 1] += np.copysign(np.linalg.norm(u), u[k + 1])
        size = np.linalg.norm(u)
        if size:
            u /= size
            a -= 2 * np.outer(u, u @ a)
            a -= 2 * np.outer(a @ u, u)
        reflections.append(u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, value: float) -> int:
    """How many eigenvalues of a tridiagonal matrix are below ``value``, from the signs of its Sturm sequence."""
    tiny = EPSILON * (np.abs(diagonal).max() + np.abs(off).max(initial=0.0)) + 1e-300
    count, pivot = 0, 1.0
    for d, e in zip(diagonal, np.append(0.0, off), strict=True):
        pivot = d - value - e * e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> list[float]:
    """The ``count`` largest eigenvalues, falling, each bisected down to rounding error."""
    reach = np.append(0.0, np.abs(off)) + np.append(np.abs(off), 0.0)
    lowest, highest = float((diagonal - reach).min()), float((diagonal + reach).max())
    values = []
    for rank in range(1, count + 1):
        low, high = lowest, highest
        while high - low > 2 * EPSILON * max(abs(low), abs(high)):
            middle = (low + high) / 2
            if middle in (low, high):
                break
            if count_below(diagonal, off, middle) > len(diagonal) - rank:
                high = middle
            else:
                low = middle
        values.append((low + high) / 2)
    return values


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` positive eigenvalues, falling, and their unit eigenvectors as rows.

    The matrix is brought to tridiagonal form by Householder reflections, its eigenvalues are
    bisected by Sturm counts, and inverse iteration gives the vectors.  Vectors of eigenvalues that
    lie close together are made orthogonal to each other in every step.  Eigenvalues that are zero
    but for rounding are left out, and so are their vectors.
    """
    size = len(matrix)
    if not size:
        return np.empty(0), np.empty((0, 0))
    diagonal, off, reflections = tridiagonal(matrix)
    norm = np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0.0)
    values = [v for v in leading_eigenvalues(diagonal, off, min(count, size)) if v > size * 8 * EPSILON * norm]
    band, vectors = np.diag(diagonal) + np.diag(off, 1) + np.diag(off, -1), []
    for n, value in enumerate(values):
        cluster = [v for v, other in zip(vectors, values) if other - value <= 1e-3 * norm]
        # A shift of a few roundings keeps the system solvable and repeated values apart.
        shifted = band - (value + (n + 1) * 4 * EPSILON * norm) * np.eye(size)
        x = np.random.default_rng(n).standard_normal(size)
        for _ in range(4):
            x = np.linalg.solve(shifted, x / np.linalg.norm(x))
            x /= np.linalg.norm(x)
            for _ in range(2):
                for v in cluster:
                    x -= (v @ x) * v
        vectors.append(x / np.linalg.norm(x))
    rows = np.array(vectors).reshape(len(values), size)
    for u in reversed(reflections):
        rows -= 2 * np.outer(rows @ u, u)
    return np.array(values), rows
