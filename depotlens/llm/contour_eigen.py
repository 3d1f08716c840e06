"""Leading eigenpairs of a symmetric matrix by contour integration (FEAST).

Counts of eigenvalues above a shift, read from the matrix's inertia, mark intervals that hold the wanted ones.  For each, a
quadrature over a circle around it, of solves with the complex-shifted matrix, projects a few random vectors onto the
interval's eigenvectors; a Rayleigh-Ritz step then tells them apart.  The count of the interval shows that none is missing."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NODES = 8
ROUNDS = 60
BISECTIONS = 45
CLOSE = 1e-6  # eigenvalues nearer than this share of the largest are extracted together


class Interval(NamedTuple):
    low: float
    high: float
    inside: int


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    a = matrix.astype(float).copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        a[k + 1:, k] -= 2 * v * (v @ a[k + 1:, k])
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(diagonal: np.ndarray, side: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues exceed each shift: the positive pivots of the shifted matrix (Sylvester's law of inertia)."""
    tiny = np.finfo(float).tiny ** 0.5
    pivot = diagonal[0] - shifts
    above = (pivot > 0).astype(int)
    for d, e in zip(diagonal[1:], side):
        pivot = d - shifts - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def intervals(matrix: np.ndarray, wanted: int) -> list[Interval]:
    """Intervals from the top down that hold the `wanted` largest eigenvalues, each with the number of eigenvalues inside."""
    diagonal, side = tridiagonal(matrix)
    reach = np.abs(matrix).sum(axis=1).max() or 1.0
    low, high = np.full(len(matrix), -reach), np.full(len(matrix), reach * (1 + 1e-9))
    for _ in range(BISECTIONS):
        middle = (low + high) / 2
        over = count_above(diagonal, side, middle) > np.arange(len(matrix))
        low, high = np.where(over, middle, low), np.where(over, high, middle)
    values = (low + high) / 2
    gaps = np.append(values[:-1] - values[1:], 2 * reach)
    found, first = [], 0
    for k, gap in enumerate(gaps):
        if gap > max(CLOSE * reach, (values[first] - values[k]) / 2):
            room = min(gap, gaps[first - 1] if first else 2 * reach) / 2
            edges = np.array([values[k] - room, values[first] + room])
            inside = count_above(diagonal, side, edges)
            found.append(Interval(*edges, int(inside[0] - inside[1])))
            first = k + 1
            if first >= wanted:
                break
    return found


def project(matrix: np.ndarray, interval: Interval, start: np.ndarray) -> np.ndarray:
    """The start vectors with what belongs to eigenvalues outside the interval nearly gone."""
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    middle, radius = (interval.low + interval.high) / 2, (interval.high - interval.low) / 2
    total = np.zeros_like(start)
    for node, weight in zip(nodes, weights):
        turn = np.exp(1j * np.pi * (node + 1) / 2)  # upper half of the circle; the lower half is its conjugate
        solved = np.linalg.solve((middle + radius * turn) * np.eye(len(matrix)) - matrix, start.astype(complex))
        total += weight / 2 * (radius * turn * solved).real
    return total


def eigenpairs(matrix: np.ndarray, interval: Interval, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues inside the interval, largest first, and their unit eigenvectors as columns."""
    size, goal = len(matrix), 4 * len(matrix) * np.finfo(float).eps * np.linalg.norm(matrix)
    vectors = np.random.default_rng(seed).standard_normal((size, min(size, interval.inside + max(4, interval.inside // 2))))
    best, least = None, np.inf
    for _ in range(ROUNDS):
        basis, _ = np.linalg.qr(project(matrix, interval, vectors))
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        errors = np.linalg.norm(matrix @ vectors - vectors * values, axis=0)
        inside = np.flatnonzero((values > interval.low) & (values < interval.high))
        inside = inside[np.argsort(errors[inside], kind="stable")][:interval.inside]
        error = errors[inside].max(initial=0) if len(inside) == interval.inside else np.inf
        if error >= least:  # rounding errors are all that is left
            break
        if error < np.inf:
            order = inside[np.argsort(-values[inside], kind="stable")]
            best, least = (values[order], vectors[:, order]), error
        if least <= goal:
            break
    if least > 1e6 * goal:
        raise ArithmeticError(f"found fewer than {interval.inside} eigenvectors between {interval.low} and {interval.high}")
    return best


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The `wanted` largest eigenvalues (all, if there are fewer), largest first, and their unit eigenvectors as columns."""
    parts = [eigenpairs(matrix, interval) for interval in intervals(matrix, min(wanted, len(matrix)))] if len(matrix) else []
    if not parts:
        return np.zeros(0), np.zeros((len(matrix), 0))
    basis, _ = np.linalg.qr(np.concatenate([vectors for _, vectors in parts], axis=1))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)  # so that vectors of close intervals are at right angles, too
    return values[::-1][:wanted], (basis @ turned)[:, ::-1][:, :wanted]
