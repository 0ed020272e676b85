"""Singular values and right singular vectors of a small triangular matrix.

``R`` is first made bidiagonal by Householder reflections.  The squares of its
singular values then come from shifted quotient-difference steps (dqds), which
never subtract across signs and so keep the relative accuracy of small values.
Each vector comes from a twisted factorisation of ``B'B - value``: one elimination
from the top and one from the bottom meet where the rest is smallest.  Vectors of
values that nearly coincide are separated by inverse iteration.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
NEGLIGIBLE = EPS * EPS
CLUSTER = 1e-3  # vectors of values closer than this are kept orthogonal to each other
INVERSE_STEPS = 4


def reflection(x: np.ndarray) -> tuple[np.ndarray, float]:
    """Unit vector ``u`` and ``a`` such that ``x - 2 u (u . x)`` is ``a`` times the first axis."""
    size = np.linalg.norm(x)
    if size == 0:
        return np.zeros_like(x), 0.0
    a = -np.copysign(size, x[0])
    u = x.copy()
    u[0] -= a
    return u / np.linalg.norm(u), a


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of ``B``, and orthogonal ``P`` with ``R = (..) B P'``."""
    r, n = r.copy(), len(r)
    diagonal, upper, p = np.zeros(n), np.zeros(n - 1), np.eye(n)
    for k in range(n):
        u, diagonal[k] = reflection(r[k:, k])
        r[k:, k + 1:] -= 2 * np.outer(u, u @ r[k:, k + 1:])
        if k < n - 1:
            u, upper[k] = reflection(r[k, k + 1:])
            r[k + 1:, k + 1:] -= 2 * np.outer(r[k + 1:, k + 1:] @ u, u)
            p[:, k + 1:] -= 2 * np.outer(p[:, k + 1:] @ u, u)
    beside = np.abs(diagonal[:-1]) + np.abs(diagonal[1:])
    upper[np.abs(upper) <= n * EPS * beside] = 0.0  # rounding of a zero: the matrix falls into parts here
    return diagonal, upper, p


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], int | None, float]:
    """One dqds step; also the first position with a negative remainder, and that remainder."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, below in enumerate(e):
        if d < 0:
            return new_q, new_e, i, d
        total = d + below
        new_q.append(total)
        ratio = q[i + 1] / total if total else 0.0
        new_e.append(below * ratio)
        d = d * ratio - shift if total else q[i + 1] - shift
    new_q.append(d)
    return new_q, new_e, len(e) if d < 0 else None, d


def squared_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    found, blocks = [], [([*map(float, diagonal ** 2)], [*map(float, upper ** 2)], 0.0)]
    while blocks:
        q, e, base = blocks.pop()
        while len(q) > 1:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= NEGLIGIBLE * (base + min(q[i], q[i + 1]))), None)
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], base))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            # the smaller value of the last two rows is never below the smallest of all
            a, b = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1]
            shift = max(0.0, (a + b) / 2 - np.hypot((a - b) / 2, np.sqrt(q[-2] * e[-1])))
            while True:
                new_q, new_e, failed, rest = _step(q, e, shift)
                if failed is None:
                    break
                late = failed == len(e) and shift + rest > 0  # then this sum is a safe and close shift
                shift = (shift + rest) * (1 - 4 * EPS) if late else shift / 4 if shift > EPS * q[-1] else 0.0
            q, e, base = new_q, new_e, base + shift
        found.append(base + q[0])
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float):
    """Factors of ``B'B - value`` from the top and from the bottom, and what is left at each place."""
    n, tiny = len(diagonal), EPS * NEGLIGIBLE * value
    top, bottom, down, up = np.zeros(n), np.zeros(n), np.zeros(n - 1), np.zeros(n - 1)
    top[0], bottom[-1] = -value, diagonal[-1] ** 2 - value
    for i in range(n - 1):
        pivot = diagonal[i] ** 2 + top[i] or tiny
        down[i] = diagonal[i] * upper[i] / pivot
        top[i + 1] = down[i] * upper[i] / diagonal[i] * top[i] - value
    for i in reversed(range(n - 1)):
        pivot = upper[i] ** 2 + bottom[i + 1] or tiny
        up[i] = diagonal[i] * upper[i] / pivot
        kept = bottom[i + 1] / pivot if upper[i] else 1.0
        bottom[i] = kept * diagonal[i] ** 2 - value
    return down, up, top + bottom + value


def vectors(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit right singular vectors of a bidiagonal matrix for some of its squared values, as columns."""
    n = len(diagonal)
    least = EPS * max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0))
    diagonal = np.where(np.abs(diagonal) < least, least, diagonal)
    found = np.zeros((n, len(values)))
    for j, value in enumerate(values):
        down, up, rest = _twisted(diagonal, upper, value)
        k = int(np.argmin(np.abs(rest)))
        z = np.zeros(n)
        z[k] = 1.0
        for i in reversed(range(k)):
            z[i] = -down[i] * z[i + 1]
        for i in range(k, n - 1):
            z[i + 1] = -up[i] * z[i]
        near = found[:, :j][:, np.abs(values[:j] - value) <= CLUSTER * value]
        if near.shape[1]:
            z = _apart(diagonal, upper, value, near)
        found[:, j] = z / np.linalg.norm(z)
    return found


def _apart(diagonal: np.ndarray, upper: np.ndarray, value: float, near: np.ndarray) -> np.ndarray:
    """A vector for ``value`` that is orthogonal to those of close values, by inverse iteration."""
    b = np.diag(diagonal) + np.diag(upper, 1)
    shifted = b.T @ b - value * (1 + 8 * EPS * near.shape[1]) * np.eye(len(b))
    z = np.random.default_rng(near.shape[1]).normal(size=len(b))
    for _ in range(INVERSE_STEPS):
        for _ in range(2):
            z = z - near @ (near.T @ z)
        z = np.linalg.solve(shifted, z / np.linalg.norm(z))
    for _ in range(2):
        z = z / np.linalg.norm(z)
        z -= near @ (near.T @ z)
    return z


def principal_axes(r: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of ``R`` that are not zero, up to ``count``, and their vectors.

    Parts between zeros of the upper diagonal are solved alone, so equal values
    of different parts keep their own vectors.
    """
    diagonal, upper, p = bidiagonalise(r)
    cuts = [0, *(np.flatnonzero(upper == 0) + 1), len(r)]
    parts = [(start, end, squared_values(diagonal[start:end], upper[start:end - 1])) for start, end in zip(cuts, cuts[1:])]
    values = np.sort(np.concatenate([found for _, _, found in parts]))[::-1][:count]
    least = max(values[-1], (len(r) * EPS) ** 2 * values[0], np.finfo(float).tiny)
    axes, sizes = [], []
    for start, end, found in parts:
        found = found[found >= least]
        whole = np.zeros((len(r), len(found)))
        whole[start:end] = vectors(diagonal[start:end], upper[start:end - 1], found)
        axes.append(whole)
        sizes.append(found)
    order = np.argsort(-np.concatenate(sizes), kind="stable")[:count]
    return np.concatenate(sizes)[order], p @ np.hstack(axes)[:, order]
