"""Singular values and right singular vectors of a small square matrix by qd transforms of its bidiagonal form."""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper side diagonal of B, and W, with ``matrix`` = U B W' for some orthogonal U."""
    a = np.array(matrix, float)
    size = len(a)
    w = np.eye(size)
    for k in range(size):
        u = _reflector(a[k:, k])
        a[k:, k:] -= np.outer(u, u @ a[k:, k:])
        if k + 2 < size:
            v = _reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= np.outer(a[k:, k + 1 :] @ v, v)
            w[:, k + 1 :] -= np.outer(w[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), w


def _reflector(x: np.ndarray) -> np.ndarray:
    """u of length sqrt(2), so that x - u (u'x) has only a first entry; zero if x is."""
    size = np.abs(x).max()
    if not size:
        return np.zeros_like(x)
    u = x / size
    u[0] += np.copysign(np.linalg.norm(u), u[0])
    return u * (np.sqrt(2) / np.linalg.norm(u))


def squared_singular_values(diagonal: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first, by the dqds algorithm.

    Each shift is one Newton step from below towards the smallest value that is left, so nothing ever turns negative.
    """
    q, e = (np.square(diagonal)).tolist(), (np.square(side)).tolist()
    found, shifted = [], 0.0
    while q:
        last = len(q) - 1
        if not last or e[-1] <= _EPS**2 * (shifted + q[-1]) or e[-1] <= _TINY:
            found.append(shifted + q.pop())
            del e[last - 1 :]
            continue
        shift = 0.0
        if min(q) > _TINY:
            row = traced = 1 / q[-1]  # traced: the sum of the reciprocals of all values left
            for i in range(last - 1, -1, -1):
                row = (1 + e[i] * row) / q[i]
                traced += row
            shift = (1 - 8 * len(q) * _EPS) / traced
        if shift <= _EPS * shifted:
            shift = 0.0
        d = q[0] - shift
        for i in range(last):
            top = d + e[i]
            if top > 0:
                ratio = q[i + 1] / top
                q[i], e[i], d = top, e[i] * ratio, max(d * ratio - shift, 0.0)
            else:
                q[i], e[i], d = 0.0, 0.0, max(q[i + 1] - shift, 0.0)
        q[last] = d
        shifted += shift
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, side: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers above and below the twist of B'B - value, and for each twist how far it misses an eigenvector."""
    size = len(diagonal)
    q, e, cross = np.square(diagonal), np.square(side), diagonal[:-1] * side
    up, down = np.zeros(size - 1), np.zeros(size - 1)
    s, p = np.zeros(size), np.zeros(size)
    safe = lambda x: x if abs(x) > _TINY else _TINY
    s[0], p[-1] = -value, q[-1] - value
    for i in range(size - 1):
        pivot = safe(q[i] + s[i])
        up[i], s[i + 1] = cross[i] / pivot, e[i] / pivot * s[i] - value
    for i in range(size - 2, -1, -1):
        pivot = safe(e[i] + p[i + 1])
        down[i], p[i] = cross[i] / pivot, q[i] / pivot * p[i + 1] - value
    return up, down, np.abs(s + p + value)


def right_singular_vectors(diagonal: np.ndarray, side: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Columns with the right singular vectors of B for squared singular values, from twisted factorisations.

    Values that are (nearly) equal share a space; other twists then give its further directions.
    """
    found = np.zeros((len(diagonal), 0))
    for value in values:
        up, down, misses = _twisted(diagonal, side, float(value))
        best = (0.0, np.zeros(len(diagonal)))
        for twist in np.argsort(misses, kind="stable"):
            z = np.zeros(len(diagonal))
            z[twist] = 1
            for i in range(twist - 1, -1, -1):
                z[i] = -up[i] * z[i + 1]
            for i in range(twist, len(z) - 1):
                z[i + 1] = -down[i] * z[i]
            z /= np.linalg.norm(z)
            z -= found @ (found.T @ z)
            best = max(best, (float(np.linalg.norm(z)), z), key=lambda x: x[0])
            if best[0] > 0.01:
                break
        z = best[1] / best[0]
        z -= found @ (found.T @ z)
        found = np.column_stack([found, z / np.linalg.norm(z)])
    return found


def principal_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values of a square matrix, largest first, and the first ``count`` right singular vectors."""
    diagonal, side, w = bidiagonal(matrix)
    values = squared_singular_values(diagonal, side)
    return values, w @ right_singular_vectors(diagonal, side, values[:count])
