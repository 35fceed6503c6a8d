"""Leading eigenpairs of a symmetric matrix that is only known through its products.

This is the Jacobi-Davidson method for a block of vectors.  A subspace is diagonalised
(Rayleigh-Ritz); each pair that is not yet exact gets a correction from a few MINRES steps
on the equation projected away from the pairs found so far; the corrections enlarge the
subspace.  Pairs whose residual reaches double precision are locked and leave the search.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

TOLERANCE = 1e-13  # residual over the largest eigenvalue
INNER_STEPS = 6
SEED = 17


def _rest(known: np.ndarray, x: np.ndarray) -> np.ndarray:
    """``x`` without its part in the span of the orthonormal columns ``known``."""
    return x - known @ (known.T @ x)


def _orthonormal(known: np.ndarray, x: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what the columns of ``x`` add to those of ``known``."""
    x = x / np.maximum(np.linalg.norm(x, axis=0), np.finfo(float).tiny)
    left, size, _ = np.linalg.svd(_rest(known, x), full_matrices=False)
    left = _rest(known, left[:, size > 1e-8])
    return np.linalg.qr(_rest(known, left))[0]


def minres(apply: Callable[[np.ndarray], np.ndarray], b: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of symmetric systems, one for each column of ``b``, side by side."""
    safe = lambda v: np.where(v == 0, 1.0, v)
    size = beta = np.linalg.norm(b, axis=0)
    v, v_old = b / safe(beta), np.zeros_like(b)
    x, w, w_old = np.zeros_like(b), np.zeros_like(b), np.zeros_like(b)
    c = c_old = np.ones(b.shape[1])
    s = s_old = np.zeros(b.shape[1])
    for _ in range(steps):
        p = apply(v)
        alpha = (v * p).sum(0)
        p = p - alpha * v - beta * v_old
        after = np.linalg.norm(p, axis=0)
        turned = c * alpha - c_old * s * beta
        pivot = np.hypot(turned, after)
        w, w_old = (v - (s * alpha + c_old * c * beta) * w - s_old * beta * w_old) / safe(pivot), w
        c, c_old, s, s_old = turned / safe(pivot), c, after / safe(pivot), s
        x = x + c * size * w
        size = -s * size
        v, v_old, beta = p / safe(after), v, after
    return x


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], dim: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix by a few columns at a time; no other use is made of it.
    """
    count = min(count, dim)
    locked = np.zeros((dim, 0))
    basis = _orthonormal(locked, np.random.default_rng(SEED).normal(size=(dim, min(dim, count + 8))))
    image = product(basis)
    largest = 0.0
    while True:
        values, turn = np.linalg.eigh(basis.T @ image / 2 + image.T @ basis / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        largest = max(largest, float(values[0]))
        residual = _rest(locked, image) - basis * values
        exact = np.linalg.norm(residual, axis=0) <= TOLERANCE * largest
        if basis.shape[1] + locked.shape[1] == dim:
            exact[:] = True  # the subspace is the whole space
        done = min(int(np.argmin(exact)) if not exact.all() else len(exact), count - locked.shape[1])
        locked = np.concatenate([locked, basis[:, :done]], axis=1)
        if locked.shape[1] == count:
            break
        missing = count - locked.shape[1]
        keep = slice(done, None if basis.shape[1] < 3 * count + 8 else done + missing + 8)
        basis, image, residual, values = basis[:, keep], image[:, keep], residual[:, keep], values[keep]
        found = np.concatenate([locked, basis[:, :missing]], axis=1)
        shift = values[:missing]
        corrected = lambda t: _rest(found, product(_rest(found, t)) - shift * t)
        change = minres(corrected, -_rest(found, residual[:, :missing]), INNER_STEPS)
        new = _orthonormal(np.concatenate([locked, basis], axis=1), change)
        if not new.shape[1]:  # the corrections lie in the subspace: look elsewhere
            new = _orthonormal(np.concatenate([locked, basis], axis=1), np.random.default_rng(SEED + 1).normal(size=(dim, missing)))
        basis, image = np.concatenate([basis, new], axis=1), np.concatenate([image, product(new)], axis=1)
    locked = np.linalg.qr(locked)[0]
    values, turn = np.linalg.eigh(locked.T @ product(locked))
    return values[::-1], locked @ turn[:, ::-1]
