"""Largest eigenpairs of a symmetric matrix that is only known by its products.

Jacobi-Davidson: the best approximations from a search space (Rayleigh-Ritz) are
improved by solving, for each, a correction equation that leaves out what is
already found.  The equations are solved roughly by a few steps of MINRES, all
in step, so each step is one product of the matrix with a narrow block.  Pairs
whose residual is down to rounding are locked, largest first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Product = Callable[[np.ndarray], np.ndarray]

# Residuals this small, against the largest eigenvalue, are rounding errors of the products.
PRECISION = 2.0 ** -46

# MINRES steps for one correction, and the widest search space before it is cut back.
INNER_STEPS = 3
SEARCH_SPACE = 40

# Rounds without a smaller error after which rounding is taken to stand in the way.
PATIENCE = 10


def _orthonormal(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """What ``block`` adds to ``basis``, as orthonormal columns."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        size = np.linalg.norm(block, axis=0)
        block = block[:, size > 0] / size[size > 0]
    left, size, _ = np.linalg.svd(block, full_matrices=False)
    found = left[:, size > 1e-8]
    return found - basis @ (basis.T @ found)


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of ``product(x) = right``, one for each column."""
    beta = np.linalg.norm(right, axis=0)
    v_old, v = np.zeros_like(right), right / np.where(beta > 0, beta, 1)
    d_old, d, x = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    c_old, c = np.ones_like(beta), np.ones_like(beta)
    s_old, s, rest, off = np.zeros_like(beta), np.zeros_like(beta), beta.copy(), np.zeros_like(beta)
    for _ in range(steps):
        w = product(v) - off * v_old
        alpha = (w * v).sum(axis=0)
        w = w - alpha * v
        after = np.linalg.norm(w, axis=0)
        # One column of the tridiagonal matrix, turned by the last two rotations and a new one.
        upper, middle = s_old * off, c * c_old * off + s * alpha
        corner = c * alpha - s * c_old * off
        size = np.hypot(corner, after)
        live = size > 1e-300
        size = np.where(live, size, 1)
        c_new, s_new = np.where(live, corner / size, 1), np.where(live, after / size, 0)
        d_old, d = d, np.where(live, (v - middle * d - upper * d_old) / size, 0)
        x = x + c_new * rest * d
        rest = -s_new * rest
        v_old, v = v, w / np.where(after > 0, after, 1)
        c_old, c, s_old, s, off = c, c_new, s, s_new, after
    return x


def largest_eigenpairs(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of the ``count``
    largest pairs of a ``size`` by ``size`` matrix without negative eigenvalues."""
    count = min(count, size)
    basis = _orthonormal(np.random.default_rng(0).standard_normal((size, min(size, 2 * count))), np.zeros((size, 0)))
    image = product(basis)
    best, stale = np.inf, 0
    while True:
        small = basis.T @ image
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        vectors = basis @ turns[:, :count]
        residual = image @ turns[:, :count] - vectors * values[:count]
        errors = np.linalg.norm(residual, axis=0) / max(values[0], 1e-300)
        locked = next((i for i, e in enumerate(errors) if e > PRECISION), count)
        best, stale = (errors.sum(), 0) if errors.sum() < best else (best, stale + 1)
        if locked == count or basis.shape[1] == size or stale == PATIENCE:
            return values[:count], vectors
        if basis.shape[1] + count > SEARCH_SPACE:
            basis, image = basis @ turns[:, :2 * count], image @ turns[:, :2 * count]
        shift = values[locked:count]

        def outside(block: np.ndarray) -> np.ndarray:
            return block - vectors @ (vectors.T @ block)

        step = minres(lambda t: outside(product(outside(t)) - t * shift), -outside(residual[:, locked:]), INNER_STEPS)
        new = _orthonormal(step, basis)
        basis, image = np.hstack([basis, new]), np.hstack([image, product(new)])
