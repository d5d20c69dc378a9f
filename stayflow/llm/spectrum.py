"""Leading eigenvalues and eigenvectors of a symmetric matrix, by slicing its spectrum.

The factorisation LDLᵀ of a shifted matrix has as many positive pivots as the matrix has
eigenvalues above the shift. Halving an interval by such counts isolates each wanted eigenvalue.
Rayleigh quotient iteration then converges to it cubically, and its place within the interval
certifies its number. Eigenvalues too close to be told apart get orthogonal vectors of their common space.
"""

from __future__ import annotations

import numpy as np

#: Growth of the entries is least if a pivot of one entry is taken from this share of the largest entry on.
PIVOT_SHARE = (1 + 17**0.5) / 8
STEPS = 40


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues are greater than ``shift``."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        i, j = divmod(int(sizes.argmax()), len(rest))
        largest = int(sizes.diagonal().argmax())
        if not sizes[i, j]:
            break
        if sizes[largest, largest] >= PIVOT_SHARE * sizes[i, j]:
            pivots = [largest]
            above += int(rest[largest, largest] > 0)
        else:
            # Two rows whose common entry outweighs their own hold one eigenvalue of either sign.
            pivots = [i, j]
            above += 1
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
    return above


def unit_beside(vector: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The vector's part that is orthogonal to the vectors found so far, with length 1."""
    for _ in range(2):
        vector = vector - found @ (found.T @ vector)
    return vector / np.linalg.norm(vector)


def refined(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift``, by two steps of inverse and then Rayleigh quotient iteration."""
    vector = unit_beside(np.random.default_rng(5).normal(size=len(matrix)), found)
    best = np.inf, shift, vector
    for step in range(STEPS):
        # An exact eigenvalue as shift would leave nothing to solve, so the shift stays off it by rounding.
        shifted = matrix - (shift + 1e-15 * scale) * np.eye(len(matrix))
        try:
            vector = unit_beside(np.linalg.solve(shifted, vector), found)
        except np.linalg.LinAlgError:
            shift += 1e-14 * scale
            continue
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if step > 3 and error >= best[0]:
            break
        best = min(best, (error, value, vector), key=lambda pair: pair[0])
        if step:
            shift = value
    return best[1], best[2]


def leading_pairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` eigenvalues above rounding error, falling, and their unit vectors as columns."""
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))
    floor, values, found = 1e-12 * scale, [], np.zeros((len(matrix), 0))
    for number in range(1, min(most, len(matrix)) + 1) if scale else ():
        low, high = floor, 1.01 * scale
        above_low, above_high = count_above(matrix, low), 0
        if above_low < number:
            break
        while True:
            narrow = high - low < 1e-12 * scale
            if narrow or above_low - above_high == 1:
                value, vector = refined(matrix, (low + high) / 2, found, scale)
                margin = narrow * 1e-12 * scale
                if low - margin < value <= high + margin:
                    break
                if high - low < 1e-14 * scale:
                    raise ArithmeticError(f"eigenvalue {number} between {low} and {high} has no vector")
            middle = (low + high) / 2
            above = count_above(matrix, middle)
            if above >= number:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        values.append(value)
        found = np.column_stack([found, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), found
