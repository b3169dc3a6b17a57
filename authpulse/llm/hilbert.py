"""Sort keys that order vectors along randomly rotated and shifted Hilbert curves."""

from dataclasses import dataclass

import numpy as np

_AXES, _BITS = 10, 6


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2 ** bits`` (Skilling, 2004)."""
    axes = np.array(cells.T, np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_set = -(axis >> level & 1)
            swap_mask = (axes[0] ^ axis) & low_mask & ~is_set
            axes[0] ^= (low_mask & is_set) | swap_mask
            axis ^= swap_mask
    axes = np.bitwise_xor.accumulate(axes)
    flip_mask = np.zeros(len(cells), np.int64)
    for level in range(1, bits):
        flip_mask ^= axes[-1] >> level
    axes ^= flip_mask
    keys = np.zeros(len(cells), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | axis >> level & 1
    return keys


@dataclass(frozen=True)
class Curves:
    """A low-dimensional orthogonal projection and a shift per curve. ``radius`` is the largest indexed vector norm."""

    projections: np.ndarray
    shifts: np.ndarray
    radius: float

    @classmethod
    def draw(
        cls, num_curves: int, dimensions: int, radius: float, seed: int
    ) -> "Curves":
        """Sample ``num_curves`` random curves for vectors of the given dimensionality."""
        rng = np.random.default_rng(seed)
        num_axes = min(_AXES, dimensions + 1)
        projections = np.linalg.qr(
            rng.standard_normal((num_curves, dimensions + 1, num_axes))
        ).Q
        return cls(projections, rng.random((num_curves, 1, num_axes)), radius)

    def keys(self, vectors: np.ndarray, is_query: np.ndarray) -> np.ndarray:
        """Return one row of Hilbert keys per curve.

        An extra coordinate maps candidates onto the unit sphere, while queries are normalised and padded with zero.
        This reduces maximum inner product search to nearest neighbour search (Bachrach et al., 2014).
        """
        scales = np.where(
            is_query, np.hypot.reduce(vectors, axis=1, initial=0), self.radius
        )
        scaled = vectors / scales[:, None]
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0)) * ~is_query
        projected = np.column_stack([scaled, extra_coord]) @ self.projections
        # Projected coordinates are roughly Gaussian, so this makes them roughly uniform on the unit interval.
        uniform = (1 + np.tanh(0.8 * np.sqrt(vectors.shape[1] + 1) * projected)) / 2
        cells = np.minimum(
            (uniform + self.shifts) * 2 ** (_BITS - 1), 2**_BITS - 1
        ).astype(np.int64)
        return np.stack([hilbert_keys(curve_cells, _BITS) for curve_cells in cells])
