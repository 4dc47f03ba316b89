"""Groups of linked rows within one block."""

from __future__ import annotations

import numpy as np


def local_roots(i: np.ndarray, j: np.ndarray, n: int) -> np.ndarray:
    """The smallest index that each of n indices reaches by the links (i, j)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
