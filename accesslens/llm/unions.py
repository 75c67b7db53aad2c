"""Groups of linked rows within one task's arrays."""

from __future__ import annotations

import numpy as np


def merge_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` after linking rows ``a[i]`` and ``b[i]``; each row holds the smallest row of its group."""
    while True:
        x, y = group[a], group[b]
        apart = x != y
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        low, high = np.minimum(x, y)[apart], np.maximum(x, y)[apart]
        group = group.copy()
        np.minimum.at(group, high, low)
        while (group[group] != group).any():
            group = group[group]
