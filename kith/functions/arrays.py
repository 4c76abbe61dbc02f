"""NumPy helpers for the sorted integer arrays used by the tasks in each cycle."""

from __future__ import annotations

import numpy as np


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.r_[len(keys) > 0, keys[1:] != keys[:-1]])


def distinct(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct keys across all arrays."""
    keys = np.sort(np.concatenate(arrays))
    return keys[find_run_starts(keys)]


def sum_by_key(keys: np.ndarray, *columns: np.ndarray) -> list[np.ndarray]:
    """Return the sorted distinct keys, followed by the per-key sums of each column."""
    order = keys.argsort()
    keys = keys[order]
    starts = find_run_starts(keys)
    return [
        keys[starts],
        *(np.add.reduceat(c[order], starts, dtype=np.int64) for c in columns),
    ]


def find_in_sorted(
    sorted_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Look up ``keys`` and return the indices of the matches in ``keys`` and in ``sorted_keys``."""
    indices = sorted_keys.searchsorted(keys)
    found = np.flatnonzero(
        (indices < len(sorted_keys)) & (np.r_[sorted_keys, 0][indices] == keys)
    )
    return found, indices[found]


def group_offsets(groups: np.ndarray, num_groups: int) -> np.ndarray:
    """Return each group's start offset in rows sorted by group, plus the final end offset."""
    return np.r_[0, np.bincount(groups, minlength=num_groups).cumsum()]


def get_group_rows(
    offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Given :func:`group_offsets`, return the groups' row indices and each row's index in ``groups``."""
    sizes = offsets[groups + 1] - offsets[groups]
    group_idx = np.arange(len(groups)).repeat(sizes)
    return (
        np.arange(len(group_idx))
        + (offsets[groups + 1] - sizes.cumsum()).repeat(sizes),
        group_idx,
    )


def narrowed(values: np.ndarray) -> np.ndarray:
    """Downcast ``values`` to the smallest signed integer dtype that can hold them."""
    bound = min(int(values.min(initial=0)), ~int(values.max(initial=0)))
    return values.astype(np.min_scalar_type(bound))
