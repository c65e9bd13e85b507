"""Reading Arrow list columns of numbers as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def finite_rows(column: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """The usable vectors of a column by length: which rows they are, and their matrix of doubles.

    Left out are null and empty vectors and those with a null, infinite or NaN entry.
    """
    starts = column.offsets.to_numpy()
    values = column.values.slice(starts[0], starts[-1] - starts[0])
    starts = starts - starts[0]
    flat = values.to_numpy(zero_copy_only=False).astype(np.float64)
    wrong = np.concatenate(([0], np.cumsum(~np.isfinite(flat))))
    good = column.is_valid().to_numpy(zero_copy_only=False) & (wrong[starts[1:]] == wrong[starts[:-1]])
    lengths = np.where(good, np.diff(starts), 0)
    found = {}
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        found[length] = rows, flat[starts[rows][:, None] + np.arange(length)]
    return found
