"""Per-group ranking helpers that run inside ``applyInPandas`` on one group's rows.

Executors receive these functions by value (see :func:`ship_by_value`), so the
package does not have to be installed on the cluster's Python workers.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd


def count_later_and_earlier(frame: pd.DataFrame, name_col: str, time_col: str, out_col: str) -> pd.DataFrame:
    """For each row: how many rows with a greater name have a smaller time.

    Rows are visited from the greatest name down; a Fenwick tree over time ranks
    counts the already-visited (greater-named) rows with an earlier time, so the
    whole group costs O(n log n) and no pairs are formed.
    """
    frame = frame.sort_values(name_col, kind="mergesort").reset_index(drop=True)
    times = frame[time_col].to_numpy()
    ranks = np.searchsorted(np.unique(times), times) + 1  # 1-based, equal times share a rank
    size = int(ranks.max()) + 1 if len(ranks) else 1
    tree = np.zeros(size + 1, dtype=np.int64)
    counts = np.zeros(len(frame), dtype=np.int64)
    for i in range(len(frame) - 1, -1, -1):
        r = int(ranks[i])
        j, s = r - 1, 0  # strictly earlier times have ranks below r
        while j > 0:
            s += tree[j]
            j -= j & -j
        counts[i] = s
        j = r
        while j <= size:
            tree[j] += 1
            j += j & -j
    frame[out_col] = counts
    return frame


def ship_by_value() -> None:
    """Pickle this module's functions by value when they are sent to executors."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
