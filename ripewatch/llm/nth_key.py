"""Finding the n-th of many keys without sorting them all."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from ripewatch.llm.columns import cut

Key = tuple[int, int]

# So few keys are sorted at once instead of being halved on.
FEW_KEYS = 2_000


def weighted_median(medians: list[tuple[Key, int]]) -> Key:
    """The key at which the sizes of the sorted ``(median, size)`` reach half of their sum."""
    half, seen = sum(n for _, n in medians) / 2, 0
    for key, n in sorted(medians):
        seen += n
        if seen >= half:
            return key
    raise ValueError("no medians")


def _before(a: np.ndarray, b: np.ndarray, key: Key) -> int:
    """How many of the sorted keys ``(a, b)`` come before ``key``."""
    start, end = np.searchsorted(a, key[0], "left"), np.searchsorted(a, key[0], "right")
    return int(start + np.searchsorted(b[start:end], key[1], "left"))


def _split(keys: DataFrame, low: Key | None, pivot: Key | None, high: Key | None) -> list:
    """Per task, ``(after, n, a, b)``: how many keys lie between ``low`` and ``pivot``, or between
    ``pivot`` and ``high`` (``after``), and the middle one of them."""
    def sides(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frames = [batch.to_numpy() for batch in batches]
        a, b = np.concatenate(frames).T if frames else np.zeros((2, 0), "int64")

        def past(key: Key) -> int:
            return _before(a, b, (key[0], key[1] + 1))

        first, end = past(low) if low else 0, _before(a, b, high) if high else len(a)
        parts = [(True, past(pivot), end), (False, first, _before(a, b, pivot))] if pivot else [(True, first, end)]
        found = [(after, j - i, a[(i + j) // 2], b[(i + j) // 2]) for after, i, j in parts if i < j]
        yield pd.DataFrame(found, columns=["after", "n", "a", "b"])

    return keys.mapInPandas(sides, "after boolean, n long, a long, b long").collect()


def nth_key(keys: DataFrame, n: int) -> Key:
    """The ``n``-th smallest, from 1, of the rows of two whole numbers without nulls in ``keys``.

    Weighted median of medians: each task names the median of its remaining keys, and the median
    of those, weighted by how many keys each stands for, has at least a quarter of all remaining
    keys on either side.  The side that can't hold the answer is dropped.  Only one median per
    task reaches the driver.  Equal rows count one by one.  ``n`` must be between 1 and the
    number of rows.
    """
    keys = cut(keys.toDF("a", "b").sortWithinPartitions("a", "b"))
    low = pivot = high = None
    size = keys.count()
    if not 1 <= n <= size:
        raise ValueError(f"there is no key number {n} of {size}")
    while True:
        found = _split(keys, low, pivot, high)
        before = [((a, b), k) for after, k, a, b in found if not after]
        beyond = [((a, b), k) for after, k, a, b in found if after]
        smaller, larger = (sum(k for _, k in side) for side in (before, beyond))
        equal = size - smaller - larger
        if n <= smaller:
            high, size, medians = pivot, smaller, before
        elif n <= smaller + equal:
            return pivot
        else:
            low, size, n, medians = pivot, larger, n - smaller - equal, beyond
        if size <= FEW_KEYS:
            return _few(keys, low, high)[n - 1]
        pivot = weighted_median(medians)


def _few(keys: DataFrame, low: Key | None, high: Key | None) -> list[Key]:
    if low:
        keys = keys.where(f"a > {low[0]} or a = {low[0]} and b > {low[1]}")
    if high:
        keys = keys.where(f"a < {high[0]} or a = {high[0]} and b < {high[1]}")
    return sorted((a, b) for a, b in keys.collect())
