"""Comparing the members of many groups inside tasks, however uneven the groups are.

Rows of a group meet in one task only up to ``tile`` rows. A larger group is dealt into tiles
and each pair of tiles is compared in a group of its own, so no task holds a hot group and
every pair of its members still meets once. Tasks return links as spanning trees, never as
all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dealt(members: DataFrame, key: str, unit: str, tile: int, carried: DataFrame) -> DataFrame:
    """Members of groups with two rows or more, brought together for comparison.

    ``members`` has the group ``key`` and the ``unit``; ``carried`` holds what to compare, by
    ``unit``, and is joined once small groups are gone. Adds ``own`` (the row's tile), and
    ``left`` and ``right`` (the tiles whose members this copy of the row meets), and sorts each
    partition by group.
    """
    sizes = members.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    spread = (
        members.join(sizes, key)
        .withColumn("_tiles", F.ceil(F.col("_n") / F.lit(tile)).cast("int"))
        .withColumn("own", F.pmod(F.xxhash64(unit), F.col("_tiles")).cast("int"))
        .withColumn("_other", F.explode(F.expr("sequence(0, _tiles - 1)")))
        .withColumn("left", F.least("own", "_other"))
        .withColumn("right", F.greatest("own", "_other"))
        .drop("_n", "_tiles", "_other")
    )
    return spread.join(carried, unit).repartition(key, "left", "right").sortWithinPartitions(key, "left", "right")


def whole_groups(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Sorted batches regrouped so that none splits a group, each with its groups' bounds."""
    held: list[pd.DataFrame] = []

    def bounds(pdf: pd.DataFrame) -> np.ndarray:
        marks = pdf[[key, "left", "right"]].to_numpy()
        return np.concatenate(([0], np.flatnonzero((marks[1:] != marks[:-1]).any(axis=1)) + 1, [len(pdf)]))

    for pdf in batches:
        if not len(pdf):
            continue
        last = bounds(pdf)[-2]
        if held and (held[-1][[key, "left", "right"]].iloc[-1] == pdf[[key, "left", "right"]].iloc[0]).all() and not last:
            held.append(pdf)
            continue
        cut = last if last else 0
        ready = pd.concat([*held, pdf.iloc[:cut]], ignore_index=True)
        held = [pdf.iloc[cut:]]
        if len(ready):
            yield ready, bounds(ready)
    if held:
        ready = pd.concat(held, ignore_index=True)
        yield ready, bounds(ready)


def pairs_of(sizes: np.ndarray, starts: np.ndarray, at_most: int = 1 << 17) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs (i < j) within each group, in blocks of about ``at_most`` pairs."""
    rows = np.repeat(starts + sizes, sizes) - np.arange(starts[0], starts[0] + sizes.sum()) - 1
    first = np.arange(starts[0], starts[0] + sizes.sum())
    ends = np.cumsum(rows)
    low = 0
    while low < len(rows):
        high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + at_most, "right")))
        count = rows[low:high]
        left = np.repeat(first[low:high], count)
        if len(left):
            offset = np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
            yield left, left + 1 + offset
        low = high


def spanning_links(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each row's id to the smallest id of its component under the given row pairs."""
    used, flat = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = flat[: len(left)], flat[len(left):]
    order = np.argsort(ids[used], kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    a, b = rank[a], rank[b]
    root = np.arange(len(used))
    while True:
        low = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, root[a], low)
        np.minimum.at(after, root[b], low)
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if np.array_equal(after, root):
            break
        root = after
    named = ids[used][order]
    apart = named != named[root]
    return named[apart], named[root][apart]
