"""Comparing rows in blocks: groups from sorted Arrow batches, and links within them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def mixed(left, right):
    """A 64-bit hash of two, for numbers or arrays of them."""
    with np.errstate(over="ignore"):
        h = np.uint64(0x9E3779B97F4A7C15) * left + right
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))


def longs(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64)


def linked(links: np.ndarray) -> np.ndarray:
    """Smallest index connected to each, from a symmetric matrix of links."""
    labels = np.arange(len(links))
    reach = links | np.eye(len(links), dtype=bool)
    while True:
        lower = np.where(reach, labels, len(links)).min(axis=1)
        lower = lower[lower]
        if (lower == labels).all():
            return labels
        labels = lower


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows that agree in the first ``keys`` columns, from batches sorted by these."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [longs(c) for c in batch.columns[:keys]]
        new = np.zeros(batch.num_rows, bool)
        for c in columns:
            new[1:] |= c[1:] != c[:-1]
        edges = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two sets share."""
    shared, at = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    often = np.bincount(at, minlength=len(shared)) > 1
    places = np.cumsum(often) - 1
    keep = often[at]
    owner, at = owner[keep], places[at[keep]]
    order = np.argsort(at, kind="stable")
    owner, at = owner[order], at[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(often.sum()), 4096):
        part = slice(*np.searchsorted(at, [first, first + 4096]))
        held = np.zeros((len(sets), min(4096, int(often.sum()) - first)), np.float32)
        held[owner[part], at[part] - first] = 1
        out += held @ held.T
    return out
