"""Sorting the suffixes of a block of bytes in two stages.

A suffix is *rising* when it is smaller than the suffix one byte further on. Only rising
suffixes are sorted by comparing bytes. The place of every other suffix follows from its
successor's, which a scan over the buckets of first bytes finds in ascending order.
"""

from __future__ import annotations

import numpy as np


def rising_suffixes(text: np.ndarray) -> np.ndarray:
    """For each position, whether its suffix is smaller than the next one. In a run of one
    byte all suffixes compare like the last of the run; the final suffix is never rising."""
    n = len(text)
    last_of_run = np.append(text[:-1] != text[1:], True)
    ends = np.flatnonzero(last_of_run)
    rises = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    return np.repeat(rises, np.diff(ends, prepend=-1))[:n]


def sorted_suffixes(text: bytes, depth: int, wanted: np.ndarray | None = None) -> np.ndarray:
    """Starts of suffixes of `text`, ordered by their first `depth` bytes at least.

    `wanted` marks the suffixes to sort (default: all). A suffix that is not rising needs its
    successor's place, so those up to the next rising suffix are sorted with it.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    n = len(data)
    if n == 0:
        return np.empty(0, dtype=np.int64)
    rising = rising_suffixes(data)
    if wanted is None:
        used = np.ones(n, dtype=bool)
    else:
        stops = np.flatnonzero(rising)
        at = np.flatnonzero(wanted)
        nearest = np.append(stops, n - 1)[np.searchsorted(stops, at)]
        edges = np.bincount(at, minlength=n + 1) - np.bincount(nearest + 1, minlength=n + 1)
        used = np.cumsum(edges)[:n] > 0
    chosen = np.flatnonzero(used & rising)
    direct = np.array(sorted(chosen.tolist(), key=lambda i: text[i : i + depth]), dtype=np.int64)
    sizes = np.bincount(data[used], minlength=256)
    starts = np.cumsum(sizes) - sizes
    n_direct = np.bincount(data[direct], minlength=256)
    order = np.empty(int(sizes.sum()), dtype=np.int64)
    # Within a bucket the rising suffixes follow all others.
    first_direct = starts + sizes - n_direct
    rank = np.arange(len(direct)) - np.repeat(np.cumsum(n_direct) - n_direct, n_direct)
    order[first_direct[data[direct]] + rank] = direct

    heads = starts.copy()
    if used[-1]:
        order[heads[data[-1]]] = n - 1
        heads[data[-1]] += 1
    induced = used & ~rising

    def induce(block: np.ndarray) -> None:
        """Place the non-rising predecessors of `block`, keeping its order per bucket."""
        before = block[block > 0] - 1
        before = before[induced[before]]
        if len(before) == 0:
            return
        bytes_ = data[before]
        by_bucket = np.argsort(bytes_, kind="stable")
        counts = np.bincount(bytes_, minlength=256)
        rank = np.arange(len(before)) - np.repeat(np.cumsum(counts) - counts, counts)
        order[heads[bytes_[by_bucket]] + rank] = before[by_bucket]
        heads[:] += counts

    for byte in np.flatnonzero(sizes):
        done = starts[byte]
        while done < heads[byte]:
            upto = heads[byte]
            induce(order[done:upto])
            done = upto
        induce(order[first_direct[byte] : starts[byte] + sizes[byte]])
    return order


def repeated_starts(text: bytes, wanted: np.ndarray, length: int) -> np.ndarray:
    """Those of the `wanted` starts whose next `length` bytes also begin at another of them.

    Equal strings are neighbours among the sorted suffixes, so each is found by the common
    prefix with the one before or after it.
    """
    is_wanted = np.zeros(len(text), dtype=bool)
    is_wanted[wanted] = True
    order = sorted_suffixes(text, length, is_wanted)
    order = order[is_wanted[order]]
    starts = order.tolist()
    same = np.fromiter(
        (text[i : i + length] == text[j : j + length] for i, j in zip(starts, starts[1:])),
        dtype=bool,
        count=max(len(starts) - 1, 0),
    )
    return np.sort(order[np.append(same, False) | np.append(False, same)[: len(order)]])
