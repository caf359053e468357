"""Suffix arrays by difference cover, in numpy."""

from __future__ import annotations

import numpy as np


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (integers from 0, below two million) in sorted order.

    Suffixes at positions not divisible by three are sorted first: by the names of
    their leading triples and, where names repeat, by recursion on the names. The
    others follow from one symbol and the rank behind it, and are merged in.
    """
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    t = np.concatenate([np.asarray(text, np.int64) + 1, np.zeros(4, np.int64)])
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    distinct, names = np.unique(t[sample] << 42 | t[sample + 1] << 21 | t[sample + 2], return_inverse=True)
    order = np.argsort(names, kind="stable") if len(distinct) == len(sample) else suffix_array(names)
    sample = sample[order]
    rank = np.zeros(n + 4, np.int64)
    rank[sample] = np.arange(1, len(sample) + 1)
    sample = sample[sample < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.lexsort((rank[rest + 1], t[rest]))]

    # Each remaining suffix finds its place among the sampled ones by bisection.
    low, high = np.zeros(len(rest), np.int64), np.full(len(rest), len(sample))
    while (low < high).any():
        middle = (low + high) // 2
        other = sample[np.minimum(middle, len(sample) - 1)]
        short = other % 3 == 1
        by_one = (t[other] < t[rest]) | (t[other] == t[rest]) & (rank[other + 1] < rank[rest + 1])
        same = t[other] == t[rest]
        by_two = (t[other] < t[rest]) | same & ((t[other + 1] < t[rest + 1]) |
                                                (t[other + 1] == t[rest + 1]) & (rank[other + 2] < rank[rest + 2]))
        less = np.where(short, by_one, by_two) & (low < high)
        low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
    out = np.empty(n, np.int64)
    places = low + np.arange(len(rest))
    taken = np.zeros(n, bool)
    taken[places] = True
    out[places], out[~taken] = rest, sample
    return out


def equal_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each place in the sorted ``order``, the number of its run of suffixes that share ``length`` symbols."""
    padded = np.concatenate([text, np.full(length, -1)])
    open_pairs = np.arange(len(order) - 1)
    for offset in range(length):
        a, b = padded[order[open_pairs] + offset], padded[order[open_pairs + 1] + offset]
        open_pairs = open_pairs[(a == b) & (a >= 0)]
    joined = np.zeros(len(order), bool)
    joined[open_pairs + 1] = True
    return np.cumsum(~joined) - 1
