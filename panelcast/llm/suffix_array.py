"""Suffix arrays of byte strings by induced sorting, a whole bucket at a time."""

from __future__ import annotations

import numpy as np

from panelcast.llm.shingles import mixed, powers


class RollingHash:
    """Hashes of any substrings of a byte string, from one pass over it."""

    def __init__(self, data: np.ndarray):
        power, self.inverse = powers(1 << max(len(data), 1).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def _deal(items: np.ndarray, values: np.ndarray, buckets: list[list[np.ndarray]]) -> None:
    """Append items to the buckets of their values, keeping their order."""
    if len(items):
        order = np.argsort(values, kind="stable")
        cuts = np.flatnonzero(np.diff(values[order])) + 1
        for part in np.split(order, cuts):
            buckets[values[part[0]]].append(items[part])


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from the sorted leftmost-smaller ones.

    ``smaller`` marks suffixes below their right neighbour. Buckets hold suffixes by first character. Going up, each
    suffix puts its left neighbour at the front of that one's bucket if it is larger; going down, at the back if smaller.
    """
    size = int(text.max()) + 1
    seeds, larger, small = ([[] for _ in range(size)] for _ in range(3))
    _deal(leftmost, text[leftmost], seeds)
    empty = np.zeros(0, np.int64)
    fronts = []
    for pass_up in (True, False):
        kept = larger if pass_up else small
        for value in range(size) if pass_up else range(size - 1, -1, -1):
            waves = [np.concatenate([empty, *kept[value]])]
            while len(waves[-1]):  # runs of one character stay in its bucket
                left = waves[-1] - 1
                left = left[left >= 0]
                waves.append(left[(text[left] == value) & (smaller[left] != pass_up)])
            own = np.concatenate(waves)
            kept[value] = [own]
            others = np.concatenate([empty, *seeds[value]]) if pass_up else larger[value][0][::-1]
            left = np.concatenate([own, others]) - 1
            left = left[left >= 0]
            left = left[(text[left] != value) & (smaller[left] != pass_up)]
            _deal(left, text[left], kept)
    for value in range(size):
        fronts += [larger[value][0], small[value][0][::-1]]
    return np.concatenate(fronts)


def suffix_array(data: np.ndarray, depth: int, hashes: RollingHash) -> np.ndarray:
    """Starts of all suffixes of ``data`` (bytes), sorted by at least their first ``depth`` bytes.

    Leftmost-smaller substrings are sorted by a first induction and named; the string of names is half as long at
    most and is sorted by ever longer runs of names; a second induction gives the order of everything.
    """
    text = np.concatenate([data.astype(np.int64) + 1, [0]])
    step = np.sign(np.diff(text))
    places = np.where(step != 0, np.arange(len(step)), len(step) - 1)
    smaller = np.concatenate([step[np.minimum.accumulate(places[::-1])[::-1]] > 0, [True]])
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    order = _induce(text, smaller, leftmost)
    is_leftmost = np.zeros(len(text), bool)
    is_leftmost[leftmost] = True
    order = order[is_leftmost[order]]

    ends = np.minimum(np.concatenate([leftmost[1:] + 1, [len(text)]]), len(data))
    number = np.zeros(len(text), np.int64)
    number[leftmost] = np.arange(len(leftmost))
    code = hashes.of(np.minimum(leftmost, ends), ends) + (ends - leftmost).astype(np.uint64)
    ranked = code[number[order]]
    names = np.zeros(len(leftmost), np.int64)
    names[number[order]] = np.cumsum(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    run = 1
    while names.max() + 1 < len(names) and run < depth:
        following = np.concatenate([names[run:], np.zeros(min(run, len(names)), np.int64)])[: len(names)]
        names = np.unique(names * (len(names) + 1) + following, return_inverse=True)[1]
        run *= 2
    return _induce(text, smaller, leftmost[np.argsort(names, kind="stable")])


def repeated(data: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place of ``data`` on also start at another place.

    A place's longest match lies beside it in the suffix array, so it is enough to compare it with the one before.
    """
    found = np.zeros(len(data), bool)
    if len(data) <= length:
        return found
    hashes = RollingHash(data)
    order = suffix_array(data, length, hashes)
    order = order[order <= len(data) - length]  # shorter suffixes can't match
    codes = hashes.of(order, order + length)
    same = codes[1:] == codes[:-1]
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    return found
