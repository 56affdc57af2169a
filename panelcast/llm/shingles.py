"""Hashes of words and word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
# Each byte in lower case if it is an ASCII letter, as it is if a digit or part of another character, else a space.
NORMAL = bytes(b if chr(b).isalnum() and b < 128 or b > 127 else 32 for b in bytes(range(256)).lower())


@lru_cache(maxsize=1)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(BASE, -1, 1 << 64)
    powers = np.ones((2, n + 1), np.uint64)
    powers[0, 1:], powers[1, 1:] = BASE, inverse
    return tuple(np.cumprod(powers, axis=1, dtype=np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes whose bits all depend on all bits of the values."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(texts: list[str | None], words: int = 5, block: int = 1 << 17) -> Iterator[np.ndarray]:
    """Hash of every run of ``words`` consecutive words, text by text, repeats included.

    Words are runs of ASCII letters, digits and non-ASCII characters; case of ASCII letters doesn't matter. A
    text with fewer words, but not none, has one shingle. About ``block`` bytes are hashed at a time.
    """
    waiting, size = [], 0
    for text in texts:
        waiting.append((text or "").encode().translate(NORMAL))
        size += len(waiting[-1]) + 1
        if size >= block:
            yield from _hash_block(waiting, words)
            waiting, size = [], 0
    if waiting:
        yield from _hash_block(waiting, words)


def _hash_block(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", np.uint8)
    edges = np.flatnonzero(np.diff(data != 32)) + 1
    starts, ends = edges[::2], edges[1::2]
    power, inverse = powers(1 << (len(data) - 1).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * power[: len(data)], out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    limits = np.searchsorted(starts, np.cumsum([1] + [len(text) + 1 for text in texts]))
    runs = hashes.copy()
    for i in range(1, words):
        runs[: len(runs) - i] = mixed(runs[: len(runs) - i] * np.uint64(3) + hashes[i:])
    for first, stop in zip(limits[:-1], limits[1:], strict=True):
        if 0 < stop - first < words:
            yield mixed(np.bitwise_xor.reduce(mixed(hashes[first:stop] + np.arange(stop - first, dtype=np.uint64)), keepdims=True))
        else:
            yield runs[first : max(first, stop - words + 1)]
