"""Hashes of words, shingles and byte strings, computed for many texts at once."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np

# A polynomial hash modulo 2**64: each byte value has a random number, weighted by a power
# of an odd base. The base has an inverse, so sums from the start of a buffer give the hash
# of any part of it.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
BYTES_AT_ONCE = 1 << 20


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """base**0 to base**(n - 1)."""
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        out[done : 2 * done] = out[: min(done, n - done)] * (out[done - 1 : done] * base)
        done *= 2
    return out


@functools.lru_cache(maxsize=1)
def _weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(BASE, n), _powers(INVERSE, n)


def weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for at least ``n`` places."""
    return _weights(1 << max(20, int(n).bit_length()))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums of the weighted bytes before each place of a buffer."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * weights(len(data))[0][: len(data)], out=sums[1:])
    return sums


def part_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the parts ``starts`` to ``ends`` of a buffer with these prefix sums."""
    return mixed((sums[ends] - sums[starts]) * weights(len(sums))[1][starts] + (ends - starts).astype(np.uint64))


def in_groups(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in order, a bounded number of bytes at a time (or one longer text)."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > BYTES_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def shingle_sets(texts: list[str | None], width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    Words are split at ASCII white space, and A to Z count as lower case. A text with fewer words has
    one shingle, all of them; one without words has none.
    """
    for group in in_groups([(t or "").encode().lower() for t in texts]):
        data = np.frombuffer(b"\n".join([b"", *group, b""]), np.uint8)
        white = WHITE[data]
        starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
        ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
        words = part_hashes(prefix_sums(data), starts, ends)
        runs = words
        for i in range(1, width):
            runs = mixed(runs[:-1] * BASE + words[i:]) if len(runs) > 1 else runs[:0]
        text_ends = np.cumsum([len(t) + 1 for t in group]) + 1
        bounds = [0, *np.searchsorted(starts, text_ends).tolist()]
        for a, b in zip(bounds, bounds[1:]):
            if b - a >= width:
                yield np.unique(runs[a : b - width + 1])
            elif b > a:
                few = words[a : a + 1]
                for i in range(a + 1, b):
                    few = mixed(few * BASE + words[i : i + 1])
                yield mixed(few + np.uint64(b - a))
            else:
                yield words[:0]
