"""Hashes of words and of runs of words, as arrays."""

from __future__ import annotations

import numpy as np

# An array, because products of arrays wrap at 64 bits without a warning.
STEP = np.array([0x9E3779B97F4A7C15], dtype=np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit of each value over the whole result."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# A random value per byte; white space has none, so it does not count.
BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
WHITE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
INK = np.where(WHITE, np.uint64(0), BYTES)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts, in order, and the number of words in each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ink = ~WHITE[data]
    starts = np.flatnonzero(ink & ~np.concatenate([[False], ink[:-1]]))
    ends = np.cumsum([len(t) + 1 for t in texts])
    sizes = np.diff(np.searchsorted(starts, ends), prepend=0) if texts else np.zeros(0, dtype=np.int64)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), sizes
    reach = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, reach)
    powers = np.cumprod(np.repeat(STEP, reach.max()))
    return mixed(np.add.reduceat(INK[data[starts[0]:]] * powers[place], starts - starts[0])), sizes


def byte_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A value for every byte of all texts, in order, and the number of bytes in each text."""
    return BYTES[np.frombuffer(b"".join(texts), dtype=np.uint8)], np.array([len(t) for t in texts], dtype=np.int64)


def run_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """One hash for every run of ``size`` consecutive items, in order; none if there are fewer.

    Runs of 1, 2, 4, ... items are combined, so long runs cost few passes.
    """
    n = len(items) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total, done = np.zeros(n, dtype=np.uint64), 0
    power, length, step = items, 1, STEP
    while done < size:
        if size & length:
            total = total * step + power[done:done + n]
            done += length
        if done < size:
            power = power[:-length] * step + power[length:]
            length, step = 2 * length, step * step
    return mixed(total)


def running_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every run of ``size`` consecutive values."""
    length = 1
    while 2 * length <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def squeezed(values: np.ndarray) -> bytes:
    """Numbers of eight bytes with all first bytes first, then all second ones: small numbers then compress to little."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def restored(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T).view(kind).ravel()


def steps(ordered: np.ndarray) -> bytes:
    """Sorted numbers, squeezed as the steps from one to the next, which are smaller."""
    return squeezed(np.diff(ordered, prepend=np.zeros(1, dtype=np.uint64)))


def from_steps(data: bytes) -> np.ndarray:
    return np.cumsum(restored(data, np.uint64), dtype=np.uint64)
