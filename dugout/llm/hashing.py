"""64-bit hashes of all words of a text at once, with numpy."""

from __future__ import annotations

import numpy as np

HASH_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20240301).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(direction: str, size: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse modulo 2**64, grown on demand."""
    if len(_powers[direction]) < size:
        step = HASH_BASE if direction == "up" else pow(HASH_BASE, -1, 2**64)
        row = np.full(max(size, 1 << 17), step, np.uint64)
        row[0] = 1
        _powers[direction] = np.cumprod(row, dtype=np.uint64)
    return _powers[direction][:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Order-dependent hash of each span ``codes[start:end]`` of 64-bit integers."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * _power("up", len(codes)), dtype=np.uint64)))
    return mix((total[end] - total[start]) * _power("down", len(codes) + 1)[start])


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte position of each word; ASCII white space separates words."""
    codes = np.frombuffer(data, np.uint8)
    space = np.concatenate(([True], _SPACE[codes], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    return span_hashes(_CODES[codes], start, end), start
