"""64-bit hashes of words and of runs of consecutive words, vectorised with numpy.

Words are the stretches of a text between ASCII white space (space, tab to
carriage return), exactly what ``bytes.split()`` returns.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_ONE = np.uint64(1)
_powers = np.ones(1, dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word (xor-shift-multiply)."""
    h = (h ^ (h >> np.uint64(32))) * _FOLD
    h = (h ^ (h >> np.uint64(32))) * _FOLD
    return h ^ (h >> np.uint64(32))


def _powers_to(n: int) -> np.ndarray:
    global _powers
    if len(_powers) < n:
        size = max(n, 64, 2 * len(_powers))
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = _ONE
        _powers = np.cumprod(steps, dtype=np.uint64)
    return _powers


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One hash per word."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    starts = np.cumsum(lengths) - lengths
    codes = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.uint64) + _ONE
    within = np.arange(len(codes)) - np.repeat(starts, lengths)
    return mix(np.add.reduceat(codes * _powers_to(int(lengths.max()))[within], starts))


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` consecutive words, in text order (none if there are fewer)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = hashes[:n].copy()
    for k in range(1, size):
        out = out * _BASE + hashes[k : k + n]
    return mix(out)
