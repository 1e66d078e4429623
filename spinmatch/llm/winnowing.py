"""Choose guaranteed fingerprints from a sequence of hashes.

Of every ``window`` neighbouring grams, the one with the least hash is chosen,
the last of equals.  The choice only depends on those grams, so two sequences
with a common stretch of ``window`` grams have a chosen one in common there.
"""

from __future__ import annotations

import numpy as np

from .._shipping import ship_by_value

ship_by_value(__name__)

PLACE_BITS = 28


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def gram_hashes(items: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` neighbouring items."""
    n = max(0, items.size - size + 1)
    out = np.zeros(n, np.uint64)
    for i in range(size):
        out = out * np.uint64(0x9E3779B97F4A7C15) + items[i : i + n]
    return mix(out)


def window_minima(grams: np.ndarray, window: int) -> np.ndarray:
    """For every window of grams, the place of its least one."""
    if grams.size < window:
        return np.zeros(0, np.int64)
    if grams.size >= 1 << PLACE_BITS:
        raise ValueError("too many grams at once")
    last = np.uint64((1 << PLACE_BITS) - 1)
    least = (grams & ~last) | (last - np.arange(grams.size, dtype=np.uint64))
    width = 1
    while width < window:
        by = min(width, window - width)
        least = np.minimum(least[:-by], least[by:])
        width += by
    return (last - (least & last)).astype(np.int64)
