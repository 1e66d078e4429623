"""Similarity digests of documents made from their improbable byte windows.

Every 32-byte window of a text gets an entropy.  Most windows of prose have much
the same entropy, so a window's rarity is its distance from the usual value.
Wherever a window is the rarest among its neighbours it becomes a feature.
Features go into a chain of Bloom filters, a new one whenever the last is full,
and two digests are compared by the overlap of their filters' bits, normalised
by what chance alone would give.

Defined results: a null text is treated as an empty one, whose digest is empty.
A text shorter than a window has itself as its only feature.  Two empty digests
have likeness 1, an empty and another one 0.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from .._shipping import ship_by_value

ship_by_value(__name__)

WINDOW = 32
#: A feature is the rarest of so many neighbouring windows.
NEIGHBOURS = 64
#: It has to be so in at least this many neighbourhoods that follow each other.
SHORTEST_REIGN = 8
#: Entropy of most 32-byte windows of prose, in bits per byte.
USUAL_BITS = 3.5
FILTER_BYTES = 256
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
BYTES_AT_ONCE = 1 << 16
TEXTS_AT_ONCE = 500


def _entropy_sums() -> np.ndarray:
    """n * log2(n) for n = 0..WINDOW, in whole hundredths, so that sums are exact."""
    n = np.arange(WINDOW + 1)
    return np.round(n * np.log2(np.maximum(n, 1)) * 100).astype(np.int32)


def window_rarity(data: np.ndarray) -> np.ndarray:
    """Distance of every window's entropy from the usual one, in hundredths of a bit times WINDOW.

    A window loses its first byte and gains the next one; how often both occur
    within it gives the change of entropy.
    """
    n = data.size - WINDOW + 1
    after, before = np.zeros(data.size, np.uint8), np.zeros(data.size, np.uint8)
    for d in range(1, WINDOW):
        same = data[d:] == data[:-d]
        after[:-d] += same
        before[d:] += same
    table = _entropy_sums()
    step = np.diff(table)
    first = table[np.bincount(data[:WINDOW], minlength=256)].sum(dtype=np.int32)
    change = step[before[WINDOW:]] - step[after[: n - 1]]
    sums = np.cumsum(np.r_[first, change], dtype=np.int32)
    return np.abs(table[WINDOW] - sums - np.int32(USUAL_BITS * WINDOW * 100))


def feature_positions(data: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Where the features of all texts begin; the texts lie at ``spans``, far enough apart."""
    rarity = window_rarity(data)
    usable = np.zeros(rarity.size, bool)
    for begin, end in spans:
        usable[begin : max(begin, end - WINDOW + 1)] = True
    # Rarest first, the earliest of equals; unusable windows come last.  A key
    # holds the rarity in its upper and the place in its lower bits.
    bits = int(rarity.size).bit_length()
    most = (1 << 31 - bits) - 1
    key = np.where(usable, most - 1 - np.minimum(rarity, most - 1), most) << bits
    least = (key | np.arange(rarity.size, dtype=np.int32)).astype(np.int32)
    width = 1
    while width < NEIGHBOURS:
        by = min(width, NEIGHBOURS - width)
        least = np.minimum(least[:-by], least[by:])
        width += by
    # A place repeats as long as it stays the rarest; short reigns don't count.
    changes = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    reign = np.diff(np.r_[changes, least.size])
    chosen = np.sort(least[changes[reign >= SHORTEST_REIGN]] & ((1 << bits) - 1))
    return chosen[usable[chosen]]


def digests(texts: list[str | None]) -> list[bytes]:
    """The digest of every text: its Bloom filters, one after another.

    Texts are joined into arrays of bounded length.  A longer text is cut into
    parts that overlap by as much as the choice of a feature looks at.
    """
    features: list[list[bytes]] = [[] for _ in texts]
    parts: list[tuple[int, bytes]] = []
    size, overlap = 0, WINDOW + NEIGHBOURS
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        for at in range(0, max(1, len(raw) - overlap), BYTES_AT_ONCE):
            parts.append((i, raw[at : at + BYTES_AT_ONCE + overlap]))
            size += len(parts[-1][1]) + overlap
            if size > BYTES_AT_ONCE:
                _add_features(parts, features)
                parts, size = [], 0
    _add_features(parts, features)
    return [_filters(f) for f in features]


def _add_features(parts: list[tuple[int, bytes]], features: list[list[bytes]]) -> None:
    """Append the features of every part to those of its text."""
    gap = bytes(WINDOW + NEIGHBOURS)
    joined = gap + b"".join([raw + gap for _, raw in parts])
    ends = np.cumsum([len(gap) + len(raw) for _, raw in parts]).tolist()
    spans = [(end - len(raw), end) for end, (_, raw) in zip(ends, parts)]
    places = feature_positions(np.frombuffer(joined, np.uint8), spans)
    bounds = [0, *np.searchsorted(places, ends).tolist()]
    places = places.tolist()
    for k, ((begin, end), (i, _)) in enumerate(zip(spans, parts)):
        if begin < end < begin + WINDOW:
            features[i].append(joined[begin:end])
        features[i] += [joined[p : p + WINDOW] for p in places[bounds[k] : bounds[k + 1]]]


def _filters(features: list[bytes]) -> bytes:
    """Chained filters of the distinct features, in the order of their first occurrence."""
    features = list(dict.fromkeys(features))
    if not features:
        return b""
    raw = b"".join([xxhash.xxh3_128_digest(f) for f in features])
    hashes = np.frombuffer(raw, "<u2").reshape(-1, 8)[:, :BITS_PER_FEATURE].astype(np.int64)
    bits = hashes % (FILTER_BYTES * 8)
    which = np.arange(len(features)) // FEATURES_PER_FILTER
    filled = np.zeros((which[-1] + 1, FILTER_BYTES * 8), np.uint8)
    filled[which[:, None], bits] = 1
    return np.packbits(filled, axis=1).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """From 0 (no more common bits than by chance) to 1; the order of the two does not matter.

    Every filter of the digest with fewer filters meets its best partner in the
    other one; the mean counts.
    """
    if not a or not b:
        return float(a == b)
    x, y = (np.frombuffer(d, np.uint64).reshape(-1, FILTER_BYTES // 8) for d in (a, b))
    if (len(x), a) > (len(y), b):
        x, y = y, x
    nx, ny = (np.bitwise_count(f).sum(1, dtype=np.float64) for f in (x, y))
    common = np.stack([np.bitwise_count(f & y).sum(1, dtype=np.float64) for f in x])
    chance = nx[:, None] * ny / (FILTER_BYTES * 8)
    most = np.minimum(nx[:, None], ny)
    score = np.clip((common - chance) / np.maximum(most - chance, 1), 0, 1)
    return float(score.max(1).mean())


def encode_digest(digest: bytes) -> str:
    """Printable form of a digest."""
    return base64.b64encode(digest).decode()


def digest_column(text: Column) -> Column:
    """Printable digest of a text column, for use in any DataFrame expression."""

    @F.arrow_udf("string")
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for begin in range(0, len(texts), TEXTS_AT_ONCE):
            part = texts.slice(begin, TEXTS_AT_ONCE).to_pylist()
            out += [encode_digest(d) for d in digests(part)]
        return pa.array(out, pa.string())

    return run(text)


def likeness_column(a: Column, b: Column) -> Column:
    """Likeness of two printable digests; null if one is null."""

    @F.arrow_udf("double")
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([
            None if x is None or y is None else likeness(base64.b64decode(x), base64.b64decode(y))
            for x, y in zip(left.to_pylist(), right.to_pylist())
        ], pa.float64())

    return run(a, b)
