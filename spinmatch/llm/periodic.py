"""Find stretches of a text that repeat themselves, such as looping boilerplate.

A run is a stretch of words with a period: every word equals the one a period
before it.  Internal pattern matching finds all of them.  Blocks of 8, 16, 32, ...
words ask where they occur next within about twice their length.  The answer comes
from a wavelet tree over the suffix array: occurrences of a block are one
range of that array, and the range's smallest position after a given one is found by
counting.  So close to a block its occurrences are evenly spaced, which gives all
candidate periods from the first two and their number.  Each candidate is then
extended as far as it holds.

Texts are worked on in batches of about ``BATCH_WORDS`` words, longer ones alone.
Texts in which no eight words occur twice have no run and are set aside early.

Defined results: a null text is an empty one and has no run.  Rows are independent,
so repeated rows and ids have no effect.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from .._shipping import ship_by_value

ship_by_value(__name__)

#: The shortest run, and the fewest times its period fits in it.
MIN_WORDS, MIN_REPEATS = 24, 3
#: Words in the smallest block.  Any run holds a block of this size and its next occurrence.
FIRST_BLOCK = 8
BATCH_WORDS = 500_000

RUN = StructType([StructField(c, LongType(), False) for c in ("start", "length", "period")])


class RangeSuccessor:
    """Wavelet tree over whole numbers from 0: order statistics of any slice of them."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for shift in range(int(values.size).bit_length() - 1, -1, -1):
            one = (values >> shift & 1).astype(bool)
            ones = np.zeros(values.size + 1, np.int32)
            np.cumsum(one, out=ones[1:])
            self.levels.append((shift, ones, values.size - int(ones[-1])))
            values = np.concatenate([values[~one], values[one]])

    def below(self, begin: np.ndarray, end: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """How many values in each slice are smaller than its bound."""
        found = np.zeros(bound.size, np.int64)
        for shift, ones, zeros in self.levels:
            one, b, e = (bound >> shift & 1).astype(bool), ones[begin], ones[end]
            found += np.where(one, (end - e) - (begin - b), 0)
            begin, end = np.where(one, zeros + b, begin - b), np.where(one, zeros + e, end - e)
        return found

    def ranked(self, begin: np.ndarray, end: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value of that rank, from 0, in each slice."""
        value = np.zeros(rank.size, np.int64)
        for shift, ones, zeros in self.levels:
            b, e = ones[begin], ones[end]
            smaller = (end - e) - (begin - b)
            one = rank >= smaller
            value |= one.astype(np.int64) << shift
            rank = np.where(one, rank - smaller, rank)
            begin, end = np.where(one, zeros + b, begin - b), np.where(one, zeros + e, end - e)
        return value


def block_names(symbols: np.ndarray) -> list[np.ndarray]:
    """For 1, 2, 4, ... symbols: a name of the block at each place; equal blocks share it.

    A name is the first place of the block's range in the suffix array.  The last
    list has no equal names, so it gives every suffix its place there.
    """
    place = np.arange(symbols.size)

    def group(keys: np.ndarray) -> np.ndarray:
        return np.maximum.accumulate(np.where(np.r_[True, keys[1:] != keys[:-1]], place[: keys.size], 0))

    order = np.argsort(symbols, kind="stable")
    name = np.empty(symbols.size, np.int64)
    name[order] = group(symbols[order])
    names, width = [name.astype(np.int32)], 1
    while True:
        # Only blocks that are not alone yet need sorting by what follows them.
        shared = np.flatnonzero(np.bincount(name, minlength=name.size)[name] > 1)
        if not shared.size:
            return names
        after = np.where(shared + width < name.size, name[np.minimum(shared + width, name.size - 1)] + 1, 0)
        key = name[shared] * (name.size + 1) + after
        order = np.argsort(key, kind="stable")
        shared, key = shared[order], key[order]
        old = name[shared]
        name = name.copy()
        name[shared] = old + group(key) - group(old)
        names.append(name.astype(np.int32))
        width *= 2


def candidate_periods(names: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, periods and block sizes where a block occurs again a period later."""
    last = names[-1]
    suffixes = np.empty(last.size, np.int64)
    suffixes[last] = np.arange(last.size)
    tree = RangeSuccessor(suffixes)
    found = [(np.zeros(0, np.int64),) * 3]
    for level in range(FIRST_BLOCK.bit_length() - 1, len(names)):
        block, name = 1 << level, names[level]
        sizes = np.bincount(name)
        blocks = np.arange(0, name.size, block)
        blocks = blocks[sizes[name[blocks]] > 1]
        # Windows of fewer places than the block has words: occurrences there are evenly spaced.
        windows = [(block, 2 * block)] if block > FIRST_BLOCK else [(1, block), (block, 2 * block)]
        for near, far in windows:
            begin = name[blocks].astype(np.int64)
            end = begin + sizes[begin]
            before = tree.below(begin, end, np.minimum(blocks + near, name.size))
            times = tree.below(begin, end, np.minimum(blocks + far, name.size)) - before
            hit = times > 0
            at, begin, end, before, times = (x[hit] for x in (blocks, begin, end, before, times))
            first = tree.ranked(begin, end, before)
            step = tree.ranked(begin, end, before + np.minimum(times, 2) - 1) - first
            nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            period = np.repeat(first - at, times) + nth * np.repeat(step, times)
            found.append((np.repeat(at, times), period, np.full(period.size, block)))
    return tuple(map(np.concatenate, zip(*found)))


def find_runs(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and smallest periods of all runs, by start and then by length.

    The last symbol, and one between any two texts, must occur nowhere else.
    """
    names = block_names(symbols)
    at, period, block = candidate_periods(names)
    end, start = at + block, at.copy()
    for level in reversed(range(len(names))):
        # As far as each word equals the one a period later, by whole blocks.
        name, width = names[level], 1 << level
        end += np.where(name[end] == name[end + period], width, 0)
        back = start - width
        same = (back >= 0) & (name[np.maximum(back, 0)] == name[np.maximum(back, 0) + period])
        start -= np.where(same, width, 0)
    length = end + period - start
    good = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    start, length, period = start[good], length[good], period[good]
    # A stretch also has the multiples of its period; only the smallest counts.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: start.size]
    return start[new], length[new], period[new]


def may_repeat(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether some eight words occur twice in a text; rarely true without that."""
    text = np.repeat(np.arange(sizes.size), sizes)
    mixed = (symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    for width in (1, 2, 4):
        mixed = mixed[:-width] * np.uint64(0xD6E8FEB86659FD93) + (mixed[width:] ^ (mixed[width:] >> np.uint64(29)))
    text, last = text[: mixed.size], text[FIRST_BLOCK - 1 :]
    key = np.sort((text.astype(np.uint64) << np.uint64(40) | mixed >> np.uint64(24))[text == last])
    out = np.zeros(sizes.size, bool)
    out[(key[1:][key[1:] == key[:-1]] >> np.uint64(40)).astype(np.int64)] = True
    return out


def runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """For each text, given as its words, a table of its runs: start, length, period."""
    out = [np.zeros((0, 3), np.int64)] * len(texts)
    vocabulary: dict[bytes, int] = {}
    number = vocabulary.setdefault
    symbols = np.array([number(w, len(vocabulary)) for words in texts for w in words], np.int64)
    sizes = np.array([len(words) for words in texts], np.int64)
    if symbols.size < MIN_WORDS:
        return out
    active = np.flatnonzero(may_repeat(symbols, sizes))
    if not active.size:
        return out
    begins = np.cumsum(sizes) - sizes
    # Each text is followed by a symbol of its own.
    joined = np.concatenate([
        x for i in active.tolist() for x in (symbols[begins[i] : begins[i] + sizes[i]], [len(vocabulary) + i])
    ])
    offsets = np.cumsum(sizes[active] + 1) - sizes[active] - 1
    start, length, period = find_runs(joined)
    owner = np.searchsorted(offsets, start, side="right") - 1
    table = np.stack([start - offsets[owner], length, period], axis=1)
    table = table[np.lexsort((period, table[:, 0], owner))]
    cuts = np.searchsorted(np.sort(owner), np.arange(active.size + 1))
    for i, begin, end in zip(active.tolist(), cuts, cuts[1:]):
        out[i] = table[begin:end]
    return out


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without those that lie in a run after its first period, joined by spaces."""
    if runs.size:
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [w for w, covered in zip(words, np.cumsum(change).tolist()) if not covered]
    return b" ".join(words)


def with_runs(
    docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed_text"
) -> DataFrame:
    """``docs`` without its text, with each text's runs and the text with runs collapsed.

    ``runs`` lists (start, length, period) in words, by start and then by period.
    In ``collapsed`` only the first period of each run is left.  Both replace
    columns of their names.
    """
    new = [StructField(runs, ArrayType(RUN, False)), StructField(collapsed, StringType())]
    kept = [c for c in docs.columns if c not in (text, runs, collapsed)]
    schema = StructType([docs.schema[c] for c in kept] + new)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            split = [(t or b"").split() for t in batch.column(len(kept)).cast(pa.binary()).to_pylist()]
            begin = 0
            while begin < len(split):
                end, size = begin + 1, len(split[begin])
                while end < len(split) and size + len(split[end]) <= BATCH_WORDS:
                    size += len(split[end])
                    end += 1
                texts = split[begin:end]
                found = runs_of_texts(texts)
                offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
                rows = pa.StructArray.from_arrays(
                    [pa.array(c) for c in np.concatenate(found).T], fields=[pa.field(f, pa.int64(), False) for f in RUN.names]
                )
                left = pa.array([collapse(w, r) for w, r in zip(texts, found)], pa.binary()).cast(pa.string())
                columns = [batch.column(i).slice(begin, end - begin) for i in range(len(kept))]
                columns += [pa.ListArray.from_arrays(pa.array(offsets), rows), left]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                begin = end

    return docs.select(*[f"`{c}`" for c in kept], docs[text].alias("__text")).mapInArrow(search, schema)
