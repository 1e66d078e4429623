"""Score texts with a word-pair language model whose counts lie in Bloom filters.

Training counts every word and every pair of neighbouring words of the corpus.
Pairs enter log-frequency Bloom filters: a pair with quantised count level L is
inserted L times, tagged 1 to L, so that probing tag after tag until one is
missing gives the level back.

All pairs are held, whatever the corpus's size: the filter is cut into shards of
about equal size, whose number grows with the corpus.  A shard has all pairs that
begin with its words, and so also these words' counts.  Only pairs that begin with
a frequent word are dealt to all shards, and those words' counts go to every worker.
For scoring, texts are packed into blocks.  Each block asks every shard once for
the distinct pairs and words it needs.

The probability of word w after h is q(h,w)/c(h) + left(h) * p(w), where q is the
pair's quantised count less a discount, left(h) what the known pairs of h leave
over, and p(w) = (c(w)-D)/N.  All words not seen in training are one event, with
the discounts' mass D*V/N.  Counts are rounded down, so probabilities add up to
one but for the filter's rare false hits.

Words are runs without ASCII white space with A-Z in lower case, told apart by a
64-bit hash; every text ends with an end token, which also stands before its first
word.  Defined results: null texts count as empty ones, which are an end token
only; a model trained on nothing gives every text the probability one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from .._shipping import ship_by_value
from ..session import checkpoint_dir
from .winnowing import mix

ship_by_value(__name__)

END = b"\n"
END_HASH = np.uint64(xxhash.xxh3_64_intdigest(END))
#: A word is frequent from this share of all tokens and this part of a shard.
WORD_SHARE, SHARD_PART = 2e-6, 1 / 16
SHARD_TOKENS = 1_000_000
DISCOUNT = 0.5
LEVEL_BASE = 1.4
PROBES = 6
BITS_PER_ITEM = 12
BLOCK_BYTES = 8_000_000
#: Within a shard, so many bits tell pairs apart far better than the filter does.
KEY_BITS = 32


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all tokens of the texts, and how many each text has."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    ends = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    words = lists.flatten().dictionary_encode()
    _, cuts, data = words.dictionary.buffers()
    cuts = np.frombuffer(cuts or b"", np.int32)[: len(words.dictionary) + 1].tolist()
    data = data.to_pybytes() if data else b""
    hashes = np.array([xxhash.xxh3_64_intdigest(data[b:e]) for b, e in zip(cuts, cuts[1:])], np.uint64)
    # White space at either end of a text leaves an empty word there.
    real = np.diff(cuts) > 0
    at = words.indices.to_numpy()
    kept = real[at]
    ends = np.r_[0, np.cumsum(kept)][ends]
    return np.insert(hashes[at[kept]], ends[1:], END_HASH), np.diff(ends) + 1


def pair_keys(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + after)


def held_keys(keys: np.ndarray) -> np.ndarray:
    """What a shard's filter knows of pairs' keys."""
    return keys >> np.uint64(64 - KEY_BITS)


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """The places of keys, or the number of sorted keys where one is missing."""
    at = np.searchsorted(sorted_keys, keys)
    return np.where(np.r_[sorted_keys, np.uint64(0)][at] == keys, at, sorted_keys.size)


def sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys in order, and the sum of each one's values."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: keys.size])
    return keys[starts], *(np.add.reduceat(v[order], starts) if keys.size else v for v in values)


def side_by_side(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal keys follow each other, and where each run of them starts.

    Sorting numbers is ten times as fast as finding their order, so places take the keys'
    lowest bits.  Keys that differ only there may come mixed, and so in several runs.
    """
    low = np.uint64((1 << keys.size.bit_length()) - 1)
    order = (np.sort(keys & ~low | np.arange(keys.size, dtype=np.uint64)) & low).astype(np.int64)
    return order, np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))


class LogFrequencyFilter:
    """Quantised counts of 64-bit keys."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        levels = self.level_of(counts)
        self.top = int(levels.max(initial=0))
        size = int(levels.sum()) * BITS_PER_ITEM + 64
        self.size = np.uint64(size)
        bits = np.zeros(size, bool)
        for tag in range(1, self.top + 1):
            first, step = self.hashes(keys[levels >= tag], tag)
            for i in range(PROBES):
                bits[self.place(first + np.uint64(i) * step)] = True
        self.bits = np.packbits(bits, bitorder="little")

    @staticmethod
    def level_of(counts: np.ndarray) -> np.ndarray:
        return 1 + np.floor(np.log(np.maximum(counts, 1)) / math.log(LEVEL_BASE) + 1e-9).astype(np.int64)

    @staticmethod
    def count_of(levels: np.ndarray) -> np.ndarray:
        """The least count of a level, 0 for level 0."""
        return np.where(levels > 0, np.ceil(LEVEL_BASE ** (levels - 1.0) - 1e-6), 0.0)

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Probe tag after tag until one is missing; the last one found is the level."""
        out, live = np.zeros(keys.size, np.int64), np.arange(keys.size)
        for tag in range(1, self.top + 1):
            first, step = self.hashes(keys[live], tag)
            for i in range(PROBES):
                at = self.place(first + np.uint64(i) * step)
                hit = self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0
                live, first, step = live[hit], first[hit], step[hit]
            out[live] = tag
            if not live.size:
                break
        return out

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """Spread hashes over the bits; a product is much faster than a remainder."""
        return (hashes >> np.uint64(32)) * self.size >> np.uint64(32)

    def hashes(self, keys: np.ndarray, tag: int) -> tuple[np.ndarray, np.ndarray]:
        first = mix(keys + np.uint64(tag * 0x9E3779B97F4A7C15 % 2**64))
        return first, mix(first) | np.uint64(1)


@dataclass
class Shard:
    """Some pairs' filter, and the counts of the words whose pairs are all in it."""

    pairs: LogFrequencyFilter
    words: np.ndarray
    counts: np.ndarray
    left: np.ndarray


@dataclass
class Asked:
    """The distinct pairs of some texts, by shard, and where each token's pair is among them."""

    keys: np.ndarray
    before: np.ndarray
    after: np.ndarray
    times: np.ndarray
    place: np.ndarray
    shards: np.ndarray
    starts: np.ndarray


@dataclass
class WordPairModel:
    """What every worker needs: the sizes, and the frequent words in order of their hashes."""

    n: int
    distinct: int
    shards: int
    words: np.ndarray
    counts: np.ndarray
    left: np.ndarray

    def shard_of(self, before: np.ndarray, keys: np.ndarray) -> np.ndarray:
        dealt = np.where(find(self.words, before) < self.words.size, keys, before)
        return (mix(dealt + np.uint64(1)) % np.uint64(self.shards)).astype(np.int64)

    def ask(self, words: np.ndarray, by_word: bool = False) -> Asked:
        """Within a shard, pairs are in the order of their keys, or else of their first words."""
        # Every text ends with an end token, which also precedes its first word.
        before = np.r_[END_HASH, words[:-1]][: words.size]
        keys = pair_keys(before, words)
        order, starts = side_by_side(keys)
        times, first = np.diff(starts, append=keys.size), order[starts]
        place = np.empty_like(order)
        place[order] = np.repeat(np.arange(starts.size), times)
        keys, before, after = keys[first], before[first], words[first]
        shard = self.shard_of(before, keys)
        order = side_by_side(before)[0] if by_word else np.arange(keys.size)
        # Short numbers are sorted by their digits, which is much faster.
        order = order[np.argsort(shard[order].astype(np.min_scalar_type(self.shards)), kind="stable")]
        keys = held_keys(keys)
        new = np.empty_like(order)
        new[order] = np.arange(order.size)
        shards, starts = np.unique(shard[order], return_index=True)
        return Asked(
            keys[order], before[order], after[order], times[order], new[place], shards, np.r_[starts, order.size]
        )

    def rare(self, before: np.ndarray) -> np.ndarray:
        """The distinct words among these that are not frequent."""
        before = np.unique(before)
        return before[find(self.words, before) == self.words.size]

    def score(self, words: np.ndarray, asked: Asked, levels: np.ndarray, rare: Shard) -> tuple[np.ndarray, ...]:
        """Of every token, whether it is known, and its base and model log10 probability."""
        known = np.r_[self.words, rare.words]
        order = np.argsort(known)
        known = known[order]
        counts = np.r_[np.r_[self.counts, rare.counts][order], 0.0]
        left = np.r_[np.r_[self.left, rare.left][order], 1.0]
        before, after = find(known, asked.before), find(known, asked.after)
        n = max(self.n, 1)
        unseen = DISCOUNT * self.distinct / n if self.n else 1.0
        single = np.where(counts[after] > 0, (counts[after] - DISCOUNT) / n, unseen)
        taken = np.maximum(LogFrequencyFilter.count_of(levels) - DISCOUNT, 0) * (counts[before] > 0)
        p = taken / np.maximum(counts[before], 1) + left[before] * single
        base = np.log10((counts[after] + 1) / (self.n + self.distinct + 1))
        return tuple(x[asked.place] for x in (counts[after] > 0, base, np.log10(np.minimum(p, 1))))


def packed(values: np.ndarray, rising: bool = False) -> bytes:
    """64-bit values as compressed planes of bytes, so that bytes that hardly vary cost little.

    Of rising whole numbers the differences are kept.
    """
    values = np.ascontiguousarray(values).view(np.uint64)
    values = np.diff(values, prepend=np.uint64(0)) if rising else values
    planes = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return values.size.to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def unpacked(data: bytes, rising: bool = False, kind: type = np.uint64) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = pa.decompress(data[8:], size * 8, "zstd", asbytes=True) if size else b""
    values = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).reshape(-1).view(np.uint64)
    return (np.cumsum(values, dtype=np.uint64) if rising else values).view(kind)


def column_of(column: pa.ChunkedArray, rising: bool = False, kind: type = np.uint64) -> np.ndarray:
    """The numbers in all of a column's packed values, one after the other."""
    return np.concatenate([np.zeros(0, kind), *(unpacked(x, rising, kind) for x in column.to_pylist())])


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)`` over the hashes of all tokens of the texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(word_hashes(batch.column(0))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text: str = "text") -> tuple[WordPairModel, DataFrame]:
    """The model and its shards ``(shard, held)``, from all given documents."""
    checkpoint_dir(docs.sparkSession)
    words = count_words(docs, text).checkpoint()
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    frequent = words.filter(F.col("n") >= max(WORD_SHARE * total.n, SHARD_PART * SHARD_TOKENS)).toArrow()
    found = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(found)
    counts = frequent.column("n").to_numpy()[order].astype(np.float64)
    model = WordPairModel(
        total.n, total.v, max(1, -(-total.n // SHARD_TOKENS)), found[order], counts, np.ones(counts.size)
    )
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = cloudpickle.loads(shared.value)
        for batch in batches:
            own = known.ask(word_hashes(batch.column(0))[0], by_word=True)
            parts = list(zip(own.starts, own.starts[1:]))
            columns = [
                [packed(x[b:e], rising) for b, e in parts]
                for x, rising in ((own.keys, False), (own.before, True), (own.times, False))
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array(own.shards), *(pa.array(c, pa.binary()) for c in columns)],
                names=["shard", "keys", "before", "times"],
            )

    def build(part: pa.Table) -> pa.Table:
        known = cloudpickle.loads(shared.value)
        keys, before = column_of(part["keys"]), column_of(part["before"], rising=True)
        times = column_of(part["times"], kind=np.int64)
        order, starts = side_by_side(keys << np.uint64(64 - KEY_BITS))
        first, n = order[starts], np.add.reduceat(times[order], starts)
        distinct = keys[first]
        held = LogFrequencyFilter(distinct, n)
        # Words are counted over all pairs, as those that the filter can't tell apart may begin differently.
        words, counts = sums(before, times)
        taken = np.bincount(find(words, before[first]), held.count_of(held.level_of(n)) - DISCOUNT, words.size)
        at = find(known.words, words)
        rare, frequent = at == known.words.size, at < known.words.size
        shard = Shard(held, words[rare], counts[rare].astype(np.float64), left_over(taken[rare], counts[rare]))
        return pa.table({
            "shard": part["shard"][:1], "held": pa.array([cloudpickle.dumps(shard)], pa.binary()),
            "at": pa.array([at[frequent]], pa.list_(pa.int64())),
            "taken": pa.array([taken[frequent]], pa.list_(pa.float64())),
        })

    shards = (
        docs.select(text).mapInArrow(pairs, "shard long, keys binary, before binary, times binary")
        .groupBy("shard").applyInArrow(build, "shard long, held binary, at array<long>, taken array<double>")
        .checkpoint()
    )
    taken = (
        shards.select(F.explode(F.arrays_zip("at", "taken")).alias("x"))
        .groupBy("x.at").agg(F.sum("x.taken").alias("taken")).toArrow()
    )
    at = taken.column("at").to_numpy()
    model.left[at] = left_over(taken.column("taken").to_numpy(), counts[at])
    return model, shards.select("shard", "held")


def left_over(taken: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.maximum(1 - taken / np.maximum(counts, 1), 1e-9)


def scores(docs: DataFrame, model: WordPairModel, shards: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(id, n_tokens, n_known, base_score, score)`` of every text, as log10 probabilities.

    ``base_score`` is that of single words with one added to every count.  Reading ``docs``
    again must give the same rows in the same order, as tables do; checkpoint other input.
    """
    checkpoint_dir(docs.sparkSession)
    # Pickled with its class, so that executors need not have this package.
    shared = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).fill_null(0).to_numpy(), dtype=np.int64)
            cuts = np.flatnonzero(np.diff(ends // BLOCK_BYTES, prepend=0))
            for begin, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if begin < end:
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                        out.write_batch(batch.slice(begin, end - begin))
                    yield pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["texts"])

    def unpack(block: bytes) -> pa.RecordBatch:
        return pa.ipc.open_stream(block).read_next_batch()

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = cloudpickle.loads(shared.value)
        for batch in batches:
            for block, texts in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = known.ask(word_hashes(unpack(texts.as_py()).column(1))[0])
                parts = list(zip(own.starts, own.starts[1:]))
                yield pa.RecordBatch.from_arrays([
                    pa.array(own.shards), pa.array([block] * len(parts), pa.int64()),
                    pa.array([packed(own.keys[b:e], True) for b, e in parts], pa.binary()),
                    pa.array([packed(known.rare(own.before[b:e]), True) for b, e in parts], pa.binary()),
                ], names=["shard", "block", "keys", "words"])

    def answer(asked: pa.Table, held: pa.Table) -> pa.Table:
        shard = cloudpickle.loads(held["held"][0].as_py()) if held.num_rows else None
        # All blocks' questions are answered at once, as each probe has a fixed cost.
        asked_keys, asked_words = (
            [unpacked(x.as_py(), True) for x in asked[name]] for name in ("keys", "words")
        )
        keys, words = np.concatenate(asked_keys), np.concatenate(asked_words)
        levels, counts, left = np.zeros(keys.size, np.int64), np.zeros(words.size), np.ones(words.size)
        if shard:
            at = find(shard.words, words)
            levels, counts, left = shard.pairs.levels(keys), np.r_[shard.counts, 0.0][at], np.r_[shard.left, 1.0][at]
        out = [
            [packed(x) for x in np.split(values, np.cumsum([x.size for x in parts])[:-1])]
            for values, parts in ((levels, asked_keys), (counts, asked_words), (left, asked_words))
        ]
        return pa.table([asked["shard"], asked["block"], *(pa.array(c, pa.binary()) for c in out)],
                        names=["shard", "block", "levels", "counts", "left"])

    schema = StructType([
        docs.schema[id], StructField("n_tokens", LongType()), StructField("n_known", LongType()),
        StructField("base_score", DoubleType()), StructField("score", DoubleType()),
    ])

    def finish(packed: pa.Table, answers: pa.Table) -> pa.Table:
        known = cloudpickle.loads(shared.value)
        docs, answers = unpack(packed["texts"][0].as_py()), answers.sort_by("shard")
        words, sizes = word_hashes(docs.column(1))
        own = known.ask(words)
        rare = np.concatenate([known.rare(own.before[b:e]) for b, e in zip(own.starts, own.starts[1:])])
        stats = Shard(None, rare, column_of(answers["counts"], kind=np.float64), column_of(answers["left"], kind=np.float64))
        found = known.score(words, own, column_of(answers["levels"], kind=np.int64), stats)
        starts = np.cumsum(sizes) - sizes
        n_known, base, score = (np.add.reduceat(x, starts, dtype=t) for x, t in zip(found, (np.int64, float, float)))
        return pa.table([docs.column(0), pa.array(sizes), pa.array(n_known), pa.array(base), pa.array(score)], names=schema.names)

    blocks = (
        docs.select(docs[id], docs[text].alias("__text")).mapInArrow(pack, "texts binary")
        .select(F.monotonically_increasing_id().alias("block"), "texts")
        # Texts are shuffled once: asking and finishing read the same exchange.
        .repartition("block")
    )
    asked = blocks.mapInArrow(ask, "shard long, block long, keys binary, words binary")
    answers = asked.groupBy("shard").cogroup(shards.groupBy("shard")).applyInArrow(
        answer, "shard long, block long, levels binary, counts binary, left binary"
    )
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)
