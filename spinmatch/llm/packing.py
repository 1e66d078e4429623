"""Pack tokenized documents into as few sequences of a fixed length as possible.

Only documents longer than a sequence are cut.  What decides a packing is how many
pieces there are of each length, so it is planned on those counts, which never
exceed the sequence length however large the corpus is.  A gap in a sequence is
filled exactly where one, two or three waiting pieces add up to it; otherwise the
longest piece that fits goes in.  A filling found once is repeated for as many
sequences as there are pieces for.  All pieces then look up their places.

Defined results: a null text is an empty one and still gets its end token.
Repeated rows are packed like any others.  An empty table gives no pieces.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from .._shipping import ship_by_value
from ..session import checkpoint_dir

ship_by_value(__name__)

#: Pieces of one length that are numbered in one task.
PIECES_PER_TASK = 100_000
#: Most distinct words in each of the two generations that a worker keeps.
CACHED_WORDS = 400_000
TEXTS_PER_ROUND = 500


class ComplementIndex:
    """Which waiting pieces exactly fill a gap, by the gap's size.

    Sums of one, two and three lengths are indexed as gaps ask for them.  Pieces
    only ever leave, so a gap without a combination never gets one, and a
    combination found is good until one of its lengths runs out.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.sums: tuple[dict[int, tuple[int, ...] | None], ...] = ({}, {}, {})

    def available(self, lengths: Sequence[int]) -> bool:
        return all(self.counts[x] >= n for x, n in Counter(lengths).items())

    def find(self, gap: int, pieces: int) -> tuple[int, ...] | None:
        """Lengths of that many pieces that add up to ``gap``, longest first."""
        known = self.sums[pieces - 1]
        found = known.get(gap, ())
        if found == () or (found is not None and not self.available(found)):
            found = known[gap] = self.search(gap, pieces)
        return found

    def search(self, gap: int, pieces: int) -> tuple[int, ...] | None:
        if pieces == 1:
            return (gap,) if self.counts[gap] > 0 else None
        if pieces == 2:
            waiting = self.counts[: gap + 1] > 0
            for first in np.flatnonzero(waiting & waiting[::-1])[::-1].tolist():
                if self.available((first, gap - first)):
                    return first, gap - first
            return None
        for first in np.flatnonzero(self.counts[:gap] > 0)[::-1].tolist():
            rest = self.find(gap - first, 2)
            if rest and self.available((first, *rest)):
                return first, *rest
            if 3 * first <= gap:
                break
        return None


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fillings as (number of sequences, lengths of the pieces in each), for all pieces.

    ``counts`` gives the number of pieces by length, from 1 to ``capacity``.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    index, plan = ComplementIndex(left), []
    longest = capacity
    while True:
        while longest and not left[longest]:
            longest -= 1
        if not longest:
            return plan
        filling, gap = [], capacity
        while gap:
            exact = next(filter(None, (index.find(gap, n) for n in (1, 2, 3))), None)
            if exact is None:
                # No exact filling: the longest piece that fits leaves the smallest gap.
                fitting = np.flatnonzero(left[: gap + 1])
                if not fitting.size:
                    break
                exact = (int(fitting[-1]),)
            for length in exact:
                left[length] -= 1
                gap -= length
            filling += exact
        uses = Counter(filling)
        again = min(int(left[x]) // n for x, n in uses.items())
        for length, n in uses.items():
            left[length] -= again * n
        plan.append((1 + again, tuple(sorted(filling, reverse=True))))


def places(plan: Sequence[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """The plan as a table by piece length and by number among the pieces of that length.

    Columns: length, first piece number, pieces a sequence takes, first sequence, offset
    of the first one there.  Sorted, so a piece belongs to the last row not after it.
    """
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for times, filling in plan:
        offset = 0
        for length, n in Counter(filling).items():
            rows.append((length, used[length], n, sequence, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _numbered(pieces: DataFrame, length: str, buckets: int) -> DataFrame:
    """``pieces`` with ``__number``, counting from 0 among those of equal length.

    Pieces of one length are dealt to ``buckets`` and numbered in each, after all
    pieces of the buckets before it.
    """
    columns = pieces.columns
    dealt = pieces.withColumn("__bucket", F.pmod(F.xxhash64(*columns), F.lit(buckets)))
    sizes = dealt.groupBy(length, "__bucket").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(length).orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(length, "__bucket", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    # All columns take part in the order, so a repeated task numbers the same way.
    order = Window.partitionBy(length, "__bucket").orderBy(*columns)
    ranked = dealt.withColumn("__rank", F.row_number().over(order))
    return ranked.join(starts, [length, "__bucket"]).select(
        *columns, (F.col("__start") + F.col("__rank") - 1).alias("__number")
    )


def with_places(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of each, replacing columns so named.

    ``length`` must lie between 1 and ``capacity``.  The columns must be sortable;
    keep token ids apart and join them afterwards.  Pieces are written to the
    checkpoint folder once.  The plan that is broadcast depends on ``capacity`` alone.
    """
    spark = pieces.sparkSession
    checkpoint_dir(spark)
    pieces = pieces.drop("sequence_id", "offset").checkpoint()
    counts = {r[0]: r[1] for r in pieces.groupBy(length).count().collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"pieces must be 1 to {capacity} tokens long")
    table = places(plan_sequences(counts, capacity))
    shared = spark.sparkContext.broadcast(table)
    numbered = _numbered(pieces, length, -(-max(counts.values(), default=1) // PIECES_PER_TASK))
    at = numbered.columns.index(length)
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, first, per, sequence, offset = shared.value.T
        # Piece numbers stay below 2^48, lengths below 2^15.
        keys = lengths << 48 | first
        for batch in batches:
            size = batch.column(at).to_numpy(zero_copy_only=False).astype(np.int64)
            number = batch.column(batch.num_columns - 1).to_numpy(zero_copy_only=False)
            row = np.searchsorted(keys, size << 48 | number, side="right") - 1
            nth, slot = np.divmod(number - first[row], per[row])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[row] + nth), pa.array(offset[row] + slot * size)],
                names=schema.names,
            )

    return numbered.mapInArrow(look_up, schema)


class WordEncoder:
    """Token ids of whole texts, for lower-casing tokenizers that never join text across white space.

    Each distinct word is encoded once and kept.  The store has two generations of
    up to ``CACHED_WORDS``: a full one becomes the older one, from which words still
    in use are taken back.
    """

    def __init__(self, tokenizer_json: str):
        # A task has one core, so the library starts no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode_words(self, words: list[bytes]) -> None:
        """Encode words and keep them; those of letters alone go in one call."""
        plain, other = [], []
        for w in words:
            (plain if w.decode().isalpha() else other).append(w)
        joined = b" ".join(plain).decode()
        ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.int32)
        cuts = [0, *(np.flatnonzero(self.ends_word[ids]) * 4 + 4).tolist()]
        if len(cuts) == len(plain) + 1:
            raw = ids.tobytes()
            self.known.update((w, raw[a:b]) for w, a, b in zip(plain, cuts, cuts[1:]))
        else:
            other += plain
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in other], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, np.int32).tobytes()) for w, e in zip(other, encoded))

    def learn(self, words: set[bytes]) -> None:
        """Bring words into the store.  Punctuation after a letter or digit is a word of its own."""
        known, older = self.known, self.older
        cut = {w: w[:-1] for w in words if w[-1:] in b".,;:!?" and w[-2:-1].isalnum()}
        needed = (words - cut.keys()).union(cut.values(), [w[-1:] for w in cut]).difference(known)
        known.update([(w, older[w]) for w in needed if w in older])
        self.encode_words(list(needed.difference(known)))
        known.update((w, known[base] + known[w[-1:]]) for w, base in cut.items())

    def split(self, text: str) -> list[bytes]:
        raw = text.encode()
        # Special tokens are told from other text by their case.
        if not any(s in raw.lower() for s in self.special):
            raw = raw.lower()
        # Splitting bytes cuts at ASCII white space only.
        return raw.split()

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of every text, without special tokens."""
        split = [self.split(t) for t in texts]
        words = set(chain.from_iterable(split))
        new = words.difference(self.known)
        if len(self.known) + len(new) > CACHED_WORDS:
            self.older, self.known, new = self.known, {}, words
        if new:
            self.learn(new)
        ids = self.known.__getitem__
        return [np.frombuffer(b"".join(map(ids, words)), np.int32) for words in split]


_ENCODERS: dict[str, WordEncoder] = {}


def tokenized_pieces(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    text: str = "text",
) -> DataFrame:
    """``docs`` without its text, one row per piece of at most ``capacity`` tokens.

    Added columns, replacing others of their names: ``piece`` from 0, ``start`` (tokens
    of the document before it) and ``token_ids``.  Every document ends with ``end_id``.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    new = [
        StructField("piece", IntegerType()), StructField("start", LongType()),
        StructField("token_ids", ArrayType(IntegerType(), False)),
    ]
    kept = [c for c in docs.columns if c != text and c not in {f.name for f in new}]
    schema = StructType([docs.schema[c] for c in kept] + new)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shared.value not in _ENCODERS:
            _ENCODERS[shared.value] = WordEncoder(shared.value)
        encoder = _ENCODERS[shared.value]
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_PER_ROUND):
                part = batch.slice(begin, TEXTS_PER_ROUND)
                ids = encoder.encode_batch([t or "" for t in part.column(len(kept)).to_pylist()])
                sizes = np.array([len(i) + 1 for i in ids])
                flat = np.concatenate([x for i in ids for x in (i, [end_id])]).astype(np.int32)
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(sizes.size), pieces)
                piece = np.arange(row.size) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = np.repeat(np.cumsum(sizes) - sizes, pieces) + piece * capacity
                columns = [part.column(i).take(pa.array(row)) for i in range(len(kept))]
                columns += [
                    pa.array(piece.astype(np.int32)), pa.array(piece.astype(np.int64) * capacity),
                    pa.ListArray.from_arrays(pa.array(np.r_[starts, flat.size].astype(np.int32)), pa.array(flat)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*[f"`{c}`" for c in kept], docs[text].alias("__text")).mapInArrow(encode, schema)


def packed_sequences(placed: DataFrame) -> DataFrame:
    """The sequences: ``sequence_id``, its ``token_ids``, and where each piece in it ends.

    ``placed`` holds ``token_ids``, ``sequence_id`` and ``offset``.  ``ends`` lets a
    trainer keep attention within documents.
    """
    piece = F.struct("offset", "token_ids")
    parts = F.array_sort(F.collect_list(piece))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.token_ids").alias("token_ids"),
        F.transform("parts", lambda p: p["offset"] + F.size(p["token_ids"])).alias("ends"),
    )


def checksum_column(token_ids: Column) -> Column:
    """CRC-32 of the ids as little-endian unsigned 32-bit numbers."""

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        flat = ids.flatten().to_numpy().astype("<u4")
        cuts = np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]
        return pa.array([zlib.crc32(flat[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])], pa.int64())

    return checksum(token_ids)
