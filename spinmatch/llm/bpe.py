"""Byte-level BPE: encode texts to token ids and decode them back.

Distinct words of a batch are merged together.  Their symbols lie in one flat
array; every round looks up all neighbouring pairs by binary search over the
sorted pair keys and merges each word's lowest-ranked pair.  Encoded words are
kept in a bounded cache, so frequent words are merged once per worker.

Defined results: a null text encodes like an empty one (no tokens, empty
decoded text).  Texts are encoded whole, whatever their length.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from .._shipping import ship_by_value

ship_by_value(__name__)

# The word split that byte-level BPE vocabularies of this kind are built with.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
NO_RANK = np.iinfo(np.int64).max
CACHED_WORDS = 350_000
TEXTS_PER_ROUND = 500


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder for one tokenizer file's text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocab, symbols = spec["model"]["vocab"], byte_symbols()
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*vocab.values(), *added.values()]) + 1
        self.token_bytes = [b""] * size
        for token, i in vocab.items():
            self.token_bytes[i] = bytes(symbols[c] for c in token)
        for token, i in added.items():
            self.token_bytes[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for char, byte in symbols.items():
            self.byte_ids[byte] = vocab[char]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = keys[order], order
        self.pair_ids = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]
        self.split_added = (
            re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
            if added else None
        )
        self.words = regex.compile(WORD_PATTERN)
        # A space between other white space is split by what surrounds it.
        self.inner_space = re.compile(r"\s (?:\s|\Z)")
        self.fixed = {t: np.int32(i).tobytes() for t, i in added.items()} | {"": b""}
        self.cache: dict[str, bytes] = dict(self.fixed)
        self.older: dict[str, bytes] = {}
        # The first round's pairs are pairs of bytes: one table holds them all.
        first, second = np.divmod(np.arange(65536), 256)
        self.byte_ranks, self.byte_merges = self.rank_pairs(self.byte_ids[first], self.byte_ids[second])

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rank and merged id of each pair, by binary search; NO_RANK if it never merges."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, key), self.pair_keys.size - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], NO_RANK), self.pair_ids[at]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after another, and each word's number of ids."""
        raw = np.frombuffer(b"".join(words), np.uint8)
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        symbols, pair = self.byte_ids[raw], raw[:-1].astype(np.int64) << 8 | raw[1:]
        last = np.r_[owner[1:] != owner[:-1], True][: raw.size]
        rank, merged = np.r_[self.byte_ranks[pair], NO_RANK], np.r_[self.byte_merges[pair], 0]
        rank[: raw.size][last] = NO_RANK
        done_ids, done_owner = [symbols[:0]], [owner[:0]]
        while symbols.size:
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, owner.size])
            lowest = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            live = lowest < NO_RANK
            if not live.all():
                done_ids.append(symbols[~live])
                done_owner.append(owner[~live])
                symbols, owner, rank, merged, lowest = (
                    x[live] for x in (symbols, owner, rank, merged, lowest)
                )
                if not symbols.size:
                    break
            hit = rank == lowest
            # In a run such as "aaa" pairs overlap: take every second one.
            if (hit[1:] & hit[:-1]).any():
                place = np.arange(hit.size)
                first = hit & ~np.r_[False, hit[:-1]]
                hit &= (place - np.maximum.accumulate(np.where(first, place, 0))) % 2 == 0
            symbols[hit] = merged[hit]
            keep = ~np.r_[False, hit[:-1]]
            symbols, owner, rank, merged, hit = (
                x[keep] for x in (symbols, owner, rank, merged, hit)
            )
            # Only pairs that touch a merged symbol have a new rank.
            touched = np.flatnonzero(hit | np.r_[hit[1:], False])
            after = np.minimum(touched + 1, symbols.size - 1)
            new, ids = self.rank_pairs(symbols[touched], symbols[after])
            apart = (owner[touched] != owner[after]) | (after == touched)
            rank[touched], merged[touched] = np.where(apart, NO_RANK, new), ids
        ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
        order = np.argsort(owner, kind="stable")
        return ids[order].astype(np.int32), np.bincount(owner, minlength=len(words))

    def split_words(self, chunk: str) -> list[str]:
        """The chunk's words; the two usual forms are told apart without a pattern."""
        body = chunk[1:] if chunk[0] == " " else chunk
        if body.isalpha():
            return [chunk]
        if body[-1:] in (".", ",") and body[:-1].isalpha():
            return [chunk[:-1], body[-1]]
        return self.words.findall(chunk)

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks (text free of special tokens) and keep them in the cache.

        A word is a chunk of its own, so "word," only adds a comma to "word".
        """
        split = [self.split_words(c) for c in chunks]
        known = self.cache
        new = list({w for words in split for w in words if w not in known})
        ids, sizes = self.merge([w.encode() for w in new])
        begin, raw = 0, ids.tobytes()
        for word, end in zip(new, (np.cumsum(sizes) * 4).tolist()):
            known[word] = raw[begin:end]
            begin = end
        for chunk, words in zip(chunks, split):
            if len(words) != 1:
                known[chunk] = b"".join([known[w] for w in words])

    def recall(self, missing: set[str]) -> None:
        """Bring missing chunks into the cache.

        The cache has two generations.  A full one becomes the older one, from
        which chunks still in use are taken back.
        """
        if len(self.cache) + len(missing) > CACHED_WORDS:
            self.older, self.cache = self.cache, dict(self.fixed)
        found = {c: self.older[c] for c in missing if c in self.older}
        self.cache.update(found)
        if new := [c for c in missing if c not in found]:
            self.learn(new)

    def chunks(self, text: str) -> list[str]:
        """Pieces that encode independently: each begins with its leading space."""
        if self.inner_space.search(text):
            return self.words.findall(text)
        first, *rest = text.split(" ")
        return [first, *[" " + piece for piece in rest]]

    def split(self, text: str) -> list[str]:
        """Chunks of the text; special tokens are chunks of their own."""
        if not self.split_added:
            return self.chunks(text)
        first, *rest = self.split_added.split(text)
        out = self.chunks(first)
        for special, part in zip(rest[::2], rest[1::2]):
            out += [special, *self.chunks(part)]
        return out

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of every text, as int32 arrays."""
        out = []
        for begin in range(0, len(texts), TEXTS_PER_ROUND):
            split = [self.split(t) for t in texts[begin : begin + TEXTS_PER_ROUND]]
            found = [list(map(self.cache.get, chunks)) for chunks in split]
            self.recall({c for cs, ids in zip(split, found) for c, i in zip(cs, ids) if i is None})
            known = self.cache
            for chunks, ids in zip(split, found):
                raw = b"".join([known[c] if i is None else i for c, i in zip(chunks, ids)])
                out.append(np.frombuffer(raw, np.int32))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that are no valid UTF-8 become U+FFFD."""
        table = self.token_bytes
        return b"".join([table[i] for i in ids.tolist()]).decode("utf-8", "replace")


_CODECS: dict[str, BytePairCodec] = {}


def codec_for(tokenizer_json: str) -> BytePairCodec:
    """One codec per worker process and tokenizer."""
    if tokenizer_json not in _CODECS:
        _CODECS[tokenizer_json] = BytePairCodec(tokenizer_json)
    return _CODECS[tokenizer_json]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_tokenizer(path: str | None = None) -> str:
    """Text of a tokenizer file on the machine that plans the job."""
    with open(path or default_tokenizer(), encoding="utf-8") as f:
        return f.read()


def with_tokens(
    spark: SparkSession,
    docs: DataFrame,
    tokenizer_path: str | None = None,
    text: str = "text",
    ids: str = "token_ids",
    decoded: str | None = None,
) -> DataFrame:
    """``docs`` without its text, with the token ids and, if named, the decoded text.

    The vocabulary file is read once and broadcast; its size does not depend on
    the corpus.  Columns of ``docs`` named like an output column are replaced.
    """
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    new = [StructField(ids, ArrayType(IntegerType(), False), False)]
    new += [StructField(decoded, StringType(), False)] if decoded else []
    names = {f.name for f in new}
    kept = [c for c in docs.columns if c != text and c not in names]
    schema = StructType([docs.schema[c] for c in kept] + new)
    docs = docs.select(*[f"`{c}`" for c in kept], docs[text].alias("__text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(shared.value)
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_PER_ROUND):
                part = batch.slice(begin, TEXTS_PER_ROUND)
                tokens = codec.encode_batch([t or "" for t in part.column(len(kept)).to_pylist()])
                offsets = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
                flat = np.concatenate(tokens) if tokens else np.zeros(0, np.int32)
                out = [part.column(i) for i in range(len(kept))]
                out.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)))
                if decoded:
                    out.append(pa.array([codec.decode(t) for t in tokens], pa.string()))
                yield pa.RecordBatch.from_arrays(out, names=schema.names)

    return docs.mapInArrow(encode, schema)
