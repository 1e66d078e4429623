"""Delete long passages that an earlier document already has.

A passage is ``window_words`` consecutive words.  The work takes three steps:

1. Confirm.  Winnowing chooses short phrases so that every passage holds one.
   Phrases found in two or more documents are the recurring ones.
2. Locate.  Documents are dealt to shards of about a thousand.  Each shard
   compiles the recurring phrases of its own documents into an Aho-Corasick
   automaton and streams its documents through it, so each text meets exactly one
   automaton and shards stay equally large.  A passage whose chosen phrase is
   located is a candidate.
3. Compare.  The smallest document id of each candidate, told by a 64-bit hash of
   its words, is found, and every word covered by a passage that a smaller id has
   is deleted.

Passages are judged on the input.  Defined results: null texts have no words;
documents without an id come last, in the order of a hash of their texts.  Rows that
share an id are no earlier documents to each other, and each keeps its own text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from .winnowing import gram_hashes, window_minima

ship_by_value(__name__)

PHRASE_WORDS = 8
SHARD_DOCUMENTS = 1000
WORDS_AT_ONCE = 500_000
CACHED_HASHES = 300_000
#: Starts carry a key of their text in the upper bits, as several texts can share an id.
START_BITS = 31
WHOLE_TEXT = 2**START_BITS - 1


def text_key(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words)) >> 32 << START_BITS


def copy_mark(words: list[bytes]) -> str:
    """Stands for a whole text among the phrases, none of which begins with a line break."""
    return "\n" + xxhash.xxh3_128_hexdigest(b" ".join(words))


class WordHashes(dict):
    """Hash of each word, worked out at its first use."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def chosen_phrases(docs: list[list[bytes]], hashes: WordHashes, window_words: int) -> Iterator[tuple[int, bytes]]:
    """``(document's index, phrase)`` such that every passage holds a phrase."""
    words = [w for d in docs for w in d]
    owner = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    minima = passage_phrases(words, hashes, window_words)
    inside = owner[: minima.size] == owner[owner.size - minima.size :]
    for at in np.unique(minima[inside]).tolist():
        yield int(owner[at]), b" ".join(words[at : at + PHRASE_WORDS])


def located_passages(
    found: ahocorasick.Automaton, words: list[bytes], hashes: WordHashes, window_words: int
) -> np.ndarray:
    """Starts of all passages whose own chosen phrase the automaton finds."""
    text = b" ".join(words).decode()
    hits = [end - length + 1 for end, length in found.iter(f" {text} ")]
    if not hits:
        return np.zeros(0, np.int64)
    begins = np.r_[0, np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), "<u4") == 32) + 1]
    recurring = np.zeros(len(words), bool)
    recurring[np.searchsorted(begins, hits)] = True
    return np.flatnonzero(recurring[passage_phrases(words, hashes, window_words)])


def passage_phrases(words: list[bytes], hashes: WordHashes, window_words: int) -> np.ndarray:
    """For every passage, where the phrase chosen for it begins."""
    items = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    return window_minima(gram_hashes(items, PHRASE_WORDS), window_words - PHRASE_WORDS + 1)


def without_repeated_passages(
    docs: DataFrame, id: str = "doc_id", text: str = "text", window_words: int = 50
) -> DataFrame:
    """``(id, n_words, n_removed, kept_text)``; kept words are joined by one space."""
    shards = max(1, docs.count() // SHARD_DOCUMENTS)

    def shard_of(place: Column) -> Column:
        return F.pmod(F.xxhash64(place), F.lit(shards)).cast("int")

    last = F.lit(2**62) + F.shiftrightunsigned(F.xxhash64(docs[text]), 2)
    place = F.coalesce(docs[id].cast("long"), last)
    dealt = docs.select(
        shard_of(place).alias("shard"), place.alias("place"), docs[id].alias("id"), docs[text].alias("text")
    )

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()

        def phrases(owners: list[tuple], texts: list[list[bytes]]) -> pa.RecordBatch:
            found = list(chosen_phrases(texts, hashes, window_words))
            found = [(i, p.decode()) for i, p in found] + [(i, copy_mark(t)) for i, t in enumerate(texts)]
            if len(hashes) > CACHED_HASHES:
                hashes.clear()
            return pa.RecordBatch.from_arrays([
                pa.array([owners[i][0] for i, _ in found], pa.int32()),
                pa.array([owners[i][1] for i, _ in found], pa.int64()),
                pa.array([p for _, p in found], pa.string()),
            ], names=["shard", "place", "phrase"])

        for batch in batches:
            owners, texts, size = [], [], 0
            for shard, place, body in zip(*(c.to_pylist() for c in batch.columns)):
                words = (body or "").encode().split()
                if len(words) >= window_words:
                    owners.append((shard, place))
                    texts.append(words)
                    size += len(words)
                if size > WORDS_AT_ONCE:
                    yield phrases(owners, texts)
                    owners, texts, size = [], [], 0
            yield phrases(owners, texts)

    recurring = (
        dealt.select("shard", "place", "text").mapInArrow(confirm, "shard int, place long, phrase string")
        .groupBy("phrase")
        .agg(F.min("place").alias("a"), F.max("place").alias("b"), F.collect_set("shard").alias("shards"))
        .filter("a < b").select(F.explode("shards").alias("shard"), "phrase", F.col("a").alias("first"))
    )

    def locate(own: pa.Table, phrases: pa.Table) -> pa.Table:
        found, hashes = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), WordHashes()
        marks = {}
        for phrase, first_place in zip(*(phrases.column(c).to_pylist() for c in ("phrase", "first"))):
            if phrase[0] == "\n":
                marks[phrase] = first_place
            else:
                found.add_word(f" {phrase} ")
        found.make_automaton()
        places, starts, passages = [], [], []
        for place, body in zip(own.column("place").to_pylist(), own.column("text").to_pylist()):
            words = (body or "").encode().split()
            if len(words) < window_words or not len(found):
                continue
            if (mark := copy_mark(words)) in marks:
                passages.append(xxhash.xxh3_64_intdigest(mark))
                places.append(np.array([place]))
                starts.append(np.array([text_key(words) | WHOLE_TEXT]))
                if marks[mark] < place:
                    continue
            at = located_passages(found, words, hashes, window_words)
            ends, joined = np.cumsum([len(w) + 1 for w in words]), b" ".join(words)
            begins = np.r_[0, ends[:-1]]
            spans = zip(begins[at].tolist(), (ends[at + window_words - 1] - 1).tolist())
            passages += [xxhash.xxh3_64_intdigest(joined[b:e]) for b, e in spans]
            places.append(np.full(at.size, place))
            starts.append(text_key(words) | at)
        return pa.table({
            "place": pa.array(np.concatenate(places) if places else [], pa.int64()),
            "start": pa.array(np.concatenate(starts) if starts else [], pa.int64()),
            "passage": pa.array(np.array(passages, np.uint64).view(np.int64)),
        })

    candidates = dealt.groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(
        locate, "place long, start long, passage long"
    )
    first = candidates.groupBy("passage").agg(F.min("place").alias("first"), F.max("place").alias("last"))
    # Joined on a number made from the passage, so that a very common one can be split across tasks.
    first = first.filter("first < last").select(F.expr("passage ^ 1").alias("same"), "first")
    repeated = candidates.join(first, F.expr("passage ^ 1 = same")).filter("place > first").select(
        shard_of(F.col("place")).alias("shard"), "place", "start"
    )

    def delete(own: pa.Table, gone: pa.Table) -> pa.Table:
        order = np.argsort(gone.column("place").to_numpy(), kind="stable")
        places, starts = (gone.column(c).to_numpy()[order] for c in ("place", "start"))
        counts, removed, kept = [], [], []
        for place, body in zip(own.column("place").to_pylist(), own.column("text").to_pylist()):
            words = (body or "").encode().split()
            at = starts[np.searchsorted(places, place) : np.searchsorted(places, place, "right")]
            if at.size:
                at = at[at >> START_BITS << START_BITS == text_key(words)] & WHOLE_TEXT
            if at.size and at.max() == WHOLE_TEXT:
                at = np.arange(len(words) - window_words + 1)
            cover = np.zeros(len(words) + 1, np.int64)
            np.add.at(cover, at, 1)
            np.add.at(cover, at + window_words, -1)
            keep = np.cumsum(cover)[:-1] == 0
            counts.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            kept.append(b" ".join([w for w, k in zip(words, keep.tolist()) if k] if at.size else words).decode())
        return pa.table({
            id: own.column("id"), "n_words": pa.array(counts, pa.int64()),
            "n_removed": pa.array(removed, pa.int64()), "kept_text": pa.array(kept, pa.string()),
        })

    id_type = docs.schema[id].dataType.simpleString()
    return dealt.groupBy("shard").cogroup(repeated.groupBy("shard")).applyInArrow(
        delete, f"`{id}` {id_type}, n_words long, n_removed long, kept_text string"
    )
