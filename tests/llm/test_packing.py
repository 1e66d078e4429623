"""Packing: exact tokens, whole pieces, no overlaps, and as few sequences as possible."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from spinmatch.llm import packing


def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest_sequences(lengths, capacity):
    """Smallest number of sequences, by trying all assignments."""
    lengths, best = sorted(lengths, reverse=True), len(lengths)

    def place(i, gaps):
        nonlocal best
        if len(gaps) >= best:
            return
        if i == len(lengths):
            best = len(gaps)
            return
        for gap in {g for g in gaps if g >= lengths[i]}:
            rest = list(gaps)
            rest.remove(gap)
            place(i + 1, [*rest, gap - lengths[i]])
        place(i + 1, [*gaps, capacity - lengths[i]])

    place(0, [])
    return best


def at_least(lengths, capacity):
    """A number of sequences that no packing can go below.

    Pieces of ``small`` tokens or more: those that leave less room than that are alone,
    those over half a sequence never share one, and the others fill what is left.
    """
    bounds = []
    for small in range(capacity // 2 + 1):
        alone = sum(x > capacity - small for x in lengths)
        large = [x for x in lengths if capacity // 2 < x <= capacity - small]
        rest = sum(x for x in lengths if small <= x <= capacity // 2) - (len(large) * capacity - sum(large))
        bounds.append(alone + len(large) + max(0, -(-rest // capacity)))
    return max(bounds)


def test_plans_use_every_piece_and_few_sequences():
    rng, extra = random.Random(8), 0
    for _ in range(150):
        capacity = rng.choice([10, 24])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        plan = packing.plan_sequences({x: lengths.count(x) for x in lengths}, capacity)
        used = [x for times, filling in plan for x in filling * times]
        assert sorted(used) == sorted(lengths) and all(sum(filling) <= capacity for _, filling in plan)
        extra += sum(times for times, _ in plan) - fewest_sequences(lengths, capacity)
    assert extra <= 2


def test_large_counts_are_planned_at_once_and_leave_no_gaps():
    rng = random.Random(2)
    counts = {x: rng.randint(0, 10**9) for x in range(1, 1500)}
    plan = packing.plan_sequences(counts, 4096)
    tokens = sum(x * n for x, n in counts.items())
    assert sum(times for times, _ in plan) <= -(-tokens // 4096) + 1
    assert len(plan) < 5000


def test_pieces_keep_all_tokens_and_places_do_not_overlap(spark, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "PIECES_PER_TASK", 5)
    rng = random.Random(4)
    words = ["The", "don't", "é", "中文", "12", "!?", "<|endoftext|>", "́", "Σ", "a b", "x\x1cy", " "]
    texts = [None, "", "word " * 3000, *(rng.choice(" \n\t").join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(200))]
    rows = [(i // 2, t, "own", "own") for i, t in enumerate(texts + texts[:20])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece string, sequence_id string")
    pieces = packing.tokenized_pieces(spark, docs, tokenizer_path(), 100, 1).cache()
    known = Tokenizer.from_file(tokenizer_path())
    expected = []
    for i, text, *_ in rows:
        ids = [*known.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(i, k // 100, k, ids[k : k + 100]) for k in range(0, len(ids), 100)]
    got = [(r.doc_id, r.piece, r.start, r.token_ids) for r in pieces.collect()]
    assert sorted(got) == sorted(expected)

    slim = pieces.select("doc_id", "piece", "sequence_id", F.size("token_ids").alias("length"))
    placed = packing.with_places(slim, 100).collect()
    assert len(placed) == len(expected)
    sequences = {}
    for r in placed:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    for parts in sequences.values():
        parts.sort()
        assert parts[0][0] == 0 and parts[-1][1] <= 100
        assert all(end == begin for (_, end), (begin, _) in zip(parts, parts[1:]))
    assert len(sequences) <= at_least([len(e[3]) for e in expected], 100) + 1


def test_sequences_are_joined_in_order_and_checksums_are_those_of_bytes(spark):
    rows = [(0, 2, [5]), (0, 0, [7, 8]), (1, 0, [1])]
    placed = spark.createDataFrame(rows, "sequence_id long, offset long, token_ids array<int>")
    got = {r.sequence_id: (r.token_ids, r.ends) for r in packing.packed_sequences(placed).collect()}
    assert got == {0: ([7, 8, 5], [2, 3]), 1: ([1], [1])}
    sums = placed.repartition(1).select("token_ids", packing.checksum_column(F.col("token_ids")).alias("sum")).collect()
    assert all(r.sum == zlib.crc32(np.array(r.token_ids, "<u4").tobytes()) for r in sums)


def test_an_empty_table_has_no_places(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    pieces = packing.tokenized_pieces(spark, empty, tokenizer_path(), 100, 1)
    assert packing.with_places(pieces.select("doc_id", F.size("token_ids").alias("length")), 100).count() == 0
