"""Runs of repeating words against comparing all words at all distances."""

import random

from spinmatch.llm import periodic


def all_runs(words):
    n, found = len(words), {}
    for period in range(1, n // periodic.MIN_REPEATS + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if length >= max(periodic.MIN_WORDS, periodic.MIN_REPEATS * period):
                found.setdefault((start, length), period)
            i += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_texts(seed, n):
    """Made-up texts of few or many distinct words, with passages that repeat themselves."""
    rng, texts = random.Random(seed), []
    for _ in range(n):
        words = [f"{rng.randrange(rng.choice([1, 2, 3, 50]))}" for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 3) if words else 0):
            at = rng.randrange(len(words))
            passage = words[at : at + rng.randint(1, 40)]
            words[at:at] = (passage * 200)[: rng.randint(0, 250)]
        texts.append(words)
    return texts


def test_runs_equal_brute_force():
    for seed in range(200):
        texts = looping_texts(seed, 5)
        got = periodic.runs_of_texts([[w.encode() for w in t] for t in texts])
        assert [[tuple(r) for r in table.tolist()] for table in got] == [all_runs(t) for t in texts]


def test_documents_keep_the_first_period_of_each_run(spark, monkeypatch):
    monkeypatch.setattr(periodic, "BATCH_WORDS", 300)
    texts = [None, "", " \n ", "é  " * 24, "x " * 23, "a b\tc\n" * 2000, *map(" ".join, looping_texts(1, 60))]
    texts += texts[-5:]
    rows = [(i // 3, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").coalesce(2)
    got = sorted(
        (r.doc_id, [tuple(x) for x in r.runs], r.collapsed_text) for r in periodic.with_runs(docs).collect()
    )
    expected = []
    for i, text, _ in rows:
        words = (text or "").split()
        runs = all_runs(words)
        dropped = {w for start, length, period in runs for w in range(start + period, start + length)}
        expected.append((i, runs, " ".join(w for j, w in enumerate(words) if j not in dropped)))
    assert got == sorted(expected)


def test_an_empty_table_has_no_runs(spark):
    assert periodic.with_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
