"""Filter audits against removing rows filter by filter, in every order."""

import itertools
import math
import random

from pyspark.sql import functions as F

from spinmatch.llm import filteraudit


def test_swaps_visit_every_order_once():
    for n in range(1, 7):
        order = list(range(n))
        seen = {tuple(order)}
        for i in filteraudit.adjacent_swaps(n):
            order[i], order[i + 1] = order[i + 1], order[i]
            seen.add(tuple(order))
        assert len(seen) == math.factorial(n) == 1 + len(list(filteraudit.adjacent_swaps(n)))


def by_removal(filters, rows):
    """The steps of all orders, from lists of failed filters and marks."""
    steps, total = [], dict.fromkeys(filters, 0)
    for order in itertools.permutations(filters):
        left = rows
        for i, f in enumerate(order, start=1):
            removed = [r for r in left if f in r[0]]
            left = [r for r in left if f not in r[0]]
            total[f] += len(removed)
            redundant = sum(f in r[0] for r in rows) - len(removed)
            alone = sum(r[0] == f for r in rows)
            steps.append(("".join(order), i, len(left), len(removed), redundant, alone, sum(r[1] for r in removed), f))
    return {(*s[:-1], total[s[-1]]) for s in steps}


def test_diagrams_count_like_removing_rows():
    rng = random.Random(5)
    for filters in ("A", "AB", "ABC", "ABCDE"):
        rows = [("".join(f for f in filters if rng.random() < 0.4), rng.random() < 0.3) for _ in range(60)]
        counts = {}
        for failed, mark in rows:
            mask = sum(1 << filters.index(f) for f in failed)
            n, marked = counts.get(mask, (0, 0))
            counts[mask] = n + 1, marked + mark
        got = filteraudit.all_order_steps(filters, counts)
        assert set(got) == by_removal(filters, rows) and len(got) == math.factorial(len(filters)) * len(filters)


def test_copies_odd_ids_and_parts(spark):
    rows = [
        (1, "x", "a", 0, True), (2, "x", "a", 0, False), (2, "x", "b", 0, False), (3, "y", None, 1, False),
        (4, "z", "a", 1, True), (4, "z", "a", 1, True), (5, "z", "a", 1, True), (None, "w", "a", 0, False),
        (None, "w", "a", 0, False), (-7, "w", "a", 0, False),
    ]
    df = spark.createDataFrame(rows, "id long, text string, part string, mask int, good boolean")
    got = {
        (r.part, r.mask, r.good): r.n for r in filteraudit.count_masks(df, "id", "text", "mask", "part", ["good"], 2).collect()
    }
    assert got == {
        ("a", 0, True): 1, ("a", 2, False): 2, ("b", 2, False): 1, (None, 1, False): 1,
        ("a", 1, True): 2, ("a", 3, True): 1, ("a", 0, False): 2,
    }
    steps = filteraudit.order_steps(
        filteraudit.count_masks(df, "id", "text", "mask", "part", ["good"], 2), "SC", "part", "mask", ["good"]
    ).filter("part = 'a' AND filter_order = 'CS'").orderBy("step").collect()
    assert [tuple(r)[2:] for r in steps] == [(1, 5, 3, 0, 2, 1, 5), (2, 3, 2, 1, 2, 2, 5)]


def test_a_mask_takes_null_conditions_as_passed_and_empty_tables_work(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    assert df.select(filteraudit.failure_mask([F.col("a") == 1, F.col("b") == 1, F.col("a") > 0])).first()[0] == 5
    empty = spark.createDataFrame([], "part string, mask int, good boolean, n long")
    assert filteraudit.order_steps(empty, "AB", "part", "mask", ["good"]).count() == 0
