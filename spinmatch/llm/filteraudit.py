"""What quality filters remove from a corpus, alone and in every order.

A document's failures form a mask with one bit per filter.  Masks are counted
per part of the corpus, and each part's counts become a small decision diagram:
one level per filter, a passing and a failing branch at every node, counts in
the leaves.  Swapping two neighbouring levels gives the diagram of another
order, and a fixed sequence of such swaps visits all orders.  The path on which
everything passes then tells what each step of an order keeps and removes.

Defined results: a condition that is null counts as passed, a null part as an
empty one, and a null text as an empty text.  A document without an id counts as
the earliest copy of its text; copies that share the smallest id are all kept.
An empty table has no parts and so no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from .._shipping import ship_by_value

ship_by_value(__name__)

#: All orders are listed, so their number must stay small: 7 filters have 5,040.
MAX_FILTERS = 7
NO_ID = -(2**63)


def adjacent_swaps(n: int) -> Iterator[int]:
    """Places ``i`` to swap with ``i + 1``, one after another, to visit every order of ``n`` items.

    The last item sweeps through the others, back and forth; between two sweeps
    the others take one step of their own.
    """
    if n < 2:
        return
    sweep = list(range(n - 2, -1, -1))
    yield from sweep
    swept_left = True
    for i in adjacent_swaps(n - 1):
        yield i + swept_left
        sweep.reverse()
        yield from sweep
        swept_left = not swept_left


class CountDiagram:
    """Counts by failure mask as a decision diagram whose levels can be swapped.

    ``levels[i]`` holds the nodes of the i-th filter in the order, each a pair of
    places in the next level: where a row that passes goes, and where one that fails.
    Equal nodes are stored once.  ``weights[i]`` holds the counts below each node.
    """

    def __init__(self, filters: Sequence[str], counts: Mapping[int, tuple[int, ...]]):
        self.order = list(filters)
        n = len(filters)
        nothing = tuple(0 for _ in next(iter(counts.values())))
        leaves: dict[tuple[int, ...], int] = {}
        below = [leaves.setdefault(counts.get(m, nothing), len(leaves)) for m in range(2**n)]
        self.levels: list[list[tuple[int, int]]] = []
        self.weights = [list(leaves)]
        # From the last filter up: its failing masks are the upper half.
        while len(below) > 1:
            half = len(below) // 2
            nodes: dict[tuple[int, int], int] = {}
            below = [nodes.setdefault(pair, len(nodes)) for pair in zip(below[:half], below[half:])]
            self.levels.insert(0, list(nodes))
            self.weights.insert(0, self._weigh(list(nodes), self.weights[0]))

    @staticmethod
    def _weigh(nodes: list[tuple[int, int]], below: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
        return [tuple(map(sum, zip(below[passed], below[failed]))) for passed, failed in nodes]

    def swap(self, i: int) -> None:
        """Exchange the filters at places ``i`` and ``i + 1``; all other levels stay as they are."""
        lower = self.levels[i + 1]
        nodes: dict[tuple[int, int], int] = {}
        upper = []
        for passed, failed in self.levels[i]:
            (both_pass, second_fails), (first_fails, both_fail) = lower[passed], lower[failed]
            upper.append((
                nodes.setdefault((both_pass, first_fails), len(nodes)),
                nodes.setdefault((second_fails, both_fail), len(nodes)),
            ))
        self.levels[i], self.levels[i + 1] = upper, list(nodes)
        self.weights[i + 1] = self._weigh(self.levels[i + 1], self.weights[i + 2])
        self.order[i], self.order[i + 1] = self.order[i + 1], self.order[i]

    def steps(self) -> list[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Per filter in order: its name, the counts it keeps and the counts it removes."""
        node, out = 0, []
        for name, level, below in zip(self.order, self.levels, self.weights[1:]):
            passed, failed = level[node]
            out.append((name, below[passed], below[failed]))
            node = passed
        return out


def all_order_steps(filters: Sequence[str], counts: Mapping[int, tuple[int, ...]]) -> list[tuple]:
    """Every step of every order of the filters.

    ``counts`` maps failure masks (bit i for the i-th filter) to counts: rows
    first, then rows that carry each mark.  A result holds the order, the step, the
    rows kept, removed, failing but removed before, failing this filter only, the
    marked rows removed, and the rows the filter removes in all orders together.
    """
    diagram = CountDiagram(filters, counts)
    orders = [("".join(diagram.order), diagram.steps())]
    for i in adjacent_swaps(len(filters)):
        diagram.swap(i)
        orders.append(("".join(diagram.order), diagram.steps()))
    fails, alone, total = {}, {}, dict.fromkeys(filters, 0)
    for _, steps in orders:
        fails[steps[0][0]] = steps[0][2][0]
        alone[steps[-1][0]] = steps[-1][2][0]
        for name, _, removed in steps:
            total[name] += removed[0]
    return [
        (order, i, kept[0], removed[0], fails[name] - removed[0], alone[name], *removed[1:], total[name])
        for order, steps in orders for i, (name, kept, removed) in enumerate(steps, start=1)
    ]


def failure_mask(conditions: Sequence[Column]) -> Column:
    """Whole number with bit i set where the i-th condition holds."""
    bits = [F.when(c, F.lit(1 << i)).otherwise(F.lit(0)) for i, c in enumerate(conditions)]
    return sum(bits[1:], bits[0])


def count_masks(
    rows: DataFrame, id: str, text: str, mask: str, part: str, marks: Sequence[str], copy_bit: int
) -> DataFrame:
    """Rows by ``part``, failure ``mask`` and ``marks``, with ``copy_bit`` set for later copies.

    A row is a later copy if any row with a smaller id has the same ``text``, a digest
    or other key.  Copies of one text are counted before they meet, so a text with
    very many copies is no burden for one task.
    """
    keys = [text, part, mask, *marks]
    ids = rows.withColumn(id, F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)))
    per_id = ids.groupBy(id, *keys).agg(F.count("*").alias("__n"))
    per_text = per_id.groupBy(*keys).agg(
        F.sum("__n").alias("__n"), F.min(F.struct(F.col(id).alias("id"), F.col("__n").alias("n"))).alias("__first")
    )
    earliest = F.min("__first.id").over(Window.partitionBy(text))
    first = F.when(F.col("__first.id") == earliest, F.col("__first.n")).otherwise(F.lit(0))
    split = per_text.withColumn("__kept", first).select(
        part, *marks,
        F.inline(F.array(
            F.struct(F.col(mask).alias(mask), F.col("__kept").alias("n")),
            F.struct((F.col(mask) + copy_bit).alias(mask), (F.col("__n") - F.col("__kept")).alias("n")),
        )),
    )
    return split.filter("n > 0").groupBy(part, mask, *marks).agg(F.sum("n").alias("n"))


def order_steps(masks: DataFrame, filters: Sequence[str], part: str, mask: str, marks: Sequence[str]) -> DataFrame:
    """Every step of every order of ``filters`` within each part.

    ``masks`` holds row counts ``n`` by part, failure mask and marks (true or
    false).  Columns: the part, ``filter_order``, ``step``, ``kept``, ``removed``,
    ``redundant``, ``unique_fails``, ``<mark>_lost`` for every mark, and ``shapley``.
    """
    if not 1 <= len(filters) <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be audited, not {len(filters)}")
    names = ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"]
    schema = StructType([
        StructField(part, StringType()), StructField("filter_order", StringType()), StructField("step", IntegerType()),
        *[StructField(c, LongType()) for c in names],
    ])
    counts = masks.groupBy(part, mask).agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(m), F.col("n")).otherwise(0)).alias(m) for m in marks]
    )

    def audit(group: pd.DataFrame) -> pd.DataFrame:
        values = zip(*[group[c].tolist() for c in ["n", *marks]])
        steps = all_order_steps(filters, dict(zip(group[mask].tolist(), values)))
        return pd.DataFrame([(group[part].iloc[0], *s) for s in steps], columns=schema.names)

    # A part has at most one row per mask, whatever the size of the corpus.
    return counts.groupBy(part).applyInPandas(audit, schema)
