"""Interleave sources so that every stretch of the result has their target weights.

Each source is cut into blocks of documents.  The schedule is a sequence of
cycles in which source i has a whole number of slots according to its weight.
Within a cycle of M slots, block k of a source with m slots is released at slot
floor(k*M/m) and due by slot ceil((k+1)*M/m), later shares growing when a source
has run out.  Taking the released block with the
earliest deadline keeps every source less than one block away from its share at
any time.  A source that runs out leaves its slots to the others, whose weights
keep their proportions; no document is dropped or repeated.

The schedule of a cycle is worked out once for each set of remaining sources.
Its size depends on the number of sources and the cycle's length only.
Everything per document is DataFrame work.

Defined results: documents without a source form a source of their own.
Documents are shuffled within their source by a hash of their id.
"""

from __future__ import annotations

import heapq
import json
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 1000
BLOCK_ROWS = 16
PARTS = 4096


def cycle_schedule(blocks: list[int], slots: list[int] | None = None) -> list[tuple[int, int]]:
    """The (source, block number) of every slot of a cycle.

    ``slots`` are the sources' shares of a full cycle and ``blocks`` what they
    still have of them.  Had each source an exact share of every moment, it would
    begin block k once all sources together had done the sum in ``moment``.
    """
    slots = slots or [max(1, b) for b in blocks]

    def moment(source: int, k: int) -> int:
        """Slots done when the source begins block k, times the source's share."""
        return sum(min(k * n, have * slots[source]) for n, have in zip(slots, blocks))

    released: dict[int, list[tuple[int, int]]] = {}
    for source, count in enumerate(blocks):
        for k in range(count):
            released.setdefault(moment(source, k) // slots[source], []).append((source, k))
    ready: list[tuple[int, int, int]] = []
    out = []
    for slot in range(sum(blocks)):
        for source, k in released.get(slot, []):
            heapq.heappush(ready, (-(-moment(source, k + 1) // slots[source]), source, k))
        _, source, k = heapq.heappop(ready)
        out.append((source, k))
    return out


def slots_per_cycle(weights: list[float], slots: int) -> list[int]:
    """Whole slots in proportion to the weights, at least one each, by largest remainder."""
    exact = [Fraction(w) / Fraction(sum(map(Fraction, weights))) * slots for w in weights]
    out = [max(1, int(x)) for x in exact]
    order = sorted(range(len(out)), key=lambda i: (int(exact[i]) - exact[i], i))
    for i in order[: max(0, slots - sum(out))]:
        out[i] += 1
    return out


def mixing_plan(totals: list[int], per_cycle: list[int]) -> list[dict]:
    """Positions of blocks: phase by phase of equal cycles, source by source.

    ``totals`` are the sources' numbers of blocks.  A cycle lacks the blocks
    that a source no longer has, so cycles only change where a source ends.
    """
    cycles = [(t // n, -(-t // n)) for t, n in zip(totals, per_cycle)]
    borders = sorted({0, *(c for pair in cycles for c in pair)})
    plan, base = [], 0
    for first, last in zip(borders, borders[1:]):
        blocks = [min(n, max(0, t - first * n)) for t, n in zip(totals, per_cycle)]
        for slot, (source, k) in enumerate(cycle_schedule(blocks, per_cycle)):
            plan.append({
                "s": source, "k": k, "first": first, "last": last,
                "base": base + slot, "length": sum(blocks),
            })
        base += (last - first) * sum(blocks)
    return plan


def _rows(spark_rows: list[dict], schema: str, df: DataFrame) -> DataFrame:
    """A small table from plain values, planned without any Python on executors."""
    parsed = F.from_json(F.lit(json.dumps(spark_rows)), f"array<struct<{schema}>>")
    return df.sparkSession.range(1, numPartitions=1).select(F.inline(parsed))


def with_mix_position(
    docs: DataFrame,
    id: str = "doc_id",
    source: str = "source",
    weights: dict[str | None, float] | None = None,
    block_rows: int = BLOCK_ROWS,
    position: str = "mix_position",
) -> DataFrame:
    """``docs`` with the place of every document in the mixture.

    Places grow along the mixture; a few numbers are left out where a source's
    last block is short.  Without ``weights``, a source weighs as the square root
    of its number of documents, which lifts small sources.  Sources missing in
    ``weights`` are refused.
    """
    key = F.xxhash64(F.lit("mix"), docs[id].cast("string"))
    part = F.shiftrightunsigned(key, 52).cast("int")
    counts = docs.groupBy(docs[source].alias("source"), part.alias("part")).agg(F.count("*").alias("n"))
    sizes = counts.groupBy("source").agg(F.sum("n").alias("n")).orderBy("source").collect()
    names = [r.source for r in sizes]
    if weights is not None and (missing := [n for n in names if weights.get(n, 0) <= 0]):
        raise ValueError(f"no weight for sources {missing}")
    if not names:
        return docs.withColumn(position, F.lit(None).cast("long"))
    per_cycle = slots_per_cycle(
        [weights[r.source] if weights else r.n**0.5 for r in sizes], max(SLOTS, 4 * len(names))
    )
    plan = mixing_plan([-(-r.n // block_rows) for r in sizes], per_cycle)
    slots = _rows(plan, "s int, k int, first long, last long, base long, length long", docs)
    known = _rows(
        [{"source": n, "s": i, "m": m} for i, (n, m) in enumerate(zip(names, per_cycle))],
        "source string, s int, m int", docs,
    )
    phases = sorted({(r["first"], r["last"]) for r in plan})
    # How many rows of the source lie in earlier parts of its hash order.
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))).select(
        F.col("source").alias("__source"), F.col("part").alias("__part"), F.col("start").alias("__start")
    )
    within = Window.partitionBy(docs[source], "__own_part").orderBy("__key", docs[id])
    numbered = (
        docs.withColumns({"__key": key, "__own_part": part})
        .withColumn("__nth", F.row_number().over(within) - 1)
        .join(starts, F.col(source).eqNullSafe(F.col("__source")) & F.expr("__own_part = __part"))
        .withColumn("__nth", F.col("__nth") + F.col("__start"))
    )
    slots = slots.select(*[F.col(c).alias(f"__{c}") for c in slots.columns])
    known = known.select(*[F.col(c).alias(f"__of_{c}") for c in known.columns])
    block: Column = F.floor(F.col("__nth") / block_rows)
    placed = (
        numbered.join(F.broadcast(known), F.col(source).eqNullSafe(F.col("__of_source")))
        .withColumn("__cycle", F.floor(block / F.col("__of_m")))
        .withColumn("__in_cycle", (block % F.col("__of_m")).cast("int"))
        .withColumn("__phase", _phase(phases, F.col("__cycle")))
        .join(F.broadcast(slots), F.expr("__s = __of_s and __k = __in_cycle and __first = __phase"))
    )
    place = (
        (F.col("__base") + (F.col("__cycle") - F.col("__first")) * F.col("__length")) * block_rows
        + F.col("__nth") % block_rows
    )
    kept = [F.col(f"`{c}`") for c in docs.columns if c != position]
    return placed.select(*kept, place.cast("long").alias(position))


def _phase(phases: list[tuple[int, int]], cycle: Column) -> Column:
    """First cycle of the phase that a cycle belongs to."""
    out = F.lit(phases[0][0])
    for first, _ in phases[1:]:
        out = F.when(cycle >= first, F.lit(first)).otherwise(out)
    return out.cast("long")
