"""Nearest neighbours by inner product along shifted space-filling curves.

Vectors are projected to a few dimensions, and several Hilbert curves, each with
its own rotation and shift, put them in order.  Spark range-partitions the rows
by curve and key.  Along every curve a query meets the rows in its own and the
preceding block, and the best of all curves are merged.  That gives every query
a score that its neighbours reach at least.

Vectors without much structure have neighbours far away on any curve.  So the
rows are also grouped by their key on the first curve, and a query visits exactly
those other groups whose bounds allow a better score.  Nothing is missed; the
more structure the vectors have, the fewer groups are visited.

Defined results: vectors that are null, zero, hold a null or non-finite
component or don't have the usual number of components take no part.  Ties go to
the smaller id.  Ids are taken to be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from ..session import checkpoint_dir

ship_by_value(__name__)

CURVES = 4
PROJECTED = 8
BITS = 7
BLOCK_ROWS = 2048
GROUP_ROWS = 4096
FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of every cell, a row of whole numbers below 2**bits, on the Hilbert curve.

    From the highest bit down, each coordinate's bit reflects or swaps the lower
    bits of the first one; a Gray code of the result, bit by bit, is the place.
    """
    x = cells.T.astype(np.uint64).copy()
    one = np.uint64(1)
    for b in range(bits - 1, 0, -1):
        lower = np.uint64((1 << b) - 1)
        for row in x:
            set_bit = (row >> np.uint64(b)) & one == 1
            swap = np.where(set_bit, 0, (x[0] ^ row) & lower).astype(np.uint64)
            x[0] ^= np.where(set_bit, lower, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.uint64)
    for b in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint64(b)) & one == 1, np.uint64((1 << b) - 1), np.uint64(0))
    x ^= turn
    keys = np.zeros(x.shape[1], np.uint64)
    for b in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << one | (row >> np.uint64(b)) & one
    return keys


def rotations(size: int) -> list[np.ndarray]:
    """For every curve, orthonormal directions to project on."""
    rng = np.random.default_rng(7)
    return [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :PROJECTED] for _ in range(CURVES)]


def matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), -1)


def best(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, least: np.ndarray | None = None
) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
    """The k best rows of every query, not itself; ``least`` are scores to reach.

    A matrix product preselects; the scores are then summed pair by pair, so that
    equal vectors get equal scores.
    """
    out: tuple[list, list, list] = ([], [], [])
    rough = queries @ rows.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    slack = 1e-9 * np.maximum(1, np.abs(rough).max(1, initial=0, where=np.isfinite(rough)))
    if rough.shape[1] > k:
        kth = -np.partition(-rough, k - 1, axis=1)[:, k - 1]
        least = kth if least is None else np.maximum(kth, least)
    for i, scores in enumerate(rough):
        reached = scores >= (-np.inf if least is None else least[i] - slack[i])
        at = np.flatnonzero(reached & (ids != query_ids[i]))
        exact = (rows[at] * queries[i]).sum(1)
        top = np.lexsort((ids[at], -exact))[:k]
        for column, value in zip(out, (np.full(top.size, query_ids[i]), ids[at][top], exact[top])):
            column.append(value)
    return out


def _found(columns: tuple[list, list, list]) -> pa.RecordBatch:
    types = (np.int64, np.int64, np.float64)
    arrays = [pa.array(np.concatenate(c) if c else np.zeros(0, t)) for c, t in zip(columns, types)]
    return pa.RecordBatch.from_arrays(arrays, names=["query_id", "vec_id", "score"])


def usable_vectors(vectors: DataFrame, id: str, vector: str, is_query: Column) -> DataFrame:
    """``(id, v, query)`` of the vectors that take part."""
    v = F.col(vector).cast("array<double>")
    good = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(id).cast("long").alias("id"), v.alias("v"), is_query.alias("query")).filter(
        F.col("id").isNotNull() & good & F.exists(v, lambda x: x != 0)
    )
    usual = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("c")).orderBy(F.desc("c"), "n").first()
    return rows.filter(F.size("v") == (usual.n if usual else 0))


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's k rows with the largest inner product."""
    checkpoint_dir(vectors.sparkSession)
    rows = usable_vectors(vectors, id, vector, is_query)
    first = rows.agg(F.max(F.size("v")).alias("n")).first()
    if first.n is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    turns = rotations(first.n)
    shifts = np.random.default_rng(8).uniform(0, 0.25, (CURVES, PROJECTED))

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v = matrix(batch.column(1))
            for c, (turn, shift) in enumerate(zip(turns, shifts)):
                z = v @ turn[:, : min(PROJECTED, v.shape[1])]
                spread = 0.5 + np.arctan(4 * z / np.maximum(np.linalg.norm(v, axis=1)[:, None], 1e-300)) / np.pi
                cells = ((spread * 0.75 + shift[: z.shape[1]]) * ((1 << BITS) - 1)).astype(np.int64)
                keys = hilbert_keys(cells, BITS).view(np.int64)
                rest = np.sqrt(np.maximum(0, (v**2).sum(1) - (z**2).sum(1)))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0), batch.column(1), batch.column(2), pa.array(np.full(len(v), c, np.int32)),
                    pa.array(keys), pa.array(list(z), pa.list_(pa.float64())), pa.array(rest),
                ], names=["id", "v", "query", "curve", "key", "z", "rest"])

    schema = "id long, v array<double>, query boolean, curve int, key long, z array<double>, rest double"
    keyed = rows.mapInArrow(order, schema)

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries meet their own block of the sorted rows and the one before, in both directions."""
        past: tuple | None = None
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(begin, BLOCK_ROWS)
                ids, v = part.column(0).to_numpy(), matrix(part.column(1))
                asks = part.column(2).to_numpy(zero_copy_only=False).astype(bool)
                yield _found(best(v[asks], ids[asks], v, ids, k))
                if past is not None:
                    yield _found(best(v[asks], ids[asks], past[1], past[0], k))
                    yield _found(best(past[1][past[2]], past[0][past[2]], v, ids, k))
                past = ids, v, asks

    near = (
        keyed.repartitionByRange("curve", "key").sortWithinPartitions("curve", "key")
        .select("id", "v", "query").mapInArrow(neighbours, FOUND)
    )
    near = top_k(near.distinct(), k).checkpoint()
    reached = near.groupBy("query_id").agg(F.min("score").alias("least"), F.count("*").alias("n")).select(
        "query_id", F.when(F.col("n") >= k, F.col("least")).otherwise(float("-inf")).alias("least")
    )
    rest = _completed(keyed.filter("curve = 0"), reached, k, min(PROJECTED, first.n))
    found = top_k(near.select("query_id", "vec_id", "score").union(rest).distinct(), k)
    return found.select("query_id", "rank", "vec_id", "score")


def top_k(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _completed(ordered: DataFrame, reached: DataFrame, k: int, width: int) -> DataFrame:
    """Rows of all groups that may hold a score better than a query has reached."""
    parts = max(1, ordered.count() // GROUP_ROWS)
    cuts = ordered.select(
        F.percentile_approx("key", [i / parts for i in range(1, parts)] or [0.5]).alias("c")
    ).first().c
    cuts = F.from_json(F.lit(str(sorted(set(cuts)))), "array<long>")
    group = F.size(F.filter(cuts, lambda c: c <= F.col("key")))
    grouped = ordered.withColumn("group", group)
    bounds = grouped.groupBy("group").agg(
        F.array(*[F.min(F.col("z")[i]) for i in range(width)]).alias("low"),
        F.array(*[F.max(F.col("z")[i]) for i in range(width)]).alias("high"), F.max("rest").alias("far"),
        # Equal keys can't be cut apart, so a large group is dealt out by id.
        F.ceil(F.count("*") / (2 * GROUP_ROWS)).cast("int").alias("parts"),
    )
    queries = grouped.filter("query").select("id", "v", "z", "rest").join(reached, F.col("id") == F.col("query_id"), "left")
    # Along each projected direction the better end of the group's range counts,
    # and the remaining parts are at best parallel.
    most = F.expr(
        "aggregate(zip_with(z, arrays_zip(low, high), (q, b) -> greatest(q * b.low, q * b.high)),"
        " rest * far, (a, x) -> a + x)"
    )
    least = F.coalesce(F.col("least"), F.lit(float("-inf")))
    visits = queries.join(bounds, most >= least - F.abs(least) * 1e-9 - 1e-12).select(
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "group",
        F.lit(True).alias("query"), "id", "v", least.alias("least"),
    )
    members = grouped.join(bounds.select("group", "parts"), "group").select(
        F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"), "group",
        F.lit(False).alias("query"), "id", "v", F.lit(0.0).alias("least"),
    )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of each group the members come first; its queries then pass by in blocks."""
        here, ids, v = None, [], []
        for batch in batches:
            groups, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            all_ids, all_v, least = batch.column(2).to_numpy(), matrix(batch.column(3)), batch.column(4).to_numpy()
            borders = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]) | (asks[1:] != asks[:-1]), True])
            for b, e in zip(borders, borders[1:]):
                if groups[b] != here:
                    here, ids, v = groups[b], [], []
                if not asks[b]:
                    ids.append(all_ids[b:e])
                    v.append(all_v[b:e])
                    continue
                ids, v = [np.concatenate(ids)], [np.concatenate(v)]
                for at in range(b, e, BLOCK_ROWS):
                    q = slice(at, min(e, at + BLOCK_ROWS))
                    yield _found(best(all_v[q], all_ids[q], v[0], ids[0], k, least[q]))

    return (
        members.union(visits).repartition("group", "part").sortWithinPartitions("group", "part", "query")
        .select(F.expr("group * 1000000L + part").alias("group"), "query", "id", "v", "least")
        .mapInArrow(visit, FOUND)
    )
