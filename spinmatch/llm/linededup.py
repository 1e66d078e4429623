"""Delete runs of lines that occurred before.

Lines are hashed, and winnowing chooses a fingerprint from every run of
``run_lines`` lines.  Positions are joined on fingerprints that occur more than
once.  From there matches are extended both ways: every run that holds a shared
fingerprint is compared with the first run of the same lines, and all later ones
are deleted.  Runs overlap, so a longer repeated passage goes as a whole.
Fewer lines are a run too if they hold ``run_words`` words; these are rare enough
for each to be its own fingerprint.

A line counts without white space at its ends, and empty lines alone are no run.
First means the smallest id, then the earliest line.  Defined results: documents
without any run and null texts are returned unchanged; a document all
of whose lines are repeated keeps its row with an empty text; documents without an
id come last; rows with the same id and text are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from ..session import checkpoint_dir
from .winnowing import gram_hashes, window_minima

ship_by_value(__name__)

FINGERPRINTS = "row long, id long, print long, size int, at array<int>, runs array<long>"


def fingerprints(lines: list[str], run_lines: int, run_words: int) -> Iterator[tuple[int, int, list[int], list[int]]]:
    """Each fingerprint with the number of lines, the starts and the hashes of the runs it was chosen for."""
    lines = [line.strip() for line in lines]
    hashes = np.array([xxhash.xxh3_64_intdigest(line) for line in lines], np.uint64)
    chosen = window_minima(hashes, run_lines)
    runs = gram_hashes(hashes, run_lines).view(np.int64)
    borders = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]]) if chosen.size else []
    for begin, end in zip(borders, [*borders[1:], chosen.size]):
        starts = [at for at in range(begin, end) if any(lines[at : at + run_lines])]
        if starts:
            yield int(hashes[chosen[begin]].view(np.int64)), run_lines, starts, runs[starts].tolist()
    words = np.array([len(line.split()) for line in lines], np.int64)
    before = np.r_[0, np.cumsum(words)]
    for size in range(1, min(run_lines, len(lines) + 1)):
        runs = gram_hashes(hashes, size).view(np.int64)
        for at in np.flatnonzero(before[size:] - before[:-size] >= run_words).tolist():
            # An empty line at an end adds nothing to the shorter run beside it.
            if lines[at] and lines[at + size - 1]:
                yield int(runs[at]), size, [at], [int(runs[at])]


def repeated_runs(
    docs: DataFrame, id: str = "doc_id", text: str = "text", run_lines: int = 3, run_words: int = 50
) -> DataFrame:
    """``(row, id, gone)``: first line and number of lines of the runs to delete from each document.

    ``row`` identifies the document by a hash of its id and text.
    """
    checkpoint_dir(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, ...] = ([], [], [], [], [], [])
            for row, doc, body in zip(*(c.to_pylist() for c in batch.columns)):
                for found in fingerprints((body or "").split("\n"), run_lines, run_words):
                    for column, value in zip(out, (row, doc, *found)):
                        column.append(value)
            types = [pa.int64()] * 3 + [pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, types)], names=["row", "id", "print", "size", "at", "runs"]
            )

    prints = docs.select(*_identity(docs, id, text), docs[text].alias("text")).mapInArrow(run, FINGERPRINTS).checkpoint()
    # Grouped tables are joined on a number made from their key.  On the key itself they would
    # stay as grouping dealt them, and Spark only splits hot keys where both sides are dealt anew.
    shared = (
        prints.groupBy("print").agg(F.count("*").alias("n")).filter("n > 1")
        .select(F.expr("print ^ 1").alias("shared"))
    )
    runs = prints.join(shared, F.expr("print ^ 1 = shared")).select(
        "row", "id", "size", F.explode(F.arrays_zip("at", "runs")).alias("r")
    ).select("row", "id", "size", F.col("r.at").alias("at"), F.col("r.runs").alias("run"))
    first = (
        runs.groupBy("run").agg(F.min(F.struct("id", "row", "at")).alias("first"), F.count("*").alias("n"))
        .filter("n > 1").select(F.expr("run ^ 1").alias("same"), "first")
    )
    return (
        runs.join(first, F.expr("run ^ 1 = same")).filter(F.struct("id", "row", "at") != F.col("first"))
        .groupBy("row", "id").agg(F.collect_set(F.struct("at", "size")).alias("gone"))
    )


def _identity(docs: DataFrame, id: str, text: str) -> list:
    place = F.coalesce(docs[id].cast("long"), F.lit(2**63 - 1))
    return [F.xxhash64(docs[id], docs[text]).alias("row"), place.alias("id")]


def without_repeated_runs(
    docs: DataFrame, id: str = "doc_id", text: str = "text", run_lines: int = 3, run_words: int = 50
) -> DataFrame:
    """``docs`` with later repeated runs deleted from their texts; all rows and columns stay."""

    @F.arrow_udf("string")
    def kept(texts: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for body, repeated in zip(texts.to_pylist(), runs.to_pylist()):
            if body is None or repeated is None:
                out.append(None)
                continue
            gone = {run["at"] + i for run in repeated for i in range(run["size"])}
            out.append("\n".join(x for i, x in enumerate(body.split("\n")) if i not in gone))
        return pa.array(out, pa.string())

    row, place = _identity(docs, id, text)
    gone = repeated_runs(docs, id, text, run_lines, run_words).select(
        F.col("row").alias("__row"), F.col("id").alias("__id"), F.col("gone").alias("__gone")
    )
    joined = docs.withColumns({"__own_row": row, "__own_id": place}).join(
        gone, F.expr("__own_row = __row and __own_id = __id"), "left"
    )
    touched = F.when(F.col("__gone").isNotNull(), F.col(text))
    new = F.coalesce(kept(touched, F.col("__gone")), F.col(text))
    return joined.select(*[new.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])
