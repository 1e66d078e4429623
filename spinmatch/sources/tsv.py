"""Tab-separated output of enriched plays, and reading it back.

Cells: every null is written as ``NA``; integers stay integers; a genres list
is written as a list literal such as ``['a', 'b']`` (quotes and backslashes
inside items are escaped with a backslash).  Values holding tabs, quotes or
line breaks are quoted, so they survive a round trip.

Per-person output is one entry ``<personID>_hydrated.tsv`` per person.  An
entry is a folder of part files, each starting with the header, so a person
with a very large history is written by many tasks in parallel.  Spark renders
the rows, and its tasks write them straight to the people's files, as most people
have few rows and Spark's own writer takes long to open a file.  Entries are
first written to a staging folder of this run, then
committed one person at a time by renaming the person's folder into place.  A
rename is atomic, so an entry that exists is always complete: a stopped run
leaves only whole entries, and a restart writes the rest.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor, as_completed
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from .._shipping import ship_by_value
from ..operators.skew import SPLIT_ROWS, hot_keys
from ..schemas import PERSON
from ..session import shuffles_freed
from .entries import NULL_CELL, list_entries, read_cells
from .files import children, exists, open_fs, qualified

log = logging.getLogger("spinmatch.tsv")

ship_by_value(__name__)

ENTRY_SUFFIX = "_hydrated.tsv"
POOLED_ENTRY = "hydrated.tsv"
STAGED_PERSON = "_entry_person"
# Entry of rows without a person.
NO_PERSON = "__HIVE_DEFAULT_PARTITION__"
# Staging folder of part files that are still being written.
UNFINISHED = "_unfinished"
# Entries committed at once; each commit is a rename on the file system.
COMMIT_THREADS = 16

TSV_WRITE_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": NULL_CELL,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}

#: For reading an entry with Spark's own source.
TSV_READ_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "nullValue": NULL_CELL,
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}

def list_literal(values: Column) -> Column:
    """Render an array of strings as ['a', 'b']; null stays null, empty is '[]'."""
    def quoted(x):
        escaped = F.replace(F.replace(x, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'"))
        return F.concat(F.lit("'"), escaped, F.lit("'"))

    return F.concat(F.lit("["), F.array_join(F.transform(values, quoted), ", "), F.lit("]"))


def parse_list_literal(cell: Column) -> Column:
    """Inverse of ``list_literal``."""
    items = F.regexp_extract_all(cell, F.lit(r"'((?:[^'\\]|\\.)*)'"), F.lit(1))
    return F.when(cell.isNotNull(), F.transform(items, lambda x: F.regexp_replace(x, r"\\(.)", "$1")))


def render_cells(df: DataFrame) -> DataFrame:
    """Turn array columns into list literals; every other column is written as it is."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, ArrayType):
            cols.append(list_literal(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def cell_text(c: Column, is_list: bool = False) -> Column:
    """The text of one output cell: 'NA' for null, list literal for lists, decimal for numbers."""
    text = list_literal(c) if is_list else c.cast("string")
    return F.coalesce(text, F.lit(NULL_CELL))


def _line(columns: list[str]) -> Column:
    """A row of rendered cells as the line that ``_writer`` writes."""
    return F.to_csv(F.struct(*[F.col(f"`{c}`") for c in columns]), TSV_WRITE_OPTIONS).alias("line")


def _writer(df: DataFrame):
    return render_cells(df).write.options(**TSV_WRITE_OPTIONS)


def write_entry(df: DataFrame, path: str) -> None:
    """Write one output entry (a pooled history or one person), replacing it if present."""
    _writer(df).mode("overwrite").csv(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def _part_writer(folder: str, header: str):
    """Write each person's lines, which come together and end in line breaks, to a part file in their folder.

    A part file is moved into its place when it is whole, and a repeated task replaces it.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_fs(folder)
        part = f"part-{TaskContext.get().partitionId():05d}.csv"
        unfinished = f"{root}/{UNFINISHED}/{uuid.uuid4().hex}"
        person, out = None, None

        def close() -> None:
            if out is not None:
                out.close()
                fs.create_dir(f"{root}/{quote(person, safe='')}")
                fs.move(unfinished, f"{root}/{quote(person, safe='')}/{part}")

        for batch in batches:
            if not len(batch):
                continue
            # One text for each run of rows of the same person.
            runs = pc.run_end_encode(batch.column(0))
            bounds = pa.concat_arrays([pa.array([0], runs.run_ends.type), runs.run_ends])
            texts = pc.binary_join(pa.ListArray.from_arrays(bounds, batch.column(1)), "")
            for key, text in zip(runs.values.to_pylist(), texts):
                if key != person:
                    close()
                    person, out = key, fs.open_output_stream(unfinished)
                    out.write(f"{header}\n".encode())
                out.write(text.as_buffer())
        close()
        yield from ()

    return write


def stage_per_person(
    df: DataFrame,
    folder: str,
    order: list[str] | None = None,
    columns: list[str] | None = None,
    person_counts: DataFrame | None = None,
    split_rows: int = SPLIT_ROWS,
) -> None:
    """Write one folder per person of ``df`` into the new ``folder``; ``staged_entries`` lists them.

    Rows go to tasks by person, so a person's entry is usually one part file.
    A person with more than ``split_rows`` rows (by ``person_counts`` of
    (personID, n_plays); computed from ``df`` when not given) is split by a
    salt from the first ``order`` column, about one task per ``split_rows``
    rows.  The list of such people is broadcast; it has less than one entry per
    ``split_rows`` rows of the whole table.  Within each task rows are sorted by
    ``order``, so a file's records stay together and in order.
    """
    order = order or []
    columns = columns or df.columns
    if person_counts is None:
        person_counts = df.groupBy(PERSON).agg(F.count(F.lit(1)).alias("n_plays"))
    hot = F.broadcast(
        hot_keys(person_counts, [PERSON], "n_plays", hot_share=0, split_rows=split_rows)
        .withColumnRenamed(PERSON, "_hot_person")
    )
    spread = F.xxhash64(*[F.col(c) for c in order[:1]]) if order else F.rand(seed=7)
    salt = F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(F.pmod(spread, F.col("_splits")))
    places = {f"_place_{i}": F.col(c) for i, c in enumerate(order)}
    staged = df.join(hot, F.col(PERSON) == F.col("_hot_person"), "left").withColumns({
        STAGED_PERSON: F.coalesce(F.nullif(F.col(PERSON), F.lit("")), F.lit(NO_PERSON)), "_salt": salt, **places,
    })
    # Rows are shuffled as the lines to write, which are smaller than their cells.
    lines = (
        render_cells(staged.select(*columns, STAGED_PERSON, "_salt", *places))
        .select(STAGED_PERSON, "_salt", *places, F.concat(_line(columns), F.lit("\n")).alias("line"))
        .repartition(F.col(STAGED_PERSON), F.col("_salt"))
        .sortWithinPartitions(STAGED_PERSON, *places)
        .select(STAGED_PERSON, "line")
    )
    spark = df.sparkSession
    names = spark.createDataFrame([tuple(columns)], StructType([StructField(c, StringType()) for c in columns]))
    header = names.select(_line(columns)).first()[0]
    uri = qualified(spark, folder)
    fs, root = open_fs(uri)
    if exists(fs, root):
        raise FileExistsError(f"{folder} already exists")
    fs.create_dir(f"{root}/{UNFINISHED}")
    with shuffles_freed(spark):
        lines.mapInArrow(_part_writer(uri, header), "person string").count()


def staged_entries(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(person, path) of every entry in a folder of staged ones."""
    fs, root = open_fs(qualified(spark, folder))
    return [(unquote(entry.base_name), entry.path) for entry in children(fs, root) if entry.base_name != UNFINISHED]


def write_per_person(
    df: DataFrame,
    out_dir: str,
    order: list[str] | None = None,
    columns: list[str] | None = None,
    on_commit: Callable[[str], None] | None = None,
    person_counts: DataFrame | None = None,
    split_rows: int = SPLIT_ROWS,
    replace: bool = False,
) -> list[str]:
    """Write one entry per person of ``df`` into ``out_dir`` and return the people committed.

    See ``stage_per_person`` for how rows are dealt to tasks.  ``columns`` are the
    columns written (all by default); ``order`` columns need not be among them.
    Only the people written by this call are touched.  An entry that already
    exists is left as it is; with ``replace`` the new one takes its place, and the old
    one is moved to a folder ``_replaced-<id>`` beside the entries.  ``on_commit`` is
    called after each person's entry is in place.
    """
    spark = df.sparkSession
    staging = f"{out_dir.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    stage_per_person(df, staging, order, columns, person_counts, split_rows)
    fs, out = open_fs(qualified(spark, out_dir))
    replaced = f"{out}/_replaced-{uuid.uuid4().hex}"

    def commit(person: str, staged: str) -> bool:
        # Each move is one metadata operation; several run at once.
        target = f"{out}/{person}{ENTRY_SUFFIX}"
        if exists(fs, target):
            if not replace:
                log.warning("entry for %s already exists; left unchanged", person)
                return False
            fs.create_dir(replaced)
            fs.move(target, f"{replaced}/{person}{ENTRY_SUFFIX}")
        fs.move(staged, target)
        return True

    committed = []
    pool = ThreadPoolExecutor(max_workers=COMMIT_THREADS)
    try:
        futures = {pool.submit(commit, p, src): p for p, src in staged_entries(spark, staging)}
        for done in as_completed(futures):
            if done.result():
                committed.append(futures[done])
                if on_commit is not None:
                    on_commit(futures[done])
    finally:
        # On a stop, renames not yet started are dropped; those in flight finish,
        # so every entry that exists is whole.
        pool.shutdown(wait=True, cancel_futures=True)
        fs.delete_dir(f"{out}/{staging.rpartition('/')[2]}")
    return committed


def read_tsv(spark: SparkSession, paths: str | list[str], schema: StructType) -> DataFrame:
    """Read TSV entries back with a declared schema: NA is null, list literals become lists.

    ``schema`` is the written schema; array columns are read as text and parsed.  The last part
    of a path may be a pattern.
    """
    return typed_rows(list_entries(spark, paths), schema)


def typed_rows(entries: DataFrame, schema: StructType) -> DataFrame:
    """The rows of listed entries as ``read_tsv`` returns them."""
    lists = {f.name for f in schema if isinstance(f.dataType, ArrayType)}
    raw = read_cells(entries, StructType([StructField(f.name, StringType()) if f.name in lists else f for f in schema]))
    return raw.select(*[
        parse_list_literal(F.col(f"`{c}`")).alias(c) if c in lists else F.col(f"`{c}`") for c in schema.names
    ])
