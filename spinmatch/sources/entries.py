"""Reading the tab-separated entries of an output folder.

A study has an entry per person, so Spark's own source would spend most of its time on
listing and opening them.  Here the driver lists only the entries; tasks find their part
files, are dealt these one by one, and parse them with Arrow.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv as pacsv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from .._shipping import ship_by_value
from .files import children, glob_pattern, open_fs, qualified

ship_by_value(__name__)

NULL_CELL = "NA"
#: Entries that one task reads, beyond two tasks per core.
TASK_ENTRIES = 1_000
#: Most bytes parsed at once, which a row must fit in, and rows passed on together.
BLOCK_BYTES, BATCH_ROWS = 64 << 20, 10_000
#: Types that Arrow parses; cells of any other are read as text.
ARROW_TYPES = {LongType(): pa.int64(), IntegerType(): pa.int32(), DoubleType(): pa.float64(), BooleanType(): pa.bool_()}


def list_entries(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """(path, name) of the entries at ``paths``, whose last parts may hold '*', '?' and escaped characters."""
    found = []
    for path in [paths] if isinstance(paths, str) else paths:
        parent, _, name = path.rstrip("/").rpartition("/")
        uri = qualified(spark, parent)
        fs, folder = open_fs(uri)
        wanted, prefix = re.compile(glob_pattern(name), re.DOTALL), uri[: uri.index(folder)]
        found += [(f"{prefix}{e.path}", e.base_name) for e in children(fs, folder) if wanted.fullmatch(e.base_name)]
    if not found:
        raise FileNotFoundError(f"no entry at {paths}")
    return spark.createDataFrame(pa.table(dict(zip(("path", "name"), map(pa.array, zip(*found))))))


def _list_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The files of each entry, which is a file itself or a folder of them."""
    for batch in batches:
        paths, names = [], []
        for uri, name in zip(batch["path"].to_pylist(), batch["name"].to_pylist()):
            fs, path = open_fs(uri)
            entry = fs.get_file_info(path)
            for part in [entry] if entry.is_file else children(fs, path):
                if part is entry or part.is_file and part.base_name[0] not in "._":
                    paths.append(uri[: uri.index(path)] + part.path)
                    names.append(name)
        yield pa.record_batch({"path": pa.array(paths, "string"), "name": pa.array(names, "string")})


def _map_parts(entries: DataFrame, read, schema: StructType) -> DataFrame:
    tasks = max(2 * entries.sparkSession.sparkContext.defaultParallelism, entries.count() // TASK_ENTRIES)
    parts = entries.select("path", "name").repartition(tasks).mapInArrow(_list_parts, "path string, name string")
    return parts.repartition(tasks).mapInArrow(read, schema)


def _open_rows(uri: str) -> tuple[str, io.BufferedReader]:
    """The header of a part file, and the file from the first row on."""
    fs, path = open_fs(uri)
    rows = io.BufferedReader(fs.open_input_stream(path), 1 << 16)
    header = rows.readline()
    while header.count(b'"') % 2 and rows.peek(1):
        header += rows.readline()
    return header.decode("utf-8", "replace").rstrip("\r\n"), rows


def _split(line: str) -> list[str]:
    """The cells of one row."""
    return next(csv.reader(io.StringIO(line, newline=""), delimiter="\t"), [""])


def _tables(uri: str, columns: pa.Schema, strict: bool) -> Iterator[pa.Table]:
    """The rows of a part file.

    A row with too few or too many cells is an error if ``strict``; otherwise missing
    cells are null and those beyond the columns are left out.
    """
    odd: list[str] = []

    def keep(row: pacsv.InvalidRow) -> str:
        odd.append(row.text)
        return "skip"

    header, rows = _open_rows(uri)
    with rows:
        if not rows.peek(1):
            return
        names = columns.names
        if not strict:
            # Most rows have as many cells as their header, which may not be that of the columns.
            width = len(_split(header))
            names = [*names[:width], *(f"\0{i}" for i in range(len(names), width))]
        read = pacsv.ReadOptions(use_threads=False, block_size=BLOCK_BYTES, column_names=names)
        parse = pacsv.ParseOptions(delimiter="\t", newlines_in_values=True, invalid_row_handler=None if strict else keep)
        convert = pacsv.ConvertOptions(
            column_types=columns, null_values=[NULL_CELL, ""], strings_can_be_null=True, check_utf8=False,
            include_columns=columns.names, include_missing_columns=True,
        )
        for batch in pacsv.open_csv(rows, read, parse, convert):
            yield pa.table(batch)
    if odd:
        padded = [[None if c in (NULL_CELL, "") else c for c in _split(text)] + [None] * len(columns) for text in odd]
        yield pa.table([pa.array([row[i] for row in padded], f.type) for i, f in enumerate(columns)], schema=columns)


def read_cells(entries: DataFrame, schema: StructType, name: str | None = None, strict: bool = True) -> DataFrame:
    """Every row of the entries, by position as the columns of ``schema``; 'NA' and empty cells are null.

    With ``name`` that column is added and holds the name of the row's entry.  For rows
    with another number of cells see ``_tables``.
    """
    columns = pa.schema([(f.name, ARROW_TYPES.get(f.dataType, pa.string())) for f in schema])
    read_as = StructType([f if f.dataType in ARROW_TYPES else StructField(f.name, StringType()) for f in schema])
    if name:
        read_as = read_as.add(name, StringType())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_rows = [], 0
        for batch in batches:
            for uri, entry in zip(batch["path"].to_pylist(), batch["name"].to_pylist()):
                for table in _tables(uri, columns, strict):
                    held.append(table.append_column(name, pa.repeat(entry, len(table))) if name else table)
                    n_rows += len(table)
                    if n_rows >= BATCH_ROWS:
                        yield from pa.concat_tables(held).combine_chunks().to_batches(BATCH_ROWS)
                        held, n_rows = [], 0
        if held:
            yield from pa.concat_tables(held).combine_chunks().to_batches(BATCH_ROWS)

    rows = _map_parts(entries, read, read_as)
    others = {f.name: rows[f"`{f.name}`"].cast(f.dataType) for f in schema if f.dataType != read_as[f.name].dataType}
    return rows.withColumns(others) if others else rows


def read_headers(entries: DataFrame) -> DataFrame:
    """(path, name, header) of every part file of the entries."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = []
            for uri in batch["path"].to_pylist():
                header, rows = _open_rows(uri)
                rows.close()
                headers.append(header)
            yield batch.append_column("header", pa.array(headers, "string"))

    return _map_parts(entries, read, "path string, name string, header string")
