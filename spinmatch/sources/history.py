"""Reading an export folder of JSON play-history files.

An export root holds folders (``main/``, ``pooled/``, ...) of files, each a
JSON array of play records.  Files are listed one level deep, without
recursion.  A file's body is read whole, decoded as UTF-8, parsed with a
declared schema and exploded with its array position, so each record keeps
``(source_file, file_pos)`` as its identity and the file's order.

Spark's file sources skip names starting with '_' or '.', but exports may hold
such files (for instance ``_P7_StreamingHistory_music_11.json``), and they take
long to open a small file.  So Spark deals the paths to tasks, which read the
files through Arrow's file systems.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    IntegerType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from .._shipping import ship_by_value
from ..functions.names import HISTORY_SUFFIX, person_id_of
from ..schemas import PERSON, PLAY_RECORD_SCHEMA_WITH_EPISODE
from .files import children, glob_pattern, open_fs, qualified

ship_by_value(__name__)

LISTING_COLUMNS = ["path", "source_file", "folder", "file_name"]
#: Bytes of export files that one task reads, and those it passes on at once.
TASK_BYTES, BATCH_BYTES = 64 << 20, 4 << 20


def _listed(
    spark: SparkSession, root: str, folders: list[str] | None = None, name_pattern: str = ".*"
) -> tuple[DataFrame, int]:
    """The files lying directly in folders of the export root whose names match, and their bytes.

    Spark's file sources skip hidden names and empty files, which this listing has.
    """
    uri = qualified(spark, root)
    fs, top = open_fs(uri)
    prefix = uri[: uri.index(top)]
    wanted = re.compile(name_pattern, re.DOTALL)
    names = [f.base_name for f in children(fs, top) if not f.is_file and (folders is None or f.base_name in folders)]
    files = [
        (f"{prefix}{f.path}", f"{folder}/{f.base_name}", folder, f.base_name, f.size)
        for folder in names for f in children(fs, f"{top}/{folder}") if f.is_file and wanted.fullmatch(f.base_name)
    ]
    columns = list(zip(*files)) or [()] * 5
    table = pa.table({c: pa.array(v, "string") for c, v in zip(LISTING_COLUMNS, columns)})
    return spark.createDataFrame(table), sum(columns[4])


def list_export_files(spark: SparkSession, root: str, folders: list[str] | None = None) -> DataFrame:
    """Every file lying directly in a folder of the export root, hidden names included.

    Columns: path (absolute), source_file ('<folder>/<file name>'), folder, file_name.
    """
    return _listed(spark, root, folders)[0]


def list_history_files(spark: SparkSession, root: str, suffix: str = HISTORY_SUFFIX) -> DataFrame:
    """History files as the study reader sees them: names ending in ``suffix``, case-sensitive."""
    files = list_export_files(spark, root)
    return files.filter(F.col("file_name").endswith(suffix))


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bodies of the files at ``path``, a few MB at a time."""
    def batch() -> pa.RecordBatch:
        return pa.record_batch({"source_file": pa.array(sources, "string"), "body": pa.array(bodies, "binary")})

    sources, bodies, size = [], [], 0
    for rows in batches:
        for uri, source in zip(rows["path"].to_pylist(), rows["source_file"].to_pylist()):
            fs, path = open_fs(uri)
            with fs.open_input_stream(path) as stream:
                bodies.append(stream.read())
            sources.append(source)
            size += len(bodies[-1])
            if size >= BATCH_BYTES:
                yield batch()
                sources, bodies, size = [], [], 0
    yield batch()


def glob_escape(text: str) -> str:
    """Escape Hadoop glob metacharacters so ``text`` matches only itself."""
    return "".join("\\" + c if c in "\\[]{}*?^-," else c for c in text)


def read_bodies(
    spark: SparkSession,
    root: str,
    folder: str | None,
    *globs: str,
    choose: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Whole UTF-8 bodies (source_file, body) of the files of ``folder`` matching any of ``globs``.

    Without a folder, those of all folders are read, and without globs all history files.
    ``choose`` may filter the listed files, which have the ``LISTING_COLUMNS``, before they are read.
    Tasks read the files themselves, as Spark's sources spend more time on opening a small
    file than on its records.
    """
    pattern = "|".join(map(glob_pattern, globs or ("*" + HISTORY_SUFFIX,)))
    files, size = _listed(spark, root, None if folder is None else [folder], pattern)
    tasks = max(2 * spark.sparkContext.defaultParallelism, size // TASK_BYTES)
    files = files if choose is None else choose(files)
    read = files.select("path", "source_file").repartition(tasks).mapInArrow(
        _read_files, "source_file string, body binary"
    )
    return read.select("source_file", F.col("body").cast("string").alias("body"))


def _typed(text: Column, kind: DataType) -> Column:
    """The value a JSON scalar's text stands for, null if it fits the type in no way."""
    if isinstance(kind, IntegralType):
        return F.coalesce(text.try_cast(kind), text.try_cast("double").try_cast(kind))
    return text.try_cast(kind)


def with_parsed_bodies(bodies: DataFrame, schema: StructType) -> DataFrame:
    """Add the ``parsed`` records of each body, null unless it is a well-formed JSON array of objects.

    The body is parsed inside an object with a field after it.  So content after
    the array, a second array, a truncated or an empty body all show, and so do
    elements that are no objects.  Scalars are left as text for ``_typed``, so a value of
    another type than declared, such as a length of 1234.5, doesn't spoil its file.
    """
    corrupt = "_malformed"
    text = StructType([StructField(f.name, StringType() if _is_scalar(f) else f.dataType) for f in schema])
    whole = StructType([
        StructField("a", ArrayType(text)), StructField("z", IntegerType()), StructField(corrupt, StringType()),
    ])
    # The outcome has a column of its own, or each use of it would parse the body again.
    read = bodies.withColumn("_whole", F.from_json(
        F.concat(F.lit('{"a":'), F.col("body"), F.lit(',"z":1}')), whole,
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt},
    ))
    outcome = F.col("_whole")
    good = outcome[corrupt].isNull() & (outcome["z"] == 1) & F.forall(outcome["a"], lambda r: r.isNotNull())
    return read.withColumn("parsed", F.when(good, outcome["a"])).drop("_whole")


def _is_scalar(field: StructField) -> bool:
    return isinstance(field.dataType, AtomicType)


def parse_records(
    bodies: DataFrame,
    schema: StructType = PLAY_RECORD_SCHEMA_WITH_EPISODE,
    fail_fast: bool = True,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Explode each body's JSON array into records with their 0-based ``file_pos``.

    With ``fail_fast`` a malformed body fails the whole job; otherwise it gives no rows.
    ``carry`` names further columns of the bodies that their records keep.
    """
    bad = F.raise_error(F.concat(F.lit("MALFORMED_RECORD in "), F.col("source_file"))) if fail_fast else F.lit(None)
    parsed = with_parsed_bodies(bodies, schema)
    records = F.when(F.col("parsed").isNotNull(), F.col("parsed")).otherwise(bad.cast(parsed.schema["parsed"].dataType))
    return parsed.select("source_file", *carry, F.posexplode(records).alias("file_pos", "r")).select(
        "source_file", *carry, F.col("file_pos").cast("int"),
        *[(_typed(F.col("r")[f.name], f.dataType) if _is_scalar(f) else F.col("r")[f.name]).alias(f.name) for f in schema],
    )


def read_history(
    spark: SparkSession,
    root: str,
    folder: str,
    schema: StructType = PLAY_RECORD_SCHEMA_WITH_EPISODE,
    person: str | None = None,
    person_of: Callable[[Column], Column] | None = None,
    unfinished: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Every record of every history file of ``folder``, with a declared schema.

    Columns: source_file, file_name, file_pos, then the schema's fields.  With
    ``person`` only files whose person id equals it exactly are read, so 'P1'
    never reads the files of 'P10'.  A malformed file fails the whole read.

    With ``person_of``, which gives the person id of a file name, personID is added and
    files without an id are not read.  ``unfinished`` may then filter the files by personID.
    """
    def choose(files: DataFrame) -> DataFrame:
        named = files.withColumn(PERSON, person_of(F.col("file_name"))).filter(F.col(PERSON).isNotNull())
        return named if unfinished is None else unfinished(named)

    glob = "*" + HISTORY_SUFFIX if person is None else glob_escape(person) + "_*" + HISTORY_SUFFIX
    bodies = read_bodies(spark, root, folder, glob, choose=choose if person_of else None)
    # What the name tells is worked out once for a file, not for each of its records.
    bodies = bodies.withColumn("file_name", F.substring_index("source_file", "/", -1))
    if person is not None:
        bodies = bodies.filter(person_id_of(F.col("file_name")) == F.lit(person))
    tags = [PERSON] if person_of else []
    if person_of:
        bodies = bodies.withColumn(PERSON, person_of(F.col("file_name")))
    records = parse_records(bodies, schema, carry=("file_name", *tags))
    out = records.select("source_file", "file_name", "file_pos", *[f.name for f in schema.fields], *tags)
    if person is not None:
        out = out.withColumn(PERSON, F.lit(person))
    return out


def validate_export_files(spark: SparkSession, root: str, suffix: str = HISTORY_SUFFIX) -> DataFrame:
    """Status of every file under the export root, without failing on bad files.

    status is the first that applies: 'ignored_extension' (name not ending in
    ``suffix``), 'malformed' (not a JSON array of objects), 'empty', 'ok'.
    n_records is the array length, null when malformed or ignored.
    """
    files = list_export_files(spark, root)
    bodies = read_bodies(spark, root, None, "*" + suffix)
    checked = with_parsed_bodies(bodies, PLAY_RECORD_SCHEMA_WITH_EPISODE).select(
        "source_file", F.when(F.col("parsed").isNotNull(), F.size("parsed").cast("bigint")).alias("n_records")
    )
    status = (
        F.when(~F.col("file_name").endswith(suffix), F.lit("ignored_extension"))
        .when(F.col("n_records").isNull(), F.lit("malformed"))
        .when(F.col("n_records") == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    return files.join(checked, "source_file", "left").select(
        "source_file",
        status.alias("status"),
        "n_records",
        person_id_of(F.col("file_name"), suffix).alias("person_id"),
    )
