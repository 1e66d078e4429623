"""Running a whole study folder: discover people, skip finished ones, enrich, write.

``enrich_study`` picks the mode before reading anything: a folder whose file
names carry person ids runs per person, any other runs pooled.  In per-person
mode all people form one DataFrame, so the catalogue lookups run once for the
whole study, and one distributed write produces every person's entry.

Resume rule: a person is finished when the output folder holds an entry named
exactly ``<personID>_hydrated.tsv`` (any size).  The listing is taken once,
before writing, and is fixed data from then on.  Entries appear atomically
(see ``sources.tsv``), so a stopped run leaves only complete entries and a
rerun writes each remaining person exactly once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..functions.names import HISTORY_SUFFIX, person_id_of
from ..operators import audit
from ..operators.enrich import enrich_few_plays, enrich_history, enrich_pairs
from ..operators.resolve import distinct_pairs
from ..schemas import PERSON, PLAY_RECORD_SCHEMA_WITH_EPISODE, block_columns
from ..session import checkpoint_dir, checkpointed
from ..sources import history, listing, tsv
from ..sources.entries import list_entries, read_cells, read_headers
from ..sources.files import CHECKSUM, children, open_fs, qualified
from ..tables import Catalog

log = logging.getLogger("spinmatch.study")

# Threads reading the sizes of a listing's entries.
LISTING_THREADS = 16

OUTPUT_LISTING_SCHEMA = StructType(
    [StructField("path", StringType()), StructField("bytes", LongType())]
)


def finished_people(outputs: DataFrame) -> DataFrame:
    """People whose entry '<personID>_hydrated.tsv' exists: (personID, path, bytes)."""
    suffix = tsv.ENTRY_SUFFIX
    person = F.expr(f"substring(path, 1, length(path) - {len(suffix)})")
    return outputs.filter(
        F.col("path").endswith(suffix) & (F.length("path") > len(suffix))
    ).select(person.alias(PERSON), "path", "bytes")


def list_output_folder(spark: SparkSession, out_dir: str, with_bytes: bool = True) -> DataFrame:
    """(path, bytes) of every entry directly in the output folder; none if it is absent.

    Sizes (of all files in it for a folder) cost more and are read only ``with_bytes``;
    the resume rule needs names only.
    """
    fs, root = open_fs(qualified(spark, out_dir))
    entries = list(children(fs, root))

    def size(entry: FileInfo) -> int:
        inside = [entry] if entry.is_file else fs.get_file_info(FileSelector(entry.path, recursive=True))
        return sum(f.size for f in inside if f.is_file and not CHECKSUM.fullmatch(f.base_name))

    sizes = [None] * len(entries)
    if with_bytes:
        with ThreadPoolExecutor(max_workers=LISTING_THREADS) as pool:
            sizes = list(pool.map(size, entries))
    return spark.createDataFrame(pa.table({
        "path": pa.array([e.base_name for e in entries], "string"), "bytes": pa.array(sizes, "int64"),
    }), OUTPUT_LISTING_SCHEMA)


# Finished people broadcast to the anti-join when no more than this many.
MAX_BROADCAST_PEOPLE = 1_000_000


def skip_done_people(plays: DataFrame, outputs: DataFrame) -> DataFrame:
    """Plays of people without a finished entry; plays must carry personID.

    The finished set is broadcast when its size, counted first, is at most
    ``MAX_BROADCAST_PEOPLE``; a larger set joins by shuffle, where adaptive
    execution splits a hot person's partition.
    """
    done = finished_people(outputs).select(PERSON)
    if done.count() <= MAX_BROADCAST_PEOPLE:
        done = F.broadcast(done)
    return plays.join(done, PERSON, "left_anti").select(*plays.columns)


def skipped_people(plays: DataFrame, outputs: DataFrame) -> DataFrame:
    """Finished people who have plays: (personID, path, bytes)."""
    people = plays.select(PERSON).filter(F.col(PERSON).isNotNull()).distinct()
    return finished_people(outputs).join(people, PERSON, "left_semi")


def warn_skipped(skipped: DataFrame) -> None:
    audit.log_each(skipped, "skipping {personID}: output {path} already exists")


def log_match_counts(resolved: DataFrame) -> None:
    audit.log_each(
        audit.match_counts(resolved), "all plays: {found} pairs found, {missing} missing, {errors} errors"
    )


class MalformedExportError(ValueError):
    """An export folder holds files that are not JSON arrays of play records."""

    def __init__(self, folder: str, files: list[str]):
        super().__init__(f"malformed history file(s) in {folder}: {', '.join(files)}")
        self.files = files


def _counts_or_explain(spark: SparkSession, root: str, folder: str, plays: DataFrame) -> DataFrame:
    """Checkpoint (person, pair) counts; on a parse failure, name the malformed files."""
    try:
        return checkpointed(audit.person_pair_counts(plays))
    except Exception as error:
        if "MALFORMED_RECORD" not in str(error):
            raise
        report = history.validate_export_files(spark, root)
        bad = report.filter(
            (F.col("status") == "malformed") & F.col("source_file").startswith(f"{folder}/")
        ).select("source_file")
        names = sorted(r.source_file for r in bad.collect())
        raise MalformedExportError(folder, names) from error


@dataclass
class StudyRun:
    """Outcome of one study run."""

    mode: str
    rows: DataFrame
    written: list[str] = field(default_factory=list)
    skipped: DataFrame | None = None
    n_ignored_files: int = 0
    report: DataFrame | None = None


REPORT_COUNTS = ["n_records", "found", "missing", "errors"]


def people_report(people: DataFrame, skipped: DataFrame, pp: DataFrame, resolved: DataFrame) -> DataFrame:
    """What a run did for each of ``people``: status, records read and name pairs by outcome.

    ``skipped`` lists people finished before, whose counts are null.  People without any record
    are 'empty'.  ``pp`` holds the (person, pair) counts of the others, ``resolved`` their pairs.
    """
    records = pp.groupBy(PERSON).agg(F.sum("n_plays").alias("n_records"))
    counts = records.join(audit.match_summary(pp, None, pp=pp, resolved=resolved), PERSON)
    done = skipped.select(PERSON, F.lit(True).alias("_done")).distinct()
    status = F.when(F.col("_done"), "skipped").when(F.col("n_records").isNull(), "empty").otherwise("written")
    return people.join(done, PERSON, "left").join(counts, PERSON, "left").select(
        PERSON, status.alias("status"),
        *[F.when(F.col("_done").isNull(), F.coalesce(c, F.lit(0).cast("long"))).alias(c) for c in REPORT_COUNTS],
    )


def pooled_report(counts: DataFrame, resolved: DataFrame) -> DataFrame:
    """The same for a run without person ids: one row, personID null."""
    records = F.coalesce(counts.agg(F.sum("n_plays")).scalar(), F.lit(0).cast("long"))
    return audit.match_counts(resolved).select(
        F.lit(None).cast("string").alias(PERSON), F.when(records == 0, "empty").otherwise("written").alias("status"),
        records.alias("n_records"), "found", "missing", "errors",
    )


def study_mode(spark: SparkSession, root: str, folder: str, suffix: str = HISTORY_SUFFIX) -> tuple[str, int]:
    """('per_person' or 'pooled', ignored file count) of an export folder, from its listing only."""
    files = history.list_export_files(spark, root, [folder])
    report = listing.ignored_files(files, suffix).collect()
    if not report:
        return "pooled", 0
    row = report[0]
    return row["mode"], int(row["n_ignored"])


def _study_columns(
    features: bool, artists: bool, per_person: bool, schema: StructType = PLAY_RECORD_SCHEMA_WITH_EPISODE
) -> list[str]:
    cols = schema.names + block_columns(features, artists)
    return cols + ([PERSON] if per_person else [])


def enrich_study(
    spark: SparkSession,
    root: str,
    out_dir: str,
    catalog: Catalog,
    folder: str = "main",
    features: bool = True,
    artists: bool = True,
    on_commit: Callable[[str], None] | None = None,
    log_summary: bool = True,
    schema: StructType = PLAY_RECORD_SCHEMA_WITH_EPISODE,
) -> StudyRun:
    """Enrich a study folder and write its output; see the module docstring.

    Returns the run's mode, the rows written (a lazy DataFrame over the
    unchanged input), the people committed and the skipped ones.  ``schema``
    names the fields of the export records; all of them are carried to the output.
    """
    checkpoint_dir(spark)
    mode, n_ignored = study_mode(spark, root, folder)
    if mode == "pooled":
        plays = history.read_history(spark, root, folder, schema)
        counts = checkpointed(distinct_pairs(plays, with_counts=True))
        pairs = checkpointed(enrich_pairs(counts, catalog, features, artists))
        if log_summary:
            log_match_counts(pairs)
        enriched = enrich_history(plays, catalog, features, artists, pairs=pairs)
        rows = enriched.select(*_study_columns(features, artists, per_person=False, schema=schema))
        tsv.write_entry(
            enriched.repartition("source_file").sortWithinPartitions("source_file", "file_pos")
            .select(rows.columns),
            f"{out_dir.rstrip('/')}/{tsv.POOLED_ENTRY}",
        )
        return StudyRun(mode, rows)

    if n_ignored:
        log.warning("%d history file(s) in %s carry no person id and are ignored", n_ignored, folder)
    plays = history.read_history(spark, root, folder, schema, person_of=person_id_of)
    outputs = list_output_folder(spark, out_dir, with_bytes=False)
    # One pass over the exports gives (person, pair) counts.  The skipped
    # people, the pair and person counts of the remaining work and the summary
    # all come from this small checkpoint instead of re-reading the exports.
    pp_all = _counts_or_explain(spark, root, folder, plays)
    skipped = skipped_people(pp_all, outputs)
    warn_skipped(skipped)
    todo = history.read_history(
        spark, root, folder, schema, person_of=person_id_of, unfinished=lambda files: skip_done_people(files, outputs)
    )
    pp = skip_done_people(pp_all, outputs)
    # Pairs are resolved once, for the written rows, the summary and the returned rows.
    pairs = checkpointed(enrich_pairs(audit.pair_counts(pp), catalog, features, artists))
    enriched = enrich_history(todo, catalog, features, artists, pairs=pairs)
    columns = _study_columns(features, artists, per_person=True, schema=schema)
    if log_summary:
        summary = audit.match_summary(todo, catalog, pp=pp, resolved=pairs)
        audit.log_each(
            summary, "person {personID}: {found} pairs found, {missing} missing, {errors} errors"
        )
    # Files are written in the order ordered_history numbers them.
    enriched = enriched.withColumn("_file_bucket", listing.file_order_bucket(F.col("source_file")))
    written = tsv.write_per_person(
        enriched,
        out_dir,
        order=["_file_bucket", "source_file", "file_pos"],
        columns=columns,
        on_commit=on_commit,
        person_counts=audit.person_counts(pp),
    )
    return StudyRun(mode, enriched.select(*columns), written, skipped, n_ignored)


def _person_entries(spark: SparkSession, out_dir: str) -> DataFrame:
    return list_entries(spark, f"{out_dir.rstrip('/')}/?*{tsv.ENTRY_SUFFIX}")


def _entry_person(name: str) -> Column:
    """The person whose entry has the name in the given column."""
    return F.expr(f"substring({name}, 1, length({name}) - {len(tsv.ENTRY_SUFFIX)})")


def read_entries_as_text(spark: SparkSession, out_dir: str, columns: list[str]) -> DataFrame:
    """Every data row of every committed entry, cells as written, and the ``entry_person`` it is filed under.

    Rows that lack cells have nulls for them.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    rows = read_cells(_person_entries(spark, out_dir), schema, "_entry", strict=False)
    return rows.withColumn("entry_person", _entry_person("_entry")).drop("_entry")


def entries_by_header(spark: SparkSession, out_dir: str) -> DataFrame:
    """(path, name, header, personID) of the part files of every committed entry."""
    return read_headers(_person_entries(spark, out_dir)).withColumn(PERSON, _entry_person("name"))


def output_inventory(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per committed entry of an output folder: personID, path and the data rows it holds.

    Entries are those the resume rule counts as finished.  An empty entry counts zero rows.
    """
    entries = finished_people(list_output_folder(spark, out_dir, with_bytes=False)).select(PERSON, "path")
    if entries.isEmpty():
        return entries.withColumn("n_rows", F.lit(0).cast("bigint"))
    counts = read_entries_as_text(spark, out_dir, ["cell"]).groupBy(F.col("entry_person").alias(PERSON)).agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    return entries.join(counts, PERSON, "left").select(
        PERSON, "path", F.coalesce("n_rows", F.lit(0).cast("bigint")).alias("n_rows")
    )


def enrich_person(
    spark: SparkSession,
    root: str,
    out_dir: str,
    catalog: Catalog,
    person: str,
    folder: str = "main",
    features: bool = False,
    artists: bool = False,
) -> DataFrame:
    """Enrich one person's files and write their entry, even if it already exists."""
    plays = history.read_history(spark, root, folder, person=person)
    enriched = enrich_few_plays(plays, catalog, features, artists)
    # The entry has the study's columns, and a file's records stay together and in order.
    tsv.write_entry(
        enriched.repartition("source_file").sortWithinPartitions("source_file", "file_pos")
        .select(*_study_columns(features, artists, per_person=True)),
        f"{out_dir.rstrip('/')}/{person}{tsv.ENTRY_SUFFIX}",
    )
    return enriched


__all__ = [
    "MalformedExportError",
    "StudyRun",
    "enrich_person",
    "enrich_study",
    "finished_people",
    "output_inventory",
    "list_output_folder",
    "skip_done_people",
    "skipped_people",
]
