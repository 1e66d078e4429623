"""Jobs over the tables that describe an export: its paths, file bodies and prior outputs.

These read ``listen_log`` (one row per exported record), ``extra_files`` (raw
bodies of other files beside the export) and ``prior_outputs`` (a listing of
an output folder), and answer the export-level questions without touching the
file system.  Each has its reference SQL next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.names import base_name, person_id_of, top_folder
from ..operators import audit
from ..operators.enrich import enrich_history, tag_person
from ..schemas import PERSON
from ..sources import listing, tsv
from ..tables import EXTRA_FILES, PRIOR_OUTPUTS, Catalog, play_log, read_table
from . import study
from .catalog_jobs import _HISTORY_ALL_CTE, _person_sql


def _paths(spark: SparkSession, root: str) -> DataFrame:
    return play_log(spark, root).select("source_file").unionByName(
        read_table(spark, root, EXTRA_FILES).select("source_file")
    )


def person_id_from_filename_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return listing.file_person_ids(_paths(spark, root))


_PATHS_CTE = """
paths AS (SELECT source_file FROM listen_log UNION SELECT source_file FROM extra_files)"""

PERSON_ID_FROM_FILENAME_SQL = f"""
WITH {_PATHS_CTE}
SELECT source_file, regexp_extract(source_file, '[^/]*$') AS file_name,
       {_person_sql('source_file')} AS person_id
FROM paths
"""


def distinct_people_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return listing.distinct_people(_paths(spark, root))


DISTINCT_PEOPLE_SQL = f"""
WITH {_PATHS_CTE},
ids AS (SELECT split_part(source_file, '/', 1) AS folder, {_person_sql('source_file')} AS pid FROM paths)
SELECT DISTINCT folder, pid AS personID, 'per_person' AS mode FROM ids WHERE pid IS NOT NULL
UNION ALL
SELECT folder, NULL, 'pooled' FROM ids GROUP BY folder HAVING count(pid) = 0
"""


def ignored_files_report_from_tables(spark: SparkSession, root: str) -> DataFrame:
    report = listing.ignored_files(_paths(spark, root))
    audit.log_each(
        report.filter("n_ignored > 0"),
        "folder {folder}: {n_ignored} of {n_json} history files carry no person id and are ignored",
    )
    return report


IGNORED_FILES_REPORT_SQL = f"""
WITH {_PATHS_CTE},
ids AS (
  SELECT split_part(source_file, '/', 1) AS folder, source_file LIKE '%.json' AS is_json,
         {_person_sql('source_file')} AS pid
  FROM paths
),
c AS (
  SELECT folder, count(*) FILTER (WHERE is_json) AS n_json, count(pid) AS n_with_id
  FROM ids GROUP BY folder
)
SELECT folder, CASE WHEN n_with_id > 0 THEN 'per_person' ELSE 'pooled' END AS mode,
       n_json, n_with_id, CASE WHEN n_with_id > 0 THEN n_json - n_with_id ELSE 0 END AS n_ignored
FROM c
"""


def person_file_inventory_from_tables(spark: SparkSession, root: str) -> DataFrame:
    log_counts = play_log(spark, root).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_records")
    )
    extra = read_table(spark, root, EXTRA_FILES).filter(
        (top_folder(F.col("source_file")) == "main") & F.col("source_file").endswith(".json")
    )
    return listing.person_inventory(log_counts.unionByName(listing.array_lengths(extra)))


def union_histories_from_tables(spark: SparkSession, root: str) -> DataFrame:
    log = play_log(spark, root)
    extra = listing.parsed_extra_records(read_table(spark, root, EXTRA_FILES), ["main", "pooled"])
    return listing.union_histories(log, extra).select(
        "source_file", "file_pos", "endTime", "artistName", "trackName", "msPlayed", "episodeName"
    )


def ordered_history_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays = tag_person(play_log(spark, root)).filter(
        (top_folder(F.col("source_file")) == "main") & F.col(PERSON).isNotNull()
    )
    return listing.ordered_history(plays)


def _prior(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PRIOR_OUTPUTS).select("path", "bytes")


def _main_person_plays(spark: SparkSession, root: str) -> DataFrame:
    plays = play_log(spark, root).filter(top_folder(F.col("source_file")) == "main")
    tagged = plays.withColumn(PERSON, person_id_of(base_name(F.col("source_file"))))
    return tagged.filter(F.col(PERSON).isNotNull())


def skip_done_people_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays = _main_person_plays(spark, root)
    prior = _prior(spark, root)
    study.warn_skipped(study.skipped_people(plays, prior))
    return study.skip_done_people(plays, prior)


_FINISHED_CTE = """
finished AS (
  SELECT substr(path, 1, length(path) - 13) AS personID, path, bytes FROM prior_outputs
  WHERE path LIKE '%\\_hydrated.tsv' ESCAPE '\\' AND length(path) > 13
)"""

_MAIN_PLAYS_CTE = f"""
mp AS (
  SELECT *, {_person_sql('source_file')} AS personID FROM listen_log
  WHERE split_part(source_file, '/', 1) = 'main'
)"""

SKIP_DONE_PEOPLE_SQL = f"""
WITH {_FINISHED_CTE}, {_MAIN_PLAYS_CTE}
SELECT source_file, file_pos, endTime, artistName, trackName, msPlayed, personID FROM mp
WHERE personID IS NOT NULL AND personID NOT IN (SELECT personID FROM finished)
"""


def skipped_people_list_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return study.skipped_people(_main_person_plays(spark, root), _prior(spark, root))


SKIPPED_PEOPLE_LIST_SQL = f"""
WITH {_FINISHED_CTE}, {_MAIN_PLAYS_CTE}
SELECT personID, path, bytes FROM finished
WHERE personID IN (SELECT personID FROM mp WHERE personID IS NOT NULL)
"""


def render_tsv_cells_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays = tag_person(play_log(spark, root))
    enriched = enrich_history(plays, Catalog.load(spark, root), features=True, artists=True)
    return enriched.select(
        "source_file",
        "file_pos",
        tsv.cell_text(F.col("trackID")).alias("trackID_cell"),
        tsv.cell_text(F.col("artistID")).alias("artistID_cell"),
        tsv.cell_text(F.col("key")).alias("key_cell"),
        tsv.cell_text(F.col("duration_ms")).alias("duration_ms_cell"),
        tsv.cell_text(F.col("popularity")).alias("popularity_cell"),
        tsv.cell_text(F.col("genres"), is_list=True).alias("genres_cell"),
    )


RENDER_TSV_CELLS_SQL = f"""
WITH {_HISTORY_ALL_CTE}
SELECT source_file, file_pos,
       coalesce(trackID, 'NA') AS trackID_cell, coalesce(artistID, 'NA') AS artistID_cell,
       coalesce(CAST(key AS VARCHAR), 'NA') AS key_cell,
       coalesce(CAST(duration_ms AS VARCHAR), 'NA') AS duration_ms_cell,
       coalesce(CAST(popularity AS VARCHAR), 'NA') AS popularity_cell,
       coalesce('[' || array_to_string(list_transform(genres, lambda x: '''' || replace(replace(x, '\\', '\\\\'), '''', '\\''') || ''''), ', ') || ']', 'NA') AS genres_cell
FROM history
"""


# A body is usable when it parses as a JSON array (of objects, for records).
_ARRAY_BODY = "try(json_type(body)) = 'ARRAY'"
_OBJECTS_ONLY = (
    "coalesce(try(list_bool_and(list_transform(json_extract(body, '$[*]'), "
    "lambda x: json_type(x) = 'OBJECT'))), true)"
)

PERSON_FILE_INVENTORY_SQL = f"""
WITH f AS (
  SELECT source_file, count(*) AS n FROM listen_log GROUP BY source_file
  UNION ALL
  SELECT source_file, try(json_array_length(body)) FROM extra_files
  WHERE split_part(source_file, '/', 1) = 'main' AND source_file LIKE '%.json' AND {_ARRAY_BODY}
),
g AS (SELECT source_file, sum(n) AS n FROM f GROUP BY source_file),
t AS (SELECT *, {_person_sql('source_file')} AS personID FROM g)
SELECT personID, count(*) AS n_files, sum(n)::BIGINT AS n_records
FROM t WHERE personID IS NOT NULL GROUP BY personID
"""

_RECORD_TYPE = (
    '[{"endTime":"VARCHAR","artistName":"VARCHAR","trackName":"VARCHAR",'
    '"msPlayed":"BIGINT","episodeName":"VARCHAR"}]'
)

UNION_HISTORIES_SQL = f"""
WITH p AS (
  SELECT source_file, try(from_json(body, '{_RECORD_TYPE}')) AS a FROM extra_files
  WHERE split_part(source_file, '/', 1) IN ('main', 'pooled') AND source_file LIKE '%.json'
    AND {_ARRAY_BODY} AND {_OBJECTS_ONLY}
),
e AS (
  SELECT source_file, CAST(generate_subscripts(a, 1) - 1 AS INTEGER) AS file_pos, unnest(a) AS r FROM p
)
SELECT source_file, file_pos, endTime, artistName, trackName, msPlayed, CAST(NULL AS VARCHAR) AS episodeName
FROM listen_log
UNION ALL
SELECT source_file, file_pos, r.endTime, r.artistName, r.trackName, r.msPlayed, r.episodeName FROM e
"""
