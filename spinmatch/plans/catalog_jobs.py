"""Resolution and enrichment jobs over a folder of study tables.

Each ``*_from_tables(spark, root)`` function reads the Parquet tables under
``root`` and returns a lazy DataFrame.  Next to each job sits the SQL that
states the same result over views named like the tables; the tests run that
SQL in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enrich import (
    drop_empty_payloads,
    drop_link_columns,
    enrich_history,
    enrich_pairs,
    enrich_tracks,
    enrich_tracks_nested,
    feature_dimension,
    join_artist_info,
    join_audio_features,
    join_back_to_plays,
    project_artist_info,
    tag_person,
)
from ..operators.ranked import match_level_counts, ranked_search_match
from ..operators.resolve import (
    distinct_pairs,
    fallback_names,
    filter_resolved,
    match_status,
    require_key_columns,
    resolve_exact,
    resolve_fallback,
    search_queries,
    top1_hit,
)
from ..functions.names import top_folder
from ..schemas import FEATURE_COLUMNS, LINK_COLUMNS, NAME_COLUMNS, PERSON
from ..session import checkpoint_dir
from ..tables import ARTIST_CATALOG, TRACK_FEATURES, Catalog, play_log, read_table


def _plays(spark: SparkSession, root: str) -> DataFrame:
    return play_log(spark, root)


def distinct_tracks_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return distinct_pairs(_plays(spark, root))


DISTINCT_TRACKS_SQL = "SELECT DISTINCT artistName, trackName FROM listen_log"


def require_key_columns_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return require_key_columns(_plays(spark, root))


REQUIRE_KEY_COLUMNS_SQL = "SELECT artistName, trackName FROM listen_log"


def strip_text_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return fallback_names(distinct_pairs(_plays(spark, root)))


STRIP_TEXT_SQL = """
WITH pairs AS (SELECT DISTINCT artistName, trackName FROM listen_log)
SELECT artistName, trackName, '''' AS removed,
       replace(artistName, '''', '') AS clean_artist, replace(trackName, '''', '') AS clean_track
FROM pairs
UNION ALL
SELECT artistName, trackName, '- ', replace(artistName, '- ', ''), replace(trackName, '- ', '')
FROM pairs
"""


def build_search_query_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return search_queries(distinct_pairs(_plays(spark, root)))


# Attempt 1 uses the names as given, 2 without apostrophes, 3 without '- '.
_ATTEMPT_NAMES_CTE = """
pairs AS (SELECT DISTINCT artistName, trackName FROM listen_log),
att AS (
  SELECT artistName, trackName, 1 AS attempt, artistName AS qa, trackName AS qt FROM pairs
  UNION ALL
  SELECT artistName, trackName, 2, replace(artistName, '''', ''), replace(trackName, '''', '') FROM pairs
  UNION ALL
  SELECT artistName, trackName, 3, replace(artistName, '- ', ''), replace(trackName, '- ', '') FROM pairs
)"""

BUILD_SEARCH_QUERY_SQL = f"""
WITH {_ATTEMPT_NAMES_CTE}
SELECT artistName, trackName, CAST(attempt AS INTEGER) AS attempt,
       'artist:' || qa || ' track:' || qt AS query
FROM att
"""


def top1_hit_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return top1_hit(Catalog.load(spark, root).tracks)


_TOP1_CTE = """
top1 AS (
  SELECT key_artist, key_track, track_id, track_name, artist_id, artist_name, hit_rank FROM (
    SELECT lower(artist_name) AS key_artist, lower(track_name) AS key_track, *,
           row_number() OVER (PARTITION BY lower(artist_name), lower(track_name)
                              ORDER BY hit_rank, track_id) AS rn
    FROM track_catalog) WHERE rn = 1
)"""

TOP1_HIT_SQL = f"WITH {_TOP1_CTE} SELECT * FROM top1"


def resolve_exact_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays = _plays(spark, root)
    return resolve_exact(distinct_pairs(plays), Catalog.load(spark, root).tracks)


RESOLVE_EXACT_SQL = f"""
WITH pairs AS (SELECT DISTINCT artistName, trackName FROM listen_log), {_TOP1_CTE}
SELECT p.artistName, p.trackName, t.track_id, t.artist_id,
       t.artist_name AS returned_artist, t.track_name AS returned_track
FROM pairs p LEFT JOIN top1 t
  ON lower(p.artistName) = t.key_artist AND lower(p.trackName) = t.key_track
"""


def resolve_fallback_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays = _plays(spark, root)
    return resolve_fallback(distinct_pairs(plays), Catalog.load(spark, root).tracks)


_RESOLVED_CTE = f"""{_ATTEMPT_NAMES_CTE}, {_TOP1_CTE},
hits AS (
  SELECT a.artistName, a.trackName, a.attempt, t.track_id, t.artist_name, t.artist_id, t.track_name
  FROM att a JOIN top1 t ON lower(a.qa) = t.key_artist AND lower(a.qt) = t.key_track
  WHERE a.artistName IS NOT NULL AND a.trackName IS NOT NULL
),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY artistName, trackName ORDER BY attempt) AS r FROM hits
  ) WHERE r = 1
),
resolved AS (
  SELECT p.artistName, p.trackName,
         CASE WHEN p.artistName IS NULL OR p.trackName IS NULL THEN 'ERROR'
              ELSE coalesce(b.track_id, 'MISSING') END AS trackID,
         b.artist_name AS returned_artist, b.artist_id AS artistID, b.track_name AS returned_track,
         CAST(b.attempt AS INTEGER) AS attempt
  FROM pairs p LEFT JOIN best b ON p.artistName = b.artistName AND p.trackName = b.trackName
)"""

RESOLVE_FALLBACK_SQL = f"WITH {_RESOLVED_CTE} SELECT * FROM resolved"


def match_status_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return match_status(resolve_fallback_from_tables(spark, root))


MATCH_STATUS_SQL = f"""
WITH {_RESOLVED_CTE}
SELECT artistName, trackName,
       CASE WHEN trackID IN ('MISSING', 'ERROR') THEN trackID ELSE 'FOUND' END AS status, trackID
FROM resolved
"""


def filter_resolved_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return filter_resolved(resolve_fallback_from_tables(spark, root)).drop("attempt")


FILTER_RESOLVED_SQL = f"""
WITH {_RESOLVED_CTE}
SELECT artistName, trackName, trackID, returned_artist, artistID, returned_track
FROM resolved WHERE trackID NOT IN ('MISSING', 'ERROR')
"""


def distinct_lookup_ids_from_tables(spark: SparkSession, root: str) -> DataFrame:
    resolved = filter_resolved(resolve_fallback_from_tables(spark, root))
    ids = resolved.select(
        F.inline(
            F.array(
                F.struct(F.lit("track").alias("kind"), F.col("trackID").alias("id")),
                F.struct(F.lit("artist").alias("kind"), F.col("artistID").alias("id")),
            )
        )
    )
    return ids.filter(F.col("id").isNotNull()).groupBy("kind", "id").agg(
        F.count(F.lit(1)).alias("n_pairs")
    )


DISTINCT_LOOKUP_IDS_SQL = f"""
WITH {_RESOLVED_CTE}, ok AS (SELECT * FROM resolved WHERE trackID NOT IN ('MISSING', 'ERROR'))
SELECT 'track' AS kind, trackID AS id, count(*) AS n_pairs FROM ok GROUP BY trackID
UNION ALL
SELECT 'artist', artistID, count(*) FROM ok WHERE artistID IS NOT NULL GROUP BY artistID
"""


def drop_empty_payloads_from_tables(spark: SparkSession, root: str) -> DataFrame:
    features = read_table(spark, root, TRACK_FEATURES)
    return drop_empty_payloads(features).select("id", *FEATURE_COLUMNS, *LINK_COLUMNS)


_PAYLOAD_NOT_EMPTY = " OR ".join(
    f"{c} IS NOT NULL" for c in FEATURE_COLUMNS + LINK_COLUMNS
)
_FEATURE_LIST = ", ".join(FEATURE_COLUMNS)

DROP_EMPTY_PAYLOADS_SQL = f"""
SELECT id, {_FEATURE_LIST}, uri, track_href, analysis_url
FROM track_features WHERE {_PAYLOAD_NOT_EMPTY}
"""


def drop_link_columns_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return drop_link_columns(read_table(spark, root, TRACK_FEATURES)).select(
        "id", *FEATURE_COLUMNS
    )


DROP_LINK_COLUMNS_SQL = f"SELECT id, {_FEATURE_LIST} FROM track_features"


def feature_dimension_unique_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return feature_dimension(read_table(spark, root, TRACK_FEATURES))


_FEATURE_DIM_CTE = f"""
fdim AS (
  SELECT DISTINCT ON (id) id, {_FEATURE_LIST}
  FROM track_features WHERE {_PAYLOAD_NOT_EMPTY}
)"""

FEATURE_DIMENSION_UNIQUE_SQL = f"WITH {_FEATURE_DIM_CTE} SELECT * FROM fdim"


def project_artist_info_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return project_artist_info(read_table(spark, root, ARTIST_CATALOG))


PROJECT_ARTIST_INFO_SQL = "SELECT id, genres, popularity FROM artist_catalog"


def join_audio_features_from_tables(spark: SparkSession, root: str) -> DataFrame:
    catalog = Catalog.load(spark, root)
    resolved = resolve_fallback_from_tables(spark, root).drop("attempt")
    return join_audio_features(resolved, catalog.features)


_FEATURE_COLS_F = ", ".join(f"f.{c}" for c in FEATURE_COLUMNS)

JOIN_AUDIO_FEATURES_SQL = f"""
WITH {_RESOLVED_CTE}, {_FEATURE_DIM_CTE}
SELECT r.artistName, r.trackName, r.trackID, r.returned_artist, r.artistID, r.returned_track,
       {_FEATURE_COLS_F}
FROM resolved r LEFT JOIN fdim f ON r.trackID = f.id
"""


def join_artist_info_from_tables(spark: SparkSession, root: str) -> DataFrame:
    catalog = Catalog.load(spark, root)
    resolved = resolve_fallback_from_tables(spark, root).drop("attempt")
    return join_artist_info(resolved, catalog.artists)


JOIN_ARTIST_INFO_SQL = f"""
WITH {_RESOLVED_CTE}
SELECT r.artistName, r.trackName, r.trackID, r.returned_artist, r.artistID, r.returned_track,
       a.genres, a.popularity
FROM resolved r LEFT JOIN artist_catalog a ON r.artistID = a.id
"""


def enrich_tracks_basic_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return enrich_tracks(_plays(spark, root), Catalog.load(spark, root))


ENRICH_TRACKS_BASIC_SQL = f"""
WITH {_RESOLVED_CTE}
SELECT artistName, trackName, trackID, returned_artist, artistID, returned_track FROM resolved
"""


def enrich_tracks_features_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return enrich_tracks(_plays(spark, root), Catalog.load(spark, root), features=True)


ENRICH_TRACKS_FEATURES_SQL = JOIN_AUDIO_FEATURES_SQL


def enrich_tracks_artists_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return enrich_tracks(_plays(spark, root), Catalog.load(spark, root), artists=True)


ENRICH_TRACKS_ARTISTS_SQL = JOIN_ARTIST_INFO_SQL


def enrich_tracks_all_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return enrich_tracks(
        _plays(spark, root), Catalog.load(spark, root), features=True, artists=True
    )


_ENRICHED_ALL_CTE = f"""{_RESOLVED_CTE}, {_FEATURE_DIM_CTE},
enriched AS (
  SELECT r.artistName, r.trackName, r.trackID, r.returned_artist, r.artistID, r.returned_track,
         {_FEATURE_COLS_F}, a.genres, a.popularity
  FROM resolved r LEFT JOIN fdim f ON r.trackID = f.id LEFT JOIN artist_catalog a ON r.artistID = a.id
)"""

ENRICH_TRACKS_ALL_SQL = f"WITH {_ENRICHED_ALL_CTE} SELECT * FROM enriched"


def join_back_to_plays_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays = _plays(spark, root)
    checkpoint_dir(spark)
    # Counted once: the counts are what is resolved, and they tell which pairs to split.
    counts = distinct_pairs(plays, with_counts=True).checkpoint()
    pairs = enrich_pairs(counts.select(*NAME_COLUMNS), Catalog.load(spark, root))
    return join_back_to_plays(plays, pairs, pair_counts=counts)


JOIN_BACK_TO_PLAYS_SQL = f"""
WITH {_RESOLVED_CTE}
SELECT l.source_file, l.file_pos, l.endTime, l.artistName, l.trackName, l.msPlayed,
       r.trackID, r.returned_artist, r.artistID, r.returned_track
FROM listen_log l LEFT JOIN resolved r
  ON l.artistName IS NOT DISTINCT FROM r.artistName AND l.trackName IS NOT DISTINCT FROM r.trackName
"""

# Person id of a file: the first '_' part of its base name, when the name ends
# in '.json', splits into more than three parts and the first part is not empty.
PERSON_ID_SQL_EXPR = """CASE WHEN {f} LIKE '%.json' AND len(string_split({f}, '_')) > 3
     AND string_split({f}, '_')[1] <> '' THEN string_split({f}, '_')[1] END"""


def _person_sql(path_col: str) -> str:
    return PERSON_ID_SQL_EXPR.format(f=f"regexp_extract({path_col}, '[^/]*$')")


def tag_person_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return tag_person(_plays(spark, root))


TAG_PERSON_SQL = f"""
SELECT source_file, file_pos, endTime, artistName, trackName, msPlayed,
       {_person_sql('source_file')} AS personID
FROM listen_log
"""


def enrich_history_all_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays = tag_person(_plays(spark, root))
    return enrich_history(plays, Catalog.load(spark, root), features=True, artists=True)


_HISTORY_ALL_CTE = f"""{_ENRICHED_ALL_CTE},
history AS (
  SELECT l.source_file, l.file_pos, l.endTime, l.artistName, l.trackName, l.msPlayed,
         e.trackID, e.returned_artist, e.artistID, e.returned_track,
         {', '.join('e.' + c for c in FEATURE_COLUMNS)}, e.genres, e.popularity,
         {_person_sql('l.source_file')} AS personID
  FROM listen_log l LEFT JOIN enriched e
    ON l.artistName IS NOT DISTINCT FROM e.artistName AND l.trackName IS NOT DISTINCT FROM e.trackName
)"""

ENRICH_HISTORY_ALL_SQL = f"WITH {_HISTORY_ALL_CTE} SELECT * FROM history"


def enrich_history_person_from_tables(
    spark: SparkSession, root: str, person: str = "P1"
) -> DataFrame:
    """Enrich one person's plays, selected by exact person id, never by name prefix."""
    plays = tag_person(_plays(spark, root)).filter(F.col(PERSON) == F.lit(person))
    return enrich_history(plays, Catalog.load(spark, root))


ENRICH_HISTORY_PERSON_SQL = f"""
WITH {_RESOLVED_CTE}, p AS (
  SELECT *, {_person_sql('source_file')} AS personID FROM listen_log
)
SELECT l.source_file, l.file_pos, l.endTime, l.artistName, l.trackName, l.msPlayed,
       r.trackID, r.returned_artist, r.artistID, r.returned_track, l.personID
FROM p l LEFT JOIN resolved r
  ON l.artistName IS NOT DISTINCT FROM r.artistName AND l.trackName IS NOT DISTINCT FROM r.trackName
WHERE l.personID = 'P1'
"""


def enrich_history_pooled_from_tables(
    spark: SparkSession, root: str, folder: str = "pooled"
) -> DataFrame:
    """Enrich every play of one export folder as a single history, without person ids."""
    plays = _plays(spark, root).filter(top_folder(F.col("source_file")) == F.lit(folder))
    return enrich_history(plays, Catalog.load(spark, root))


ENRICH_HISTORY_POOLED_SQL = f"""
WITH {_RESOLVED_CTE}
SELECT l.source_file, l.file_pos, l.endTime, l.artistName, l.trackName, l.msPlayed,
       r.trackID, r.returned_artist, r.artistID, r.returned_track
FROM listen_log l LEFT JOIN resolved r
  ON l.artistName IS NOT DISTINCT FROM r.artistName AND l.trackName IS NOT DISTINCT FROM r.trackName
WHERE split_part(l.source_file, '/', 1) = 'pooled'
"""



def ranked_search_match_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Ranked, forgiving resolution of every distinct pair of the log."""
    plays = _plays(spark, root)
    return ranked_search_match(distinct_pairs(plays), Catalog.load(spark, root).tracks)


def enrich_tracks_nested_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Distinct pairs with artist attributes and the audio-features payload nested."""
    return enrich_tracks_nested(_plays(spark, root), Catalog.load(spark, root))


ENRICH_TRACKS_NESTED_SQL = f"""
WITH {_ENRICHED_ALL_CTE}
SELECT artistName, trackName, trackID, returned_artist, artistID, returned_track,
       genres AS artist_genres, popularity AS artist_pop,
       CASE WHEN {' OR '.join(c + ' IS NOT NULL' for c in FEATURE_COLUMNS)}
            THEN struct_pack({', '.join(c + ' := ' + c for c in FEATURE_COLUMNS)}) END AS audio_features
FROM enriched
"""


def match_level_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Plays and pairs per ranked match rule over the whole log."""
    return match_level_counts(_plays(spark, root), Catalog.load(spark, root).tracks)
