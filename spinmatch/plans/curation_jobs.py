"""Jobs that help to curate the matches of a study, over a folder of its tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.playlength import rematch_by_play_length
from ..operators.spelling import suggest_missing_matches
from ..tables import Catalog, play_log
from .catalog_jobs import _FEATURE_DIM_CTE, _RESOLVED_CTE


def suggest_missing_matches_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The most similarly spelled track for every pair that the catalogue lacks."""
    return suggest_missing_matches(play_log(spark, root), Catalog.load(spark, root))


def rematch_by_play_length_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Found pairs with the recording that the lengths of their plays fit."""
    return rematch_by_play_length(play_log(spark, root), Catalog.load(spark, root))


REMATCH_BY_PLAY_LENGTH_SQL = f"""
WITH {_RESOLVED_CTE}, {_FEATURE_DIM_CTE},
plays AS (SELECT artistName, trackName, count(*) AS n_plays FROM listen_log GROUP BY ALL),
options AS (
  SELECT r.artistName, r.trackName, r.trackID AS first_id, c.track_id, c.hit_rank,
         (SELECT count(*) FROM listen_log l WHERE l.artistName = r.artistName AND l.trackName = r.trackName
            AND l.msPlayed > f.duration_ms) AS overlong
  FROM resolved r JOIN track_catalog c
    ON lower(c.artist_name) = lower(r.returned_artist) AND lower(c.track_name) = lower(r.returned_track)
  JOIN fdim f ON f.id = c.track_id AND f.duration_ms IS NOT NULL
),
chosen AS (
  SELECT *, row_number() OVER (PARTITION BY artistName, trackName ORDER BY overlong, hit_rank, track_id) AS r
  FROM options
)
SELECT r.artistName, r.trackName, r.trackID AS first_trackID,
       CASE WHEN o.first_id IS NULL THEN r.trackID ELSE b.track_id END AS trackID, p.n_plays,
       o.overlong AS first_overlong, CASE WHEN o.first_id IS NOT NULL THEN b.overlong END AS overlong
FROM resolved r JOIN plays p ON p.artistName = r.artistName AND p.trackName = r.trackName
LEFT JOIN options o ON o.artistName = r.artistName AND o.trackName = r.trackName AND o.track_id = r.trackID
LEFT JOIN chosen b ON b.artistName = r.artistName AND b.trackName = r.trackName AND b.r = 1
WHERE r.trackID NOT IN ('MISSING', 'ERROR')
"""
