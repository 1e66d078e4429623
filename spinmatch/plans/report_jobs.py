"""Report and audit jobs over a folder of study tables, each with its reference SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..operators import audit
from ..session import checkpoint_dir
from ..tables import Catalog, play_log
from .catalog_jobs import _HISTORY_ALL_CTE, _RESOLVED_CTE, _person_sql


def _inputs(spark: SparkSession, root: str):
    return play_log(spark, root), Catalog.load(spark, root)


_PP_CTE = f"""
pp AS (
  SELECT {_person_sql('source_file')} AS personID, artistName, trackName, count(*) AS n_plays
  FROM listen_log GROUP BY ALL
)"""


def _logged(df: DataFrame, log: Callable[[DataFrame], None]) -> DataFrame:
    """Materialise a small report once, log its lines from the executors, return it."""
    checkpoint_dir(df.sparkSession)
    saved = df.checkpoint(eager=True)
    log(saved)
    return saved


def match_summary_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays, catalog = _inputs(spark, root)
    return _logged(audit.match_summary(plays, catalog), log_match_summary)


def log_match_summary(summary: DataFrame) -> None:
    audit.log_each(
        summary, "person {personID}: {found} pairs found, {missing} missing, {errors} errors"
    )


MATCH_SUMMARY_SQL = f"""
WITH {_RESOLVED_CTE}, {_PP_CTE}
SELECT personID,
       count(*) FILTER (WHERE r.trackID NOT IN ('MISSING', 'ERROR')) AS found,
       count(*) FILTER (WHERE r.trackID = 'MISSING') AS missing,
       count(*) FILTER (WHERE r.trackID = 'ERROR') AS errors
FROM pp LEFT JOIN resolved r
  ON pp.artistName IS NOT DISTINCT FROM r.artistName AND pp.trackName IS NOT DISTINCT FROM r.trackName
GROUP BY personID
"""


def match_totals_run_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays, catalog = _inputs(spark, root)
    return audit.match_totals(plays, catalog)


MATCH_TOTALS_RUN_SQL = f"""
WITH {_RESOLVED_CTE},
pc AS (SELECT artistName, trackName, count(*) AS n FROM listen_log GROUP BY ALL),
j AS (
  SELECT pc.n, CASE WHEN r.trackID IN ('MISSING', 'ERROR') THEN r.trackID ELSE 'FOUND' END AS s
  FROM pc JOIN resolved r
    ON pc.artistName IS NOT DISTINCT FROM r.artistName AND pc.trackName IS NOT DISTINCT FROM r.trackName
)
SELECT sum(n)::BIGINT AS n_plays, count(*) AS n_pairs,
       count(*) FILTER (WHERE s = 'FOUND') AS found_pairs,
       count(*) FILTER (WHERE s = 'MISSING') AS missing_pairs,
       count(*) FILTER (WHERE s = 'ERROR') AS error_pairs,
       coalesce(sum(n) FILTER (WHERE s = 'FOUND'), 0)::BIGINT AS found_plays,
       coalesce(sum(n) FILTER (WHERE s = 'MISSING'), 0)::BIGINT AS missing_plays,
       coalesce(sum(n) FILTER (WHERE s = 'ERROR'), 0)::BIGINT AS error_plays
FROM j
"""


def match_outcome_counts_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays, catalog = _inputs(spark, root)
    return audit.match_outcome_counts(plays, catalog)


MATCH_OUTCOME_COUNTS_SQL = f"""
WITH {_RESOLVED_CTE},
pc AS (SELECT artistName, trackName, count(*) AS n FROM listen_log GROUP BY ALL),
j AS (
  SELECT pc.n, CASE WHEN r.trackID IN ('MISSING', 'ERROR') THEN r.trackID
                    ELSE 'attempt_' || r.attempt END AS outcome
  FROM pc JOIN resolved r
    ON pc.artistName IS NOT DISTINCT FROM r.artistName AND pc.trackName IS NOT DISTINCT FROM r.trackName
),
o AS (SELECT unnest(['attempt_1', 'attempt_2', 'attempt_3', 'MISSING', 'ERROR']) AS outcome)
SELECT o.outcome, coalesce(sum(j.n), 0)::BIGINT AS n_plays, count(j.n) AS n_pairs
FROM o LEFT JOIN j ON o.outcome = j.outcome GROUP BY o.outcome
"""


def missing_pairs_report_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays, catalog = _inputs(spark, root)
    return _logged(audit.missing_pairs_report(plays, catalog), log_missing_pairs)


def log_missing_pairs(report: DataFrame) -> None:
    audit.log_each(
        report,
        "unresolved {status}: artist={artistName!r} track={trackName!r} "
        "plays={n_plays} people={n_people}",
    )


MISSING_PAIRS_REPORT_SQL = f"""
WITH {_RESOLVED_CTE}, {_PP_CTE}
SELECT r.artistName, r.trackName, r.trackID AS status,
       sum(pp.n_plays)::BIGINT AS n_plays, count(DISTINCT pp.personID) AS n_people
FROM resolved r JOIN pp
  ON pp.artistName IS NOT DISTINCT FROM r.artistName AND pp.trackName IS NOT DISTINCT FROM r.trackName
WHERE r.trackID IN ('MISSING', 'ERROR')
GROUP BY ALL
"""


def enrichment_coverage_per_person_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays, catalog = _inputs(spark, root)
    return audit.enrichment_coverage(plays, catalog)


ENRICHMENT_COVERAGE_PER_PERSON_SQL = f"""
WITH {_HISTORY_ALL_CTE}
SELECT personID, count(*) AS n_plays,
       count(*) FILTER (WHERE trackID NOT IN ('MISSING', 'ERROR')) AS matched,
       count(*) FILTER (WHERE trackID NOT IN ('MISSING', 'ERROR') AND duration_ms IS NULL) AS no_features,
       count(*) FILTER (WHERE trackID NOT IN ('MISSING', 'ERROR') AND popularity IS NULL) AS no_artist
FROM history GROUP BY personID
"""


def audit_overlong_plays_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays, catalog = _inputs(spark, root)
    return audit.overlong_plays(plays, catalog)


AUDIT_OVERLONG_PLAYS_SQL = f"""
WITH {_HISTORY_ALL_CTE}
SELECT source_file, file_pos, artistName, trackName, msPlayed, trackID, duration_ms, personID
FROM history WHERE msPlayed > duration_ms
"""


def overlong_play_share_per_person_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays, catalog = _inputs(spark, root)
    return audit.overlong_share(plays, catalog)


OVERLONG_PLAY_SHARE_PER_PERSON_SQL = f"""
WITH {_HISTORY_ALL_CTE},
a AS (
  SELECT personID, count(duration_ms) AS n_known,
         count(*) FILTER (WHERE msPlayed > duration_ms) AS n_overlong
  FROM history GROUP BY personID
)
SELECT personID, n_known, n_overlong,
       CASE WHEN n_known > 0 THEN n_overlong / n_known END AS share
FROM a
"""


def audit_artist_consistency_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays, catalog = _inputs(spark, root)
    return audit.artist_consistency(plays, catalog)


AUDIT_ARTIST_CONSISTENCY_SQL = f"""
WITH {_RESOLVED_CTE},
e AS (
  SELECT DISTINCT r.artistName, r.returned_artist, r.artistID, a.popularity
  FROM resolved r LEFT JOIN artist_catalog a ON r.artistID = a.id
)
SELECT artistName, count(*) AS n_variants FROM e GROUP BY artistName HAVING count(*) > 1
"""


def audit_row_conservation_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays, catalog = _inputs(spark, root)
    return audit.row_conservation(plays, catalog)


AUDIT_ROW_CONSERVATION_SQL = f"""
WITH {_HISTORY_ALL_CTE}, {_PP_CTE},
i AS (SELECT personID, sum(n_plays)::BIGINT AS plays_in, count(*) AS pairs_in FROM pp GROUP BY personID),
o AS (SELECT personID, count(*) AS plays_out FROM history GROUP BY personID),
q AS (
  SELECT pp.personID, count(*) AS pairs_out FROM pp JOIN enriched e
    ON pp.artistName IS NOT DISTINCT FROM e.artistName AND pp.trackName IS NOT DISTINCT FROM e.trackName
  GROUP BY pp.personID
)
SELECT i.personID, i.plays_in, coalesce(o.plays_out, 0) AS plays_out,
       i.pairs_in, coalesce(q.pairs_out, 0) AS pairs_out,
       i.plays_in = coalesce(o.plays_out, 0) AND i.pairs_in = coalesce(q.pairs_out, 0) AS ok
FROM i LEFT JOIN o ON i.personID IS NOT DISTINCT FROM o.personID
       LEFT JOIN q ON i.personID IS NOT DISTINCT FROM q.personID
"""


def duplicate_plays_report_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return audit.duplicate_plays(play_log(spark, root))


DUPLICATE_PLAYS_REPORT_SQL = f"""
SELECT {_person_sql('source_file')} AS personID, endTime, artistName, trackName, msPlayed,
       count(*) AS n_copies, count(DISTINCT source_file) AS n_files
FROM listen_log GROUP BY ALL HAVING count(*) > 1
"""


def approx_distinct_pairs_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return audit.approx_distinct_pairs(play_log(spark, root))


# Exact counts; the estimate is compared with a tolerance.
EXACT_DISTINCT_PAIRS_SQL = f"""
SELECT personID, count(*) AS exact_pairs FROM (
  SELECT DISTINCT {_person_sql('source_file')} AS personID, artistName, trackName FROM listen_log
) GROUP BY personID
"""


def lookup_call_budget_from_tables(spark: SparkSession, root: str) -> DataFrame:
    plays, catalog = _inputs(spark, root)
    return audit.lookup_call_budget(plays, catalog)


LOOKUP_CALL_BUDGET_SQL = f"""
WITH {_RESOLVED_CTE}, {_PP_CTE},
c AS (
  SELECT *, CASE WHEN trackID = 'ERROR' THEN 0 WHEN trackID = 'MISSING' THEN 3 ELSE attempt END AS cost,
         trackID NOT IN ('MISSING', 'ERROR') AS ok
  FROM resolved
),
per AS (
  SELECT pp.personID, sum(c.cost) AS s,
         ceil(count(*) FILTER (WHERE c.ok) / 100) AS f,
         ceil(count(DISTINCT c.artistID) FILTER (WHERE c.ok) / 50) AS a
  FROM pp JOIN c
    ON pp.artistName IS NOT DISTINCT FROM c.artistName AND pp.trackName IS NOT DISTINCT FROM c.trackName
  GROUP BY pp.personID
)
SELECT 'study' AS scope, sum(cost)::BIGINT AS search_calls,
       ceil(count(DISTINCT trackID) FILTER (WHERE ok) / 100)::BIGINT AS feature_calls,
       ceil(count(DISTINCT artistID) FILTER (WHERE ok) / 50)::BIGINT AS artist_calls
FROM c
UNION ALL
SELECT 'per_person', sum(s)::BIGINT, sum(f)::BIGINT, sum(a)::BIGINT FROM per
"""


