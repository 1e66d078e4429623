"""Reports on what people listened to, over a folder of study tables.

Plays are reduced to counts and listening times per person and name pair before they meet
the catalogue, so the joins never carry single plays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.audit import _attach_pair_table
from ..operators.enrich import enrich_history, enrich_pairs, enrich_tracks, tag_person
from ..operators.identity import artist_identity_groups
from ..operators.resolve import is_resolved
from ..schemas import NAME_COLUMNS, PERSON
from ..tables import Catalog, play_log
from .catalog_jobs import _HISTORY_ALL_CTE

#: Shorter plays are skips.
SKIP_MS = 30_000
MS_PER_HOUR = 3_600_000
#: A longer pause ends a listening session.
PAUSE_MS = 30 * 60_000

#: Audio features that can be averaged.
MEASURES = [
    "danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness", "valence",
    "tempo",
]


def listening_per_pair(plays: DataFrame, *keys: Column) -> DataFrame:
    """Per person, ``keys`` and name pair: plays, listening time and skips."""
    ms = F.col("msPlayed")
    return tag_person(plays).groupBy(PERSON, *keys, *NAME_COLUMNS).agg(
        F.count("*").alias("n_plays"), F.sum(ms).alias("ms"), F.count_if(ms < SKIP_MS).alias("skips")
    )


def _enriched(listening: DataFrame, catalog: Catalog, columns: list[str], **blocks: bool) -> DataFrame:
    pairs = enrich_pairs(listening.select(*NAME_COLUMNS).distinct(), catalog, **blocks)
    return _attach_pair_table(listening, pairs, columns)


def person_listening_summary_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per person: plays, hours, distinct tracks found, and the share of plays that are skips."""
    listening = _enriched(listening_per_pair(play_log(spark, root)), Catalog.load(spark, root), ["trackID"])
    return listening.groupBy(PERSON).agg(
        F.sum("n_plays").alias("n_plays"), (F.sum("ms") / MS_PER_HOUR).alias("hours"),
        F.count_distinct(F.when(is_resolved(F.col("trackID")), F.col("trackID"))).alias("n_tracks"),
        (F.sum("skips") / F.sum("n_plays")).alias("skip_share"),
    )


PERSON_LISTENING_SUMMARY_SQL = f"""
WITH {_HISTORY_ALL_CTE}
SELECT personID, count(*) AS n_plays, sum(msPlayed) / 3600000 AS hours,
       count(DISTINCT trackID) FILTER (trackID NOT IN ('MISSING', 'ERROR')) AS n_tracks,
       count(*) FILTER (msPlayed < 30000) / count(*) AS skip_share
FROM history GROUP BY personID
"""


def audio_profile_by_month_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per person and month: plays, and audio features averaged over the time listened to them."""
    month = F.left("endTime", F.lit(7)).alias("month")
    listening = listening_per_pair(play_log(spark, root), month)
    rows = _enriched(listening, Catalog.load(spark, root), MEASURES, features=True)

    def mean(measure: str) -> Column:
        time = F.sum(F.when(F.col(measure).isNotNull(), F.col("ms")))
        return F.try_divide(F.sum(F.col(measure) * F.col("ms")), time).alias(measure)

    return rows.groupBy(PERSON, "month").agg(F.sum("n_plays").alias("n_plays"), *map(mean, MEASURES))


AUDIO_PROFILE_BY_MONTH_SQL = f"""
WITH {_HISTORY_ALL_CTE}
SELECT personID, left(endTime, 7) AS month, count(*) AS n_plays,
       {', '.join(f'sum({m} * msPlayed) / nullif(sum(msPlayed) FILTER ({m} IS NOT NULL), 0) AS {m}' for m in MEASURES)}
FROM history GROUP BY ALL
"""


def genre_listening_share_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Per person and genre: plays, listening time and its share of all the person's listening."""
    listening = listening_per_pair(play_log(spark, root))
    rows = _enriched(listening, Catalog.load(spark, root), ["genres"], artists=True)
    genres = F.array_distinct(F.array_compact("genres"))
    per_genre = rows.select(PERSON, "n_plays", "ms", F.explode(genres).alias("genre")).groupBy(PERSON, "genre").agg(
        F.sum("n_plays").alias("n_plays"), F.sum("ms").alias("ms_played")
    )
    total = listening.groupBy(F.col(PERSON).alias("_person")).agg(F.sum("ms").alias("total"))
    share = F.when(F.col("total") > 0, F.col("ms_played") / F.col("total"))
    return per_genre.join(total, F.col(PERSON).eqNullSafe(F.col("_person"))).select(
        PERSON, "genre", "n_plays", "ms_played", share.alias("share")
    )


GENRE_LISTENING_SHARE_SQL = f"""
WITH {_HISTORY_ALL_CTE},
total AS (SELECT personID, sum(msPlayed) AS total FROM history GROUP BY personID),
heard AS (SELECT personID, msPlayed, unnest(list_distinct(genres)) AS genre FROM history)
SELECT h.personID, genre, count(*) AS n_plays, CAST(sum(msPlayed) AS BIGINT) AS ms_played,
       sum(msPlayed) / nullif(any_value(total), 0) AS share
FROM heard h JOIN total t ON h.personID IS NOT DISTINCT FROM t.personID
WHERE genre IS NOT NULL GROUP BY h.personID, genre
"""


def artist_identity_groups_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue artists that the study's artist names mix up, by group."""
    return artist_identity_groups(enrich_tracks(play_log(spark, root), Catalog.load(spark, root)))


#: What a session's mood is told by.
MOOD = ["valence", "energy", "danceability", "tempo"]


def milliseconds(time: Column) -> Column:
    """Milliseconds from 1970 to a time written yyyy-MM-dd HH:mm, in days of 24 hours."""
    days = F.datediff(F.to_date(F.left(time, F.lit(10))), F.lit("1970-01-01").cast("date")).cast("long")
    minutes = F.substring(time, 12, 2).cast("long") * 60 + F.substring(time, 15, 2).cast("long")
    return (days * 24 * 60 + minutes) * 60_000


def listening_sessions(enriched: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """Each person's sessions: stretches of plays without a pause longer than ``pause_ms``.

    A play lasts for msPlayed until its endTime.  Plays that end in the same minute are added up
    first, so even a very long history is ordered as a bounded number of minutes.  Columns:
    personID, ``session_end``, ``length_ms``, ``n_plays``, ``ms_played``, and features averaged over
    listening time.  Plays without a person are left out.
    """
    end, ms = milliseconds(F.col("endTime")), F.col("msPlayed")
    minutes = enriched.filter(F.col(PERSON).isNotNull()).groupBy(PERSON, "endTime").agg(
        F.min(end - ms).alias("start"), F.min(end).alias("end"), F.count("*").alias("n_plays"), F.sum(ms).alias("ms_played"),
        *[F.sum(F.col(m) * ms).alias(m) for m in MOOD],
        *[F.sum(F.when(F.col(m).isNotNull(), ms)).alias(f"ms_{m}") for m in MOOD],
    )
    order = Window.partitionBy(PERSON).orderBy("start", "end")
    heard_until = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = minutes.withColumn("begins", F.coalesce((F.col("start") - heard_until > pause_ms).cast("int"), F.lit(1)))
    sessions = begins.withColumn("session", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy(PERSON, "session").agg(
        F.max("endTime").alias("session_end"), (F.max("end") - F.min("start")).alias("length_ms"),
        F.sum("n_plays").alias("n_plays"), F.sum("ms_played").alias("ms_played"),
        *[F.try_divide(F.sum(m), F.sum(f"ms_{m}")).alias(m) for m in MOOD],
    ).drop("session")


def listening_sessions_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """Listening sessions of everyone in the log, with their average audio features."""
    plays = tag_person(play_log(spark, root)).filter(F.col(PERSON).isNotNull())
    return listening_sessions(enrich_history(plays, Catalog.load(spark, root), features=True))


LISTENING_SESSIONS_SQL = f"""
WITH {_HISTORY_ALL_CTE},
timed AS (
  SELECT *, epoch_ms(strptime(endTime, '%Y-%m-%d %H:%M')) AS e, e - msPlayed AS s FROM history WHERE personID IS NOT NULL
),
marked AS (
  SELECT *, coalesce(s - max(e) OVER (PARTITION BY personID ORDER BY s, e, source_file, file_pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > {PAUSE_MS}, true) AS b FROM timed
),
numbered AS (
  SELECT *, sum(b::INT) OVER (PARTITION BY personID ORDER BY s, e, source_file, file_pos ROWS UNBOUNDED PRECEDING) AS n FROM marked
)
SELECT personID, max(endTime) AS session_end, max(e) - min(s) AS length_ms, count(*) AS n_plays,
       CAST(sum(msPlayed) AS BIGINT) AS ms_played,
       {', '.join(f'sum({m} * msPlayed) / nullif(sum(msPlayed) FILTER ({m} IS NOT NULL), 0) AS {m}' for m in MOOD)}
FROM numbered GROUP BY personID, n
"""
