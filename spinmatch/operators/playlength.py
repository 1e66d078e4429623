"""Choose among equally named tracks by how long they were played.

A name often stands for several recordings, and the first hit may be the wrong one.
A play can't last longer than its track, so plays that do speak against a candidate.
Their number comes from one sorted pass per name pair, in which play lengths and
candidates' durations lie side by side.  Plays are counted by length first, so
a pair with very many plays has only as many rows as there are different lengths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import match_key
from ..schemas import NAME_COLUMNS
from ..tables import Catalog
from .enrich import feature_dimension
from .resolve import KEY_COLUMNS, distinct_pairs, filter_resolved, resolve_fallback


def candidates(found: DataFrame, catalog: Catalog) -> DataFrame:
    """All tracks named like the hit of each found pair, with their duration, null if unknown."""
    durations = feature_dimension(catalog.features).select(F.col("id").alias("track_id"), "duration_ms")
    named = catalog.tracks.select(
        match_key(F.col("artist_name")).alias("key_artist"), match_key(F.col("track_name")).alias("key_track"),
        "track_id", "hit_rank",
    )
    # The hit has the names that its pair was found by, so its key is the winning attempt's.
    keyed = found.select(
        *NAME_COLUMNS, "trackID", match_key(F.col("returned_artist")).alias("key_artist"),
        match_key(F.col("returned_track")).alias("key_track"),
    )
    return keyed.join(named, KEY_COLUMNS).join(durations, "track_id", "left").drop(*KEY_COLUMNS)


def count_longer_plays(tracks: DataFrame, plays: DataFrame) -> DataFrame:
    """``tracks`` with ``overlong``: the plays of the row's pair longer than its ``duration_ms``."""
    lengths = plays.groupBy(*NAME_COLUMNS, "msPlayed").agg(F.count("*").alias("n"))
    row = F.struct(*[c for c in tracks.columns if c not in NAME_COLUMNS])
    line = tracks.select(*NAME_COLUMNS, F.col("duration_ms").cast("long").alias("ms"), F.lit(0).cast("long").alias("n"), row.alias("row"))
    line = line.unionByName(lengths.withColumnRenamed("msPlayed", "ms"), allowMissingColumns=True)
    # From the longest down; a track comes before the plays of exactly its length.
    order = Window.partitionBy(*NAME_COLUMNS).orderBy(F.desc("ms"), F.col("row").isNull())
    counted = line.withColumn("overlong", F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return counted.filter(F.col("row").isNotNull()).select(*NAME_COLUMNS, "row.*", "overlong")


def rematch_by_play_length(plays: DataFrame, catalog: Catalog) -> DataFrame:
    """For every found pair, the equally named track that the fewest plays are too long for.

    Ties go to the lowest hit_rank, then the lowest track_id.  The first hit stays if its
    duration is unknown.  Columns: the names, ``first_trackID``, the chosen ``trackID``,
    ``n_plays``, and the overlong plays of both tracks, null where the duration is unknown.
    """
    found = filter_resolved(resolve_fallback(distinct_pairs(plays, with_counts=True), catalog.tracks))
    options = candidates(found, catalog).filter(F.col("duration_ms").isNotNull())
    counted = count_longer_plays(options, plays.select(*NAME_COLUMNS, "msPlayed"))
    best = counted.groupBy(*NAME_COLUMNS).agg(
        F.min(F.struct("overlong", "hit_rank", "track_id")).alias("best"),
        F.min(F.when(F.col("track_id") == F.col("trackID"), F.col("overlong"))).alias("first_overlong"),
    )
    known = F.col("first_overlong").isNotNull()
    return found.join(best, NAME_COLUMNS, "left").select(
        *NAME_COLUMNS, F.col("trackID").alias("first_trackID"),
        F.when(known, F.col("best.track_id")).otherwise(F.col("trackID")).alias("trackID"),
        "n_plays", "first_overlong", F.when(known, F.col("best.overlong")).alias("overlong"),
    )
