"""Entity resolution of free-text (artistName, trackName) pairs to catalogue tracks.

The catalogue is a table of search hits.  A pair matches a hit when the
lower-cased names are equal; among several hits for one key the lowest
hit_rank wins, then the lowest track_id.  A pair that misses is tried again
with fallback names (every apostrophe removed, then every '- ' removed, each
from the original names), and the first attempt with a hit wins.

Work is done once per *distinct pair*, never per play: plays are reduced with
a partial (map-side) aggregation first, so a pair played a billion times costs
one row in the lookup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import FALLBACK_REMOVALS, match_key, search_query, strip_text
from ..schemas import ARTIST, ERROR, MISSING, NAME_COLUMNS, SENTINELS, TRACK
from .skew import spread_key

KEY_COLUMNS = ["key_artist", "key_track"]
HIT_COLUMNS = ["track_id", "track_name", "artist_id", "artist_name", "hit_rank"]


class MissingColumnError(KeyError):
    """A play table lacks one of the name columns enrichment needs."""


def require_key_columns(plays: DataFrame) -> DataFrame:
    """Project the two name columns, failing when either is absent (names are case-sensitive)."""
    missing = [c for c in NAME_COLUMNS if c not in plays.columns]
    if missing:
        raise MissingColumnError(
            f"play table lacks column(s) {missing}; it has {plays.columns}"
        )
    return plays.select(*NAME_COLUMNS)


def distinct_pairs(plays: DataFrame, with_counts: bool = False) -> DataFrame:
    """Distinct (artistName, trackName) pairs, compared exactly; null is a value.

    With ``with_counts`` the pair's play count comes along as ``n_plays``; it is
    computed by the same aggregation, which combines map-side before the shuffle.
    """
    names = require_key_columns(plays)
    if with_counts:
        return names.groupBy(*NAME_COLUMNS).agg(F.count(F.lit(1)).alias("n_plays"))
    return names.distinct()


def top1_hit(tracks: DataFrame) -> DataFrame:
    """One catalogue row per match key (lower(artist_name), lower(track_name)).

    The kept row has the lowest hit_rank, ties broken by the lowest track_id.
    The aggregate combines partially before the shuffle, so a key with many
    alternate releases costs little.
    """
    keyed = tracks.select(
        match_key(F.col("artist_name")).alias("key_artist"),
        match_key(F.col("track_name")).alias("key_track"),
        *HIT_COLUMNS,
    )
    best = F.min_by(
        F.struct(*[F.col(c) for c in HIT_COLUMNS]),
        F.struct(F.col("hit_rank"), F.col("track_id")),
    )
    return keyed.groupBy(*KEY_COLUMNS).agg(best.alias("hit")).select(
        *KEY_COLUMNS, *[F.col(f"hit.{c}").alias(c) for c in HIT_COLUMNS]
    )


def resolve_exact(pairs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Look each pair up once by its lower-cased names; unmatched pairs keep null hit columns."""
    hits = top1_hit(tracks)
    keyed = pairs.select(
        *NAME_COLUMNS,
        match_key(F.col(ARTIST)).alias("key_artist"),
        match_key(F.col(TRACK)).alias("key_track"),
    )
    return keyed.join(hits, KEY_COLUMNS, "left").select(
        *NAME_COLUMNS,
        "track_id",
        "artist_id",
        F.col("artist_name").alias("returned_artist"),
        F.col("track_name").alias("returned_track"),
    )


def fallback_names(pairs: DataFrame, removals: Sequence[str] = FALLBACK_REMOVALS) -> DataFrame:
    """One row per pair and removal text, with that text removed from both names.

    Removals are not cumulative: each starts from the original names.
    """
    variants = [
        F.struct(
            F.lit(text).alias("removed"),
            strip_text(F.col(ARTIST), text).alias("clean_artist"),
            strip_text(F.col(TRACK), text).alias("clean_track"),
        )
        for text in removals
    ]
    return pairs.select(*NAME_COLUMNS, F.inline(F.array(*variants)))


def attempt_names(removals: Sequence[str] = FALLBACK_REMOVALS) -> list[Column]:
    """Structs (attempt, artist, track) of every lookup attempt, in attempt order."""
    a, t = F.col(ARTIST), F.col(TRACK)
    out = [F.struct(F.lit(1).alias("attempt"), a.alias("artist"), t.alias("track"))]
    for attempt, text in enumerate(removals, start=2):
        out.append(
            F.struct(
                F.lit(attempt).alias("attempt"),
                strip_text(a, text).alias("artist"),
                strip_text(t, text).alias("track"),
            )
        )
    return out


def search_queries(pairs: DataFrame, removals: Sequence[str] = FALLBACK_REMOVALS) -> DataFrame:
    """Fielded search text of every pair and attempt; null when a name is null."""
    return pairs.select(*NAME_COLUMNS, F.inline(F.array(*attempt_names(removals)))).select(
        *NAME_COLUMNS,
        F.col("attempt").cast("int").alias("attempt"),
        search_query(F.col("artist"), F.col("track")).alias("query"),
    )


def wanted_tracks(
    pairs: DataFrame, tracks: DataFrame, removals: Sequence[str] = FALLBACK_REMOVALS
) -> DataFrame:
    """The catalogue rows that some lookup of the pairs can hit.

    Saves grouping the whole catalogue for a few new pairs.  When most of it is wanted,
    this only adds a join.  ``pairs`` are read once more, so materialise them first.
    """
    names = pairs.select(F.inline(F.array(*attempt_names(removals)))).select(
        match_key(F.col("artist")).alias("_artist"), match_key(F.col("track")).alias("_track")
    )
    same = (match_key(F.col("artist_name")) == F.col("_artist")) & (match_key(F.col("track_name")) == F.col("_track"))
    return tracks.join(names, same, "left_semi")


def resolve_fallback(
    pairs: DataFrame,
    tracks: DataFrame,
    removals: Sequence[str] = FALLBACK_REMOVALS,
) -> DataFrame:
    """Resolve each distinct pair with up to 1 + len(removals) attempts.

    Output, one row per input pair: the names, trackID (the hit's track_id,
    'MISSING' without a hit, 'ERROR' when a name is null), returned_artist,
    artistID, returned_track and the winning attempt (null for sentinels), plus
    any other column the pairs carried.

    Plan: every pair is expanded to its attempt keys, where a fallback that
    leaves both names unchanged is dropped (it cannot hit where attempt 1
    missed).  One equi-join against the first hits, then one aggregation per
    pair keeps the hit of the lowest attempt.  Where the pairs are few beside the
    catalogue, pass it through ``wanted_tracks`` first.
    """
    return resolve_by_hits(pairs, top1_hit(tracks), removals)


def resolve_by_hits(
    pairs: DataFrame, hits: DataFrame, removals: Sequence[str] = FALLBACK_REMOVALS, more: Sequence[str] = ()
) -> DataFrame:
    """``resolve_fallback`` against first hits made before; ``more`` columns of theirs are kept."""
    extra = [c for c in pairs.columns if c not in NAME_COLUMNS]
    a, t = F.col(ARTIST), F.col(TRACK)
    attempts = attempt_names(removals)
    first, fallbacks = attempts[0], attempts[1:]
    kept = [first] + [
        F.when((v["artist"] != a) | (v["track"] != t), v) for v in fallbacks
    ]
    searchable = a.isNotNull() & t.isNotNull()
    lookups = F.when(searchable, F.filter(F.array(*kept), lambda v: v.isNotNull()))
    keyed = pairs.select(
        *NAME_COLUMNS, *extra, F.explode_outer(lookups).alias("v")
    ).select(
        *NAME_COLUMNS,
        *extra,
        F.col("v.attempt").alias("attempt"),
        # Pairs with a null name match nothing; own keys keep them from meeting in one task.
        spread_key(match_key(F.col("v.artist")), a, t).alias("key_artist"),
        match_key(F.col("v.track")).alias("key_track"),
    )
    joined = keyed.join(hits, KEY_COLUMNS, "left")
    best = F.min_by(
        F.struct("track_id", "artist_name", "artist_id", "track_name", "attempt", *more),
        F.when(F.col("track_id").isNotNull(), F.col("attempt")),
    )
    per_pair = joined.groupBy(*NAME_COLUMNS).agg(
        best.alias("hit"), *[F.any_value(c).alias(c) for c in extra]
    )
    track_id = F.when(~searchable, F.lit(ERROR)).otherwise(
        F.coalesce(F.col("hit.track_id"), F.lit(MISSING))
    )
    return per_pair.select(
        *NAME_COLUMNS,
        track_id.alias("trackID"),
        F.col("hit.artist_name").alias("returned_artist"),
        F.col("hit.artist_id").alias("artistID"),
        F.col("hit.track_name").alias("returned_track"),
        F.col("hit.attempt").cast("int").alias("attempt"),
        *[F.col(f"hit.{c}").alias(c) for c in more],
        *extra,
    )


def is_resolved(track_id: Column) -> Column:
    return ~track_id.isin(*SENTINELS)


def match_status(resolved: DataFrame) -> DataFrame:
    """Label each pair FOUND, MISSING or ERROR; a sentinel trackID equals its status."""
    status = F.when(F.col("trackID").isin(*SENTINELS), F.col("trackID")).otherwise(
        F.lit("FOUND")
    )
    return resolved.select(*NAME_COLUMNS, status.alias("status"), "trackID")


def filter_resolved(resolved: DataFrame) -> DataFrame:
    """Keep only pairs whose trackID is a real track id."""
    return resolved.filter(is_resolved(F.col("trackID")))


def outcome(resolved_attempt: Column, track_id: Column) -> Column:
    """'attempt_<k>' for a pair found at attempt k, else its sentinel."""
    return F.when(
        track_id.isin(*SENTINELS), track_id
    ).otherwise(F.concat(F.lit("attempt_"), resolved_attempt.cast("string")))
