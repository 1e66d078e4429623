"""Catalogue tracks spelled almost like the names a lookup missed.

Comparing every missed pair with every track is out of the question, so names are
cut into pieces.  Artist and track form one text; a catalogue text is cut into one
piece more than the edits allowed.  Each edit spoils one piece at most, so any text
close enough still holds one of them, hardly shifted.  Pieces meet in an equi-join,
and the few tracks that share one are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.names import match_key
from ..schemas import ARTIST, MISSING, NAME_COLUMNS, TRACK
from ..tables import Catalog
from .resolve import KEY_COLUMNS, distinct_pairs, resolve_fallback, top1_hit

#: Edits allowed in both names together.
MAX_DISTANCE = 4


def _whole(artist: Column, track: Column) -> Column:
    """Both names as one text.  Its distance is never above the names' distances together."""
    return F.concat(artist, F.lit("\u0000"), track)


def _cut(length: Column, piece: Column, pieces: int) -> Column:
    """Where the given piece of a text of that length begins."""
    return F.floor(length * piece / pieces).cast("int")


def _piece_id(length: Column, piece: Column, text: Column) -> Column:
    return F.xxhash64(length, piece, text)


def shifts(max_distance: int) -> list[tuple[int, int, int]]:
    """(length difference, piece, shift) of all places where an unspoiled piece can lie.

    Of the edits allowed, at most ``piece`` lie before the first unspoiled piece and the
    rest after it, which bounds its shift from both ends of the text.
    """
    return [
        (longer, piece, shift)
        for longer in range(-max_distance, max_distance + 1)
        for piece in range(max_distance + 1)
        for shift in range(-piece, piece + 1)
        if abs(shift + longer) <= max_distance - piece
    ]


def _catalogue_pieces(hits: DataFrame, max_distance: int) -> DataFrame:
    pieces = max_distance + 1
    text = _whole(F.col("key_artist"), F.col("key_track"))
    cut = hits.withColumn("_text", text).withColumn("_length", F.length("_text")).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.lit(max_distance)))
    )
    begin, end = (_cut(F.col("_length"), F.col("_piece") + i, pieces) for i in (0, 1))
    return cut.withColumn(
        "_id", _piece_id(F.col("_length"), F.col("_piece"), F.substring("_text", begin + 1, end - begin))
    ).drop("_text", "_length", "_piece")


def _wanted_pieces(wanted: DataFrame, max_distance: int) -> DataFrame:
    places = F.array(*[
        F.struct(F.lit(longer).alias("_longer"), F.lit(piece).alias("_piece"), F.lit(shift).alias("_shift"))
        for longer, piece, shift in shifts(max_distance)
    ])
    at = wanted.withColumn("_text", _whole(F.col("_artist"), F.col("_track"))).select("*", F.inline(places))
    # The length of the catalogue text looked for.
    length = F.length("_text") + F.col("_longer")
    begin, end = (_cut(length, F.col("_piece") + i, max_distance + 1) for i in (0, 1))
    first = begin + F.col("_shift")
    return at.filter((length > 0) & (first >= 0) & (first + end - begin <= F.length("_text"))).select(
        "_artist", "_track", _piece_id(length, F.col("_piece"), F.substring("_text", first + 1, end - begin)).alias("_id")
    )


def nearest_spellings(names: DataFrame, tracks: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The catalogue track spelled most like each pair of ``names``, case aside.

    The distance counts characters inserted, deleted or replaced in both names
    together.  Ties go to the lowest hit_rank, then the lowest track_id.  Columns: the
    lower-cased names ``key_artist`` and ``key_track``, ``distance`` and the columns of the
    track.  Pairs without a track within ``max_distance``, or with a null name, have no row.
    """
    wanted = names.select(
        match_key(F.col(ARTIST)).alias("_artist"), match_key(F.col(TRACK)).alias("_track")
    ).dropna().distinct()
    # Only the first hit of equally named tracks can win.
    hits = top1_hit(tracks).dropna(subset=KEY_COLUMNS)
    # Both sides have many more rows than their names, which size estimates miss: neither fits a broadcast.
    pieces = _wanted_pieces(wanted, max_distance).hint("merge")
    candidates = pieces.join(_catalogue_pieces(hits, max_distance), "_id")
    apart = [
        F.abs(F.length(a) - F.length(b)) for a, b in (("_artist", "key_artist"), ("_track", "key_track"))
    ]
    # Above its threshold, levenshtein gives -1; the longer name is compared only if the first is close.
    artist = F.levenshtein("_artist", "key_artist", max_distance)
    track = F.levenshtein("_track", "key_track", max_distance)
    close = candidates.filter(apart[0] + apart[1] <= max_distance).withColumn("_a", artist).filter("_a >= 0")
    close = close.withColumn("_t", track).filter(f"_t >= 0 AND _a + _t <= {max_distance}")
    best = F.min(F.struct((F.col("_a") + F.col("_t")).alias("distance"), "hit_rank", "track_id", "artist_name", "track_name"))
    return close.groupBy("_artist", "_track").agg(best.alias("best")).select(
        F.col("_artist").alias("key_artist"), F.col("_track").alias("key_track"), "best.*"
    )


def suggest_missing_matches(plays: DataFrame, catalog: Catalog, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every pair the lookup missed, its plays, and the most similarly spelled track if one is close."""
    resolved = resolve_fallback(distinct_pairs(plays, with_counts=True), catalog.tracks)
    missing = resolved.filter(F.col("trackID") == MISSING).select(
        *NAME_COLUMNS, "n_plays", match_key(F.col(ARTIST)).alias("key_artist"), match_key(F.col(TRACK)).alias("key_track")
    )
    found = nearest_spellings(missing, catalog.tracks, max_distance)
    return missing.join(found, KEY_COLUMNS, "left").select(
        *NAME_COLUMNS, "n_plays", F.col("track_id").alias("suggested_trackID"),
        F.col("artist_name").alias("suggested_artist"), F.col("track_name").alias("suggested_track"), "distance",
    )
