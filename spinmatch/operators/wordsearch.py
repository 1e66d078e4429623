"""Find tracks by the words of their names, with a score, as a search service does.

Names differ from the catalogue's by a missing "The", an extra word or an ending such
as "- Remastered 2009".  Words are weighed by their rarity in the catalogue, and two
names are as alike as the weight of their common words is to the weight of all.  Only
the rarest words of a name are looked up: names that are alike enough share one of
them.  Both an artist word and a track word must agree, so common words meet few tracks.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.names import match_key
from ..schemas import ARTIST, NAME_COLUMNS, TRACK
from .resolve import top1_hit

#: Likeness of the artists times that of the tracks, from 0 to 1, that counts as found.
MIN_SCORE = 0.5
#: What a word in a version note, such as "(Live)", weighs against one in the title.
NOTE_WEIGHT = 0.1
#: The note after a title: what follows " - " or an opening bracket.
NOTE = r"(?s)(?<=\S)\s*(?:\s-\s|[(\[]).*$"

#: Accented Latin letters and the plain letters they are written with.
ACCENTED = {
    chr(c): unicodedata.normalize("NFD", chr(c))[0]
    for c in [*range(0xE0, 0x250), *range(0x1E00, 0x1F00)]
    if unicodedata.normalize("NFD", chr(c))[0].isascii() and chr(c).islower()
}


def words(text: Column) -> Column:
    """Distinct lower-case words without accents, apostrophes and punctuation."""
    joined = F.regexp_replace(match_key(text), "[\\p{M}'\u2019\u2018\u02bc`]", "")
    plain = F.translate(joined, "".join(ACCENTED), "".join(ACCENTED.values()))
    return F.array_distinct(F.array_remove(F.split(plain, r"[\p{P}\p{S}\s]+"), ""))


def _field_words(names: DataFrame, keys: list[str], artist: str, track: str) -> DataFrame:
    """One row per word of each name: ``keys``, ``track_word`` (or an artist's), ``note`` and ``word``."""
    title = F.regexp_replace(track, NOTE, "")

    def tagged(text: Column, of_track: bool, note: bool) -> Column:
        tags = F.lit(of_track).alias("track_word"), F.lit(note).alias("note")
        return F.transform(words(text), lambda word: F.struct(*tags, word.alias("word")))

    rows = F.concat(
        tagged(F.col(artist), False, False), tagged(title, True, False),
        tagged(F.substr(track, F.length(title) + 1), True, True),
    )
    return names.select(*keys, F.inline(rows))


def _profiles(rows: DataFrame, keys: list[str], prefix: str, min_score: float) -> DataFrame:
    """Per name and field: its weighed words, their total weight, and the rare ones to look up.

    Going from common to rare words, those that come before half of the weight (for a
    score of a half) can't be the rarest that two alike names share.
    """
    field = [*keys, "track_word"]
    rising = Window.partitionBy(*field).orderBy("weight", "note", "word")
    seen = rows.withColumn("seen", F.sum("weight").over(rising.rowsBetween(Window.unboundedPreceding, 0)))
    seen = seen.withColumn("total", F.sum("weight").over(Window.partitionBy(*field)))
    token = F.struct("word", "note", "weight")
    rare = F.collect_list(F.when(F.col("seen") >= min_score * F.col("total") - 1e-9, F.struct("word", "note")))
    per_field = seen.groupBy(*field).agg(
        F.struct(F.collect_list(token).alias("words"), F.max("total").alias("total"), rare.alias("rare")).alias("p")
    )
    artist, track = (F.max(F.when(F.col("track_word") == t, F.col("p"))) for t in (False, True))
    # A name needs words in both fields to be looked up.
    both = per_field.groupBy(*keys).agg(artist.alias(f"{prefix}_artist"), track.alias(f"{prefix}_track")).dropna()
    return both.withColumn("rare_artist", F.explode(f"{prefix}_artist.rare")).withColumn(
        "rare_track", F.explode(f"{prefix}_track.rare")
    )


def _likeness(a: str, b: str) -> Column:
    common = F.aggregate(
        F.array_intersect(f"{a}.words", f"{b}.words"), F.lit(0.0), lambda total, w: total + w["weight"]
    )
    return common / (F.col(f"{a}.total") + F.col(f"{b}.total") - common)


def search_by_words(pairs: DataFrame, tracks: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The best-scored track of each pair that has one scoring ``min_score`` or more.

    Columns: the names, ``score`` and ``hit``, a struct of the track's columns.  Ties go to
    the lowest hit_rank, then the lowest track_id.
    """
    hits = top1_hit(tracks).select("track_id", "track_name", "artist_id", "artist_name", "hit_rank")
    known = _field_words(hits, ["track_id"], "artist_name", "track_name")
    n_tracks = hits.agg(F.count("*")).scalar()
    rarity = known.groupBy("track_word", "note", "word").agg(F.count("*").alias("n_with"))
    factor = F.when(F.col("note"), F.lit(NOTE_WEIGHT)).otherwise(F.lit(1.0))
    # A word that no track has is as rare as one can be.
    weight = (F.log1p(n_tracks / F.coalesce("n_with", F.lit(1))) * factor).alias("weight")
    on = ["track_word", "note", "word"]
    asked = _field_words(pairs.dropna(subset=NAME_COLUMNS).select(*NAME_COLUMNS).distinct(), NAME_COLUMNS, ARTIST, TRACK)
    left = _profiles(asked.join(rarity, on, "left").select(*NAME_COLUMNS, *on, weight), NAME_COLUMNS, "q", min_score)
    right = _profiles(known.join(rarity, on).select("track_id", *on, weight), ["track_id"], "d", min_score)
    score = F.round(_likeness("q_artist", "d_artist") * _likeness("q_track", "d_track"), 6)
    scored = left.join(right, ["rare_artist", "rare_track"]).select(*NAME_COLUMNS, "track_id", score.alias("score"))
    found = scored.filter(F.col("score") >= min_score).join(hits, "track_id")
    hit = F.struct(*[F.col(c) for c in hits.columns]).alias("hit")
    best = F.min_by(F.struct("score", hit), F.struct(-F.col("score"), "hit_rank", "track_id"))
    return found.groupBy(*NAME_COLUMNS).agg(best.alias("best")).select(*NAME_COLUMNS, "best.*")
