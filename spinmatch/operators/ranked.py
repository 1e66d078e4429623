"""Ranked matching of free-text names, closer to a search service than exact equality.

A search service forgives case, accents, punctuation and spacing, and ranks
what it finds.  ``ranked_search_match`` keeps the exact rule as the best
evidence and adds one more forgiving level, every level an equi-join:

1. the names as given, case-insensitive (``resolve_fallback`` attempt 1),
2. without apostrophes, 3. without '- ' (attempts 2 and 3),
4. a normalised key: apostrophes of any form are dropped, other punctuation
   and symbols become spaces, runs of white space collapse, outer space is
   trimmed, and the comparison is accent- and case-insensitive (the
   UNICODE_CI_AI collation).  This covers U+2019 for an apostrophe, tabs,
   double quotes, colons and accents,
5. the words of the names, weighed by their rarity (``wordsearch``), for names
   that lack a word, have one more or end in a version note.

The lowest level with a hit wins; within a level the highest score, then the
lowest hit_rank, then the lowest track_id.  Levels 1 to 4 score 1.  Pairs found
at no level stay MISSING; null names are ERROR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import MISSING, NAME_COLUMNS
from ..session import checkpoint_dir
from .resolve import is_resolved, resolve_fallback
from .wordsearch import search_by_words

MATCH_RULES = ["exact", "no_apostrophe", "no_hyphen", "normalized", "words"]
NORMALIZED_LEVEL = 4
WORDS_LEVEL = 5


def normalized_key(name: Column) -> Column:
    """Accent- and case-insensitive key with punctuation, symbols and spacing folded."""
    # Apostrophe forms: ASCII, right and left single quotes, modifier letter, grave.
    joined = F.regexp_replace(name, "['\u2019\u2018\u02bc`]", "")
    spaced = F.regexp_replace(joined, r"[\p{P}\p{S}\s]+", " ")
    return F.collate(F.trim(spaced), "UNICODE_CI_AI")


def normalized_top_hits(tracks: DataFrame) -> DataFrame:
    """One catalogue hit per normalised key: lowest hit_rank, then lowest track_id."""
    keyed = tracks.select(
        normalized_key(F.col("artist_name")).alias("nk_artist"),
        normalized_key(F.col("track_name")).alias("nk_track"),
        "track_id", "track_name", "artist_id", "artist_name", "hit_rank",
    )
    best = F.min_by(
        F.struct("track_id", "track_name", "artist_id", "artist_name"),
        F.struct("hit_rank", "track_id"),
    )
    return keyed.groupBy("nk_artist", "nk_track").agg(best.alias("nh"))


def _missed(exact: DataFrame) -> DataFrame:
    return exact.filter(F.col("trackID") == MISSING).select(*NAME_COLUMNS)


def _normalized_hits(missing: DataFrame, tracks: DataFrame) -> DataFrame:
    """Hits of the pairs by normalised key: the names and ``hit``."""
    keyed = missing.select(
        *NAME_COLUMNS,
        normalized_key(F.col(NAME_COLUMNS[0])).alias("nk_artist"),
        normalized_key(F.col(NAME_COLUMNS[1])).alias("nk_track"),
    )
    # A name of symbols only has an empty key, which says nothing.
    keyed = keyed.filter((F.length("nk_artist") > 0) & (F.length("nk_track") > 0))
    return keyed.join(normalized_top_hits(tracks), ["nk_artist", "nk_track"]).select(
        *NAME_COLUMNS, F.col("nh").alias("hit")
    )


def ranked_search_match(pairs: DataFrame, tracks: DataFrame) -> DataFrame:
    """Resolve each distinct pair by the best matching level; see the module docstring.

    Columns: the names, trackID, returned_artist, artistID, returned_track,
    match_level (1-5), match_rule and score (above 0, at most 1), null for sentinels.
    The exact matches are checkpointed, as each later level only takes what they miss.
    """
    checkpoint_dir(pairs.sparkSession)
    exact = resolve_fallback(pairs.select(*NAME_COLUMNS), tracks).checkpoint()
    normalized = _normalized_hits(_missed(exact), tracks).withColumn("level", F.lit(NORMALIZED_LEVEL)).withColumn(
        "score", F.lit(1.0)
    ).checkpoint()
    left = _missed(exact).join(normalized, NAME_COLUMNS, "left_anti")
    fields = ["track_id", "track_name", "artist_id", "artist_name"]
    by_words = search_by_words(left, tracks).select(
        *NAME_COLUMNS, F.struct(*[F.col(f"hit.{c}").alias(c) for c in fields]).alias("hit"),
        F.lit(WORDS_LEVEL).alias("level"), "score",
    )
    merged = exact.join(normalized.unionByName(by_words), NAME_COLUMNS, "left")
    loose = F.col("hit").isNotNull()
    level = F.coalesce("level", "attempt")
    rule = F.get(F.array(*map(F.lit, MATCH_RULES)), level - 1)

    def either(hit_field: str, column: str) -> Column:
        return F.when(loose, F.col(f"hit.{hit_field}")).otherwise(F.col(column)).alias(column)

    return merged.select(
        *NAME_COLUMNS, either("track_id", "trackID"), either("artist_name", "returned_artist"),
        either("artist_id", "artistID"), either("track_name", "returned_track"),
        level.cast("int").alias("match_level"), rule.alias("match_rule"),
        F.coalesce("score", F.when(is_resolved(F.col("trackID")), F.lit(1.0))).alias("score"),
    )


def match_level_counts(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Plays and distinct pairs per ranked match rule, MISSING and ERROR included.

    Shows how much each forgiving level adds over exact matching.  Plays are
    reduced to pair counts first; only that table meets the catalogue.
    """
    counts = plays.groupBy(*NAME_COLUMNS).agg(F.count(F.lit(1)).alias("n_plays"))
    ranked = ranked_search_match(counts.select(*NAME_COLUMNS), tracks)
    keyed = counts.select(*[F.col(c).alias(f"_c_{c}") for c in NAME_COLUMNS], "n_plays")
    cond = F.col(NAME_COLUMNS[0]).eqNullSafe(F.col(f"_c_{NAME_COLUMNS[0]}")) & F.col(
        NAME_COLUMNS[1]
    ).eqNullSafe(F.col(f"_c_{NAME_COLUMNS[1]}"))
    rule = F.coalesce(F.col("match_rule"), F.col("trackID"))
    joined = ranked.join(keyed, cond)
    return joined.groupBy(rule.alias("rule")).agg(
        F.sum("n_plays").cast("bigint").alias("n_plays"),
        F.count(F.lit(1)).alias("n_pairs"),
    )
