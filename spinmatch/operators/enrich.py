"""Dimension enrichment: audio features and artist attributes, and the join back onto plays.

Dimensions are made unique on their id before any join, so a left join can
never multiply a pair or a play.  Join order is fixed: dimensions join the
small distinct-pair table first, and only the finished pair table joins the
large play table.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.names import base_name, person_id_of
from ..schemas import (
    ARTIST_COLUMNS,
    FEATURE_COLUMNS,
    LINK_COLUMNS,
    MATCH_COLUMNS,
    NAME_COLUMNS,
    PERSON,
    block_columns,
)
from ..session import checkpoint_dir, checkpointed
from ..tables import Catalog
from .resolve import distinct_pairs, is_resolved, resolve_fallback, wanted_tracks
from .skew import HOT_SHARE, SPLIT_ROWS, salted_left_join, spread_key


def _non_empty_payload(df: DataFrame):
    payload = [c for c in df.columns if c != "id"]
    return reduce(lambda x, y: x | y, [F.col(c).isNotNull() for c in payload])


def drop_empty_payloads(features: DataFrame) -> DataFrame:
    """Discard payload rows whose every column but id is null; repeats are kept."""
    return features.filter(_non_empty_payload(features))


def drop_link_columns(features: DataFrame) -> DataFrame:
    """Drop uri, track_href and analysis_url (and stray merge suffixes) if present."""
    return features.drop(*LINK_COLUMNS, "id_x", "id_y")


def feature_dimension(features: DataFrame) -> DataFrame:
    """Audio-features dimension: one row per id with a non-empty payload, links dropped.

    Repeated payloads of an id are identical copies, so any one serves; the
    smallest is kept, which makes the choice deterministic even if copies
    differed.  The aggregation hashes on id, the partitioning the join reuses.
    """
    dim = drop_link_columns(drop_empty_payloads(features))
    return _one_per_id(dim, FEATURE_COLUMNS)


def _one_per_id(dim: DataFrame, cols: list[str]) -> DataFrame:
    """One row per id: the smallest of its rows, by a partial (map-side) aggregate."""
    best = F.min(F.struct(*[F.col(c) for c in cols])).alias("_row")
    return dim.groupBy("id").agg(best).select("id", *[F.col(f"_row.{c}").alias(c) for c in cols])


def project_artist_info(artists: DataFrame) -> DataFrame:
    """Keep id, genres and popularity of each artist."""
    return artists.select("id", "genres", "popularity")


def artist_dimension(artists: DataFrame) -> DataFrame:
    """Artist dimension unique on id."""
    return _one_per_id(project_artist_info(artists), ["genres", "popularity"])


def _left_join_dimension(pairs: DataFrame, key, dim: DataFrame, cols: list[str]) -> DataFrame:
    """Left-join a dimension unique on ``id``; unmatched pairs get nulls.

    Pairs without a usable key get a spread non-matching key, so sentinel and
    null keys do not pile into one shuffle partition.
    """
    jk = "_dim_key"
    left = pairs.withColumn(jk, spread_key(key, *[F.col(c) for c in NAME_COLUMNS]))
    right = dim.select(F.col("id").alias(jk), *cols)
    return left.join(right, jk, "left").drop(jk)


def join_audio_features(resolved: DataFrame, features: DataFrame) -> DataFrame:
    """Attach the 14 feature columns of the matched track; null for sentinels and gaps."""
    key = F.when(is_resolved(F.col("trackID")), F.col("trackID"))
    return _left_join_dimension(resolved, key, feature_dimension(features), FEATURE_COLUMNS)


def join_artist_info(resolved: DataFrame, artists: DataFrame) -> DataFrame:
    """Attach genres and popularity of the matched track's first artist."""
    return _left_join_dimension(
        resolved, F.col("artistID"), artist_dimension(artists), ARTIST_COLUMNS
    )


def attach_blocks(
    resolved: DataFrame,
    catalog: Catalog,
    features: bool = False,
    artists: bool = False,
) -> DataFrame:
    """Attach the chosen dimension blocks to resolved pairs (names plus match block).

    Columns: the names, the match block, then the feature and artist blocks when
    asked for, then any extra column the pairs carried (such as a play count).
    """
    extra = [
        c for c in resolved.columns if c not in NAME_COLUMNS + MATCH_COLUMNS + ["attempt"]
    ]
    out = resolved.drop("attempt")
    if features:
        out = join_audio_features(out, catalog.features)
    if artists:
        out = join_artist_info(out, catalog.artists)
    return out.select(*NAME_COLUMNS, *block_columns(features, artists), *extra)


def enrich_pairs(
    pairs: DataFrame,
    catalog: Catalog,
    features: bool = False,
    artists: bool = False,
) -> DataFrame:
    """Resolve distinct pairs against the catalogue and attach the chosen blocks."""
    return attach_blocks(resolve_fallback(pairs, catalog.tracks), catalog, features, artists)


def enrich_tracks(
    plays: DataFrame,
    catalog: Catalog,
    features: bool = False,
    artists: bool = False,
) -> DataFrame:
    """One enriched row per distinct (artistName, trackName) pair of a play table.

    Fails with MissingColumnError when a name column is absent.  The schema
    depends on the flags only, so an empty input or one where nothing resolves
    gives the same columns.
    """
    return enrich_pairs(distinct_pairs(plays), catalog, features, artists)


def enrich_tracks_nested(
    plays: DataFrame,
    catalog: Catalog,
    features: bool = True,
    artists: bool = True,
) -> DataFrame:
    """One row per distinct pair in the nested single-track form.

    Columns: the names, trackID, returned_artist, artistID, returned_track;
    with ``artists`` also artist_genres and artist_pop (the artist's genres
    and popularity); with ``features`` also audio_features, a struct of the
    track's 14 feature values that is null when the track has no features or
    the pair is unresolved.
    """
    flat = enrich_tracks(plays, catalog, features=features, artists=artists)
    cols = [*NAME_COLUMNS, *MATCH_COLUMNS]
    if artists:
        cols += [F.col("genres").alias("artist_genres"), F.col("popularity").alias("artist_pop")]
    if features:
        has_features = reduce(lambda x, y: x | y, [F.col(c).isNotNull() for c in FEATURE_COLUMNS])
        cols.append(
            F.when(has_features, F.struct(*[F.col(c) for c in FEATURE_COLUMNS])).alias("audio_features")
        )
    return flat.select(*cols)


def join_back_to_plays(
    plays: DataFrame,
    enriched_pairs: DataFrame,
    pair_counts: DataFrame | None = None,
    hot_share: float = HOT_SHARE,
    split_rows: int = SPLIT_ROWS,
) -> DataFrame:
    """Attach each play's enriched pair row by the original names, null equal to null.

    Every play appears exactly once.  ``pair_counts`` (names plus ``n_plays``)
    drives the split of hot pairs; ``enriched_pairs`` may carry ``n_plays``
    itself.  Without either, the counts are computed from the plays.
    """
    enriched = enriched_pairs
    if pair_counts is None:
        if "n_plays" in enriched.columns:
            pair_counts = enriched.select(*NAME_COLUMNS, "n_plays")
        else:
            pair_counts = distinct_pairs(plays, with_counts=True)
    enriched = enriched.drop("n_plays")
    spread = [c for c in plays.columns if c not in NAME_COLUMNS] or list(NAME_COLUMNS)
    return salted_left_join(
        plays,
        enriched,
        NAME_COLUMNS,
        pair_counts,
        "n_plays",
        spread,
        hot_share=hot_share,
        split_rows=split_rows,
    )


def tag_person(plays: DataFrame, path_col: str = "source_file") -> DataFrame:
    """Append personID, the person id of each play's file name (null if none)."""
    return plays.withColumn(PERSON, person_id_of(base_name(F.col(path_col))))


def enrich_history(
    plays: DataFrame,
    catalog: Catalog,
    features: bool = False,
    artists: bool = False,
    hot_share: float = HOT_SHARE,
    split_rows: int = SPLIT_ROWS,
    materialize_pairs: bool = True,
    pair_counts: DataFrame | None = None,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Enrich every play: play columns unchanged, then the match and chosen blocks.

    A ``personID`` column of the input is moved last.  The distinct pairs and
    their play counts are computed once for all plays (and all people).  With
    ``materialize_pairs`` that small table is checkpointed to the shared
    checkpoint folder, so resolution, the hot-pair split and its total read it
    instead of each re-scanning the plays, and the lineage is cut there.
    ``pair_counts`` (names plus ``n_plays``) may be given when the caller has
    already computed them, and ``pairs`` (from ``enrich_pairs``, with the same
    blocks and ``n_plays``) when it has already resolved them.
    """
    counts = pair_counts if pairs is None else pairs.select(*NAME_COLUMNS, "n_plays")
    if counts is None:
        counts = distinct_pairs(plays, with_counts=True)
    if materialize_pairs and pair_counts is None and pairs is None:
        counts = checkpointed(counts)
    if pairs is None:
        pairs = enrich_pairs(counts.select(*NAME_COLUMNS), catalog, features, artists)
    joined = join_back_to_plays(
        plays, pairs, pair_counts=counts, hot_share=hot_share, split_rows=split_rows
    )
    play_cols = [c for c in plays.columns if c != PERSON]
    tail = [PERSON] if PERSON in plays.columns else []
    return joined.select(*play_cols, *block_columns(features, artists), *tail)


def enrich_few_plays(
    plays: DataFrame,
    catalog: Catalog,
    features: bool = False,
    artists: bool = False,
    pair_counts: DataFrame | None = None,
) -> DataFrame:
    """``enrich_history`` for few plays beside the catalogue, such as one person's.

    Only the tracks that their pairs can hit are grouped and ranked.
    """
    counts = checkpointed(distinct_pairs(plays, with_counts=True) if pair_counts is None else pair_counts)
    few = replace(catalog, tracks=wanted_tracks(counts, catalog.tracks))
    pairs = checkpointed(enrich_pairs(counts, few, features, artists))
    return enrich_history(plays, few, features, artists, pairs=pairs)


__all__ = [
    "artist_dimension",
    "drop_empty_payloads",
    "drop_link_columns",
    "enrich_few_plays",
    "enrich_history",
    "enrich_pairs",
    "enrich_tracks",
    "enrich_tracks_nested",
    "feature_dimension",
    "join_artist_info",
    "join_audio_features",
    "join_back_to_plays",
    "project_artist_info",
    "tag_person",
]
