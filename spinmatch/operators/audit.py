"""Match-quality checks and run reports.

Reports that depend on a pair's attributes only (its status, track, artist)
never join the plays: the plays are first reduced to (person, pair) counts,
which combines map-side, and only that small table meets the pair table.
Checks that look at single plays (their length) join back with the skew-safe
join.  Logging of per-person or per-pair lines happens on the executors.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .._shipping import ship_by_value
from ..schemas import ERROR, MISSING, NAME_COLUMNS, PERSON, SENTINELS
from ..tables import Catalog
from .enrich import enrich_history, enrich_pairs, tag_person
from .resolve import distinct_pairs, is_resolved, outcome, resolve_fallback

LOGGER = "spinmatch.audit"

ship_by_value(__name__)

OUTCOMES = ["attempt_1", "attempt_2", "attempt_3", MISSING, ERROR]


def person_pair_counts(plays: DataFrame) -> DataFrame:
    """(personID, artistName, trackName, n_plays), personID from the file name."""
    tagged = plays if PERSON in plays.columns else tag_person(plays)
    return tagged.groupBy(PERSON, *NAME_COLUMNS).agg(F.count(F.lit(1)).alias("n_plays"))


def person_counts(pp: DataFrame) -> DataFrame:
    """Plays per person, (personID, n_plays), from ``person_pair_counts``."""
    return pp.groupBy(PERSON).agg(F.sum("n_plays").alias("n_plays"))


def pair_counts(pp: DataFrame) -> DataFrame:
    """The distinct pairs with their ``n_plays``, from ``person_pair_counts``."""
    return pp.groupBy(*NAME_COLUMNS).agg(F.sum("n_plays").alias("n_plays"))


def _status() -> Column:
    """FOUND, MISSING or ERROR of a resolved pair."""
    return F.when(F.col("trackID").isin(*SENTINELS), F.col("trackID")).otherwise(F.lit("FOUND"))


def _count_statuses() -> list[Column]:
    s = F.col("status")
    return [
        F.count_if(s == "FOUND").alias("found"),
        F.count_if(s == MISSING).alias("missing"),
        F.count_if(s == ERROR).alias("errors"),
    ]


def match_counts(resolved: DataFrame) -> DataFrame:
    """One row with the resolved pairs found, missing and errored."""
    return resolved.select(_status().alias("status")).agg(*_count_statuses())


def pair_statuses(pairs: DataFrame, catalog: Catalog) -> DataFrame:
    """Resolve pairs (carrying their extra columns) and add status and outcome."""
    resolved = resolve_fallback(pairs, catalog.tracks)
    return resolved.withColumn("status", _status()).withColumn(
        "outcome", outcome(F.col("attempt"), F.col("trackID"))
    )


def _attach_pair_table(pp: DataFrame, pair_table: DataFrame, cols: list[str]) -> DataFrame:
    """Join (person, pair) rows to one row per pair, names compared null-safely.

    ``pp`` is already aggregated, so a pair has at most one row per person:
    the largest key holds as many rows as there are people, not plays, and a
    plain shuffle join (with adaptive skew splitting) suffices.
    """
    right = pair_table.select(
        *[F.col(c).alias(f"_p_{c}") for c in NAME_COLUMNS], *cols
    )
    cond = F.col(NAME_COLUMNS[0]).eqNullSafe(F.col(f"_p_{NAME_COLUMNS[0]}")) & F.col(
        NAME_COLUMNS[1]
    ).eqNullSafe(F.col(f"_p_{NAME_COLUMNS[1]}"))
    return pp.join(right, cond, "left").drop(*[f"_p_{c}" for c in NAME_COLUMNS])


def _log_rows(fmt: str):
    def run(rows):
        logger = logging.getLogger(LOGGER)
        for r in rows:
            logger.warning(fmt.format(**r.asDict()))

    return run


def log_each(df: DataFrame, fmt: str) -> None:
    """Log one line per row from the executors; nothing is collected to the driver."""
    df.foreachPartition(_log_rows(fmt))


def match_summary(
    plays: DataFrame, catalog: Catalog, pp: DataFrame | None = None, resolved: DataFrame | None = None
) -> DataFrame:
    """Per person: distinct pairs found, missing and errored (pairs, not plays).

    ``pp`` may give the (person, pair) counts and ``resolved`` the resolved pairs
    when the caller already has them.
    """
    pp = person_pair_counts(plays) if pp is None else pp
    if resolved is None:
        resolved = resolve_fallback(pp.select(*NAME_COLUMNS).distinct(), catalog.tracks)
    per = _attach_pair_table(pp, resolved.withColumn("status", _status()), ["status"])
    return per.groupBy(PERSON).agg(*_count_statuses())


def match_totals(plays: DataFrame, catalog: Catalog) -> DataFrame:
    """One row of run totals: plays and distinct pairs by status."""
    statuses = pair_statuses(distinct_pairs(plays, with_counts=True), catalog)
    s, n = F.col("status"), F.col("n_plays")

    def plays_with(v):
        return F.coalesce(F.sum(F.when(s == v, n)), F.lit(0)).cast("bigint")

    return statuses.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n_plays"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count_if(s == "FOUND").alias("found_pairs"),
        F.count_if(s == MISSING).alias("missing_pairs"),
        F.count_if(s == ERROR).alias("error_pairs"),
        plays_with("FOUND").alias("found_plays"),
        plays_with(MISSING).alias("missing_plays"),
        plays_with(ERROR).alias("error_plays"),
    )


def match_outcome_counts(plays: DataFrame, catalog: Catalog) -> DataFrame:
    """Plays and pairs per outcome (attempt_1..3, MISSING, ERROR); all five rows present."""
    statuses = pair_statuses(distinct_pairs(plays, with_counts=True), catalog)
    o, n = F.col("outcome"), F.col("n_plays")
    sums = statuses.agg(
        *[
            F.struct(
                F.lit(v).alias("outcome"),
                F.coalesce(F.sum(F.when(o == v, n)), F.lit(0)).cast("bigint").alias("n_plays"),
                F.count_if(o == v).alias("n_pairs"),
            ).alias(f"o{i}")
            for i, v in enumerate(OUTCOMES)
        ]
    )
    return sums.select(F.inline(F.array(*[F.col(f"o{i}") for i in range(len(OUTCOMES))])))


def missing_pairs_report(plays: DataFrame, catalog: Catalog) -> DataFrame:
    """Unresolved pairs with their play count and number of distinct people."""
    pp = person_pair_counts(plays)
    per_pair = pp.groupBy(*NAME_COLUMNS).agg(
        F.sum("n_plays").alias("n_plays"), F.count(PERSON).alias("n_people")
    )
    statuses = pair_statuses(per_pair, catalog)
    return statuses.filter(F.col("status").isin(*SENTINELS)).select(
        *NAME_COLUMNS, "status", "n_plays", "n_people"
    )


def enrichment_coverage(plays: DataFrame, catalog: Catalog) -> DataFrame:
    """Per person: plays, matched plays, matched plays lacking features or artist data."""
    pp = person_pair_counts(plays)
    pairs = enrich_pairs(pp.select(*NAME_COLUMNS).distinct(), catalog, features=True, artists=True)
    per = _attach_pair_table(pp, pairs, ["trackID", "duration_ms", "popularity"])
    matched = is_resolved(F.col("trackID"))
    n = F.col("n_plays")

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0)).cast("bigint")

    return per.groupBy(PERSON).agg(
        F.sum(n).cast("bigint").alias("n_plays"),
        total(matched).alias("matched"),
        total(matched & F.col("duration_ms").isNull()).alias("no_features"),
        total(matched & F.col("popularity").isNull()).alias("no_artist"),
    )


def overlong_plays(plays: DataFrame, catalog: Catalog) -> DataFrame:
    """Plays strictly longer than their matched track's duration; unknown durations never flag."""
    tagged = plays if PERSON in plays.columns else tag_person(plays)
    enriched = enrich_history(tagged, catalog, features=True)
    return enriched.filter(F.col("msPlayed") > F.col("duration_ms")).select(
        "source_file",
        "file_pos",
        *NAME_COLUMNS,
        "msPlayed",
        "trackID",
        "duration_ms",
        PERSON,
    )


def overlong_share(plays: DataFrame, catalog: Catalog) -> DataFrame:
    """Per person: plays with known duration, those longer than the track, and the share."""
    tagged = plays if PERSON in plays.columns else tag_person(plays)
    enriched = enrich_history(tagged.select(PERSON, *NAME_COLUMNS, "msPlayed"), catalog, features=True)
    known = F.col("duration_ms").isNotNull()
    agg = enriched.groupBy(PERSON).agg(
        F.count_if(known).alias("n_known"),
        F.count_if(known & (F.col("msPlayed") > F.col("duration_ms"))).alias("n_overlong"),
    )
    return agg.withColumn(
        "share",
        F.when(F.col("n_known") > 0, F.col("n_overlong") / F.col("n_known")),
    )


def artist_consistency(plays: DataFrame, catalog: Catalog) -> DataFrame:
    """Input artist names resolved to more than one (returned_artist, artistID, popularity)."""
    pairs = enrich_pairs(distinct_pairs(plays), catalog, artists=True)
    variants = pairs.select(NAME_COLUMNS[0], "returned_artist", "artistID", "popularity").distinct()
    return (
        variants.groupBy(NAME_COLUMNS[0])
        .agg(F.count(F.lit(1)).alias("n_variants"))
        .filter(F.col("n_variants") > 1)
    )


def row_conservation(plays: DataFrame, catalog: Catalog) -> DataFrame:
    """Per person: plays and distinct pairs before and after enrichment, and whether they agree.

    Afterwards, rows count if they carry a match outcome; every pair has one, found or not.
    """
    tagged = plays if PERSON in plays.columns else tag_person(plays)
    pp = person_pair_counts(tagged)
    plays_in = pp.groupBy(PERSON).agg(
        F.sum("n_plays").cast("bigint").alias("plays_in"),
        F.count(F.lit(1)).alias("pairs_in"),
    )
    history = enrich_history(tagged, catalog, features=True, artists=True)
    plays_out = history.groupBy(PERSON).agg(F.count("trackID").alias("plays_out"))
    pairs_all = enrich_pairs(pp.select(*NAME_COLUMNS).distinct(), catalog, features=True, artists=True)
    matched = pp.select(PERSON, *NAME_COLUMNS).join(
        pairs_all.select(*[F.col(c).alias(f"_p_{c}") for c in NAME_COLUMNS], "trackID"),
        F.col(NAME_COLUMNS[0]).eqNullSafe(F.col(f"_p_{NAME_COLUMNS[0]}"))
        & F.col(NAME_COLUMNS[1]).eqNullSafe(F.col(f"_p_{NAME_COLUMNS[1]}")),
        "inner",
    )
    pairs_out = matched.groupBy(PERSON).agg(F.count("trackID").alias("pairs_out"))

    def on_person(a: DataFrame, b: DataFrame, how: str) -> DataFrame:
        b2 = b.withColumnRenamed(PERSON, "_b_person")
        return a.join(b2, F.col(PERSON).eqNullSafe(F.col("_b_person")), how).drop("_b_person")

    out = on_person(on_person(plays_in, plays_out, "left"), pairs_out, "left")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        PERSON,
        "plays_in",
        F.coalesce("plays_out", zero).alias("plays_out"),
        "pairs_in",
        F.coalesce("pairs_out", zero).alias("pairs_out"),
    )
    return out.withColumn(
        "ok",
        (F.col("plays_in") == F.col("plays_out")) & (F.col("pairs_in") == F.col("pairs_out")),
    )


def duplicate_plays(plays: DataFrame) -> DataFrame:
    """Plays recorded more than once for a person: same time, names and length."""
    tagged = plays if PERSON in plays.columns else tag_person(plays)
    keys = [PERSON, "endTime", *NAME_COLUMNS, "msPlayed"]
    per_file = tagged.groupBy(*keys, "source_file").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy(*keys)
        .agg(F.sum("n").cast("bigint").alias("n_copies"), F.count(F.lit(1)).alias("n_files"))
        .filter(F.col("n_copies") > 1)
    )


def approx_distinct_pairs(plays: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct pairs per person; null names count as values."""
    tagged = plays if PERSON in plays.columns else tag_person(plays)
    pair = F.struct(*[F.col(c) for c in NAME_COLUMNS])
    return tagged.groupBy(PERSON).agg(
        F.approx_count_distinct(pair, rsd).cast("bigint").alias("approx_pairs")
    )


# Batch sizes of the remote feature and artist services.
FEATURE_BATCH = 100
ARTIST_BATCH = 50


def lookup_call_budget(plays: DataFrame, catalog: Catalog) -> DataFrame:
    """Remote calls a run needs: once for the study, and summed per person.

    A pair costs k search calls if found at attempt k, 3 if MISSING, 0 if ERROR.
    Features take ceil(ids / 100) calls and artists ceil(ids / 50).  Per person,
    features are counted from resolved pairs rather than distinct ids.
    """
    pp = person_pair_counts(plays)
    statuses = pair_statuses(pp.select(*NAME_COLUMNS).distinct(), catalog)
    cost = (
        F.when(F.col("trackID") == ERROR, 0)
        .when(F.col("trackID") == MISSING, 3)
        .otherwise(F.col("attempt"))
    )
    pairs = statuses.select(*NAME_COLUMNS, "trackID", "artistID", cost.alias("cost"))
    resolved = is_resolved(F.col("trackID"))

    def batches(n, size):
        return F.ceil(n / F.lit(size)).cast("bigint")

    study = pairs.agg(
        F.coalesce(F.sum("cost"), F.lit(0)).cast("bigint").alias("search_calls"),
        batches(F.count_distinct(F.when(resolved, F.col("trackID"))), FEATURE_BATCH).alias(
            "feature_calls"
        ),
        batches(F.count_distinct(F.when(resolved, F.col("artistID"))), ARTIST_BATCH).alias(
            "artist_calls"
        ),
    ).select(F.lit("study").alias("scope"), "*")
    per = _attach_pair_table(pp, pairs, ["trackID", "artistID", "cost"])
    per_person = per.groupBy(PERSON).agg(
        F.sum("cost").alias("search_calls"),
        batches(F.count_if(resolved), FEATURE_BATCH).alias("feature_calls"),
        batches(F.count_distinct(F.when(resolved, F.col("artistID"))), ARTIST_BATCH).alias(
            "artist_calls"
        ),
    )
    summed = per_person.agg(
        F.lit("per_person").alias("scope"),
        F.coalesce(F.sum("search_calls"), F.lit(0)).cast("bigint").alias("search_calls"),
        F.coalesce(F.sum("feature_calls"), F.lit(0)).cast("bigint").alias("feature_calls"),
        F.coalesce(F.sum("artist_calls"), F.lit(0)).cast("bigint").alias("artist_calls"),
    )
    return study.unionByName(summed)
