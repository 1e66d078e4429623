"""Ordering, estimates, ranked matching, the resolution cache and the export stream."""

import json
import os

from pyspark.sql import functions as F

from spinmatch.operators.audit import approx_distinct_pairs
from spinmatch.operators.enrich import tag_person
from spinmatch.operators.ranked import ranked_search_match
from spinmatch.operators.resolve import distinct_pairs, resolve_fallback
from spinmatch.tables import Catalog


def test_approx_distinct_pairs_within_tolerance(spark, mid_root):
    plays = spark.read.parquet(f"{mid_root}/listen_log.parquet")
    approx = {r.personID: r.approx_pairs for r in approx_distinct_pairs(plays).collect()}
    exact = {
        r.personID: r.n
        for r in tag_person(plays).select("personID", "artistName", "trackName").distinct()
        .groupBy("personID").agg(F.count(F.lit(1)).alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    errors = [abs(approx[p] - exact[p]) / exact[p] for p in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_ranked_match_forgives_case_accents_and_punctuation(spark):
    tracks = spark.createDataFrame(
        [("t1", "Don't Stop", "a1", "Café Band", 2), ("t2", "Dont Stop", "a1", "Cafe Band", 1)],
        "track_id string, track_name string, artist_id string, artist_name string, hit_rank bigint",
    )
    plays = spark.createDataFrame(
        [("Café Band", "Don't Stop"), ("CAFE BAND", "Don’t  Stop"), (" cafe band\t", "dont stop"), ("X", "Y"), (None, "Y")],
        "artistName string, trackName string",
    )
    got = {(r.artistName, r.trackName): r for r in ranked_search_match(distinct_pairs(plays), tracks).collect()}
    assert got[("Café Band", "Don't Stop")].trackID == "t1" and got[("Café Band", "Don't Stop")].match_rule == "exact"
    loose = got[("CAFE BAND", "Don’t  Stop")]
    assert loose.match_rule == "normalized" and loose.trackID == "t2"
    assert got[(" cafe band\t", "dont stop")].match_level == 4
    assert got[("X", "Y")].trackID == "MISSING" and got[(None, "Y")].trackID == "ERROR"


def test_match_level_counts_cover_every_play(spark, small_root):
    from spinmatch.operators.ranked import match_level_counts

    plays = spark.read.parquet(f"{small_root}/listen_log.parquet")
    rows = {r.rule: r for r in match_level_counts(plays, Catalog.load(spark, small_root).tracks).collect()}
    assert sum(r.n_plays for r in rows.values()) == plays.count()
    assert sum(r.n_pairs for r in rows.values()) == distinct_pairs(plays).count()
    exact = resolve_fallback(distinct_pairs(plays), Catalog.load(spark, small_root).tracks)
    assert rows["exact"].n_pairs == exact.filter("attempt = 1").count()
    assert rows["ERROR"].n_pairs == exact.filter("trackID = 'ERROR'").count() > 0
