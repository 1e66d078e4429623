"""Resolution rules on small made-up play tables."""

import pytest

from spinmatch.operators.resolve import (
    MissingColumnError,
    distinct_pairs,
    fallback_names,
    match_status,
    require_key_columns,
    resolve_fallback,
    search_queries,
    top1_hit,
)

CATALOG = [
    # track_id, track_name, artist_id, artist_name, hit_rank
    ("t1", "Dont Stop", "a1", "Band", 5),
    ("t2", "dont stop", "a1", "Band", 3),
    ("t3", "A B", "a2", "Duo", 1),
    ("t4", "Solo", None, "Nobody", 1),
    ("t0", "Solo", None, "nobody", 1),
]
CATALOG_SCHEMA = "track_id string, track_name string, artist_id string, artist_name string, hit_rank bigint"


@pytest.fixture()
def tracks(spark):
    return spark.createDataFrame(CATALOG, CATALOG_SCHEMA)


def _plays(spark, rows):
    return spark.createDataFrame(rows, "artistName string, trackName string")


def test_missing_name_column_fails(spark):
    df = spark.createDataFrame([(1, 2)], "col1 int, col2 int")
    with pytest.raises(MissingColumnError):
        require_key_columns(df)
    with pytest.raises(KeyError):
        distinct_pairs(spark.createDataFrame([("x",)], "artistname string"))


def test_distinct_pairs_are_exact_and_keep_nulls(spark):
    plays = _plays(spark, [("A", "Song"), ("A", "Song "), ("A", "Song"), ("A", None), ("A", None), (None, None)])
    got = sorted(distinct_pairs(plays).collect(), key=str)
    assert len(got) == 4


def test_top1_prefers_lowest_rank_then_id(spark, tracks):
    rows = {(r.key_artist, r.key_track): r.track_id for r in top1_hit(tracks).collect()}
    assert rows[("band", "dont stop")] == "t2"
    assert rows[("nobody", "solo")] == "t0"


def test_fallback_attempts_and_sentinels(spark, tracks):
    plays = _plays(
        spark,
        [
            ("BAND", "Dont Stop"),       # attempt 1, case-insensitive
            ("Band", "Don't Stop"),      # attempt 2
            ("Duo", "A - B"),            # attempt 3
            ("Band", "Don't - Stop"),    # needs both removals: missing
            ("Band", "Don’t Stop"),  # U+2019 is not removed: missing
            (None, "Solo"),              # null name: error
            ("Nobody", "Solo"),          # hit without an artist id
        ],
    )
    got = {(r.artistName, r.trackName): r for r in resolve_fallback(distinct_pairs(plays), tracks).collect()}
    assert got[("BAND", "Dont Stop")].trackID == "t2" and got[("BAND", "Dont Stop")].attempt == 1
    assert got[("Band", "Don't Stop")].attempt == 2
    assert got[("Duo", "A - B")].trackID == "t3" and got[("Duo", "A - B")].attempt == 3
    assert got[("Band", "Don't - Stop")].trackID == "MISSING"
    assert got[("Band", "Don’t Stop")].trackID == "MISSING"
    err = got[(None, "Solo")]
    assert err.trackID == "ERROR" and err.attempt is None and err.returned_artist is None
    nobody = got[("Nobody", "Solo")]
    assert nobody.trackID == "t0" and nobody.artistID is None and nobody.returned_artist == "nobody"
    statuses = {r.trackID: r.status for r in match_status(resolve_fallback(distinct_pairs(plays), tracks)).collect()}
    assert statuses["MISSING"] == "MISSING" and statuses["ERROR"] == "ERROR" and statuses["t2"] == "FOUND"


def test_strip_text_is_not_cumulative(spark):
    plays = _plays(spark, [(" O'Neil - X ", "it's - a")])
    got = {r.removed: (r.clean_artist, r.clean_track) for r in fallback_names(distinct_pairs(plays)).collect()}
    assert got["'"] == (" ONeil - X ", "its - a")
    assert got["- "] == (" O'Neil X ", "it's a")


def test_search_query_is_null_for_null_name(spark):
    plays = _plays(spark, [("a:b", "c"), (None, "c")])
    got = {(r.artistName, r.attempt): r.query for r in search_queries(distinct_pairs(plays)).collect()}
    assert got[("a:b", 1)] == "artist:a:b track:c"
    assert got[(None, 1)] is None


def test_empty_input_keeps_schema(spark, tracks):
    empty = _plays(spark, [])
    out = resolve_fallback(distinct_pairs(empty), tracks)
    assert out.columns == [
        "artistName", "trackName", "trackID", "returned_artist", "artistID", "returned_track", "attempt"
    ]
    assert out.count() == 0
