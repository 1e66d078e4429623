"""Suggestions by spelling, matches by play length and searches by words."""

import math
import random

from pyspark.sql import functions as F

from spinmatch.operators.playlength import rematch_by_play_length
from spinmatch.operators.ranked import ranked_search_match
from spinmatch.operators.resolve import distinct_pairs, resolve_fallback
from spinmatch.operators.spelling import nearest_spellings, suggest_missing_matches
from spinmatch.operators.wordsearch import search_by_words
from spinmatch.tables import Catalog, play_log

TRACKS = "track_id string, track_name string, artist_id string, artist_name string, hit_rank long"


def edits(a, b):
    """Fewest characters to insert, delete or replace to turn a into b."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def closest(artist, track, tracks, limit=4):
    """(distance, hit_rank, track_id) of the closest of (track_id, track, artist, rank), or None."""
    options = [
        (edits(artist, a) + edits(track, t), rank, i) for i, t, a, rank in tracks
        if abs(len(artist) - len(a)) + abs(len(track) - len(t)) <= limit
    ]
    return min((o for o in options if o[0] <= limit), default=None)


def test_spellings_equal_brute_force_on_made_up_names(spark):
    rng = random.Random(6)
    for letters in ("ab", "abcé日 "):
        def name(n):
            return "".join(rng.choices(letters, k=rng.randint(0, n)))

        tracks = [(f"t{i}", name(9), None, name(6), rng.randint(0, 3)) for i in range(120)]
        names = [(name(6), name(9)) for _ in range(120)] + [(None, "a"), ("a" * 40, "b" * 300)]
        tracks.append(("long", "b" * 298, None, "a" * 39 + "c", 1))
        got = nearest_spellings(
            spark.createDataFrame(names, "artistName string, trackName string"), spark.createDataFrame(tracks, TRACKS)
        ).collect()
        slim = [(i, t, a, rank) for i, t, _, a, rank in tracks]
        want = {n: closest(*n, slim) for n in set(names) if None not in n}
        assert {(r.key_artist, r.key_track): (r.distance, r.hit_rank, r.track_id) for r in got} == {
            n: best for n, best in want.items() if best
        }


def test_pieces_of_names_are_never_broadcast(spark, capsys):
    names = spark.createDataFrame([("Band", "Sonk")], "artistName string, trackName string")
    got = nearest_spellings(names, spark.createDataFrame([("t1", "Song", None, "Band", 1)], TRACKS))
    assert [r.distance for r in got.collect()] == [1]
    got.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [_id" in plan and "Broadcast" not in plan


def test_suggestions_equal_brute_force_on_the_small_tables(spark, small_root):
    plays, catalog = play_log(spark, small_root), Catalog.load(spark, small_root)
    got = suggest_missing_matches(plays, catalog).collect()
    lower = [F.lower(c).alias(c) for c in ("artist_name", "track_name")]
    tracks = [(r.track_id, r.track_name, r.artist_name, r.hit_rank) for r in
              catalog.tracks.select("track_id", "hit_rank", *lower).collect()]
    missing = resolve_fallback(distinct_pairs(plays, with_counts=True), catalog.tracks).filter("trackID = 'MISSING'")
    want = {}
    for r in missing.select("*", F.lower("artistName").alias("a"), F.lower("trackName").alias("t")).collect():
        best = closest(r.a, r.t, tracks)
        want[r.artistName, r.trackName] = (r.n_plays, *((best[2], best[0]) if best else (None, None)))
    assert {(r.artistName, r.trackName): (r.n_plays, r.suggested_trackID, r.distance) for r in got} == want
    assert any(r.distance for r in got) and all(r.distance != 0 for r in got)


def test_play_lengths_choose_the_recording(spark):
    tracks = [("short", "Song", "x", "Band", 0), ("long", "SONG", "x", "band", 3), ("none", "Song", "x", "Band", 1),
              ("solo", "Other", "x", "Band", 0), ("alt", "Other", "x", "Band", 1)]
    features = spark.createDataFrame(
        [("short", 100), ("long", 300), ("alt", 100)], "id string, duration_ms int"
    )
    for c in ("danceability", "energy", "loudness", "speechiness", "acousticness", "instrumentalness", "liveness",
              "valence", "tempo", "key", "mode", "time_signature", "type"):
        features = features.withColumn(c, F.lit(None).cast("string"))
    # A very common pair: its plays are counted by length before they are sorted.
    common = spark.range(50_000).select(
        F.lit("Band").alias("artistName"), F.lit("Song").alias("trackName"), (100 + F.col("id") % 2).alias("msPlayed")
    )
    rare = spark.createDataFrame([("Band", "Other", 500), ("band", "song", 100), (None, "Song", 1)], "artistName string, trackName string, msPlayed long")
    rows = rematch_by_play_length(common.union(rare), Catalog(spark.createDataFrame(tracks, TRACKS), features)).collect()
    assert {tuple(r) for r in rows} == {
        ("Band", "Song", "short", "long", 50_000, 25_000, 0),
        ("band", "song", "short", "short", 1, 0, 0),
        ("Band", "Other", "solo", "solo", 1, None, None),
    }


def test_words_find_names_with_missing_extra_and_version_words(spark):
    tracks = [
        ("y", "Yesterday", "b", "The Beatles", 1), ("y2", "Yesterday", "b", "The Beatles", 2),
        ("once", "Yesterday Once More", "c", "Carpenters", 0), ("who", "My Generation", "w", "The Who", 0),
        ("live", "Café del Mar (Live)", "e", "Énergie 52", 0), ("intro", "Intro", "i", "The Intros", 0),
    ]
    names = [
        ("Beatles", "Yesterday"), ("The Beatles", "Yesterday - Remastered 2009"), ("the beatles band", "yesterday"),
        ("Energie 52", "Cafe del Mar"), ("The Who", "Yesterday"), ("Unknown Artist", "Track 07"), ("The", "Intro"),
        ("!!!", "Yesterday"), ("The Beatles", "YESTERDAY"), (None, "Yesterday"),
    ]
    pairs = spark.createDataFrame(names, "artistName string, trackName string")
    rows = ranked_search_match(pairs, spark.createDataFrame(tracks, TRACKS)).collect()
    got = {(r.artistName, r.trackName): r for r in rows}
    assert len(rows) == len(names)
    found = {n: got[n].trackID for n in names}
    assert found == {
        names[0]: "y", names[1]: "y", names[2]: "y", names[3]: "live", names[4]: "MISSING", names[5]: "MISSING",
        names[6]: "MISSING", names[7]: "MISSING", names[8]: "y", names[9]: "ERROR",
    }
    assert got[names[8]].score == 1 and got[names[8]].match_rule == "exact" and got[names[5]].score is None
    assert all(0.5 <= got[n].score < 1 and got[n].match_rule == "words" for n in names[:4])


def test_rare_words_alone_find_every_track_that_scores_enough(spark):
    """Looking up rare words only gives the scores of comparing all names with all tracks."""
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(12) for _ in range(12 - i)]

    def name(n):
        return " ".join(rng.choices(vocabulary, k=rng.randint(1, n)))

    tracks = {(name(3), name(5)): f"t{i}" for i in range(150)}
    names = {(name(3), name(5)) for _ in range(60)}
    counts = {}
    for key in tracks:
        for field, text in enumerate(key):
            for w in set(text.split()):
                counts[field, w] = counts.get((field, w), 0) + 1

    def alike(field, a, b):
        a, b = ({w: math.log1p(len(tracks) / counts.get((field, w), 1)) for w in x.split()} for x in (a, b))
        return sum(a[w] for w in a.keys() & b) / sum((a | b).values())

    want = {}
    for n in names:
        best = max(alike(0, n[0], k[0]) * alike(1, n[1], k[1]) for k in tracks)
        if best >= 0.5:
            want[n] = round(best, 5)
    table = spark.createDataFrame([(i, t, None, a, 1) for (a, t), i in tracks.items()], TRACKS)
    got = search_by_words(spark.createDataFrame(list(names), "artistName string, trackName string"), table).collect()
    assert {(r.artistName, r.trackName): round(r.score, 5) for r in got} == want
