"""Plays that wait for the catalogue, and song counts that grow by month."""

import os
from collections import Counter

from pyspark.sql import functions as F

from spinmatch.plans import monthly_songs
from spinmatch.streaming import waiting

PLAYS = "source_file string, file_pos int, artistName string, trackName string"
TRACKS = "track_id string, track_name string, artist_id string, artist_name string, hit_rank long"


def sent(spark, state, ended=False):
    return {(r.file_pos, r.trackID, r.sent_at) for r in waiting.sent_plays(spark, state, ended).collect()}


def test_plays_wait_for_their_track_and_are_sent_once(spark, scratch):
    state = f"{scratch}/state"
    plays = [[(0, "One"), (1, "Two"), (2, "Never"), (3, None), (4, "It's")], [(5, "One")], [], [(6, "Two"), (7, "Never")]]
    tracks = [[("a", "One", 5)], [("b", "One", 1), ("c", "Its", 1)], [("d", "two", 1)], [("e", "It's", 1)]]
    for i, (p, t) in enumerate(zip(plays, tracks)):
        batch = (
            spark.createDataFrame([("f", n, "Band", name) for n, name in p], PLAYS),
            spark.createDataFrame([(id, name, None, "band", rank) for id, name, rank in t], TRACKS),
        )
        for _ in range(2):  # a batch that Spark repeats changes nothing
            waiting.process_batch(*batch, state, i, wait=2)
    want = {(0, "a", 0), (3, "ERROR", 0), (5, "b", 1), (4, "c", 1), (1, "d", 2), (2, "MISSING", 2), (6, "d", 3)}
    assert sent(spark, state) == want
    assert sent(spark, state, ended=True) == want | {(7, "MISSING", 3)}
    assert waiting.sent_plays(spark, state, ended=True).count() == 8


def test_a_restarted_stream_goes_on_where_it_stopped(spark, scratch):
    def deliver(n, plays, tracks):
        spark.createDataFrame([("f", i, "Band", t) for i, t in plays], PLAYS).coalesce(1).write.parquet(f"{scratch}/in/{n}/p")
        spark.createDataFrame([(t, t, None, "Band", 1) for t in tracks], TRACKS).coalesce(1).write.parquet(f"{scratch}/in/{n}/t")
        for kind in "pt":
            os.makedirs(f"{scratch}/{kind}", exist_ok=True)
            for file in os.listdir(f"{scratch}/in/{n}/{kind}"):
                if file.endswith(".parquet"):
                    os.rename(f"{scratch}/in/{n}/{kind}/{file}", f"{scratch}/{kind}/{n}-{file}")

    def run():
        streams = (spark.readStream.schema(s).parquet(f"{scratch}/{k}") for k, s in (("p", PLAYS), ("t", TRACKS)))
        waiting.start_waiting_stream(*streams, f"{scratch}/state", f"{scratch}/progress").awaitTermination()

    deliver(0, [(0, "One"), (1, "Two")], ["One"])
    run()
    run()  # nothing new
    deliver(1, [(2, "Three")], ["Two"])
    run()
    assert sent(spark, f"{scratch}/state") == {(0, "One", 0), (1, "Two", 1)}


def test_months_are_read_once_and_counts_stay_close(spark, scratch):
    table, heard, plays = f"{scratch}/sketches", {}, Counter()
    for i in range(12):
        month = f"2024-{i + 1:02}"
        rows = spark.range(3000 * i, 3000 * i + 6000).select(
            F.concat(F.lit("main/P"), F.col("id") % 2, F.lit("_a_b_0.json")).alias("source_file"),
            F.when(F.col("id") % 7 > 0, F.lit("x")).alias("artistName"), F.col("id").cast("string").alias("trackName"),
        )
        assert monthly_songs.add_month(rows, month, table)
        for person in ("P0", "P1"):
            plays[person] += 3000
            heard[person, month] = plays[person], 1500 * i + 3000
        heard[None, month] = 6000 * (i + 1), 3000 * i + 6000
    assert not monthly_songs.add_month(rows, "2024-03", table)
    got = {(r.personID, r.month): (r.n_plays, r.approx_pairs) for r in monthly_songs.distinct_songs_by_month(spark, table).collect()}
    assert got.keys() == heard.keys()
    for key, (n, pairs) in heard.items():
        assert got[key][0] == n and abs(got[key][1] / pairs - 1) < 0.06
