"""Joins keep one row per play and per pair, hot keys included."""

from pyspark.sql import functions as F

from spinmatch.operators.enrich import enrich_history, feature_dimension, join_back_to_plays
from spinmatch.operators.resolve import distinct_pairs
from spinmatch.operators.skew import hot_keys, salted_left_join
from spinmatch.tables import Catalog


def test_salted_join_equals_plain_join(spark):
    # One key holds most rows; a null key is a value of its own.
    rows = [("hot", i) for i in range(500)] + [("cold", 1), (None, 2), (None, 3), ("lonely", 4)]
    left = spark.createDataFrame(rows, "k string, v int")
    right = spark.createDataFrame([("hot", "H"), ("cold", "C"), (None, "N")], "k string, r string")
    counts = left.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    hot = hot_keys(counts, ["k"], "n", hot_share=0.1, split_rows=50).collect()
    assert [(r.k, r._splits) for r in hot] == [("hot", 10)]
    got = salted_left_join(left, right, ["k"], counts, "n", ["v"], hot_share=0.1, split_rows=50)
    expected = sorted(((k, v, {"hot": "H", "cold": "C", None: "N"}.get(k)) for k, v in rows), key=repr)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected


def test_hot_key_is_split_over_several_tasks(spark):
    # Without coalescing or broadcasting, the shuffle join shows how rows spread.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    left = spark.createDataFrame([("hot", i) for i in range(400)], "k string, v int").repartition(1)
    right = spark.createDataFrame([("hot", "H")], "k string, r string")
    counts = left.groupBy("k").agg(F.count(F.lit(1)).alias("n"))
    joined = salted_left_join(left, right, ["k"], counts, "n", ["v"], hot_share=0.1, split_rows=40)
    try:
        per_task = joined.rdd.mapPartitions(lambda it: [sum(1 for _ in it)]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(per_task) == 400
    assert max(per_task) < 400


def test_feature_dimension_is_unique_and_skips_empty_payloads(spark, small_root):
    feats = Catalog.load(spark, small_root).features
    dim = feature_dimension(feats)
    assert dim.count() == dim.select("id").distinct().count()
    assert "uri" not in dim.columns
    assert dim.filter(F.col("danceability").isNull() & F.col("type").isNull() & F.col("duration_ms").isNull()).count() == 0


def test_history_keeps_every_play_once(spark, small_root):
    catalog = Catalog.load(spark, small_root)
    plays = spark.read.parquet(f"{small_root}/listen_log.parquet")
    out = enrich_history(plays, catalog, features=True, artists=True, hot_share=0.001, split_rows=20)
    assert out.count() == plays.count()
    assert out.select("source_file", "file_pos").distinct().count() == plays.count()
    assert out.filter(F.col("trackID").isNull()).count() == 0
    assert "id" not in out.columns


def test_null_names_keep_their_error_row(spark, small_root):
    catalog = Catalog.load(spark, small_root)
    plays = spark.createDataFrame(
        [("f", 0, None, "x"), ("f", 1, None, "x"), ("f", 2, "a", None)],
        "source_file string, file_pos int, artistName string, trackName string",
    )
    pairs = distinct_pairs(plays)
    from spinmatch.operators.enrich import enrich_pairs

    out = join_back_to_plays(plays, enrich_pairs(pairs, catalog))
    assert sorted(r.trackID for r in out.collect()) == ["ERROR", "ERROR", "ERROR"]


def test_results_do_not_depend_on_partitioning(spark, small_root):
    catalog = Catalog.load(spark, small_root)
    plays = spark.read.parquet(f"{small_root}/listen_log.parquet")
    cols = ["source_file", "file_pos", "trackID", "duration_ms", "genres", "popularity"]
    runs = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            out = enrich_history(plays.repartition(int(n)), catalog, True, True, hot_share=0.01, split_rows=10)
            runs.append(sorted((tuple(r) for r in out.select(cols).collect()), key=repr))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert runs[0] == runs[1]


def test_schema_depends_on_flags_only(spark, small_root):
    from spinmatch.operators.enrich import enrich_tracks, enrich_tracks_nested

    catalog = Catalog.load(spark, small_root)
    empty = spark.createDataFrame([], "artistName string, trackName string, msPlayed bigint")
    widths = {}
    for features in (False, True):
        for artists in (False, True):
            out = enrich_tracks(empty, catalog, features=features, artists=artists)
            assert out.count() == 0
            assert not {"id", "uri", "track_href", "analysis_url"} & set(out.columns)
            widths[(features, artists)] = len(out.columns)
    assert widths == {(False, False): 6, (True, False): 20, (False, True): 8, (True, True): 22}
    nested = enrich_tracks_nested(empty, catalog)
    assert nested.columns[-3:] == ["artist_genres", "artist_pop", "audio_features"]
    assert enrich_tracks_nested(empty, catalog, features=False, artists=False).columns == [
        "artistName", "trackName", "trackID", "returned_artist", "artistID", "returned_track"]
