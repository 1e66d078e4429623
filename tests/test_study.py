"""TSV output, the per-person study run and its resume rule."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spinmatch.plans import study
from spinmatch.schemas import PLAY_RECORD_SCHEMA_WITH_EPISODE, enriched_play_schema
from spinmatch.sources import tsv
from spinmatch.tables import Catalog


def _write(root, rel, records):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        json.dump(records, fh, ensure_ascii=False)


@pytest.fixture()
def catalog(spark):
    tracks = spark.createDataFrame(
        [("t1", "Song", "a1", "Band", 1), ("t2", "Other", None, "Solo", 1)],
        "track_id string, track_name string, artist_id string, artist_name string, hit_rank bigint",
    )
    feats = spark.createDataFrame(
        [("t1",) + (0.5,) * 2 + (5,) + (0.1,) + (1,) + (0.2,) * 6 + ("audio_features", 1000, 4, "u", "h", "a")],
        "id string, danceability double, energy double, key int, loudness double, mode int, "
        "speechiness double, acousticness double, instrumentalness double, liveness double, "
        "valence double, tempo double, type string, duration_ms bigint, time_signature int, "
        "uri string, track_href string, analysis_url string",
    )
    arts = spark.createDataFrame([("a1", "Band", ["rock", "it's"], 50, 10)],
                                 "id string, name string, genres array<string>, popularity int, followers bigint")
    return Catalog(tracks, feats, arts)


@pytest.fixture()
def export_root(scratch):
    # Made-up listening exports for the test.
    root = os.path.join(scratch, "export")
    for person in ["P1", "P2", "P3", "P10"]:
        _write(root, f"main/{person}_StreamingHistory_music_0.json", [
            {"endTime": "2023-01-01 10:00", "artistName": "Band", "trackName": "Song", "msPlayed": 2000},
            {"endTime": "2023-01-01 10:05", "artistName": "Band", "trackName": "Tab\there \"q\"", "msPlayed": 5},
            {"endTime": "2023-01-01 10:09", "artistName": None, "trackName": "Song", "msPlayed": 7},
        ])
        _write(root, f"main/{person}_StreamingHistory_music_1.json", [
            {"endTime": "2023-01-02 10:00", "artistName": "solo", "trackName": "other", "msPlayed": 1},
        ])
    _write(root, "main/StreamingHistory_music_9.json", [
        {"endTime": "2023-01-03 10:00", "artistName": "Band", "trackName": "Song", "msPlayed": 3},
    ])
    return root


def test_list_literal_round_trip(spark):
    df = spark.createDataFrame([(["a", "it's", "b\\c"],), ([],), (None,)], "g array<string>")
    back = df.select(tsv.parse_list_literal(tsv.list_literal(F.col("g"))).alias("g")).collect()
    assert [r.g for r in back] == [["a", "it's", "b\\c"], [], None]
    cells = [r.c for r in df.select(tsv.cell_text(F.col("g"), is_list=True).alias("c")).collect()]
    assert cells == ["['a', 'it\\'s', 'b\\\\c']", "[]", "NA"]


def test_study_writes_each_person_once_and_resumes(spark, export_root, scratch, catalog):
    out = os.path.join(scratch, "out")
    os.makedirs(out)
    open(os.path.join(out, "P2_hydrated.tsv"), "w").close()      # finished earlier, 0 bytes
    open(os.path.join(out, "P3_hydrated.tsv.partial"), "w").close()  # not finished
    committed = []

    class Stop(Exception):
        pass

    def stop_after_one(person):
        committed.append(person)
        raise Stop()

    def finished():
        return {r.personID for r in study.finished_people(study.list_output_folder(spark, out)).collect()}

    with pytest.raises(Stop):
        study.enrich_study(spark, export_root, out, catalog, on_commit=stop_after_one, log_summary=False)
    after_stop = finished()
    assert len(committed) == 1 and set(committed) <= after_stop
    assert not any(n.startswith("_staging") for n in os.listdir(out))
    second = study.enrich_study(spark, export_root, out, catalog, log_summary=False)
    assert set(second.written) == {"P1", "P10", "P3"} - after_stop
    assert {r.personID for r in second.skipped.collect()} == after_stop
    third = study.enrich_study(spark, export_root, out, catalog, log_summary=False)
    assert third.written == []
    entries = sorted(n for n in os.listdir(out) if not n.startswith("_"))
    assert entries == ["P10_hydrated.tsv", "P1_hydrated.tsv", "P2_hydrated.tsv",
                       "P3_hydrated.tsv", "P3_hydrated.tsv.partial"]
    schema = enriched_play_schema(True, True)
    fields = [f for f in schema.fields if f.name not in ("source_file", "file_pos")]
    from pyspark.sql.types import StringType, StructField, StructType

    read_schema = StructType(fields[:4] + [StructField("episodeName", StringType())] + fields[4:])
    back = tsv.read_tsv(spark, os.path.join(out, "P1_hydrated.tsv"), read_schema).collect()
    assert len(back) == 4
    names = {(r.artistName, r.trackName): r for r in back}
    assert names[("Band", "Tab\there \"q\"")].trackID == "MISSING"
    assert names[("Band", "Song")].genres == ["rock", "it's"] and names[("Band", "Song")].key == 5
    assert names[(None, "Song")].trackID == "ERROR"
    assert names[("solo", "other")].artistID is None and names[("solo", "other")].returned_artist == "Solo"
    assert {r.personID for r in back} == {"P1"}


def test_pooled_folder_replaces_its_output(spark, scratch, catalog):
    root = os.path.join(scratch, "pooled-export")
    # Made-up pooled exports for the test.
    _write(root, "pooled/StreamingHistory_music_0.json", [
        {"endTime": "2023-01-01 10:00", "artistName": "Band", "trackName": "Song", "msPlayed": 2000}])
    out = os.path.join(scratch, "pooled-out")
    os.makedirs(out)
    with open(os.path.join(out, "hydrated.tsv"), "w") as fh:
        fh.write("older\n")
    run = study.enrich_study(spark, root, out, catalog, folder="pooled")
    assert run.mode == "pooled" and "personID" not in run.rows.columns
    back = tsv.read_tsv(spark, os.path.join(out, "hydrated.tsv"), run.rows.schema).collect()
    assert len(back) == 1 and back[0].trackID == "t1"


@pytest.mark.parametrize("name", ["StreamingHistory_music_0.json", "P1_StreamingHistory0.json"])
def test_extra_export_fields_reach_the_output(spark, scratch, catalog, name):
    root, out = os.path.join(scratch, "extra-export"), os.path.join(scratch, "extra-out")
    # Made-up export with a field of its own.
    _write(root, f"main/{name}", [
        {"endTime": "2023-01-01 10:00", "artistName": a, "trackName": "Song", "msPlayed": 2000, "device": d}
        for a, d in (("Band", "phone"), ("Nobody", None), (None, "car"))])
    schema = StructType([*PLAY_RECORD_SCHEMA_WITH_EPISODE.fields, StructField("device", StringType())])
    run = study.enrich_study(spark, root, out, catalog, schema=schema)
    entry = tsv.POOLED_ENTRY if run.mode == "pooled" else "P1_hydrated.tsv"
    back = tsv.read_tsv(spark, os.path.join(out, entry), run.rows.schema).collect()
    assert {(r.device, r.trackID) for r in back} == {("phone", "t1"), (None, "MISSING"), ("car", "ERROR")}


def test_hot_person_is_written_by_several_tasks(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    # Made-up rows: P1 holds most of them.
    rows = [("P1", f"f{i % 40}", i) for i in range(4000)] + [("P2", "g", i) for i in range(10)]
    df = spark.createDataFrame(rows, StructType([
        StructField("personID", StringType()), StructField("source_file", StringType()),
        StructField("file_pos", LongType())]))
    out = os.path.join(scratch, "hot-out")
    # Small test data would otherwise be coalesced into one task.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        written = tsv.write_per_person(df, out, order=["source_file", "file_pos"], split_rows=500)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(written) == ["P1", "P2"]
    parts = [n for n in os.listdir(os.path.join(out, "P1_hydrated.tsv")) if n.startswith("part-")]
    assert len(parts) > 1
    back = spark.read.options(**tsv.TSV_READ_OPTIONS).schema(df.schema).csv(os.path.join(out, "P1_hydrated.tsv"))
    assert back.count() == 4000
    assert len([n for n in os.listdir(os.path.join(out, "P2_hydrated.tsv")) if n.startswith("part-")]) == 1


def test_command_line_runs_a_study(spark, export_root, scratch, capsys):
    from spinmatch.__main__ import main

    out = os.path.join(scratch, "cli-out")
    catalogue = os.path.join(scratch, "catalogue")
    # Made-up catalogue tables for the test.
    spark.createDataFrame(
        [("t1", "Song", "a1", "Band", 1)],
        "track_id string, track_name string, artist_id string, artist_name string, hit_rank bigint",
    ).write.parquet(os.path.join(catalogue, "track_catalog.parquet"))
    spark.createDataFrame([("t1", 0.5)], "id string, danceability double").write.parquet(
        os.path.join(catalogue, "track_features.parquet"))
    spark.createDataFrame([("a1", ["rock"], 5)], "id string, genres array<string>, popularity int").write.parquet(
        os.path.join(catalogue, "artist_catalog.parquet"))
    main(["--export", export_root, "--output", out, "--catalog", catalogue, "--no-features"])
    assert "mode=per_person written=4" in capsys.readouterr().out
    assert sorted(n for n in os.listdir(out) if not n.startswith("_")) == [
        "P10_hydrated.tsv", "P1_hydrated.tsv", "P2_hydrated.tsv", "P3_hydrated.tsv"]


def test_malformed_export_is_named(spark, scratch, catalog):
    root = os.path.join(scratch, "bad-export")
    _write(root, "main/P1_StreamingHistory_music_0.json", [
        {"endTime": "2023-01-01 10:00", "artistName": "Band", "trackName": "Song", "msPlayed": 1}])
    # A deliberately truncated file, made up for the test.
    path = os.path.join(root, "main/P2_StreamingHistory_music_0.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write('[{"endTime": "2023-01-01 10:00", "artistName": "Ba')
    with pytest.raises(study.MalformedExportError) as caught:
        study.enrich_study(spark, root, os.path.join(scratch, "bad-out"), catalog, log_summary=False)
    assert caught.value.files == ["main/P2_StreamingHistory_music_0.json"]
    assert not os.path.exists(os.path.join(scratch, "bad-out", "P1_hydrated.tsv"))


def test_output_inventory_counts_committed_rows(spark, export_root, scratch, catalog):
    out = os.path.join(scratch, "inv-out")
    os.makedirs(out)
    open(os.path.join(out, "P2_hydrated.tsv"), "w").close()  # an earlier, empty entry
    study.enrich_study(spark, export_root, out, catalog, log_summary=False)
    got = {r.personID: r.n_rows for r in study.output_inventory(spark, out).collect()}
    assert got == {"P1": 4, "P10": 4, "P3": 4, "P2": 0}


def test_entries_hold_nothing_but_whole_part_files(spark, tmp_path):
    import glob

    rows = [("P1", 'a "b"\tc\nd', None, 1), ("P1", "", [], 2), ("Zoë %2F", "e", ["it's"], None)]
    df = spark.createDataFrame(rows, "personID string, t string, g array<string>, n int")
    out = str(tmp_path / "out")
    assert sorted(tsv.write_per_person(df, out, order=["n"])) == ["P1", "Zoë %2F"]
    tsv.write_entry(df.coalesce(1).sortWithinPartitions("n"), str(tmp_path / "pooled"))
    assert sorted(os.listdir(out)) == ["P1_hydrated.tsv", "Zoë %2F_hydrated.tsv"]
    parts = [os.path.join(out, entry, name) for entry in os.listdir(out) for name in os.listdir(os.path.join(out, entry))]
    assert len(parts) == 2 and all(os.path.basename(p).startswith("part-") for p in parts)
    # Cells are written as in a pooled entry.
    pooled = open(glob.glob(str(tmp_path / "pooled" / "part-*"))[0], newline="").read().splitlines(keepends=True)
    lines = [line for p in parts for line in open(p, newline="").read().splitlines(keepends=True)]
    assert sorted(lines) == sorted([pooled[0], *pooled])
