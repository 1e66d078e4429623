"""Reading an export folder: listing, person ids, malformed files, hidden names."""

import json
import os

import pytest
from pyspark.sql import functions as F

from spinmatch.functions.names import person_id_of
from spinmatch.sources import history


def _write(root, rel, body):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(body if isinstance(body, str) else json.dumps(body, ensure_ascii=False, indent=2))


def _rec(t, a, n, ms):
    return {"endTime": t, "artistName": a, "trackName": n, "msPlayed": ms}


@pytest.fixture()
def export_root(scratch):
    # Made-up exports for the test.
    _write(scratch, "main/P1_StreamingHistory_music_0.json", [_rec("2023-01-01 10:00", "A", "x", 1), _rec("2023-01-01 10:01", None, "y", 2)])
    _write(scratch, "main/P10_StreamingHistory_music_0.json", [_rec("2023-01-02 10:00", "B", "z", 3)])
    _write(scratch, "main/P1_StreamingHistory_music_1.json", [])
    _write(scratch, "main/_P7_StreamingHistory_music_2.json", [_rec("2023-01-03 10:00", "C", "w\tv", 4)])
    _write(scratch, "main/P1_StreamingHistory3.json", [_rec("2023-01-04 10:00", "D", "q", 5)])
    _write(scratch, "main/P2_StreamingHistory_music_4.JSON", [_rec("2023-01-05 10:00", "E", "r", 6)])
    _write(scratch, "main/notes.txt", "not json")
    _write(scratch, "main/P3_StreamingHistory_music_5.json", [dict(_rec("2023-01-06 10:00", "F", "Ω", 7), episodeName="ep")])
    _write(scratch, "incoming/P4_StreamingHistory_music_6.json", '[\n  {"endTime": "2023')
    return scratch


def test_person_id_rule(spark):
    names = ["P12_StreamingHistory_music_0.json", "P12_StreamingHistory3.json",
             "StreamingHistory_music_4.json", "_P7_StreamingHistory_music_11.json",
             "P9_StreamingHistory_music_7.JSON"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r.p for r in df.select(person_id_of(F.col("n")).alias("p")).collect()]
    assert got == ["P12", None, None, None, None]


def test_listing_keeps_hidden_json_names(spark, export_root):
    names = {r.file_name for r in history.list_history_files(spark, export_root).collect()}
    assert "_P7_StreamingHistory_music_2.json" in names
    assert "P2_StreamingHistory_music_4.JSON" not in names and "notes.txt" not in names


def test_read_history_reads_all_json_records(spark, export_root):
    df = history.read_history(spark, export_root, "main")
    rows = {(r.file_name, r.file_pos): r for r in df.collect()}
    assert len(rows) == 6
    assert rows[("_P7_StreamingHistory_music_2.json", 0)].trackName == "w\tv"
    assert rows[("P1_StreamingHistory_music_0.json", 1)].artistName is None
    assert rows[("P3_StreamingHistory_music_5.json", 0)].episodeName == "ep"


def test_person_read_never_uses_a_prefix(spark, export_root):
    df = history.read_history(spark, export_root, "main", person="P1")
    assert {r.file_name for r in df.collect()} == {"P1_StreamingHistory_music_0.json"}
    assert {r.personID for r in df.collect()} == {"P1"}


def test_malformed_file_fails_the_read(spark, export_root):
    with pytest.raises(Exception):
        history.read_history(spark, export_root, "incoming").collect()


def test_validation_reports_without_failing(spark, export_root):
    got = {r.source_file: (r.status, r.n_records) for r in history.validate_export_files(spark, export_root).collect()}
    assert got["incoming/P4_StreamingHistory_music_6.json"] == ("malformed", None)
    assert got["main/P1_StreamingHistory_music_1.json"] == ("empty", 0)
    assert got["main/notes.txt"] == ("ignored_extension", None)
    assert got["main/P1_StreamingHistory_music_0.json"] == ("ok", 2)


def test_names_with_spaces_plus_and_percent_survive(spark, scratch):
    # Made-up export file names with characters that paths encode.
    name = "P5_Streaming History+x %41_music_0.json"
    _write(scratch, f"main/{name}", [_rec("2023-01-01 10:00", "A", "x", 1)])
    listed = {r.file_name for r in history.list_history_files(spark, scratch).collect()}
    assert listed == {name}
    read = history.read_history(spark, scratch, "main").collect()
    assert [r.file_name for r in read] == [name]


def test_many_small_files_are_read_by_few_tasks_that_parse_each_once(spark, tmp_path):
    folder = tmp_path / "main"
    folder.mkdir()
    for n in range(400):
        (folder / f"P{n}_StreamingHistory_music_0.json").write_text('[{"trackName": "One", "msPlayed": 1}]')
    plays = history.read_history(spark, str(tmp_path), "main")
    assert plays.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert plays._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1
    assert plays.groupBy("trackName", "msPlayed").count().collect() == [("One", 1, 400)]
