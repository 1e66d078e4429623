"""Damaged export files never give a smaller study without an error."""

import os

import pytest

from spinmatch.sources import history, tsv

RECORD = '{"endTime": "2024-01-01 10:00", "artistName": "A", "trackName": "T", "msPlayed": 5}'

# Deliberately damaged and odd file bodies, made up for this test.
BODIES = {
    "good": (f"[{RECORD}]", "ok"),
    "pretty": (f"[\n  {RECORD},\n  {RECORD}\n]\n", "ok"),
    "odd_values": (f'[{RECORD[:-2]}1234.5}}, {{"msPlayed": "x", "artistName": 7}}, {{}}]', "ok"),
    "none": ("[]", "empty"),
    "zero_bytes": ("", "malformed"),
    "blank": ("  \n", "malformed"),
    "bare_object": (RECORD, "malformed"),
    "two_arrays": (f"[{RECORD}][{RECORD}]", "malformed"),
    "trailing": (f'[{RECORD}] {{"a', "malformed"),
    "truncated": (f"[{RECORD}, {{", "malformed"),
    "null_element": (f"[null, {RECORD}]", "malformed"),
    "text_element": ('["{x"]', "malformed"),
}


@pytest.mark.parametrize("kind", sorted(BODIES))
def test_read_fails_exactly_when_malformed(spark, scratch, kind):
    body, status = BODIES[kind]
    os.makedirs(f"{scratch}/main")
    with open(f"{scratch}/main/P1_StreamingHistory_music_0.json", "w", encoding="utf-8") as f:
        f.write(body)
    (row,) = history.validate_export_files(spark, scratch).collect()
    assert row.status == status
    assert history.list_history_files(spark, scratch).count() == 1
    records = history.read_history(spark, scratch, "main")
    if status == "malformed":
        with pytest.raises(Exception, match="MALFORMED_RECORD"):
            records.collect()
    else:
        assert records.count() == row.n_records


def test_records_with_values_of_another_type_keep_what_fits(spark):
    body = '[{"msPlayed": 1234.5, "artistName": 7}, {"msPlayed": "x"}, {"msPlayed": 9007199254740993}]'
    bodies = spark.createDataFrame([("main/a.json", body)], "source_file string, body string")
    rows = history.parse_records(bodies).orderBy("file_pos").collect()
    assert [(r.msPlayed, r.artistName) for r in rows] == [(1234, "7"), (None, None), (9007199254740993, None)]


def test_writer_takes_any_id_and_replaces_only_its_people(spark, scratch):
    out = f"{scratch}/out"
    first = [("José", "x"), ("Anna Maria", "x"), ("a+b", "x"), ("50%", "x")]
    tsv.write_per_person(spark.createDataFrame(first, "personID string, v string"), out)
    again = spark.createDataFrame([("José", "y")], "personID string, v string")
    assert tsv.write_per_person(again, out) == []
    assert tsv.write_per_person(again, out, replace=True) == ["José"]
    rows = [
        tuple(r) for name, _ in first
        for r in tsv.read_tsv(spark, f"{out}/{name}{tsv.ENTRY_SUFFIX}", again.schema).collect()
    ]
    assert sorted(rows) == sorted([("José", "y"), *first[1:]])


def test_ranked_match_ignores_names_of_symbols_and_labels_levels(spark):
    from spinmatch.operators.ranked import ranked_search_match

    pairs = spark.createDataFrame(
        [("???", "★"), ("Beyonce", "Halo"), ("A", "b"), (None, "x"), ("no", "hit")], "artistName string, trackName string"
    )
    tracks = spark.createDataFrame(
        [("1", "+", "a1", "!!!", 1), ("2", "Halo", "a2", "Beyoncé", 1), ("3", "B", "a3", "a", 1)],
        "track_id string, track_name string, artist_id string, artist_name string, hit_rank long",
    )
    got = {r.artistName: (r.trackID, r.match_rule) for r in ranked_search_match(pairs, tracks).collect()}
    assert got == {
        "???": ("MISSING", None), "Beyonce": ("2", "normalized"), "A": ("3", "exact"),
        None: ("ERROR", None), "no": ("MISSING", None),
    }
