"""Refreshing finished studies, newer catalogues, and auditing what was written."""

import json
import os

import pytest
from pyspark.sql import functions as F
from spinmatch.plans.output_audit import audit_written_output
from spinmatch.schemas import PERSON, enriched_play_schema
from spinmatch.sources import tsv
from spinmatch.tables import Catalog

TRACKS = "track_id string, track_name string, artist_id string, artist_name string, hit_rank long"


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [("t1", "One", "a", "Band", 1), ("t2", "Two", "a", "Band", 2)]
    return Catalog(spark.createDataFrame(rows, TRACKS))


def deliver(root, name, tracks):
    """An export file of made-up plays."""
    os.makedirs(f"{root}/main", exist_ok=True)
    plays = [{"endTime": "2024-01-01 10:00", "artistName": "Band", "trackName": t, "msPlayed": 5} for t in tracks]
    with open(f"{root}/main/{name}", "w", encoding="utf-8") as f:
        json.dump(plays, f)


def entries(spark, out):
    rows = tsv.read_tsv(spark, f"{out}/*{tsv.ENTRY_SUFFIX}", enriched_play_schema(False, False))
    return sorted((r.personID, r.source_file, r.file_pos, r.trackID) for r in rows.collect())


def modified(out, person):
    return os.stat(f"{out}/{person}{tsv.ENTRY_SUFFIX}").st_ino


def test_audit_names_people_with_lost_repeated_and_changed_rows(spark, scratch):
    rows = [(p, i, f"line\nbreak {i}", None if i else "NA", 1.5 * i, ["a", "b's"]) for p in "ABCDEF" for i in range(4)]
    expected = spark.createDataFrame(rows, "personID string, i int, t string, n string, d double, g array<string>")
    twice = F.when((F.col(PERSON) == "B") & (F.col("i") == 1), 2).when((F.col(PERSON) == "B") & (F.col("i") == 0), 0)
    written = expected.filter("personID != 'D'").withColumn(
        "copy", F.explode(F.array_repeat(F.lit(0), twice.otherwise(1)))
    ).withColumn("d", F.when((F.col(PERSON) == "C") & (F.col("i") == 2), 9.0).otherwise(F.col("d")))
    # Swapped cells of one row are found too.
    written = written.withColumn("t", F.when(F.col(PERSON) == "E", F.col("n")).otherwise(F.col("t"))).withColumn(
        "order", -F.col("i")
    )
    tsv.write_per_person(written, f"{scratch}/out", order=["order"], columns=expected.columns)
    got = {r.personID: (r.n_expected, r.n_written, r.ok) for r in audit_written_output(expected, f"{scratch}/out").collect()}
    assert got == {
        "A": (4, 4, True), "B": (4, 4, False), "C": (4, 4, False), "D": (4, 0, False), "E": (4, 4, False),
        "F": (4, 4, True),
    }
    nothing = audit_written_output(expected, f"{scratch}/none").collect()
    assert {(r.n_written, r.ok) for r in nothing} == {(0, False)}
