"""Reading output folders with many or damaged entries."""

from __future__ import annotations

import os

from pyspark.sql.types import LongType, StringType, StructField, StructType

from spinmatch.plans import study
from spinmatch.sources import tsv


def _entry(folder, person: str, text: str) -> None:
    os.makedirs(f"{folder}/{person}{tsv.ENTRY_SUFFIX}")
    with open(f"{folder}/{person}{tsv.ENTRY_SUFFIX}/part-00000.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_many_entries_need_few_tasks(spark, tmp_path):
    people = 300
    for i in range(people):
        _entry(tmp_path, f"P{i}", f"n\tv\n{i}\t\"a\tb\n\"\"{i}\"\n{i}\tNA\n")
    schema = StructType([StructField("n", LongType()), StructField("v", StringType())])
    spark.sparkContext.setJobGroup("many-entries", "")
    try:
        rows = tsv.read_tsv(spark, f"{tmp_path}/*{tsv.ENTRY_SUFFIX}", schema).collect()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(map(tuple, rows), key=str) == sorted(
        [(i, v) for i in range(people) for v in (f'a\tb\n"{i}', None)], key=str
    )
    tracker = spark.sparkContext.statusTracker()
    stages = {s for j in tracker.getJobIdsForGroup("many-entries") for s in tracker.getJobInfo(j).stageIds}
    assert sum(info.numTasks for s in stages if (info := tracker.getStageInfo(s))) < people


def test_damaged_entries_are_read_as_far_as_they_go(spark, tmp_path):
    # Made up: rows with too few and too many cells, and entries that hold a header or nothing.
    _entry(tmp_path, "P1", "a\tb\n1\n1\t2\t3\n4\tNA\n")
    _entry(tmp_path, "P2", "xxxx")
    _entry(tmp_path, "P3", "")
    _entry(tmp_path, "P4", "a\n5\n\"6\n7\"\n")
    rows = study.read_entries_as_text(spark, str(tmp_path), ["a", "b"]).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("1", None, "P1"), ("1", "2", "P1"), ("4", None, "P1"), ("5", None, "P4"), ("6\n7", None, "P4")], key=str
    )
    counts = {r.personID: r.n_rows for r in study.output_inventory(spark, str(tmp_path)).collect()}
    assert counts == {"P1": 3, "P2": 0, "P3": 0, "P4": 2}
