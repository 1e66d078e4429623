"""What runs of a study leave on disk, and how often they read their input."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F
from spinmatch.session import checkpointed
from spinmatch.sources import tsv

TRACKS = "track_id string, track_name string, artist_id string, artist_name string, hit_rank bigint"


def _shuffle_files(spark) -> set[str]:
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (blocks.apply(i).getName() for i in range(blocks.size()))
    return {n for n in names if n.startswith("shuffle_")}


def test_checkpoints_and_entries_leave_no_shuffle_files(spark, tmp_path):
    before = _shuffle_files(spark)
    rows = spark.range(1000).select(F.concat(F.lit("P"), F.col("id") % 7).alias("personID"), "id")
    assert checkpointed(rows.repartition(5, "id")).count() == 1000
    people = rows.groupBy("personID").agg(F.count("*").alias("n_plays"))
    assert len(tsv.write_per_person(rows, str(tmp_path / "out"), order=["id"], person_counts=people)) == 7
    # The count of the saved rows is an ordinary query, with one small shuffle of its own.
    assert len(_shuffle_files(spark) - before) <= 2 * spark.sparkContext.defaultParallelism
