"""Stretches of history that two export files of a person share.

A song played twice gives two equal records; a re-export repeats a whole stretch.  So
files are compared by blocks of consecutive records.  Equal blocks meet in a join, and
those at one distance from each other line up to a stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import PERSON, PLAY_FIELDS, RECORD_ID

#: Shorter stretches are taken for songs played again.
MIN_RECORDS = 10


def common_stretches(plays: DataFrame, min_records: int = MIN_RECORDS) -> DataFrame:
    """All longest runs of equal records in two files of one person.

    ``plays`` has personID, source_file, file_pos and the play fields; rows without a person
    are left out, and a record listed twice counts once.  Records are equal if all play fields
    are, null to null.  Columns: personID, ``file_a`` (first in binary order), ``file_b``, the
    stretch's first file_pos in each, and its ``length`` in records.
    """
    cells = [F.struct(F.col(c).isNull(), c) for c in PLAY_FIELDS]
    records = plays.filter(F.col(PERSON).isNotNull()).select(
        PERSON, *RECORD_ID, F.xxhash64(*cells).alias("x"), F.xxhash64(F.lit(1), *cells).alias("y")
    ).distinct()
    # Files are small, so each is ordered in one task.
    order = Window.partitionBy(PERSON, "source_file").orderBy("file_pos")
    block = order.rowsBetween(0, min_records - 1)
    blocks = records.select(
        PERSON, *RECORD_ID, F.xxhash64(F.collect_list("x").over(block)).alias("x"),
        F.xxhash64(F.collect_list("y").over(block)).alias("y"),
        F.lead("file_pos", min_records - 1).over(order).alias("last"),
    ).filter(F.col("last") == F.col("file_pos") + min_records - 1).drop("last")
    a, b = (blocks.withColumnsRenamed({"source_file": f"file_{s}", "file_pos": f"start_{s}"}) for s in "ab")
    shared = a.join(b, [PERSON, "x", "y"]).filter("file_a < file_b").withColumn("apart", F.col("start_b") - F.col("start_a"))
    # Neighbouring blocks have neighbouring places and ranks, so their difference names the stretch.
    line = Window.partitionBy(PERSON, "file_a", "file_b", "apart").orderBy("start_a")
    return shared.withColumn("stretch", F.col("start_a") - F.row_number().over(line)).groupBy(
        PERSON, "file_a", "file_b", "apart", "stretch"
    ).agg(
        F.min("start_a").alias("start_a"), F.min("start_b").alias("start_b"),
        (F.count("*") + min_records - 1).alias("length"),
    ).drop("apart", "stretch")
