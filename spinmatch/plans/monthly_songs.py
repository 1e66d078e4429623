"""How many different songs were heard up to each month, without reading old plays again.

Each month is reduced to one small sketch per person and saved.  Sketches of several months
merge into that of all their plays, so a report reads sketches only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.enrich import tag_person
from ..schemas import NAME_COLUMNS, PERSON
from ..sources.tsv import _fs

#: Sketches have 2^12 registers: about 2 KB, with a standard error of 1.6%.
REGISTERS_LOG2 = 12


def saved_months(spark: SparkSession, table: str) -> set[str]:
    fs, path, jvm = _fs(spark, table)
    found = fs.listStatus(path) if fs.exists(path) else []
    return {
        st.getPath().getName().removeprefix("month=") for st in found
        if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    }


def add_month(plays: DataFrame, month: str, table: str) -> bool:
    """Save the sketches of one month's plays; False if the month has been saved before.

    The plays are read once.  A month left unfinished by a stopped run is an error to
    clear by hand, as only its owner can tell that no other run is writing it.
    """
    if month in saved_months(plays.sparkSession, table):
        return False
    # Null is a value of its own, and hashes skip nulls.
    pair = F.xxhash64(*[x for c in NAME_COLUMNS for x in (F.col(c).isNull(), F.col(c))])
    sketches = tag_person(plays).groupBy(PERSON).agg(
        F.count("*").alias("n_plays"), F.hll_sketch_agg(pair, REGISTERS_LOG2).alias("sketch")
    )
    sketches.write.parquet(f"{table.rstrip('/')}/month={month}")
    return True


def distinct_songs_by_month(spark: SparkSession, table: str) -> DataFrame:
    """Plays and about how many distinct name pairs each person, and all together, had up to each month.

    Columns: ``scope`` ('person' or 'study'), personID (null for the study), ``month``,
    ``n_plays`` (exact) and ``approx_pairs``.  Months without plays have no row.
    """
    saved = spark.read.parquet(table).withColumn("month", F.col("month").cast("string"))
    person = saved.select(F.lit("person").alias("scope"), PERSON, "month", "n_plays", "sketch")
    study = saved.groupBy("month").agg(F.sum("n_plays").alias("n_plays"), F.hll_union_agg("sketch").alias("sketch"))
    study = study.select(F.lit("study").alias("scope"), F.lit(None).cast("string").alias(PERSON), "month", "n_plays", "sketch")
    so_far = Window.partitionBy("scope", PERSON).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return person.unionByName(study).select(
        "scope", PERSON, "month", F.sum("n_plays").over(so_far).alias("n_plays"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(so_far)).alias("approx_pairs"),
    )
