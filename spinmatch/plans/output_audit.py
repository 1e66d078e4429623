"""Compare the written output of a study with the rows it should hold.

Each row becomes two hashes of its cells, and each person's hashes are added up.  Sums
don't depend on the order of rows, yet a missing, changed or repeated row changes them,
also when another one makes up for its number.  Only one small row per person is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..operators.audit import log_each
from ..schemas import PERSON
from ..session import checkpoint_dir
from ..sources.tsv import NULL_CELL, cell_text
from .study import finished_people, list_output_folder, read_entries_as_text


def _totals(cells: dict[str, Column], rows: DataFrame, person: str, count: str) -> DataFrame:
    """Rows per person (as ``count``) and the sums of their hashes.  Null, 'NA' and '' are one value."""
    same = [F.when(c.isin(NULL_CELL, ""), None).otherwise(c) for c in cells.values()]
    texts = [F.coalesce(c, F.lit("")) for c in same]
    sums = [F.sum(F.xxhash64(F.lit(seed), *texts).cast("decimal(38,0)")) for seed in ("first", "second")]
    return rows.groupBy(F.col(person).alias(PERSON)).agg(F.count("*").alias(count), F.array(*sums).alias(f"{count}_sums"))


def audit_written_output(expected: DataFrame, out_dir: str) -> DataFrame:
    """Per person with expected rows: how many there are, how many were found, and whether they agree.

    ``expected`` has the columns that were written, in order, personID among them; rows without
    one are left out.  Every entry is read in full.  People whose entry is wrong are logged.
    """
    spark = expected.sparkSession
    checkpoint_dir(spark)
    expected = expected.filter(F.col(PERSON).isNotNull())
    cells = {f.name: cell_text(F.col(f"`{f.name}`"), isinstance(f.dataType, ArrayType)) for f in expected.schema}
    wanted = _totals(cells, expected, PERSON, "n_expected")
    if finished_people(list_output_folder(spark, out_dir, with_bytes=False)).isEmpty():
        found = wanted.limit(0).withColumnsRenamed({"n_expected": "n_written", "n_expected_sums": "n_written_sums"})
    else:
        written = read_entries_as_text(spark, out_dir, expected.columns)
        found = _totals({c: F.col(f"`{c}`") for c in expected.columns}, written, "entry_person", "n_written")
    same = (F.col("n_expected") == F.col("n_written")) & (F.col("n_expected_sums") == F.col("n_written_sums"))
    result = wanted.join(found, PERSON, "left").select(
        PERSON, "n_expected", F.coalesce("n_written", F.lit(0).cast("long")).alias("n_written"),
        F.coalesce(same, F.lit(False)).alias("ok"),
    ).checkpoint()
    log_each(result.filter(~F.col("ok")), "output of {personID} is wrong: {n_written} rows found, {n_expected} expected")
    return result
