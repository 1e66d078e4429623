"""Give every row the columns of the row that follows it in a total order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_following(df: DataFrame, key: str, columns: dict[str, str]) -> DataFrame:
    """``df`` with copies of the following row's ``columns`` (source name to new name).

    Rows follow each other by the whole-number ``key``, null keys first and the
    first row after the last.  The key's range is cut at quantiles into as many
    parts as there are shuffle partitions.  Each part also gets the next part's
    first row, so parts are ordered on their own and no task sees all rows.
    Rows of one key follow each other in no particular order.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    cuts = df.select(
        F.percentile_approx(place, [i / parts for i in range(1, parts)] or [0.5]).alias("cuts")
    ).first().cuts
    cuts = sorted(set(cuts or []))
    part = F.size(F.filter(F.array(*[F.lit(c) for c in cuts]), lambda c: c <= place)) if cuts else F.lit(0)
    firsts = (
        df.groupBy(part.alias("part")).agg(F.min(place).alias("first")).orderBy("part").collect()
    )
    # The first row of a part also belongs to the part before it, as its end.
    before = {r.first: firsts[i - 1].part for i, r in enumerate(firsts)}
    own = F.struct(part.alias("part"), F.lit(False).alias("end"))
    copy = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else None
    rows = F.array(own)
    if copy is not None:
        end = F.struct(copy[place].alias("part"), F.lit(True).alias("end"))
        rows = F.when(place.isin(list(before)), F.array(own, end)).otherwise(rows)
    order = Window.partitionBy("__at.part").orderBy("__at.end", F.col(key).asc_nulls_first())
    return (
        df.withColumn("__at", F.explode(rows))
        .select("*", *[F.lead(old).over(order).alias(new) for old, new in columns.items()])
        .filter(~F.col("__at.end")).drop("__at")
    )
