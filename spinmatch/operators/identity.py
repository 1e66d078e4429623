"""Groups of catalogue artists that the names in a study mix up.

One name in the exports can lead to several catalogue artists, and one artist can carry
several names, so mix-ups spread.  All artists connected through names form a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ARTIST
from .components import connected_components


def artist_identity_groups(resolved: DataFrame) -> DataFrame:
    """Each artistID's group: its smallest id, and how many artists and artist names it has.

    ``resolved`` holds one row or more per artistName and artistID; rows without an artistID
    say nothing.  Every artist of a name is linked to the name's smallest one, which connects
    them without listing pairs.
    """
    named = resolved.select(ARTIST, "artistID").filter(F.col("artistID").isNotNull()).distinct()
    first = F.min("artistID").over(Window.partitionBy(ARTIST))
    links = named.withColumn("first", first)
    groups = connected_components(links.select(F.col("artistID").alias("a"), F.col("first").alias("b")))
    # An artist without links is in no edge.
    grouped = links.join(groups.withColumnRenamed("node", "artistID"), "artistID", "left").withColumn(
        "group_id", F.coalesce("component", "artistID")
    )
    sizes = grouped.groupBy("group_id").agg(
        F.count_distinct("artistID").alias("n_artists"), F.count_distinct(ARTIST).alias("n_names")
    )
    return grouped.select("artistID", "group_id").distinct().join(sizes, "group_id").select(
        "artistID", "group_id", "n_artists", "n_names"
    )
