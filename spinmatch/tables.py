"""Loading the study's tables: the play log and the three catalogue tables.

Every table is a Parquet dataset ``<root>/<name>.parquet``.  Loading is lazy:
nothing is read until an action runs, and Catalyst prunes columns and pushes
filters into the scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

PLAY_LOG = "listen_log"
TRACK_CATALOG = "track_catalog"
TRACK_FEATURES = "track_features"
ARTIST_CATALOG = "artist_catalog"
PRIOR_OUTPUTS = "prior_outputs"
EXTRA_FILES = "extra_files"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Catalog:
    """The catalogue a play log is resolved against.

    tracks:   one row per search hit (track_id, track_name, artist_id, artist_name, hit_rank)
    features: audio-features payloads, possibly empty or repeated
    artists:  one row per artist (id, name, genres, popularity, followers)
    """

    tracks: DataFrame
    features: DataFrame | None = None
    artists: DataFrame | None = None

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Catalog":
        return cls(
            tracks=read_table(spark, root, TRACK_CATALOG),
            features=read_table(spark, root, TRACK_FEATURES),
            artists=read_table(spark, root, ARTIST_CATALOG),
        )


def play_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PLAY_LOG)
