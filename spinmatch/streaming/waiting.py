"""Match a stream of plays with a catalogue that is still arriving.

Every micro-batch brings plays, tracks or both.  New plays are looked up in all tracks that
have arrived, and plays held back from earlier batches in the new tracks alone, as the
older ones had none for them.  A play is sent with its match, or unmatched when it has
waited long enough; after that it never changes.

A batch writes what it sent, what it still holds and its tracks to one new folder, and one
rename makes all three count.  A batch that Spark repeats after a stop finds its folder in
place and does nothing, so no play is lost, repeated or changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.query import StreamingQuery

from ..operators.enrich import enrich_history
from ..schemas import MISSING
from ..session import checkpoint_dir
from ..sources.tsv import _fs
from ..tables import Catalog

SENT, HELD, TRACKS = "sent", "held", "tracks"


def _batches(spark: SparkSession, state_dir: str) -> list[int]:
    """Numbers of the batches that count, lowest first."""
    fs, path, _ = _fs(spark, state_dir)
    names = [st.getPath().getName() for st in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n.removeprefix("batch=")) for n in names if n.startswith("batch="))


def _read(spark: SparkSession, state_dir: str, batches: list[int], part: str) -> DataFrame | None:
    return spark.read.parquet(*[f"{state_dir}/batch={b}/{part}" for b in batches]) if batches else None


def process_batch(plays: DataFrame, tracks: DataFrame, state_dir: str, number: int, wait: int) -> None:
    """Send what can be sent after batch ``number``, which brought ``plays`` and ``tracks``."""
    spark, state_dir = plays.sparkSession, state_dir.rstrip("/")
    done = _batches(spark, state_dir)
    if number in done:
        return
    attempt = f"{state_dir}/_attempt-{uuid.uuid4().hex}"
    tracks.write.parquet(f"{attempt}/{TRACKS}")
    new_tracks = spark.read.schema(tracks.schema).parquet(f"{attempt}/{TRACKS}")
    earlier = _read(spark, state_dir, done, TRACKS)
    every = new_tracks if earlier is None else earlier.unionByName(new_tracks)
    looked_up = enrich_history(plays.withColumn("arrived", F.lit(number)), Catalog(every))
    if done:
        held = _read(spark, state_dir, done[-1:], HELD)
        looked_up = looked_up.unionByName(enrich_history(held, Catalog(new_tracks)))
    result = looked_up.checkpoint()
    waits = (F.col("trackID") == MISSING) & (F.col("arrived") + wait > number)
    result.filter(waits).select(*plays.columns, "arrived").write.parquet(f"{attempt}/{HELD}")
    result.filter(~waits).drop("arrived").withColumn("sent_at", F.lit(number)).write.parquet(f"{attempt}/{SENT}")
    fs, path, jvm = _fs(spark, attempt)
    if not fs.rename(path, jvm.org.apache.hadoop.fs.Path(f"{state_dir}/batch={number}")):
        raise OSError(f"could not finish batch {number}")


def start_waiting_stream(
    plays: DataFrame, tracks: DataFrame, state_dir: str, checkpoint_location: str, wait: int = 3
) -> StreamingQuery:
    """Start matching the streams ``plays`` and ``tracks``; it stops when all that has arrived is done.

    A play without a match waits for ``wait`` further batches.  Start it again, with the same
    folders, for what arrives later.
    """
    checkpoint_dir(plays.sparkSession)
    play, track = (F.struct(*[F.col(c) for c in df.columns]) for df in (plays, tracks))
    both = plays.select(play.alias("play")).unionByName(tracks.select(track.alias("track")), allowMissingColumns=True)

    def run(batch: DataFrame, number: int) -> None:
        parts = (batch.filter(F.col(c).isNotNull()).select(f"{c}.*") for c in ("play", "track"))
        process_batch(*parts, state_dir, number, wait)

    return (
        both.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True).start()
    )


def sent_plays(spark: SparkSession, state_dir: str, ended: bool = False) -> DataFrame:
    """All plays sent so far, with the number of the batch that sent them as ``sent_at``.

    With ``ended``, when no more tracks will come, plays still held follow as missing.
    """
    state_dir = state_dir.rstrip("/")
    done = _batches(spark, state_dir)
    sent = _read(spark, state_dir, done, SENT)
    if sent is None:
        raise FileNotFoundError(f"no finished batch in {state_dir}")
    if not ended:
        return sent
    rest = _read(spark, state_dir, done[-1:], HELD).drop("arrived").withColumns(
        {"trackID": F.lit(MISSING), "sent_at": F.lit(done[-1])}
    )
    return sent.unionByName(rest, allowMissingColumns=True)
