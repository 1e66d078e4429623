"""Near-duplicate documents by SimHash fingerprints, found by ball hashing.

Two 64-bit fingerprints that differ in at most two bits have a common variant
one flipped bit away from both.  So every distinct fingerprint emits itself and
its 64 one-bit variants, and fingerprints that meet at a variant are linked.
A variant can only have 65 senders, which one bit mask records; groups
therefore have a fixed size however many documents are alike.

Defined results: a null text has no words; without words the fingerprint is
zero, and such documents are linked like any others.  With fewer words than the
shingle length the whole sequence is the one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .._shipping import ship_by_value
from ..session import checkpoint_dir
from .components import connected_components

ship_by_value(__name__)

SEED = 42
SHINGLES_AT_ONCE = 50_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Bit i is one if it is set in over half of the hashes of the text's shingles.

    A-Z are lower-cased; words are runs without ASCII white space.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    ones, n = np.zeros(64, np.int64), len(words) - shingle_words + 1
    for begin in range(0, n, SHINGLES_AT_ONCE):
        part = words[begin : begin + SHINGLES_AT_ONCE + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(shingle_words))))
        raw = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
        bits = np.unpackbits(np.frombuffer(raw, np.uint8)).reshape(-1, 64)
        ones += bits.sum(0, dtype=np.int32)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big")


def with_fingerprints(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle_words: int = 5
) -> DataFrame:
    """``(id, fingerprint)`` of every document, the fingerprint as a signed long."""
    schema = StructType([docs.schema[id], StructField("fingerprint", LongType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            prints = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), prints], names=schema.names)

    return docs.select(docs[id], docs[text].alias("__text")).mapInArrow(run, schema)


def near_links(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_distance`` bits apart.

    Fingerprints that meet at a variant are linked to the smallest of them;
    with two senders that is the pair itself.  Every link is verified.
    """
    if not 1 <= max_distance <= 2:
        raise ValueError("ball hashing with one flipped bit finds distances 1 and 2")
    # Position 64 stands for the fingerprint itself.
    flips = F.expr("transform(sequence(0, 64), i -> if(i = 64, 0L, shiftleft(1L, i)))")
    # A fixed number of parts: the few bytes here become many rows in the next step.
    parts = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sent = prints.select("fingerprint").distinct().repartition(parts, "fingerprint").select(
        "fingerprint", F.explode(flips).alias("flip")
    )
    met = (
        sent.groupBy(F.expr("fingerprint ^ flip").alias("variant"))
        .agg(F.bit_or("flip").alias("flips"), F.max(F.expr("flip = 0")).alias("itself"))
        .filter(F.expr("bit_count(flips) + int(itself) > 1"))
    )
    senders = F.expr(
        "concat(transform(filter(sequence(0, 63), i -> getbit(flips, i) = 1),"
        " i -> variant ^ shiftleft(1L, i)), if(itself, array(variant), array()))"
    )
    # One bit apart, senders only meet at a variant that is a fingerprint itself.
    centre = F.array_min("senders") if max_distance == 2 else F.when(F.col("itself"), F.col("variant"))
    return (
        met.select("variant", "itself", senders.alias("senders"))
        .select(F.explode("senders").alias("a"), centre.alias("b"))
        .filter(F.col("a") != F.col("b"))
        .filter(F.expr("bit_count(a ^ b)") <= max_distance)
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 5,
    max_distance: int = 2,
) -> DataFrame:
    """``(id, fingerprint, component_id)``: documents linked through near fingerprints.

    ``component_id`` is the smallest id that links reach, the document's own
    included.  It is null only if no document of the group has an id.
    """
    checkpoint_dir(docs.sparkSession)
    prints = with_fingerprints(docs, id, text, shingle_words).checkpoint()
    first = prints.groupBy("fingerprint").agg(F.min(id).alias("__first"))
    groups = connected_components(near_links(prints, max_distance))
    named = groups.join(first.withColumnRenamed("fingerprint", "node"), "node")
    smallest = named.groupBy("component").agg(F.min("__first").alias("__smallest"))
    merged = groups.join(smallest, "component").select(
        F.col("node").alias("fingerprint"), "__smallest"
    )
    # Joined on a number made from the fingerprint, both sides are dealt anew, and only
    # then does Spark split a fingerprint that very many documents have.
    component = first.join(merged, "fingerprint", "left").select(
        F.expr("fingerprint ^ 1").alias("__same"), F.coalesce("__smallest", "__first").alias("component_id")
    )
    return prints.join(component, F.expr("fingerprint ^ 1 = __same")).select(id, "fingerprint", "component_id")
