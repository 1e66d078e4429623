"""Column names, column blocks and declared schemas of the enrichment data model.

A play log is an event table with one row per play.  Enrichment resolves each
distinct (artistName, trackName) pair to a catalogue track and attaches blocks
of columns in a fixed order:

    play columns | match block | feature block | artist block | personID
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

ARTIST = "artistName"
TRACK = "trackName"
NAME_COLUMNS = [ARTIST, TRACK]
PERSON = "personID"

# Fields of one exported play record, in export order.
PLAY_FIELDS = ["endTime", "artistName", "trackName", "msPlayed"]

PLAY_RECORD_SCHEMA = StructType(
    [
        StructField("endTime", StringType()),
        StructField("artistName", StringType()),
        StructField("trackName", StringType()),
        StructField("msPlayed", LongType()),
    ]
)

# A record may carry extra fields; episodeName is the one exports are known to add.
PLAY_RECORD_SCHEMA_WITH_EPISODE = StructType(
    PLAY_RECORD_SCHEMA.fields + [StructField("episodeName", StringType())]
)

# Identity of a record inside an export folder.
RECORD_ID = ["source_file", "file_pos"]

# Sentinels written in trackID when a pair has no match.
MISSING = "MISSING"
ERROR = "ERROR"
SENTINELS = [MISSING, ERROR]

MATCH_COLUMNS = ["trackID", "returned_artist", "artistID", "returned_track"]

FEATURE_COLUMNS = [
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "type",
    "duration_ms",
    "time_signature",
]

LINK_COLUMNS = ["uri", "track_href", "analysis_url"]

# Full audio-features payload as received: id, the feature block, then the links.
FEATURE_PAYLOAD_COLUMNS = ["id"] + FEATURE_COLUMNS + LINK_COLUMNS

ARTIST_COLUMNS = ["genres", "popularity"]

FEATURE_TYPES = {
    "danceability": DoubleType(),
    "energy": DoubleType(),
    "key": IntegerType(),
    "loudness": DoubleType(),
    "mode": IntegerType(),
    "speechiness": DoubleType(),
    "acousticness": DoubleType(),
    "instrumentalness": DoubleType(),
    "liveness": DoubleType(),
    "valence": DoubleType(),
    "tempo": DoubleType(),
    "type": StringType(),
    "duration_ms": LongType(),
    "time_signature": IntegerType(),
}

ARTIST_TYPES = {"genres": ArrayType(StringType()), "popularity": IntegerType()}

FEATURE_PAYLOAD_SCHEMA = StructType(
    [StructField("id", StringType())]
    + [StructField(c, FEATURE_TYPES[c]) for c in FEATURE_COLUMNS]
    + [StructField(c, StringType()) for c in LINK_COLUMNS]
)

ARTIST_INFO_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("genres", ArrayType(StringType())),
        StructField("popularity", IntegerType()),
    ]
)

MATCH_SCHEMA_FIELDS = [StructField(c, StringType()) for c in MATCH_COLUMNS]


def enriched_play_schema(features: bool, artists: bool, person: bool = True) -> StructType:
    """Schema of an enriched play table as written by the per-person writer."""
    fields = [
        StructField("source_file", StringType()),
        StructField("file_pos", IntegerType()),
    ]
    fields += [StructField(f.name, f.dataType) for f in PLAY_RECORD_SCHEMA.fields]
    fields += MATCH_SCHEMA_FIELDS
    if features:
        fields += [StructField(c, FEATURE_TYPES[c]) for c in FEATURE_COLUMNS]
    if artists:
        fields += [StructField(c, ARTIST_TYPES[c]) for c in ARTIST_COLUMNS]
    if person:
        fields.append(StructField(PERSON, StringType()))
    return StructType(fields)


def block_columns(features: bool, artists: bool) -> list[str]:
    """Enrichment columns added after the play columns, in output order."""
    cols = list(MATCH_COLUMNS)
    if features:
        cols += FEATURE_COLUMNS
    if artists:
        cols += ARTIST_COLUMNS
    return cols
