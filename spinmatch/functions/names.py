"""Column expressions over names: file names, fallback query names and match keys.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts removed from both names for the fallback lookups, in attempt order:
# attempt 2 drops every ASCII apostrophe (U+0027), attempt 3 every hyphen-space.
FALLBACK_REMOVALS = ("'", "- ")

HISTORY_SUFFIX = ".json"


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(path, "/", -1)


def top_folder(path: Column) -> Column:
    """The first segment of a relative path, such as 'main' in 'main/P1_x.json'."""
    return F.substring_index(path, "/", 1)


def person_id_of(file_name: Column, suffix: str = HISTORY_SUFFIX) -> Column:
    """Person id carried by an export file name, or null.

    The name is split on '_'; with more than three parts the first part is the
    id.  Names not ending in ``suffix`` (case-sensitive) and names whose first
    part is empty carry no id.  So 'P12_StreamingHistory_music_0.json' gives
    'P12', while 'P12_StreamingHistory3.json' and 'StreamingHistory_music_4.json'
    give null.
    """
    first = F.substring_index(file_name, "_", 1)
    has_id = (
        file_name.endswith(suffix)
        & (F.substring_index(file_name, "_", 3) != file_name)
        & (first != F.lit(""))
    )
    return F.when(has_id, first)


def strip_text(name: Column, text: str) -> Column:
    """Remove every occurrence of the literal ``text`` from ``name``; null stays null."""
    return F.replace(name, F.lit(text), F.lit(""))


def search_query(artist: Column, track: Column) -> Column:
    """Fielded search text 'artist:<artist> track:<track>', null if either name is null.

    ``concat`` propagates nulls, which is what marks a pair that cannot be searched.
    """
    return F.concat(F.lit("artist:"), artist, F.lit(" track:"), track)


def match_key(name: Column) -> Column:
    """Case-insensitive match key of a name: Unicode lower-casing, nothing else."""
    return F.lower(name)
