"""Spark-native enrichment of music listening histories.

Play logs are resolved against a music catalogue: each distinct
(artistName, trackName) pair is matched to a catalogue track, with punctuation
fallbacks, then audio features and artist attributes are attached and the
result is joined back onto every play.  Everything runs as DataFrame
operations, so one job covers a whole study of any number of people.
"""

__version__ = "0.1.0"
