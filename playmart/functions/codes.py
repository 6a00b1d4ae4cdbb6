"""Helpers for parsing a hit's comma-separated event codes, such as ``101,206,207``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The event code that marks a play.
PLAY_CODE = "206"


def codes_of(events: Column) -> Column:
    """Return an array of the distinct, non-empty event codes with spaces trimmed."""
    return F.array_distinct(F.array_remove(F.split(F.trim(events), " *, *"), ""))


def mentions_play(events: Column) -> Column:
    """Match the play code as a substring, so ``1206`` also matches. Loads use this by default."""
    return events.contains(PLAY_CODE)


def lists_play(events: Column) -> Column:
    """Check whether an entry in the list matches the play code exactly.

    The substring check comes first because it is pushed down to the Parquet scan and avoids
    evaluating the regex on many rows.
    """
    return mentions_play(events) & events.rlike(rf"(?:\A|,) *{PLAY_CODE} *(?:,|\z)")
