"""Helpers for parsing a hit's title, usually formatted as ``prefix|section|video``."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "|"

# Title prefixes that identify a platform or site, and the defaults for all other prefixes.
MOBILE_PLATFORMS = ("iPhone", "Android", "iPad")
DEFAULT_PLATFORM = "windows"
SITES = ("news", "Web")
DEFAULT_SITE = "unk"

# Unicode whitespace plus the separators U+001C to U+001F; the highest code point is U+3000.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def has_multiple_segments(title: Column) -> Column:
    """Check whether the title has more than one segment."""
    return title.contains(SEPARATOR)


def extract_prefix(title: Column) -> Column:
    """Return the first segment, untrimmed."""
    return F.substring_index(title, SEPARATOR, 1)


def platform_of(title: Column) -> Column:
    """Return the platform that exactly matches the prefix, or the default platform."""
    prefix = extract_prefix(title)
    return F.when(prefix.isin(*MOBILE_PLATFORMS), prefix).otherwise(DEFAULT_PLATFORM)


def site_of(title: Column) -> Column:
    """Return the site that exactly matches the prefix, or the default site."""
    prefix = extract_prefix(title)
    return F.when(prefix.isin(*SITES), prefix).otherwise(DEFAULT_SITE)


def video_of(title: Column) -> Column:
    """Return the last segment with whitespace trimmed, or null if the result is empty."""
    segment = F.trim(F.substring_index(title, SEPARATOR, -1))
    # Trimming more than spaces decodes the whole string; skip it if both ends are printable ASCII.
    first_is_printable, last_is_printable = (
        segment.cast("binary").substr(pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    trimmed = F.nullif(F.btrim(segment, F.lit(WHITESPACE)), F.lit(""))
    return F.when(first_is_printable & last_is_printable, segment).otherwise(trimmed)


def folded_spelling(video: Column) -> Column:
    """Normalize a title by lowercasing A-Z and collapsing repeated spaces; nothing else changes."""
    lowercased = F.translate(video, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_replace(lowercased, " {2,}", " ")
