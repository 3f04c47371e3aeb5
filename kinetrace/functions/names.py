"""Derive recording names, activities and class codes from file and segment names."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinetrace.schema import ACTIVITIES

# Names that file systems reject, or that Spark skips, can't list or treats as compressed files.
_SPARK_UNSAFE_NAME_PATTERN = r"^\z|^[_.]|[/:\p{Cntrl}]|(?i)\.(gz|gzip|bz2|lz4|snappy|deflate|zst|zstd|_COPYING_)\z"
_MAX_SAFE_NAME_BYTES = 240

# Names that are invalid on any file system.
_INVALID_FILENAME_PATTERN = r"^\.{0,2}\z|[/\x00]"
_MAX_FILENAME_BYTES = 255


def recording_name(file_name: str = "file_name") -> Column:
    """Strip the last extension from a file name. Names without a dot are unchanged.

    This runs on every raw row, so it slices by byte, which is several times faster than counting characters.
    """
    stem_bytes = f"octet_length({file_name}) - octet_length(substring_index({file_name}, '.', -1)) - 1"
    prefix_bytes = f"pmod({stem_bytes}, octet_length({file_name}) + 1)"
    return F.expr(f"string(substring(binary({file_name}), 1, {prefix_bytes}))")


def activity_from_name(
    name: Column | str = "recording", keywords: Sequence[str] = ACTIVITIES
) -> Column:
    """Return the leftmost case-sensitive substring match of ``keywords`` in the name, or null if none matches."""
    return F.regexp_substr(name, F.lit("|".join(map(re.escape, keywords))))


def lookup_activity(vocabulary: Mapping[str, str], name: str = "recording") -> Column:
    """Map the leftmost ``vocabulary`` keyword in the name to its activity, preferring the longest match on ties."""
    activity_map = F.create_map(
        *(F.lit(text) for pair in vocabulary.items() for text in pair)
    )
    return F.try_element_at(
        activity_map,
        activity_from_name(name, sorted(vocabulary, key=len, reverse=True)),
    )


def has_multiple_activities(
    name: str = "recording", keywords: Sequence[str] = ACTIVITIES
) -> Column:
    """Check whether the name contains at least two distinct ``keywords``."""
    return sum(F.contains(name, F.lit(keyword)).cast("int") for keyword in keywords) > 1


def segment_name(recording: str = "recording", segment: str = "segment") -> Column:
    """Build ``<recording>_<segment>``, the segment identifier used in prepared files."""
    return F.concat(recording, F.lit("_"), segment)


def recording_from_segment_name(filename: str = "filename") -> Column:
    """Invert ``segment_name`` by stripping the trailing underscore and digits."""
    return F.regexp_replace(filename, r"_[0-9]+\z", "")


def class_code(activity: Column | str = "activity") -> Column:
    """Encode an activity as 0 for walk, 1 for run, 2 for skate, or null for anything else."""
    pairs = [
        F.lit(item) for code, name in enumerate(ACTIVITIES) for item in (name, code)
    ]
    return F.try_element_at(F.create_map(*pairs), activity)


def class_name(code: Column | str) -> Column:
    """Return the activity name for a class code; the inverse of ``class_code``."""
    return F.get(F.lit(list(ACTIVITIES)), code)


def hashed_name(name: str) -> Column:
    """Build a SHA-256 fallback file name for a name that can't be used as is."""
    return F.concat(F.sha2(name, 256), F.lit(".csv"))


def is_invalid_filename(name: str) -> Column:
    """Check whether a file name is empty, too long, ``.`` or ``..``, or contains a slash or NUL."""
    return F.col(name).rlike(_INVALID_FILENAME_PATTERN) | (
        F.octet_length(name) > _MAX_FILENAME_BYTES
    )


def sanitize_filename(name: str) -> Column:
    """Return the name if Spark can write and read a file with it; otherwise fall back to ``hashed_name``."""
    escaped_bytes = F.octet_length(name) + 2 * F.regexp_count(
        name, F.lit(r"[\p{Punct}&&[^-_.,()]]")
    )
    is_unsafe = F.col(name).rlike(_SPARK_UNSAFE_NAME_PATTERN) | (
        escaped_bytes > _MAX_SAFE_NAME_BYTES
    )
    return F.when(is_unsafe, hashed_name(name)).otherwise(F.col(name))


def decode_filename(encoded_name: Column | str) -> Column:
    """Decode a percent-encoded file name from Spark's file listing."""
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
