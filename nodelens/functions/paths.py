"""Extract metadata from log file names and paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

UNKNOWN_DATE = "unknown_date"

# Trace timestamps omit the year. This is the fallback when the file path contains no date.
DEFAULT_YEAR = 2025

_DATE_IN_PATH = r"(\d{4})-\d{2}-\d{2}"
_DATE_AND_EXTENSIONS = r"\A((?!0000)\d{4}-\d{1,2}-\d{1,2})(?:\.[^.]*){0,2}\z"


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return substring_index(path, "/", -1)


def folder_date(name: Column) -> Column:
    """Extract the date string verbatim from a dump file name, falling back to ``unknown_date``.

    Apart from ``.gz``, the name may have up to two extensions, as in ``2025-05-04.log.1.gz``.
    """
    date_str = regexp_extract(replace(name, lit(".gz")), _DATE_AND_EXTENSIONS, 1)
    return when(date_str.try_cast("date").isNotNull(), date_str).otherwise(UNKNOWN_DATE)


def source_key(name: Column) -> Column:
    """Sanitize a file name by replacing everything except letters, numbers, ``_`` and ``-`` with underscores."""
    return regexp_replace(name, r"[^\p{L}\p{N}_-]", "_")


def path_hash(path: Column | str) -> Column:
    """Return a short hex hash of the full path. The hash is non-null even for a null path."""
    return F.hex(xxhash64(path))


def year_from_path(path: Column | str, default_year: int = DEFAULT_YEAR) -> Column:
    """Extract the year of the first date in the path as a string, falling back to ``default_year``."""
    return regexp_extract(
        concat(path, lit(f"/{default_year:04d}-01-01")), _DATE_IN_PATH, 1
    )


def extract_partition_value(path: Column, key: str) -> Column:
    """Return the value of the innermost ``<key>=<value>`` partition directory, or null if there is none."""
    marker = f"/{key}="
    return when(
        path.contains(marker),
        substring_index(substring_index(path, marker, -1), "/", 1),
    )


def uri_to_path(uri: Column) -> Column:
    """Percent-decode a URI and strip the ``file`` scheme if present."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    path = when(uri.contains("%"), decoded).otherwise(uri)
    scheme_length = (
        when(uri.startswith("file:///"), 7)
        .when(uri.startswith("file:/"), 5)
        .otherwise(0)
    )
    return substr(path, scheme_length + 1)
