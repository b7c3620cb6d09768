"""Column expressions that parse URLs without raising on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract, rtrim

# Matches an optional scheme and userinfo, the host (group 1), an optional port, and the path (group 2).
URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(/[^?#\s]*)?"


def extract_host(url: Column | str) -> Column:
    """Return the lowercased host without a trailing dot, or an empty string if the URL is null or has no host."""
    return rtrim(
        lower(regexp_extract(coalesce(url, lit("")), URL_PATTERN, 1)), lit(".")
    )


def extract_path(url: Column | str) -> Column:
    """Return the path without the query string, fragment or trailing slashes. The root path is an empty string."""
    return rtrim(regexp_extract(coalesce(url, lit("")), URL_PATTERN, 2), lit("/"))
