"""Column expressions for file paths and regex matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract, rlike, substring_index


def full_match(text: Column | str, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``. Spark's ``rlike`` also matches substrings."""
    return rlike(text, lit(rf"(?s)\A(?:{pattern})\z"))


def base_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if it has no slash."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)
