"""Column functions for parsing file names and paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import endswith, lit, lower, regexp_replace, substring_index


def is_json_name(name: Column | str) -> Column:
    """Check whether the name ends with '.json' (case-sensitive). Other files are never read as documents."""
    return endswith(name, lit(".json"))


def last_segment(path: Column | str) -> Column:
    """Return the segment after the last '/', or the whole path if it has no separator."""
    return substring_index(path, "/", -1)


def base_name(name: Column | str) -> Column:
    """Lowercase the name and remove its last extension. Leading dots are not extension separators."""
    return regexp_replace(lower(name), lit(r"(?s)\A(\.*+.+)\.[^.]*+\z"), lit("$1"))
