"""Versioned outputs that can be replaced without deleting data.

Each write goes to the next numbered folder, starting at ``<output>/v000001``. The current version is
the highest one with a ``_SUCCESS`` marker. A rerun therefore replaces the output atomically, a failed
run leaves it unchanged, and in-flight reads of the previous version can finish.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from billsieve.sources import files

_DIGITS = 6
_VERSION_GLOB = "v" + "[0-9]" * _DIGITS


def current_version(spark: SparkSession, output: str) -> str | None:
    """Return the folder of an output's latest complete version, or None if there is none."""
    marker = files.last_glob_match(spark, f"{output}/{_VERSION_GLOB}/_SUCCESS")
    return marker and marker.removesuffix("/_SUCCESS")


def resolve(spark: SparkSession, path: str) -> str:
    """Return the current version's folder if ``path`` is a versioned output, otherwise ``path`` itself."""
    return current_version(spark, path) or path


def _next_version(spark: SparkSession, output: str) -> str:
    latest = files.last_glob_match(spark, f"{output}/{_VERSION_GLOB}")
    return f"{output}/v{int(latest[-_DIGITS:]) + 1 if latest else 1:0{_DIGITS}d}"


@contextmanager
def new_version(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield the folder for an output's next version, which becomes current if the block succeeds."""
    folder = _next_version(spark, output)
    yield folder
    if not files.exists(spark, f"{folder}/_SUCCESS"):
        files.write_bytes(spark, f"{folder}/_SUCCESS", b"")
