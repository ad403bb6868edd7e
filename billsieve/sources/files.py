"""Utilities for paths and small metadata files (config, metrics, commits) on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import logging
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob, or None if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def read_bytes(spark: SparkSession, path: str, max_bytes: int = 1 << 30) -> bytes:
    """Read a file's content, raising ``ValueError`` if it is larger than ``max_bytes``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.getFileStatus(hadoop_path).getLen() > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes} bytes")
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to ``path``, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_bytes(spark, path))


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a value as JSON, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def rename_no_overwrite(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, raising ``FileExistsError`` if the target exists or the rename fails."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise FileExistsError(f"{target} was written by someone else in the meantime")


def write_metrics(spark: SparkSession, folder: str, step: str, **metrics: Any) -> None:
    """Log a step's metrics and write them to ``_counts/<step>.json`` alongside its output."""
    log.info("%s: %s", step, metrics)
    write_json(spark, f"{folder}/_counts/{step}.json", metrics)


def read_metrics(spark: SparkSession, folder: str, step: str) -> dict:
    """Read the metrics that :func:`write_metrics` wrote for a step."""
    return read_json(spark, f"{folder}/_counts/{step}.json")
