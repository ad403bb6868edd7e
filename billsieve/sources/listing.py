"""List and read individual files on the executors.

Spark's built-in listing skips empty files and names starting with '.' or '_', and is collected on the driver. These
functions use Arrow's file systems instead, which support local and mounted folders, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, count_if, lit, timestamp_micros

from billsieve.operators.parallelism import prevent_aqe_coalescing
from billsieve.session import new_folder
from billsieve.sources import files
from billsieve.sources.tables import observe_counts, write_table

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ENTRY_SCHEMA = (
    "path string, is_folder boolean, size_bytes bigint, modified_micros bigint"
)
_ENTRIES_PER_BATCH = 10_000


def resolve_file_system(qualified_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and the path within it."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", qualified_path, re.DOTALL
    ).groups("")
    file_system, fs_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )
    return file_system, fs_path.rstrip("/")


def list_folder(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """List every file with its ``path`` (relative to ``folder``), ``size_bytes``, ``modified_at`` and ``bytes``.

    Each directory level is listed in parallel and materialised, so retried tasks see the same files. Files are opened
    only if ``bytes`` is used; it is null if access is denied or the file no longer exists. A missing folder is
    treated as empty.
    """
    root = files.qualify_path(spark, folder)
    scratch_dir = new_folder(spark)
    folders_df = spark.range(0, 1, 1, 1).select(lit("").alias("path"))
    level_dfs = []
    while folders_df is not None:
        entries_df, observation = observe_counts(
            folders_df.mapInArrow(partial(_list_entries, root), _ENTRY_SCHEMA),
            folders=count_if("is_folder"),
        )
        level_dfs.append(write_table(entries_df, scratch_dir, "listing"))
        should_recurse = recursive and observation.get["folders"]
        folders_df = (
            prevent_aqe_coalescing(level_dfs[-1].filter("is_folder").select("path"))
            if should_recurse
            else None
        )
    files_df = prevent_aqe_coalescing(
        reduce(lambda acc, df: acc.union(df), level_dfs).filter(~col("is_folder"))
    )
    modified_at = timestamp_micros("modified_micros").alias("modified_at")
    return files_df.select(
        "path",
        "size_bytes",
        modified_at,
        _read_content(root, col("path")).alias("bytes"),
    )


def _list_entries(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = resolve_file_system(root)
    for folder in (folder for batch in batches for folder in batch["path"].to_pylist()):
        entries = file_system.get_file_info(
            fs.FileSelector(f"{base_path}/{folder}", allow_not_found=True)
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.record_batch(
                {
                    "path": [
                        entry.path[len(base_path) :].lstrip("/") for entry in chunk
                    ],
                    "is_folder": [
                        entry.type == fs.FileType.Directory for entry in chunk
                    ],
                    "size_bytes": [entry.size or 0 for entry in chunk],
                    "modified_micros": [
                        (entry.mtime_ns or 0) // 1_000 for entry in chunk
                    ],
                }
            )


def _read_content(root: str, path: Column) -> Column:
    def read_files(paths: pa.Array) -> pa.Array:
        file_system, base_path = resolve_file_system(root)

        def read_file(relative_path: str) -> bytes | None:
            try:
                with file_system.open_input_stream(
                    f"{base_path}/{relative_path}", compression=None
                ) as stream:
                    return stream.read()
            except (FileNotFoundError, PermissionError):
                return None

        return pa.array(map(read_file, paths.to_pylist()), pa.binary())

    return arrow_udf(read_files, "binary")(path)
