"""Run pipeline stages in order, skipping those that are up to date."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from billsieve.sources import files
from billsieve.sources.listing import list_folder
from billsieve.sources.versions import current_version, new_version

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, str, str], object]


def fingerprint(spark: SparkSession, path: str, every_file: bool = False) -> str:
    """Hash the names, sizes and modification times of the files at ``path`` without opening them.

    Only files visible to Spark's readers are included, unless ``every_file`` is set.
    """
    path_exists = files.exists(spark, path)
    if every_file and path_exists and files.is_folder(spark, path):
        listing = list_folder(spark, path).drop("bytes")
    else:
        listing = spark.read.load(
            [path] if path_exists else [], "binaryFile", recursiveFileLookup=True
        ).drop("content")
    return f"{files.qualify_path(spark, path)}#{listing.agg(bit_xor(xxhash64(*listing.columns))).first()[0]}"


def run_with_resume(
    spark: SparkSession,
    stages: dict[str, Stage],
    data_dir: str,
    source_path: str,
    out_dir: str,
) -> list[str]:
    """Run each stage on the previous stage's output, writing to ``<out_dir>/<name>``; return the executed stage names.

    A stage is skipped if its input and output fingerprints are both unchanged since its last successful run.
    ``source_path`` is the path in ``data_dir`` that the first stage reads. A stage failure aborts the run.
    """
    executed = []
    input_fingerprint = fingerprint(spark, source_path, every_file=True)
    for name, stage in stages.items():
        stage_dir = f"{out_dir}/{name}"
        state_dir = f"{out_dir}/_finished/{name}"
        last_version_dir = current_version(spark, state_dir)
        state = (
            files.read_json(spark, f"{last_version_dir}/fingerprints.json")
            if last_version_dir
            else {}
        )
        if state.get("input") == input_fingerprint and state["output"] == fingerprint(
            spark, stage_dir
        ):
            log.info("The %s stage is up to date", name)
        else:
            stage(spark, data_dir, stage_dir)
            state = {
                "input": input_fingerprint,
                "output": fingerprint(spark, stage_dir),
            }
            with new_version(spark, state_dir) as version_dir:
                files.write_json(spark, f"{version_dir}/fingerprints.json", state)
            executed.append(name)
        data_dir = stage_dir
        input_fingerprint = state["output"]
    return executed
