"""A set of Parquet tables with atomic multi-table commits."""

from __future__ import annotations

import uuid
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from billsieve.session import run_concurrently
from billsieve.sources import files
from billsieve.sources.tables import cast_to_schema, observe_counts

Tables = dict[str, DataFrame]

FOLDERS_PER_TIER = 16

# Parquet skips data by page, so a point lookup reads this many rows per file.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_024}


class TableSet:
    """Tables backed by the Parquet folders listed in the latest commit file in ``<root>/_commits``.

    A commit writes new data folders and then a single commit file. A run that stops before that file exists
    has no visible effect, and existing files are never rewritten or deleted. Concurrent writers are not supported.

    Once a table has ``FOLDERS_PER_TIER`` folders in one tier, they are compacted into one folder in the next tier, so
    the commit file grows logarithmically with the number of commits. ``sorted_by`` maps each table to the column its
    files are sorted by, which enables data skipping for selective key lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schemas: dict[str, str],
        sorted_by: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = schemas
        self._sorted_by = sorted_by or {}
        latest_commit = files.last_glob_match(spark, f"{self.root}/_commits/*.json")
        empty = {
            "folders": {name: [] for name in schemas},
            "highest": dict.fromkeys(schemas),
        }
        self._state = (
            files.read_json(spark, latest_commit)
            if latest_commit
            else {"version": 0, "batch_id": -1, **empty}
        )

    @property
    def is_new(self) -> bool:
        """Whether nothing has been committed yet."""
        return self._state["version"] == 0

    @property
    def batch_id(self) -> int:
        """The id of the last committed micro-batch, or -1 if there is none."""
        return self._state["batch_id"]

    @property
    def folders(self) -> dict[str, list[str]]:
        """The Parquet paths that make up each table."""
        return {
            name: list(map(self._absolute, paths))
            for name, paths in self._state["folders"].items()
        }

    def read(self, name: str) -> DataFrame:
        """Read a table's committed rows. The result is empty before the first write."""
        return self._read(name, self._state["folders"][name])

    def next_id(self, name: str) -> int:
        """Return the maximum id in a table's first column plus one, or 1 if the table is empty.

        The maximum comes from the commit metadata; only tables cloned with :meth:`start_from` need a scan.
        """
        max_ids = self._state.get("highest", {})
        df = self.read(name)
        return (
            (
                max_ids[name]
                if name in max_ids
                else df.agg(F.max(df.columns[0])).first()[0]
            )
            or 0
        ) + 1

    def start_from(self, folders: dict[str, list[str]]) -> None:
        """Initialize as a shallow clone of existing tables, referencing their files instead of copying them."""
        qualified_paths = {
            name: [files.qualify_path(self.spark, path) for path in folders[name]]
            for name in self.schemas
        }
        self._record({"folders": qualified_paths, "highest": {}}, self.batch_id)

    def commit(
        self,
        append: Tables | None = None,
        replace: Tables | None = None,
        batch_id: int | None = None,
    ) -> dict[str, int]:
        """Atomically append to some tables and overwrite others. Return the number of rows written per table."""
        updates = (append or {}) | (replace or {})
        results = dict(
            zip(
                updates,
                run_concurrently(
                    self.spark,
                    *[partial(self._write, *item) for item in updates.items()],
                ),
            )
        )
        folders = self._state["folders"] | {name: [] for name in replace or {}}
        max_ids = self._state.get("highest", {}) | dict.fromkeys(replace or {})
        for name, (folder, metrics) in results.items():
            if metrics["rows"]:
                folders[name] = self._merge_tiers(name, [*folders[name], folder])
            if name in max_ids:
                max_ids[name] = max(
                    {max_ids[name], metrics.get("highest")} - {None}, default=None
                )
        self._record(
            {"folders": folders, "highest": max_ids},
            self.batch_id if batch_id is None else batch_id,
        )
        return {name: metrics["rows"] for name, (_, metrics) in results.items()}

    def _absolute(self, folder: str) -> str:
        """Resolve a folder's full path. The set's own folders are relative to its root so it can be moved or copied."""
        return folder if ":" in folder else f"{self.root}/{folder}"

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        if folders:
            return self.spark.read.schema(self.schemas[name]).parquet(
                *map(self._absolute, folders)
            )
        null_row_df = self.spark.range(1).select(
            lit(None).cast(f"struct<{self.schemas[name]}>").alias("row")
        )
        return null_row_df.select("row.*").filter(lit(False))

    def _write(self, name: str, df: DataFrame, tier: int = 0) -> tuple[str, dict]:
        df = cast_to_schema(df, self.schemas[name])
        folder = f"{name}/tier{tier}-{uuid.uuid4().hex}"
        if name in self._sorted_by:
            df = df.sortWithinPartitions(self._sorted_by[name])
        first_column, dtype = df.dtypes[0]
        df, observation = observe_counts(
            df, **({"highest": F.max(first_column)} if dtype == "bigint" else {})
        )
        df.write.options(
            **(_SMALL_PAGE_OPTIONS if name in self._sorted_by else {})
        ).parquet(self._absolute(folder))
        return folder, observation.get

    def _merge_tiers(self, name: str, folders: list[str]) -> list[str]:
        for tier in count():
            tier_folders = [
                folder for folder in folders if folder.startswith(f"{name}/tier{tier}-")
            ]
            if len(tier_folders) < FOLDERS_PER_TIER:
                return folders
            df = self._read(name, tier_folders)
            sort_key = self._sorted_by.get(name)
            compacted, _ = self._write(
                name,
                df.repartitionByRange(sort_key) if sort_key else df.hint("rebalance"),
                tier + 1,
            )
            folders = [
                *(folder for folder in folders if folder not in tier_folders),
                compacted,
            ]

    def _record(self, metadata: dict, batch_id: int) -> None:
        state = {
            "version": self._state["version"] + 1,
            "batch_id": batch_id,
            **metadata,
        }
        temp_path = f"{self.root}/_commits/{uuid.uuid4().hex}.draft"
        files.write_json(self.spark, temp_path, state)
        files.rename_no_overwrite(
            self.spark, temp_path, f"{self.root}/_commits/{state['version']:012d}.json"
        )
        self._state = state
