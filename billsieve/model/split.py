"""Train/val/test splits grouped by invoice file, so that no invoice leaks across splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from billsieve.functions.labels import label_num
from billsieve.operators.draws import RandomOrder
from billsieve.session import run_concurrently
from billsieve.sources.files import write_metrics
from billsieve.sources.tables import observe_counts, write_table

SPLITS = ("train", "val", "test")


def split_sizes(num_files: int) -> dict[str, int]:
    """Return file counts per split: 20%, rounded up, is divided between val and test, with any remainder in test."""
    held_out = (num_files + 4) // 5
    return {
        "train": num_files - held_out,
        "val": held_out // 2,
        "test": held_out - held_out // 2,
    }


def assign_splits(lines: DataFrame, seed: int = 42) -> tuple[DataFrame, dict[str, int]]:
    """Return the lines with ``label_num`` and ``split`` added, and the number of files per split.

    Only distinct file names are shuffled. A line's split is then an expression on its own file name,
    so the lines are never shuffled, however large one file is.
    """
    order = RandomOrder(
        lines.select("file_name").distinct(), "file_name", "split", seed
    )
    sizes = split_sizes(order.size)
    in_test, held_out = run_concurrently(
        lines.sparkSession,
        lambda: order.among_first(sizes["test"]),
        lambda: order.among_first(sizes["test"] + sizes["val"]),
    )
    split = when(in_test, "test").when(held_out, "val").otherwise("train")
    return lines.withColumns({"label_num": label_num(), "split": split}), sizes


def save_splits(lines: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Write the ``splits`` table, partitioned into train, val and test."""
    assigned, file_counts = assign_splits(lines, seed)
    rows, observation = observe_counts(
        assigned, **{name: count_if(col("split") == name) for name in SPLITS}
    )
    saved = write_table(rows, out_dir, "splits", apart_by="split")
    write_metrics(
        lines.sparkSession,
        out_dir,
        "splits",
        files=file_counts,
        rows={name: observation.get[name] for name in SPLITS},
    )
    return saved


def filter_split(splits: DataFrame, name: str) -> DataFrame:
    """Return the rows of the named split."""
    return splits.filter(col("split") == name)
