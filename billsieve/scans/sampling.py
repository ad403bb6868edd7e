"""Take a small, exact-size sample of the scan dataset and save it for extraction."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    format_string,
    length,
    lit,
    when,
)

from billsieve.operators.draws import RandomOrder
from billsieve.operators.ordering import number_rows
from billsieve.sources.files import write_metrics
from billsieve.sources.tables import observe_counts, write_table

log = logging.getLogger(__name__)


def has_image() -> Column:
    """Return whether ``image`` is non-null and non-empty."""
    return coalesce(length("image"), lit(0)) > 0


def sample_scans(
    images_df: DataFrame, dataset_split: str, percent: int = 1, seed: int = 42
) -> tuple[DataFrame, int]:
    """Sample ``percent`` percent of a split's images (at least one) and return the sample and the split size.

    Sampled rows get a zero-based ``position``. Sampling uses only the IDs, so unsampled images are never shuffled.
    """
    split_df = images_df.filter(col("dataset_split") == dataset_split).select(
        "image_id", "image"
    )
    order = RandomOrder(split_df, "image_id", "scan sample", seed)
    sample_df = split_df.filter(order.among_first(max(1, order.size * percent // 100)))
    return number_rows(sample_df, order.sort_key(), "position", start=0), order.size


def save_sample_to_folders(
    images_df: DataFrame, out_dir: str, percent: int = 1, seed: int = 42
) -> DataFrame:
    """Save a sample of the training scans, assigning a random half to the 'pdfs' folder and the rest to 'png'.

    A null or empty image keeps its position and is written with a null ``folder``.
    """
    sample_df, split_size = sample_scans(images_df, "train", percent, seed)
    order = RandomOrder(sample_df.filter(has_image()), "image_id", "pdf half", seed)
    folder = (
        when(~has_image(), None)
        .when(order.among_first(order.size // 2), "pdfs")
        .otherwise("png")
    )
    count_exprs = {name: count_if(col("folder") == name) for name in ("png", "pdfs")}
    observed_df, observation = observe_counts(
        sample_df.withColumn("folder", folder), **count_exprs
    )
    saved_df = write_table(observed_df, out_dir, "local_scans", apart_by="folder")

    counts = observation.get
    unsaved_count = counts["rows"] - order.size
    if unsaved_count:
        log.warning(
            "%d drawn images have no bytes; they are listed without a folder",
            unsaved_count,
        )
    metrics = {
        "read": split_size,
        "drawn": counts["rows"],
        "png": counts["png"],
        "pdfs": counts["pdfs"],
        "unsaved": unsaved_count,
    }
    write_metrics(images_df.sparkSession, out_dir, "local_scans", **metrics)
    return saved_df


def publish_sample_to_store(
    images_df: DataFrame, out_dir: str, percent: int = 1, seed: int = 42
) -> DataFrame:
    """Write a sample of the test scans to ``out_dir`` under the keys 'png/test_<position>.png'.

    Returns every sampled row. A null or empty image keeps its key and has ``uploaded`` set to false.
    """
    sample_df, split_size = sample_scans(images_df, "test", percent, seed)
    keyed_df = sample_df.withColumns(
        {"path": format_string("png/test_%d.png", "position"), "uploaded": has_image()}
    )
    observed_df, observation = observe_counts(keyed_df, uploaded=count_if("uploaded"))
    write_table(
        observed_df.filter("uploaded").drop("uploaded"), out_dir, "stored_scans"
    )
    counts = observation.get
    write_metrics(
        images_df.sparkSession,
        out_dir,
        "stored_scans",
        read=split_size,
        drawn=counts["rows"],
        uploaded=counts["uploaded"],
    )
    return keyed_df
