"""Standardisation of the seven numeric features."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    stddev_pop,
    struct,
    when,
)

from billsieve.functions.money import null_as_zero
from billsieve.sources import files
from billsieve.sources.schemas import INVOICE_TOTALS, LINE_NUMERIC_FIELDS

NUMERIC_FEATURES = (*LINE_NUMERIC_FIELDS, *INVOICE_TOTALS)


def feature_statistics(lines: DataFrame) -> DataFrame:
    """Compute each feature's mean, population ``std`` and ``scale`` divisor, which is 1 for a constant feature.

    Spark ML's ``StandardScaler`` differs in two ways: it uses the sample standard deviation, and it zeroes
    a feature that was constant in training.
    """
    feature_structs = []
    for name in NUMERIC_FEATURES:
        # Floating-point error can give a constant feature a tiny nonzero deviation, so check min == max instead.
        std = when(F.min(name) == F.max(name), 0.0).otherwise(stddev_pop(name))
        feature_structs.append(struct(lit(name), count(name), avg(name), std))
    aggregated = lines.agg(array(*feature_structs).alias("features"))
    statistics = aggregated.select(
        inline("features").alias("feature", "row_count", "mean", "std")
    )
    return statistics.withColumn(
        "scale", when(col("std") == 0, 1.0).otherwise(col("std"))
    )


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and scale. Both are ``None`` if ``rows``, the training row count, is 0."""

    means: dict[str, float | None]
    scales: dict[str, float | None]
    rows: int = 0

    @classmethod
    def from_statistics(cls, statistics: DataFrame) -> Scaler:
        """Build a scaler from the seven rows returned by :func:`feature_statistics`."""
        rows = statistics.collect()
        means, scales = (
            {row["feature"]: row[stat] for row in rows} for stat in ("mean", "scale")
        )
        return cls(means, scales, max(row["row_count"] for row in rows))

    @classmethod
    def fit(cls, lines: DataFrame) -> Scaler:
        """Fit on all of ``lines`` in one pass."""
        return cls.from_statistics(feature_statistics(lines))

    def standardised(self) -> dict[str, Column]:
        """Return the z-score expression for each feature, treating null amounts as 0."""
        return {
            name: (null_as_zero(name) - lit(self.means[name])) / lit(self.scales[name])
            for name in NUMERIC_FEATURES
        }

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the scaler to a model directory."""
        files.write_json(spark, f"{model_dir}/scaler.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Scaler:
        """Load the scaler from a model directory."""
        return cls(**files.read_json(spark, f"{model_dir}/scaler.json"))
