"""Build each line's feature vector: its description embedding followed by seven standardised numeric features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat

from billsieve.model.scaling import Scaler
from billsieve.model.text_vectors import (
    HashedWords,
    TextModel,
    TextVectors,
    load_settings,
    save_settings,
)
from billsieve.sources.versions import resolve

TEXT_VECTOR = "_text_vector"


def _with_embedding(lines: DataFrame, vectorizer: TextVectors) -> DataFrame:
    """Add each line's description embedding as ``vector``, treating null descriptions as empty strings."""
    filled = lines.withColumn("_description", col("description")).fillna(
        "", "description"
    )
    return (
        vectorizer.embed_lines(filled)
        .withColumn("description", col("_description"))
        .drop("_description")
    )


def with_text_vector(lines: DataFrame, vectorizer: TextVectors) -> DataFrame:
    """Add the description embedding as the ML vector column ``TEXT_VECTOR``, unless it already exists.

    It requires no fitting, so it can be shared by models trained on different rows.
    """
    if TEXT_VECTOR in lines.columns:
        return lines
    dense = _with_embedding(lines, vectorizer).withColumn(
        "vector", array_to_vector("vector")
    )
    sized = VectorSizeHint(
        inputCol="vector", size=vectorizer.dimensions, handleInvalid="optimistic"
    ).transform(dense)
    return _assemble_vector(sized, ["vector"], TEXT_VECTOR).drop("vector")


def _assemble_vector(df: DataFrame, input_cols: list[str], name: str) -> DataFrame:
    """Assemble ``input_cols`` into one ML vector column, stored as sparse when that is smaller."""
    return VectorAssembler(
        inputCols=input_cols, outputCol=name, handleInvalid="keep"
    ).transform(df)


@dataclass(frozen=True)
class FeaturePipeline:
    """Text vectorizer and fitted scaler that produce identical features in training and scoring."""

    text: TextVectors
    scaler: Scaler

    @classmethod
    def fit(
        cls, train: DataFrame, text_model: TextModel | None = None
    ) -> FeaturePipeline:
        """Fit the scaler on the training set only."""
        return cls(text_model or HashedWords(), Scaler.fit(train))

    def add_to(self, lines: DataFrame) -> DataFrame:
        """Add ``features`` as an array of doubles. Loss and corrected total are never included."""
        features = concat(
            col("vector").cast("array<double>"),
            array(*self.scaler.standardised().values()),
        )
        return (
            _with_embedding(lines, self.text)
            .withColumn("features", features)
            .drop("vector")
        )

    def as_examples(self, lines: DataFrame) -> DataFrame:
        """Add the same ``features`` as an ML vector, which stores the mostly zero hashed-word features sparsely."""
        scaled_cols = {
            f"_z_{name}": value for name, value in self.scaler.standardised().items()
        }
        return _assemble_vector(
            with_text_vector(lines, self.text).withColumns(scaled_cols),
            [TEXT_VECTOR, *scaled_cols],
            "features",
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the scaler and text-vector settings to ``model_dir``."""
        self.scaler.save(spark, model_dir)
        save_settings(spark, self.text, model_dir)

    @classmethod
    def load(
        cls, spark: SparkSession, model_dir: str, text_model: TextModel | None = None
    ) -> FeaturePipeline:
        """Load the saved scaler and text-vector settings without refitting."""
        version_dir = resolve(spark, model_dir)
        return cls(
            load_settings(spark, version_dir, text_model),
            Scaler.load(spark, version_dir),
        )
