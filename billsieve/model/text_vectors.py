"""L2-normalised vectors for line descriptions: feature hashing by default, or a user-supplied text model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    concat_ws,
    count,
    lit,
    lower,
    raise_error,
    regexp_extract_all,
    when,
)
from pyspark.sql.types import ArrayType, DoubleType

from billsieve.operators.inference import ModelLoader, run_model
from billsieve.operators.joins import join_lookups_salted, prevent_broadcast
from billsieve.operators.parallelism import prevent_aqe_coalescing
from billsieve.sources import files


def _l2_normalize(df: DataFrame) -> DataFrame:
    """Convert the ML vector ``_raw`` to the unit-norm float array ``vector``. Zero vectors stay zero."""
    scaled = Normalizer(inputCol="_raw", outputCol="_unit").transform(df)
    return scaled.withColumn("vector", vector_to_array("_unit", "float32")).drop(
        "_raw", "_unit"
    )


@dataclass(frozen=True)
class HashedWords:
    """Term frequencies of lower-cased words, hashed into ``dimensions`` buckets. Needs no fitting and no shuffle."""

    dimensions: int = 64
    name = "hashed words"

    def embed(self, df: DataFrame) -> DataFrame:
        """Add the ``vector`` of each row's ``description``, which must not be null."""
        words = df.withColumn(
            "_words", regexp_extract_all(lower("description"), lit(r"[\p{L}\p{N}]+"), 0)
        )
        hashing_tf = HashingTF(
            numFeatures=self.dimensions, inputCol="_words", outputCol="_raw"
        )
        return _l2_normalize(hashing_tf.transform(words)).drop("_words")

    def embed_lines(self, lines: DataFrame) -> DataFrame:
        """Apply :meth:`embed` to every line; rehashing duplicate descriptions is cheaper than a join."""
        return self.embed(lines)


@dataclass(frozen=True)
class TextModel:
    """A user-supplied text embedding model. ``name`` is saved so that scoring can verify it uses the same model."""

    name: str
    dimensions: int
    load: ModelLoader

    def embed(self, df: DataFrame) -> DataFrame:
        """Add the ``vector`` of each row's ``description``. A model error or dimension mismatch fails the job."""
        inference = run_model(col("description"), self.load, ArrayType(DoubleType()))
        results = prevent_aqe_coalescing(df).withColumn("_call", inference)
        vector = col("_call.output")
        error_message = concat_ws(
            ": ",
            lit(f"{self.name} gave no vector of {self.dimensions} values"),
            "_call.error",
        )
        validated = when(array_size(vector) == self.dimensions, vector).otherwise(
            raise_error(error_message)
        )
        return _l2_normalize(
            results.withColumn("_raw", array_to_vector(validated))
        ).drop("_call")

    def embed_lines(self, lines: DataFrame) -> DataFrame:
        """Apply :meth:`embed` once per distinct description and join the vectors back to the lines."""
        vectors = prevent_broadcast(self.embed(lines.select("description").distinct()))
        return join_lookups_salted(lines, "line_item_id", (vectors, ["description"]))


TextVectors = HashedWords | TextModel


def save_settings(spark: SparkSession, vectorizer: TextVectors, model_dir: str) -> None:
    """Save the vectorizer's name and dimensions to a model directory."""
    files.write_json(
        spark,
        f"{model_dir}/text_vectors.json",
        {"name": vectorizer.name, "dimensions": vectorizer.dimensions},
    )


def load_settings(
    spark: SparkSession, model_dir: str, text_model: TextModel | None = None
) -> TextVectors:
    """Restore the vectorizer from ``model_dir``. A custom model must be passed again and match the saved settings."""
    saved = files.read_json(spark, f"{model_dir}/text_vectors.json")
    vectorizer = text_model or HashedWords(saved["dimensions"])
    if (vectorizer.name, vectorizer.dimensions) != (saved["name"], saved["dimensions"]):
        raise ValueError(
            f"{model_dir} needs the text model {saved['name']!r} with {saved['dimensions']} dimensions"
        )
    return vectorizer


def embed_descriptions(lines: DataFrame, vectorizer: TextVectors) -> DataFrame:
    """Return each distinct description with its ``line_count`` and ``vector``, treating null as ''."""
    return vectorizer.embed(
        lines.fillna("", "description")
        .groupBy("description")
        .agg(count("*").alias("line_count"))
    )
