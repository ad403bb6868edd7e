"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and returns the retained rows. All but the last preserve the input schema
and pass extra columns through unchanged. Every stage returns an empty table for empty input.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from billsieve import cli
from billsieve.llm import jobs, mixing, piece_coding, quality, simhash
from billsieve.llm.frames import WORD, pack_columns, read_corpus, unpack_columns
from billsieve.llm.line_dedup import remove_repeated_lines
from billsieve.llm.piece_model import load_piece_model
from billsieve.session import output_folder
from billsieve.sources.files import write_metrics
from billsieve.sources.tables import observe_counts, write_table


def _select_operator_inputs(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a struct of the original row, so operator outputs can't overwrite other columns."""
    return pack_columns(docs, **{name: col(name) for name in columns})


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows get the same result."""
    quality_counts = quality.compute_quality_counts(
        _select_operator_inputs(docs, "doc_id", "text", "lang", "source")
    ).drop("text")
    return unpack_columns(quality.add_quality_flags(quality_counts).filter("kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows, recompute ``n_chars``, and drop documents left without words.

    Unmodified texts are retained, including null and empty ones, as are duplicate rows.
    """
    deduplicated = remove_repeated_lines(
        _select_operator_inputs(docs, "doc_id", "text")
    )
    updates: dict[str, Column] = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(col("n_removed") > 0, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_columns(
        deduplicated.filter((col("n_removed") == 0) | col("text").rlike(WORD)),
        **updates,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, the one with the smallest id. Texts without words form a single cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting up to three copies of each with its original id.

    Documents without words are dropped, and a null source is treated as a separate source.
    """
    weights = mixing.assign_round_robin_weights(docs, jobs.SOURCE_WEIGHTS)
    return unpack_columns(
        mixing.explode_copies(
            mixing.plan_mix(
                _select_operator_inputs(docs, "doc_id", "text", "source"), weights
            )
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids and verify them by decoding. Null or empty text yields no ids."""
    return piece_coding.encode_and_verify(docs, load_piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``.

    Each stage's output is written to a table named after the stage and read back, and its row count is recorded.
    """
    out_dir = output_folder(spark, out_dir)
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        stage_df, observation = observe_counts(stage(spark, docs, sf_dir))
        docs = write_table(stage_df, out_dir, name)
        write_metrics(spark, out_dir, name, **observation.get)
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
