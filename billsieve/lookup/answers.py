"""Build one response per request: the document with its actual and predicted labels, or an error."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from billsieve.documents.versions import get_latest_documents
from billsieve.evaluation.publishing import PREDICTIONS_FILE
from billsieve.functions.labels import class_name
from billsieve.functions.names import base_name
from billsieve.functions.nested import text_map
from billsieve.functions.strict_json import JSON_TYPE, parse_object
from billsieve.functions.text import remove_substrings
from billsieve.lookup.matching import (
    document_names,
    get_first_predictions,
    match_predictions,
    resolve_names,
)
from billsieve.operators.joins import join_lookups_salted, prefilter
from billsieve.session import checkpoint, run_concurrently
from billsieve.sources import files
from billsieve.sources.folders import read_invoice_files
from billsieve.sources.formats import read_csv
from billsieve.sources.tables import read_table
from billsieve.sources.versions import new_version

ERRORS = {
    "no_file": "No invoice document matches this name.",
    "unreadable": "The invoice document is not valid JSON.",
    "no_prediction": "The model has not scored this invoice.",
}


def read_predictions(spark: SparkSession, location: str) -> DataFrame:
    """Read predictions from a '.csv' path, or from a directory's published file, falling back to ``scored_lines``.

    A CSV file may come from any tool, as long as it has the four columns required for lookups.
    """
    path = (
        location
        if location.lower().endswith(".csv")
        else f"{location}/{PREDICTIONS_FILE}"
    )
    if path != location and not files.exists(spark, path):
        return read_table(spark, location, "scored_lines")
    df = read_csv(
        spark,
        path,
        "line_item_id bigint, file_name string, label_num int, pred_num int",
    )
    required_cols = ("line_item_id", "label_num", "pred_num")
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"{path} lacks a {name}"))
            for name in required_cols
        }
    )


@dataclass(frozen=True)
class InvoiceIndex:
    """Lookup index holding all deliveries, their distinct file names, and each file's first prediction."""

    deliveries: DataFrame
    names: DataFrame
    predictions: DataFrame

    @classmethod
    def of(cls, deliveries: DataFrame, scored_lines: DataFrame) -> InvoiceIndex:
        """Build a lazily evaluated index over ``invoice_files`` and ``scored_lines``."""
        return cls(
            deliveries, document_names(deliveries), get_first_predictions(scored_lines)
        )

    def prepared(self) -> InvoiceIndex:
        """Return the index with its aggregations checkpointed for reuse across batches."""
        actions = partial(checkpoint, self.names), partial(checkpoint, self.predictions)
        return InvoiceIndex(
            self.deliveries, *run_concurrently(self.deliveries.sparkSession, *actions)
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add ``file_name``, ``status`` and, for 'ok' rows, ``content`` and the prediction's labels and line item id.

        Each distinct name is resolved once, and only the requested documents are parsed.
        """
        keyed_requests = requests.withColumn("asked_name", base_name("requested_name"))
        resolved = resolve_names(
            keyed_requests.select("asked_name").distinct(), self.names
        )
        matched = checkpoint(match_predictions(resolved, self.predictions))
        documents = get_latest_documents(
            prefilter(matched.select("file_name"))(self.deliveries)
        )
        joined = join_lookups_salted(matched, "asked_name", (documents, ["file_name"]))
        responses = joined.withColumn(
            "kind", parse_object("content", JSON_TYPE)
        ).select("asked_name", "file_name", *_outcome_columns())
        return join_lookups_salted(
            keyed_requests, "request_id", (responses, ["asked_name"])
        ).drop("asked_name")


def read_index(
    spark: SparkSession, data_dir: str, predictions_dir: str | None = None
) -> InvoiceIndex:
    """Index the documents in ``data_dir`` and the predictions in ``predictions_dir`` (default: ``data_dir``)."""
    return InvoiceIndex.of(
        read_invoice_files(spark, data_dir),
        read_predictions(spark, predictions_dir or data_dir),
    )


def _outcome_columns() -> list[Column]:
    status = (
        when(isnull("file_name"), "no_file")
        .when(isnull("kind"), "unreadable")
        .when(isnull("scored_file"), "no_prediction")
        .otherwise("ok")
    )
    is_ok = status == "ok"
    return [
        status.alias("status"),
        when(is_ok, col("content")).alias("content"),
        when(is_ok, class_name("label_num")).alias("actual_label"),
        when(is_ok, class_name("pred_num")).alias("predicted_label"),
        when(is_ok, col("first_line")).alias("line_item_id"),
    ]


def answer_json() -> Column:
    """Serialize a response as one line of JSON, with either both labels and the ``document`` or an ``error``."""
    error = text_map(ERRORS)[col("status")].alias("error")
    fields = (
        "request_id",
        "requested_name",
        "file_name",
        "status",
        "actual_label",
        "predicted_label",
    )
    metadata_json = to_json(struct(*fields, error), {"ignoreNullFields": "true"})
    # Strict JSON only allows line breaks between tokens, so they are safe to remove.
    document = concat(lit('"document":'), remove_substrings("content", "\r", "\n"))
    return concat(concat_ws(",", btrim(metadata_json, lit("}")), document), lit("}"))


def save_answers(requests: DataFrame, index: InvoiceIndex, out_dir: str) -> DataFrame:
    """Deduplicate the requests, look them up and write the responses as JSON Lines."""
    responses = checkpoint(index.answer(requests.distinct()))
    with new_version(requests.sparkSession, f"{out_dir}/answers.json") as version_dir:
        responses.select(answer_json()).write.text(version_dir)
    return responses
