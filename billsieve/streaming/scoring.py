"""Score a stream of ledger lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.audit.totals import prepare_invoice_totals, join_lines_to_invoices
from billsieve.model.classifier import LossModel
from billsieve.operators.joins import prefilter
from billsieve.session import checkpoint
from billsieve.sources.table_set import Tables
from billsieve.streaming.base import TableStream


def _aggregate_by_invoice(metrics: DataFrame) -> DataFrame:
    """Aggregate per-line or per-batch metrics by invoice. The result is independent of input order."""
    return metrics.groupBy("invoice_id").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("flagged_lines").alias("flagged_lines"),
        F.min("min_pred_prob").alias("min_pred_prob"),
        (F.sum("flagged_lines") > 0).alias("needs_review"),
    )


class LineScoring(TableStream):
    """Writes one prediction per line using a pinned model and maintains per-invoice review ``flags``."""

    schemas = {
        "predictions": "line_item_id bigint, invoice_id bigint, pred_prob double, pred_label string",
        "flags": (
            "invoice_id bigint, line_count bigint, flagged_lines bigint, min_pred_prob double, needs_review boolean"
        ),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: LossModel,
        invoices: DataFrame,
        pass_mark: float,
    ):
        super().__init__(spark, folder)
        self._model = model
        self._invoices = prepare_invoice_totals(invoices)
        self._pass_mark = pass_mark

    def prepare(self, batch: DataFrame) -> DataFrame:
        invoices = prefilter(batch.select("invoice_id"))(self._invoices)
        scored = self._model.score(
            join_lines_to_invoices(batch, invoices), self._pass_mark
        )
        return checkpoint(
            scored.select(
                "line_item_id", "invoice_id", "pred_prob", "pred_num", "pred_label"
            )
        )

    def additions(self, prepared: DataFrame) -> Tables:
        line_metrics = prepared.selectExpr(
            "invoice_id",
            "1 AS line_count",
            "1 - pred_num AS flagged_lines",
            "pred_prob AS min_pred_prob",
        )
        return {"predictions": prepared, "flags": _aggregate_by_invoice(line_metrics)}

    def current(self, name: str) -> DataFrame:
        df = self.tables.read(name)
        return _aggregate_by_invoice(df) if name == "flags" else df
