"""Convert a stream of model replies to documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from billsieve.functions.dates import utc_day
from billsieve.operators.parallelism import ensure_parallelism
from billsieve.replies.conform import (
    TEXT_FIELDS,
    select_bad_replies,
    conform_replies,
    select_documents,
)
from billsieve.session import checkpoint
from billsieve.sources.schemas import SCHEMAS
from billsieve.sources.table_set import Tables
from billsieve.streaming.base import TableStream


class ReplyStatus(TableStream):
    """Writes each reply's document once and maintains the ``daily`` count and share of each status."""

    schemas = {
        "documents": SCHEMAS["invoice_files"],
        "quarantine": "file_name string, modified_at timestamp, cleaned_text string",
        "daily": "day date, status string, files bigint, share double",
    }

    def prepare(self, batch: DataFrame) -> DataFrame:
        return checkpoint(conform_replies(ensure_parallelism(batch)).drop(*TEXT_FIELDS))

    def additions(self, prepared: DataFrame) -> Tables:
        return {
            "documents": select_documents(prepared),
            "quarantine": select_bad_replies(prepared),
        }

    def replacements(self, prepared: DataFrame) -> Tables:
        increments = prepared.groupBy(
            utc_day("modified_at").alias("day"), "status"
        ).agg(count("*").alias("files"))
        share = col("files") / F.sum("files").over(Window.partitionBy("day"))
        return {
            "daily": self._added_up("daily", ["day", "status"], increments).withColumn(
                "share", share
            )
        }
