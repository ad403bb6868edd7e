"""Answer a stream of lookup requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from billsieve.functions.dates import utc_day, utc_hour
from billsieve.functions.labels import NOT_CORRECT
from billsieve.lookup.answers import InvoiceIndex
from billsieve.session import checkpoint
from billsieve.sources.schemas import SCHEMAS
from billsieve.sources.table_set import Tables
from billsieve.streaming.base import TableStream


class LookupAnswers(TableStream):
    """Writes one row to ``answers`` per deduplicated request and maintains ``hourly`` counts per status."""

    schemas = {
        "answers": (
            f"{SCHEMAS['lookup_requests']}, day date, file_name string, status string, content string, "
            "actual_label string, predicted_label string"
        ),
        "hourly": "hour timestamp, status string, requests bigint, flagged bigint",
    }
    sorted_by = {"answers": "day"}

    def __init__(self, spark: SparkSession, folder: str, index: InvoiceIndex):
        super().__init__(spark, folder)
        self._index = index.prepared()

    def prepare(self, batch: DataFrame) -> DataFrame:
        requests = self._unseen(
            batch.withColumn("day", utc_day("requested_at")), "answers", ["request_id"]
        )
        return checkpoint(self._index.answer(requests))

    def additions(self, prepared: DataFrame) -> Tables:
        return {"answers": prepared}

    def replacements(self, prepared: DataFrame) -> Tables:
        increments = prepared.groupBy(
            utc_hour("requested_at").alias("hour"), "status"
        ).agg(
            count("*").alias("requests"),
            count_if(col("predicted_label") == NOT_CORRECT).alias("flagged"),
        )
        return {"hourly": self._added_up("hourly", ["hour", "status"], increments)}
