"""Invoice document streams that handle duplicates, late arrivals and new versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    isnotnull,
    transform,
    xxhash64,
)

from billsieve.documents.flatten import (
    TAXES_SHAPE,
    flat_lines,
    parse_documents,
    filter_unreadable_documents,
)
from billsieve.functions.dates import utc_day
from billsieve.functions.money import (
    digits_amount,
    loss_cents,
    sum_amounts,
    is_total_correct,
    checked_sum,
)
from billsieve.functions.names import is_json_name
from billsieve.functions.strict_json import TEXT, record
from billsieve.operators.joins import join_lookups_salted
from billsieve.session import checkpoint
from billsieve.sources.schemas import INVOICE_TOTALS, SCHEMAS
from billsieve.sources.table_set import Tables
from billsieve.streaming.base import TableStream

VERSION_KEY = ("file_name", "modified_at")
_TOTALS_SHAPE = record(
    totals=record(**dict.fromkeys(INVOICE_TOTALS, TEXT) | {"taxes": TAXES_SHAPE})
)


class VersionStream(TableStream):
    """Processes each version of a '.json' file once and quarantines unreadable versions."""

    schemas = {
        "versions": "file_name string, modified_at timestamp, day date",
        "quarantine": SCHEMAS["invoice_files"],
    }
    sorted_by = {"versions": "day"}

    def _new_versions(self, batch: DataFrame) -> DataFrame:
        documents = batch.filter(is_json_name("file_name")).withColumn(
            "day", utc_day("modified_at")
        )
        return self._unseen(documents, "versions", VERSION_KEY)

    def _of_latest_versions(self, df: DataFrame) -> DataFrame:
        latest = (
            self.tables.read("versions")
            .groupBy("file_name")
            .agg(F.max("modified_at").alias("modified_at"))
        )
        salted = df.withColumn("_spread", xxhash64("*"))
        return join_lookups_salted(
            salted, "_spread", (latest, VERSION_KEY), how="left_semi"
        ).drop("_spread")

    def additions(self, prepared: DataFrame) -> Tables:
        return {
            "versions": prepared,
            "quarantine": filter_unreadable_documents(prepared),
        }


class CurrentLines(VersionStream):
    """Maintains the line items of each file's latest version in ``lines``.

    A version that is unreadable or has no items still supersedes older ones, regardless of arrival order.
    """

    schemas = VersionStream.schemas | {
        "lines": (
            "file_name string, position int, modified_at timestamp, invoice_number string, vendor_name string, "
            "description string, quantity double, unit_price double, amount double, totals_total_amount double"
        )
    }

    def prepare(self, batch: DataFrame) -> DataFrame:
        return checkpoint(parse_documents(self._new_versions(batch)))

    def additions(self, prepared: DataFrame) -> Tables:
        return super().additions(prepared) | {
            "lines": flat_lines(prepared, "modified_at")
        }

    def current(self, name: str) -> DataFrame:
        df = self.tables.read(name)
        return self._of_latest_versions(df) if name == "lines" else df


class DailyLoss(VersionStream):
    """Audits each version's invoice total and maintains ``daily`` aggregates by UTC modification date."""

    schemas = VersionStream.schemas | {
        "daily": "day date, documents bigint, wrong_documents bigint, loss_cents bigint"
    }

    def prepare(self, batch: DataFrame) -> DataFrame:
        return checkpoint(parse_documents(self._new_versions(batch), _TOTALS_SHAPE))

    def replacements(self, prepared: DataFrame) -> Tables:
        amounts = {
            name: digits_amount(f"invoice.totals.{name}")
            for name in INVOICE_TOTALS
            if name != "taxes"
        }
        itemised_total = sum_amounts(
            transform("invoice.totals.taxes.itemised.value", digits_amount)
        )
        taxes = coalesce(digits_amount("invoice.totals.taxes.single"), itemised_total)
        increments = (
            prepared.filter(isnotnull("invoice"))
            .withColumns(amounts | {"taxes": taxes})
            .groupBy("day")
            .agg(
                count("*").alias("documents"),
                count_if(~is_total_correct()).alias("wrong_documents"),
                checked_sum(loss_cents()).alias("loss_cents"),
            )
        )
        return {"daily": self._added_up("daily", ["day"], increments)}
