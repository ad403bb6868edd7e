"""Select the latest version of each file from a delivery log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from billsieve.functions.names import is_json_name
from billsieve.operators.first_rows import last_row_per_key


def get_latest_documents(deliveries: DataFrame) -> DataFrame:
    """Return the latest version of each '.json' file by ``modified_at``, so that older versions are never parsed."""
    return last_row_per_key(
        deliveries.filter(is_json_name("file_name")), ["file_name"], "modified_at"
    )


def delivery_counts(deliveries: DataFrame) -> DataFrame:
    """Count ``deliveries`` and distinct ``versions`` per file, regardless of extension, without reading content."""
    version_counts = deliveries.groupBy("file_name", "modified_at").count()
    return version_counts.groupBy("file_name").agg(
        F.sum("count").alias("deliveries"), count("*").alias("versions")
    )
