"""Profile document content not covered by the template: extra keys, their types, and itemised taxes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    inline,
    isnull,
    lit,
    when,
)

from billsieve.documents.template import COLUMN_PREFIXES, TEMPLATE
from billsieve.functions.money import signed_amount
from billsieve.functions.nested import text_map
from billsieve.functions.strict_json import (
    JSON_TYPE,
    TEXT,
    members,
    parse_object,
    record,
    combine_shapes,
)


def explode_section_fields(documents: DataFrame) -> DataFrame:
    """Return one row per direct key of each top-level object: ``section``, ``field``, ``json_type``, ``text``."""
    shape = members(members(combine_shapes(json_type=JSON_TYPE, text=TEXT)))
    parsed = documents.select(
        "file_name", parse_object("content", shape).alias("sections")
    )
    sections = parsed.select("file_name", inline("sections").alias("section", "fields"))
    fields = sections.select(
        "file_name", "section", inline("fields").alias("field", "value")
    )
    return fields.select("file_name", "section", "field", "value.*")


def profile_column_types(documents: DataFrame) -> DataFrame:
    """Count documents by value type for each flattened column of the sections that allow arbitrary keys."""
    prefix = text_map(COLUMN_PREFIXES)[col("section")]
    json_type = col("json_type")
    is_empty = col("text") == ""
    type_conditions = {
        "nulls": json_type == "null",
        "empty_strings": is_empty,
        "strings": (json_type == "string") & ~is_empty,
        "numbers": json_type == "number",
        "booleans": json_type == "boolean",
        "nested": json_type.isin("array", "object"),
    }
    return (
        explode_section_fields(documents)
        .filter(col("section").isin(*COLUMN_PREFIXES))
        .groupBy(concat(prefix, "field").alias("column_name"))
        .agg(
            count("*").alias("documents"),
            *[count_if(cond).alias(name) for name, cond in type_conditions.items()],
        )
    )


def find_extra_fields(documents: DataFrame) -> DataFrame:
    """Return section fields that aren't in the template, in long format, so they aren't lost by flattening."""
    in_template = lit(False)
    for section in COLUMN_PREFIXES:
        in_template |= (col("section") == section) & col("field").isin(
            *TEMPLATE[section]
        )
    is_number = col("json_type") == "number"
    text = col("text")
    value_columns = {
        "text_value": when(~is_number, text),
        "number_value": when(is_number, text.cast("double")),
    }
    return (
        explode_section_fields(documents)
        .filter(~in_template)
        .withColumns(value_columns)
        .drop("text")
    )


def itemised_tax_totals(documents: DataFrame) -> DataFrame:
    """Return the invoice count, unparsed value count and total amount for each tax name."""
    shape = record(totals=record(taxes=members(TEXT)))
    parsed = documents.select(parse_object("content", shape).alias("invoice"))
    taxes = parsed.select(inline("invoice.totals.taxes").alias("tax_name", "text"))
    return (
        taxes.withColumn("amount", signed_amount("text"))
        .groupBy("tax_name")
        .agg(
            count("*").alias("invoices"),
            count_if(isnull("amount")).alias("unparsed"),
            F.sum("amount").alias("tax_sum"),
        )
    )
