"""Entity resolution for vendors and customers duplicated in the ledger by inconsistent extraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    md5,
    min_by,
    monotonically_increasing_id,
    overlay,
    regexp_replace,
    sequence,
    struct,
    unhex,
    when,
)

from billsieve.functions.money import null_as_zero
from billsieve.functions.text import clean_text
from billsieve.operators.components import find_connected_components
from billsieve.operators.joins import join_lookups_salted
from billsieve.session import checkpoint

_MIN_PHONE_DIGITS = 7


def _with_component(nodes: DataFrame, match_keys: DataFrame) -> DataFrame:
    """Add each node's connected ``component``. An isolated node forms its own component."""
    joined = nodes.join(find_connected_components(match_keys), "node", "left")
    return checkpoint(joined.withColumn("component", coalesce("component", "node")))


def cluster_vendor_names(lines: DataFrame, vendors: DataFrame) -> DataFrame:
    """Cluster export and ledger vendor names that are transitively linked by single-character edits.

    To avoid pairwise comparisons, each lowercased name generates one match key per wildcard substitution
    or insertion. Two names share a key if and only if their edit distance is at most one. A cluster's
    canonical name is the spelling with the most lines.
    """
    export_counts = lines.groupBy(col("vendor_name").alias("name")).count()
    spellings = export_counts.unionByName(vendors.select("name", lit(0).alias("count")))
    name_counts = spellings.groupBy(clean_text("name").alias("name")).agg(
        F.sum("count").alias("line_count")
    )
    names = checkpoint(
        name_counts.withColumn("node", monotonically_increasing_id())
    ).filter(isnotnull("name"))

    lowercase_name = col("folded")
    offset = col("gap")
    width = col("width")
    pattern = concat_ws(
        ":", offset, overlay(lowercase_name, lit(""), offset + 1, width)
    )
    match_keys = (
        names.select(
            "node", lower("name").alias("folded"), explode(lit([0, 1])).alias("width")
        )
        .withColumn("gap", explode(sequence(lit(0), length(lowercase_name) - width)))
        .select("node", unhex(md5(pattern)).alias("key"))
    )
    members = _with_component(names, match_keys)
    clusters = members.groupBy("component").agg(
        min_by("name", struct(-col("line_count"), "name")).alias("group_name"),
        count("*").alias("group_size"),
    )
    enriched = join_lookups_salted(members, "node", (clusters, ["component"]))
    return enriched.select("name", "line_count", "group_name", "group_size")


def cluster_customers(customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Cluster customers that are transitively linked by a matching name and address, email or phone number."""
    phone_digits = regexp_replace("phone", "[^0-9]+", "")
    identifiers = array(
        concat(lit("party "), length("name"), lit(" "), "name", "address"),
        when(col("email").contains("@"), concat(lit("email "), lower("email"))),
        when(
            length(phone_digits) >= _MIN_PHONE_DIGITS,
            concat(lit("phone "), phone_digits),
        ),
    )
    node = col("customer_id").alias("node")
    match_keys = customers.select(node, explode(identifiers).alias("key")).filter(
        isnotnull("key")
    )
    invoice_counts = invoices.groupBy(node).agg(count("*").alias("invoices"))
    members = _with_component(
        customers.select(node).join(invoice_counts, "node", "left"), match_keys
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_size"),
        null_as_zero(F.sum("invoices")).alias("group_invoices"),
    )
    enriched = join_lookups_salted(members, "node", (clusters, ["component"]))
    return enriched.select(
        col("node").alias("customer_id"), "group_id", "group_size", "group_invoices"
    )
