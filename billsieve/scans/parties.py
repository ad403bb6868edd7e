"""Extract the vendor, buyer, bank, notes and terms from OCR text, regardless of block order.

The buyer, bank, notes and terms follow a label, which matches even with one wrong or missing character.
The vendor is usually unlabelled: it is the first block of plain lines above the other blocks and the
item table, either before or after the title. A label without a colon is used only if the page has no
other label for that block, and a word such as 'Bank' in the vendor's position is not treated as a label.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_replace, replace, when

from billsieve.functions.nested import let
from billsieve.functions.text import clean_text, first_match
from billsieve.scans.fields import CONTACT_PATTERNS

# The labels that start each block.
LABELS = {
    "vendor": ("vendor", "seller", "supplier", "sold by", "bill from"),
    "buyer": ("buyer", "bill to", "billed to", "sold to", "customer", "client"),
    "bank": ("bank details", "bank name", "bank"),
    "notes": ("notes", "note", "remarks"),
    "terms": ("terms and conditions", "payment terms", "terms"),
}
PARTIES = ("vendor", "buyer", "bank")
PARTY_FIELDS = (
    *(f"{party}_{field}" for party in PARTIES for field in ("name", "address")),
    "notes",
    "terms",
)


def _one_typo_pattern(words: Iterable[str]) -> str:
    return "|".join(
        f"{word[:i]}.?{word[i + 1 :]}" for word in words for i in range(len(word))
    )


_EDGE_NOISE = r"(?md)^[ \t\f\r|\p{Pi}]++|(?<![ \t\f\r|])[ \t\f\r|]++$"
_HEADING = "(?:item|description|qty|quantity|price|amount)"
_TABLE_HEADER = rf"(?imd)^(?=[^0-9<\n]++$).*?{_HEADING}.*?{_HEADING}.*+"
_OTHER_LABEL = r"(?md)^[\p{L}0-9 _.#()%]{1,30}+:.*+"
_VALUE_START = r"(?-i:[\p{Lu}\p{Lo}0-9])"

# Matches a full title line such as 'TAX INVOICE' or 'Invoice No. 77'.
_TITLE = rf"(?:\w++ |\w{{0,12}}?)(?:{_one_typo_pattern(['invoice'])})(?: ?(?:no\.?|number|id|#)|.*[0-9].*)?$"
# Fragments of contacts, tax numbers, dates and amounts. A line containing one is not a name or address.
_NON_PARTY_PATTERNS = (
    "@|://",
    r"[0-9]{3}[)-] ?[0-9]{3}",
    r"[0-9][a-z]{5}[0-9]",
    r"[0-9]-\w{2,3}-[0-9]",
    r"[0-9]\.[0-9]{2}",
)
_NON_PARTY_LINE = rf"(?!<)(?:{_TITLE}|.*?(?:{'|'.join(_NON_PARTY_PATTERNS)}).*+)"
_BEFORE_FIRST_PLAIN_LINE = (
    rf"(?imd)\A(?:(?:{_NON_PARTY_LINE}|{_OTHER_LABEL})?+\n)*+(?=[^<])"
)
_BLOCK = r"([^\n]++(?:\n[^\n]++)*+)"


def _mark_bare_labels(page: Column, block: str, labels: Iterable[str]) -> Column:
    """Replace labels that have no colon with the marker for ``block``, unless the page already contains it."""
    pattern = rf"(?imd)^(?:{'|'.join(labels)})(?!.{{0,20}}:)(?={_VALUE_START})"
    marker = f"<{block}>"
    return let(
        page,
        lambda text: when(text.contains(marker), text).otherwise(
            regexp_replace(text, pattern, f"\n{marker}")
        ),
    )


def _mark_blocks(text: Column) -> Column:
    """Prefix each known block with a blank line and a ``<name>`` marker, applying the most reliable patterns first."""
    page = regexp_replace(text, _EDGE_NOISE, "")
    for block, labels in LABELS.items():
        colon_pattern = (
            rf"(?imd)^(?=[^:\n]{{3,24}}+:)(?:{_one_typo_pattern(labels)}) *+: *+\n?"
        )
        page = regexp_replace(page, colon_pattern, f"\n<{block}>")
    page = regexp_replace(page, _TABLE_HEADER, "\n<items>")
    # Multi-word labels and labels directly followed by an uppercase letter can't be the start of a name.
    for block, labels in LABELS.items():
        unambiguous_labels = [
            f"{label} ?" if " " in label else f"{label}(?-i:(?<=[a-z]))"
            for label in labels
        ]
        page = _mark_bare_labels(page, block, unambiguous_labels)
    page = _mark_bare_labels(
        page, "vendor", [f"{label} " for label in LABELS["vendor"]]
    )
    page = regexp_replace(page, _BEFORE_FIRST_PLAIN_LINE, "$0<first>")
    for block, labels in LABELS.items():
        page = _mark_bare_labels(page, block, [f"{label} " for label in labels])
    return page


def _split_name_and_address(party: str) -> dict[str, Column]:
    """Split a party's block into a name (the first line) and an address (the remaining lines).

    The name is treated as missing if the first line starts with a house number and the second doesn't.
    """
    name_pattern = r"\A(?![0-9]++ [^\n]*+(?!\n[0-9]++ ))([^\n]*+)\n?"
    address = replace(
        regexp_replace(f"_{party}", name_pattern, ""), lit("\n"), lit(", ")
    )
    return {
        f"{party}_name": clean_text(first_match(f"_{party}", name_pattern)),
        f"{party}_address": clean_text(address),
    }


def with_parties(scans_df: DataFrame, text: Column) -> DataFrame:
    """Add the ``PARTY_FIELDS`` and buyer contact columns extracted from ``text``. Missing fields are null."""
    block_cols = {
        f"_{party}": first_match("_names", f"<{party}>{_BLOCK}") for party in PARTIES
    }
    block_cols["_vendor"] = coalesce(
        block_cols["_vendor"], first_match("_names", f"<first>{_BLOCK}")
    )
    field_cols = {
        name: value
        for party in PARTIES
        for name, value in _split_name_and_address(party).items()
    }
    field_cols |= {
        block: clean_text(first_match("_prose", f"<{block}>{_BLOCK}"))
        for block in ("notes", "terms")
    }
    # A line missed by OCR leaves a gap in the block, so search for buyer contacts up to the next block marker.
    buyer_section = first_match("_page", r"<buyer>([^\n]*+(?:\n(?!<)[^\n]*+)*+)")
    field_cols |= {
        f"buyer_{kind}": first_match(buyer_section, pattern, 0)
        for kind, pattern in CONTACT_PATTERNS.items()
    }
    return (
        scans_df.withColumn("_page", _mark_blocks(text))
        .withColumn("_prose", regexp_replace("_page", _OTHER_LABEL, ""))
        .withColumn("_names", regexp_replace("_prose", f"(?imd)^{_NON_PARTY_LINE}", ""))
        .withColumns(block_cols)
        .withColumns(field_cols)
        .drop("_page", "_prose", "_names", *block_cols)
    )
