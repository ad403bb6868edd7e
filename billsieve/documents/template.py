"""The invoice template, which defines the keys expected in every invoice document."""

from __future__ import annotations

from billsieve.functions.strict_json import Shape, record

# Expected keys with their empty default values.
TEMPLATE = {
    "invoice_number": "",
    "invoice_date": "",
    "due_date": "",
    "vendor": dict.fromkeys(("name", "address"), ""),
    "buyer": dict.fromkeys(("name", "address", "email", "phone", "website"), ""),
    "line_items": [],
    "totals": dict.fromkeys(("subtotal", "discount", "taxes", "total_amount"), ""),
    "bank_info": dict.fromkeys(
        ("name", "address", "city", "state", "zip", "country"), ""
    ),
    "notes": "",
    "terms": "",
}

ITEM_FIELDS = ("description", "quantity", "unit_price", "amount")

# Column name prefix applied to each section's keys when flattening.
COLUMN_PREFIXES = {
    "vendor": "vendor_",
    "buyer": "buyer_",
    "totals": "totals_",
    "bank_info": "bank_",
}


def _build_leaf_paths() -> dict[str, str]:
    paths = {}
    for key, default in TEMPLATE.items():
        if isinstance(default, dict):
            paths |= {
                COLUMN_PREFIXES[key] + field: f"{key}.{field}" for field in default
            }
        elif default == "":
            paths[key] = key
    return paths


LEAF_PATHS = _build_leaf_paths()
"""Maps each flattened column name to the path of its scalar field in the template."""


def build_template_shape(
    leaf_shape: Shape, line_items_shape: Shape, **section_overrides: dict[str, Shape]
) -> Shape:
    """Build a document shape that parses leaves as ``leaf_shape``; ``section_overrides`` adds or replaces keys."""
    sections = {
        section: record(
            **dict.fromkeys(TEMPLATE[section], leaf_shape)
            | section_overrides.get(section, {})
        )
        for section in COLUMN_PREFIXES
    }
    return record(
        **dict.fromkeys(TEMPLATE, leaf_shape)
        | sections
        | {"line_items": line_items_shape}
    )
