"""Row-by-row Python reference implementations of the document, reply and lookup logic."""

import json
import os.path
import re
from datetime import datetime

from billsieve.documents.template import COLUMN_PREFIXES, TEMPLATE
from tests.support import group_rows

TOTAL_FIELDS = ("subtotal", "discount", "taxes", "total_amount")


class JsonNumber:
    """A JSON number that preserves its source text."""

    def __init__(self, literal):
        self.written = literal

    def __eq__(self, other):
        return isinstance(other, JsonNumber) and other.written == self.written


def parse_json_object(text):
    try:
        value = json.loads(
            text, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def kind(value):
    json_types = {
        str: "string",
        JsonNumber: "number",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    return json_types[type(value)]


def to_raw_text(value):
    match kind(value):
        case "number":
            return value.written
        case "boolean":
            return str(value).lower()
        case "string":
            return value
    return ""


def section(document, name):
    return document[name] if isinstance(document.get(name), dict) else {}


def items(document):
    line_items = (
        document["line_items"] if isinstance(document.get("line_items"), list) else []
    )
    return [
        (position, item)
        for position, item in enumerate(line_items)
        if isinstance(item, dict)
    ]


def leaves(document):
    fields = {
        key: document.get(key) for key, default in TEMPLATE.items() if default == ""
    }
    for name, prefix in COLUMN_PREFIXES.items():
        fields |= {
            prefix + key: section(document, name).get(key) for key in TEMPLATE[name]
        }
    return fields


def parse_amount_and_remainder(value):
    cleaned = to_raw_text(value).replace("$", "").replace(",", "").strip()
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cleaned):
        return float(cleaned), None
    return None, cleaned or None


def parse_unsigned_amount(text):
    try:
        return float(re.sub("[^0-9.]", "", text or ""))
    except ValueError:
        return None


def clean_text(text):
    return " ".join((text or "").split()) or None


def clean_date(text):
    for pattern, date_format in (
        (r"\d\d?-\w{3}-\d{4}", "%d-%b-%Y"),
        (r"\d{4}-\d\d-\d\d", "%Y-%m-%d"),
    ):
        if re.fullmatch(pattern, (text or "").strip()):
            try:
                return datetime.strptime(text.strip(), date_format).date()
            except ValueError:
                return None
    return None


def get_latest_versions(file_versions):
    return {
        name: max(rows, key=lambda row: row["modified_at"])
        for name, rows in group_rows(file_versions, "file_name").items()
    }


def parse_latest_documents(file_versions):
    parsed = {
        name: parse_json_object(row["content"])
        for name, row in get_latest_versions(file_versions).items()
    }
    return {
        name: document
        for name, document in parsed.items()
        if name.endswith(".json") and document is not None
    }


def flatten(file_versions):
    for name, document in sorted(parse_latest_documents(file_versions).items()):
        header = leaves(document) | {
            "vendor_gstin": section(document, "vendor").get("gstin")
        }
        for position, item in items(document):
            values = header | {
                key: item.get(key)
                for key in ("description", "quantity", "unit_price", "amount")
            }
            row = {"file_name": name, "position": position}
            for column, value in values.items():
                if column.startswith("totals_") or column in (
                    "quantity",
                    "unit_price",
                    "amount",
                ):
                    row[column], row[f"{column}_text"] = parse_amount_and_remainder(
                        value
                    )
                elif column.startswith("bank_"):
                    row[column] = (
                        to_raw_text(value)
                        or to_raw_text(section(document, "bank_info").get(column))
                        or None
                    )
                else:
                    row[column] = to_raw_text(value) or None
            tax_amounts = [
                parse_amount_and_remainder(value)[0]
                for value in section(values, "totals_taxes").values()
            ]
            if any(amount is not None for amount in tax_amounts):
                row["totals_taxes"] = sum(amount or 0.0 for amount in tax_amounts)
            yield row


def build_stored_invoices(file_versions):
    """Return one row per invoice number, as expected after flattening, cleaning and loading the documents."""
    vendor_ids, customer_ids, invoices = {}, {}, {}
    for row in flatten(file_versions):
        amounts = {
            name: (
                parse_unsigned_amount(row[f"{name}_text"])
                if row[name] is None
                else abs(row[name])
            )
            for name in ("amount", *(f"totals_{field}" for field in TOTAL_FIELDS))
        }
        vendor_name = clean_text(row["vendor_name"])
        customer_key = (
            clean_text(row["buyer_name"]),
            clean_text(row["buyer_address"]),
        )
        new_invoice = {
            "invoice_id": len(invoices) + 1,
            "invoice_number": row["invoice_number"],
            "file_name": row["file_name"],
            "invoice_date": clean_date(row["invoice_date"]),
            "due_date": clean_date(row["due_date"]),
            "vendor_id": vendor_ids.setdefault(vendor_name, len(vendor_ids) + 1),
            "vendor_name": vendor_name,
            "customer_id": customer_ids.setdefault(customer_key, len(customer_ids) + 1),
            "customer_name": customer_key[0],
            **{field: amounts[f"totals_{field}"] for field in TOTAL_FIELDS},
            "line_count": 0,
            "amount_sum": 0.0,
        }
        invoice = invoices.setdefault(row["invoice_number"], new_invoice)
        invoice["line_count"] += 1
        invoice["amount_sum"] += amounts["amount"] or 0
    return list(invoices.values())


def strip_code_fences(reply):
    return reply.replace("```json", "").replace("```", "").strip()


def extract_shallow_object(text):
    for start in (brace.start() for brace in re.finditer("{", text)):
        depth = 0
        for end in range(start, len(text)):
            depth += (text[end] == "{") - (text[end] == "}")
            if depth == 0:
                return text[start : end + 1]
            if depth > 2:
                break
    return None


def extract_balanced_object(text):
    start = text.index("{")
    depth = 0
    in_string = False
    escaped = False
    for end in range(start, len(text)):
        if escaped:
            escaped = False
        elif in_string:
            escaped = text[end] == "\\"
            in_string = text[end] != '"'
        else:
            in_string = text[end] == '"'
            depth += (text[end] == "{") - (text[end] == "}")
            if depth == 0:
                return text[start : end + 1]
    return None


def parse_reply(row):
    """Return the parse status of a raw-text row and its document, conformed to the template."""
    if not (row["raw_text"] or "").strip():
        return "empty_text", None
    if row["reply"] is None:
        return "no_reply", None
    candidate = extract_shallow_object(strip_code_fences(row["reply"]))
    parsed = parse_json_object(candidate)
    if parsed is None:
        return "no_json" if candidate is None else "bad_json", None

    def null_to_empty(value):
        return "" if value is None else value

    document = {key: null_to_empty(parsed.get(key)) for key in TEMPLATE}
    document |= {
        name: {
            key: null_to_empty(section(parsed, name).get(key)) for key in TEMPLATE[name]
        }
        for name in COLUMN_PREFIXES
    }
    if not isinstance(document["line_items"], list):
        document["line_items"] = []
    return "processed" if set(parsed) & set(TEMPLATE) else "partial", document


def lookup_answers(requests, file_versions, scored_lines):
    def get_stem(name):
        return os.path.splitext(name.lower())[0]

    files = {
        name: row["content"]
        for name, row in sorted(get_latest_versions(file_versions).items())
        if name.endswith(".json")
    }
    scored_lines = sorted(scored_lines, key=lambda line: line["line_item_id"])
    for request, *_ in group_rows(requests, "request_id").values():
        requested_stem = get_stem(request["requested_name"])
        name = (
            f"{requested_stem}.json"
            if f"{requested_stem}.json" in files
            else next(
                (name for name in files if requested_stem in get_stem(name)), None
            )
        )
        response = (
            request
            | {"file_name": name}
            | dict.fromkeys(("content", "actual_label", "predicted_label"))
        )
        if name is None:
            yield response | {"status": "no_file"}
        elif parse_json_object(files[name]) is None:
            yield response | {"status": "unreadable"}
        elif line := next(
            (
                line
                for line in scored_lines
                if get_stem(name) in line["file_name"].lower()
            ),
            None,
        ):
            actual, predicted = (
                ["not_correct", "correct"][line[column]]
                for column in ("label_num", "pred_num")
            )
            yield response | {
                "status": "ok",
                "content": files[name],
                "actual_label": actual,
                "predicted_label": predicted,
            }
        else:
            yield response | {"status": "no_prediction"}


def connected_groups(nodes, are_linked):
    """Return the connected components as sets of nodes, using pairwise comparison."""
    components = []
    for node in nodes:
        adjacent = [
            component
            for component in components
            if any(are_linked(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [{node}.union(*adjacent)]
    return components


def compute_roc_auc(labeled_scores):
    """Compute ROC AUC from (is_positive, score) rows as the fraction of correctly ranked (positive, negative) pairs."""
    concordant_pairs, negatives_below = 0.0, 0
    by_score = group_rows(
        ({"label": label, "score": score} for label, score in labeled_scores), "score"
    )
    for _, tied_rows in sorted(by_score.items()):
        positives = sum(bool(row["label"]) for row in tied_rows)
        concordant_pairs += positives * (
            negatives_below + (len(tied_rows) - positives) / 2
        )
        negatives_below += len(tied_rows) - positives
    return concordant_pairs / (
        negatives_below * (sum(map(len, by_score.values())) - negatives_below)
    )
