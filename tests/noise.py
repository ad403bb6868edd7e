"""Synthetic fuzz data: thousands of random texts built from tokens that exercise the parsing rules."""

import random

from tests import awkward

_rng = random.Random(6)


def generate_random_texts(tokens, max_tokens, count=3_000):
    """Generate texts of up to ``max_tokens`` random tokens each."""
    return [
        "".join(_rng.choices(tokens, k=_rng.randrange(max_tokens + 1)))
        for _ in range(count)
    ]


def _generate_phrases(*slots, count=3_000):
    """Generate texts of three phrases, each with one random token per slot."""
    return [
        "".join(_rng.choice(slot) for _ in range(3) for slot in slots)
        for _ in range(count)
    ]


_SEPARATORS = ["\n", "\n", " ", "\r\n", "", "\x85", "x\n"]
_MONEY_VALUES = ["1.00", "$1,200.50", "3", "4.5", "2.005", ",1.00", "1,.25", "1$.00"]
_HEADERS = _generate_phrases(
    ["invoice ", "INVOICE", "Due", "due ", "", "GSTIN"],
    ["no", "No.", "number", "id", "#", "date", "DATE", ""],
    ["", " ", "  ", " : ", ":", "\t"],
    [
        "A-1/",
        "7-mar-2024",
        "2024-02-30",
        "2024-02-291",
        "123-Mar-2024",
        "1-Foo-2024",
        "a1" * 8,
        "-",
    ],
    _SEPARATORS,
)
_CONTACTS = generate_random_texts(
    [
        "a",
        "b.c",
        "@",
        ".",
        "_",
        "-",
        "+",
        " ",
        "(555)",
        "010-0000",
        "http://",
        "/",
        "é",
    ],
    16,
)
_TOTALS = _generate_phrases(
    ["", "", "* ", "é", "1 "],
    [
        "Sub total",
        "sub_total",
        "Discount",
        "VAT",
        "tax",
        "Taxes",
        "Total",
        "TOTAL AMOUNT",
    ],
    ["", "", "(5%)", " (", " ()"],
    [":", " : ", ": (-) ", ":-", ""],
    _MONEY_VALUES,
    _SEPARATORS,
)
_ITEMS = _generate_phrases(
    ["", "Nut ", "|a|b|", "a\t", " 1 "],
    *[_MONEY_VALUES[:5], [" ", " | "]] * 2,
    _MONEY_VALUES,
    _SEPARATORS,
)

_WHITESPACE_CHARS = [
    " ",
    "\t",
    "\n",
    "\v",
    "\x85",
    awkward.NO_BREAK_SPACE,
    awkward.LINE_SEPARATOR,
    "\N{ZERO WIDTH SPACE}",
]
_NOTES = generate_random_texts(["a", "é", *_WHITESPACE_CHARS], 6)
_AMOUNTS = generate_random_texts(
    [
        "1",
        "20",
        "0",
        ".",
        ",",
        "$",
        "-",
        "+",
        "e",
        "E",
        "%",
        "f",
        *_WHITESPACE_CHARS[4:],
    ],
    5,
)
_DATES = generate_random_texts(
    ["7-", "31-", "00-", "Feb-", "MAR-", "2024", "1900", "-02", "-29", " ", "\n"], 4
)

_REPLIES = generate_random_texts(
    [
        "{",
        "}",
        '"',
        "\\",
        '{"notes":',
        '"}"',
        "1",
        "{}",
        "```",
        "json",
        " ",
        "📦",
        "\n",
    ],
    9,
)

_KEYS_BY_DEPTH = [
    ["vendor", "totals", "bank_info", "line_items", "line_items", "notes", "ship_to"],
    ["name", "bank_name", "taxes", "taxes", "discount"],
    ["amount", "description", "VAT"],
]


def _generate_json_object(depth=0):
    keys = _rng.choices(_KEYS_BY_DEPTH[depth], k=_rng.randrange(6))
    return (
        "{"
        + ",".join(f'"{key}":{_generate_json_value(depth + 1)}' for key in keys)
        + "}"
    )


def _generate_json_value(depth):
    match (
        _rng.choice(["scalar", "list", "object"])
        if depth < len(_KEYS_BY_DEPTH)
        else "scalar"
    ):
        case "list":
            return (
                "["
                + ",".join(
                    _generate_json_value(depth + 1) for _ in range(_rng.randrange(4))
                )
                + "]"
            )
        case "object":
            return _generate_json_object(depth)
    return _rng.choice(["null", "true", '""', '"$ 5"', '"x"', "-1.50", "2E1"])


TABLES = {
    "scan_files": [
        {
            "origin": "local",
            "path": f"noise/{index}",
            "size_bytes": 1,
            "modified_at": awkward.timestamp_at(0),
            "ocr_text": text,
        }
        for index, text in enumerate(_HEADERS + _CONTACTS + _TOTALS + _ITEMS)
    ],
    "flat_lines": [
        {
            "row_no": 1_000 + index,
            "file_name": "noise.json",
            "notes": notes,
            "amount": amount,
            "due_date": date,
        }
        for index, (notes, amount, date) in enumerate(zip(_NOTES, _AMOUNTS, _DATES))
    ],
    "raw_texts": [
        {
            "file_name": f"noise {index}.json",
            "modified_at": awkward.timestamp_at(0),
            "raw_text": "text",
            "reply": reply,
        }
        for index, reply in enumerate(_REPLIES)
    ],
    "invoice_files": [
        {
            "file_name": f"noise {index % 2_500}.json",
            "modified_at": awkward.timestamp_at(index),
            "content": _generate_json_object(),
        }
        for index in range(3_000)
    ],
}
