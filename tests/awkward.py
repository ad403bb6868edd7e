"""Edge-case test rows. All names, contacts, replies and malformed texts are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from itertools import cycle

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
LINE_SEPARATOR = "\N{LINE SEPARATOR}"


def timestamp_at(hours):
    return datetime(2025, 3, 1, 22, 30, tzinfo=UTC) + timedelta(hours=hours)


def _rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


SCAN_IMAGES = _rows(
    "image_id dataset_split image",
    (1, "train", None),
    (2, "train", b""),
    (3, "Train", b"other split"),
    (4, "test", b"picture"),
)

_OCR_TEXTS = [
    "",
    "INVOICE  no. : A/7-x\ninvoice id B2\nDueDate:31-Feb-2024\nDue Date: 01-Mar-2024\nUPDATE : 7-mAR-2024 gstin:123",
    "Invoice note\nDate: 2024-13-01\nDate: 2024-02-29\ndue  date:2024-02-29\nGSTIN : 00abcde1234f1z5xx",
    "Subtotal: $1,000.00\n* Discount (5%) : (-) 50.00 EUR\nVAT(1%):0.10\nvat(1%):0.10\nTax: 0.105\nTOTAL AMOUNT:950.30",
    "Total: 5.00\r\nTotal: 6.00\nGrand total: 7.00\nSub_total (net\n): 1.00\nTax:\n2.00\nTotal\r: 1.00",
    "| Nuts | 2 | $1,000.00 | $2,000.00 |\n 1.5 2.00 3.00\n1 2.00 3.00\r\n"
    "A\tB 1 2 3.00 4.00\n$ 1, 2.00 3.00\n2.00 3.00",
    "a@b.example_c@d.example x@y z@z.example. +(555) 010-0000(555)010-0001 http://x.example/a.. https://. a@b.example",
    "w" * 50_000 + "\n" + "Bolts 1 2.00 2.00\n" * 700,
]
_PATHS = [
    ("local", "data/raw/png/1.png"),
    ("local", "data/raw/png/1.PNG"),
    ("local", "data/raw/png/old/2.png"),
    ("local", "data/raw/PNG/2.png"),
    ("local", "data/raw/pdfs/2.Pdf"),
    ("local", "png/2.png"),
    ("local", "loose"),
    ("store", "png/a/reçu 3.v2.png"),
    ("store", "png/b/reçu 3.v2.png"),
    ("store", "png/.png"),
    ("store", "png/"),
    ("store", "png/4.png"),
    ("store", "png/5.png\n"),
]
_BLOCKS = _rows(
    "block_type page text",
    ("PAGE", 1, None),
    ("LINE", 1, "a"),
    ("WORD", 1, "a"),
    ("LINE", 1, None),
    ("LINE", 2, ""),
)
SCAN_FILES = [
    {
        "origin": origin,
        "path": path,
        "size_bytes": 1,
        "modified_at": timestamp_at(0),
        "ocr_text": text,
        "ocr_blocks": blocks,
    }
    for (origin, path), text, blocks in [
        *zip(_PATHS, cycle(_OCR_TEXTS), cycle([None])),
        (("store", "png/6.png"), None, _BLOCKS),
        (("store", "pdfs/4.pdf"), "not used for a PDF", [*_BLOCKS, None]),
        (("store", "pdfs/7.PDF"), None, None),
    ]
]

_ITEM = '{"description": "Bolts", "quantity": 2, "unit_price": "$1,204.50", "amount": 2409.00}'
JSON_TEXTS = [
    f'{{"invoice_number": 1.50, "notes": true, "terms": ["x"], "line_items": [7, {_ITEM}, null, {{}}, [{_ITEM}]]}}',
    f' \n{{"invoice_number": "a", "invoice_number": "b", "vendor": {{"name": "x", "name": null}}, '
    f'"line_items": [{_ITEM}]}}\t',
    '{"vendor": "Acme", "buyer": [], "totals": null, "bank_info": 3, "line_items": {"description": "x"}}',
    '{"totals": {"subtotal": "1e2", "discount": " -.5 ", "taxes": {"A": 1, "B b": "$2,000.", "C": "5%", "D": null, '
    '"E": {"x": 1}, "F": true, "A": -3}, "total_amount": "5% off"}, '
    '"line_items": [{"amount": "$ ,"}, {"amount": "NaN"}]}',
    '{"totals": {"taxes": {}, "subtotal": 1E-2, "discount": false}, '
    '"line_items": [{"quantity": "5d", "amount": "1.2.3"}]}',
    '{"bank_info": {"name": "", "bank_name": "Ex Bank", "zip": 1200, "bank_zip": "9", "city": {}, "bank_city": "Öl"}, '
    '"ship_to": {"Door No": 1e1, "ok": false, "tags": [], "": ""}, '
    '"line_items": [{"description": " "}], "notes": {"a": 1}}',
    json.dumps(
        {
            "notes": 'braces } in { "text" \\',
            "terms": "倉庫 📦",
            "line_items": [{"description": "{}"}],
        }
    ),
    json.dumps(
        {
            "invoice_number": "long",
            "line_items": [{"description": "x" * 100, "amount": 1}] * 2_000,
        }
    ),
    '{"description": "only an item"}',
    '{"notes": null}',
    "{}",
    '{"a": 1} and more',
    '{"a": 1}{"notes": 2}',
    '{"notes": NaN}',
    "{'notes': 1}",
    '{"notes": 01}',
    '{"notes": "tab\tinside"}',
    '{"notes": 1,}',
    '{"notes": "cut off',
    '{{{"notes": "deep"}',
    f"{NO_BREAK_SPACE}{{}}",
    f"[{_ITEM}]",
    '"{}"',
    "",
    None,
]

INVOICE_FILES = _rows(
    "file_name modified_at content",
    *[(f"{i}.json", timestamp_at(i), text) for i, text in enumerate(JSON_TEXTS)],
    ("0.json", timestamp_at(0), JSON_TEXTS[0]),
    ("0.json", timestamp_at(-5), JSON_TEXTS[1]),
    ("spoilt.json", timestamp_at(2), "{"),
    ("spoilt.json", timestamp_at(1), JSON_TEXTS[0]),
    ("spoilt.json", timestamp_at(2), "{"),
    ("emptied.json", timestamp_at(1), JSON_TEXTS[0]),
    ("emptied.json", timestamp_at(30), None),
    ("Reçu_1.JSON", timestamp_at(0), JSON_TEXTS[0]),
    ("Reçu_1.json", timestamp_at(0), JSON_TEXTS[0]),
    ("reçu_1.json", timestamp_at(0), JSON_TEXTS[1]),
    ("a.b.json", timestamp_at(0), JSON_TEXTS[5]),
    (".json", timestamp_at(0), "{ }"),
    ("..json", timestamp_at(0), "{}"),
)

_REPLIES = [
    *JSON_TEXTS,
    f"Here it is:\n```json\n{JSON_TEXTS[1]}\n```\nAnything else?",
    f"{EM_SPACE}```JSON ``````json```{NO_BREAK_SPACE}",
    'He said "{" and } {"notes": "late"}',
    "{" * 5_000,
]
RAW_TEXTS = _rows(
    "file_name modified_at raw_text reply",
    *[
        (f"{i}.json", timestamp_at(i), "text", reply)
        for i, reply in enumerate(_REPLIES)
    ],
    ("blank.json", timestamp_at(0), f" {EM_SPACE}\n", JSON_TEXTS[0]),
    ("absent.json", timestamp_at(0), None, "no object"),
    ("a.json.b.json", timestamp_at(0), "text", "no object"),
    ("other.txt", timestamp_at(0), "text", JSON_TEXTS[3]),
)

_TEXTS = [
    "Acme",
    f" Acme{NO_BREAK_SPACE}",
    "ACME",
    "Acne",
    "Acn",
    "A\r\n c\tme",
    "",
    None,
    EM_SPACE,
    '"q", \\',
    "NA",
    "📦me",
]
_AMOUNTS = [
    "1",
    "-2.5",
    "$1,204.50",
    "5% off",
    "Rs. 1.20",
    "1.2e+02",
    ".",
    "5.",
    " .5 ",
    "",
    None,
    "-0",
    "٣",
    "1e0",
    ",",
]
_DATES = [
    "7-mar-2024",
    " 07-MAR-2024\n",
    "2024-03-07",
    "2024-3-7",
    "30-Feb-2024",
    "7-March-2024",
    "2023-02-29",
    "",
    None,
]
_NUMBERS = ["A", "a", "A ", "", None, "held", "A"]
FLAT_LINES = [
    {
        "row_no": (i * 37) % 101 - 3,
        "file_name": f"{i % 5}.json",
        "invoice_number": _NUMBERS[i % 7],
        "vendor_name": _TEXTS[i % 12],
        "vendor_gstin": _TEXTS[i % 11],
        "buyer_name": _TEXTS[i % 10],
        "buyer_address": _TEXTS[i % 8],
        "notes": [
            "a\rb",
            "a\r\nb",
            " # ",
            f"a{LINE_SEPARATOR}b\x85",
            "null",
            '""',
            "\\",
        ][i % 7],
        "description": _TEXTS[i % 9],
        "invoice_date": _DATES[i % 9],
        "due_date": _DATES[i % 8],
        "amount": _AMOUNTS[i % 15],
        "totals_discount": _AMOUNTS[i % 14],
        "totals_total_amount": _AMOUNTS[i % 13],
    }
    for i in range(60)
]

LEDGER_VENDORS = _rows(
    "vendor_id name",
    (3, "Acme"),
    (5, "Acme"),
    (6, None),
    (8, None),
    (9, "Acnes"),
    (12, "Zed  Co"),
    (13, "cAme"),
)
LEDGER_CUSTOMERS = _rows(
    "customer_id name address email phone",
    (1, "Acme", "Acme", None, "555-0100"),
    (2, "Acme", "Acme", "A@x.example", None),
    (3, "Bo", None, "a@X.example", "123456"),
    (4, "Bo", None, "none", "123456"),
    (5, None, None, "none", "(55) 50 100"),
    (6, None, None, None, None),
    (7, "Ac", "meAcme", " a@x.example", None),
)
LEDGER_INVOICES = _rows(
    "invoice_id file_name invoice_number invoice_date vendor_id customer_id subtotal discount taxes total_amount",
    (1, "a.json", "held", "2024-01-31", 5, 2, 100.0, 10.0, 5.0, 90.0),
    (2, "a.json", "held", "2024-01-31", 3, 1, 100.0, 10.0, 5.0, 95.0),
    (4, None, None, "2024-02-30", 8, 6, 0.125, None, None, 0.12),
    (5, None, None, None, None, None, 0.285, 0.0, 0.0, 0.29),
    (6, "", "x", "2024-2-01", 77, 77, None, None, 3.0, 1.0),
    (7, "b.json", "a", "2024-03-01", 3, 4, 10.0, 2.0, None, 10.0),
    (8, "c.json", "y", "2023-12-01", 9, 4, 1.005, None, None, None),
    (9, "d.json", "z", " 2023-12-01", 9, 3, 7.0, None, None, 6.996),
    (10, "e.json", "v", "2023-12-09", 9, 3, 7.0, None, None, 7.0),
    (11, "e.json", "w", "2023-12-09", 9, 3, 7.0, None, None, 5.0),
    *[
        (20 + i, f"t{i}.json", f"t{i}", "2024-03-02", 3, 1, 9.0, None, None, 4.0)
        for i in range(12)
    ],
)
LEDGER_LINES = _rows(
    "line_item_id invoice_id description quantity unit_price amount",
    (1, 2, "Bolts", 2.0, 50.0, 100.0),
    (2, 1, "Bolts", 2.0, 50.0, 100.01),
    (3, 1, None, 2.0, 50.0, 100.02),
    (5, 4, "", None, 1.0, 0.125),
    (6, 5, "Nuts", 1.0, 1.0, None),
    (7, 6, "Nuts", 0.5, 0.25, -0.125),
    (8, None, "Lost", 1.0, 1.0, 1.0),
    (9, 99, "Lost", 1.0, 1.0, 1.0),
    *[
        (10 + i, invoice_id, "Glue", 1.0, 7.0, 7.0)
        for i, invoice_id in enumerate([7, 8, 9, 10, 11, 20, 21, 22])
    ],
)

_CONFIDENCE_SCORES = [
    0.0,
    0.5,
    1.0,
    0.29,
    0.29,
    0.07,
    0.57,
    0.58,
    0.995,
    1e-20,
    0.5000001,
]
_SCORED_FILE_NAMES = [
    "10.json",
    "0.json",
    "1.json",
    "xREÇU_1.json",
    "a.b.json",
    "",
    "spoilt.json",
    "21.json",
    "10.json",
]
SCORED_LINES = [
    {
        "line_item_id": i * 3,
        "file_name": _SCORED_FILE_NAMES[i % 9],
        "invoice_number": _NUMBERS[i % 7],
        "description": _TEXTS[i % 12],
        "quantity": 0.1,
        "unit_price": 1e-7 * i,
        "amount": 1e12 + i,
        "subtotal": 10.005 + i % 9,
        "discount": 0.0,
        "taxes": 2.0 * (i % 4 == 0),
        "total_amount": 10.005 + i % 9 + (i == 5),
        "saving_loss": 2.0 * (i % 4 == 0),
        "label_num": int(i % 4 != 0),
        "pred_num": int(_CONFIDENCE_SCORES[i % 11] > 0.5),
        "pred_prob": _CONFIDENCE_SCORES[i % 11],
    }
    for i in range(25)
]

_REQUESTED_NAMES = [
    "0",
    "0.PNG",
    "1.json",
    "2",
    "",
    ".",
    ".json",
    "..json",
    "REÇU_1.pdf",
    "eçu",
    "a.b",
    "a.b.c",
    "%",
    "_",
    " 0",
    "spoilt",
]
LOOKUP_REQUESTS = 2 * _rows(
    "request_id requested_at requested_name",
    *[
        (i, timestamp_at(i / 3), name)
        for i, name in enumerate([*_REQUESTED_NAMES, "emptied", "10", "x" * 300, "0"])
    ],
)

TABLES = {
    "scan_images": SCAN_IMAGES,
    "scan_files": SCAN_FILES,
    "raw_texts": RAW_TEXTS,
    "invoice_files": INVOICE_FILES,
    "flat_lines": FLAT_LINES,
    "ledger_vendors": LEDGER_VENDORS,
    "ledger_customers": LEDGER_CUSTOMERS,
    "ledger_invoices": LEDGER_INVOICES,
    "ledger_lines": LEDGER_LINES,
    "training_lines": SCORED_LINES,
    "scored_lines": SCORED_LINES,
    "lookup_requests": LOOKUP_REQUESTS,
}
