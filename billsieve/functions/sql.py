"""DuckDB counterparts of the column functions, from which each package's ``sql`` module is built.

Those modules state what a job returns as plain single-machine SQL, and the tests compare the two.
"""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[\s\x0b\x85\pZ]"


def strip(text: str) -> str:
    """Without outer Unicode white space."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean_text(text: str) -> str:
    """Runs of white space as one space, trimmed, null if empty."""
    return f"nullif(trim(regexp_replace({text}, '{_WHITESPACE_PATTERN}+', ' ', 'g'), ' '), '')"


def digits_amount(text: str) -> str:
    """The number that the digits and dots spell."""
    return f"try_cast(regexp_replace({text}, '[^0-9.]', '', 'g') AS DOUBLE)"


def signed_amount(text: str) -> str:
    """The decimal number, with sign and exponent, that remains without '$' and ','."""
    bare = strip(f"replace(replace({text}, '$', ''), ',', '')")
    return rf"try_cast(regexp_extract({bare}, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)"


def iso_date(text: str) -> str:
    """A real day written as yyyy-MM-dd."""
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({text} AS DATE) END"


def invoice_date(text: str) -> str:
    """A real day written as 7-Mar-2024 or yyyy-MM-dd."""
    bare = strip(text)
    return f"""CASE WHEN regexp_full_match({bare}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{4}}')
        THEN try_strptime({bare}, '%d-%b-%Y')::DATE ELSE {iso_date(bare)} END"""


def cents(amount: str) -> str:
    """Whole cents, with halves going to the even neighbour."""
    scaled = f"(({amount}) * 100)"
    is_half = f"abs({scaled} - trunc({scaled})) = 0.5"
    return f"(CASE WHEN {is_half} THEN 2 * round({scaled} / 2) ELSE round({scaled}) END)::BIGINT"


def base_name(name: str) -> str:
    """Lower-cased and without the last extension."""
    return rf"regexp_replace(lower({name}), '(?s)^(\.*[^.].*)\.[^.]*$', '\1')"


def class_name(number: str) -> str:
    """'correct' for 1, else 'not_correct'."""
    return f"CASE WHEN {number} = 1 THEN 'correct' ELSE 'not_correct' END"


EXPECTED_CENTS = cents(
    "coalesce(subtotal, 0) - coalesce(discount, 0) + coalesce(taxes, 0)"
)
BILLED_CENTS = cents("coalesce(total_amount, 0)")
