"""Column functions for parsing monetary amounts and validating invoice totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    lit,
    regexp_like,
    regexp_replace,
    rint,
    try_subtract,
    try_sum,
    when,
)

from billsieve.functions.text import (
    empty_as_null,
    strip,
    empty_as_null_with_cse,
    remove_substrings,
)

# A cast alone would also accept 'NaN', 'Infinity', '5d' and hexadecimal floats.
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def strip_amount_formatting(text: Column | str) -> Column:
    """Remove dollar signs, thousands separators and surrounding whitespace."""
    return strip(remove_substrings(text, "$", ","))


def is_decimal(text: Column) -> Column:
    """Check whether the entire string is a decimal number, with optional sign and exponent."""
    return regexp_like(text, lit(_DECIMAL_PATTERN))


def signed_amount(text: Column | str) -> Column:
    """Parse a signed amount such as '$1,204.50' or '-3.1e2', returning null if any other text is present."""
    cleaned = strip_amount_formatting(text)
    return when(is_decimal(cleaned), cleaned.cast("double"))


def unparsed_amount(text: Column | str) -> Column:
    """Return the cleaned text if :func:`signed_amount` can't parse it (e.g. '5% off'); null if valid or empty."""
    cleaned = strip_amount_formatting(text)
    return when(~is_decimal(cleaned), empty_as_null(cleaned))


def digits_amount(text: Column | str) -> Column:
    """Parse only digits and dots, dropping any sign: '12.00 EUR' becomes 12 and '-2.5' becomes 2.5."""
    return empty_as_null_with_cse(
        regexp_replace(text, lit("[^0-9.]+"), lit(""))
    ).try_cast("double")


def sum_amounts(amounts: Column) -> Column:
    """Sum the non-null values in an array of doubles, returning null if there are none."""
    initial_value = lit(None).cast("double")
    return aggregate(
        amounts,
        initial_value,
        lambda total, value: coalesce(total + value, total, value),
    )


def null_as_zero(amount: Column | str) -> Column:
    """Replace null with 0, preserving the amount's data type."""
    return coalesce(amount, lit(0))


def round_cents(amount: Column) -> Column:
    """Round to two decimal places by scaling the double and rounding half to even."""
    return rint(amount * 100) / 100


def cents(amount: Column) -> Column:
    """Convert to integer cents, rounded as in :func:`round_cents`; null on bigint overflow."""
    return rint(amount * 100).try_cast("bigint")


def expected_total() -> Column:
    """Compute ``subtotal - discount + taxes`` without rounding, treating nulls as 0."""
    return null_as_zero("subtotal") - null_as_zero("discount") + null_as_zero("taxes")


def is_total_correct() -> Column:
    """Check whether ``total_amount`` equals :func:`expected_total` to the cent."""
    return rint(expected_total() * 100) == rint(null_as_zero("total_amount") * 100)


def is_underbilled() -> Column:
    """Check whether ``total_amount`` is at least one cent below :func:`expected_total`."""
    return rint(expected_total() * 100) > rint(null_as_zero("total_amount") * 100)


def gap_cents() -> Column:
    """Return the expected total minus ``total_amount`` in cents; negative if overbilled, null on bigint overflow.

    Don't use this to validate a total. Use :func:`is_total_correct`, which is not limited to the bigint range.
    """
    return try_subtract(cents(expected_total()), cents(null_as_zero("total_amount")))


def loss_cents() -> Column:
    """Return :func:`gap_cents` if the invoice is underbilled, otherwise 0."""
    return when(is_underbilled(), gap_cents()).otherwise(0)


def checked_sum(column: Column | str) -> Column:
    """Sum an integer column, returning null instead of a partial sum on null (e.g. overflowed) input or overflow."""
    return when(count(column) == count("*"), try_sum(column))
