"""Exact sums of monetary amounts stored as doubles.

Floating-point sums depend on row order, and therefore on partitioning, so amounts are summed as integer cents.
Wide decimals are several times slower to add than 64-bit integers, so each value is split into ten-digit
limbs, which are summed as integers and recombined once per group.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, format_number, lit

WIDE_DECIMAL_TYPE = "DECIMAL(38, 0)"

_LIMB_BASE = 10**10
_NUM_LIMBS = 3

# Amounts of this magnitude or greater fail the job, regardless of ANSI mode.
_MAX_AMOUNT = "1E28"


def _exact_cents_sql(column: str, bigint_template: str, decimal_template: str) -> str:
    """Build SQL that converts an amount to cents and applies the BIGINT or wide decimal template to the result.

    Nearly all values take the fast path of scaling by 100 and rounding. Only values near a half cent, or too
    large for the first limb, fall back to the slow decimal cast.
    """
    amount = f"`{column}`"
    scaled = f"(`{column}` * 100D)"
    error_message = (
        f"concat('{column} holds ', {amount}, ', which is too large to add up exactly')"
    )
    return f"""CASE WHEN abs({scaled} - rint({scaled})) < 0.49D AND abs({scaled}) < {_LIMB_BASE}
                    THEN {bigint_template.format(f"CAST(rint({scaled}) AS BIGINT)")}
                    WHEN abs({amount}) >= {_MAX_AMOUNT} THEN raise_error({error_message})
                    ELSE {decimal_template.format(f"(CAST({amount} AS DECIMAL(30, 2)) * 100)")} END"""


def to_cents(column: str) -> Column:
    """Convert an amount column to whole cents as a wide decimal, rounding half away from zero."""
    return expr(_exact_cents_sql(column, *[f"CAST({{}} AS {WIDE_DECIMAL_TYPE})"] * 2))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def sum_cents(column: str) -> Column:
    """Return the exact sum of an amount column in cents. Partial sums can be re-aggregated."""
    terms = []
    for multiplier in (_LIMB_BASE**index for index in range(_NUM_LIMBS)):
        limb = _exact_cents_sql(
            column,
            "{}" if multiplier == 1 else "0L",
            f"({{}} % {multiplier * _LIMB_BASE}BD) DIV {multiplier}BD",
        )
        terms.append(f"coalesce(sum({limb}), 0L) * {multiplier}BD")
    return expr(f"CAST({' + '.join(terms)} AS {WIDE_DECIMAL_TYPE})")


def cents_to_amount(cents: Column | str) -> Column:
    """Convert cents to an amount, rounded to the nearest double."""
    return _cents_to_decimal(col(cents) if isinstance(cents, str) else cents).cast(
        "double"
    )


def exact_sum(column: str) -> Column:
    """Sum an amount column deterministically, regardless of row order."""
    return cents_to_amount(sum_cents(column))


def format_cents(cents: Column) -> Column:
    """Format cents as an amount with thousands separators and two decimal places, e.g. ``-1,234.50``."""
    return format_number(_cents_to_decimal(cents), 2)


def _cents_to_decimal(cents: Column) -> Column:
    return cents * expr("0.01BD")
