"""Text cleaning and normalization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, initcap, trim, when

# The default NA values of pandas.read_csv.
MISSING_VALUE_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def normalize_name(column: str) -> Column:
    """Trim and title-case a name so that its variants compare equal."""
    return initcap(trim(column))


def null_if_token(column: str, tokens: Sequence[str] = MISSING_VALUE_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    value = col(column)
    return when(~value.isin(*tokens), value) if tokens else value
