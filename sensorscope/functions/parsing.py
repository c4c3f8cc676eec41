"""Text-to-number rules for raw sensor cells.

Raw cells arrive as text from workbook decoders and CSV exports.  A reading is a
decimal number written with a point or a comma; the usual spreadsheet and pandas
missing-value tokens mean "no value", and anything else (notes, error cells such as
``#VALUE!``, typos such as ``7.1d``) is treated as missing as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that spreadsheet tools and pandas' CSV reader treat as a missing value.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "#N/A", "#N/A N/A", "#NA", "<NA>", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# A plain decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_number(text) -> Column:
    """True when the (already trimmed) text is a plain decimal number with a point."""
    return _col(text).rlike(DECIMAL_PATTERN)


def is_missing_token(text) -> Column:
    """True when the text is NULL or, after trimming spaces, one of MISSING_TOKENS."""
    t = F.trim(_col(text))
    return t.isNull() | t.isin(*MISSING_TOKENS)


def parse_reading(text) -> Column:
    """Parse a reading cell: trim, accept a decimal comma, anything else is NULL.

    ``try_cast`` alone is not enough: Spark reads ``1d`` or ``Infinity`` as numbers,
    so the text must first match the decimal pattern.
    """
    t = F.regexp_replace(F.trim(_col(text)), ",", ".")
    return F.when(is_decimal_number(t), t.try_cast("double"))


def clean_double(c) -> Column:
    """A double column with NaN turned into NULL, so aggregates skip it as pandas does."""
    x = _col(c).cast("double")
    return F.nanvl(x, F.lit(None).cast("double"))
