"""Scalar column expressions.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so
that it stays inside whole-stage code generation; nothing runs in Python per
row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that the facility emissions files use for "no value".
NULL_TOKENS = ("", "NULL", "confidential")

# Placeholder that a hashed surrogate key uses for a NULL part, so that
# NULL and the empty string give different keys.
HASH_NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

# Whole numbers written in decimal digits with an optional sign.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"
# Decimal or scientific notation.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """True when the text is NULL or one of the null tokens (exact match)."""
    c = _col(c)
    return c.isNull() | c.isin(*tokens)


def null_tokens(c: Column | str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """The text itself, or NULL when it is a null token."""
    c = _col(c)
    return F.when(~is_missing(c, tokens), c)


def to_whole_number(c: Column | str) -> Column:
    """Text to BIGINT, else NULL.

    Reads plain digits and scientific notation exactly (``1.10000001234E+11``
    is 110000001234) by going through a wide decimal; a value with a
    fractional part, or text that is no number, becomes NULL.
    """
    d = _col(c).try_cast("decimal(38,18)")
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def parse_date_lenient(c: Column | str, fmt: str) -> Column:
    """Text in ``fmt`` to DATE; text in any other form becomes NULL."""
    return F.try_to_date(_col(c), fmt)


def parse_date_strict(c: Column | str) -> Column:
    """Text or timestamp to DATE; text that does not start with a date as ``yyyy-MM-dd`` fails the job, in any ANSI mode."""
    text = _col(c).cast("string")
    day = F.when(text.rlike(r"^\d{4}-\d\d-\d\d([ T]|$)"), text.try_cast("date"))
    return F.when(text.isNotNull() & day.isNull(), F.raise_error(F.concat(F.lit("not a date: "), text))).otherwise(day)


def parse_number_strict(c: Column | str) -> Column:
    """Text to DOUBLE, blanks around it ignored; text that is no number fails the job, in any ANSI mode."""
    text = F.trim(_col(c))
    number = text.try_cast("double")
    return F.when(text.isNotNull() & number.isNull(), F.raise_error(F.concat(F.lit("not a number: "), text))).otherwise(number)


def hash_key(*cols: Column | str) -> Column:
    """MD5 surrogate key of the parts joined by ``-``, NULL parts replaced.

    The parts are cast to text first, so a date contributes ``yyyy-MM-dd``.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(HASH_NULL_PLACEHOLDER)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def recode(c: Column | str, mapping: Mapping[str, str], keep_other: bool = True) -> Column:
    """Maps exact values; other values are kept, or become NULL."""
    c = _col(c)
    out = None
    for src, dst in mapping.items():
        out = F.when(c == src, F.lit(dst)) if out is None else out.when(c == src, F.lit(dst))
    if out is None:
        return c if keep_other else F.lit(None).cast("string")
    return out.otherwise(c) if keep_other else out


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` with NULL (not an error) for a zero or NULL divisor."""
    return F.try_divide(_col(num), _col(den))


def round_half_up(c: Column | str, places: int) -> Column:
    """Rounds to ``places`` decimals, halves away from zero.

    The value is first fixed to 9 decimals, so binary noise such as
    30321.434999999998 (for 30321.435) does not flip a half; values too large
    for that fall back to rounding the double directly.
    """
    c = _col(c)
    fixed = F.round(c.try_cast("decimal(38,9)"), places).cast("double")
    return F.coalesce(fixed, F.round(c, places))


def days_between(start: Column | str, end: Column | str) -> Column:
    """Calendar days from the date of ``start`` to the date of ``end``."""
    return F.datediff(_col(end).cast("date"), _col(start).cast("date"))


def month_start(c: Column | str) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(_col(c).cast("date"), "month")


def sum_or_null(c: Column | str) -> Column:
    """Sum of the non-NULL values; NULL when there are none."""
    return F.sum(_col(c))
