"""Column expressions used across the pipelines."""

from emitwise.functions.scalars import (
    NULL_TOKENS,
    days_between,
    hash_key,
    is_missing,
    month_start,
    null_tokens,
    parse_date_lenient,
    parse_date_strict,
    parse_number_strict,
    recode,
    round_half_up,
    safe_ratio,
    sum_or_null,
    to_whole_number,
)

__all__ = [
    "NULL_TOKENS",
    "days_between",
    "hash_key",
    "is_missing",
    "month_start",
    "null_tokens",
    "parse_date_lenient",
    "parse_date_strict",
    "parse_number_strict",
    "recode",
    "round_half_up",
    "safe_ratio",
    "sum_or_null",
    "to_whole_number",
]
