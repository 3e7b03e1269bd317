"""CSV sources and sinks.

Files are read with a fixed all-text schema and typed afterwards, so that a
row with a bad value can be set aside with a reason instead of failing the
load or silently turning the value into NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emitwise.functions.scalars import DECIMAL_PATTERN, NULL_TOKENS, WHOLE_NUMBER_PATTERN, is_missing, null_tokens

MALFORMED = "_malformed_line"
REJECT_REASON = "reject_reason"

# CSV dialect of the input files: one header line, optional double quotes,
# a doubled quote inside a quoted field, and blanks kept as written.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def text_schema(columns: Sequence[str], with_malformed: bool = True) -> T.StructType:
    fields = [T.StructField(c, T.StringType(), True) for c in columns]
    if with_malformed:
        fields.append(T.StructField(MALFORMED, T.StringType(), True))
    return T.StructType(fields)


def read_text_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Reads header CSV files as text, columns by position.

    A line with too few or too many fields keeps its text in ``_malformed_line``.
    Reading every column (not a pruned subset) keeps that check intact.
    """
    return (
        spark.read.schema(text_schema(columns))
        .options(**CSV_OPTIONS)
        .option("columnNameOfCorruptRecord", MALFORMED)
        .csv(path)
    )


def csv_preview(spark: SparkSession, path: str, names: Sequence[str], tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """The first ``len(names)`` fields of every line, as text, with null tokens as NULL.

    Nothing is typed and no line is rejected.
    """
    raw = spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"}).csv(path)
    return raw.select(*[null_tokens(F.col(raw.columns[i]), tokens).alias(n) for i, n in enumerate(names)])


def _valid(text: Column, dtype: str) -> tuple[Column, Column]:
    """(converted value, whether the text converts) for one present field."""
    if dtype == "bigint":
        ok = text.rlike(WHOLE_NUMBER_PATTERN)
        value = F.when(ok, text.try_cast("bigint"))
        return value, ok & value.isNotNull()
    if dtype == "double":
        ok = text.rlike(DECIMAL_PATTERN)
        value = F.when(ok, text.try_cast("double"))
        return value, ok & value.isNotNull()
    return text, F.lit(True)


def type_fields(
    text_rows: DataFrame,
    schema: Sequence[tuple[str, str]],
    tokens: Sequence[str] = NULL_TOKENS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Types text fields; adds ``reject_reason`` for rows that do not convert.

    A field is missing when it is NULL or a null token; missing fields become
    NULL. A present field that does not convert to its type rejects the row,
    as does a malformed line. ``reject_reason`` is NULL for accepted rows.
    Columns named in ``keep`` pass through unchanged.
    """
    typed = []
    problems = []
    for name, dtype in schema:
        text = F.col(name)
        missing = is_missing(text, tokens)
        value, ok = _valid(text, dtype)
        typed.append(F.when(missing, F.lit(None).cast(dtype)).otherwise(value).alias(name))
        problems.append(F.when(~missing & ~ok, F.lit(name)))
    reason = F.concat_ws(",", *problems)
    reason = F.when(reason != "", F.concat(F.lit("bad value in: "), reason))
    if MALFORMED in text_rows.columns:
        reason = F.when(F.col(MALFORMED).isNotNull(), F.lit("malformed line")).otherwise(reason)
    return text_rows.select(*typed, reason.alias(REJECT_REASON), *keep)


def write_csv(df: DataFrame, path: str) -> None:
    """Writes a table as header CSV files that :func:`read_text_csv` reads back unchanged.

    ``path`` must not exist yet; nothing is overwritten.
    """
    (
        df.write.mode("errorifexists")
        .options(**{k: v for k, v in CSV_OPTIONS.items() if k != "mode"})
        .option("quoteAll", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
