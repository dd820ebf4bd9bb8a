"""Column expressions for cleaning and parsing raw text."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lowercase placeholder strings that the source service uses for missing values.
PLACEHOLDERS = ("", "n/a", "unspecified", "unknown")


def normalize_whitespace(column: str) -> Column:
    """Trim spaces, then collapse each run of ASCII whitespace into a single space.

    Because trimming comes first, a leading or trailing tab or newline is kept as a space. Most values are
    printable ASCII without double spaces, so a cheaper check lets them skip the regex replacement.
    """
    is_clean = rf"NOT contains({column}, '  ') AND {column} RLIKE r'\A[ -~]*+\z'"
    return F.expr(
        rf"IF({is_clean}, trim({column}), regexp_replace(trim({column}), r'\s+', ' '))"
    )


def without_placeholder(
    column: str, placeholders: Collection[str] = PLACEHOLDERS
) -> Column:
    """Replace values that equal a missing-value placeholder (case-insensitive) with null."""
    sql_literals = ", ".join(
        "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
        for text in placeholders
    )
    length_check = f"length({column}) <= {max(map(len, placeholders), default=0)}"
    return F.expr(
        f"IF({length_check} AND lower({column}) IN ({sql_literals or 'NULL'}), NULL, {column})"
    )


def is_blank(column: str) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return F.expr(rf"{column} NOT RLIKE r'\S'")


def normalize_for_comparison(column: str) -> Column:
    """Collapse whitespace (including non-breaking spaces), trim and lowercase the text for comparison."""
    return F.expr(rf"lower(trim(regexp_replace({column}, r'[\s\xA0]+', ' ')))")


def words(text: Column | str) -> Column:
    """Tokenize the text into an array of lowercase alphanumeric words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def cast_if_matches(column: str, pattern: str, data_type: str) -> Column:
    """Cast values that fully match ``pattern``, returning null for non-matching or out-of-range values.

    A plain cast is too permissive: it parses ``2026`` as a timestamp and ``1d`` as a number.
    """
    return F.expr(
        rf"CASE WHEN {column} RLIKE r'\A(?:{pattern})\z' THEN try_cast({column} AS {data_type}) END"
    )


def parse_id(column: str) -> Column:
    """Parse a 64-bit integer, ignoring surrounding ASCII whitespace. Invalid values become null."""
    return cast_if_matches(column, r"\s*[+-]?\d+\s*", "bigint")


def parse_decimal(column: str) -> Column:
    """Parse a decimal (no exponent) as a double, ignoring surrounding spaces. Invalid values become null."""
    return cast_if_matches(column, r" *[+-]?(?:\d+(?:\.\d*)?|\.\d+) *", "double")
