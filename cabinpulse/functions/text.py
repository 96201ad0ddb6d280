"""Helpers for parsing raw string responses into labels and numbers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    regexp_replace,
    when,
)

CODE_SUFFIX = "_indexed"
"""Suffix of a column that holds another column's frequency-ordered category indices."""

_INTEGER = r"\A *[+-]?[0-9]+ *\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, so it may contain spaces, dots and hyphens."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Render a string as a SQL literal.

    Parsing of quotes, backslashes and ``${...}`` depends on the session configuration, so
    strings that contain any of them are hex-encoded.
    """
    return (
        f"string(X'{text.encode().hex()}')" if set(text) & set("'\\$") else f"'{text}'"
    )


def binary_label(column: str, positive: str) -> Column:
    """Return 1 where the column equals ``positive``, and 0 for any other value or null."""
    return expr(f"if({quoted(column)} = {literal(positive)}, 1, 0)")


def parse_integer(column: str, data_type: str = "int", strict: bool = False) -> Column:
    """Parse ASCII digits, with an optional sign and surrounding spaces, as ``data_type``.

    Malformed or out-of-range values become null, or fail the query if ``strict``. Unlike a plain
    cast, the result is the same with ANSI mode on and off.
    """
    raw = col(quoted(column))
    parsed = when(raw.rlike(_INTEGER), raw.try_cast(data_type))
    if not strict:
        return parsed
    error_message = concat(lit(f"{column} is not an integer: "), raw)
    return when(raw.isNotNull(), coalesce(parsed, raise_error(error_message)))


def parse_scale_value(
    column: str, lowest: int, highest: int, data_type: str = "int"
) -> Column:
    """Parse a plain decimal integer in ``[lowest, highest]``; return null for any other value."""
    value_sql = (
        f"nullif({_scale_position_sql(column, lowest, highest)}, 0) + {lowest - 1}"
    )
    return expr(f"cast({value_sql} AS {data_type})")


def all_on_scale(columns: Iterable[str], lowest: int, highest: int) -> Column:
    """Check that ``parse_scale_value`` can parse every column. Treat a null result as false."""
    return expr(
        " AND ".join(f"{_scale_position_sql(c, lowest, highest)} > 0" for c in columns)
    )


def all_not_null(columns: Iterable[str]) -> Column:
    """Return true if all of the columns are non-null."""
    return expr(" AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns))


def count_nulls(columns: Iterable[str]) -> Column:
    """Count the nulls across the given columns in each row."""
    return expr(" + ".join(f"int({quoted(column)} IS NULL)" for column in columns))


def name_at(index_col: str, names: Sequence[str]) -> Column:
    """Look up the entry of ``names`` at the zero-based index in ``index_col``."""
    return expr(f"array({', '.join(map(literal, names))})[{quoted(index_col)}]")


def strip_code_suffix(column: str) -> Column:
    """Remove one trailing ``CODE_SUFFIX`` from each feature name, if present."""
    return regexp_replace(quoted(column), CODE_SUFFIX + r"\z", "")


def _scale_position_sql(column: str, lowest: int, highest: int) -> str:
    """Build SQL for the value's one-based position on the scale, or 0 if it is not on the scale.

    Uses one ``find_in_set`` call per column, because IN lists for a dozen columns generate a
    method too large to JIT-compile.
    """
    return f"find_in_set({quoted(column)}, '{','.join(map(str, range(lowest, highest + 1)))}')"
