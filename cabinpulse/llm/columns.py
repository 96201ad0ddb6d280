"""Built-in column expressions shared by several corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    md5,
    regexp_extract_all,
    regexp_replace,
    sha2,
    struct,
    to_json,
    transform,
    trim,
    unhex,
    xxhash64,
)

from cabinpulse.functions.text import quoted

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column_name).cast("string"), lit(""))


def extract_words(text: Column) -> Column:
    """Return the whitespace-delimited words of a text, in order."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def digest(value: Column) -> Column:
    """Return the SHA-256 digest of a text as 32 bytes."""
    return unhex(sha2(value, 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def row_key(*column_names: str) -> Column:
    """Hash ``text`` and the given columns, any of which may be null, into a 16-byte row key.

    Including the id column gives duplicate texts different keys, spreading them across tasks.
    """
    fields = [col(quoted(name)).alias(str(i)) for i, name in enumerate(column_names)]
    return unhex(md5(to_json(struct(xxhash64("text").alias("text"), *fields))))


def whole_row_key(docs: DataFrame) -> Column:
    """Return a ``row_key`` over all columns, so only exact duplicate rows share a key."""
    return row_key(*[name for name in docs.columns if name.lower() != "text"])


def pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Return ``key`` and a ``row`` struct that nests the input columns to avoid name collisions."""
    return docs.select(key.alias("key"), struct("*").alias("row"))


def unpack_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into columns, replacing or appending ``extra_columns``."""
    row = col("row")
    for name, value in extra_columns.items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")
