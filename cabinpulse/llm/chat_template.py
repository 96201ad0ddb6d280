"""Render canonical turns as training text with a loss mask, using only built-in functions.

A turn is written as ``### <role>: <text></turn>`` followed by a newline. Inside roles and texts,
each control sequence is escaped as a backslash and a digit, so no text can open or close a turn,
and parsing the output recovers the input exactly.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline,
    lit,
    log2,
    octet_length,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from cabinpulse.llm.chat_layouts import TURN_ORDER, normalize_turn_rows
from cabinpulse.llm.columns import let
from cabinpulse.llm.prefix_sums import with_prefix_sum
from cabinpulse.llm.workspace import Workspace, materialize_result

OPEN, SEPARATOR, CLOSE = "### ", ": ", "</turn>\n"
# A control sequence's index is its escape digit. The colon only needs escaping in roles.
_TEXT_CONTROL_SEQUENCES = ("\\", "###", "</turn>")
_ROLE_CONTROL_SEQUENCES = (*_TEXT_CONTROL_SEQUENCES, ":")


def format_chats(
    chats: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Add or replace ``formatted`` and ``loss_mask`` from each row's ``turns`` (role and text).

    The mask holds the ``start`` and ``length``, in UTF-8 bytes of ``formatted``, of each text whose
    role is in ``trained_roles``. Null roles and texts are treated as empty. An empty ``turns``
    array yields an empty text and mask, and a null array yields null. All rows and columns are
    preserved, and empty input yields empty output.
    """

    def escape_turn(turn: Column) -> Column:
        role, text = (coalesce(turn[name], lit("")) for name in ("role", "text"))
        header = concat(
            lit(OPEN), _escape(role, _ROLE_CONTROL_SEQUENCES), lit(SEPARATOR)
        )
        body = _escape(text, _TEXT_CONTROL_SEQUENCES)
        is_trained = role.isin(list(trained_roles))
        return struct(
            header.alias("head"), body.alias("body"), is_trained.alias("trained")
        )

    def render_turn(turn: Column) -> Column:
        return concat(turn["head"], turn["body"], lit(CLOSE))

    def build_loss_span(turn: Column, end: Column) -> Column:
        length = octet_length(turn["body"])
        span = struct(
            (end - len(CLOSE) - length).alias("start"), length.alias("length")
        )
        return when(turn["trained"], span)

    def build_loss_mask(turns: Column) -> Column:
        end_offsets = _prefix_sums(
            transform(turns, lambda turn: octet_length(render_turn(turn)))
        )
        return array_compact(zip_with(turns, end_offsets, build_loss_span))

    # Both outputs read the escaped turns. Stage them in "formatted" to avoid overwriting other columns.
    chats = chats.withColumn("formatted", transform("turns", escape_turn))
    escaped_turns = col("formatted")
    formatted = array_join(transform(escaped_turns, render_turn), "")
    return chats.withColumns(
        {"formatted": formatted, "loss_mask": build_loss_mask(escaped_turns)}
    )


def format_turn_rows(
    turns_df: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Apply ``format_chats`` per row of ``normalize_turn_rows``, for conversations of any size.

    Returns ``conv_id``, ``turn``, the per-turn ``formatted`` and ``loss_mask``, and ``start``,
    the byte offset of that text within its conversation.
    """
    single_turn_chats = normalize_turn_rows(turns_df).selectExpr(
        "*", "array(struct(role, text)) AS turns"
    )
    formatted_turns = format_chats(single_turn_chats, trained_roles).selectExpr(
        "* EXCEPT (turns)",
        "concat_ws('', conv_id) AS chat",
        "octet_length(formatted) AS n_bytes",
    )
    with Workspace(turns_df.sparkSession, "chat-turns") as workspace:
        with_offsets = with_prefix_sum(
            formatted_turns, "n_bytes", "start", TURN_ORDER, workspace, ["chat"]
        )
        result = with_offsets.select(
            "conv_id", "turn", "formatted", "loss_mask", "start"
        )
        return materialize_result(result, "formatted-turns")


def audit_chats(formatted_df: DataFrame) -> DataFrame:
    """Parse the output of ``format_chats`` into counts and digests for round-trip validation.

    Returns per ``conv_id``: ``n_turns``, ``turns_sha256`` (over role, newline, text, newline for
    each turn), ``loss_chars`` and ``loss_sha256`` (over all text covered by the loss mask), and
    ``formatted_chars``.
    """
    text = col("formatted")
    loss_text = array_join(extract_masked_texts(text, col("loss_mask")), "")
    parsed = struct(parse_turns(text).alias("turns"), loss_text.alias("loss"))
    turn_lines_sql = r"array_join(transform(turns, own -> concat(own.role, '\n', own.text, '\n')), '')"
    return formatted_df.select(
        "conv_id", "formatted", inline(array(parsed))
    ).selectExpr(
        "conv_id",
        "bigint(array_size(turns)) AS n_turns",
        f"sha2({turn_lines_sql}, 256) AS turns_sha256",
        "bigint(length(loss)) AS loss_chars",
        "sha2(loss, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into its original turns."""

    def parse_turn(parts: Column) -> Column:
        role = _unescape(substr(parts[0], lit(len(OPEN) + 1)), _ROLE_CONTROL_SEQUENCES)
        return struct(
            role.alias("role"),
            _unescape(parts[1], _TEXT_CONTROL_SEQUENCES).alias("text"),
        )

    segments = F.filter(
        split(formatted, re.escape(CLOSE)), lambda segment: segment != ""
    )
    return transform(
        segments, lambda segment: let(_split_at_separator(segment), parse_turn)
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return the unescaped text covered by each span of the loss mask."""

    def extract_spans(formatted_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = formatted_bytes.substr(span["start"] + 1, span["length"])
            return _unescape(span_bytes.cast("string"), _TEXT_CONTROL_SEQUENCES)

        return transform(loss_mask, extract_span)

    return let(formatted.cast("binary"), extract_spans)


def _split_at_separator(segment: Column) -> Column:
    """Split at the first separator without using ``split``, which would decode the whole text."""
    header = substring_index(segment, SEPARATOR, 1)
    body = substr(segment.cast("binary"), octet_length(header) + len(SEPARATOR) + 1)
    parts = array(header, body.cast("string"))
    return when(segment.contains(SEPARATOR), parts).otherwise(array(segment))


def _escape(text: Column, control_sequences: Sequence[str]) -> Column:
    """Escape control sequences. The ``contains`` guard is much faster than a no-op ``replace``."""
    escaped = text
    for digit, sequence in enumerate(control_sequences):
        escaped = replace(escaped, lit(sequence), lit(f"\\{digit}"))
    return when(reduce(or_, map(text.contains, control_sequences)), escaped).otherwise(
        text
    )


def _unescape(text: Column, control_sequences: Sequence[str]) -> Column:
    unescaped = text
    for digit, sequence in reversed(list(enumerate(control_sequences))):
        unescaped = replace(unescaped, lit(f"\\{digit}"), lit(sequence))
    return when(text.contains("\\"), unescaped).otherwise(text)


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums by stride doubling; appending to an array would be quadratic."""

    def scan_step(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(initial: Column) -> Column:
        exponents = F.sequence(
            lit(0), log2(greatest(size(initial), lit(1))).cast("int")
        )
        return aggregate(exponents, initial.cast("array<int>"), scan_step)

    return let(values, scan)
