"""Turning JSON chat records of many layouts into canonical turns. Built-in functions only.

A record's fingerprint is a hash of the paths of its nested fields, such as ``messages[].role``.
Each distinct fingerprint selects the first declared layout whose paths it has, and that layout's
mapping, compiled to a column expression, reads the turns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    isnull,
    lit,
    map_entries,
    nullif,
    size,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cabinpulse.llm.columns import let, text_or_empty, unpack_rows
from cabinpulse.llm.workspace import materialize_result
from cabinpulse.operators.joins import LookupTable

TURNS_SCHEMA = "array<struct<role: string, text: string>>"
TURN_ORDER = ("unnumbered", "turn", "role", "text")
_OBJECT = "map<string, variant>"
_LIST = "array<variant>"


@dataclass(frozen=True)
class Turn:
    """A turn with the text at ``path``, then a blank line and that at ``extra`` if there is any.

    An ``optional`` turn is left out where it has no text.
    """

    role: str
    path: str
    extra: str | None = None
    optional: bool = False

    def paths(self) -> list[str]:
        return [] if self.optional else [self.path]

    def read(self, record: Column) -> Column:
        extra = [nullif(_text(record, self.extra), lit(""))] if self.extra else []
        turn = _turn_struct(
            lit(self.role), concat_ws("\n\n", _text(record, self.path), *extra)
        )
        return F.filter(
            array(turn), lambda own: (own["text"] != "") | lit(not self.optional)
        )


@dataclass(frozen=True)
class Messages:
    """A turn for each item of the list at ``path``. ``aliases`` gives the canonical role names."""

    path: str
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def read(self, record: Column) -> Column:
        def canonical(role: Column) -> Column:
            renamed = [when(role == old, new) for old, new in self.aliases.items()]
            return coalesce(*renamed, role)

        return transform(
            _get_field(record, self.path, _LIST),
            lambda item: _turn_struct(
                let(_text(item, self.role), canonical), _text(item, self.text)
            ),
        )


Layouts = Mapping[str, Sequence[Turn | Messages]]

_SYSTEM_TURN = Turn("system", "system", optional=True)
# Field names of common chat and instruction data sets, the more specific layouts first.
LAYOUTS: Layouts = {
    "turns": [Messages("turns", "role", "text")],
    "content_parts": [_SYSTEM_TURN, Messages("messages", "role", "content[].text")],
    "messages": [_SYSTEM_TURN, Messages("messages", "role", "content")],
    "speakers": [
        _SYSTEM_TURN,
        Messages(
            "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
        ),
    ],
    "instruction": [
        _SYSTEM_TURN,
        Turn("user", "instruction", "input"),
        Turn("assistant", "output"),
    ],
    "context": [
        _SYSTEM_TURN,
        Turn("user", "instruction", "context"),
        Turn("assistant", "response"),
    ],
    "completion": [
        _SYSTEM_TURN,
        Turn("user", "prompt"),
        Turn("assistant", "completion"),
    ],
    "response": [_SYSTEM_TURN, Turn("user", "prompt"), Turn("assistant", "response")],
    "question": [_SYSTEM_TURN, Turn("user", "question"), Turn("assistant", "answer")],
}


def normalize_turns(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Add or replace ``fingerprint``, ``layout`` and ``turns`` for the JSON in ``record``.

    Fields that a layout does not name are ignored, and of several layouts that fit, the first
    wins. A null or missing role or text in a turn is empty. A record that is null, not JSON or of
    no layout has null ``layout`` and ``turns``; ``layout_census`` shows such shapes. All rows and
    columns pass through, repeated rows too, and an empty table stays empty.
    """
    census = summarize_layouts(records, layouts).select("fingerprint", "layout")
    chosen = LookupTable(
        materialize_result(census.where("layout IS NOT NULL"), "chat-layouts")
    )
    parsed = col("parsed")
    rows = records.select(struct("*").alias("row"), _parse_json().alias("parsed"))
    rows = rows.withColumn("fingerprint", xxhash64(_field_paths(parsed, layouts)))
    if chosen.is_small:
        rows = chosen.join_to(rows, ["fingerprint"], "left")
    else:
        # This join shuffles the records, so they are parsed again rather than sent in two forms.
        rows = chosen.join_to(rows.drop("parsed"), ["fingerprint"], "left")
        rows = rows.withColumn("parsed", _parse_json("row.record"))
    cases = [
        when(col("layout") == name, concat(*[part.read(parsed) for part in parts]))
        for name, parts in layouts.items()
    ]
    turns = coalesce(*cases)
    return unpack_rows(
        rows, fingerprint=col("fingerprint"), layout=col("layout"), turns=turns
    )


def summarize_layouts(records: DataFrame, layouts: Layouts = LAYOUTS) -> DataFrame:
    """Each ``fingerprint`` with its ``paths``, ``n_records`` and the ``layout`` that it selects."""
    paths = records.select(
        explode(array(_field_paths(_parse_json(), layouts))).alias("paths")
    )
    shapes = paths.groupBy("paths").agg(count("*").alias("n_records"))

    def fits(parts: Sequence[Turn | Messages]) -> Column:
        needed = [
            array_contains("paths", path) for part in parts for path in part.paths()
        ]
        return reduce(and_, needed, size("paths") > 0)

    layout = coalesce(*[when(fits(parts), name) for name, parts in layouts.items()])
    return shapes.select(
        xxhash64("paths").alias("fingerprint"), "*", layout.alias("layout")
    )


def normalize_turn_rows(rows: DataFrame) -> DataFrame:
    """``conv_id`` and the ``TURN_ORDER`` of a table of ``conv_id``, ``turn``, ``role``, ``text``.

    Null roles and texts are empty. Turns without a number come last, equal numbers go by role and
    text, and repeated rows are all kept. Other columns are ignored.
    """
    texts = [text_or_empty(name).alias(name) for name in ("role", "text")]
    return rows.select("conv_id", isnull("turn").alias("unnumbered"), "turn", *texts)


def collect_turns(rows: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` of each conversation in ``turn_rows``; null ids form one of them.

    A conversation is one training example and becomes one row, as a document is. For those that
    outgrow a row, ``format_turn_rows`` gives the same output without gathering anything.
    """
    in_order = sort_array(collect_list(struct(*TURN_ORDER)))
    turns = transform(in_order, lambda own: _turn_struct(own["role"], own["text"]))
    return (
        normalize_turn_rows(rows)
        .groupBy("conv_id")
        .agg(turns.cast(TURNS_SCHEMA).alias("turns"))
    )


def _parse_json(name: str = "record") -> Column:
    return try_parse_json(col(name).cast("string"))


def _field_paths(record: Column, layouts: Layouts) -> Column:
    """The sorted paths of a record's fields, as deep as any layout looks."""
    named = [
        path for parts in layouts.values() for part in parts for path in part.paths()
    ]
    depth = max((path.count(".") for path in named), default=0)
    return sort_array(_collect_paths(array(_get_field(record, "", _OBJECT)), depth))


def _collect_paths(objects: Column, depth: int) -> Column:
    """The distinct paths in a list of objects and nulls, down to ``depth`` levels below them.

    Only lists and objects are looked into, and the items of a list share their paths' prefix.
    """
    entries = flatten(transform(array_compact(objects), map_entries))
    if depth == 0:
        return array_distinct(entries["key"])

    def is_nested(entry: Column) -> Column:
        value = entry["value"]
        return (
            _get_field(value, "", _LIST).isNotNull()
            | _get_field(value, "", _OBJECT).isNotNull()
        )

    def below(entry: Column) -> Column:
        def prefixed(items: Column) -> Column:
            step = when(items.isNull(), ".").otherwise("[].")
            inner = coalesce(items, array(_get_field(entry["value"], "", _OBJECT)))
            paths = _collect_paths(inner, depth - 1)
            return transform(paths, lambda path: concat(entry["key"], step, path))

        return let(_get_field(entry["value"], "", f"array<{_OBJECT}>"), prefixed)

    def of_all(own: Column) -> Column:
        return array_union(
            own["key"], flatten(transform(F.filter(own, is_nested), below))
        )

    return let(entries, of_all)


def _get_field(value: Column, path: str, kind: str) -> Column:
    steps = "".join(f'["{name}"]' for name in path.split(".") if name)
    return try_variant_get(value, f"${steps}", kind)


def _text(value: Column, path: str) -> Column:
    """The text at a path. ``a[].b`` joins each item's ``b``, or is ``a`` if that is no list."""
    head, is_list, rest = path.partition("[].")
    found = [_get_field(value, head, "string"), lit("")]
    if is_list:
        parts = transform(
            _get_field(value, head, _LIST), lambda item: _text(item, rest)
        )
        found.insert(0, array_join(parts, ""))
    return coalesce(*found)


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))
