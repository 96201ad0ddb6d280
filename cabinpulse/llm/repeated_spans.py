"""Removing passages that occur more than once, found in a compacted de Bruijn graph of words.

1. A screen leaves the stretches of text that can hold a repeat, and equal stretches are merged.
2. Every k-mer, a window of ``width`` words, is an edge from its first k - 1 words to its last.
   The edges that occur twice or more make up the graph.
3. A self-join glues two edges where no text branches, starts or ends between them. A second join
   pairs the first and last edge of each such path, which compacts it in one step.
4. A path always occurs whole, so the coordinates of its first edge place it in the sources.
5. The words at those coordinates are compared by SHA-256, so that a collision of the 64-bit edge
   hashes cannot remove text that is not repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_join,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    get,
    inline,
    length,
    monotonically_increasing_id,
    nullif,
    row_number,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cabinpulse.llm.batches import (
    as_bytes,
    list_array,
    sizes_to_offsets,
    find_true_runs,
    iter_text_slices,
    make_window_hasher,
    word_bounds,
    hash_words,
)
from cabinpulse.llm.columns import (
    digest,
    pack_rows,
    let,
    row_key,
    text_or_empty,
    unpack_rows,
)
from cabinpulse.llm.repeat_screen import MAX_SEGMENT_WINDOWS, find_candidate_segments
from cabinpulse.llm.workspace import Workspace, materialize_result
from cabinpulse.operators.joins import LookupTable, salted_join

WINDOW_WORDS = 35


def remove_repeated_spans(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Cut from ``text`` each word in a window of ``width`` words that also starts anywhere else.

    All occurrences go, in the same document too, and windows are judged on the input. Every row is
    returned with all its columns, and with ``n_words`` (before) and ``n_removed`` added or
    replaced. Kept words keep the white space after them, and a text that loses nothing is
    unchanged, null included. Texts shorter than a window lose nothing. Repeated rows are copies of
    each other; ids play no part and may be null. An empty table stays empty.
    """
    cut = {name: col(name) for name in ("text", "n_words", "n_removed")}
    return unpack_rows(_remove_spans_from_rows(docs, width), **cut)


def drop_repeated_text(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """``remove_repeated_spans`` with just the input's columns, and without rows that it empties.

    A column ``n_chars`` is brought up to date where the text changes.
    """
    rows = _remove_spans_from_rows(docs, width).where(
        "n_removed = 0 OR n_removed < n_words"
    )
    changed = {"text": col("text")}
    if "n_chars" in docs.columns:
        n_chars = length("text").try_cast(docs.schema["n_chars"].dataType)
        changed["n_chars"] = when(col("n_removed") > 0, n_chars).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(rows, **changed)


def find_repeated_spans(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The ``key`` of each row with repeats, and its ``spans``: pairs of a first and an end word."""
    if width < 1:
        raise ValueError("A window has at least one word.")
    texts = docs.select(row_key("doc_id").alias("key"), text_or_empty().alias("text"))
    with Workspace(docs.sparkSession, "repeated-spans") as workspace:
        suspects = find_candidate_segments(texts, width, workspace)
        placed = workspace.store(suspects.withColumn("digest", digest(col("text"))))
        stretches = workspace.store(
            placed.groupBy("digest")
            .agg(count("*").alias("copies"), any_value("text").alias("text"))
            .withColumn("stretch", monotonically_increasing_id())
        )
        kmers = workspace.store(_hash_kmers(stretches, width))
        paths = compact_paths(workspace.store(find_repeated_edges(kmers)), workspace)
        spans = LookupTable(workspace.store(paths)).join_to(
            _explode_edges(kmers), ["edge"]
        )
        verified = workspace.store(_verify_spans(spans, stretches, width, workspace))
        in_rows = salted_join(placed.drop("text"), verified, ["digest"]).selectExpr(
            "key",
            "transform(spans, span -> array(start + span[0], start + span[1])) AS spans",
        )
        by_row = in_rows.groupBy("key").agg(
            flatten(collect_set("spans")).alias("spans")
        )
        return materialize_result(by_row, "repeated-spans")


def find_repeated_edges(kmers: DataFrame) -> DataFrame:
    """Each ``edge`` with a count ``n`` of two or more, its first coordinate as its ``witness``, and
    the edge that follows it if that is always the same one."""
    return (
        _explode_edges(
            kmers, "copies", "coalesce(get(edges, offset + 1), edge) AS next"
        )
        .groupBy("edge")
        .agg(
            F.sum("copies").alias("n"),
            F.min("coordinate").alias("witness"),
            when(F.min("next") == F.max("next"), F.min("next")).alias("next"),
        )
        .where("n > 1")
        .withColumn("next", nullif("next", "edge"))
    )


def compact_paths(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """The first ``edge`` and the ``n_edges`` of each maximal path that does not branch.

    If one edge always leads to another that is no more frequent, the two only occur together.
    Their witnesses are then neighbours, so the paths that a stretch witnesses lie side by side in
    it, and its n-th first edge belongs to its n-th last edge.
    """
    leading = edges.selectExpr(
        "coalesce(next, edge) AS edge", "if(next IS NULL, 0, n) AS n", "witness AS last"
    )
    following = edges.selectExpr("edge", "n", "witness AS first")
    unglued = leading.join(following, ["edge", "n"], "full").where(
        "first IS NULL OR last IS NULL"
    )
    stretch = expr(f"coalesce(first, last) div {MAX_SEGMENT_WINDOWS}")
    ends = workspace.store(unglued.withColumn("stretch", stretch))

    def numbered(end: str, *others: str) -> DataFrame:
        nth = row_number().over(Window.partitionBy("stretch").orderBy(end))
        return ends.where(col(end).isNotNull()).select(
            "stretch", nth.alias("nth"), end, *others
        )

    paths = numbered("first", "edge").join(numbered("last"), ["stretch", "nth"])
    return paths.selectExpr("edge", "int(last - first + 1) AS n_edges")


def _hash_kmers(stretches: DataFrame, width: int) -> DataFrame:
    """``stretch``, ``copies`` and ``edges``, the hashes of the stretch's windows in order."""
    hash_windows = make_window_hasher(width)

    def hash_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_slices(batch["text"]):
                hashes = list(map(hash_windows, hash_words(texts)))
                offsets = sizes_to_offsets(list(map(len, hashes)))
                edges = list_array(np.concatenate(hashes).view(np.int64), offsets)
                yield batch[rows].drop_columns("text").append_column("edges", edges)

    schema = "stretch long, copies long, edges array<long>"
    return stretches.select("stretch", "copies", "text").mapInArrow(
        hash_stretches, schema
    )


def _explode_edges(kmers: DataFrame, *more: str) -> DataFrame:
    """Each ``edge`` of each stretch, with a ``coordinate`` that packs the stretch and offset."""
    listed = kmers.selectExpr("*", "posexplode(edges) AS (offset, edge)")
    return listed.selectExpr(
        "edge", f"stretch * {MAX_SEGMENT_WINDOWS} + offset AS coordinate", *more
    )


def _verify_spans(
    spans: DataFrame, stretches: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Per stretch, its ``digest`` and the union of those ``spans`` whose very words recur."""
    first = (col("coordinate") % MAX_SEGMENT_WINDOWS).cast("int")
    span = struct(
        first.alias("first"), (first + col("n_edges") + width - 1).alias("stop")
    )
    by_stretch = spans.groupBy(
        expr(f"coordinate div {MAX_SEGMENT_WINDOWS} AS stretch")
    ).agg(collect_list(span).alias("spans"))

    def read_back(words: Column) -> Column:
        def with_digest(span: Column) -> Column:
            own = F.slice(words, span["first"] + 1, span["stop"] - span["first"])
            return struct(
                span.alias("span"), digest(array_join(own, " ")).alias("words")
            )

        return transform("spans", with_digest)

    read = inline(let(split("text", " "), read_back))
    read = workspace.store(
        stretches.join(by_stretch, "stretch").select("digest", "copies", read)
    )
    counts = read.groupBy("words").agg(F.sum("copies").alias("n"))
    refuted = workspace.store(counts.where("n = 1"))
    confirmed = salted_join(read, refuted, ["words"], "left").where("n IS NULL")
    in_order = sort_array(collect_list("span"))
    return confirmed.groupBy("digest").agg(let(in_order, _merge_spans).alias("spans"))


def _merge_spans(spans: Column) -> Column:
    """Merge spans that touch. Paths share no edge, so their starts and stops rise together."""
    opening = F.filter(spans, lambda own, at: ~_spans_touch(get(spans, at - 1), own))
    closing = F.filter(spans, lambda own, at: ~_spans_touch(own, get(spans, at + 1)))
    return zip_with(
        opening["first"], closing["stop"], lambda first, stop: array(first, stop)
    )


def _spans_touch(earlier: Column, later: Column) -> Column:
    return (earlier["stop"] >= later["first"]).eqNullSafe(True)


def _remove_spans_from_rows(docs: DataFrame, width: int) -> DataFrame:
    """Each input ``row`` with its new ``text``, ``n_words`` and ``n_removed``."""

    @arrow_udf("struct<text: binary, n_words: long, n_removed: long>")
    def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = list(
            map(
                _remove_spans_from_text,
                as_bytes(texts),
                spans.to_numpy(zero_copy_only=False),
            )
        )
        fields = {"text": pa.binary(), "n_words": pa.int64(), "n_removed": pa.int64()}
        return pa.array(rows, pa.struct(fields))

    spans = LookupTable(find_repeated_spans(docs, width))
    rows = spans.join_to(pack_rows(docs, row_key("doc_id")), ["key"], "left")
    # Marked this way, the function is not run a second time for a filter on its result.
    cut = cut_spans.asNondeterministic()(text_or_empty("row.text"), flatten("spans"))
    return rows.select("row", cut.alias("cut")).selectExpr(
        "row",
        "coalesce(string(cut.text), row.text) AS text",
        "cut.n_words",
        "cut.n_removed",
    )


def _remove_spans_from_text(
    text: bytes, spans: np.ndarray | None
) -> tuple[bytes | None, int, int]:
    """What is left of a text (None if all of it), and its numbers of words and removed words."""
    bounds = word_bounds(text)
    if spans is None:
        return None, len(bounds), 0
    opened, closed = (
        np.bincount(spans[end::2], minlength=len(bounds) + 1) for end in (0, 1)
    )
    kept = np.cumsum(opened - closed)[:-1] == 0
    starts = np.concatenate([[0], bounds[1:, 0], [len(text)]])
    left = b"".join(
        text[first:stop] for first, stop in starts[find_true_runs(kept)].tolist()
    )
    return (
        left if kept[-1] else left.rstrip(),
        len(bounds),
        len(bounds) - int(kept.sum()),
    )
