"""Extract the main text of web pages by removing boilerplate shared across a host's pages."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

from cabinpulse.llm.batches import as_bytes, iter_text_slices
from cabinpulse.llm.columns import let, text_or_empty
from cabinpulse.llm.html_blocks import extract_page_blocks
from cabinpulse.llm.workspace import Workspace, materialize_result
from cabinpulse.operators.joins import LookupTable

_BLOCK_TYPE = pa.struct(
    {"text": pa.string(), "subtree": pa.int64(), "in_article": pa.bool_()}
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][\w+.-]*:)?(?://)?(?:[^/?#@]*@)?(?i:www\.)?(\[[^\]]*\]|[^/?#:\s]*)"
)


@dataclass(frozen=True)
class TemplateThreshold:
    """Minimum number and fraction of a host's pages a subtree must appear on to be boilerplate."""

    min_pages: int
    min_share: float

    def holds(self, page_count: Column, host_page_count: Column) -> Column:
        return (page_count >= self.min_pages) & (
            page_count / host_page_count >= self.min_share
        )


PAGE_THRESHOLD = TemplateThreshold(min_pages=3, min_share=0.3)
# Text marked up as article content needs a stricter threshold, because articles quote each other.
ARTICLE_THRESHOLD = TemplateThreshold(min_pages=5, min_share=0.8)


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without the port or leading ``www.``, or null if it has none."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def extract_main_text(
    pages: DataFrame,
    page_threshold: TemplateThreshold = PAGE_THRESHOLD,
    article_threshold: TemplateThreshold = ARTICLE_THRESHOLD,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` and ``n_chars`` for each row's full ``html``.

    Pages are parsed once. Subtrees are counted per host, those that meet the threshold are removed,
    and the remaining blocks are joined with blank lines. Pages with identical content count once,
    so duplicates do not turn an article into boilerplate, but each still produces an output row.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis.
    Pages without a host have no template. Ids do not affect the result and may be null. Empty input
    gives empty output, and other columns are ignored.
    """

    @arrow_udf("array<struct<text: string, subtree: long, in_article: boolean>>")
    def parse_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, html_slice in iter_text_slices(batch):
                blocks_per_page = (
                    extract_page_blocks(html.decode(errors="replace"))
                    for html in as_bytes(html_slice)
                )
                rows = [
                    [
                        (block.text, block.subtree, block.in_article)
                        for block in page_blocks
                    ]
                    for page_blocks in blocks_per_page
                ]
                yield pa.array(rows, pa.list_(_BLOCK_TYPE))

    host = extract_host(col("url"))
    blocks = parse_blocks(text_or_empty("html"))
    parsed = pages.select("page_id", "url", host.alias("host"), blocks.alias("blocks"))
    parsed = materialize_result(parsed, "page-blocks")
    with Workspace(pages.sparkSession, "site-templates") as workspace:
        templates = LookupTable(
            find_site_templates(parsed, page_threshold, article_threshold, workspace)
        )

    def drop_subtrees(subtrees: Column) -> Column:
        return F.filter(
            "blocks", lambda block: ~array_contains(subtrees, block["subtree"])
        )

    template_subtrees = array_intersect("blocks.subtree", coalesce("template", array()))
    text = array_join(let(template_subtrees, drop_subtrees)["text"], "\n\n")
    texts = templates.join_to(parsed, ["host"], "left").select(
        "page_id", "url", text.alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def find_site_templates(
    parsed: DataFrame,
    page_threshold: TemplateThreshold,
    article_threshold: TemplateThreshold,
    workspace: Workspace,
) -> DataFrame:
    """Return each ``host`` with its ``template``, the hashes of its recurring subtrees.

    A template's size is bounded by the host's mean subtrees per page divided by ``min_share``.
    """
    subtrees = array_distinct(arrays_zip("blocks.subtree", "blocks.in_article"))
    pages_with_host = parsed.where("host IS NOT NULL").select(
        "host", subtrees.alias("subtrees")
    )
    distinct_pages = workspace.store(
        pages_with_host.where("size(subtrees) > 0").distinct()
    )
    host_counts = LookupTable(
        distinct_pages.groupBy("host").agg(count("*").alias("host_pages"))
    )
    subtree_counts = workspace.store(
        distinct_pages.select("host", inline("subtrees"))
        .groupBy("host", "subtree", "in_article")
        .agg(count("*").alias("pages"))
        .where(
            col("pages") >= min(page_threshold.min_pages, article_threshold.min_pages)
        )
    )
    count_cols = col("pages"), col("host_pages")
    is_template = when(col("in_article"), article_threshold.holds(*count_cols))
    template_subtrees = host_counts.join_to(subtree_counts, ["host"]).where(
        is_template.otherwise(page_threshold.holds(*count_cols))
    )
    return template_subtrees.groupBy("host").agg(
        collect_set("subtree").alias("template")
    )
