"""Extract the main text of web pages by removing each site's template.

Every element's subtree is hashed, and Spark counts the hashes per host. Subtrees that recur on
many of a host's pages form its template, regardless of their markup, and are removed. Ads and
comments vary between pages, and small hosts have no detectable template, so a second step removes
anything that the markup flags as boilerplate or places outside the article.
"""

from collections.abc import Container, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    count,
    regexp_extract,
    struct,
)
from xxhash import xxh128_digest

from shelflog.llm.columns import PassthroughColumns, ascii_lower, text_or_empty
from shelflog.llm.html_blocks import ARTICLE, UNMARKED, Block, Page
from shelflog.llm.text_arrays import SLICE_BYTES, as_bytes, iter_slices, slice_bounds
from shelflog.operators.joins import lookup_join
from shelflog.runtime import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_OUTLINE_SCHEMA = "content binary, outer array<long>, inner array<long>"

# Articles quote and repeat each other, so a subtree inside one only counts as part of the
# template if it appears on nearly every page.
_INNER_MIN_PAGES = 5
_INNER_MIN_SHARE = 0.8


def detect_site_templates(
    pages: DataFrame, min_pages: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Return one row per ``host`` that has a ``template``, an array of recurring subtree hashes.

    A subtree is recurring if it appears on at least ``min_pages`` pages and at least ``min_share``
    of the host's pages. Duplicates of an article count as one page. A template therefore has at
    most ``1 / min_share`` times as many subtrees as an average page, regardless of page count.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    outlines = (
        pages.select(_extract_host().alias("host"), "html")
        .where("host <> ''")
        .select(
            "host",
            arrow_udf(_extract_outlines, _OUTLINE_SCHEMA)("html").alias("outline"),
        )
        .groupBy("host", "outline.content")
        .agg(F.min(struct("outline.outer", "outline.inner")).alias("hashes"))
    )
    # Append a null hash to each page so the same aggregation also counts pages per host.
    subtrees = outlines.selectExpr(
        "host",
        "posexplode(array(array_append(hashes.outer, NULL), hashes.inner)) AS (depth, some)",
    ).selectExpr("host", "depth = 1 AS is_inner", "explode(some) AS hash")
    counts = subtrees.groupBy(subtrees.columns).agg(count("*").alias("pages"))
    counts = materialize(counts.where(col("pages") >= min_pages))

    host_totals = counts.where("hash IS NULL").selectExpr("host", "pages AS host_pages")
    share = col("pages") / col("host_pages")
    meets_inner_threshold = (col("pages") >= _INNER_MIN_PAGES) & (
        share >= _INNER_MIN_SHARE
    )
    return (
        lookup_join(counts.where("hash IS NOT NULL"), host_totals, ["host"], "hash")
        .where((share >= min_share) & (~col("is_inner") | meets_inner_threshold))
        .groupBy("host")
        .agg(collect_set("hash").alias("template"))
    )


def extract_text(pages: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """Add a ``text`` column with the main text of each page's ``html``.

    Templates are detected from ``pages`` unless provided. Character references are decoded,
    whitespace within a block is collapsed, and blocks are joined with spaces in page order.
    Scripts, styles and HTML comments are excluded.

    Null or empty ``html`` yields empty text. No template applies if ``url`` is null or has no
    host. Pages are not truncated, duplicate rows are preserved with identical text, and empty
    input returns an empty result.
    """
    passthrough = PassthroughColumns(pages, "url", "html")
    if templates is None:
        templates = detect_site_templates(passthrough.rows)
    with_host = passthrough.rows.withColumn("host", _extract_host())
    joined = lookup_join(
        with_host, templates.select("host", "template"), ["host"], "url", "left"
    )
    return passthrough.restore(
        joined, text=arrow_udf(_extract_main_texts, "string")("html", "template")
    )


def extract_main_text(page: Page, template: Container[int] = ()) -> str:
    """Return the page's article text with template and boilerplate blocks removed."""
    removed: set[int] = set()
    # Reverse order visits parents first, so subtrees of a removed parent can be skipped.
    for subtree in reversed(page.subtrees):
        if subtree.hash in template and subtree.blocks[0] not in removed:
            removed.update(subtree.blocks)
    remaining = {
        i: b
        for i, b in enumerate(page.blocks)
        if i not in removed and not b.is_furniture
    }
    region = max((block.region for block in remaining.values()), default=UNMARKED)
    content = {
        index: block for index, block in remaining.items() if block.region == region
    }
    article = content if region == ARTICLE else _find_article_blocks(page, content)
    return " ".join(block.text for index, block in content.items() if index in article)


def _find_article_blocks(page: Page, content: dict[int, Block]) -> Container[int]:
    """Return the block indices of the innermost element with all headings and most body text."""
    headings = [index for index, block in content.items() if block.is_heading]
    if not headings:
        return content
    sizes = (
        len(b.text) * (i in content and not b.is_heading)
        for i, b in enumerate(page.blocks)
    )
    prefix_sums = list(accumulate(sizes, initial=0))
    for _, blocks, _ in page.subtrees:
        has_most_text = (
            2 * (prefix_sums[blocks.stop] - prefix_sums[blocks.start]) > prefix_sums[-1]
        )
        if has_most_text and headings[0] in blocks and headings[-1] in blocks:
            return blocks
    return content


def _extract_host() -> Column:
    return ascii_lower(regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))


def _parse_pages(batch: pa.Array) -> Iterator[Page]:
    return (Page(html.decode(errors="replace")) for html in as_bytes(batch).to_pylist())


def _extract_outlines(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    def build_outline(page: Page) -> tuple[bytes, list[int], list[int]]:
        outer = {
            subtree.hash for subtree in page.subtrees if subtree.region == UNMARKED
        }
        inner = {subtree.hash for subtree in page.subtrees} - outer
        return (
            xxh128_digest(extract_main_text(page).encode()),
            sorted(outer),
            sorted(inner),
        )

    hashes_type = pa.list_(pa.int64())
    outline_type = pa.struct(
        {"content": pa.binary(), "outer": hashes_type, "inner": hashes_type}
    )
    for batch in iter_slices(batches):
        yield pa.array(
            [build_outline(page) for page in _parse_pages(batch)], outline_type
        )


def _extract_main_texts(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for html, templates in batches:
        for row_slice in slice_bounds(html, SLICE_BYTES):
            pairs = zip(_parse_pages(html[row_slice]), templates[row_slice].to_pylist())
            yield pa.array(
                [extract_main_text(page, set(hashes or ())) for page, hashes in pairs],
                "string",
            )
