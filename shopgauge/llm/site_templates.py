"""Extract the main text of web pages by detecting and removing each site's template."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest

from shopgauge.functions.joins import skew_safe_join
from shopgauge.llm import html_tree
from shopgauge.llm.arrays import find_sorted_indices
from shopgauge.llm.batches import (
    SLICE_BYTES,
    map_texts,
    slice_by_size,
    unique_column_name,
    to_utf8_bytes,
    with_struct_fields,
)
from shopgauge.llm.page_regions import (
    marked_regions,
    count_text_chars,
    with_descendants,
)
from shopgauge.session import materialized


def host_of(url_col: str) -> Column:
    """Extract the lowercase host from a URL, without user info or port, or null if it has none."""
    host = F.regexp_extract(
        url_col, r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#]*@)?(\[.*?\]|[^/?#:]*)", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def find_templates(
    pages: DataFrame,
    *,
    min_pages: int = 3,
    min_share: float = 0.01,
    fixed_share: float = 0.6,
) -> DataFrame:
    """Return each ``host`` with the sorted hashes of the subtrees that recur on its pages.

    A subtree is ``recurring`` if it appears on at least ``min_pages`` pages and at least a fraction
    ``min_share`` of the host's pages. That threshold is low because site sections and rotating
    adverts have their own templates. It is also ``fixed`` if it appears on more than ``min_pages``
    pages and at least a fraction ``fixed_share``. Pages are deduplicated by article so that a
    copied article is not mistaken for a template.

    Regardless of page count, a host's list lengths are bounded by its mean number of subtrees per
    page divided by ``min_share``.
    """
    fingerprint = map_texts(
        "html",
        lambda texts: list(map(_fingerprint_page, texts)),
        "article binary, subtrees array<bigint>",
    )
    pages_with_host = pages.select(host_of("url").alias("host"), "html").filter(
        F.col("host").isNotNull()
    )
    deduplicated = (
        with_struct_fields(pages_with_host, fingerprint)
        .groupBy("host", "article")
        .agg(F.min("subtrees").alias("subtrees"))
    )
    # Append a null sentinel subtree to every page; its count is the host's page count.
    counts = materialized(
        deduplicated.select(
            "host", F.explode(F.array_append("subtrees", None)).alias("subtree")
        )
        .groupBy("host", "subtree")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages),
        "subtree-counts",
    )
    host_totals = counts.filter("subtree IS NULL").select(
        "host", F.col("pages").alias("host_pages")
    )
    share = F.col("pages") / F.col("host_pages")
    fixed = F.when(
        (F.col("pages") > min_pages) & (share >= fixed_share), F.col("subtree")
    )
    return (
        skew_safe_join(
            counts.filter("subtree IS NOT NULL"), host_totals, ["host"], "inner"
        )
        .filter(share >= min_share)
        .groupBy("host")
        .agg(
            F.sort_array(F.collect_list("subtree")).alias("recurring"),
            F.sort_array(F.collect_list(fixed)).alias("fixed"),
        )
    )


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add or replace each page's main ``text`` and its count of removed ``template_chars``.

    ``pages`` must have ``url`` and ``html`` columns. ``templates`` is the output of
    :func:`find_templates` and is computed from ``pages`` by default. Recurring subtrees are
    removed. Within the article, only fixed subtrees are removed, and only if they make up at most
    half of its text, since articles may quote or copy one another. Elements marked up as menus,
    adverts, forms or comments are also removed.

    Character references are decoded and whitespace within a block is collapsed. Blocks are joined
    in document order with blank lines. Null, empty or fully removed HTML yields empty text. Pages
    without a host rely on markup heuristics alone, and duplicate rows are preserved.
    """
    templates = find_templates(pages) if templates is None else templates
    site_col = unique_column_name(pages, "site")
    site_templates = materialized(templates, "templates").select(
        F.struct("*").alias(site_col)
    )

    @F.arrow_udf("text string, template_chars bigint")
    def extract(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for html, recurring, fixed in batches:
            for chunk in slice_by_size(pc.binary_length(html).to_numpy(), SLICE_BYTES):
                hash_arrays = (
                    map(_to_hash_array, column[chunk]) for column in (recurring, fixed)
                )
                texts, template_chars = zip(
                    *map(_extract_page_text, html[chunk].to_pylist(), *hash_arrays)
                )
                yield pa.StructArray.from_arrays(
                    [texts, template_chars], ["text", "template_chars"]
                )

    joined = pages.join(
        site_templates, host_of("url") == F.col(site_col)["host"], "left"
    )
    result = extract(
        to_utf8_bytes("html"), F.col(site_col)["recurring"], F.col(site_col)["fixed"]
    )
    return with_struct_fields(joined, result).drop(site_col)


def _to_hash_array(listed: pa.ListScalar) -> np.ndarray:
    return listed.values.to_numpy() if listed.is_valid else np.empty(0, np.int64)


def _subtree_hashes(nodes: list[html_tree.Node]) -> np.ndarray:
    return np.array([node.hash for node in nodes], np.uint64).view(np.int64)


def _fingerprint_page(page: bytes) -> tuple[bytes, np.ndarray]:
    """Return a digest of the page's non-boilerplate text and all its distinct subtree hashes."""
    nodes = html_tree.parse(page.decode(errors="replace"))
    _, boilerplate = marked_regions(nodes)
    article_hashes = _subtree_hashes(
        [node for node in nodes if node.text and node not in boilerplate]
    )
    return xxh3_64_digest(article_hashes.tobytes()), np.unique(_subtree_hashes(nodes))


def _extract_page_text(
    page: bytes, recurring: np.ndarray, fixed: np.ndarray
) -> tuple[str, int]:
    nodes = html_tree.parse(page.decode(errors="replace"))
    article, boilerplate = marked_regions(nodes)
    hashes = _subtree_hashes(nodes)
    is_recurring, is_fixed = (
        dict(zip(nodes, (find_sorted_indices(template_hashes, hashes) >= 0).tolist()))
        for template_hashes in (recurring, fixed)
    )
    # If no article is marked, fall back to the parents of non-recurring paragraphs.
    paragraph_parents = {
        node.parent for node in nodes if node.tag == "p" and not is_recurring[node]
    }
    content = article or with_descendants(nodes, lambda node: node in paragraph_parents)

    template = with_descendants(
        nodes, lambda node: node not in content and is_recurring[node]
    )
    fixed_nodes = with_descendants(
        nodes, lambda node: node in content and is_fixed[node]
    )
    # If most of the article recurs, the pages are near duplicates and the text is not a template.
    is_near_duplicate = 2 * count_text_chars(fixed_nodes & content) > count_text_chars(
        content
    )
    template = (template - content) | (set() if is_near_duplicate else fixed_nodes)
    removed_nodes = template | boilerplate
    text_blocks = [
        node.text for node in nodes if node.text and node not in removed_nodes
    ]
    return "\n\n".join(text_blocks), count_text_chars(template)
