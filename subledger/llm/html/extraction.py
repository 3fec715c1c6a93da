"""Boilerplate removal for each page using its host's style tree."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.llm.html.dom import Block, Element, Page, parse_page, to_plain_text
from subledger.llm.html.markup import extract_article_blocks
from subledger.llm.html.style_tree import (
    PROSE_TAGS,
    StyleTree,
    extract_host,
    site_style_trees,
    map_elements_to_nodes,
)
from subledger.llm.support.slices import with_computed_columns
from subledger.llm.support.staging import staged
from subledger.llm.support.text import sanitize_text

# The broadcast join attaches all of a host's branches to each of its pages, which is only efficient up to this limit.
_MAX_BROADCAST_BRANCHES = 2000
# Tags that are part of the body text rather than separate layout containers.
_TEXT_CONTENT_TAGS = PROSE_TAGS | {"dl", "ol", "table", "ul"}


def extract_main_text(
    pages: DataFrame, tree: StyleTree = StyleTree(), broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Extract the article text of each page.

    Returns `page_id`, `url`, `text`, `n_chars` and `n_pruned` (the number of blocks removed only by the style tree).

    Removes branches flagged as noise in the host's style tree, and boilerplate identified by the page's markup. If the
    markup does not identify the article, sibling containers of the tree's main branches are removed too. The remaining
    blocks are joined in document order with single spaces, and character references are decoded. If the tree would
    remove every block, as on a site of duplicate pages, only the markup heuristics are applied.

    Rows are not deduplicated by id. A null `html` yields empty text, pages without a host use no tree, and empty input
    returns no rows. The flagged branches are broadcast if they fit in `broadcast_bytes` and no host has too many.
    Otherwise each page is joined on its own nodes, with the same result.
    """
    branches = staged(
        _select_noise_and_main_branches(staged(site_style_trees(pages, tree)))
    )
    branch_stats = (
        branches.groupBy("host")
        .count()
        .selectExpr("sum(64 + octet_length(host) + 8 * count)", "max(count)")
    )
    estimated_bytes, max_branches = branch_stats.first()
    pages_with_host = pages.select(
        "page_id", "url", extract_host(), sanitize_text("html")
    )
    if (estimated_bytes or 0) <= broadcast_bytes and (
        max_branches or 0
    ) <= _MAX_BROADCAST_BRANCHES:
        joined = pages_with_host.join(
            F.broadcast(_aggregate_branches(branches, "host")), "host", "left"
        )
    else:
        keyed_pages = pages_with_host.withColumn(
            "page", F.struct("page_id", F.xxhash64("url", "html").alias("content"))
        )
        nodes = with_computed_columns(
            keyed_pages, _extract_page_nodes, "nodes array<long>", html=F.col("html")
        )
        page_branches = nodes.select(
            "page", "host", F.explode_outer("nodes").alias("node")
        ).join(branches, ["host", "node"])
        joined = keyed_pages.join(
            staged(_aggregate_branches(page_branches, "page")), "page", "left"
        )
    inputs = {name: F.col(name) for name in ("html", "noise", "main")}
    cleaned = with_computed_columns(
        joined, _extract_text_batch, "text string, n_pruned long", **inputs
    )
    return cleaned.select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_pruned",
    )


def _select_noise_and_main_branches(trees: DataFrame) -> DataFrame:
    """Return each host's topmost noise nodes and its main nodes."""
    noise_parents = trees.filter("noise").selectExpr("host", "node AS parent")
    flagged = trees.filter("noise OR main").join(
        noise_parents, ["host", "parent"], "left_anti"
    )
    return flagged.select("host", "node", "noise", "main")


def _aggregate_branches(branches: DataFrame, key: str) -> DataFrame:
    aggregations = (
        F.collect_set(F.when(F.col(flag), F.col("node"))).alias(flag)
        for flag in ("noise", "main")
    )
    return branches.groupBy(key).agg(*aggregations)


def _extract_page_nodes(batch: pa.RecordBatch) -> dict:
    return {
        "nodes": [
            list(set(map_elements_to_nodes(parse_page(html)).values()))
            for html in batch["html"].to_pylist()
        ]
    }


def _find_pruned_elements(
    page: Page, article_blocks: list[Block], noise_nodes: set[int], main_nodes: set[int]
) -> set[Element]:
    """Return the block elements that the style tree removes.

    A main container's siblings are pruned only if it contains some of `article_blocks` and none of the article is in
    an `article` or `main` tag. A sibling is kept if it has the same tag and class, or is part of the lead section from
    the headline to the container.
    """
    nodes = map_elements_to_nodes(page)
    headline_ancestors = _with_ancestors(
        element for element in nodes if element.tag == "h1"
    )
    article_ancestors = _with_ancestors(block.element for block in article_blocks)
    has_landmark = any(el.tag in ("article", "main") for el in article_ancestors)
    candidates = (
        set()
        if has_landmark
        else {
            el for el in article_ancestors if el.children and el.tag not in PROSE_TAGS
        }
    )
    pruned = set()
    for element, node in nodes.items():
        if node in noise_nodes or element.block in pruned:
            pruned.add(element)
        containers = {
            el
            for el in element.children
            if nodes[el] in main_nodes and el in candidates
        }
        styles = {(el.tag, el.attributes.get("class")) for el in containers}
        in_lead = False
        for child in element.children if containers else ():
            in_lead = child not in containers and (
                in_lead
                or (
                    child in headline_ancestors
                    and headline_ancestors.isdisjoint(containers)
                )
            )
            is_side_content = (
                child.tag not in _TEXT_CONTENT_TAGS
                and (child.tag, child.attributes.get("class")) not in styles
            )
            if is_side_content and nodes[child] not in main_nodes and not in_lead:
                pruned.add(child)
    return pruned


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.block
    return visited


def _extract_text_batch(batch: pa.RecordBatch) -> dict:
    texts, n_pruned = [], []
    for row in batch.to_pylist():
        page = parse_page(row["html"])
        blocks = extract_article_blocks(page)
        pruned = (
            set()
            if row["main"] is None
            else _find_pruned_elements(
                page, blocks, set(row["noise"]), set(row["main"])
            )
        )
        retained = [block for block in blocks if block.element not in pruned]
        texts.append(
            to_plain_text(
                [
                    text
                    for block in retained or blocks
                    for _, text in [*block.pieces, (None, " ")]
                ]
            )
        )
        n_pruned.append(len(blocks) - len(retained or blocks))
    return {"text": texts, "n_pruned": n_pruned}
