"""Site style trees, which merge the DOM trees of a host's pages to measure where they vary.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (KDD 2003). Pages are merged
with aggregations and nodes are scored with joins, so no task has to hold a host's entire tree in memory.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.llm.html.dom import Element, Page, parse_page
from subledger.llm.support.slices import map_slices
from subledger.llm.support.staging import splittable, staged, checkpoint_with_metrics
from subledger.llm.support.text import sanitize_text

ROOT_NODE = 0

# Tags that can repeat in any order in body text. Other siblings with the same style are distinguished by position.
PROSE_TAGS = frozenset(
    "blockquote dd dt figcaption figure h1 h2 h3 h4 h5 h6 li p pre tr".split()
)
_DIGITS_RE = re.compile(r"[0-9]+")
_NODE_KEY = ["host", "node"]


@dataclass(frozen=True)
class StyleTree:
    """Configuration for building and scoring site style trees.

    A node is included in a host's tree if it occurs on at least `min_pages` pages, regardless of host size. Rarer nodes
    are treated as page-specific and important. `attenuation` weights a node's children against the diversity of its own
    layouts. A branch is noise if none of its nodes reaches `min_importance`.

    A branch's information is its importance times its average text size per page. The main branches run from the root
    through the containers that have at least `main_share` of the information of their highest-scoring sibling.
    """

    min_pages: int = 3
    attenuation: float = 0.9
    min_importance: float = 0.4
    main_share: float = 0.5


def extract_host(url_column: str = "url") -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = F.regexp_extract(
        F.col(url_column).cast("string"),
        r"^\s*(?:(?:[\w+.-]+:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit("")).alias("host")


def site_style_trees(pages: DataFrame, tree: StyleTree = StyleTree()) -> DataFrame:
    """Build a style tree for each host.

    Returns one row per `host` and `node`: `parent`, `n_pages`, composite `importance`, and `noise` and `main` flags.

    Presentation importance is the entropy of a node's child layouts. Content importance is one minus the entropy of
    its text blocks across pages, so text repeated on every page scores 0. Pages without a host are excluded.
    """
    pages_with_host = pages.select(extract_host(), sanitize_text("html")).filter(
        "host IS NOT NULL"
    )
    node_schema = "host string, node long, parent long"
    schema = f"{node_schema}, is_text boolean, feature long, n_pages long, weight double, size long"
    nodes = staged(
        map_slices(pages_with_host, _count_node_features, schema)
        .groupBy("host", "node", "parent", "is_text", "feature")
        .agg(
            F.sum("n_pages").alias("n"),
            F.sum("weight").alias("weight"),
            F.sum("size").alias("size"),
        )
        .groupBy("host", "node", "parent")
        .agg(
            F.expr("sum(n) FILTER (WHERE NOT is_text) AS n_pages"),
            F.expr("sum(size) AS size"),
            F.expr("count_if(NOT is_text) AS n_layouts"),
            F.expr("sum(if(is_text, 0, weight)) AS n_children"),
            F.expr("sum(n * ln(n)) FILTER (WHERE NOT is_text) AS layout_sameness"),
            F.expr("sum(if(is_text, weight, 0)) AS text_pages"),
            F.expr("sum(if(is_text, weight * ln(n), 0)) AS text_sameness"),
        )
        .filter(F.col("n_pages") >= max(2, tree.min_pages))
    )
    terms = _terms(nodes, tree)
    jumps = _build_ancestor_jumps(terms)
    return _flag_noise_and_main_nodes(_with_importance(terms, jumps), jumps, tree)


def map_elements_to_nodes(page: Page) -> dict[Element, int]:
    """Map each block element to its style tree node id, a hash of the styles on its path from the root."""
    nodes = {page.elements[0]: ROOT_NODE}
    for element in page.elements:
        if element.children:
            styles = [_style_signature(child) for child in element.children]
            totals, seen = Counter(styles), Counter()
            for child, style in zip(element.children, styles):
                seen[style] += 1
                position = (
                    ""
                    if child.tag in PROSE_TAGS
                    else f"{seen[style]} of {totals[style]}"
                )
                nodes[child] = _hash(f"{nodes[element]} {style} {position}".encode())
    return nodes


def _style_signature(element: Element) -> str:
    if not element.attributes:
        return element.tag
    names = _DIGITS_RE.sub(
        "", f"{element.attributes.get('class', '')}#{element.attributes.get('id', '')}"
    )
    return element.tag if names == "#" else f"{element.tag}.{names}"


def _hash(content: bytes) -> int:
    return xxhash.xxh3_64_intdigest(content) >> 1


def _count_node_features(batch: pa.RecordBatch) -> dict:
    """Count, per node, the pages with each layout and with each text.

    A layout's weight is its number of children, and a node's text weights sum to 1 per page. Digits are stripped from
    text so that dates and counters are ignored, unless the text is mostly numeric. A layout's `size` is the total text
    size of its subtree.
    """
    n_pages = Counter()
    weights = Counter()
    sizes = Counter()
    for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
        page = parse_page(html)
        nodes = map_elements_to_nodes(page)
        layouts, texts = defaultdict(dict), defaultdict(Counter)
        for element, node in nodes.items():
            layouts[node, nodes.get(element.block)].update(
                dict.fromkeys(map(nodes.get, element.children))
            )
        for block in page.blocks:
            text = "".join(piece for _, piece in block.pieces).encode()
            normalized = text.translate(None, b" \t\n\f\r0123456789")
            feature = _hash(
                normalized if 2 * len(normalized) > len(text.strip()) else text
            )
            texts[nodes[block.element], nodes.get(block.element.block)][feature] += len(
                text
            )
        subtree_sizes = Counter(
            {node: text_sizes.total() for (node, _), text_sizes in texts.items()}
        )
        for node_and_parent, children in reversed(layouts.items()):
            node, parent = node_and_parent
            subtree_sizes[parent] += subtree_sizes[node]
            key = host, *node_and_parent, False, _hash(repr([*children]).encode())
            n_pages[key] += 1
            weights[key] += len(children)
            sizes[key] += subtree_sizes[node]
        for node_and_parent, text_sizes in texts.items():
            total = text_sizes.total()
            for feature, size in text_sizes.items():
                n_pages[host, *node_and_parent, True, feature] += 1
                weights[host, *node_and_parent, True, feature] += size / total
    columns = dict(zip(("host", "node", "parent", "is_text", "feature"), zip(*n_pages)))
    totals = {"n_pages": n_pages, "weight": weights, "size": sizes}
    return columns | {
        name: [total[key] for key in n_pages] for name, total in totals.items()
    }


def _terms(nodes: DataFrame, tree: StyleTree) -> DataFrame:
    """Compute the terms of each node's importance: `own` + `per_page` * sum(child importance * child `n_pages`).

    Children too rare to be in the tree have an importance of 1 and are included in `own`.
    """
    shared_children = nodes.groupBy("host", F.col("parent").alias("node")).agg(
        F.sum("n_pages").alias("n_shared")
    )
    presentation = F.expr("1 - layout_sameness / (n_pages * ln(n_pages))")
    content = F.expr(
        "coalesce(1 - try_divide(text_sameness, text_pages * ln(n_pages)), 0)"
    )
    child_weight = F.when(
        F.col("n_children") > 0, F.pow(F.lit(tree.attenuation), "n_layouts")
    ).otherwise(1.0)
    per_page = child_weight / F.expr("coalesce(nullif(n_children + text_pages, 0), 1)")
    n_rare = F.expr("n_children - coalesce(n_shared, 0)")
    base_importance = (1 - child_weight) * presentation + per_page * (
        F.col("text_pages") * content + n_rare
    )
    terms = {"content": content, "own": base_importance, "per_page": per_page}
    joined = nodes.join(shared_children, _NODE_KEY, "left").withColumns(terms)
    return staged(joined.select(*_NODE_KEY, "parent", "n_pages", "size", *terms))


def _build_ancestor_jumps(terms: DataFrame) -> list[DataFrame]:
    """Build jump tables of the ancestors 1, 2, 4, ... levels `above` each node (binary lifting).

    `factor` is the weight of the node's importance in the ancestor's. Each jump doubles the distance covered, so the
    number of iterations is logarithmic in the tree depth.
    """
    parents = terms.selectExpr("host", "node AS above", "per_page")
    children = terms.selectExpr(*_NODE_KEY, "parent AS above", "n_pages")
    jump = children.join(parents, ["host", "above"]).selectExpr(
        *_NODE_KEY, "above", "n_pages * per_page AS factor"
    )
    jumps, has_more_levels = [], True
    while has_more_levels:
        jump, has_more_levels = checkpoint_with_metrics(
            jump, f"bool_or(above != {ROOT_NODE})"
        )
        jumps.append(jump)
        next_hop = jump.selectExpr(
            "host", "node AS above", "above AS beyond", "factor AS onward"
        )
        jump = jump.join(next_hop, ["host", "above"]).selectExpr(
            *_NODE_KEY, "beyond AS above", "factor * onward AS factor"
        )
    return jumps


def _with_importance(terms: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """Add the composite `importance` column, aggregated bottom-up."""
    scores = terms.selectExpr(*_NODE_KEY, "own AS importance")
    for jump in jumps:
        contributions = scores.join(jump, _NODE_KEY).selectExpr(
            "host", "above", "factor * importance"
        )
        scores = staged(
            scores.union(contributions)
            .groupBy(*_NODE_KEY)
            .agg(F.sum("importance").alias("importance"))
        )
    return terms.join(scores, _NODE_KEY)


def _flag_noise_and_main_nodes(
    nodes: DataFrame, jumps: list[DataFrame], tree: StyleTree
) -> DataFrame:
    """Add the `noise` and `main` flags.

    A node is `noise` unless it or a descendant is important. It is `main` unless it or an ancestor has too little
    information relative to its siblings.
    """
    important = nodes.filter(F.greatest("importance", "content") >= tree.min_importance)
    informative = _find_reachable_nodes(important, jumps, "node", "above").withColumn(
        "informative", F.lit(True)
    )
    nodes = staged(
        nodes.join(informative, _NODE_KEY, "left").selectExpr(
            *_NODE_KEY,
            "parent",
            "n_pages",
            "importance",
            "informative IS NULL AS noise",
            "if(informative, importance * size / n_pages, 0) AS information",
        )
    )
    cutoffs = nodes.groupBy("host", "parent").agg(
        (tree.main_share * F.max("information")).alias("enough")
    )
    below_cutoff = nodes.join(splittable(cutoffs), ["host", "parent"]).filter(
        "information < enough OR enough <= 0"
    )
    non_main = _find_reachable_nodes(
        staged(below_cutoff), jumps, "above", "node"
    ).withColumn("aside", F.lit(True))
    return (
        nodes.join(non_main, _NODE_KEY, "left")
        .withColumn("main", F.isnull("aside"))
        .drop("information", "aside")
    )


def _find_reachable_nodes(
    nodes: DataFrame, jumps: list[DataFrame], src_column: str, dst_column: str
) -> DataFrame:
    """Return `nodes` and all nodes reachable from them by following jumps from `src_column` to `dst_column`."""
    reachable = nodes.select(*_NODE_KEY)
    for jump in jumps:
        edges = jump.selectExpr(
            "host", f"{src_column} AS node", f"{dst_column} AS next"
        ).join(reachable, _NODE_KEY, "left_semi")
        reachable = staged(reachable.union(edges.select("host", "next")).distinct())
    return reachable
