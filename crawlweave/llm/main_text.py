"""Extract the main text of web pages using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, where each node represents the same element across those pages.
The more a node varies, the more important it is: *content* importance is the entropy of its texts, and
*presentation* importance is the entropy of its child layouts. Each distinct text block is a *content node* under
its element. Extraction drops low-importance subtrees and blocks, along with everything outside the region that
contains the title and body. Variation alone cannot distinguish an article from reader comments, and says nothing
about a single-page host, so link density and markup are used where the tree gives no signal.

The tree is a table of nodes built by aggregation, so no task has to hold an entire host in memory.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from crawlweave.functions import sql
from crawlweave.llm.page_outline import NO_HEADING, Outline, Role, fingerprint
from crawlweave.llm.rows import broadcast_if_small, sanitize_text
from crawlweave.llm.tasks import (
    Batches,
    Columns,
    iter_rows,
    map_batches,
    chunk_by_size,
    slice_batches,
)
from crawlweave.operators.joins import look_up
from crawlweave.session import materialize, staged

MIN_IMPORTANCE = 0.5

# Factor by which the weight of content importance decays with each additional style of a node.
_ATTENUATION = 0.9
# Narrow the content region to a child subtree if it has more than this fraction of the parent's important text.
_DOMINANT_TEXT_RATIO = 0.75
# A subtree marked up as the article but lacking the title is trusted only above this fraction of the important text.
_DECLARED_TEXT_RATIO = 0.2
# Minimum number of pages required for style tree statistics to override the markup.
_MIN_EVIDENCE_PAGES = 8
# A block is boilerplate if it appears on at least this fraction of the pages that contain its element.
_BOILERPLATE_RATIO = 0.9

_HOST_PATTERN = r"^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_PAGE_NODES_SCHEMA = """layout bigint, nodes array<struct<node: bigint, parent: bigint, role: int, in_article: boolean,
    heading: int, style: bigint, chars: bigint, link_chars: bigint, prose_chars: bigint, texts: map<bigint, bigint>>>"""
_NODE_SELECTION_SCHEMA = "layout bigint, kept array<bigint>, dropped array<struct<node: bigint, content: bigint>>"
_BLOCKS_SCHEMA = "page_id bigint, url string, layout bigint, blocks array<struct<node: bigint, content: bigint, text: string>>"


def _parse_outlines(batches: Batches) -> Iterator[tuple[pa.RecordBatch, list[Outline]]]:
    """Yield batches with their parsed page outlines. A page without a host is treated as its own site."""
    for batch in slice_batches(batches, "html", 1 << 20, 256):
        pages = zip(batch["html"].to_pylist(), batch["host"].to_pylist())
        yield batch, [Outline(markup, host or markup) for markup, host in pages]


def _outline_to_row(outline: Outline) -> dict:
    text_chars = defaultdict(Counter)
    for node_id, text in outline.blocks:
        text_chars[node_id][fingerprint(text)] += len(text)
    nodes = [
        {
            "node": node_id,
            "parent": container.parent,
            "role": container.role,
            "in_article": container.in_article,
            "heading": container.heading,
            "style": fingerprint(str(list(container.children.items()))),
            "chars": text_chars[node_id].total(),
            "link_chars": container.link_chars,
            "prose_chars": container.paragraph_chars,
            "texts": list(text_chars[node_id].items()),
        }
        for node_id, container in outline.containers.items()
    ]
    return {"layout": outline.layout(), "nodes": nodes}


def _extract_nodes(batches: Batches) -> Iterator[list[dict]]:
    return (
        list(map(_outline_to_row, outlines)) for _, outlines in _parse_outlines(batches)
    )


def _extract_blocks(batches: Batches) -> Iterator[Columns]:
    for batch, outlines in _parse_outlines(batches):
        yield {
            "page_id": batch["page_id"],
            "url": batch["url"],
            "layout": [outline.layout() for outline in outlines],
            "blocks": [
                [(node_id, fingerprint(text), text) for node_id, text in outline.blocks]
                for outline in outlines
            ],
        }


def _build_style_tree(page_nodes: DataFrame) -> DataFrame:
    """Return one row per node of each site, with statistics aggregated over all pages that contain the node.

    ``repetition`` is the entropy of a text's distribution over pages, averaged over the node's characters.
    ``boilerplate`` lists its near-constant content nodes, unless they make up most of its text, as on duplicate pages.
    """
    occurrences = page_nodes.selectExpr("inline(nodes)")
    char_aggs = {
        name: f"sum({name})" for name in ("chars", "link_chars", "prose_chars")
    }
    heading_aggs = {
        "heading": "min(heading)",
        "headed": f"count_if(heading < {NO_HEADING})",
    }
    styles = occurrences.groupBy("node", "style").agg(
        *sql.to_aliased_columns(char_aggs | heading_aggs, pages="count(*)")
    )
    presentation_stats = styles.groupBy("node").agg(
        *sql.to_aliased_columns(
            page_count="sum(pages)",
            style_count="count(*)",
            style_entropy="ln(sum(pages)) - sum(pages * ln(pages)) / sum(pages)",
            mean_chars="sum(chars) / sum(pages)",
            link_share="least(1, sum(link_chars) / greatest(sum(chars), 1))",
            prose_share="sum(prose_chars) / greatest(sum(chars), 1)",
            heading=f"if(2 * sum(headed) >= sum(pages), min(heading), {NO_HEADING})",
        )
    )
    grouped_blocks = occurrences.selectExpr(
        "node", "explode(texts) AS (text, chars)"
    ).groupBy("node", "text")
    repeated_blocks = grouped_blocks.agg(
        *sql.to_aliased_columns(pages="count(*)", chars="sum(chars)")
    ).filter("pages > 1")
    is_static = f"page_count >= {_MIN_EVIDENCE_PAGES} AND pages >= {_BOILERPLATE_RATIO} * page_count"
    content_stats = (
        look_up(
            repeated_blocks,
            presentation_stats.selectExpr("node", "page_count", "mean_chars"),
            ["node"],
        )
        .selectExpr("*", "chars / (page_count * mean_chars) AS share")
        .groupBy("node")
        .agg(
            *sql.to_aliased_columns(
                repetition="sum(share * ln(pages))",
                boilerplate=f"if(sum(if({is_static}, share, 0)) < 0.5, collect_list(if({is_static}, text, NULL)), NULL)",
            )
        )
    )
    return presentation_stats.join(content_stats, "node", "left").fillna(
        {"repetition": 0.0}
    )


def _compute_importance(node: dict, parent: dict) -> float:
    """Score a node from 0 (identical on every page) to 1. Varied presentation partly offsets repeated content."""
    max_entropy = math.log(parent["page_count"] + 1)
    content_score = 1 - node["repetition"] / max_entropy
    presentation_score = (
        (1 - _ATTENUATION ** (node["style_count"] - 1))
        * node["style_entropy"]
        / max_entropy
    )
    return content_score + (1 - content_score) * presentation_score


def _sum_by_subtree(nodes: dict[int, dict], values: dict[int, float]) -> Counter:
    """Return the sum of the values in each node's subtree, including the node itself."""
    sums = Counter(values)
    for key, node in reversed(nodes.items()):
        sums[node["parent"]] += sums[key]
    return sums


def _get_subtree_ids(nodes: dict[int, dict], root_id: int) -> set[int]:
    subtree_ids = {root_id}
    for key, node in nodes.items():
        if node["parent"] in subtree_ids:
            subtree_ids.add(key)
    return subtree_ids


def _remove_boilerplate(
    nodes: dict[int, dict], important_ids: set[int]
) -> dict[int, dict]:
    """Return the nodes outside menus, ads and similar boilerplate.

    A node flagged only by its name is kept if it contains the headline or wraps the page. A ``DOUBTFUL`` node is
    also kept if the style tree shows it to be important prose inside an article or under other important prose.
    """
    subtree_chars = _sum_by_subtree(
        nodes, {key: node["mean_chars"] for key, node in nodes.items()}
    )
    headline_counts = _sum_by_subtree(
        nodes, {key: nodes[key]["heading"] == 1 for key in important_ids}
    )
    prose_ids = {
        key
        for key in important_ids
        if nodes[key]["prose_share"] > 0.5
        and nodes[key]["page_count"] >= _MIN_EVIDENCE_PAGES
    }
    kept_nodes = {}
    for key, node in nodes.items():
        is_wrapper = (
            headline_counts[key]
            or subtree_chars[key] - node["mean_chars"] > 0.95 * subtree_chars[None]
        )
        is_section = key in prose_ids and (
            node["in_article"] or node["parent"] in prose_ids
        )
        keep = {
            Role.FURNITURE: False,
            Role.SUSPECT: is_wrapper,
            Role.DOUBTFUL: is_wrapper or is_section,
        }.get(node["role"], True)
        if keep and (node["parent"] is None or node["parent"] in kept_nodes):
            kept_nodes[key] = node
    return kept_nodes


def _find_content_region(
    nodes: dict[int, dict], weights: dict[int, float], title_id: int | None
) -> set[int]:
    """Return the ids in the marked-up article, or else the deepest main-section subtree with the title and most text."""
    subtree_weights = _sum_by_subtree(nodes, weights)
    has_title = _sum_by_subtree(nodes, {title_id: 1})
    root_id = next(iter(nodes))
    for role in (Role.MAIN, Role.ARTICLE):
        declared_ids = [
            key
            for key in _get_subtree_ids(nodes, root_id)
            if nodes[key]["role"] == role
        ]
        candidates = [
            key
            for key in declared_ids
            if has_title[key]
            or subtree_weights[key] > _DECLARED_TEXT_RATIO * subtree_weights[root_id]
        ]
        root_id = max(
            candidates,
            key=lambda key: (has_title[key], subtree_weights[key], key),
            default=root_id,
        )
    child_with_title = {nodes[key]["parent"]: key for key in nodes if has_title[key]}
    while not nodes[root_id]["in_article"] and root_id in child_with_title:
        if (
            subtree_weights[child_with_title[root_id]]
            <= _DOMINANT_TEXT_RATIO * subtree_weights[root_id]
        ):
            break
        root_id = child_with_title[root_id]
    include_title = title_id is not None and (
        nodes[title_id]["heading"] == 1 or title_id == nodes[root_id]["parent"]
    )
    return _get_subtree_ids(nodes, root_id) | ({title_id} if include_title else set())


def _select_content_nodes(
    ordered_nodes: list[dict], min_importance: float
) -> list[dict]:
    """Return the nodes whose text is kept for one layout. The input must be in document order, parents first."""
    nodes = {node["node"]: node for node in ordered_nodes}
    raw_importance = {
        key: _compute_importance(node, nodes.get(node["parent"], node))
        for key, node in nodes.items()
    }
    importance = {
        key: raw_importance[key] * (1 - node["link_share"])
        for key, node in nodes.items()
    }
    important_ids = {key for key in nodes if importance[key] >= min_importance}
    nodes = _remove_boilerplate(nodes, important_ids)
    weights = {key: importance[key] * node["mean_chars"] for key, node in nodes.items()}
    # Consider only important headings: one repeated across the site is the site name, not the page title.
    heading_ids = [
        key
        for key, node in nodes.items()
        if node["heading"] < NO_HEADING and key in important_ids
    ]
    region = _find_content_region(
        nodes,
        weights,
        min(heading_ids, key=lambda key: nodes[key]["heading"], default=None),
    )
    body_id = max(region, key=lambda key: (weights[key], key))
    # Links within the body text are ordinary content, so the link density penalty does not apply there.
    body_ids = (
        _get_subtree_ids(nodes, body_id)
        if nodes[body_id]["parent"] is not None and weights[body_id]
        else set()
    )
    scores = {
        key: (
            raw_importance
            if key in body_ids or nodes[key]["in_article"]
            else importance
        )[key]
        for key in region
    }
    return [
        nodes[key]
        for key, score in scores.items()
        if score > 0 and score >= min_importance * importance[body_id]
    ]


def _build_node_selection(layout: dict, min_importance: float) -> dict:
    kept_nodes = _select_content_nodes(layout["nodes"], min_importance)
    dropped_blocks = [
        (node["node"], text_hash)
        for node in kept_nodes
        for text_hash in node["boilerplate"] or ()
    ]
    return {
        "layout": layout["layout"],
        "kept": [node["node"] for node in kept_nodes],
        "dropped": dropped_blocks,
    }


def _select_nodes_by_layout(pages: DataFrame, min_importance: float) -> DataFrame:
    """Return the nodes to keep and the boilerplate blocks to drop for each layout."""

    def select_nodes(batches: Batches) -> Iterator[list[dict]]:
        for layouts in chunk_by_size(
            iter_rows(batches), lambda layout: len(layout["nodes"]), 10_000
        ):
            yield [_build_node_selection(layout, min_importance) for layout in layouts]

    with staged(
        map_batches(pages.select("host", "html"), _extract_nodes, _PAGE_NODES_SCHEMA),
        "page-nodes",
    ) as page_nodes:
        tree = materialize(_build_style_tree(page_nodes), "style-tree")
        shape_expr = "transform(nodes, (seen, place) -> struct(place, seen.node, seen.parent, seen.role, seen.in_article))"
        layouts = page_nodes.selectExpr(
            "layout", f"{shape_expr} AS shape"
        ).dropDuplicates(["layout"])
        nodes = layouts.selectExpr(
            "layout", "inline(shape) AS (place, node, parent, role, in_article)"
        )
        ordered_nodes_expr = f"sort_array(collect_list({sql.struct('place', 'parent', 'role', 'in_article', *tree.columns)}))"
        nodes_by_layout = (
            nodes.join(tree, "node")
            .groupBy("layout")
            .agg(*sql.to_aliased_columns(nodes=ordered_nodes_expr))
        )
        return materialize(
            map_batches(nodes_by_layout, select_nodes, _NODE_SELECTION_SCHEMA),
            "layouts",
        )


def extract_main_text(
    pages: DataFrame, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return page_id, url, text and n_chars for each (page_id, url, html) row.

    The text consists of the page's kept blocks in order, one per line, with character references decoded and
    whitespace collapsed. Within the main region, a node is dropped if its importance is below ``min_importance``
    times that of the node with the most text. The HTML is parsed in full, even if long or malformed; null HTML
    yields empty text. A page whose url is null or has no host is scored independently. Duplicate rows each
    produce an output row, other columns are ignored, and empty input yields empty output.
    """
    host_expr = f"lower(regexp_extract({sanitize_text('url')}, {sql.literal(_HOST_PATTERN)})) AS host"
    normalized = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        host_expr,
        f"{sanitize_text('html')} AS html",
    )
    selections = broadcast_if_small(
        _select_nodes_by_layout(normalized, min_importance),
        "96 + 8 * size(kept) + 32 * size(dropped)",
    )
    # Parsing each page again is cheaper than writing and reading back the text of all its blocks.
    keep_condition = "array_contains(kept, block.node) AND NOT array_contains(dropped, struct(block.node, block.content))"
    text_expr = rf"concat_ws('\n', filter(blocks, block -> {keep_condition}).text)"
    return (
        map_batches(normalized, _extract_blocks, _BLOCKS_SCHEMA)
        .join(selections, "layout", "left")
        .selectExpr("page_id", "url", f"{text_expr} AS text")
        .selectExpr("*", "bigint(length(text)) AS n_chars")
    )
