"""A forest of Merkle trees with content-addressed storage and top-down lookup.

Each internal node is stored as a record of its digest and its children's digests. Records from a few adjacent levels
are grouped into a *page* keyed by its top node's digest, so a build or traversal takes one shuffle per *tier* of
pages instead of one per level. Identical pages are deduplicated. Tasks only process a tree one page at a time.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crawlweave.functions import sql
from crawlweave.session import NO_LOCAL_CHECKSUM_SETTINGS, ScratchSpace, materialize

# Each path segment holds the sibling digests to the left and right of the child selected at that level.
PATH_TYPE = "array<struct<before: string, after: string>>"

_RECORDS_TYPE = "array<struct<digest: string, children: array<string>>>"


@dataclass(frozen=True)
class HashForest:
    """Merkle trees where a parent is the SHA-256 of ``fan_out`` consecutive hex digests (the last may have fewer)."""

    spark: SparkSession
    folder: str
    fan_out: int
    page_levels: int
    largest_tree: int

    def _widths(self) -> list[int]:
        """Return the leaf count of a full node at each level, from the leaves to just below the highest root."""
        widths = (self.fan_out**level for level in range(64))
        return [width for width in widths if width < self.largest_tree]

    @property
    def tiers(self) -> int:
        return -(-len(self._widths()) // self.page_levels)

    def _tier_widths(self, tier: int) -> str:
        """Build SQL for the child width at each level a tree of ``size`` leaves has in a tier, in the tier's bottom nodes."""
        widths = self._widths()[tier * self.page_levels :][: self.page_levels]
        tree_widths = (
            f"filter({sql.constant(widths, 'array<bigint>')}, width -> width < size)"
        )
        return f"transform({tree_widths}, width -> width div {widths[0]})"

    def _by_page(self, nodes: DataFrame, **agg_exprs: str) -> DataFrame:
        page_key = sql.to_aliased_columns(
            page=f"rank div {self.fan_out**self.page_levels}"
        )
        return (
            nodes.groupBy("tree", "size", *page_key)
            .agg(*sql.to_aliased_columns(agg_exprs))
            .withColumnRenamed("page", "rank")
        )

    def _pages(self, nodes: DataFrame, tier: int) -> DataFrame:
        starts = f"sequence(1, size(built.nodes), {self.fan_out})"
        sibling_groups = (
            f"transform({starts}, start -> slice(built.nodes, start, {self.fan_out}))"
        )
        record = sql.struct(digest="sha2(array_join(run, ''), 256)", children="run")
        next_state = sql.struct(
            nodes="level.digest", records="concat(level, built.records)"
        )
        step = sql.let(
            "level", f"transform({sibling_groups}, run -> {record})", next_state
        )
        initial_state = sql.struct(
            nodes="members.digest", records=f"cast(array() AS {_RECORDS_TYPE})"
        )
        page_expr = f"aggregate({self._tier_widths(tier)}, {initial_state}, (built, width) -> {step})"
        grouped = self._by_page(
            nodes, members="sort_array(collect_list(struct(rank, digest)))"
        )
        pages = grouped.select(
            "tree", "size", "rank", sql.evaluate_once("page", page_expr)
        )
        return pages.selectExpr(
            "tree", "size", "rank", "page.nodes[0] AS digest", "page.records"
        )

    def build(self, leaves: DataFrame) -> DataFrame:
        """Build and store trees from (tree, size, rank, digest) leaves. Return each ``tree`` with its root ``digest``.

        ``size`` is the tree's leaf count and ``rank`` is the zero-based leaf index. A single leaf is its own root.
        """
        nodes = leaves
        with ScratchSpace() as scratch:
            for tier in range(self.tiers):
                nodes = scratch.stage(self._pages(nodes, tier), "pages")
                pages = nodes.select("digest", "records").dropDuplicates(["digest"])
                pages.write.options(**NO_LOCAL_CHECKSUM_SETTINGS).parquet(
                    f"{self.folder}/tier={tier}"
                )
            return materialize(nodes.select("tree", "digest"), "roots")

    def descend(
        self,
        requests: DataFrame,
        resolve_roots: Callable[[DataFrame], DataFrame],
        tier: int = 0,
    ) -> DataFrame:
        """Add the leaf ``digest`` and root-to-leaf ``path`` to each request (tree, size, rank and any other columns).

        ``resolve_roots`` adds the root digest and initial path for each row's tree. Requests are grouped into one row
        while they share a path prefix, so each root is looked up once rather than per leaf. Request each leaf only once.
        """
        if tier == self.tiers:
            return resolve_roots(requests)
        page_requests = self._by_page(requests, wanted="collect_list(struct(*))")
        page_roots = self.descend(page_requests.drop("wanted"), resolve_roots, tier + 1)
        pages = self.spark.read.schema(
            f"digest string, records {_RECORDS_TYPE}"
        ).parquet(f"{self.folder}/tier={tier}")
        joined = page_requests.join(page_roots, ["tree", "size", "rank"]).join(
            pages, "digest"
        )

        segment = sql.struct(
            before="array_join(slice(children, 1, digit), '')",
            after=f"array_join(slice(children, digit + 2, {self.fan_out}), '')",
        )
        step = sql.struct(
            digest="children[digit]", path=f"array_append(node.path, {segment})"
        )
        step = sql.let("digit", f"int(request.rank div width % {self.fan_out})", step)
        step = sql.let(
            "children",
            "records[int(array_position(index.digests, node.digest)) - 1].children",
            step,
        )
        traversal = (
            f"aggregate(index.widths, struct(digest, path), (node, width) -> {step})"
        )
        index = sql.struct(
            digests="records.digest", widths=f"reverse({self._tier_widths(tier)})"
        )
        return (
            joined.select("*", sql.evaluate_once("index", index))
            .selectExpr(
                f"inline_outer(transform(wanted, request -> {sql.struct('request', reached=traversal)}))"
            )
            .select("request.*", "reached.*")
        )
