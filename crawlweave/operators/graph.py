"""Connected components and PageRank, implemented as iterative joins.

Each iteration is checkpointed to shared storage, which truncates the lineage and limits the cost of a lost executor
to one iteration. Neighbours are always aggregated, never collected into lists, so high-degree nodes are safe.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from crawlweave.functions import sql
from crawlweave.operators.grouping import union_all
from crawlweave.operators.joins import look_up
from crawlweave.session import materialize, staged

MAX_PAGE_RANK_ITERATIONS = 500


def _replace(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving nodes without a leader unchanged."""
    other_columns = [name for name in df.columns if name != column]
    joined_df = df.join(leaders.toDF(column, "_leader"), column, "left")
    return joined_df.selectExpr(
        *other_columns, f"coalesce(_leader, {column}) AS {column}"
    )


def _choose_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each node a leader: its minimum-hash neighbour or that node's minimum-hash neighbour, whichever is lower.

    This collapses any star in one iteration. The hash is reseeded in each iteration, so chains of any length shrink.
    """
    directions = (
        sql.struct(node=src, neighbour=dst)
        for src, dst in (("source", "target"), ("target", "source"))
    )
    min_expr = (
        f"min({sql.struct(draw=f'xxhash64({iteration}, neighbour)', node='neighbour')})"
    )
    one_hop = (
        edges.selectExpr(f"inline({sql.array(directions)})")
        .groupBy("node")
        .agg(*sql.to_aliased_columns(near=min_expr))
    )
    two_hop = look_up(
        one_hop.selectExpr("*", "near.node AS neighbour"),
        one_hop.toDF("neighbour", "far"),
        ["neighbour"],
    )
    return two_hop.selectExpr("node", "least(near, far).node AS component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected (source, target) edges, labelling each component with one of its nodes.

    Each iteration assigns every node to a nearby leader and contracts the graph to those leaders. The graph
    shrinks geometrically, and fully contracted components drop out. Nodes with only self-loops are excluded.
    """
    leader_mappings = []
    with ExitStack() as stack:
        edges = stack.enter_context(staged(edges.filter("source <> target"), "edges"))
        while not leader_mappings or not edges.isEmpty():
            leaders = stack.enter_context(
                staged(_choose_leaders(edges, len(leader_mappings)), "leaders")
            )
            leader_mappings.append(leaders)
            contracted = _replace(
                _replace(edges, "source", leaders), "target", leaders
            ).filter("source <> target")
            contracted = contracted.selectExpr(
                "least(source, target) AS source", "greatest(source, target) AS target"
            )
            edges = stack.enter_context(staged(contracted.distinct(), "edges"))
        components = leader_mappings.pop()
        for leaders in reversed(leader_mappings):
            components = _replace(leaders, "component", components)
        return materialize(components, "components")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Compute (node, rank) from (node, out_degree) nodes and distinct (source, target) edges. The ranks sum to 1.

    Dangling nodes distribute their rank evenly across all nodes. At convergence, every node has the same
    *base*: its rank minus the contributions from its incoming edges. Ranks are monotone in the bases, so
    once the bases agree within the tolerance, every rank is within the tolerance too.
    """
    edges_with_degree = look_up(
        edges, nodes.selectExpr("node AS source", "out_degree"), ["source"]
    )
    links = union_all(
        [
            edges_with_degree.selectExpr(
                "source", "target", f"{sql.literal(damping)} / out_degree AS share"
            ),
            nodes.selectExpr("node AS source", "node AS target", "0D AS share"),
        ]
    )
    with ExitStack() as stack:
        links = stack.enter_context(staged(links, "links"))
        contributions = links.selectExpr("*", "1D AS sent")
        current_scope = ExitStack()
        for _ in range(MAX_PAGE_RANK_ITERATIONS):
            previous_scope, current_scope = current_scope, stack.enter_context(
                ExitStack()
            )
            ranks = contributions.groupBy(*sql.to_aliased_columns(node="target")).agg(
                *sql.to_aliased_columns(
                    rank="max(if(share = 0, sent, NULL))", inflow="sum(share * sent)"
                )
            )
            ranks = current_scope.enter_context(staged(ranks, "ranks"))
            previous_scope.close()
            convergence_aggs = (
                "min(rank - inflow)",
                "max(rank - inflow)",
                "avg(rank - inflow)",
                "sum(rank)",
            )
            min_base, max_base, avg_base, total_rank = ranks.selectExpr(
                *convergence_aggs
            ).collect()[0]
            if total_rank is None or max_base <= min_base * (1 + tolerance):
                return materialize(
                    ranks.selectExpr(
                        "node", f"rank / {sql.literal(total_rank or 1.0)} AS rank"
                    ),
                    "page-rank",
                )
            contributions = links.join(
                ranks.selectExpr(
                    "node AS source", f"inflow + {sql.literal(avg_base)} AS sent"
                ),
                "source",
            )
    raise RuntimeError(f"PageRank did not converge in {MAX_PAGE_RANK_ITERATIONS} steps")
