"""Merkle manifests for datasets: a single root hash that commits to every row, with a short inclusion proof per row.

Each row is a leaf. The leaves of a group, sorted by doc_id, form a tree with a *subroot*, and the subroots, sorted
by group, form the tree under the *root*. Both are content-addressed (see ``hash_forest``). A proof is built by
descending from the root along the digits of a leaf's rank and reversing the path segments collected on the way.
"""

import json
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from crawlweave.folders import HadoopDirectory
from crawlweave.functions import sql
from crawlweave.llm.hash_forest import PATH_TYPE, HashForest
from crawlweave.operators.joins import look_up
from crawlweave.operators.ordering import with_row_number
from crawlweave.session import NO_LOCAL_CHECKSUM_SETTINGS, materialize, staged

_MANIFEST_FILE = "manifest.json"

# Wrapping the join key in a struct makes joins on it null-safe.
_ID_EXPR = "named_struct('doc_id', bigint(doc_id)) AS id"


@dataclass(frozen=True)
class MerkleConfig:
    """The columns hashed into each leaf, the grouping column, and the shape of the trees.

    ``page_levels`` is the number of tree levels stored per page and does not affect any digest.
    """

    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text")
    group_by: str = "lang"
    fan_out: int = 2
    page_levels: int = 8

    def __post_init__(self):
        if self.fan_out < 2 or self.page_levels < 1:
            raise ValueError(
                "a tree needs a fan-out of at least 2, and a page at least one level"
            )

    @property
    def leaf(self) -> str:
        """SQL expression for the SHA-256 of the columns, each encoded as '<byte length>:<text>', or '-' if null."""
        string_exprs = (f"string({sql.identifier(name)})" for name in self.columns)
        encoded_fields = (
            f"coalesce(concat(octet_length({expr}), ':', {expr}), '-')"
            for expr in string_exprs
        )
        return f"sha2(concat({', '.join(encoded_fields)}), 256)"


def compute_root_from_proof(leaf: str, proof: str) -> str:
    """Return a SQL expression that recomputes the root hash from a leaf and its proof."""
    return f"aggregate({proof}, {leaf}, (node, step) -> sha2(concat(step.before, node, step.after), 256))"


class MerkleManifest:
    """A manifest in a shared directory. It is committed once its metadata file, which is written last, exists."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, folder)

    def write(
        self, docs: DataFrame, scheme: MerkleConfig = MerkleConfig()
    ) -> "MerkleManifest":
        """Write a manifest for these rows. The directory must not already contain one.

        Every row becomes a leaf, including duplicates. Null forms its own group and sorts first, as does a null doc_id;
        ties on doc_id are broken by digest. Null and empty strings hash differently, and texts are hashed in full.
        Columns not named in ``scheme`` are ignored. An empty table has no root.
        """
        group_expr = f"named_struct('name', {sql.identifier(scheme.group_by)}) AS part"
        # The serial number lets identical rows spread across range partitions, which avoids skew.
        hashed = docs.selectExpr(
            _ID_EXPR,
            group_expr,
            f"{scheme.leaf} AS digest",
            "monotonically_increasing_id() AS serial",
        )
        with staged(hashed, "leaves") as unsorted:
            numbered = with_row_number(
                unsorted, "place", "part", "id", "digest", "serial"
            )
        group_ranges = numbered.groupBy("part").agg(
            *sql.to_aliased_columns(first="min(place)", size="count(*)")
        )
        groups = with_row_number(group_ranges, "number", "part").selectExpr(
            "part", "first", "size", "number - 1 AS tree"
        )
        leaves = numbered.join(groups, "part").selectExpr(
            "id", "tree", "size", "place - first AS rank", "digest"
        )
        leaves.write.options(**NO_LOCAL_CHECKSUM_SETTINGS).parquet(
            f"{self.folder.path}/leaves"
        )

        size_aggs = (
            "count(*) AS groups",
            "nvl(max(size), 0) AS largest_group",
            "nvl(sum(size), 0) AS rows",
        )
        metadata = groups.selectExpr(*size_aggs).first().asDict() | {
            "scheme": asdict(scheme)
        }
        group_forest, top_forest = self._forests(metadata)
        subroots = group_forest.build(self._leaves())
        root_df = top_forest.build(
            subroots.selectExpr(
                "0L AS tree", f"{metadata['groups']}L AS size", "tree AS rank", "digest"
            )
        )
        metadata["root"] = root_df.selectExpr("max(digest)").first()[0]
        self.folder.write_text(_MANIFEST_FILE, json.dumps(metadata))
        return self

    @cached_property
    def _head(self) -> dict:
        return json.loads(self.folder.read_text(_MANIFEST_FILE))

    @property
    def root(self) -> str | None:
        return self._head["root"]

    def _forests(self, metadata: dict) -> tuple[HashForest, HashForest]:
        shape = metadata["scheme"]["fan_out"], metadata["scheme"]["page_levels"]
        return (
            HashForest(
                self.spark,
                f"{self.folder.path}/groups",
                *shape,
                metadata["largest_group"],
            ),
            HashForest(
                self.spark, f"{self.folder.path}/top", *shape, metadata["groups"]
            ),
        )

    def _leaves(self) -> DataFrame:
        schema = "id struct<doc_id: bigint>, tree bigint, size bigint, rank bigint, digest string"
        return self.spark.read.schema(schema).parquet(f"{self.folder.path}/leaves")

    @property
    def _root_constant(self) -> str:
        return f"string({sql.literal(self.root)})"

    def _subroots(self, requests: DataFrame) -> DataFrame:
        """Return each requested ``tree`` with its subroot ``digest`` and the ``path`` from the root to that subroot."""
        _, top_forest = self._forests(self._head)
        # A plain literal for the root would turn the join with its page into a nested loop join.
        root_cols = sql.evaluate_once(
            "digest", self._root_constant
        ), *sql.to_aliased_columns(path=f"cast(array() AS {PATH_TYPE})")
        trees = requests.selectExpr(
            "0L AS tree", f"{self._head['groups']}L AS size", "tree AS rank"
        ).distinct()
        subroots = top_forest.descend(trees, lambda df: df.select("*", *root_cols))
        return materialize(
            subroots.selectExpr("rank AS tree", "digest", "path"), "subroots"
        )

    def _prove(self, requests: DataFrame) -> DataFrame:
        """Add leaf, subroot, root and proof columns to requests that identify distinct leaves by tree, size and rank."""
        (group_forest, _), subroots = self._forests(self._head), self._subroots(
            requests
        )
        with_subroots = requests.join(
            subroots.selectExpr("tree", "digest AS subroot"), "tree"
        )
        return group_forest.descend(
            with_subroots, lambda df: df.join(subroots, "tree")
        ).selectExpr(
            *requests.columns,
            "digest AS leaf",
            "subroot",
            f"{self._root_constant} AS root",
            "reverse(path) AS proof",
        )

    def proofs(self, ids: DataFrame | None = None) -> DataFrame:
        """Return doc_id, leaf, subroot, root and proof for every leaf, or only for the given doc_ids.

        A proof lists the sibling digests ``before`` and ``after`` the path node at each level, from leaf to root.
        """
        leaves = self._leaves().drop("digest")
        requests = (
            leaves
            if ids is None
            else leaves.join(ids.selectExpr(_ID_EXPR), "id", "left_semi")
        )
        return self._prove(requests).select(
            "id.doc_id", "leaf", "subroot", "root", "proof"
        )

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``proofs`` columns, the ``folded_root`` computed from its current values, and ``verified``.

        A row is matched to the first leaf with the same doc_id and digest, falling back to the first with the same
        doc_id. Unmatched rows get nulls and fail verification. Duplicate rows share one proof computation, and all
        of them are returned. Deleted rows are not detected here; use ``changes_since`` to find them.
        """
        leaf_expr = MerkleConfig(**self._head["scheme"]).leaf
        row_digests = (
            docs.selectExpr(_ID_EXPR, f"{leaf_expr} AS digest")
            .groupBy("id", "digest")
            .count()
        )
        first_leaf_expr = "min(struct(tree, size, rank))"
        row_digests = look_up(
            row_digests,
            self._leaves()
            .groupBy("id")
            .agg(*sql.to_aliased_columns(any_leaf=first_leaf_expr)),
            ["id"],
            "left",
        )
        leaves_by_digest = (
            self._leaves()
            .groupBy("id", "digest")
            .agg(*sql.to_aliased_columns(equal_leaf=first_leaf_expr))
        )
        matched = row_digests.join(
            leaves_by_digest, ["id", "digest"], "left"
        ).selectExpr(
            "id",
            "digest AS claimed",
            "count",
            "inline_outer(array(coalesce(equal_leaf, any_leaf)))",
        )
        requests = materialize(matched, "claims")
        with_proofs = self._prove(requests.filter("tree IS NOT NULL"))
        combined = with_proofs.unionByName(
            requests.filter("tree IS NULL"), allowMissingColumns=True
        )
        with_roots = _replicate_rows(
            combined.select(
                "*",
                sql.evaluate_once(
                    "folded_root", compute_root_from_proof("claimed", "proof")
                ),
            )
        )
        verified_expr = "nvl(folded_root = root, false) AS verified"
        return with_roots.selectExpr(
            "id.doc_id",
            "leaf",
            "subroot",
            "root",
            "proof",
            "folded_root",
            verified_expr,
        )

    def changes_since(self, earlier: "MerkleManifest") -> DataFrame:
        """Return change, added_rows and removed_rows for each doc_id whose rows differ from an earlier manifest.

        The change is 'added' if the id only gained rows, 'removed' if it only lost rows, and 'changed' otherwise.
        Duplicate rows are counted individually, null is treated as a regular id, and either manifest may be empty.
        No document text is read, and a group's leaves are compared only if its subroot has changed.
        """
        if self._head["scheme"]["columns"] != earlier._head["scheme"]["columns"]:
            raise ValueError("the leaves of the two manifests cover different columns")
        new_subroots, old_subroots = (
            m._subroots(self.spark.range(m._head["groups"]).toDF("tree"))
            for m in (self, earlier)
        )
        new_leaves = self._leaves().join(
            new_subroots.join(old_subroots, "digest", "left_anti"), "tree", "left_semi"
        )
        old_leaves = earlier._leaves().join(
            old_subroots.join(new_subroots, "digest", "left_anti"), "tree", "left_semi"
        )
        deltas = new_leaves.selectExpr("id", "digest", "1 AS sign").union(
            old_leaves.selectExpr("id", "digest", "-1")
        )
        net_deltas = (
            deltas.groupBy("id", "digest")
            .agg(*sql.to_aliased_columns(gain="sum(sign)"))
            .filter("gain <> 0")
        )
        count_aggs = sql.to_aliased_columns(
            added_rows="sum(greatest(gain, 0))", removed_rows="sum(greatest(-gain, 0))"
        )
        change_expr = sql.label(
            {"added": "removed_rows = 0", "removed": "added_rows = 0"}, "changed"
        )
        counts_by_id = net_deltas.groupBy("id").agg(*count_aggs)
        return counts_by_id.selectExpr(
            "id.doc_id", f"{change_expr} AS change", "added_rows", "removed_rows"
        )


def _replicate_rows(rows: DataFrame, chunk_size: int = 65536) -> DataFrame:
    """Repeat each row ``count`` times, exploding in chunks to avoid building an array of that length."""
    chunks = rows.selectExpr(
        "*", f"explode(sequence(0L, count - 1, {chunk_size}L)) AS _made"
    )
    return chunks.selectExpr(
        "*", f"explode(sequence(1L, least(count - _made, {chunk_size}))) AS _copy"
    )


def with_proof_digests(proofs_df: DataFrame) -> DataFrame:
    """Replace ``proof`` with ``proof_sha256``, the SHA-256 of its digests ordered leaf to root and left to right."""
    siblings_expr = (
        "array_join(transform(proof, step -> concat(step.before, step.after)), '')"
    )
    columns = (
        f"sha2({siblings_expr}, 256) AS proof_sha256" if name == "proof" else name
        for name in proofs_df.columns
    )
    return proofs_df.selectExpr(*columns)
