"""Tests for the Merkle manifest against reference trees built level by level in plain Python."""

import hashlib
import re
from itertools import groupby

import pytest

from crawlweave.llm import merkle
from crawlweave.llm.merkle import MerkleManifest, MerkleConfig
from tests.llm.corpus import (
    MULTI_PARTITION_CONF,
    sort_rows,
    edge_case_documents,
    table,
    collect_sorted_tuples,
)
from tests.support import session_settings

DOCUMENT_SCHEMA = (
    "doc_id bigint, source string, lang string, n_chars bigint, text string"
)

# Group sizes at, just below and just above a full tree level. The last two keys would sort in reverse in UTF-16.
GROUP_SIZES = {None: 3, "": 1, "Z": 2, "de": 16, "en": 17, "fr": 63, "Ａ": 5, "😀": 1}


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    return sha256(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def reference_fold_proof(node: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        node = sha256(left_siblings, node, right_siblings)
    return node


def _reference_tree(
    nodes: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + fan_out] for start in range(0, len(nodes), fan_out)
        ]
        for leaf_index, proof in enumerate(proofs):
            parent_index, child_index = divmod(leaf_index // leaves_per_node, fan_out)
            proof.append(
                (
                    "".join(sibling_groups[parent_index][:child_index]),
                    "".join(sibling_groups[parent_index][child_index + 1 :]),
                )
            )
        nodes, leaves_per_node = [
            sha256(*siblings) for siblings in sibling_groups
        ], leaves_per_node * fan_out
    return nodes[0], proofs


def reference_proofs(rows: list[tuple], fan_out: int = 2) -> list[tuple]:
    """Return the expected (doc_id, leaf, subroot, root, proof) for each row."""

    def sort_key(row: tuple) -> tuple:
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0] or 0,
            plain_leaf(row),
        )

    groups = [
        list(group_rows)
        for _, group_rows in groupby(sorted(rows, key=sort_key), key=lambda row: row[2])
    ]
    subtrees = [
        _reference_tree(list(map(plain_leaf, group_rows)), fan_out)
        for group_rows in groups
    ]
    root, subroot_proofs = _reference_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    return [
        (row[0], plain_leaf(row), subroot, root, proof + subroot_proof)
        for group_rows, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group_rows, proofs)
    ]


def _make_documents() -> list[tuple]:
    langs = [lang for lang, size in GROUP_SIZES.items() for _ in range(size)]
    rows = [
        (i * 37 % 211 - 50, "web", lang, i, f"text {i}") for i, lang in enumerate(langs)
    ]
    edge_case_rows = [
        (doc_id, None, "odd", None, text) for doc_id, text in edge_case_documents()
    ]
    return rows + edge_case_rows + [(7000, "web", "same", 1, "a")] * 40


def _collect_proofs(proofs_df) -> list[tuple]:
    return sort_rows(
        (*row[:4], list(map(tuple, row.proof))) for row in proofs_df.collect()
    )


@pytest.fixture(scope="module")
def manifest(spark, tmp_path_factory) -> MerkleManifest:
    manifest_dir = str(tmp_path_factory.mktemp("merkle"))
    with session_settings(spark, MULTI_PARTITION_CONF):
        MerkleManifest(spark, manifest_dir).write(
            table(spark, _make_documents(), DOCUMENT_SCHEMA),
            MerkleConfig(page_levels=2),
        )
    return MerkleManifest(spark, manifest_dir)


def test_proofs_match_reference_for_every_leaf(manifest):
    assert _collect_proofs(manifest.proofs()) == sort_rows(
        reference_proofs(_make_documents())
    )


def test_proof_query_plan_uses_only_equi_joins(manifest, monkeypatch, capsys):
    monkeypatch.setattr(merkle, "materialize", lambda df, _: df)
    manifest.proofs().explain()
    assert not re.search("NestedLoop|Cartesian", capsys.readouterr().out)


def test_proofs_match_reference_with_larger_fan_out(spark, tmp_path):
    config = MerkleConfig(fan_out=3, page_levels=3)
    ternary_manifest = MerkleManifest(spark, str(tmp_path)).write(
        table(spark, _make_documents(), DOCUMENT_SCHEMA), config
    )
    assert _collect_proofs(ternary_manifest.proofs()) == sort_rows(
        reference_proofs(_make_documents(), 3)
    )


def test_filters_proofs_by_doc_id(spark, manifest):
    requested_ids = [-50, 905, None, 123456]
    expected = [
        proof
        for proof in reference_proofs(_make_documents())
        if proof[0] in requested_ids
    ]
    ids_df = table(spark, [(doc_id,) for doc_id in requested_ids * 2], "doc_id bigint")
    assert _collect_proofs(manifest.proofs(ids_df)) == sort_rows(expected)


def test_deduplicates_identical_pages(spark, manifest):
    pages = spark.read.parquet(f"{manifest.folder.path}/groups/tier=0").collect()
    duplicate_leaf = plain_leaf(_make_documents()[-1])
    assert (
        sum(
            any(duplicate_leaf in record.children for record in page.records)
            for page in pages
        )
        == 1
    )
    assert all(
        record.digest == sha256(*record.children)
        for page in pages
        for record in page.records
    )


def test_only_unchanged_rows_verify(spark, manifest):
    rows = _make_documents()
    doc_id, source, lang, n_chars, text = rows[10]
    tampered_rows = [
        (doc_id, source, lang, n_chars, text + " "),
        (doc_id, source, "en", n_chars, text),
        (doc_id, source + lang, "", n_chars, text),
        (doc_id, source, lang, None, text),
    ]
    (proof,) = (
        proof_row[4] for proof_row in reference_proofs(rows) if proof_row[0] == doc_id
    )
    expected = [(row[0], manifest.root, True) for row in rows] + [(123456, None, False)]
    expected += [
        (doc_id, reference_fold_proof(plain_leaf(row), proof), False)
        for row in tampered_rows
    ]
    result_df = manifest.verify(
        table(spark, [*rows, *tampered_rows, (123456, *rows[0][1:])], DOCUMENT_SCHEMA)
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "folded_root", "verified"
    ) == sort_rows(expected)


@pytest.mark.parametrize("count", [0, 1])
def test_root_is_leaf_for_single_row_and_none_for_empty_input(spark, tmp_path, count):
    rows = _make_documents()[:count]
    written_manifest = MerkleManifest(spark, str(tmp_path)).write(
        table(spark, rows, DOCUMENT_SCHEMA)
    )
    assert written_manifest.root == (plain_leaf(rows[0]) if rows else None)
    assert (
        collect_sorted_tuples(
            written_manifest.verify(table(spark, rows, DOCUMENT_SCHEMA)),
            "proof",
            "verified",
        )
        == [([], True)] * count
    )
