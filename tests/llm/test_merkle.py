"""Hash-tree manifests against a tree built plainly in memory."""

from __future__ import annotations

import os
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from swaplens.llm import merkle
from swaplens.llm.jobs import verify_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, pos int, tree string"


def node(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row) -> str:
    fields = (row.doc_id, row.source, row.lang, row.n_chars, row.text)
    return node(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes: list[str], at: int | None = None):
    """The last node, and the siblings met on the way up from ``at``."""
    siblings = []
    while len(nodes) > 1:
        if at is not None:
            siblings += [nodes[i] for i in (at ^ 1,) if i < len(nodes)]
            at //= 2
        nodes = [node(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def plain_manifest(rows):
    """Per leaf: subroot, root and digest of its siblings."""
    trees = {}
    for r in rows:
        trees.setdefault(r.lang, []).append(((r.doc_id is not None, r.doc_id or 0), leaf(r)))
    trees = {lang: [h for _, h in sorted(leaves)] for lang, leaves in trees.items()}
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = [climb(trees[lang])[0] for lang in order]
    out = []
    for i, lang in enumerate(order):
        root, above = climb(subroots, i)
        for at, h in enumerate(trees[lang]):
            subroot, below = climb(trees[lang], at)
            out.append((h, subroot, root, node(*below, *above)))
    return sorted(out)


@pytest.mark.parametrize("stored_every", [2, 8])
def test_proofs_match_a_plain_tree(spark, tmp_dir, stored_every):
    langs = ["en"] * 9 + ["", None, "é", "z"]
    rows = [(i * 37 % 1009, f"text {i}", langs[i % 13], None if i % 5 else "web", None if i % 7 else i, i, "x") for i in range(300)]
    rows += [(None, None, None, None, None, 1, None), (3, "", "single", "a", 0, 1, ""), *rows[:4]]
    docs = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tmp_dir, "manifest")
    merkle.write_manifest(docs.repartition(6), path, keep=("pos", "tree"), stored_every=stored_every)
    found = merkle.read_proofs(spark, path).withColumn("siblings", merkle.siblings_digest("proof"))
    got = found.withColumn("folded", merkle.fold_proof("leaf", "proof")).collect()
    assert sorted(tuple(bytes(x).hex() for x in (r.leaf, r.subroot, r.root, r.siblings)) for r in got) == plain_manifest(docs.collect())
    assert all(r.folded == r.root for r in got)


def test_a_changed_document_is_found(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "en", "a", i, 0, "") for i in range(40)], SCHEMA)
    text = F.when(F.col("doc_id") == 7, "changed").otherwise(F.col("text"))
    rows = verify_documents(docs, merkle.document_digest("doc_id", "source", "lang", "n_chars", text)).collect()
    assert len(rows) == 40 and [r.doc_id for r in rows if not r.verified] == [7]
    assert {r.root for r in rows if r.folded_root == r.root} == {climb([leaf(r) for r in docs.orderBy("doc_id").collect()])[0]}


def test_empty_table(spark, tmp_dir):
    path = os.path.join(tmp_dir, "manifest")
    merkle.write_manifest(spark.createDataFrame([], SCHEMA), path)
    assert merkle.read_proofs(spark, path).count() == 0
