"""The manifest against a plain tree of hashes built in Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from rankwatch.llm import manifest


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """(root, proof of every leaf as a list of (left, right)) of a tree with eight nodes to a parent."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, own in enumerate(at):
            run = nodes[own // 8 * 8:own // 8 * 8 + 8]
            proofs[i].append(("".join(run[:own % 8]), "".join(run[own % 8 + 1:])))
        nodes, at = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)], [own // 8 for own in at]
    return nodes[0], proofs


def expected(rows):
    """doc_id, leaf, subroot, root, proof of (doc_id, lang, text), in any order."""
    leaf = lambda row: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0], leaf(row)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: tree([x[1] for x in sorted(groups[name])]) for name in names}
    root, above = tree([trees[name][0] for name in names])
    return sorted((doc_id, digest, trees[name][0], root, proof + above[k])
                  for k, name in enumerate(names) for (doc_id, digest), proof in zip(sorted(groups[name]), trees[name][1]))


def build(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(7)
    # columns of the table with the operator's own names don't disturb it
    docs = docs.withColumn("tree", F.lit("x")).withColumn("root", F.lit(1)).withColumn("proof", F.lit(None).cast("int"))
    return manifest.manifest(docs, manifest.record_digest(F.col("doc_id"), F.col("lang"), F.col("text")))


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8, None: 9}, {"a": 1100, "": 1, "é": 65, None: 513}, {str(k): 2 for k in range(9)}])
def test_roots_and_proofs_equal_a_plain_tree(spark, sizes):
    draw = random.Random(1)
    ids = iter(draw.sample(range(10_000), sum(sizes.values())))
    rows = [(next(ids), lang, draw.choice([None, "", "Ärger", "x" * 50])) for lang, n in sizes.items() for _ in range(n)]
    found = sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in build(spark, rows).collect())
    assert found == expected(rows)


def test_many_blocks_meet_over_several_rounds(spark, monkeypatch):
    monkeypatch.setattr(manifest, "DEPTH", 1)
    monkeypatch.setattr(manifest, "BLOCK", 8)
    rows = [(k, "a" if k % 5 else "b", str(k)) for k in range(700)]
    found = sorted((r.doc_id, r.leaf, r.subroot, r.root, [tuple(x) for x in r.proof]) for r in build(spark, rows).collect())
    assert found == expected(rows)


def test_only_untouched_records_lead_to_the_root(spark):
    rows = [(k, "a", f"Text {k}") for k in range(30)] + [(3, "a", "Text 3"), (3, "a", "other")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    leaf = lambda text: manifest.record_digest(F.col("doc_id"), text)
    found = manifest.manifest(docs, leaf(F.col("text")), copy=leaf(F.when(F.col("doc_id") == 7, "Text 8").otherwise(F.col("text"))))
    kept = found.select("doc_id", (manifest.folded(F.col("copy"), F.col("proof")) == F.col("root")).alias("kept")).collect()
    assert len(kept) == 32 and {r.doc_id for r in kept if not r.kept} == {7}


def test_an_empty_table_has_no_rows(spark):
    assert build(spark, []).count() == 0
