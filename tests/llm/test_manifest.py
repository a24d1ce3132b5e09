"""Merkle manifest against a plain recursive version."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from serieslake.llm.manifest import folded_root, merkle_proofs, proof_digest, row_digest, verified_manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def framed(*values):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves, fan_out):
    """Root of a list of digests and the siblings of each, level by level."""
    proofs, owners, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], list(leaves)
    while len(nodes) > 1:
        runs = [list(range(at, min(at + fan_out, len(nodes)))) for at in range(0, len(nodes), fan_out)]
        for run in runs:
            for node in run:
                for leaf in owners[node]:
                    proofs[leaf] += [nodes[other] for other in run if other != node]
        nodes, owners = [sha(*(nodes[i] for i in run)) for run in runs], [sum((owners[i] for i in run), []) for run in runs]
    return nodes[0], proofs


def manifest(rows, fan_out):
    """Per row of (id, group, digest): subroot, root and proof digest."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2])):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    subtrees = {g: tree([r[2] for r in groups[g]], fan_out) for g in order}
    root, tops = tree([subtrees[g][0] for g in order], fan_out)
    return {
        row[2]: (subtrees[g][0], root, sha(*subtrees[g][1][i], *tops[place]))
        for place, g in enumerate(order)
        for i, row in enumerate(groups[g])
    }


@pytest.mark.parametrize("fan_out, sizes", [(2, [37, 1, 8, 2, 1, 5]), (16, [300, 16, 17, 1]), (3, [10]), (16, [1])])
def test_proofs_equal_a_recursive_tree(spark, fan_out, sizes):
    names = [None, "", "b", "é", "a", "Z"]
    rows = [(i if i % 50 else None, names[g], framed(i, g)) for g, size in enumerate(sizes) for i in range(size)]
    frame = spark.createDataFrame(rows, "id long, source string, leaf string").withColumn("root", F.lit(1)).withColumn("pos", F.lit("x"))
    got = merkle_proofs(frame, "id", "source", "leaf", fan_out=fan_out)
    assert got.columns == ["id", "source", "leaf", "pos", "subroot", "root", "path"]
    found = got.select("leaf", "subroot", "root", proof_digest("path").alias("proof"), folded_root("leaf", "path").alias("folded")).collect()
    assert {r["leaf"]: (r["subroot"], r["root"], r["proof"]) for r in found} == manifest(rows, fan_out)
    assert len(found) == len(rows) and all(r["folded"] == r["root"] for r in found)


def test_row_digest_frames_values(spark):
    row = spark.createDataFrame([(1, None, "", "é,1:x")], "a long, b string, c string, d string").select(row_digest("a", "b", "c", "d")).first()[0]
    assert row == framed(1, None, "", "é,1:x")


def test_no_rows_give_no_proofs(spark):
    assert merkle_proofs(spark.createDataFrame([], "id long, source string, leaf string"), "id", "source", "leaf").count() == 0


def test_changed_documents_fail_their_proofs(spark, sf0001, odd):
    for folder in (sf0001, odd):
        docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
        got = {r["leaf"]: r for r in verified_manifest(spark, folder).collect()}
        rows = [(d["doc_id"], d["source"], framed(d["doc_id"], d["source"], d["lang"], d["n_chars"], d["text"])) for d in docs]
        assert {leaf: (r["subroot"], r["root"], r["proof_sha256"]) for leaf, r in got.items()} == manifest(rows, 16)
        for d, (_, _, leaf) in zip(docs, rows, strict=True):
            text = d["text"] or ""
            lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            changed = zlib.crc32(str(d["doc_id"]).encode()) % 5 == 0 and lowered != text
            assert got[leaf]["verified"] == (not changed)
