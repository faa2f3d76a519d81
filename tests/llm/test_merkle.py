"""Manifests compared with trees hashed in plain Python."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from flyby.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root of some leaves, and for each leaf the digests beside its path."""
    paths, at = [[] for _ in nodes], [*range(len(nodes))]
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append("".join(nodes[j] for j in (i ^ 1,) if j < len(nodes)))
        nodes = [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
        at = [i // 2 for i in at]
    return nodes[0], paths


def manifest_rows(rows: list[tuple]) -> list[tuple]:
    """Group, id, leaf, root of the group, root and digest of the proof for rows of (group, id, value)."""
    groups = defaultdict(list)
    for group, i, value in rows:
        groups[group].append((i is not None, i or 0, leaf(i, value)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([x for *_, x in sorted(groups[name])]) for name in names]
    root, tops = tree([subroot for subroot, _ in trees])
    return sorted((str(name), digest_, subroot, root, digest("".join(path + top)))
                  for name, (subroot, paths), top in zip(names, trees, tops)
                  for (*_, digest_), path in zip(sorted(groups[name]), paths))


def proved(spark, rows: list[tuple], leaf_now=None) -> tuple:
    df = (spark.createDataFrame(rows, "lang string, i long, value string").repartition(3)
          .withColumn("leaf", merkle.row_digest("i", "value")).withColumn("tree", F.lit("x")).withColumn("digest_", F.lit(1)))
    manifest = merkle.build_manifest(df, "lang", "i")
    return manifest, merkle.prove(manifest)


def test_proofs_of_every_row(spark):
    """A group of two levels of records, smaller ones, NULLs and repeated rows."""
    rows = [("en", i, f"text {i}") for i in range(2500)] + [("é", i, None) for i in range(5)]
    rows += [(None, None, "a"), (None, None, "b"), (None, 3, ""), ("z", 1, "alone"), ("en", 7, "text 7")]
    manifest, found = proved(spark, rows)
    found = found.select("lang", "leaf", "subroot", merkle.proof_digest(F.col("proof")).alias("path"),
                         merkle.folded(F.col("leaf"), F.col("proof")).alias("root"),
                         merkle.folded(merkle.row_digest(F.col("i") + 1, "value"), F.col("proof")).alias("changed")).collect()
    assert sorted((str(r.lang), r.leaf, r.subroot, r.root, r.path) for r in found) == manifest_rows(rows)
    assert {r.root for r in found} == {manifest.root}
    # An id that is NULL stays NULL when one is added to it.
    assert sum(r.changed == manifest.root for r in found) == 2


def test_some_rows_and_none(spark):
    manifest, _ = proved(spark, [("en", i, "x") for i in range(9)])
    some = merkle.prove(manifest, manifest.leaves.where("i IN (2, 8)")).collect()
    assert sorted(r.i for r in some) == [2, 8]
    manifest, found = proved(spark, [("en", 1, "x")])
    assert manifest.root == leaf(1, "x") and found.first().proof == []
    manifest, found = proved(spark, [])
    assert manifest.root is None and found.isEmpty()
