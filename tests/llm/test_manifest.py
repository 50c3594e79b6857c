"""The dataset manifest against a plain recursive tree, over rows made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from dugout.llm import manifest


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and for each leaf the siblings from the bottom up, by whole levels."""
    under, found = [[k] for k in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(k, min(k + 3, len(nodes))) for k in range(0, len(nodes), 3)]
        for run in runs:
            for k in run:
                for leaf in under[k]:
                    found[leaf] += [nodes[j] for j in run if j != k]
        nodes, under = [digest(*(nodes[k] for k in run)) for run in runs], [[x for k in run for x in under[k]] for run in runs]
    return nodes[0], found


@pytest.mark.parametrize("size", [1, 2, 3, 4, 8, 9, 10, 26, 28, 82])
def test_witnesses_grow_with_the_leaves(size):
    leaves = [digest(str(k)) for k in range(size)]
    tree = manifest.OpenSubtrees()
    found = [tree.append(x) for x in leaves]
    root, siblings = plain_tree(leaves)
    assert tree.close() == root and [digest(*(s["left"] + s["right"] for s in w)) for w in found] == [digest(*s) for s in siblings]


def report(df, levels=7):
    leaves = df.withColumn("leaf", manifest.leaf_hash({c: F.col(c) for c in ("id", "source", "text")}))
    siblings = F.col("siblings")
    return manifest.merkle_manifest(leaves, "source", "id", levels=levels).withColumn("proof", manifest.proof_hash(siblings)).withColumn("folded", manifest.folded_root(F.col("leaf"), siblings))


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_blocks_join_into_the_plain_tree(spark, levels):
    rows = [(k, "hot" if k % 3 else None if k % 2 else "é", f"text {k}\n" if k % 5 else None, k) for k in range(150)]
    rows += [(7, "hot", "text 7\n", 7), (None, "hot", "", None), (500, "alone", "x" * 50_000, 1), (501, "", "", 1)]
    df = spark.createDataFrame(rows, "id long, source string, text string, node long")
    found = report(df.repartition(5), levels).collect()
    assert len(found) == len(rows)

    field = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    trees: dict = {}
    for i, source, text, _ in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0)):
        trees.setdefault(source, []).append((i, digest(field(i), field(source), field(text))))
    tops = {s: plain_tree([leaf for _, leaf in own]) for s, own in trees.items()}
    root, above = plain_tree([top for top, _ in tops.values()])
    expected = sorted((str(i), leaf, tops[s][0], root, digest(*tops[s][1][k], *above[n])) for n, (s, own) in enumerate(trees.items()) for k, (i, leaf) in enumerate(own))
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, r.proof) for r in found) == expected
    assert all(r.folded == root for r in found)


def test_changed_rows_fail_and_empty_tables_stay_empty(spark):
    df = spark.createDataFrame([(k, "s", f"a\n{k}") for k in range(10)], "id long, source string, text string")
    made = report(df).withColumn("other", manifest.folded_root(F.sha2(F.lit("changed"), 256), F.col("siblings")))
    assert made.where("other = root").count() == 0 and made.where("folded = root").count() == 10
    assert report(df.limit(0)).count() == 0
