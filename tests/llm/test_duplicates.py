"""Near-duplicate documents, lines and vectors against brute force, over texts made up for the test."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from dugout.llm import groups, near_duplicates, vector_duplicates


def components(ids, links):
    found = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def made_up_texts():
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    texts = {}
    for group in range(12):
        base = [word() for _ in range(rng.choice([6, 40, 300]))]
        for copy in range(6):
            words = list(base)
            for _ in range(copy // 2):
                words[rng.randrange(len(words))] = word()
            texts[len(texts)] = " ".join(words)
    texts |= {100: None, 101: "", 102: " \n", 103: "One", 104: "one", 105: "x" * 200_000, 106: texts[0].upper()}
    return texts


@pytest.mark.parametrize("width,threshold", [(3, 0.85), (5, 0.8)])
def test_documents_group_as_by_brute_force(spark, width, threshold):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, 9, "x") for i, t in texts.items()], "doc_id long, text string, id int, component string")
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])]
    rows = near_duplicates.near_duplicate_groups(df, threshold, width).collect()
    assert {r.doc_id: r.component_id for r in rows} == components(sets, links)
    assert all(r.n_shingles == len(sets[r.doc_id]) and r.kept == (r.doc_id == r.component_id) for r in rows)


def test_large_groups_are_dealt_into_tiles_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", 5)
    monkeypatch.setattr(near_duplicates, "SET_BLOCK", 300)
    base = [f"w{k}" for k in range(60)]
    rows = [(i, " ".join(base[:i] + ["odd"] + base[i + 1:])) for i in range(40)]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 0.8, 3).collect()
    assert {r.component_id for r in found} == {0}


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).selectExpr("id as a", "id + 1 as b")
    assert {tuple(r) for r in groups.connected_components(edges).collect()} == {(i, 1) for i in range(1, 201)}


def edit_distance(one, other):
    row = list(range(len(other) + 1))
    for i, x in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(other, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(4)
    bases = rng.standard_normal((8, 24))
    rows = [(i, (bases[i % 8] + 0.25 * rng.standard_normal(24) * (i % 3)).tolist(), i % 2) for i in range(120)]
    rows += [(200, None, 0), (201, [0.0] * 24, 0), (202, [float("nan")] * 24, 0), (203, [None] + [1.0] * 23, 0), (204, [1.0], 0), (205, rows[0][1], None), (206, [], 0)]
    good = [(i, np.array(v) / np.linalg.norm(v), label) for i, v, label in rows[:120]]
    links = [(a[0], b[0]) for a, b in combinations(good, 2) if a[2] == b[2] and a[1] @ b[1] >= 0.93]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, links int")
    found = vector_duplicates.near_duplicate_vectors(df).collect()
    assert {r.vec_id: r.component_id for r in found} == components([r[0] for r in rows], links)
    assert {r.vec_id: r.n_links for r in found} == {r[0]: sum(r[0] in pair for pair in links) for r in rows}
