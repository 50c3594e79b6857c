"""Hard negatives against a plain search over all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm import hard_negatives


def plain_search(rows: dict[int, tuple[int, list[int]]], anchors: list[int]) -> list[tuple]:
    found = []
    for a in anchors:
        label, vector = rows[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in rows.items() if i != a)
        for p, positive, _ in [x for x in scored if x[2] == label][:5]:
            fit = [(-s, i) for s, i, other in scored if other != label and 50 * -p <= 100 * -s <= 95 * -p]
            found += [(a, positive, k + 1, i, -p, s) for k, (s, i) in enumerate(fit[:3])]
    return sorted(found)


@pytest.mark.parametrize("scale,first", [(1.0, 16), (900.0, 2)])
def test_equal_to_a_plain_search(spark, monkeypatch, scale, first):
    monkeypatch.setattr(hard_negatives, "FIRST", first)
    monkeypatch.setattr(hard_negatives, "HELD", 200)
    rng = np.random.default_rng(3)
    base = rng.standard_normal((900, 20)) * np.linspace(1, 0.05, 20) + 0.2
    base[300:340] = base[0]  # equal rows and so equal scores
    # one label holds a third of the rows, one a single row
    rows = [(i, (v * scale).tolist(), int(i % 9 // 3 * (i % 5)) if i != 20 else 77) for i, v in enumerate(base)]
    expected = plain_search({i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in rows}, [i for i, _, _ in rows if i % 20 == 0])
    odd = [(1000, None, 1), (1020, [1.0] * 20, None), (1040, [float("nan")] * 20, 1), (1060, [float("inf")] * 20, 1), (1080, [None, 1.0], 1), (1100, [1e30] * 20, 1), (None, [1.0] * 20, 1)]
    df = spark.createDataFrame(rows + odd + rows[40:60], "vec_id long, embedding array<double>, label int")
    found = hard_negatives.hard_negatives(df.withColumn("score", F.lit(1)), F.col("vec_id") % 20 == 0).collect()
    assert sorted(map(tuple, found)) == expected and len(expected) > 300


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 1), (1, [1.0], 1), (2, [0.75, 3.0], 2), (3, [-1.0, 0.0], 2), (4, [], 3)], "vec_id long, embedding array<double>, label int")
    anchors = F.col("vec_id") % 2 == 0
    assert [tuple(r) for r in hard_negatives.hard_negatives(df, anchors).collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert hard_negatives.hard_negatives(df.limit(0), anchors).count() == 0
