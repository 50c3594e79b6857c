"""The quality classifier on texts made up for the test."""

from __future__ import annotations

import numpy as np

from dugout.llm import text_quality


def test_held_out_texts_and_odd_rows(spark):
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(["ka", "lo", "mi", "ser", "tu", "ven"], 3))
    rows = []
    for i in range(400):
        words = [word() for _ in range(40)]
        rows.append((i, " ".join(f"{w}#$!"[:7 + k % 3] for k, w in enumerate(words)) if i % 8 == 0 else " ".join(words[:3] * 12) if i % 8 == 1 else " ".join(words), int(i % 8 > 1), "x"))
    odd = [(900, None, None, "x"), (901, "", None, "x"), (902, rows[5][1] + " " + rows[6][1] * 2000, None, "x"), (5, rows[5][1], 1, "x")]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, quality int, score string")
    model = text_quality.fit_quality(df, df.where("doc_id < 250 or doc_id >= 900"))
    found = text_quality.score_quality(df, model).collect()
    scores = {r.doc_id: r.score for r in found}
    assert len(found) == len(rows) + len(odd) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.7) == bool(label) for i, _, label, _ in rows[250:]]) > 0.95
    assert scores[900] == scores[901]
    again = {r.doc_id: r.score for r in text_quality.score_quality(df.repartition(3), text_quality.fit_quality(df, df.where("doc_id < 250"))).collect()}
    assert max(abs(again[i] - s) for i, s in scores.items()) < 0.05


def test_no_examples_of_one_label_or_none(spark):
    df = spark.createDataFrame([(i, f"text number {i}", 1) for i in range(5)], "doc_id long, text string, quality int")
    assert [r.score for r in text_quality.score_quality(df, text_quality.fit_quality(df, df)).collect()] == [1.0] * 5
    assert [r.score for r in text_quality.score_quality(df, text_quality.fit_quality(df, df.limit(0))).collect()] == [0.0] * 5
    assert text_quality.score_quality(df.limit(0), text_quality.fit_quality(df.limit(0), df.limit(0))).count() == 0


def test_votes_equal_a_plain_search():
    rng = np.random.default_rng(9)
    counts = rng.poisson(0.3, (300, text_quality.TERMS)).astype(np.float32)
    labels = rng.integers(0, 2, 300)
    model = text_quality.NearExamples(np.ones(text_quality.TERMS), counts, labels, (900, 100), dimensions=20)
    asked = rng.poisson(0.3, (10, text_quality.TERMS)).astype(np.float32)
    for text, score in zip(asked, model.score(asked)):
        latent = np.log1p(text) @ model.basis
        cosines = [float(latent @ e / np.linalg.norm(latent)) for e in model.examples]
        best = sorted(range(300), key=lambda k: -cosines[k])[:text_quality.NEIGHBOURS]
        votes = [max(0, cosines[k]) * (100 / (labels == 1).sum() if labels[k] else 900 / (labels == 0).sum()) for k in best]
        assert abs(score - sum(v for v, k in zip(votes, best) if labels[k]) / sum(votes)) < 1e-4


def test_every_part_of_a_long_text_counts():
    text = "abcé " * 400_000
    assert text_quality.term_counts(text)[:text_quality.GRAMS].sum() == len(text.encode()) - 2
    assert not text_quality.term_counts(None).any()
