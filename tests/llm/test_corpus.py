"""Packing, mixing, URL rules, personal data, neighbours and classifiers over rows made up for the test."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from dugout.llm import language, mixing, neighbours, packing, personal_data, toxicity, url_rules

TEXTS = [(1, "a few words"), (2, None), (3, ""), (4, "many more words " * 900), (5, "two  spaces\n\n and lines\t\x00 "), (6, "é" * 3000), (7, "a few words")]


def test_every_token_is_packed_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = packing.pack(spark.createDataFrame([(i, t, 1) for i, t in TEXTS], "doc_id long, text string, length int"), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in TEXTS:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in own] == list(np.cumsum([0, *[r.length for r in own]])[:-1]) and sum(r.length for r in own) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in own)
        assert all(r.length == 1024 for r in own[1:])
    for s in {r.sequence_id for r in rows}:
        own = sorted((r.offset, r.length) for r in rows if r.sequence_id == s)
        assert [a for a, _ in own] == [0, *np.cumsum([n for _, n in own])[:-1]] and sum(n for _, n in own) <= 1024


def test_best_fit_decreasing_is_that_of_single_pieces():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 60, 400)
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fit = [k for k, r in enumerate(rooms) if r >= n]
        k = min(fit, key=rooms.__getitem__) if fit else len(rooms)
        rooms[k:k + 1] = [(rooms[k] if fit else 100) - n]
    values, counts = np.unique(lengths, return_counts=True)
    places = packing.best_fit_decreasing(dict(zip(values.tolist(), counts.tolist())), 100)
    assert places["pieces"].sum() == 400
    assert (places["first"] + -(-places["pieces"] // places["each"])).max() == len(rooms)


def test_sources_reach_their_targets(spark):
    rows = [(i, "word " * (1 + i % 7), "abc"[i % 3] if i % 10 else None, 5) for i in range(3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mixing.repetitions(df).groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                                         F.first("source_size").alias("all"), F.max("copies").alias("most")).collect()
    total = sum(r["all"] for r in found)
    assert sum(r.target for r in found) == pytest.approx(1.5 * total)
    assert all(r.target <= 2 * r["all"] + 1e-6 and r.most <= 2 and r.taken == pytest.approx(r.target, rel=0.1) for r in found)
    mixed = mixing.mix_sources(df)
    assert mixed.columns == df.columns and mixed.exceptAll(mixing.mix_sources(df)).count() == 0
    assert mixing.mix_sources(df.limit(0)).count() == 0


@pytest.mark.parametrize("bits,hashes", [(32, 12), (3, 2)])
def test_longest_rule_decides(spark, bits, hashes):
    cases = {"http://A.example.ORG/es/x?q": ("a.example.org", "/es/x", "example.org/es/", "block"), "x://example.org/en/12#t": ("example.org", "/en/12", "example.org/en/1", "block"),
             "http://example.org": ("example.org", "", None, "allow"), "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
             "http://shop.com/de/": ("shop.com", "/de/", "com/de/", "block"), "http://com/fr/a://b": ("com", "/fr/a://b", "com/fr/", "allow"),
             "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    urls = [*cases, *[f"http://s{k}.net{k % 50}.com/{'de' if k % 2 else 'it'}/{k}" for k in range(800)]]
    df = spark.createDataFrame([(u, "x") for u in urls], "url string, key string")
    found = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(df, bits=bits, hashes=hashes).collect()}
    assert {u: found[u] for u in cases} == cases
    assert all(found[u][2:] == (("com/de/", "block") if "/de/" in u else (None, "allow")) for u in urls[len(cases):])
    assert url_rules.judge_urls(df.limit(0)).count() == 0


def test_personal_data_by_pattern_and_by_context(spark):
    # invented contacts and numbers
    rows = [(k, f"word write to member{k}@mail.example.com today") for k in range(12)]
    rows += [(20, "please write to jane(at)home42 soon"), (21, None), (22, "1" * 50_000 + "@"), (23, "é 4111 1111 1111 1111, 10.0.0.256 and 10.0.0.25 +1 (017) 555-7713")]
    found = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[0].spans == "email:14:38" and found[0].n_email == 1
    assert found[20].spans == "email:16:30" and found[20].n_email == 0
    assert found[21].spans == found[22].spans == ""
    assert found[23].spans == "card:2:21,ip:38:47,phone:48:65"


def test_spaced_identifiers_are_found_whole(spark):
    # invented phone and account numbers
    rows = [(k, f"please call me at +1 (017) 555-77{k} today") for k in range(10, 22)]
    rows += [(30, "please call me at (017) 555-7713 today"), (31, "or call me at DE00 1234 5678 9012 now")]
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[30] == "phone:18:32" and found[31] == "phone:14:33"


def test_neighbours_of_few_and_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(16).tolist()) for i in range(400)] + [(500, None), (501, [0.0] * 16), (502, [1.0]), (503, [float("inf")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10).toPandas()
    vectors = np.array([v for _, v in rows[:400]])
    hits = 0
    for q, own in found.groupby("query_id"):
        scores = vectors @ vectors[q]
        scores[q] = -np.inf
        hits += len(set(own["vec_id"]) & set(np.argsort(-scores)[:10].tolist()))
        assert own.sort_values("rank")["score"].is_monotonic_decreasing and len(own) == 10
    assert hits >= 0.9 * 200
    few = df.where("vec_id < 3")
    assert neighbours.nearest_neighbours(few, few, 10).count() == 6
    assert neighbours.nearest_neighbours(df.limit(0), df.limit(0)).count() == 0


def test_language_and_toxicity_of_held_out_texts(spark):
    rng = np.random.default_rng(5)
    stems = {"one": ["ka", "lo", "mi"], "two": ["sch", "ver", "ung"]}
    rows = [(i, " ".join("".join(rng.choice(stems[lang], 3)) for _ in range(8)) + (" nastyword" if i % 5 == 0 else ""), lang, int(i % 5 == 0))
            for i in range(300) for lang in [("one", "two")[i % 2]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(900, None), (901, ""), (902, "12 !"), (903, "kalomi " * 50_000)], "doc_id long, text string")
    model = language.fit_languages(df.where("doc_id < 200"))
    found = {r.doc_id: r.lang_pred for r in language.predict_languages(df.select("doc_id", "text").unionByName(odd), model).collect()}
    assert all(found[i] == lang for i, _, lang, _ in rows) and [found[k] for k in range(900, 904)] == ["und", "und", "und", "one"]
    scorer = toxicity.fit_toxicity(df.where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(df.select("doc_id", "text").unionByName(odd), scorer).collect()}
    assert all((scores[i] >= 0.7) == bool(toxic) for i, _, _, toxic in rows) and max(scores[k] for k in range(900, 904)) < 0.7
    assert language.fit_languages(df.limit(0)).predict("text") == ("und", 0.0)
    assert toxicity.fit_toxicity(df.limit(0)).score("text")[0] == 0


def test_a_copy_of_a_toxic_example_is_found_by_its_rare_words(spark):
    rows = [(i, " ".join(f"{'abcdefgh'[i % 8]}{'xyz'[k % 3]}{chr(97 + i // 8)}{chr(97 + k)}" for k in range(12)), int(i % 5 == 0)) for i in range(100)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(df, toxicity.fit_toxicity(df)).collect()}
    assert all(found[i].evidence[0] == i for i, _, _ in rows)
    assert min(found[i].score for i, _, toxic in rows if toxic) > max(found[i].score for i, _, toxic in rows if not toxic)


def test_block_search_equals_a_full_scan():
    rng = np.random.default_rng(6)
    vocabulary = toxicity.Vocabulary({f"t{k}": 1.0 + k % 4 for k in range(30)})
    make = lambda: {f"t{k}": int(rng.integers(1, 5)) for k in rng.choice(30, 4, replace=False)} | {"": int(rng.integers(0, 50))}
    index = toxicity.ToxicExamples(vocabulary, [(make(), int(rng.integers(2))) for _ in range(700)], (1, 1), 0.1)
    dense = np.zeros((700, 31))
    for term, (_, _, at, weights) in index.index.items():
        dense[np.concatenate(at), int(term[1:] or 30)] = np.concatenate(weights)
    for _ in range(20):
        query = make()
        vector = np.zeros(31)
        for term, x in index.vector(query).items():
            vector[int(term[1:] or 30)] = x
        assert index.nearest(query)[1] == pytest.approx(np.sort(dense @ vector)[::-1][:toxicity.NEIGHBOURS])


def test_words_in_use_are_tokenised_once(monkeypatch):
    tokenizer, asked = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []
    encode_words = tokenizer.encode_words
    monkeypatch.setattr(packing, "CACHE", 3)
    monkeypatch.setattr(tokenizer, "encode_words", lambda words: asked.extend(words) or encode_words(words))
    for k in range(20):
        text = f"always here new{k}"
        assert tokenizer([text]) == [np.array(tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
    assert asked.count(" here") == 1


def test_unseen_words_are_tokenised_together(monkeypatch):
    """Words tokenised one at a time took most of the time; the texts are made up for the test."""
    tokenizer, sizes = packing.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []
    texts = [" ".join(f"word{k}x," for k in range(640)), "line one.\nIt's line two", " <|endoftext|> a\tb \n c", "", " ", "a \x85b"]
    expected, encode = tokenizer.encode(texts), tokenizer.encode
    monkeypatch.setattr(tokenizer, "encode", lambda some: sizes.append(len(some)) or encode(some))
    assert tokenizer(texts) == expected and sum(sizes) < 40
