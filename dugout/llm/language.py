"""Tell the language of a text by its words, and of unseen words by their letters.

A known word counts with its log frequency in each language.  An unseen word is read as
overlapping character n-grams; where the longest is unseen too, shorter ones stand in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.groups import stored
from dugout.llm.labelled import bounded_sample, held_out

#: Labelled texts of each language that the model is fitted on, about, and words that it keeps.
SAMPLE, ENTRIES = 1500, 40_000
LONGEST = 4
UNKNOWN = "und"
#: Words whose scores a worker keeps at most.
CACHE = 500_000
_WORD = re.compile(r"[^\W\d_]+")
_COUNTS = "lang string, entry string, n long"


def ngrams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with marked ends; at least one."""
    marked = f"<{word}>"
    return [marked[k:k + size] for k in range(max(1, len(marked) - size + 1))]


def _words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen = {lang: Counter() for lang in batch["lang"].unique()}
        for lang, text in zip(batch["lang"], batch["text"]):
            seen[lang].update(_WORD.findall(text.lower()))
        yield pd.DataFrame([(lang, w, n) for lang, words in seen.items() for w, n in words.items()], columns=["lang", "entry", "n"])


def _ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen = Counter()
        for lang, word, n in zip(batch["lang"], batch["entry"], batch["n"]):
            for size in range(1, LONGEST + 1):
                for gram in ngrams(word, size):
                    seen[lang, gram] += n
        yield pd.DataFrame([(*k, n) for k, n in seen.items()], columns=["lang", "entry", "n"])


class LanguageModel:
    """Log frequencies per language of words (table 0) and of n-grams by length (tables 1 to 4)."""

    def __init__(self, words: list[tuple[str, str, int]], grams: list[tuple[str, str, int]]):
        self.languages = sorted({lang for lang, _, _ in words})
        place = {x: k for k, x in enumerate(self.languages)}
        self.rows: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
        logs, size = [np.empty((0, len(place)))], 0
        for table, entries in enumerate([words, *([g for g in grams if len(g[1]) == k] for k in range(1, LONGEST + 1))]):
            rows = self.rows[table]
            at = [rows.setdefault(entry, size + len(rows)) - size for _, entry, _ in entries]
            counts = np.full((len(rows), len(place)), 0.5)
            np.add.at(counts, (at, [place.get(lang, 0) for lang, _, _ in entries]), [n for _, _, n in entries])
            logs.append(np.log(counts / (counts.sum(0) + 1)))
            size += len(rows)
        self.logs = np.concatenate(logs)
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(place)))

    def word_score(self, word: str) -> np.ndarray:
        """Log frequency of the word in each language."""
        if (row := self.rows[0].get(word)) is not None:
            return self.logs[row]
        found = []
        for gram in ngrams(word, LONGEST):
            for size in range(min(LONGEST, len(gram)), 0, -1):
                if (row := self.rows[size].get(gram[-size:])) is not None:
                    found.append(row)
                    break
        return self.logs[found].sum(0) / max(1, len(found))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = Counter(_WORD.findall(text.lower())) if text else {}
        if not words or not self.languages:
            return UNKNOWN, 0.0
        if len(self.known) > CACHE:
            self.known.clear()
        known = self.known
        for word in [w for w in words if w not in known]:
            row = known[word] = len(known)
            if row >= len(self.scores):
                self.scores = np.concatenate((self.scores, np.empty((len(self.scores) + 1024, len(self.languages)))))
            self.scores[row] = self.word_score(word)
        total = np.array([*words.values()], np.float64) @ self.scores[[known[w] for w in words]]
        chance = np.exp(total - total.max())
        best = int(chance.argmax())
        return self.languages[best], float(chance[best] / chance.sum())


def fit_languages(examples: DataFrame, sample: int = SAMPLE, entries: int = ENTRIES, id_column: str = "doc_id",
                  text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Fit on about ``sample`` labelled texts of each language, keeping the ``entries`` most frequent words
    and on average as many n-grams of each length."""
    rows = examples.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("lang"))
    few = bounded_sample(rows.where("text is not null and lang is not null"), "lang", sample, "id")
    few = few.select("lang", "text")
    words = stored(few.mapInPandas(_words, _COUNTS).groupBy("lang", "entry").agg(F.sum("n").alias("n")), "word-counts")

    def most_frequent(counted: DataFrame, most: int) -> list[tuple[str, str, int]]:
        top = (counted.groupBy("entry").agg(F.sum("n").alias("total"), F.collect_list(F.struct("lang", "n")).alias("by"))
               .orderBy(F.desc("total"), "entry").limit(most).collect())
        return [(x.lang, r.entry, x.n) for r in top for x in r.by]

    grams = words.mapInPandas(_ngrams, _COUNTS).groupBy("lang", "entry").agg(F.sum("n").alias("n"))
    return LanguageModel(most_frequent(words, entries), most_frequent(grams, LONGEST * entries))


def predict_languages(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The id with ``lang_pred`` and ``score`` for every row; the whole text counts."""
    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [model.predict(t) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"], "lang_pred": [x for x, _ in found], "score": [x for _, x in found]})

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(over, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_languages(documents.where(~held_out("doc_id")))
    return predict_languages(documents, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
