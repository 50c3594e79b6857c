"""Score texts for toxicity by their nearest labelled examples.

Texts and examples are TF-IDF vectors over all their words.  Words, and beginnings of words, that
tell toxic examples from clean ones weigh more, because the others mostly tell the subject.
An inverted index keeps, for each word, the examples in blocks with the largest weight in
each block.  Blocks are searched in order of the best score they could hold, and the search ends when no block
can improve the nearest examples, so the cosines and their order are exact.  The examples
vote with their cosine as weight, and a small prior keeps scores of few or distant votes low.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cached_property
from math import log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.groups import stored
from dugout.llm.labelled import bounded_sample, held_out

#: Examples of each label that the index holds, about, and words it covers at most.
SAMPLE, WORDS = 5000, 5000
NEIGHBOURS, BLOCK = 15, 64
#: A term is frequent if more than one in so many examples has it.
OFTEN = 16
#: Texts that are scored at a time.
TEXTS = 64
#: Votes of weight 1 that the share of toxic texts counts for.
PRIOR = 0.5
#: Beginnings of words that count as terms, in characters, and words whose terms a worker keeps at most.
STEMS, CACHE = (3, 4, 5, 6), 500_000
#: How much more telling terms weigh.
TELLING = 3
#: The term of all words that no example has.
OTHER = ""
_WORD = re.compile(r"[^\W\d_]+")


def terms(word: str) -> list[str]:
    """The word and its beginnings, which are marked by a star."""
    return [word, *(word[:n] + "*" for n in STEMS if n <= len(word))]


class Vocabulary:
    """Terms with their weights; ``order`` ranks them, the most telling first."""

    def __init__(self, idf: dict[str, float]):
        self.idf, self.order, self.known = idf, {t: k for k, t in enumerate(idf)}, {}

    def counts(self, text: str) -> dict[str, int]:
        """How often each term stands for a word of the text, and the share of unknown words.

        A word counts as the most telling of its terms.  Empty if no word is known.
        """
        if len(self.known) > CACHE:
            self.known.clear()
        known, found, other = self.known, Counter(), 0
        for word, n in Counter(_WORD.findall(text.lower())).items():
            if (term := known.get(word)) is None:
                term = known[word] = min((t for t in terms(word) if t in self.idf), key=self.order.get, default=OTHER)
            if term:
                found[term] += n
            else:
                other += n
        return dict(found) | {OTHER: other // found.total()} if found else {}


def _ranges(start: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.arange(sizes.sum()) + np.repeat(start - np.cumsum(sizes) + sizes, sizes)


class PackedExamples(Sequence):
    """Word counts and labels of examples, kept as numbers and unpacked one at a time."""

    def __init__(self, names: list[str], terms: list[np.ndarray], counts: list[np.ndarray], labels: list[int]):
        self.names, self.terms, self.counts, self.labels = [*names, OTHER], terms, counts, labels

    def __len__(self) -> int:
        return len(self.labels)

    def __getitem__(self, k: int) -> tuple[dict[str, int], int]:
        return dict(zip(map(self.names.__getitem__, self.terms[k].tolist()), self.counts[k].tolist())), self.labels[k]


class ToxicExamples:
    """Block-max inverted index over labelled examples (word counts, label) with their ids."""

    def __init__(self, vocabulary: Vocabulary, examples: Sequence[tuple[dict[str, int], int]], weights: tuple[float, float], base: float,
                 ids: list | None = None):
        self.vocabulary, self.base = vocabulary, base
        # examples of like content lie in the same blocks, which keeps the bounds of other blocks low
        first = [(min((vocabulary.order.get(t, len(vocabulary.order)) for t in counts), default=0), label) for counts, label in examples]
        turn = sorted(range(len(examples)), key=first.__getitem__)
        self.ids = [ids[k] if ids else k for k in turn]
        self.labels = np.array([first[k][1] for k in turn], np.float64)
        self.weights = np.where(self.labels > 0, weights[1], weights[0])
        self.places: dict[str, int] = {}
        term, at, x = array("i"), array("i"), array("d")
        for k, example in enumerate(turn):
            for t, weight in self.vector(examples[example][0]).items():
                term.append(self.places.setdefault(t, len(self.places)))
                at.append(k)
                x.append(weight)
        # views of the arrays, each let go once it is in order: the postings take most of the room
        term, at, x = map(np.asarray, (term, at, x))
        order = np.argsort(term, kind="stable").astype(np.int32)  # examples were added in order
        self.x = x[order]
        del x
        self.at = at[order]
        del at
        term = term[order]
        del order
        # runs of postings of one term in one block, with the largest weight of each
        new = np.ones(len(term), bool)
        new[1:] = (term[1:] != term[:-1]) | (self.at[1:] // BLOCK != self.at[:-1] // BLOCK)
        start = np.flatnonzero(new)
        self.runs = np.append(start, len(term))
        self.blocks = self.at[start] // BLOCK
        self.most = np.maximum.reduceat(self.x, start) if len(start) else self.x
        self.first = np.searchsorted(term[start], np.arange(len(self.places) + 1))

    @property
    def index(self) -> dict[str, tuple]:
        """For each term its blocks, their largest weights, and the examples and weights in each."""
        found = {}
        for term, k in self.places.items():
            a, b = self.first[k], self.first[k + 1]
            cuts = self.runs[a + 1:b] - self.runs[a]
            rows = slice(self.runs[a], self.runs[b])
            found[term] = self.blocks[a:b], self.most[a:b], np.split(self.at[rows], cuts), np.split(self.x[rows], cuts)
        return found

    @cached_property
    def frequent(self) -> tuple[np.ndarray, np.ndarray]:
        """Terms that many examples have, as rows of a full table: the row of each term, or -1, and the weights.

        Their postings would reach most blocks, so adding up whole rows costs less."""
        term = np.repeat(np.arange(len(self.places)), np.diff(self.runs[self.first]))
        many = np.bincount(term, minlength=len(self.places)) > len(self.labels) / OFTEN
        row = np.where(many, np.cumsum(many) - 1, -1)
        table, held = np.zeros((int(many.sum()), len(self.labels))), many[term]
        table[row[term[held]], self.at[held]] = self.x[held]
        return row, table

    def vector(self, counts: dict[str, int]) -> dict[str, float]:
        """TF-IDF weights of length one."""
        raw = {t: (1 + log(n)) * self.vocabulary.idf[t] if t else 2 * log(1 + n) for t, n in counts.items()}
        length = sqrt(sum(x * x for x in raw.values()))
        return {w: x / length for w, x in raw.items()}

    def nearest(self, counts: dict[str, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and cosines of the ``k`` nearest examples, nearest first, ties by number."""
        return next(self.nearest_each([counts], k))

    def nearest_each(self, texts: list[dict[str, int]], k: int = NEIGHBOURS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """:meth:`nearest` for each text; the frequent terms of all are added up at once."""
        row, table = self.frequent
        queries, full = [], np.zeros((len(texts), len(table)))
        for text, counts in zip(full, texts):
            query = [(x, self.places[t]) for t, x in self.vector(counts).items() if t in self.places]
            weights, terms = np.array([x for x, _ in query]), np.array([t for _, t in query], np.int64)
            often = row[terms] >= 0
            text[row[terms[often]]] = weights[often]
            queries.append((weights[~often], terms[~often]))
        for query, known in zip(queries, full @ table):
            yield self._best(*query, known, k)

    def _best(self, weights: np.ndarray, terms: np.ndarray, known: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Search the blocks for the best sums of ``known`` scores and those of further terms."""
        ids, scores = np.empty(0, np.int64), np.empty(0)
        if not len(known):
            return ids, scores
        sizes = self.first[terms + 1] - self.first[terms]
        runs = _ranges(self.first[terms], sizes)
        x = np.repeat(weights, sizes)
        block = np.arange(len(self.labels)) // BLOCK
        bound = np.bincount(self.blocks[runs], x * self.most[runs], block[-1] + 1) + np.maximum.reduceat(known, np.arange(0, len(known), BLOCK))
        order, done, step = np.argsort(-bound, kind="stable"), 0, 4
        while done < len(order):
            chosen = np.zeros(len(bound), bool)
            chosen[order[done:done + step]] = True
            chosen &= bound > (max(0, scores[k - 1] - 1e-12) if len(scores) >= k else 0)
            if not chosen.any():
                break
            done, step = done + step, len(order)
            some = chosen[self.blocks[runs]]
            sizes = self.runs[runs[some] + 1] - self.runs[runs[some]]
            rows = _ranges(self.runs[runs[some]], sizes)
            dots = np.bincount(self.at[rows], np.repeat(x[some], sizes) * self.x[rows], len(self.labels)) + known * chosen[block]
            more = np.flatnonzero(dots > (np.partition(dots, -k - 1)[-k - 1] - 1e-12 if len(dots) > k and dots.any() else 0))
            more = more[dots[more] > 0]
            ids, scores = np.append(ids, more), np.append(scores, dots[more])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores

    def score(self, text: str | None) -> tuple[float, list]:
        """Probability that the text is toxic, and the ids of the nearest examples, nearest first."""
        return next(self.score_each([text]))

    def score_each(self, texts: list[str | None]) -> Iterator[tuple[float, list]]:
        counts = [self.vocabulary.counts(text) if text else {} for text in texts]
        for known, (ids, scores) in zip(counts, self.nearest_each(counts)):
            votes = scores * self.weights[ids]
            score = self.base * PRIOR / (1 + PRIOR) if not known else ((votes * self.labels[ids]).sum() + PRIOR * self.base) / (votes.sum() + PRIOR)
            yield float(score), [self.ids[k] for k in ids]


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        seen = Counter((label, w) for label, text in zip(batch["label"], batch["text"]) for w in {t for word in set(_WORD.findall(text.lower())) for t in terms(word)})
        yield pd.DataFrame([(w, *((n, 0) if label else (0, n))) for (label, w), n in seen.items()], columns=["word", "toxic", "clean"])


def fit_toxicity(examples: DataFrame, sample: int = SAMPLE, words: int = WORDS, id_column: str = "doc_id",
                 text_column: str = "text", label_column: str = "toxic") -> ToxicExamples:
    """Index about ``sample`` examples of each label over all their words.

    The ``words`` most telling terms weigh more.  A term is telling if its share of toxic examples exceeds its share of clean ones by five
    standard errors and three times over.  The sample's labels are weighed back to their true shares.
    """
    rows = (examples.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
            .where("text is not null and label in (0, 1)"))
    sizes = {r.label: r.rows for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("rows")).collect()}
    few = bounded_sample(rows, "label", sample, "id").select("id", "text", "label")
    taken = {r.label: r.rows for r in few.groupBy("label").agg(F.count(F.lit(1)).alias("rows")).collect()}
    base = sizes.get(1, 0) / max(1, sum(sizes.values()))
    if not taken.get(0) or not taken.get(1):
        return ToxicExamples(Vocabulary({}), [], (1, 1), base)
    toxic, clean = F.col("toxic") / taken[1], F.col("clean") / taken[0]
    mean = (F.col("toxic") + F.col("clean")) / (taken[0] + taken[1])
    error = F.sqrt(mean * (1 - mean) * (1 / taken[0] + 1 / taken[1]))
    seen = stored(few.mapInPandas(_frequencies, "word string, toxic long, clean long")
                  .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "term-counts")
    telling = (seen.where((toxic > clean + 5 * error) & (toxic > 3 * clean))
               .orderBy(F.desc((toxic - clean) / error), "word").limit(words).collect())
    plain = seen.where(~F.col("word").endswith("*")).select("word", (F.col("toxic") + F.col("clean")).alias("n")).orderBy("n", "word").toArrow()
    idf = lambda n: float(np.log(1 + sum(taken.values()) / n))
    weights = {r.word: TELLING * idf(r.toxic + r.clean) for r in telling}
    vocabulary = Vocabulary(weights | {w: idf(n) for w, n in zip(plain["word"].to_pylist(), plain["n"].to_pylist()) if w not in weights})

    def counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [vocabulary.counts(t) for t in batch["text"]]
            terms = [np.array([vocabulary.order.get(t, len(vocabulary.order)) for t in c], np.int32).tobytes() for c in found]
            yield pd.DataFrame({"terms": terms, "counts": [np.array([*c.values()], np.int32).tobytes() for c in found], "label": batch["label"], "id": batch["id"]})

    held = few.mapInPandas(counts, "terms binary, counts binary, label int, id " + few.schema["id"].dataType.simpleString()).where("length(terms) > 0").collect()
    weights = tuple(sizes[x] / taken[x] for x in (0, 1))
    packed = PackedExamples([*vocabulary.idf], *([np.frombuffer(r[c], np.int32) for r in held] for c in ("terms", "counts")), [r.label for r in held])
    return ToxicExamples(vocabulary, packed, tuple(w / weights[1] for w in weights), base,
                         [r.id for r in held])


def score_toxicity(documents: DataFrame, model: ToxicExamples, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id with ``score`` (0 to 1) and ``evidence`` (ids of the nearest examples) for every row; null texts are empty."""
    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            found = [x for k in range(0, len(texts), TEXTS) for x in model.score_each(texts[k:k + TEXTS])]
            yield pd.DataFrame({"id": batch["id"], "score": [x for x, _ in found], "evidence": [x for _, x in found]})

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInPandas(over, f"id {kind}, score double, evidence array<{kind}>").withColumnRenamed("id", id_column)


def toxicity_report(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "toxic")
    model = fit_toxicity(documents.where(~held_out("doc_id")).join(labels, "doc_id"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
