"""Judge the quality of texts by the labelled examples that are nearest in a latent space.

A text is a TF-IDF vector over terms that show how it is written: groups of three characters, and words that
the text has had before.  The singular vectors of the examples' TF-IDF table span the latent space.  The
examples' vectors there go to every task, which multiplies them with blocks of texts, so each text meets every
example.  The nearest examples vote for their label with their cosine as weight.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.hashing import HASH_BASE, mix, word_hashes

#: Examples of each label that the space is fitted on and that vote, about, and its dimensions.
SAMPLE, DIMENSIONS = 2500, 96
#: Hashed groups of characters, and then terms for repeated words.
GRAMS, REPEATS = 4096, 16
TERMS = GRAMS + REPEATS
NEIGHBOURS = 15
#: Texts that meet the examples at a time, and bytes of a text that are counted at a time.
TEXTS, PART = 512, 1 << 20


def term_counts(text: str | None) -> np.ndarray:
    """How often each term stands in the whole text."""
    counts = np.zeros(TERMS, np.float32)
    data = (text or "").encode("utf-8", "surrogatepass")
    codes = np.frombuffer(data, np.uint8)
    for k in range(0, len(codes) - 2, PART):
        some = codes[k:k + PART + 2].astype(np.uint32)
        grams = (some[:-2] | some[1:-1] << 8 | some[2:] << 16) * np.uint32(HASH_BASE & 0xFFFFFFFF)
        counts[:GRAMS] += np.bincount(grams >> np.uint32(20), minlength=GRAMS)
    words, _ = word_hashes(data)
    if len(words):
        # a repeated word counts under the term for the share of words that are repeated
        repeated = len(words) - len(np.unique(words))
        counts[GRAMS + (REPEATS - 1) * repeated // len(words)] = repeated
    return counts


class NearExamples:
    """Labelled examples in the latent space of their TF-IDF vectors."""

    def __init__(self, idf: np.ndarray, counts: np.ndarray, labels: np.ndarray, shares: tuple[float, float], dimensions: int = DIMENSIONS):
        self.idf, self.labels, self.base = idf.astype(np.float32), labels.astype(np.float32), shares[1] / max(1e-9, sum(shares))
        # the sample may hold more of one label than all examples do
        self.weights = np.where(labels > 0, *(shares[x] / max(1, (labels == x).sum()) for x in (1, 0))).astype(np.float32)
        table = self.weighted(counts)
        size = min(dimensions, *table.shape) if len(table) else 0
        basis = np.random.default_rng(1).standard_normal((TERMS, size)).astype(np.float32)
        for _ in range(6):  # subspace iteration comes close to the leading singular vectors
            basis = np.linalg.qr(table.T @ (table @ basis))[0] if size else basis
        self.basis, self.examples = basis, self.unit(table @ basis)

    @staticmethod
    def unit(rows: np.ndarray) -> np.ndarray:
        return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)

    def weighted(self, counts: np.ndarray) -> np.ndarray:
        return self.unit(np.log1p(counts) * self.idf)

    def score(self, counts: np.ndarray, k: int = NEIGHBOURS) -> np.ndarray:
        """Share of label 1 among the votes for each text; the share among all examples where none votes."""
        if not len(self.examples):
            return np.full(len(counts), self.base)
        cosines = self.unit(self.weighted(counts) @ self.basis) @ self.examples.T
        near = np.argpartition(-cosines, min(k, len(self.examples)) - 1, axis=1)[:, :k]
        votes = np.maximum(0, np.take_along_axis(cosines, near, 1)) * self.weights[near]
        total = votes.sum(1)
        return np.where(total > 0, (votes * self.labels[near]).sum(1) / np.maximum(total, 1e-12), self.base)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    for batch in batches:
        for rows in (batch[k:k + TEXTS] for k in range(0, len(batch), TEXTS)):
            yield rows, np.stack([term_counts(t) for t in rows["text"]])


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    texts, seen = 0, np.zeros(TERMS, np.int64)
    for rows, counts in _blocks(batches):
        texts, seen = texts + len(rows), seen + (counts > 0).sum(0)
    yield pd.DataFrame({"term": np.arange(-1, TERMS), "n": [texts, *seen]})


def _packed_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows, counts in _blocks(batches):
        yield pd.DataFrame({"label": rows["label"], "counts": [c.astype("<f2").tobytes() for c in np.minimum(counts, 60_000)]})


def fit_quality(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality") -> NearExamples:
    """Fit on the texts of about ``sample`` rows of ``labels`` for each label, 0 or 1, or of all if there are fewer.

    Document frequencies come from all texts of ``documents``.  Rows with another label or none are passed over; null
    texts count as empty ones.
    """
    found = documents.select(F.col(text_column).alias("text")).mapInPandas(_document_frequencies, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(TERMS + 1)
    seen[found["term"] + 1] = found["n"]
    idf = np.log((1 + seen[0]) / (1 + seen[1:]))

    rows = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where("label in (0, 1)")
    sizes = {r.label: r.n for r in rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    shares = sizes.get(0, 0), sizes.get(1, 0)
    draw = F.pmod(F.xxhash64("id", F.lit(17)), F.lit(1 << 40)) / float(1 << 40)
    few = F.broadcast(rows.where(draw * F.when(F.col("label") == 1, shares[1]).otherwise(shares[0]) < sample))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(few, "id")
    taken = texts.mapInPandas(_packed_counts, "label int, counts binary").toPandas()
    counts = np.frombuffer(b"".join(taken["counts"]), "<f2").reshape(-1, TERMS).astype(np.float32)
    return NearExamples(idf, counts, taken["label"].to_numpy(np.int64), shares)


def score_quality(documents: DataFrame, model: NearExamples, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id with ``score`` (0 to 1) for every row; null texts count as empty, and repeated rows come back as often."""
    examples = documents.sparkSession.sparkContext.broadcast(model)

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, counts in _blocks(batches):
            yield pd.DataFrame({"id": rows["id"], "score": np.clip(examples.value.score(counts), 0, 1).astype(np.float64)})

    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return texts.mapInPandas(over, f"id {texts.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_column)


def _held_out(id_column: str) -> Column:
    """True for the quarter of the rows whose labels are never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 4 == 2


def quality_report(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Quality of every document, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality")
    model = fit_quality(documents, labels.where(~_held_out("doc_id")))
    return score_quality(documents, model).select("doc_id", _held_out("doc_id").alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
