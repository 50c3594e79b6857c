"""Hard negatives: for an anchor and one of its positives, rows of other labels that score nearly as high.

Both searches, for the positives and for the negatives, are threshold joins: find all rows that score at
least so much with an anchor.  Each task holds blocks of rows in an inverted index by dimension.  From the
dimension on where the norm of a row's remainder can't reach the threshold by itself, the row is left out of the
index.  Anchors stream past and gather partial scores; only rows that the norms of both remainders could bring to
the threshold are scored in full.  The threshold starts high and is lowered until the anchor's windows of
scores are filled.

A small share of the rows is searched first.  Its best scores are a floor for the search of the others, so that
few rows leave a task, however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.groups import stored

#: Rows in one index, and anchors that meet it at a time.
BLOCK, ANCHORS = 4096, 256
#: Rows that a task holds at most, about.
HELD = 1 << 16
#: Dimensions of an index between two looks at the bounds.
STEP = 16
#: One row in so many is searched first.
FIRST = 16
#: Scaled components of this size or more could take sums of products past 64-bit integers.
LARGEST = float(1 << 26)
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


class Index:
    """Inverted index over a block of rows with integer components."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.exact = ids, labels, vectors
        # the heaviest dimensions first, so that the norms of the remainders fall fast
        self.order = np.argsort(-np.square(vectors, dtype=np.float64).sum(0), kind="stable")
        self.vectors = vectors[:, self.order].astype(np.float64)
        self.cuts = range(0, vectors.shape[1], STEP)
        self.norms = self.remainders(self.vectors)

    def remainders(self, vectors: np.ndarray) -> np.ndarray:
        """Norm of each vector from each cut on, never too small; the last column is zero."""
        squares = np.add.reduceat(np.square(vectors), self.cuts, axis=1)[:, ::-1].cumsum(1)[:, ::-1]
        return np.column_stack((np.sqrt(squares) * (1 + 1e-9), np.zeros(len(vectors))))

    def reaching(self, anchors: np.ndarray, least: np.ndarray, fit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs (anchor, row) that ``fit`` allows with a score of at least ``least[anchor]``, and their scores."""
        asked, rows = anchors[:, self.order].astype(np.float64), np.arange(len(self.ids))
        norms, partial = self.remainders(asked), np.zeros(fit.shape)
        end = np.zeros(len(rows), np.int64)  # the cut from which on a row is not indexed
        longest = norms[:, 0].max()
        for k, cut in enumerate(self.cuts):
            could = (partial[:, rows] + norms[:, k, None] * self.norms[rows, k] >= least[:, None]).any(0)
            rows = rows[could & (longest * self.norms[rows, k] >= least.min())]
            partial[:, rows] += asked[:, cut:cut + STEP] @ self.vectors[rows, cut:cut + STEP].T
            end[rows] = k + 1
        slack = 1e-9 * norms[:, :1] * self.norms[:, 0]  # of sums in floating point
        at, row = np.nonzero(fit & (partial + norms[:, end] * self.norms[np.arange(len(end)), end] + slack >= least[:, None]))
        cuts = range(0, len(at), BLOCK * 16)
        scores = np.concatenate([np.zeros(0, np.int64), *((anchors[at[k:k + cuts.step]] * self.exact[row[k:k + cuts.step]]).sum(1) for k in cuts)])
        enough = scores >= least[at]
        return at[enough], row[enough], scores[enough]


def fill_windows(index: Index, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray,
                 same: bool, most: int) -> np.ndarray:
    """The ``most`` best rows of the block in each window of each anchor, as columns anchor, window, row id and score.

    A window reaches from ``low`` to ``high``, both included, which have the shape (anchors, windows).  ``same`` asks for
    rows of the anchor's label, else those of other labels count.
    """
    fit = ((labels[:, None] == index.labels) == same) & (ids[:, None] != index.ids)
    is_open = low <= high
    floor = np.where(is_open, low, _HIGHEST).min(1)
    top = np.minimum(np.where(is_open, high, _HIGHEST).min(1), np.sqrt(np.square(anchors, dtype=np.float64).sum(1)) * index.norms[:, 0].max() / 2)
    left, found = np.flatnonzero(is_open.any(1)), [np.zeros((0, 4), np.int64)]
    for share in (0.95, 0.8, 0.6, 0.3, None):  # of the score to begin with; at last all that a window can hold
        if not len(left):
            break
        least = floor[left] if share is None else np.maximum(floor[left], (share * top[left]).astype(np.int64))
        at, row, scores = index.reaching(anchors[left], least, fit[left])
        at, full, some = left[at], np.ones(len(ids), bool), []
        for w in range(low.shape[1]):
            inside = np.flatnonzero((scores >= low[at, w]) & (scores <= high[at, w]))
            inside = inside[np.lexsort((index.ids[row[inside]], -scores[inside], at[inside]))]
            inside = inside[np.arange(len(inside)) - np.searchsorted(at[inside], at[inside]) < most]
            full &= (np.bincount(at[inside], minlength=len(ids)) == most) | ~is_open[:, w]
            some.append(np.column_stack((at[inside], np.full(len(inside), w), index.ids[row[inside]], scores[inside])))
        full[left[least == floor[left]]] = True
        found += [x[full[x[:, 0]]] for x in some]
        left = left[~full[left]]
    return np.concatenate(found)


def _search(same: bool, most: int, width: int):
    """Rows come sorted by block; in each, those to search before the anchors."""
    def vectors(rows: pd.DataFrame) -> np.ndarray:
        out = np.zeros((len(rows), max(1, width)), np.int64)
        for k, v in enumerate(rows["vector"]):
            out[k, :len(v)] = v
        return out

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, indexes = None, [], []
        for batch in batches:
            for (now, asks), rows in batch.groupby(["block", "asks"]):
                if now != block:
                    block, held, indexes = now, [], []
                if not asks:
                    held.append(rows)
                    continue
                if held:
                    every, held = pd.concat(held), []
                    indexes = [Index(x["id"].to_numpy(), x["label"].to_numpy(), vectors(x)) for x in (every[k:k + BLOCK] for k in range(0, len(every), BLOCK))]
                for some in (rows[k:k + ANCHORS] for k in range(0, len(rows), ANCHORS)):
                    ids, asked = some["id"].to_numpy(), (some["label"].to_numpy(), vectors(some), np.stack(some["low"]), np.stack(some["high"]))
                    for index in indexes:
                        at, window, row, score = fill_windows(index, ids, *asked, same, most).T
                        yield pd.DataFrame({"anchor": ids[at], "window": window, "id": row, "score": score})
    return over


def best_in_windows(rows: DataFrame, anchors: DataFrame, same: bool, most: int, width: int) -> DataFrame:
    """The ``most`` best rows in each of an anchor's windows of scores: ``anchor``, ``window``, ``rank``, ``id`` and ``score``.

    ``rows`` have ``id``, ``label`` and ``vector``, ``anchors`` also arrays ``low`` and ``high`` with the bounds of
    their windows.  Ties go to the smaller id.
    """
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)

    def search(part: DataFrame, asked: DataFrame) -> DataFrame:
        n = part.count()
        blocks = max(1, ceil(max(n / HELD, sqrt(n) / 32)))
        no_bounds = F.lit(None).cast("array<long>")
        met = (part.select((F.pmod(F.xxhash64("id", F.lit(3)), F.lit(blocks))).cast("int").alias("block"), F.lit(False).alias("asks"),
                           "id", "label", "vector", no_bounds.alias("low"), no_bounds.alias("high"))
               .unionByName(asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"),
                                         "id", "label", "vector", "low", "high")))
        return (met.repartitionById(blocks, "block").sortWithinPartitions("block", "asks")
                .mapInPandas(_search(same, most, width), "anchor long, window int, id long, score long"))

    early = F.pmod(F.xxhash64("id", F.lit(13)), F.lit(FIRST)) == 0
    first = stored(ranked(search(rows.where(early), anchors)), "first-scores")
    floors = (first.groupBy("anchor", "window").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("floor")).where(F.col("n") == most)
              .groupBy(F.col("anchor").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("window", "floor"))).alias("floors")))
    raised = F.transform("low", lambda low, k: F.greatest(low, F.try_element_at("floors", k)))
    rest = search(rows.where(~early), anchors.join(floors, "id", "left").withColumn("low", F.when(F.col("floors").isNull(), F.col("low")).otherwise(raised)))
    return ranked(first.drop("rank").unionByName(rest))


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding", label: str | Column = "label") -> DataFrame:
    """For each anchor and positive, the ``negatives`` best rows of other labels that score ``least`` to ``most`` percent of the positive.

    A component counts as the integer below ``scale`` times its value, and a score is the inner product of two rows.
    The positives are the anchor's ``positives`` best other rows of its label.  Ties go to the smaller id.  If there are
    fewer rows, fewer come back.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id or label, a null vector, null or non-finite components, or scaled ones of 2**26 or more take no part.  The
    components that a shorter vector lacks count as zero.  Of rows with one id the largest by label and vector counts.
    """
    x = F.col(vector_column).cast("array<double>")
    rows = (vectors.select(F.col(id_column).cast("long").alias("id"), (F.col(label) if isinstance(label, str) else label).cast("long").alias("label"), x.alias("vector"), anchors.alias("asks"))
            .where("id is not null and label is not null")
            .where(~F.exists("vector", lambda v: F.coalesce(F.isnan(v) | (F.abs(v) * scale >= LARGEST), F.lit(True)))))
    rows = (rows.withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale).cast("int")))
            .groupBy("id").agg(F.max(F.struct("label", "vector", "asks")).alias("row")).select("id", "row.*"))
    rows = stored(rows, "integer-vectors")
    asked = rows.where("asks").drop("asks")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0

    one = lambda x: F.array(F.lit(x).cast("long"))
    near = stored(best_in_windows(rows, asked.withColumn("low", one(_LOWEST)).withColumn("high", one(_HIGHEST)), True, positives, width), "positives")
    score = F.col("score")
    bounds = near.select(F.col("anchor").alias("id"), F.struct(
        "rank", F.expr(f"({least} * score + 99) div 100").alias("low"), F.when(score >= 0, F.expr(f"{most} * score div 100")).otherwise(_LOWEST).alias("high")).alias("bound"))
    windows = bounds.groupBy("id").agg(F.sort_array(F.collect_list("bound")).alias("w")).select("id", F.col("w.low").alias("low"), F.col("w.high").alias("high"))
    found = best_in_windows(rows, asked.join(windows, "id"), False, negatives, width)
    return (found.withColumn("positive", F.col("window") + 1).join(near.select("anchor", F.col("rank").alias("positive"), F.col("id").alias("positive_id"), score.alias("positive_score")), ["anchor", "positive"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", score.alias("negative_score")))


def hard_negative_report(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, after every seventh label has been moved on by one."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors, F.col("vec_id") % 50 == 0, label=moved)
