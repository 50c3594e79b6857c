"""Near-duplicate embeddings by p-stable hashing and an exact cosine check.

Vectors are scaled to length one, where a high cosine is a small Euclidean distance.
Each table hashes a vector with several Gaussian projections, shifted and cut into
cells of equal width; vectors that share all cells of a table are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.groups import Columns, Rows, connected_components, forest, grouped, star_edges, stored, tiles
from dugout.llm.hashing import mix

#: At cosine 0.93 a pair shares one table with a probability of 7.5 %, so one of 96 with 99.9 %.
TABLES, HASHES, WIDTH = 96, 16, 2.0
BLOCK = 1024
#: Vectors and projections are rounded to this fraction, so that sums are exact in any order.
GRID = 4096


def unit_vectors(column: np.ndarray) -> np.ndarray:
    """Vectors of equal size as rows of length one, in double precision."""
    rows = np.stack([np.asarray(x, np.float64) for x in column])
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


@lru_cache
def projections_of(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Gaussian projections and shifts for vectors of ``size`` components."""
    random = np.random.default_rng(size)
    return np.rint(random.standard_normal((size, TABLES * HASHES)) * GRID), random.random(TABLES * HASHES)


def table_keys(units: np.ndarray) -> np.ndarray:
    """One 64-bit key for each row and table."""
    projections, shift = projections_of(units.shape[1])
    cells = np.floor(np.rint(units * GRID) @ projections / (GRID**2 * WIDTH) + shift).astype(np.int64).view(np.uint64)
    keys = np.tile(np.arange(TABLES, dtype=np.uint64), (len(units), 1))
    for k in range(HASHES):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + cells[:, k::HASHES])
    return keys.view(np.int64)


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, part in batch.groupby(batch["vector"].str.len()):
            for at in range(0, len(part), 1024):
                some = part.iloc[at:at + 1024]
                yield pd.DataFrame({"id": np.repeat(some["id"].to_numpy(), TABLES),
                                    "cell": table_keys(unit_vectors(some["vector"].to_numpy())).ravel(),
                                    "table": np.tile(np.arange(TABLES, dtype=np.int32), len(some))})


def _links(threshold: float):
    def work(rows: Rows) -> Columns | None:
        units = unit_vectors(rows["vector"])
        linked = units @ units.T >= threshold
        np.fill_diagonal(linked, False)
        if not linked.any():
            return None
        ids, blocks = rows["id"], rows["own"]
        edges = star_edges(ids, forest(len(rows["id"]), lambda i, component: linked[i]))
        # count a pair only in the first table where it meets, and only in the tile of its two blocks
        if len(np.unique(blocks)) > 1:
            linked &= blocks[:, None] != blocks
        keys = table_keys(units)
        for t in range(rows["table"][0]):
            linked &= keys[:, t, None] != keys[:, t]
        links = linked @ rows["copies"]
        counted, none = links > 0, np.zeros(len(edges[0]), np.int64)
        return tuple(map(np.concatenate, ((ids[counted], edges[0]), (ids[counted], edges[1]), (links[counted], none))))
    return work


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_column: str = "vec_id",
                           vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine is ``threshold`` or more.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable over links, itself included) and ``kept`` (the
    id equals ``component_id``).  Vectors that are null, empty, zero or hold null or
    non-finite components link with nothing, nor do rows without a label or vectors of
    different sizes.  Equal vectors are collapsed first and counted, not compared.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0), F.lit(False))
    first = stored(rows.where(usable).groupBy("label", "vector")
                   .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")), "distinct-vectors")
    kept = first.select(F.col("first_id").alias("id"), "label", "vector", "copies")

    cells = (kept.select("id", "vector").mapInPandas(_keys, "id long, cell long, table int")
             .join(kept.select("id", "label"), "id")
             .select("id", "table", F.xxhash64("cell", "label").alias("key"), F.lit(1).alias("cost")))
    members = tiles(cells, "key", "cost", BLOCK).select("key", "tile", "own", "table", "id")
    found = stored(grouped(members.join(kept.drop("label"), "id"), ["key", "tile"], _links(threshold),
                           "a long, b long, links long"), "vector-links")
    components = connected_components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))

    named = (first.join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
             .join(links.withColumnRenamed("id", "first_id"), "first_id", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "first_id").alias("component_id")))
    return (rows.join(named, ["label", "vector"], "left")
            .select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def near_duplicate_vector_report(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings of equal label at cosine 0.93 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
