"""Nearest neighbours by multi-index hashing over learned binary codes.

Inner product search becomes angle search: each vector gets one more component that
brings all to the same length, and queries get a zero there.  Principal directions and a
rotation, both learned on a bounded sample, turn a vector into a binary code.  Codes are
split into one-byte substrings, each with an index of its own.  If two codes differ in at
most r bits, some substring differs in at most r / substrings bits (rounded down), so probing the
substrings that near finds every code within r.  Those are ranked by exact inner product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from dugout.llm.groups import Columns, Rows, grouped

#: Vectors that the codes are learned on, at most, and rotations that make up a code.
SAMPLE, ROTATIONS = 8192, 2
#: Vectors and queries that one task compares at a time.
BLOCK, QUERY_BLOCK = 16384, 2048
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1).astype(np.uint8)
_APART = _BITS[np.arange(256)[:, None] ^ np.arange(256)]


def learn_codes(sample: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Projection of centred vectors to code bits: principal directions, then rotations that
    bring the sample close to the corners of a cube."""
    parts = []
    directions = np.linalg.svd(sample, full_matrices=False)[2].T
    flat = sample @ directions
    for seed in range(ROTATIONS):
        turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((flat.shape[1],) * 2))[0]
        for _ in range(rounds):
            u, _, v = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
            turn = (u @ v).T
        parts.append(directions @ turn)
    return np.concatenate(parts, axis=1)


def learn_radius(codes: np.ndarray, vectors: np.ndarray, k: int, share: float = 0.99) -> int:
    """Hamming radius that holds ``share`` of the true ``k`` neighbours within the sample."""
    asked = slice(0, 256)
    scores = vectors[asked] @ vectors.T
    scores[np.arange(len(scores)), np.arange(len(scores))] = -np.inf
    nearest = np.argsort(-scores, axis=1)[:, :min(k, len(vectors) - 1)]
    return int(np.quantile(_APART[codes[asked][:, None], codes[nearest]].sum(-1), share, method="higher"))


def _search(projection: np.ndarray, centre: np.ndarray, length: float, radius: int, k: int):
    def encode(vectors: np.ndarray, query: bool) -> np.ndarray:
        last = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(0, length**2 - (vectors**2).sum(1)))
        return np.packbits((np.column_stack((vectors, last)) - centre) @ projection > 0, axis=1)

    def work(rows: Rows) -> Columns | None:
        asks = rows["asks"]
        if asks.all() or not asks.any():
            return None
        vectors = np.stack(rows["vector"]).astype(np.float64)
        ids, base = rows["id"], vectors[~asks]
        base_ids = ids[~asks]
        codes = encode(base, False)
        order = np.argsort(codes, axis=0, kind="stable")
        starts = np.stack([np.searchsorted(codes[order[:, s], s], np.arange(257)) for s in range(codes.shape[1])])
        near = _APART <= radius // codes.shape[1]
        found = []
        for query, vector, code in zip(ids[asks], vectors[asks], encode(vectors[asks], True)):
            hit = np.zeros(len(base), bool)
            for s, byte in enumerate(code):
                for value in np.flatnonzero(near[byte]):
                    hit[order[starts[s, value]:starts[s, value + 1], s]] = True
            some = np.flatnonzero(hit)
            some = some[_APART[codes[some], code].sum(1) <= radius]
            some = some[base_ids[some] != query]
            if len(some) < k:  # too few in the radius: all of the block
                some = np.flatnonzero(base_ids != query)
            scores = (base[some] * vector).sum(1)
            best = np.lexsort((base_ids[some], -scores))[:k]
            found.append((np.full(len(best), query), base_ids[some][best], scores[best]))
        return tuple(map(np.concatenate, zip(*found)))
    return work


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding") -> DataFrame:
    """The ``k`` vectors found with the largest inner product for each query, itself excluded.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (exact, in double
    precision); ties go to the smaller id.  All candidates come back if there are fewer than
    ``k``.  Vectors that are null, empty, zero or hold null or non-finite components take no
    part, nor do those of another size than most.  Every vector is indexed.  Blocks of queries
    meet blocks of vectors, each pair in one task, and only its best ``k`` leave it.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
        bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        return rows.where(~bad & F.exists("vector", lambda x: x != 0))

    base, asked = usable(vectors), usable(queries)
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    sizes = (base.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("rows"), F.max(norm).alias("longest"))
             .orderBy(F.desc("rows"), "size").limit(1).collect())
    schema = "query_id long, vec_id long, score double"
    if not sizes:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, rows, longest = sizes[0]
    base, asked = (df.where(F.size("vector") == size) for df in (base, asked))
    taken = base.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").collect()
    sample = np.array([r.vector for r in taken])
    full = np.column_stack((sample, np.sqrt(np.maximum(0, longest**2 - (sample**2).sum(1)))))
    centre = full.mean(0)
    projection = learn_codes(full - centre)
    codes = np.packbits((full - centre) @ projection > 0, axis=1)
    search = _search(projection, centre, longest, learn_radius(codes, full, k), k)

    blocks, query_blocks = -(-rows // BLOCK), -(-asked.count() // QUERY_BLOCK)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id", F.lit(5)), F.lit(max(n, 1))).cast("int")
    meeting = (base.withColumn("block", dealt(blocks)).withColumn("asked", every(query_blocks)).withColumn("asks", F.lit(False))
               .unionByName(asked.withColumn("asked", dealt(query_blocks)).withColumn("block", every(blocks))
                            .withColumn("asks", F.lit(True))))
    found = grouped(meeting, ["block", "asked"], search, schema)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_neighbour_report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest embeddings for every embedding whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
