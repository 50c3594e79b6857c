"""Near-duplicate documents by HyperMinHash sketches and an exact check of word shingles.

A document is the set of its distinct word shingles (ASCII letters lower-cased,
words separated by ASCII white space).  Its sketch has a fixed number of buckets;
each keeps the smallest hash that fell into it, compressed to the number of leading
zeros and a few mantissa bits, two bytes in all.  Runs of buckets ("bands") with
equal registers bring candidates together, an estimate of the Jaccard similarity
corrected for registers that agree by chance sorts out the hopeless ones, and full
shingle sets decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.groups import Columns, Rows, connected_components, forest, grouped, small, star_edges, stored, tiles
from dugout.llm.hashing import HASH_BASE, mix, word_hashes

REGISTERS = 128
BAND = 5
MANTISSA = 10
#: Rows that one block of a candidate bucket holds, and shingles of one block of full sets.
BUCKET_BLOCK, SET_BLOCK = 1024, 1_000_000

_SEEDS = np.random.default_rng(20240229).integers(1, 2**63, REGISTERS, dtype=np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles; fewer words than ``width`` make one shingle."""
    words = word_hashes(text.encode("utf-8", "surrogatepass").lower())[0] if text else np.empty(0, np.uint64)
    if not len(words):
        return words
    span = min(width, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for k in range(span):
        total = mix(total * np.uint64(0xD6E8FEB86659FD93) + words[k:len(words) - span + 1 + k])
    return np.unique(total)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a sorted shingle set: leading zeros and mantissa of each bucket's smallest hash.

    The top bits of a hash choose the bucket, so a bucket's smallest hash is its
    first.  A bucket without hashes takes the smallest of all shingles under a hash
    function of its own, so that registers of short documents, too, agree with a
    probability equal to the similarity.
    """
    shift = np.uint64(64 - REGISTERS.bit_length() + 1)
    buckets = np.arange(REGISTERS, dtype=np.uint64)
    first = np.minimum(np.searchsorted(shingles, buckets << shift), len(shingles) - 1)
    least = shingles[first]
    empty = (least >> shift) != buckets
    least = least & ((np.uint64(1) << shift) - np.uint64(1))
    if empty.any():
        least[empty] = mix(shingles[:, None] ^ _SEEDS[empty]).min(0) >> (np.uint64(64) - shift)
    part, exponent = np.frexp(least.astype(np.float64))
    mantissa = np.minimum((part * 2 - 1) * 2**MANTISSA, 2**MANTISSA - 1).clip(0).astype(np.int64)
    return ((int(shift) - exponent.astype(np.int64)) << MANTISSA | mantissa).astype(np.uint16)


def estimate(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity of a sketch with others, corrected for registers that agree by chance.

    Smallest hashes of two unlike sets share their leading zeros and mantissa with a
    probability of about 0.72 / 2**mantissa bits times n*m / (n+m)**2.
    """
    chance = 0.72 / 2**MANTISSA * size * sizes / (size + sizes) ** 2.0
    return ((one == others).mean(1) - chance) / (1 - chance)


def _sketches(id_column: str, text_column: str, width: int):
    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for i, text in zip(batch[id_column], batch[text_column]):
                s = shingle_set(text, width)
                if not len(s):
                    rows.append((i, 0, 0, 0, None))
                    continue
                whole = mix(s + np.uint64(1)).sum(dtype=np.uint64), mix(s ^ np.uint64(HASH_BASE)).sum(dtype=np.uint64)
                rows.append((i, len(s), *(int(x.astype(np.int64)) for x in whole), sketch(s).tobytes()))
            yield pd.DataFrame(rows, columns=["id", "n_shingles", "print_a", "print_b", "registers"])
    return over


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    count = REGISTERS // BAND
    for batch in batches:
        if len(batch):
            registers = np.frombuffer(b"".join(batch["registers"]), np.uint16).reshape(len(batch), REGISTERS)
            keys = np.tile(np.arange(count, dtype=np.uint64), (len(batch), 1))
            for k in range(BAND):
                keys = mix(keys * np.uint64(HASH_BASE) + registers[:, k:count * BAND:BAND].astype(np.uint64))
            yield pd.DataFrame({"key": keys.astype(np.int64).ravel(), "id": np.repeat(batch["id"].to_numpy(), count)})


def _plausible(threshold: float):
    def work(rows: Rows) -> Columns | None:
        registers = np.frombuffer(b"".join(rows["registers"]), np.uint16).reshape(len(rows["id"]), REGISTERS)
        sizes = rows["n_shingles"].astype(np.float64)
        # five standard deviations of the estimate below the threshold; few shingles are few independent draws
        slack = 5 * np.sqrt(threshold * (1 - threshold) / np.minimum(sizes, REGISTERS))

        def linked(i: int, component: np.ndarray) -> np.ndarray:
            return estimate(registers[i], registers, sizes[i], sizes) >= threshold - np.maximum(slack, slack[i])
        return star_edges(rows["id"], forest(len(rows["id"]), linked))
    return work


def _alike(threshold: float):
    def work(rows: Rows) -> Columns | None:
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        sizes = np.array([len(x) for x in sets])
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
        universe, place = np.unique(np.concatenate(sets), return_inverse=True)

        def linked(i: int, component: np.ndarray) -> np.ndarray:
            mark = np.zeros(len(universe), np.int32)
            mark[place[starts[i]:starts[i] + sizes[i]]] = 1
            shared = np.add.reduceat(mark[place], starts)
            return shared >= threshold * (sizes + sizes[i] - shared) - 1e-9
        return star_edges(rows["id"], forest(len(rows["id"]), linked))
    return work


def near_duplicate_groups(documents: DataFrame, threshold: float = 0.8, width: int = 5,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (smallest
    id reachable over links, itself included) and ``kept`` (the id equals
    ``component_id``).  Documents without words have an empty set and link with
    nothing.  Rows that repeat an id count as one document.  Other columns are
    ignored.  Ids are integers and not null.

    Equal sets are collapsed before candidates are sought, so thousands of copies cost
    one row.  Candidate groups of any size are compared in tiles of bounded size.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    prints = stored(texts.mapInPandas(_sketches("id", "text", width),
                                      "id long, n_shingles long, print_a long, print_b long, registers binary"),
                    "sketches")
    content = ["print_a", "print_b", "n_shingles"]
    first = (prints.where("n_shingles > 0").groupBy(*content)
             .agg(F.min("id").alias("first_id"), F.min("registers").alias("registers")))
    first = stored(first, "distinct-sets")
    kept = first.select(F.col("first_id").alias("id"), "n_shingles", "registers")

    members = tiles(kept.mapInPandas(_bands, "key long, id long").withColumn("cost", F.lit(1)),
                    "key", "cost", BUCKET_BLOCK).select("key", "tile", "id")
    near = grouped(members.join(kept, "id"), ["key", "tile"], _plausible(threshold), "a long, b long")
    groups = connected_components(near)

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(t, width) for t in batch["text"]]
            yield pd.DataFrame({"group": batch["component"], "id": batch["id"], "cost": [len(s) for s in sets],
                                "shingles": [s.tobytes() for s in sets]})

    sets = texts.join(small(groups), "id").mapInPandas(full_sets, "group long, id long, cost long, shingles binary")
    sets = stored(sets.where("cost > 0"), "shingles")
    places = tiles(sets.select("group", "id", "cost").distinct(), "group", "cost", SET_BLOCK).select("group", "tile", "id")
    links = grouped(places.join(sets, ["group", "id"]), ["group", "tile"], _alike(threshold), "a long, b long")
    components = connected_components(links).withColumnRenamed("id", "first_id")

    named = first.select(*content, "first_id").join(components, "first_id", "left").select(
        *content, F.coalesce("component", "first_id").alias("component_id"))
    return (prints.drop("registers").join(named, content, "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column) == F.col("component_id")))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, over the whole table."""
    return near_duplicate_groups(spark.read.parquet(f"{root}/documents.parquet"), threshold=0.85, width=3)
