"""Shared steps of the duplicate finders: storing tables, bounded groups, components.

A duplicate finder first gathers rows that may be alike under shared keys.  A key
can be hot, so its rows are dealt into blocks and every two blocks meet in a tile
of bounded size (:func:`tiles`).  One task compares the rows of a tile and returns
only a spanning forest of the links it finds (:func:`forest`), never all pairs.
:func:`connected_components` joins the forests of all tiles.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs only a new read of the files, and
    what several steps use is computed once.  The files stay until the folder is
    cleared, because the returned DataFrame reads them.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Rows of a few numbers that are sent whole to every executor at most, about 50 MB.
SMALL = 2_000_000


def small(df: DataFrame, most: int = SMALL) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``most`` rows; larger tables are joined by a shuffle.

    For tables of ids that meet whole texts, which then stay where they are read.
    """
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def tiles(members: DataFrame, key: str, weight: str, block: int) -> DataFrame:
    """Deal the rows of each key into tiles in which every two rows of the key meet.

    ``weight`` is the row's cost and ``block`` the total cost of a block.  Keys up to
    one block make one tile.  Larger ones are split by a hash of the row into ``g``
    blocks, and a row goes to the ``g`` tiles of its block with each block.  Adds
    ``tile`` (a string) and ``own`` (an int, the row's block).
    """
    totals = (members.groupBy(key).agg(F.sum(weight).alias("_total"), F.count(F.lit(1)).alias("_rows"))
              .where("_rows > 1").select(key, F.ceil(F.col("_total") / block).cast("int").alias("_blocks")))
    dealt = members.join(totals, key).withColumn(
        "own", F.pmod(F.xxhash64("id", F.lit(7)), F.col("_blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    # most keys are one block, whose rows need no copies
    return (dealt.where("_blocks > 1").withColumn("_other", other).unionByName(dealt.where("_blocks = 1").withColumn("_other", F.lit(0)))
            .withColumn("tile", F.concat_ws("-", F.least("own", "_other"), F.greatest("own", "_other")))
            .drop("_other", "_blocks"))


#: The rows of one group by column, and what a comparison returns: columns of equal length.
Rows = dict[str, np.ndarray]
Columns = tuple[np.ndarray, ...]


def _cuts(columns: Rows, keys: list[str], ended: bool) -> list[int]:
    """Where groups begin in sorted rows, and with ``ended`` also where the last one ends."""
    size = len(columns[keys[0]])
    change = np.zeros(max(size - 1, 0), bool)
    for k in keys:
        change |= columns[k][1:] != columns[k][:-1]
    return [0, *(np.flatnonzero(change) + 1).tolist(), *([size] if ended else [])]


def grouped(df: DataFrame, keys: list[str], work: Callable[[Rows], Columns | None], schema: str, least: int = 2,
            parts: int | None = None, sift: Callable[[Rows, np.ndarray], Rows] | None = None) -> DataFrame:
    """Bring the rows of each group together, in ``parts`` partitions if given, and apply ``work`` to every group of ``least`` rows or more.

    The groups are found in sorted partitions, which costs far less per group than a
    grouped-map function; most groups have a few rows.  ``sift`` sees many whole groups at once, with the
    number of each row's group, and returns the rows that matter; it may add columns.
    """
    names = [x.split()[0] for x in schema.split(",")]

    def over(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in chain(batches, [None]):  # None: no further rows of the last group
            rows = held if batch is None else batch if held is None else pd.concat([held, batch], ignore_index=True)
            if rows is None or not len(rows):
                continue
            columns = {c: rows[c].to_numpy() for c in rows.columns}
            cuts = _cuts(columns, keys, batch is None)
            held = rows.iloc[cuts[-1]:]
            if sift and cuts[-1]:
                columns = sift({c: x[:cuts[-1]] for c, x in columns.items()}, np.repeat(np.arange(len(cuts) - 1), np.diff(cuts)))
                cuts = _cuts(columns, keys, True)
            found = [work({c: x[a:b] for c, x in columns.items()}) for a, b in zip(cuts, cuts[1:]) if b - a >= least]
            if found := [x for x in found if x is not None]:
                yield pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))
    return df.repartition(*([parts] if parts else []), *keys).sortWithinPartitions(*keys).mapInPandas(over, schema)


def forest(size: int, linked: Callable[[int, np.ndarray], np.ndarray], known: np.ndarray | None = None) -> np.ndarray:
    """Component number of each of ``size`` rows, which begin apart or in the ``known`` components, numbered below ``size``.

    ``linked(i, component)`` marks rows linked with row ``i``: at least one of each component,
    as numbered so far, that has any.

    Exact without looking at all pairs: a row is looked up only while it lies outside
    the largest component, so two rows that were never compared are both in it.
    """
    component = np.arange(size) if known is None else known.copy()
    open_rows = np.ones(size, bool)
    while True:
        largest = np.bincount(component, minlength=size).argmax()
        left = np.flatnonzero(open_rows & (component != largest))
        if not len(left):
            return component
        i = left[0]
        open_rows[i] = False
        found = np.unique(component[linked(i, component)])
        if len(found):
            component[np.isin(component, found) | (component == component[i])] = component[i]


def star_edges(ids: np.ndarray, component: np.ndarray) -> Columns:
    """Edges from each row to the smallest id of its component."""
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, component, ids)
    to = least[component]
    return ids[to != ids], to[to != ids]


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id on an edge (a, b); a component is named by its smallest id.

    Alternates two steps until every component is a star around its smallest id:
    larger neighbours of a node move to its smallest neighbour, then so do the
    smaller ones.  Long chains shrink by halves, so the rounds grow with the
    logarithm of the longest chain.  Each round is stored.
    """
    star = stored(edges.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                  .distinct(), "edges")
    while True:
        roles = (star.select(F.col("hi").alias("id"), F.lit(1).alias("child"), F.lit(0).alias("parent"))
                 .unionAll(star.select("lo", F.lit(0), F.lit(1)))
                 .groupBy("id").agg(F.sum("child").alias("child"), F.max("parent").alias("parent")))
        if roles.where("child > 1 or (child = 1 and parent = 1)").isEmpty():
            break
        both = star.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionAll(star.select("lo", "hi"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = (large.join(least, "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
                 .unionAll(least.select("hi", "m")))
        star = stored(small.distinct(), "edges")
    return (star.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
            .unionAll(star.select("lo", "lo").distinct()))
