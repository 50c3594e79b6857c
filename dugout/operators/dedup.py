"""One row per key.

Both operators run as a single hash aggregation on the key, so Spark combines
map-side before the shuffle and a hot key never gathers its rows in one
window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _order_struct(order: Sequence[Column | str]) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    return F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(cols)])


def dedup_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                 keep: str = "first") -> DataFrame:
    """Keep one whole row per key: the smallest (``keep='first'``) or the largest
    (``keep='last'``) by ``order``.  ``order`` must be a total order within a key
    (end it with a unique column) so the survivor is deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    payload = F.struct(*[F.col(c) for c in others])
    ordering = _order_struct(order)
    pick = F.min_by if keep == "first" else F.max_by
    out = (df.groupBy(*keys)
           .agg(pick(payload, ordering).alias("_row")))
    return out.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(*df.columns)


def first_non_null_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                          columns: Sequence[str] | None = None) -> DataFrame:
    """Per key, each column takes its value from the earliest row (by ``order``)
    where it is non-NULL, so later arrivals only fill gaps.
    """
    columns = [c for c in (columns or df.columns) if c not in keys]
    ordering = _order_struct(order)
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), ordering)).alias(c) for c in columns]
    return df.groupBy(*keys).agg(*aggs)
