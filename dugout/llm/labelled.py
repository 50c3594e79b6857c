"""Bounded samples of labelled rows, and the fold that is held out of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.groups import small


def held_out(id_column: str) -> Column:
    """True for the third of the rows whose labels are never learned from."""
    return F.crc32(F.col(id_column).cast("string")) % 3 == 1


def bounded_sample(rows: DataFrame, label: str, most: int, id_column: str) -> DataFrame:
    """About ``most`` rows of each label value, or all if there are fewer, chosen by a hash of the id.

    Few label values are sent to the rows, which then stay where they are read."""
    sizes = rows.groupBy(F.col(label).alias("_label")).agg(F.count(F.lit(1)).alias("_rows"))
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit(11)), F.lit(1 << 40)) / float(1 << 40)
    return rows.join(small(sizes), rows[label] == sizes["_label"]).where(draw * F.col("_rows") < most).drop("_label", "_rows")
