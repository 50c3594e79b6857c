"""Generic data-quality operators.

Each returns a DataFrame of counts (never prints or raises), computed as one
aggregation pass of conditional counts, so Spark combines partial counts on
every partition before the shuffle; only the key-uniqueness and group-size
checks group by their keys.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _long(counts: DataFrame, names: Sequence[str], total: str = "_rows") -> DataFrame:
    """Unpivot one row of counts into (check, violations, rows, share)."""
    return counts.select(total, F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.col(f"`{n}`").cast("bigint").alias("violations"))
        for n in names])).alias("c")).select(
        F.col("c.check").alias("check"), F.col("c.violations").alias("violations"),
        F.col(total).cast("bigint").alias("rows"),
        F.try_divide(F.col("c.violations").cast("double"), F.col(total).cast("double")).alias("share"))


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once, with their number of rows."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def invalid_identifiers(df: DataFrame, id_cols: Sequence[str], name_cols: Sequence[str] = ()) -> DataFrame:
    """Per column: NULL or non-positive ids, NULL or blank names."""
    checks = {f"invalid_{c}": F.col(c).isNull() | (F.col(c) <= 0) for c in id_cols}
    checks.update({f"blank_{c}": F.col(c).isNull() | (F.trim(F.col(c)) == "") for c in name_cols})
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in checks.items()])
    return _long(counts, list(checks))


def null_rates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Share of NULLs (NaN counted as NULL) per column."""
    cols = list(cols or df.columns)
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}

    def missing(c: str) -> Column:
        x = F.col(f"`{c}`")
        return x.isNull() | F.isnan(x) if c in doubles else x.isNull()

    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(c)).alias(c) for c in cols])
    return _long(counts, cols).withColumnRenamed("check", "column").withColumnRenamed("violations", "nulls")


def domain_violations(df: DataFrame, allowed: Mapping[str, Sequence | tuple]) -> DataFrame:
    """Per column: non-NULL values outside an allowed set (a list) or an
    inclusive range (a ``(low, high)`` tuple)."""
    checks = {}
    for c, dom in allowed.items():
        x = F.col(c)
        inside = x.between(*dom) if isinstance(dom, tuple) else x.isin(*dom)
        checks[f"domain_{c}"] = x.isNotNull() & ~inside
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.coalesce(v, F.lit(False))).alias(k) for k, v in checks.items()])
    return _long(counts, list(checks))


def undersized_groups(df: DataFrame, keys: Sequence[str], minimum: int) -> DataFrame:
    """Groups with fewer than ``minimum`` rows (such as games with fewer than
    two pitchers)."""
    return df.groupBy(*keys).count().where(F.col("count") < minimum)
