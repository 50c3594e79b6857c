"""Access to landed tables.

A landed root is a folder with one Parquet dataset per source table, as the
ingestion layer writes them.  Readers select only the columns a job needs, so
Parquet column pruning and filter push-down reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "pitch_feed", "schedule_docs", "boxscore_docs", "transaction_docs",
    "roster_docs", "people_docs", "team_docs", "landed_csv_lines", "live_snapshots",
)


def landed_path(root: str, name: str) -> str:
    """Path of landed table ``name`` under ``root``."""
    return os.path.join(root, f"{name}.parquet")


def read_landed(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
                merge_schema: bool = False, ignore_corrupt_files: bool = False) -> DataFrame:
    """Read one landed table (one or many Parquet files under its path).

    ``merge_schema`` reconciles extracts that arrived with different column
    sets; ``ignore_corrupt_files`` skips unreadable files (as a backfill over
    years of extracts wants); ``columns`` selects a subset up front (Spark
    prunes unused columns from the scan either way)."""
    if name not in LANDED_TABLES:
        raise ValueError(f"unknown landed table {name!r}")
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    if ignore_corrupt_files:
        reader = reader.option("ignoreCorruptFiles", "true")
    df = reader.parquet(landed_path(root, name))
    return df.select(*columns) if columns else df
