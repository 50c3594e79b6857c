"""Shared fixtures: one local Spark session and the landed test folders.

The folder holding the landed samples (``sf0.001``, ``sf0.01``, ``sf0.1`` and
``odd``, a small copy with NULLs, repeated rows and repeated keys) comes from
the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from dugout.sources.landed import LANDED_TABLES, landed_path


def _data_dir() -> str:
    d = os.environ.get("TEST_DATA_DIR")
    if not d:
        pytest.exit("TEST_DATA_DIR must name the folder holding the landed samples", returncode=2)
    return d


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dugout-tests-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.driver.memory", "4g")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_root() -> str:
    return os.path.join(_data_dir(), "sf0.001")


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(_data_dir(), "odd")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each landed table of ``root`` as a view."""
    con = duckdb.connect()
    for name in LANDED_TABLES:
        path = landed_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or (not isinstance(v, (list, tuple, dict)) and not hasattr(v, "__len__") and pd.isna(v)):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)) and getattr(v, "ndim", 1) == 0:
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(round(x, 4) if isinstance(x, float) else x))
                                           for x in r))


def _same(x, y) -> bool:
    if isinstance(x, float) or isinstance(y, float):
        return x is not None and y is not None and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def assert_same_rows(result: DataFrame, expected: pd.DataFrame) -> None:
    """The Spark result and the expected rows are equal as multisets (floats to a relative 1e-9)."""
    got = result.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got, list(got.columns)), rows_of(expected, list(got.columns))
    assert len(a) == len(b), (len(a), len(b))
    diffs = [(x, y) for x, y in zip(a, b) if not all(_same(u, v) for u, v in zip(x, y))]
    assert not diffs, diffs[:5]
