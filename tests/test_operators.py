"""Key de-duplication and merge operators on small hand-built tables."""

from __future__ import annotations

from dugout.operators.dedup import dedup_by_key, first_non_null_by_key


def _rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_dedup_keeps_first_or_last_by_order(spark):
    df = spark.createDataFrame(
        [(1, "a", 3), (1, "b", 1), (1, "c", 2), (2, None, 5), (2, "x", 5)],
        "k int, v string, o int")
    first = dedup_by_key(df, ["k"], ["o", "v"], keep="first")
    last = dedup_by_key(df, ["k"], ["o", "v"], keep="last")
    assert _rows(first, ["k"]) == [(1, "b", 1), (2, None, 5)]
    assert _rows(last, ["k"]) == [(1, "a", 3), (2, "x", 5)]


def test_first_non_null_fills_gaps_from_later_arrivals(spark):
    df = spark.createDataFrame(
        [(1, 1, None, 0.5), (1, 2, "late", 0.9), (1, 0, "early", None), (2, 0, None, None)],
        "k int, arrival int, s string, x double")
    out = first_non_null_by_key(df, ["k"], ["arrival"], ["s", "x"])
    assert _rows(out, ["k"]) == [(1, "early", 0.5), (2, None, None)]
